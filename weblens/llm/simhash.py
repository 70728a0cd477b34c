"""Near duplicates by SimHash fingerprints that differ in few bits.

Two fingerprints of eight bytes that differ in at most two bits have at least
six bytes in common, each at its own position.  The index therefore lists
fingerprints by the bytes at four positions at a time: of the four
two-byte halves, a near pair shares at least two.  Pairs that meet in a list are
counted by their shared positional bytes, those with fewer than six are
dropped, and the rest is verified bit by bit.

A list may grow long where thousands of documents are almost alike.  Within a
long list all fingerprints agree in four bytes, so instead of comparing them
in pairs, each is filed under itself and under every fingerprint one bit away
in the other four.  Two fingerprints are within two bits exactly if they meet
in such a file, and no file can hold more than 33, so links stay complete and
their number stays in proportion to the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.common import stored
from weblens.llm.components import connected_components

#: Fingerprints in a list up to which they are compared in pairs.
PAIRED = 64
#: The most bits in which linked fingerprints may differ; the index is made for it.
MAX_BITS = 2
#: Shingles whose bits are added up at once.
SHINGLES_AT_ONCE = 1 << 16
#: Bit masks of the index: every choice of two of the four two-byte halves.
HALVES = [0xFFFF << 16 * i for i in range(4)]
MASKS = [a | b for a, b in combinations(HALVES, 2)]


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeated ones included.

    A-Z is lower-cased.  A text with fewer words is one shingle; one without
    words, or null, has the fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(seed)), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = hashes[k : k + SHINGLES_AT_ONCE].view("u1").reshape(-1, 8)
        ones += np.unpackbits(bits, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (a long with the 64 bits) of every whole text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "fingerprint": pa.array(np.array(found, dtype=np.uint64).view(np.int64))})

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, text_hash long, fingerprint long")


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def _shared_bytes(difference: Column) -> Column:
    """How many of the eight positions hold equal bytes."""
    return reduce(Column.__add__, [(difference.bitwiseAND(_signed(0xFF << 8 * i)) == 0).cast("int") for i in range(8)])


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within two bits of each other.

    ``fingerprints`` has distinct values.  Short lists give every near pair;
    long ones link the members of each file to its smallest, which connects
    the same fingerprints.
    """
    listed = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(k).alias("positions"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("bytes")) for k, m in enumerate(MASKS)])).alias("at"),
    ).select("fingerprint", "at.positions", "at.bytes")
    listed = stored(listed, "simhash-index")
    at = ["positions", "bytes"]
    long = stored(listed.groupBy(*at).count().where(F.col("count") > PAIRED).select(*at), "simhash-long-lists")

    short = listed.join(long, at, "left_anti")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = short.withColumnRenamed("fingerprint", "a").join(short.withColumnRenamed("fingerprint", "b"), at).where(
        (F.col("a") < F.col("b")) & (_shared_bytes(difference) >= 8 - MAX_BITS) & (F.bit_count(difference) <= MAX_BITS)
    )

    flips = F.array(*[F.array(F.lit(0).cast("long"), *[_signed(1 << i) for i in range(64) if not m >> i & 1]) for m in MASKS])
    near = listed.join(long, at, "left_semi").select("fingerprint", F.explode(F.get(flips, F.col("positions"))).alias("flip"))
    files = near.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("file")).agg(F.collect_set("fingerprint").alias("all"))
    stars = files.where(F.size("all") > 1).select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where(F.col("a") != F.col("b"))
    return pairs.select("a", "b").union(stars)


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint``, ``component`` and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints with at most two different bits, and ``component``
    one of those fingerprints.  Equal fingerprints are linked, those of empty
    and null texts included.  Rows may repeat, and other columns are ignored.
    ``component_id`` is null only where no reachable row has a doc_id.
    """
    rows = stored(with_fingerprint(docs, shingle), "fingerprints")
    smallest = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    linked = connected_components(near_links(smallest.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    grouped = smallest.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    roots = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of = stored(grouped.join(roots, "component").select("fingerprint", "component", "component_id"), "components")
    return rows.join(of, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest doc_id, with all its columns.

    Null doc_ids count as larger than all others.  Among rows with the same
    doc_id, the smallest hash of the text decides, then that of the whole row.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "text_hash")
    first = near_duplicates(docs, shingle).groupBy("component").agg(F.min(row).alias("row")).select("row.*")
    first = stored(first, "kept-documents")
    id = F.col("doc_id").cast("long")
    keyed = docs.select(id.isNull().alias("no_id"), F.coalesce(id, F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("doc"))
    kept = keyed.join(first, first.columns, "left_semi")
    same = Window.partitionBy(*first.columns).orderBy(F.xxhash64("doc"), F.hash("doc"))
    return kept.withColumn("nth", F.row_number().over(same)).where("nth = 1").select("doc.*")
