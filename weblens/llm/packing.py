"""Packing documents into as few training sequences as possible.

Pieces of equal length are interchangeable, so the packing is worked out on
the number of pieces of each length: a table no longer than a sequence,
however large the corpus.  First, bins that provably dominate every
alternative are fixed (Martello and Toth's reduction), for all equal pieces at
once.  What remains is packed best-fit, longest pieces first.  The plan says
which run of equal pieces goes to which run of sequences; each piece then
finds its place from its number among the pieces of its length.
"""

import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.common import stored
from weblens.llm.tokens import encode, tokenizer_file

#: Pieces numbered by one task at a time.
PIECES_AT_ONCE = 500_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def split_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of each document in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian 32-bit integers).
    A document's ids end with ``end_id``; only documents longer than
    ``capacity`` are cut.  A null text counts as empty and gives one piece;
    rows that repeat a doc_id are cut each on their own.
    """
    json = tokenizer_file(docs.sparkSession, tokenizer)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            keys = batch["doc_id"].to_pylist()
            for key, ids in zip(keys, encode((text.as_py() for text in batch["text"]), json.value, end_id), strict=True):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((key, piece, start, len(part), part.tobytes()))
                if len(rows) >= 2000:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "piece", "start", "length", "ids"])


def dominating_bins(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix bins that dominate all others for their longest piece; takes their pieces out of ``counts``.

    For a longest piece j, let i be the longest piece that fits beside it.
    {j} is best if nothing fits, {j, i} if they fill the bin, if no two
    pieces fit beside j, or if at most two do and i is as long as any such
    pair.  Each rule leaves the least number of bins as it is.
    """
    bins = []
    lengths = sorted(counts)
    for j in reversed(lengths):
        while counts[j]:
            counts[j] -= 1
            present = [x for x in lengths[: bisect.bisect_right(lengths, capacity - j)] if counts[x]]
            counts[j] += 1
            if not present:
                bins.append(((j,), counts[j]))
                counts[j] = 0
                break
            i = present[-1]
            if j + i != capacity:
                small = [x for x in present[:3] for _ in range(min(3, counts[x] - (x == j)))][:3]
                if len(small) > 1 and j + small[0] + small[1] <= capacity:
                    three = len(small) > 2 and j + sum(small) <= capacity
                    if three or i < _longest_pair(present, counts, j, capacity - j):
                        break
            times = counts[j] // 2 if i == j else min(counts[j], counts[i])
            bins.append(((j, i), times))
            counts[j] -= times
            counts[i] -= times
    return bins


def _longest_pair(present: list[int], counts: Counter, j: int, room: int) -> int:
    """The greatest sum, at most ``room``, of two pieces beside one of length ``j``."""
    best, low, high = 0, 0, len(present) - 1
    while low <= high:
        total = present[low] + present[high]
        if total > room or low == high and counts[present[low]] - (present[low] == j) < 2:
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return best


def best_fit(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing, for all equal pieces and all equal bins at once."""
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    order: list[int] = []

    def put(room: int, content: tuple[int, ...], times: int) -> None:
        if times:
            if room not in rooms:
                rooms[room] = []
                bisect.insort(order, room)
            rooms[room].append((content, times))

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        left = counts[length]
        while left:
            k = bisect.bisect_left(order, length)
            if k < len(order):
                room = order[k]
                content, times = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], order[k]
            else:
                room, content, times = capacity, (), left
            each = min(left, room // length)  # the bin just used has the least room, so it is filled first
            used = min(times, left // each)
            put(room - each * length, content + (length,) * each, used)
            if content:
                put(room, content, times - used)
            left -= used * each
    return [bin for same in rooms.values() for bin in same]


def plan(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Where pieces go, as runs of equal pieces in runs of equal sequences.

    A run holds the pieces of ``length`` with numbers from ``first`` on:
    ``each`` of them per sequence, side by side from ``offset``, in the
    sequences from ``sequence`` on.
    """
    left = Counter({int(k): int(v) for k, v in counts.items()})
    bins = dominating_bins(left, capacity)
    bins += best_fit(left, capacity)
    runs, given, sequence = [], Counter(), 0
    for content, times in bins:
        offset = 0
        for length, each in sorted(Counter(content).items(), reverse=True):
            runs.append((length, given[length], each, offset, sequence))
            given[length] += each * times
            offset += length * each
        sequence += times
    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "first", "each", "offset", "sequence"), columns, strict=True))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it; other columns stay, except older ones of these names.

    ``pieces`` has a ``length`` from 1 to ``capacity``; a piece of another or
    null length raises an error.  Sequences have no gaps.  Repeated rows are
    pieces of their own.  An empty table gives an empty table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"))
    kept = stored(rows.withColumn("bucket", F.xxhash64("row")), "pieces")
    wrong = F.col("length").isNull() | ~F.col("length").between(1, capacity)
    counts = kept.groupBy("length").agg(F.count("*").alias("n"), F.max(wrong).alias("wrong")).collect()  # a row per length
    if any(row.wrong for row in counts):
        raise ValueError(f"pieces must have lengths from 1 to {capacity}")
    buckets = 64 + sum(row.n for row in counts) // PIECES_AT_ONCE
    runs = kept.sparkSession.sparkContext.broadcast(plan({row.length: row.n for row in counts}, capacity))

    kept = kept.withColumn("bucket", F.pmod("bucket", F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = kept.groupBy("length", "bucket").count()
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("row")
    numbered = kept.withColumn("nth", F.row_number().over(within)).join(sizes, ["length", "bucket"])
    numbered = numbered.select("row", "length", (F.col("before") + F.col("nth") - 1).alias("number"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        of = runs.value
        keys = of["length"] * (1 << 40) + of["first"]
        k = np.searchsorted(keys, length.to_numpy() * (1 << 40) + number.to_numpy(), side="right") - 1
        nth = number.to_numpy() - of["first"][k]
        return pd.DataFrame({"sequence_id": of["sequence"][k] + nth // of["each"][k], "offset": of["offset"][k] + nth % of["each"][k] * length.to_numpy()})

    return numbered.select("row", place("length", "number").alias("at")).select("row.*", "at.sequence_id", "at.offset")
