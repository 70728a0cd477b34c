"""Periodic runs: stretches in which a text says the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that is at least ``max(6, 4 q)`` words long and that no neighbouring
word continues.  Runs are found by seeds on diagonals, that is, pairs of places
at equal distance.  A run of period q agrees with itself, q words on, in at least
``max(6, 4 q) - q`` places, so for all periods from 2^j to 2^(j+1) - 1 the
sequences of 3 * 2^j words (5 for period 1) are indexed.  At the start of a run
such a sequence is longer than the period, so it comes again exactly one
period later and not before: neighbouring occurrences are all the pairs that
are needed, and their number is no greater than that of the words.  Each pair is
extended as far as words agree; a table of how far every distance is covered
keeps a run from being extended again.

Sequences are numbered by doubling their length, for many documents at once.
Places whose sequence does not come again in the same document drop out, so
ordinary text costs little beyond its first sort.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The shortest run, and how often it must hold its period.
SHORTEST, TIMES = 6, 4
#: Documents are searched together up to about this many words.
WORDS_AT_ONCE = 500_000

RUN = "struct<start: long, length: long, period: long>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _again(keys: np.ndarray) -> np.ndarray:
    """Numbers from 1 for keys that occur more than once, 0 for the others."""
    _, number, times = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(times > 1, np.cumsum(times > 1), 0)[number]


def _joined(numbers: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose sequence and the one ``apart`` words on both come again, and a key for the two together."""
    at = np.flatnonzero((numbers[: len(numbers) - apart] > 0) & (numbers[apart:] > 0)) if apart < len(numbers) else np.empty(0, np.int64)
    return at, numbers[at] * (int(numbers.max(initial=0)) + 1) + numbers[at + apart]


def _seeds(numbers: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Place and distance of neighbouring occurrences that are ``least`` words apart or more, but less than twice as many.

    The sequences compared are ``least`` words longer than those that have ``numbers``.
    """
    at, keys = _joined(numbers, least)
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    lag = np.diff(at)
    near = (keys[1:] == keys[:-1]) & (lag >= least) & (lag < 2 * least)
    at, lag = at[:-1][near], lag[near]
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    first = np.ones(len(at), dtype=bool)  # the next place on the same diagonal belongs to the same stretch
    first[1:] = (np.diff(at) != 1) | (np.diff(lag) != 0)
    yield from zip(at[first].tolist(), lag[first].tolist(), strict=True)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done : done + step] != b[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(a)


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as ``(start, length, period)``, by start, then period.

    Equal elements of ``words`` are equal words; for several documents in a row,
    words of different documents must differ.
    """
    found, n = [], len(words)
    numbers = _again(words)
    for width in (2, 4):
        numbers = _doubled(numbers, width // 2)
    least, width = 1, 4
    while numbers.any() and TIMES * least <= n:
        covered: dict[int, int] = {}
        for at, lag in _seeds(numbers, least):
            if at < covered.get(lag, 0):
                continue
            end = at + _agreeing(words[at : n - lag], words[at + lag :])
            start = at - _agreeing(words[:at][::-1], words[lag : at + lag][::-1])
            covered[lag] = end
            if end + lag - start >= max(SHORTEST, TIMES * lag):
                found.append((start, end + lag - start, lag))
        least *= 2
        if width < 2 * least:
            numbers, width = _doubled(numbers, width), 2 * width
    return sorted(found, key=lambda run: (run[0], run[2]))


def _doubled(numbers: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the sequences twice as long, from those ``width`` words long."""
    at, keys = _joined(numbers, width)
    doubled = np.zeros(len(numbers), dtype=np.int64)
    doubled[at] = _again(keys)
    return doubled


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that come after the first period of a run."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def _search(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs and collapsed text of each document, given as words."""
    codes: dict[bytes, int] = {}
    words = np.array([codes.setdefault(word, len(codes)) for text in texts for word in text], dtype=np.int64)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    runs: list[list] = [[] for _ in texts]
    for start, length, period in runs_of(words + np.repeat(np.arange(len(texts)), sizes) * len(codes)):
        doc = int(np.searchsorted(ends, start, side="right"))
        runs[doc].append((start - int(ends[doc] - sizes[doc]), length, period))
    for text, own in zip(texts, runs, strict=True):
        yield own, collapsed(text, own)


def find_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``runs`` and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space and compared byte for byte.  Runs
    have a ``start`` (word number from 0), ``length`` and ``period`` and come by
    start, then period; they may overlap.  In ``collapsed`` the words left are
    joined by one space.  A null or empty text has no runs and collapses to an
    empty one.  Repeated rows are answered alike; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, texts, n = 0, [], 0
            for row, text in enumerate(batch["text"], start=1):
                texts.append((text.as_py() or "").encode().split())
                n += len(texts[-1])
                if n >= WORDS_AT_ONCE or row == batch.num_rows:
                    found = list(_search(texts))
                    runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own, _ in found]
                    text = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
                    yield pa.record_batch({"doc_id": batch["doc_id"][begin:row], "runs": pa.array(runs, pa.list_(_RUN)), "collapsed": text})
                    begin, texts, n = row, [], 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its number of runs, its longest run, and checksums of all runs and of the collapsed text.

    The longest run is given by ``start``, ``length``, ``period`` and
    ``exponent_milli``, a thousand times how often it holds its period; of equally
    long ones the first, then the one with the shortest period.  All four are null without a run.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_runs(docs).withColumn("longest", longest).withColumn("length", -F.col("longest.less"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "length",
        "longest.period",
        F.floor(1000 * F.col("length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
