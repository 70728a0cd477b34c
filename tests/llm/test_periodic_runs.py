"""Periodic runs against a plain search of every period and place."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from weblens.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch of every period, without those that have a shorter one."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            part = words[start : i + q]
            shorter = any(all(x == y for x, y in zip(part, part[p:])) for p in range(1, q))
            if len(part) >= max(6, 4 * q) and not shorter:
                found.append((start, len(part), q))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_parts(rng, different):
    """Some stretches, each said a few times, the last time perhaps not to its end."""
    parts = []
    for _ in range(rng.integers(1, 5)):
        part = np.tile(rng.integers(0, different, rng.integers(1, 14)), rng.integers(1, 7))
        parts.append(part[: rng.integers(1, len(part) + 1)])
    return np.concatenate(parts)


@pytest.mark.parametrize("different", [1, 2, 3, 5])
def test_runs_are_those_of_a_plain_search(different):
    rng = np.random.default_rng(different)
    for _ in range(400):
        words = repeated_parts(rng, different)
        assert periodic_runs.runs_of(words) == plain_runs(words.tolist())


def test_runs_of_documents(spark):
    rng = np.random.default_rng(8)
    made = [" \n".join(f"w{x}" for x in repeated_parts(rng, 3)) for _ in range(40)]
    # Made up: null, empty, blank and tiny texts, repeats across lines, a long text and one that says a single word.
    texts = [None, "", " \t\n", "one", "Ha ha ha ha ha ha ha", "ha " * 7, "ha " * 7, "a\0 é " * 9, "x" * 5000, "on and on " * 40_000, *made]
    rows = [(i, text, 1, "s") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string").repartition(3)
    found = {row.doc_id: row for row in periodic_runs.find_runs(docs).collect()}
    digests = {row.doc_id: row for row in periodic_runs.run_digests(docs).collect()}
    assert len(found) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, len(words), 3)] if i == 9 else plain_runs(words)
        assert [tuple(run) for run in found[i].runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(word for k, word in enumerate(words) if k not in gone)
        assert found[i].collapsed == kept.decode()
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        longest = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=None)
        expected = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        assert tuple(digests[i])[1:] == (len(runs), *expected, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(docs).count() == 0
    assert periodic_runs.find_runs(docs.withColumn("n", F.lit(1))).columns == ["doc_id", "runs", "collapsed"]
