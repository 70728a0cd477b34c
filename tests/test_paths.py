"""Shared page sequences against a full enumeration."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from weblens.plans.paths import visit_path_patterns
from tests.fixtures import raw_log_df


def view(host: str, second: int, url: str, status: int = 200) -> str:
    return f'{host} - - [02/Mar/2026:10:{second // 60:02}:{second % 60:02} +0000] "GET {url} HTTP/1.1" {status} 5'


def enumerated(paths: list[list[str]], needed: int) -> dict[tuple[str, ...], int]:
    counts = Counter()
    for path in paths:
        counts.update({s for size in range(2, len(path) + 1) for s in combinations(path, size)})
    return {pages: n for pages, n in counts.items() if n >= needed}


@pytest.mark.parametrize("long", [1000, 8])
def test_sequences_equal_a_full_enumeration(spark, long):
    draw = random.Random(3)
    paths = [draw.choices("abcd", k=draw.randint(1, 7)) for _ in range(30)] + [draw.choices("abcde", k=13)]  # the last is a crawler's
    lines = [view(f"h{i}", second, f"/{page}") for i, path in enumerate(paths) for second, page in enumerate(path)]
    lines += [view(f"h{i}", 1, "/style.css") for i in range(30)] + [view(f"h{i}", 1, "/gone", 404) for i in range(30)]
    lines += [view(f"only-files-{i}", 1, "/robots.txt") for i in range(900)] + ["cut short", ""]
    log = raw_log_df(spark, lines)
    found = visit_path_patterns(log.union(log), long=long).collect()
    assert {tuple(r.pages): r.visits for r in found} == enumerated([[f"/{page}" for page in path] for path in paths], 5)
    assert len(found) == len({tuple(r.pages) for r in found}) > 20


def test_one_visit_in_a_hundred_is_needed(spark):
    lines = [view(f"h{i}", second, url) for i in range(601) for second, url in enumerate(["/in", "/out"] if i < 6 else ["/"])]
    assert visit_path_patterns(raw_log_df(spark, lines)).count() == 0
    shared = visit_path_patterns(raw_log_df(spark, lines[:-1])).collect()
    assert [tuple(r) for r in shared] == [(["/in", "/out"], 6)]


def test_few_visits_share_nothing(spark):
    assert visit_path_patterns(raw_log_df(spark, [view("a", 0, "/"), view("a", 1, "/next")])).count() == 0
    assert visit_path_patterns(raw_log_df(spark, [""]).limit(0)).count() == 0
