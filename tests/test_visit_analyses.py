"""Failures, funnels, sources, spikes and returning visitors on hand-built logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weblens.plans import failures, traffic
from weblens.streaming import recovery
from weblens.streaming.reports import log_stream
from tests.fixtures import LOG_SCHEMA, lookup_df

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def line(host: str, ts: dt.datetime, url: str = "/", status: int = 200, referer: str = "-") -> str:
    stamp = f"{ts.day:02d}/{MONTHS[ts.month - 1]}/{ts.year}:{ts:%H:%M:%S} +0000"
    return f'{host} - - [{stamp}] "GET {url} HTTP/1.1" {status} 10 "{referer}" "agent"'


def log(spark, requests):
    """One file per server and day; requests are (host, time, url, status, referer) with the last ones optional."""
    rows = [(f"s{i % 2}/access.log-{r[1]:%Y%m%d}", i * 100, line(*r)) for i, r in enumerate(requests)]
    return spark.createDataFrame([*rows, *rows[:3], ("s0/access.log-20260302", 10**9, "a - - [cut sh")], LOG_SCHEMA)


def at(hour: int, minute: int = 0, second: int = 0, day: int = 2) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second)


FAILING = [
    ("a", at(9), "/first.html?x=1"), ("a", at(9, 0, 1), "/logo.PNG?v=2"), ("a", at(9, 0, 1), "/gone", 404), ("a", at(9, 5), "/gone", 500),
    ("a", at(9, 9, 59), "/z"), ("a", at(9, 9, 59), "/b"),
    ("a", at(9, 30), "/gone", 404), ("a", at(9, 40), "/in-time"), ("a", at(9, 40, 1), "/later"),
    ("b", at(9, 30), "/gone", 404), ("b", at(9, 40, 1), "/too-late"), ("A", at(9, 31), "/other"),
    ("a", at(23, 55, day=3), "/gone", 404), ("a", at(0, 4, day=4), "/next-day"), ("c", at(1, day=4), "/gone", 404), ("c", at(1, day=4), "/same-second"),
]


def test_last_page_before_each_failure(spark):
    found = {(r.host, r.ts): (r.page_url, r.page_ts) for r in failures.last_page_before_error(log(spark, FAILING)).collect()}
    assert found == {
        ("a", at(9, 0, 1)): ("/first.html?x=1", at(9)), ("a", at(9, 5)): ("/first.html?x=1", at(9)),
        ("a", at(9, 30)): ("/b", at(9, 9, 59)), ("b", at(9, 30)): (None, None),  # of equal times, server s1 comes last
        ("a", at(23, 55, day=3)): ("/later", at(9, 40, 1)), ("c", at(1, day=4)): (None, None),
    }


RECOVERED = {
    ("a", at(9, 0, 1)): ("/b", at(9, 9, 59)), ("a", at(9, 5)): ("/b", at(9, 9, 59)), ("a", at(9, 30)): ("/in-time", at(9, 40)),
    ("b", at(9, 30)): (None, None), ("a", at(23, 55, day=3)): ("/next-day", at(0, 4, day=4)), ("c", at(1, day=4)): (None, None),
}


def outcomes(df):
    rows = [((r.host, r.ts), (r.page_url, r.page_ts)) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_recoveries_in_a_stream_that_is_stopped(spark, scratch, monkeypatch):
    lines = log(spark, FAILING)
    assert outcomes(failures.recoveries(failures.page_views_and_failures(lines))) == RECOVERED
    landing, root = f"{scratch}/landing", f"{scratch}/state"

    def run():
        query = recovery.error_recovery(log_stream(spark, f"{landing}/*"), root)
        query.awaitTermination()

    done = []
    for day in (2, 3, 4):
        for part in range(2):  # files of a day come in any order, and once more
            lines.where(F.endswith("log_file", F.lit(f"{day:02d}")) & ((part == 1) | F.startswith("log_file", F.lit("s1")))).write.parquet(f"{landing}/{day}-{part}")
            if day == 3 and part == 0:  # results are committed, but the stream stops before its checkpoint knows
                commit = recovery.VersionedTable.commit

                def stopped(self, version, parts):
                    commit(self, version, parts)
                    raise RuntimeError("stopped")

                monkeypatch.setattr(recovery.VersionedTable, "commit", stopped)
                with pytest.raises(Exception, match="stopped"):
                    run()
                monkeypatch.setattr(recovery.VersionedTable, "commit", commit)
            run()
            now = outcomes(recovery.settled(spark, root))
            assert all(now.get(key) == outcome for key, outcome in done)
            done = list(now.items())
    assert {key for key, _ in done} == {key for key in RECOVERED if key[1] < at(23, day=3)}
    assert outcomes(recovery.outcomes(spark, root)) == RECOVERED
    waiting = recovery.VersionedTable(spark, f"{root}/table").read("open")
    assert waiting.agg(F.min("ts")).first()[0] >= at(23, 50, day=3)


def test_spikes_stand_out_from_the_week_before(spark):
    start = at(0)
    requests = [("other", start, "/")] + [("a", start + dt.timedelta(hours=h), "/") for h in range(1, 200) for _ in range(8)]
    requests += [("a", start + dt.timedelta(hours=150, minutes=1), "/")] * 30  # in the first week
    requests += [("a", start + dt.timedelta(hours=190, minutes=1), "/")] * 30 + [("b", start + dt.timedelta(hours=168), "/")] * 20
    found = traffic.request_spikes(log(spark, requests), lookup_df(spark, ["a,Peru", "b,Chad"])).collect()
    assert {r.country: (r.hour_start, r.n, r.week_n, r.factor) for r in found} == {
        "Peru": (start + dt.timedelta(hours=190), 38, 168 * 8 + 30, pytest.approx(38 / ((168 * 8 + 30) / 168))),
        "Chad": (start + dt.timedelta(hours=168), 20, 0, None),
    }


def test_subtotals_add_up(spark):
    requests = [("a", at(9), "/", 200), ("a", at(9, day=3), "/", 404), ("b", at(9), "/", 200), ("b", at(10), "/", 500)]
    rows = traffic.traffic_subtotals(log(spark, requests), lookup_df(spark, ["a,Peru"])).collect()
    assert {sum(r.n for r in rows if r.level == level) for level in {r.level for r in rows}} == {4} and len({r.level for r in rows}) == 16
    assert {(r.country, r.n, r.bytes) for r in rows if r.level == "country"} == {("Peru", 2, 20), (None, 2, 20)}
    assert [(r.country, r.n) for r in rows if r.level == ""] == [(None, 4)]


def test_returning_visitors_from_daily_summaries(spark, scratch):
    """Weeks of many hosts, of which a known share comes back; days are added one by one."""
    summaries = traffic.VisitorSummaries(spark, f"{scratch}/visitors")
    assert traffic.returning_visitors(summaries.read()).collect() == []
    weeks = {dt.date(2026, 3, 2): range(0, 90_000), dt.date(2026, 3, 9): range(60_000, 160_000), dt.date(2026, 3, 23): range(0, 90_000, 3)}
    for week, hosts in weeks.items():
        for day in (0, 6):
            text = line("HOST", dt.datetime.combine(week + dt.timedelta(days=day), dt.time(23, 59))).split("HOST")[1]
            lines = spark.range(hosts.start, hosts.stop, hosts.step).select(F.lit("s/x").alias("log_file"), F.col("id").alias("byte_offset"), F.concat(F.lit("h"), "id", F.lit(text)).alias("line"))
            summaries.add(lines)
    found = {(r.week, r.later_week): (r.visitors_est, r.returning_est) for r in traffic.returning_visitors(summaries.read()).collect()}
    pairs = [(a, b) for a in weeks for b in weeks if a < b]
    assert set(found) == set(pairs)
    for a, b in pairs:
        either = len({*weeks[a], *weeks[b]})
        assert abs(found[a, b][0] - len(weeks[a])) <= 0.02 * either and abs(found[a, b][1] - len({*weeks[a]} & {*weeks[b]})) <= 0.02 * either
