"""Visits, broken links, published days, restated reports and pseudonyms on hand-built logs."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from weblens.jobs import publishing as jobs
from weblens.plans import publishing, reports
from weblens.sources.store import VersionedTable
from tests.fixtures import LOG_SCHEMA, clf_line, lookup_df, raw_log_df

MANIFEST = "log_file string, delivered_at timestamp_ntz, line_count bigint"
DAY1, DAY2 = "s/access.log-20260302", "s/access.log-20260303"


def at(host: str, time: str, url: str, status: int = 200, size: str = "5", referer: str | None = None) -> str:
    tail = "" if referer is None else f' "{referer}" "agent"'
    return f'{host} - - [02/Mar/2026:{time} +0000] "GET {url} HTTP/1.1" {status} {size}{tail}'


def test_only_days_with_new_files_change(spark, scratch):
    lookup = lookup_df(spark, ["a,Canada"])
    first = spark.createDataFrame([(DAY1, 0, clf_line("a", "/")), (DAY2, 0, clf_line("a", "/"))], LOG_SCHEMA)
    when = dt.datetime(2026, 3, 4)
    manifest = spark.createDataFrame([(DAY1, when, 2), (DAY2, when, 1), ("s/access.log-20260304", when, 1), ("undated", when, 0)], MANIFEST)
    report = publishing.DailyReport(spark, f"{scratch}/report")
    assert report.read().count() == 0
    report.publish(first, manifest, lookup)
    days = lambda: {tuple(r) for r in report.read().collect()}
    day = lambda n: dt.date(2026, 3, n)
    rest = {(day(3), "Canada", 1, 1, 0), (day(4), None, 0, 1, 1), (None, None, 0, 1, 1)}
    assert days() == rest | {(day(2), "Canada", 1, 1, 1)}
    # The first file comes again, now whole; the lookup has changed but other days keep what was published.
    again = first.union(first).union(spark.createDataFrame([(DAY1, 90, clf_line("a", "/"))], LOG_SCHEMA))
    for _ in range(2):
        report.publish(again, manifest, lookup_df(spark, ["a,France"]), days=[day(2)])
        assert days() == rest | {(day(2), "France", 2, 1, 0)}


def test_restated_report_equals_a_new_one(spark, sf_small, scratch):
    lines, lookup = jobs.access_log(spark, sf_small), jobs.host_lookup(spark, sf_small)
    before = lookup.where("list_file <> 'hosts_manual.csv'")
    table = VersionedTable(spark, f"{scratch}/restated")
    for _ in range(2):
        moves = publishing.restate_country_report(table, lines, before, lookup)
        assert moves.count() > 0
        for version, used in ((1, before), (2, lookup)):
            want = {tuple(r) for r in reports.requests_by_country(lines, used).select("country", "n").collect()}
            assert {tuple(r) for r in table.read("report", version).select("country", "n").collect()} == want
        assert table.versions() == [1, 2]


def test_restated_report_follows_a_growing_log(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/restated")
    first, more = [at("a", "10:00:00", "/")] * 3, [at("a", "11:00:00", "/")] * 9 + [at("b", "11:00:00", "/")]
    lookups = [lookup_df(spark, [f"a,{label}", "b,Peru"]) for label in ("Italy", "France", "Chile", "Cuba")]
    logs = [raw_log_df(spark, first), raw_log_df(spark, first + more), None]
    for version, log in enumerate(logs, start=2):
        for _ in range(2):
            moves = publishing.restate_country_report(table, log, lookups[version - 2], lookups[version - 1], version)
            n = 3 if version == 2 else 12
            labels = [("Italy", "France"), ("France", "Chile"), ("Chile", "Cuba")][version - 2]
            assert [tuple(r) for r in moves.collect()] == [(*labels, 1, n)]
            want = {(labels[1], n)} | ({("Peru", 1)} if version > 2 else set())
            assert {tuple(r) for r in table.read("report", version).collect()} == want
    assert table.versions() == [1, 2, 3, 4]


def test_pseudonyms_hide_hosts_and_the_key(spark, capsys):
    """The keys are made up for the test."""
    log = raw_log_df(spark, [at("a", "10:00:00", "/p?user=me"), at("é", "10:00:00", "/q"), "a cut short"])
    for key in (b"made-up key", b"long" * 40):
        shared = publishing.anonymise(log.union(log), lookup_df(spark, ["a,Canada"]), key)
        name = lambda host: hmac.new(key, host.encode(), hashlib.sha256).hexdigest()
        assert {(r.visitor, r.country, r.path) for r in shared.collect()} == {(name("a"), "Canada", "/p"), (name("é"), None, "/q")}
        shared.explain("extended")
        plan = capsys.readouterr().out.lower()
        inner = bytes(b ^ 0x36 for b in key[:8])
        assert "visitor" in plan and key[:8].hex() not in plan and inner.hex() not in plan and inner.decode("latin1").lower() not in plan
