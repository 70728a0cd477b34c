"""The reports on a tiny hand-derived fixture, compared in order."""

from __future__ import annotations

from weblens.plans import reports
from tests.fixtures import SMALL_LOG, SMALL_LOOKUP, log_df, lookup_df


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_requests_per_country(spark):
    got = reports.country_request_count(log_df(spark, SMALL_LOG), lookup_df(spark, SMALL_LOOKUP))
    assert rows(got) == [("Canada", 4), ("United States", 3), ("Unknown Location", 1)]


def test_requests_per_country_and_url(spark):
    got = reports.country_url_count(log_df(spark, SMALL_LOG), lookup_df(spark, SMALL_LOOKUP))
    assert rows(got) == [
        ("Canada", "/home", 3), ("Canada", "/docs", 1),
        ("United States", "/Zed?q=1", 1), ("United States", "/diff?r=1,2", 1), ("United States", "/home", 1),
        ("Unknown Location", "/docs", 1),
    ]


def test_hosts_per_country_and_kept_url(spark):
    got = reports.country_url_count(log_df(spark, SMALL_LOG), lookup_df(spark, SMALL_LOOKUP), per_host=True)
    assert rows(got) == [
        ("Canada", "/docs", 1), ("Canada", "/home", 1), ("United States", "/Zed?q=1", 1), ("Unknown Location", "/docs", 1),
    ]


def test_countries_per_url(spark):
    got = reports.url_country_list(log_df(spark, SMALL_LOG), lookup_df(spark, SMALL_LOOKUP))
    assert rows(got) == [
        ("/Zed?q=1", "United States"), ("/diff?r=1,2", "United States"),
        ("/docs", "Canada, Unknown Location"), ("/home", "Canada, United States"),
    ]


def test_countries_per_kept_url(spark):
    got = reports.url_country_list(log_df(spark, SMALL_LOG), lookup_df(spark, SMALL_LOOKUP), per_host=True)
    assert rows(got) == [("/Zed?q=1", "United States"), ("/docs", "Canada, Unknown Location"), ("/home", "Canada")]


def test_no_matching_host_gives_empty_reports_with_schema(spark):
    log = log_df(spark, [(1, "zz", "/a")])
    lookup = lookup_df(spark, ["a,Canada"])
    r1 = reports.country_request_count(log, lookup)
    r4 = reports.url_country_list(log, lookup)
    assert r1.count() == 0 and r1.columns == ["country", "n"]
    assert r4.count() == 0 and r4.columns == ["url", "countries"]


def test_results_do_not_depend_on_partitioning(spark):
    log = log_df(spark, SMALL_LOG * 3)
    lookup = lookup_df(spark, SMALL_LOOKUP)
    base = rows(reports.country_url_count(log, lookup))
    assert rows(reports.country_url_count(log.repartition(7), lookup.repartition(3))) == base
