"""Jobs over one small log with dirty lines, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from weblens.jobs import quality, reports, steps, streams
from tests.fixtures import LOG_SCHEMA, lookup_df

DAY2, DAY3 = "s1/access.log-20260302", "s1/access.log-20260303"


def request(host: str, day: int, time: str, url: str, status: int = 200, size: str = "5") -> str:
    return f'{host} - - [{day:02}/Mar/2026:{time} +0000] "GET {url} HTTP/1.1" {status} {size}'


#: Host c has a line cut short, A differs from a in case only, x is in no lookup, and one line came a day late.
LOG = {
    DAY2: [
        request("a", 2, "10:00:00", "/home"), request("a", 2, "10:00:01", "/home", 404, "7"), request("a", 2, "23:59:59", "/docs"),
        request("b", 2, "11:00:00", "/home"), request("A", 2, "12:00:00", "/home"), "c cut", "",
    ],
    DAY3: [request("a", 2, "23:59:58", "/late?x=1,2"), request("x", 3, "00:00:00", "/home"), request("c", 3, "01:00:00", "/docs", 500, "-")],
}
#: Host c has two labels, d sends nothing, and two lines do not give a host and a country.
LOOKUP = ["a,Canada", " b ,Canada,", "c,Peru", "c,Chile", "d,France", "bad", "e,X,Y"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(file, 100 * i, line) for file, lines in LOG.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/access_log.parquet")
    lookup_df(spark, LOOKUP).coalesce(1).write.parquet(f"{folder}/host_lookup.parquet")
    return folder


def hour(day: int, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second)


#: For each job, the columns to compare and their rows.
EXPECTED = {
    quality.late_lines_per_file: ("log_file lines dated_lines late_lines early_lines", [(DAY2, 7, 5, 0, 0), (DAY3, 3, 3, 1, 0)]),
    quality.case_mismatched_hosts: ("host lookup_host country n", [("A", "a", "Canada", 1)]),
    quality.match_coverage_summary: (
        "lines blank_lines no_url_lines comma_url_lines matched_lines log_hosts matched_hosts lookup_hosts", [(10, 1, 2, 1, 7, 6, 3, 4)]
    ),
    quality.unmatched_hosts: ("host n", [("", 1), ("A", 1), ("x", 1)]),
    quality.unused_lookup_hosts: ("host country", [("d", "France")]),
    quality.conflicting_lookup_hosts: ("host countries chosen", [("c", "Chile, Peru", "Peru")]),
    reports.top_hosts: (
        "pos host n country",
        [(1, "a", 4, "Canada"), (2, "c", 2, "Peru"), (3, "", 1, None), (4, "A", 1, None), (5, "b", 1, "Canada"), (6, "x", 1, None)],
    ),
    reports.host_activity_span: (
        "host country n first_ts last_ts",
        [("a", "Canada", 4, hour(2, 10), hour(2, 23, 59, 59)), ("b", "Canada", 1, hour(2, 11), hour(2, 11)), ("c", "Peru", 1, hour(3, 1), hour(3, 1))],
    ),
    reports.country_request_count_daily: ("country req_day n", [("Canada", dt.date(2026, 3, 2), 5), ("Peru", dt.date(2026, 3, 3), 1)]),
    reports.hosts_per_country: ("country hosts n per_host", [("Canada", 2, 5, 2.5), ("Peru", 1, 2, 2.0)]),
    reports.country_request_share: ("country n share", [("Canada", 5, 5 / 7), ("Peru", 2, 2 / 7)]),
    reports.country_count_per_url: ("url countries", [("/home", 1), ("/docs", 2), ("/late?x=1,2", 1)]),
    reports.distinct_urls_per_country: ("country urls", [("Canada", 3), ("Peru", 1)]),
    reports.url_request_count: ("url n", [("/home", 5), ("/docs", 2), ("/late?x=1,2", 1)]),
    reports.lookup_label_inventory: ("country hosts", [("Canada", 2), ("France", 1), ("Peru", 1)]),
    reports.report_reconciliation: (
        "country requests url_requests hosts kept_hosts urls ok", [("Canada", 5, 5, 2, 2, 3, True), ("Peru", 2, 1, 1, 1, 1, True)]
    ),
    reports.country_traffic_profile: ("country parsed_lines bytes client_errors server_errors", [("Canada", 5, 27, 1, 0), ("Peru", 1, 0, 0, 1)]),
    reports.country_error_rate_daily: (
        "country req_day n client_errors server_errors error_share",
        [("Canada", dt.date(2026, 3, 2), 5, 1, 0, 0.2), ("Peru", dt.date(2026, 3, 3), 1, 0, 1, 1.0)],
    ),
    reports.top_urls_per_country: (
        "country pos url n", [("Canada", 1, "/home", 3), ("Canada", 2, "/docs", 1), ("Canada", 3, "/late?x=1,2", 1), ("Peru", 1, "/docs", 1)]
    ),
    steps.sort_by_count: ("pos country n", [(1, "Canada", 5), (2, "Peru", 2)]),
    steps.sort_by_country_count: (
        "pos country url n", [(1, "Canada", "/home", 3), (2, "Canada", "/docs", 1), (3, "Canada", "/late?x=1,2", 1), (4, "Peru", "/docs", 1)]
    ),
    steps.sort_by_url: ("pos url countries", [(1, "/docs", "Canada, Peru"), (2, "/home", "Canada"), (3, "/late?x=1,2", "Canada")]),
    streams.stream_hourly_country_requests: (
        "country hour_start n", [("Canada", hour(2, 10), 2), ("Canada", hour(2, 11), 1), ("Canada", hour(2, 23), 2), ("Peru", hour(3, 1), 1)]
    ),
    streams.stream_unmatched_hosts: ("host n", [("", 1), ("A", 1), ("x", 1)]),
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_by_hand(spark, tables, job):
    columns, rows = EXPECTED[job]
    found = job(spark, tables).select(*columns.split()).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(rows, key=repr)
