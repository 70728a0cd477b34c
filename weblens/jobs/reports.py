"""The reports and the analyses built around them, over landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.jobs.sql import CLF_CTE, LOG_LOOKUP_CTES
from weblens.jobs.tables import access_log, host_lookup
from weblens.plans import analyses, reports, traffic

COUNTRY_REQUEST_COUNT_SQL = LOG_LOOKUP_CTES + "SELECT country, n FROM by_country ORDER BY n DESC, country"
COUNTRY_URL_COUNT_SQL = LOG_LOOKUP_CTES + (
    "SELECT country, url, n FROM by_country_url ORDER BY country, n DESC, url"
)
COUNTRY_URL_COUNT_PER_HOST_SQL = LOG_LOOKUP_CTES + (
    "SELECT country, url, count(*) AS n FROM per_host GROUP BY country, url ORDER BY country, n DESC, url"
)
URL_COUNTRY_LIST_SQL = LOG_LOOKUP_CTES + "SELECT url, countries FROM by_url ORDER BY url"
URL_COUNTRY_LIST_PER_HOST_SQL = LOG_LOOKUP_CTES + (
    "SELECT url, string_agg(DISTINCT country, ', ' ORDER BY country) AS countries "
    "FROM per_host GROUP BY url ORDER BY url"
)
COUNTRY_REQUEST_SHARE_SQL = LOG_LOOKUP_CTES + (
    "SELECT country, n, n / (SELECT sum(n) FROM by_country) AS share FROM by_country ORDER BY n DESC, country"
)
TOP_URLS_PER_COUNTRY_SQL = LOG_LOOKUP_CTES + (
    "SELECT country, CAST(pos AS INTEGER) AS pos, url, n FROM ("
    " SELECT country, url, n, row_number() OVER (PARTITION BY country ORDER BY n DESC, url) AS pos"
    " FROM by_country_url) WHERE pos <= 10"
)
TOP_HOSTS_SQL = LOG_LOOKUP_CTES + (
    "SELECT CAST(pos AS INTEGER) AS pos, c.host, c.n, h.country FROM ("
    " SELECT host, n, row_number() OVER (ORDER BY n DESC, host) AS pos"
    " FROM (SELECT host, count(*) AS n FROM requests GROUP BY host)) c"
    " LEFT JOIN hosts h ON c.host = h.host WHERE pos <= 20 ORDER BY pos"
)
HOSTS_PER_COUNTRY_SQL = LOG_LOOKUP_CTES + (
    "SELECT country, count(DISTINCT host) AS hosts, count(*) AS n, count(*) / count(DISTINCT host) AS per_host"
    " FROM matched GROUP BY country"
)
DISTINCT_URLS_PER_COUNTRY_SQL = LOG_LOOKUP_CTES + (
    "SELECT country, count(DISTINCT url) AS urls FROM matched WHERE url IS NOT NULL GROUP BY country"
)
COUNTRY_COUNT_PER_URL_SQL = LOG_LOOKUP_CTES + (
    "SELECT url, count(DISTINCT country) AS countries FROM matched WHERE url IS NOT NULL GROUP BY url"
)
URL_REQUEST_COUNT_SQL = LOG_LOOKUP_CTES + (
    "SELECT url, count(*) AS n FROM requests WHERE url IS NOT NULL GROUP BY url ORDER BY n DESC, url"
)
COUNTRY_REQUEST_COUNT_DAILY_SQL = LOG_LOOKUP_CTES + "," + CLF_CTE + (
    "SELECT h.country, CAST(c.ts AS DATE) AS req_day, count(*) AS n"
    " FROM clf c JOIN hosts h ON split_part(c.line, ' ', 1) = h.host"
    " WHERE c.ts IS NOT NULL GROUP BY ALL"
)
HOST_ACTIVITY_SPAN_SQL = LOG_LOOKUP_CTES + "," + CLF_CTE + (
    "SELECT h.host, h.country, count(*) AS n, min(c.ts) AS first_ts, max(c.ts) AS last_ts"
    " FROM clf c JOIN hosts h ON split_part(c.line, ' ', 1) = h.host"
    " WHERE c.ts IS NOT NULL GROUP BY ALL"
)
LOOKUP_LABEL_INVENTORY_SQL = LOG_LOOKUP_CTES + "SELECT country, count(*) AS hosts FROM hosts GROUP BY country"
REPORT_RECONCILIATION_SQL = LOG_LOOKUP_CTES + """,
kept AS (SELECT country, count(*) AS kept_hosts FROM per_host GROUP BY country),
base AS (SELECT country, count(*) AS requests, count(url) AS url_requests, count(DISTINCT host) AS hosts,
                count(DISTINCT url) AS urls FROM matched GROUP BY country)
SELECT b.country, b.requests, b.url_requests, b.hosts, coalesce(k.kept_hosts, 0) AS kept_hosts, b.urls, true AS ok
FROM base b LEFT JOIN kept k USING (country)
"""
COUNTRY_ERROR_RATE_DAILY_SQL = LOG_LOOKUP_CTES + "," + CLF_CTE + """,
daily AS (SELECT h.country, CAST(c.ts AS DATE) AS req_day, count(*) AS n,
    count(*) FILTER (WHERE TRY_CAST(m.status AS INTEGER) BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (WHERE TRY_CAST(m.status AS INTEGER) BETWEEN 500 AND 599) AS server_errors
  FROM clf c JOIN hosts h ON split_part(c.line, ' ', 1) = h.host
  WHERE c.ts IS NOT NULL AND m.host <> '' GROUP BY ALL)
SELECT *, (client_errors + server_errors) / n AS error_share FROM daily
"""
COUNTRY_TRAFFIC_PROFILE_SQL = LOG_LOOKUP_CTES + "," + CLF_CTE + (
    "SELECT h.country, count(*) AS parsed_lines,"
    " coalesce(sum(CASE WHEN m.bytes <> '-' THEN TRY_CAST(m.bytes AS BIGINT) END), 0) AS bytes,"
    " count(*) FILTER (WHERE TRY_CAST(m.status AS INTEGER) BETWEEN 400 AND 499) AS client_errors,"
    " count(*) FILTER (WHERE TRY_CAST(m.status AS INTEGER) >= 500) AS server_errors"
    " FROM clf c JOIN hosts h ON split_part(c.line, ' ', 1) = h.host"
    " WHERE c.ts IS NOT NULL AND m.host <> '' GROUP BY h.country"
)

TRAFFIC_SUBTOTALS_SQL = LOG_LOOKUP_CTES + "," + CLF_CTE + """,
lines AS (
  SELECT DISTINCT log_file, byte_offset, m.host AS host, split_part(log_file, '/', 1) AS server, ts::DATE AS req_day,
         CAST(m.status[1] AS INT) AS status_class, coalesce(TRY_CAST(m.bytes AS BIGINT), 0) AS bytes
  FROM clf WHERE m.host <> '' AND ts IS NOT NULL)
SELECT concat_ws(',', CASE WHEN GROUPING(country) = 0 THEN 'country' END, CASE WHEN GROUPING(server) = 0 THEN 'server' END,
                 CASE WHEN GROUPING(req_day) = 0 THEN 'req_day' END, CASE WHEN GROUPING(status_class) = 0 THEN 'status_class' END) AS level,
       country, server, req_day, status_class, count(*) AS n, CAST(sum(bytes) AS BIGINT) AS bytes
FROM lines LEFT JOIN hosts USING (host) GROUP BY CUBE (country, server, req_day, status_class)
"""


def _tables(spark: SparkSession, tables_dir: str):
    return access_log(spark, tables_dir), host_lookup(spark, tables_dir)


def country_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1: matched lines per country, largest first."""
    return reports.country_request_count(*_tables(spark, tables_dir))


def country_url_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2: matched requests per country and URL."""
    return reports.country_url_count(*_tables(spark, tables_dir))


def country_url_count_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2, one-URL-per-host variant: hosts per country and kept URL."""
    return reports.country_url_count(*_tables(spark, tables_dir), per_host=True)


def url_country_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3: per URL, its sorted visiting countries."""
    return reports.url_country_list(*_tables(spark, tables_dir))


def url_country_list_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3, one-URL-per-host variant."""
    return reports.url_country_list(*_tables(spark, tables_dir), per_host=True)


def country_request_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per country with each country's share."""
    return analyses.country_request_share(*_tables(spark, tables_dir))


def top_urls_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested URLs of each country."""
    return analyses.top_urls_per_country(*_tables(spark, tables_dir))


def top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest client hosts with their country where known."""
    return analyses.top_hosts(*_tables(spark, tables_dir))


def hosts_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: hosts, lines and lines per host."""
    return analyses.hosts_per_country(*_tables(spark, tables_dir))


def distinct_urls_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, its number of distinct URLs."""
    return analyses.distinct_urls_per_country(*_tables(spark, tables_dir))


def country_count_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL, its number of distinct countries."""
    return analyses.country_count_per_url(*_tables(spark, tables_dir))


def url_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per URL over the whole log."""
    return analyses.url_request_count(access_log(spark, tables_dir))


def country_request_count_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched lines per country and UTC day."""
    return analyses.country_request_count_daily(*_tables(spark, tables_dir))


def host_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched host: country, timed lines, first and last request."""
    return analyses.host_activity_span(*_tables(spark, tables_dir))


def lookup_label_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country labels of the cleaned lookup with their host counts."""
    return analyses.lookup_label_inventory(host_lookup(spark, tables_dir))


def approx_hosts_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hosts per country."""
    return analyses.approx_hosts_per_country(*_tables(spark, tables_dir))


def approx_urls_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct URLs per country."""
    return analyses.approx_urls_per_country(*_tables(spark, tables_dir))


def approx_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs with at least 0.5% of requests, with estimated counts."""
    return analyses.approx_top_urls(access_log(spark, tables_dir))


def approx_requests_per_host_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, approximate p50/p90/p99 of lines per host."""
    return analyses.approx_requests_per_host_quantiles(*_tables(spark, tables_dir))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, whether the reports agree with each other and with the log."""
    return analyses.report_reconciliation(*_tables(spark, tables_dir))


def country_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: parsed lines, bytes served, client and server errors."""
    return analyses.country_traffic_profile(*_tables(spark, tables_dir))


def country_error_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and UTC day, the share of requests answered with an error."""
    return analyses.country_error_rate_daily(*_tables(spark, tables_dir))


def traffic_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes by country, server, day and status class, with all subtotals."""
    return traffic.traffic_subtotals(*_tables(spark, tables_dir))
