"""Single steps of the report pipelines, each runnable on its own.

These expose the intermediate tables the reports are built from: raw lines,
request rows, the cleaned and deduplicated lookup, the joins, the
aggregations and the report orderings with explicit positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.jobs.sql import LOG_LOOKUP_CTES
from weblens.jobs.tables import access_log, host_lookup
from weblens.operators import aggregate, join, lookup, order, parse
from weblens.plans import reports
from weblens.sources.lines import scan_host_country as strip_lookup_bom

SCAN_ACCESS_LOG_SQL = "SELECT line FROM access_log"
SCAN_HOST_COUNTRY_SQL = (
    "SELECT CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line FROM host_lookup"
)
EXTRACT_HOST_SQL = LOG_LOOKUP_CTES + "SELECT log_file, byte_offset, host FROM requests"
EXTRACT_HOST_URL_SQL = LOG_LOOKUP_CTES + "SELECT log_file, byte_offset, host, url FROM requests"
CLEAN_HOST_COUNTRY_SQL = LOG_LOOKUP_CTES + "SELECT host, country FROM cleaned"
DROP_COMMA_URLS_SQL = LOG_LOOKUP_CTES + (
    "SELECT log_file, byte_offset, host, url FROM requests WHERE url IS NOT NULL AND NOT contains(url, ',')"
)
JOIN_REQUESTS_COUNTRY_SQL = LOG_LOOKUP_CTES + "SELECT log_file, byte_offset, host, url, country FROM matched"
JOIN_HOST_COUNTS_SQL = LOG_LOOKUP_CTES + "SELECT host, country, count(*) AS n FROM matched GROUP BY host, country"
JOIN_HOST_ONE_URL_SQL = LOG_LOOKUP_CTES + "SELECT host, url, country FROM per_host"
REQUESTS_PER_HOST_SQL = LOG_LOOKUP_CTES + "SELECT host, count(*) AS n FROM requests GROUP BY host"
ONE_COUNTRY_PER_HOST_SQL = LOG_LOOKUP_CTES + "SELECT host, country FROM hosts"
ONE_URL_PER_HOST_SQL = LOG_LOOKUP_CTES + "SELECT host, url FROM one_url"
SUM_BY_COUNTRY_SQL = LOG_LOOKUP_CTES + "SELECT country, n FROM by_country"
COUNT_BY_COUNTRY_URL_SQL = LOG_LOOKUP_CTES + "SELECT country, url, n FROM by_country_url"
DISTINCT_URL_COUNTRY_SQL = LOG_LOOKUP_CTES + "SELECT DISTINCT url, country FROM matched WHERE url IS NOT NULL"
COUNTRIES_PER_URL_SQL = LOG_LOOKUP_CTES + "SELECT url, countries FROM by_url"
SORT_BY_COUNT_SQL = LOG_LOOKUP_CTES + (
    "SELECT country, n, row_number() OVER (ORDER BY n DESC, country) AS pos FROM by_country"
)
SORT_BY_COUNTRY_COUNT_SQL = LOG_LOOKUP_CTES + (
    "SELECT country, url, n, row_number() OVER (ORDER BY country, n DESC, url) AS pos FROM by_country_url"
)
SORT_BY_URL_SQL = LOG_LOOKUP_CTES + "SELECT url, countries, row_number() OVER (ORDER BY url) AS pos FROM by_url"


def scan_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access log as raw text lines."""
    return access_log(spark, tables_dir).select("line")


def scan_host_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup as raw text lines, byte-order mark removed, unparsed."""
    return strip_lookup_bom(host_lookup(spark, tables_dir))


def extract_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client host of every log line."""
    return parse.extract_host(access_log(spark, tables_dir)).select("log_file", "byte_offset", "host")


def extract_host_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request table: host and URL of every log line."""
    return parse.extract_host_url(access_log(spark, tables_dir)).select("log_file", "byte_offset", "host", "url")


def clean_host_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ``(host, country)`` pairs of the two-field lookup lines."""
    return lookup.clean_host_country(host_lookup(spark, tables_dir))


def drop_comma_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with a URL that holds no comma."""
    requests = parse.extract_host_url(access_log(spark, tables_dir))
    return parse.drop_comma_urls(requests).select("log_file", "byte_offset", "host", "url")


def join_requests_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matched request with its country."""
    requests = parse.extract_host_url(access_log(spark, tables_dir)).drop("line")
    joined = join.join_requests_country(requests, join.pinned_hosts(host_lookup(spark, tables_dir)))
    return joined.select("log_file", "byte_offset", "host", "url", "country")


def join_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched host: country and number of log lines."""
    labelled = reports.labelled_host_counts(access_log(spark, tables_dir), host_lookup(spark, tables_dir))
    return labelled.select("host", "country", "n")


def join_host_one_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matched host's kept URL with its country."""
    visits = reports.kept_url_visits(access_log(spark, tables_dir), host_lookup(spark, tables_dir))
    return visits.select("host", "url", "country")


def requests_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines per client host, matched or not."""
    return join.host_counts(parse.extract_host(access_log(spark, tables_dir)))


def one_country_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup deduplicated to one country per host."""
    return lookup.host_country(host_lookup(spark, tables_dir))


def one_url_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's URL from its last usable line."""
    return aggregate.one_url_per_host(parse.extract_host_url(access_log(spark, tables_dir)))


def sum_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched lines per country, from per-host counts, unordered."""
    return reports.requests_by_country(access_log(spark, tables_dir), host_lookup(spark, tables_dir))


def count_by_country_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched requests per country and URL, unordered."""
    return reports.country_url_counts(access_log(spark, tables_dir), host_lookup(spark, tables_dir))


def distinct_url_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ``(url, country)`` pair of matched requests."""
    visits = reports.url_visits(access_log(spark, tables_dir), host_lookup(spark, tables_dir))
    return aggregate.distinct_url_country(visits)


def countries_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL, its sorted visiting countries, unordered."""
    return reports.url_countries(access_log(spark, tables_dir), host_lookup(spark, tables_dir))


def sort_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country counts in report order with positions."""
    counts = reports.requests_by_country(access_log(spark, tables_dir), host_lookup(spark, tables_dir))
    return order.with_position(order.sort_by_count(counts))


def sort_by_country_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country URL counts in report order with positions."""
    counts = reports.country_url_counts(access_log(spark, tables_dir), host_lookup(spark, tables_dir))
    return order.with_position(order.sort_by_country_count(counts))


def sort_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-URL country lists in URL order with positions."""
    lists = reports.url_countries(access_log(spark, tables_dir), host_lookup(spark, tables_dir))
    return order.with_position(order.sort_by_url(lists))
