"""Streaming jobs over the landed log table, run until all present rows are processed.

Each job reads ``access_log`` as a stream, keeps its state and checkpoint in
a new folder below the session's work root, and returns the result table
once every row that is present has been processed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weblens.jobs import delivery, quality, reports
from weblens.jobs.sql import CLF_CTE, LOG_LOOKUP_CTES
from weblens.jobs.tables import host_lookup
from weblens.plans.incremental import LineStore
from weblens.sources.files import fresh_path
from weblens.streaming import reports as streams

STREAM_COUNTRY_REQUEST_COUNT_SQL = reports.COUNTRY_REQUEST_COUNT_SQL
STREAM_COUNTRY_URL_COUNT_SQL = reports.COUNTRY_URL_COUNT_SQL
STREAM_URL_COUNTRY_LIST_SQL = reports.URL_COUNTRY_LIST_SQL
STREAM_UNMATCHED_HOSTS_SQL = quality.UNMATCHED_HOSTS_SQL
STREAM_INGEST_ACCESS_LOG_SQL = delivery.INGEST_ACCESS_LOG_SQL
STREAM_COUNTRY_URL_COUNT_PER_HOST_SQL = reports.COUNTRY_URL_COUNT_PER_HOST_SQL
STREAM_HOURLY_COUNTRY_REQUESTS_SQL = LOG_LOOKUP_CTES + "," + CLF_CTE + (
    "SELECT h.country, date_trunc('hour', c.ts) AS hour_start, count(*) AS n"
    " FROM clf c JOIN hosts h ON split_part(c.line, ' ', 1) = h.host"
    " WHERE c.ts IS NOT NULL GROUP BY ALL"
)


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.log_stream(spark, f"{tables_dir.rstrip('/')}/access_log.parquet")


def _run(spark: SparkSession, tables_dir: str, name: str,
         start: Callable[[DataFrame, DataFrame, str], object]) -> DataFrame:
    root = fresh_path(spark, f"stream-{name}")
    stream = _log_stream(spark, tables_dir)
    query = start(stream, host_lookup(spark, tables_dir), root)
    query.awaitTermination()
    return streams.current(spark, root)


def stream_country_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per country, kept current as lines arrive."""
    return _run(spark, tables_dir, "country_request_count", streams.country_request_count)


def stream_country_url_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per country and URL, kept current as lines arrive."""
    return _run(spark, tables_dir, "country_url_count", streams.country_url_count)


def stream_url_country_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URL's sorted visiting countries, kept current as lines arrive."""
    return _run(spark, tables_dir, "url_country_list", streams.url_country_list)


def stream_unmatched_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts unknown to the lookup with line counts, kept current as lines arrive."""
    return _run(spark, tables_dir, "unmatched_hosts", streams.unmatched_hosts)


def stream_hourly_country_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched lines per country and UTC hour, late lines in their own hour."""
    return _run(spark, tables_dir, "hourly_country_requests", streams.hourly_country_requests)


def stream_hourly_country_requests_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests per country, final once a two-hour event-time delay has passed."""
    return _run(spark, tables_dir, "hourly_watermark", streams.hourly_country_requests_with_watermark)


def stream_country_url_count_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts per country and kept URL, moving hosts as later lines arrive."""
    return _run(spark, tables_dir, "country_url_count_per_host", streams.country_url_count_per_host)


def stream_ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving lines appended to a line table, each file position once."""
    root = fresh_path(spark, "stream-ingest")
    stream = _log_stream(spark, tables_dir)
    streams.ingest_lines(stream, root).awaitTermination()
    return LineStore(spark, f"{root}/lines").read().select("log_file", "byte_offset", "line")
