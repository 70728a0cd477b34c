"""Delivery-side jobs: ingesting log files once per position, building the
lookup table, and keeping report tables current as files arrive.

State is kept below the session's work root (``spark.checkpoint.dir``); each
job run here starts from a new, empty state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.jobs.sql import LOG_LOOKUP_CTES
from weblens.jobs.tables import access_log, host_lookup, log_files
from weblens.operators.lookup import host_country, rejected_lookup_lines
from weblens.plans.incremental import LineStore, backfill
from weblens.sources.files import fresh_path
from weblens.sources.store import VersionedTable

INGEST_ACCESS_LOG_SQL = "SELECT DISTINCT log_file, byte_offset, line FROM access_log"
BUILD_HOST_COUNTRY_TABLE_SQL = LOG_LOOKUP_CTES + "SELECT host, country FROM hosts"
COUNTRY_REQUEST_COUNT_INCREMENTAL_SQL = LOG_LOOKUP_CTES + (
    "SELECT country, count(*) AS n FROM (SELECT DISTINCT log_file, byte_offset, country FROM matched) GROUP BY country"
)
COUNTRY_URL_COUNT_INCREMENTAL_SQL = LOG_LOOKUP_CTES + (
    "SELECT country, url, count(*) AS n FROM (SELECT DISTINCT log_file, byte_offset, url, country FROM matched"
    " WHERE url IS NOT NULL) GROUP BY country, url"
)
URL_COUNTRY_LIST_INCREMENTAL_SQL = LOG_LOOKUP_CTES + "SELECT url, countries FROM by_url"


def build_host_country(spark: SparkSession, lookup: DataFrame, root: str) -> DataFrame:
    """Write the one-country-per-host table and the rejected lines as a new version under ``root``.

    Both tables are replaced together, whole, by each run.
    """
    table = VersionedTable(spark, root)
    version = (table.latest() or 0) + 1
    table.commit(version, {"hosts": host_country(lookup), "rejected": rejected_lookup_lines(lookup)})
    return table.read("hosts", version)


def build_host_country_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean host table (and its side table of rejected lines) from the raw lookup."""
    return build_host_country(spark, host_lookup(spark, tables_dir), fresh_path(spark, "host_country"))


def ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the delivered log into a line table holding each file position once."""
    store = LineStore(spark, fresh_path(spark, "lines"))
    store.ingest(access_log(spark, tables_dir))
    return store.read().select("log_file", "byte_offset", "line")


def _backfill(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return backfill(
        spark,
        fresh_path(spark, f"incremental-{kind}"),
        access_log(spark, tables_dir),
        log_files(spark, tables_dir),
        host_lookup(spark, tables_dir),
        kind,
    )


def country_request_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per country, merged delivery by delivery, each position once."""
    return _backfill(spark, tables_dir, "country_request_count")


def country_url_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per country and URL, merged delivery by delivery, each position once."""
    return _backfill(spark, tables_dir, "country_url_count")


def url_country_list_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries per URL, merged delivery by delivery."""
    return _backfill(spark, tables_dir, "url_country_list")
