"""Tables made for others, from the landed tables.  Each job starts from a new folder below the work root."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.jobs.sql import LOG_LOOKUP_CTES
from weblens.jobs.tables import access_log, host_lookup, log_files
from weblens.jobs.quality import VALIDATE_LOG_DELIVERIES_SQL as _FILE_STATUS
from weblens.plans import publishing
from weblens.sources.files import fresh_path
from weblens.sources.store import VersionedTable, pinned

#: Lookup files that bring corrections.
CORRECTIONS = ("hosts_manual.csv",)

_DAY = "try_strptime(split_part(log_file, '-', -1), '%Y%m%d')::DATE"
PUBLISH_DAILY_COUNTRY_REPORT_SQL = LOG_LOOKUP_CTES + f""",
status AS ({_FILE_STATUS}),
days AS (SELECT {_DAY} AS log_date, count(*) AS files, count(*) FILTER (WHERE status <> 'complete') AS incomplete_files
         FROM status GROUP BY 1),
counts AS (SELECT day, country, count(*) AS n
           FROM (SELECT DISTINCT {_DAY} AS day, log_file, byte_offset, country FROM matched) GROUP BY day, country)
SELECT log_date, country, coalesce(n, 0) AS n, files, incomplete_files
FROM days LEFT JOIN counts ON log_date IS NOT DISTINCT FROM day
"""
RESTATE_REPORTS_FOR_NEW_LOOKUP_SQL = LOG_LOOKUP_CTES + """,
old AS (
  SELECT host, max(country) AS country FROM (
    SELECT regexp_replace(f[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS host,
           regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS country
    FROM lookup_split WHERE len(f) = 2 AND list_file <> 'hosts_manual.csv') GROUP BY host)
SELECT o.country AS old_country, h.country AS new_country, count(DISTINCT r.host) AS hosts, count(*) AS n
FROM requests r LEFT JOIN old o ON r.host = o.host LEFT JOIN hosts h ON r.host = h.host
WHERE o.country IS DISTINCT FROM h.country GROUP BY o.country, h.country
"""


def publish_daily_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per country and log day, with the number of the day's incomplete files."""
    report = publishing.DailyReport(spark, fresh_path(spark, "daily-report"))
    report.publish(access_log(spark, tables_dir), log_files(spark, tables_dir), host_lookup(spark, tables_dir))
    return report.read()


def restate_reports_for_new_lookup(spark: SparkSession, tables_dir: str, corrections: tuple[str, ...] = CORRECTIONS) -> DataFrame:
    """Hosts and requests that change country with the lookup files that bring corrections."""
    table, lookup = VersionedTable(spark, fresh_path(spark, "restated")), host_lookup(spark, tables_dir)
    before = lookup.where(~F.col("list_file").isin(*corrections))
    return publishing.restate_country_report(table, access_log(spark, tables_dir), before, lookup)


def anonymise_access_log(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The access log without personal data, stored as a table.

    Give the same secret ``key`` to get the same pseudonyms again.  Without one, a
    new key is drawn and forgotten, so that nobody can link them later.
    """
    shareable = publishing.anonymise(access_log(spark, tables_dir), host_lookup(spark, tables_dir), key or secrets.token_bytes(32))
    return pinned(shareable, "shareable-log")
