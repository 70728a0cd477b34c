"""Data-quality jobs: what the reports lose and whether deliveries are whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.jobs.sql import CLF_CTE, LOG_LOOKUP_CTES
from weblens.jobs.tables import access_log, host_lookup, log_files
from weblens.operators import lookup, parse, quality
from weblens.operators.join import host_counts
from weblens.sources.store import pinned

UNMATCHED_HOSTS_SQL = LOG_LOOKUP_CTES + (
    "SELECT host, count(*) AS n FROM requests WHERE host NOT IN (SELECT host FROM hosts) GROUP BY host"
)
UNUSED_LOOKUP_HOSTS_SQL = LOG_LOOKUP_CTES + (
    "SELECT host, country FROM hosts WHERE host NOT IN (SELECT host FROM requests)"
)
CONFLICTING_LOOKUP_HOSTS_SQL = LOG_LOOKUP_CTES + (
    "SELECT host, string_agg(DISTINCT country, ', ' ORDER BY country) AS countries, max(country) AS chosen"
    " FROM cleaned GROUP BY host HAVING count(DISTINCT country) >= 2"
)
REJECTED_LOOKUP_LINES_SQL = LOG_LOOKUP_CTES + (
    "SELECT list_file, line, CAST(len(f) AS INTEGER) AS fields FROM lookup_split WHERE len(f) <> 2"
)
CASE_MISMATCHED_HOSTS_SQL = LOG_LOOKUP_CTES + """,
missing AS (SELECT host, count(*) AS n FROM requests WHERE host NOT IN (SELECT host FROM hosts) GROUP BY host)
SELECT m.host, h.host AS lookup_host, h.country, m.n
FROM missing m JOIN hosts h
  ON translate(m.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(h.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""
MATCH_COVERAGE_SUMMARY_SQL = LOG_LOOKUP_CTES + """
SELECT
  (SELECT count(*) FROM requests) AS lines,
  (SELECT count(*) FROM requests WHERE rtrim(line, ' ') = '') AS blank_lines,
  (SELECT count(*) FROM requests WHERE url IS NULL) AS no_url_lines,
  (SELECT count(*) FROM requests WHERE contains(url, ',')) AS comma_url_lines,
  (SELECT count(*) FROM matched) AS matched_lines,
  (SELECT count(DISTINCT host) FROM requests) AS log_hosts,
  (SELECT count(DISTINCT host) FROM matched) AS matched_hosts,
  (SELECT count(*) FROM hosts) AS lookup_hosts
"""
QUARANTINE_BAD_LOG_LINES_SQL = LOG_LOOKUP_CTES + (
    "SELECT log_file, byte_offset, line,"
    " CASE WHEN rtrim(line, ' ') = '' THEN 'blank' ELSE 'short' END AS reason"
    " FROM requests WHERE url IS NULL"
)
LATE_LINES_PER_FILE_SQL = r"""
WITH pos AS (
  SELECT DISTINCT log_file, byte_offset,
    try_strptime(regexp_extract(line,
      '^[^\[]*\[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4})[^\]]*\]', 1), '%d/%b/%Y')::DATE AS d,
    try_strptime(split_part(log_file, '-', -1), '%Y%m%d')::DATE AS fd
  FROM access_log)
SELECT log_file, count(*) AS lines, count(d) AS dated_lines,
       count(*) FILTER (WHERE d < fd) AS late_lines, count(*) FILTER (WHERE d > fd) AS early_lines
FROM pos GROUP BY log_file
"""
VALIDATE_LOG_DELIVERIES_SQL = """
WITH got AS (SELECT log_file, count(DISTINCT byte_offset) AS received_lines FROM access_log GROUP BY log_file),
man AS (SELECT log_file, count(*) AS deliveries, max(line_count) AS declared_lines FROM log_files GROUP BY log_file),
b AS (SELECT coalesce(m.log_file, g.log_file) AS log_file, coalesce(m.deliveries, 0) AS deliveries,
             m.declared_lines, coalesce(g.received_lines, 0) AS received_lines
      FROM man m FULL OUTER JOIN got g ON m.log_file = g.log_file)
SELECT log_file, deliveries, declared_lines, received_lines,
  CASE WHEN deliveries = 0 THEN 'unlisted' WHEN declared_lines IS NULL THEN 'unreported'
       WHEN received_lines = 0 THEN 'missing' WHEN received_lines < declared_lines THEN 'short'
       WHEN received_lines > declared_lines THEN 'excess' ELSE 'complete' END AS status
FROM b
"""
PARSE_ACCESS_LOG_SQL = LOG_LOOKUP_CTES + "," + CLF_CTE + """
SELECT log_file, byte_offset,
  CASE WHEN ok THEN m.host END AS host, CASE WHEN ok THEN m.ident END AS ident,
  CASE WHEN ok THEN m.auth_user END AS auth_user, CASE WHEN ok THEN ts END AS ts,
  CASE WHEN ok THEN m.method END AS method, CASE WHEN ok THEN m.url END AS url,
  CASE WHEN ok THEN m.protocol END AS protocol, CASE WHEN ok THEN TRY_CAST(m.status AS INTEGER) END AS status,
  CASE WHEN ok AND m.bytes <> '-' THEN TRY_CAST(m.bytes AS BIGINT) END AS bytes,
  CASE WHEN ok AND ends_with(rtrim(line, chr(13)), '"') THEN m.referer END AS referer,
  CASE WHEN ok AND ends_with(rtrim(line, chr(13)), '"') THEN m.agent END AS agent,
  ok
FROM (SELECT *, (m.host <> '' AND ts IS NOT NULL) AS ok FROM clf)
"""


def unmatched_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log hosts the lookup does not know, with their line counts."""
    counts = host_counts(parse.extract_host(access_log(spark, tables_dir)))
    return quality.unmatched_hosts(counts, lookup.host_country(host_lookup(spark, tables_dir)))


def unused_lookup_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup hosts no log line comes from, with their country."""
    counts = host_counts(parse.extract_host(access_log(spark, tables_dir)))
    return quality.unused_lookup_hosts(lookup.host_country(host_lookup(spark, tables_dir)), counts)


def conflicting_lookup_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts the lookup gives several countries, and the one the reports use."""
    return lookup.conflicting_lookup_hosts(lookup.clean_host_country(host_lookup(spark, tables_dir)))


def rejected_lookup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup lines that do not give exactly two fields."""
    return lookup.rejected_lookup_lines(host_lookup(spark, tables_dir))


def case_mismatched_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log hosts that miss the lookup only by ASCII letter case."""
    counts = host_counts(parse.extract_host(access_log(spark, tables_dir)))
    return quality.case_mismatched_hosts(counts, lookup.host_country(host_lookup(spark, tables_dir)))


def match_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how much of the log the reports can use."""
    stats = quality.per_host_line_stats(parse.extract_host_url(access_log(spark, tables_dir)))
    return quality.coverage_summary(stats, lookup.host_country(host_lookup(spark, tables_dir)))


def quarantine_bad_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that cannot yield a URL, with the reason, written to a table of their own."""
    return pinned(parse.quarantine_bad_log_lines(access_log(spark, tables_dir)), "quarantined-lines")


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines parsed into Common/Combined Log Format fields."""
    return parse.parse_access_log(access_log(spark, tables_dir)).drop("line")


def late_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, lines dated before or after the file's day."""
    return quality.late_lines_per_file(access_log(spark, tables_dir))


def validate_log_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, delivered lines against the manifest, with a status."""
    return quality.validate_log_deliveries(access_log(spark, tables_dir), log_files(spark, tables_dir))
