"""Data-quality checks: what the reports lose, and whether deliveries are whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.clf import file_date, local_bracket_date
from weblens.functions.logline import ascii_lower, is_blank_line


def unmatched_hosts(counts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per-host counts of hosts the lookup does not list (exact comparison)."""
    return counts.join(hosts.select("host"), "host", "left_anti")


def unused_lookup_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """Lookup hosts that no log line comes from."""
    return hosts.join(counts.select("host"), "host", "left_anti")


def case_mismatched_hosts(counts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Unmatched log hosts equal to a lookup host once ASCII letters are lower-cased.

    Both sides are reduced to one row per distinct host before the join on
    the folded name, so a busy host is a single row.
    """
    missing = unmatched_hosts(counts, hosts).withColumn("_folded", ascii_lower("host"))
    folded_lookup = hosts.select(
        F.col("host").alias("lookup_host"), "country", ascii_lower("host").alias("_folded")
    )
    return missing.join(folded_lookup, "_folded", "inner").select("host", "lookup_host", "country", "n")


def coverage_summary(per_host: DataFrame, hosts: DataFrame) -> DataFrame:
    """One-row usage summary from per-host line statistics and the lookup.

    ``per_host`` holds ``host, n, blank, no_url, comma_url``.  A full outer
    join on host puts log hosts and lookup hosts side by side, so a single
    global aggregate yields every figure.
    """
    both = per_host.withColumn("_in_log", F.lit(True)).join(
        hosts.select("host").withColumn("_in_lookup", F.lit(True)), "host", "full_outer"
    )
    in_log = F.col("_in_log").isNotNull()
    in_lookup = F.col("_in_lookup").isNotNull()
    matched = in_log & in_lookup
    return both.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("blank"), F.lit(0)).cast("bigint").alias("blank_lines"),
        F.coalesce(F.sum("no_url"), F.lit(0)).cast("bigint").alias("no_url_lines"),
        F.coalesce(F.sum("comma_url"), F.lit(0)).cast("bigint").alias("comma_url_lines"),
        F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).cast("bigint").alias("matched_lines"),
        F.count_if(in_log).cast("bigint").alias("log_hosts"),
        F.count_if(matched).cast("bigint").alias("matched_hosts"),
        F.count_if(in_lookup).cast("bigint").alias("lookup_hosts"),
    )


def per_host_line_stats(requests: DataFrame) -> DataFrame:
    """Per host: lines, blank lines, lines without URL and lines whose URL holds a comma."""
    return requests.groupBy("host").agg(
        F.count("*").alias("n"),
        F.count_if(is_blank_line("line")).alias("blank"),
        F.count_if(F.col("url").isNull()).alias("no_url"),
        F.count_if(F.col("url").contains(",")).alias("comma_url"),
    )


def late_lines_per_file(lines: DataFrame) -> DataFrame:
    """Per log file: positions, dated positions, and those dated before or after the file's day.

    The date is taken on the map side, positions are deduplicated on
    ``(log_file, byte_offset)`` (spreading even a huge file over all tasks),
    and the per-file totals are then partially aggregated.
    """
    dated = lines.select(
        "log_file", "byte_offset", local_bracket_date("line").alias("line_date")
    ).distinct()
    day = file_date("log_file")
    return dated.groupBy("log_file").agg(
        F.count("*").alias("lines"),
        F.count("line_date").alias("dated_lines"),
        F.count_if(F.col("line_date") < day).alias("late_lines"),
        F.count_if(F.col("line_date") > day).alias("early_lines"),
    )


def validate_log_deliveries(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare delivered lines per log file with the delivery manifest and label each file."""
    received = (
        lines.select("log_file", "byte_offset").distinct()
        .groupBy("log_file").agg(F.count("*").alias("received_lines"))
    )
    return delivery_status(received, manifest)


def delivery_status(received: DataFrame, manifest: DataFrame) -> DataFrame:
    """Label each log file of either table; ``received`` has its positions as ``log_file, received_lines``."""
    declared = manifest.groupBy("log_file").agg(
        F.count("*").alias("deliveries"), F.max("line_count").alias("declared_lines")
    )
    both = declared.join(received, "log_file", "full_outer")
    deliveries = F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint")
    got = F.coalesce(F.col("received_lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(deliveries == 0, "unlisted")
        .when(F.col("declared_lines").isNull(), "unreported")
        .when(got == 0, "missing")
        .when(got < F.col("declared_lines"), "short")
        .when(got > F.col("declared_lines"), "excess")
        .otherwise("complete")
    )
    return both.select(
        "log_file",
        deliveries.alias("deliveries"),
        F.col("declared_lines").cast("bigint").alias("declared_lines"),
        got.alias("received_lines"),
        status.alias("status"),
    )
