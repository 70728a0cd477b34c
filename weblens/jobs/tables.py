"""Loading the landed tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.sources.lines import load_table


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered log lines: ``log_file, byte_offset, line``."""
    return load_table(spark, tables_dir, "access_log").select("log_file", "byte_offset", "line")


def host_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lookup lines: ``list_file, line``."""
    return load_table(spark, tables_dir, "host_lookup").select("list_file", "line")


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery manifest, one row per delivery of a log file."""
    return load_table(spark, tables_dir, "log_files")


def visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered log lines of the site whose visits are analysed: ``log_file, byte_offset, line``."""
    return load_table(spark, tables_dir, "visit_log").select("log_file", "byte_offset", "line")
