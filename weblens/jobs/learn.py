"""Learned host labels over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.jobs.tables import access_log, host_lookup, visit_log
from weblens.plans import learn


def infer_host_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested countries for unlisted or Unknown Location log hosts."""
    return learn.infer_host_country(access_log(spark, tables_dir), host_lookup(spark, tables_dir))


def robot_host_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled hosts that visit the site as hosts labelled Robot do; needs a log with whole visits."""
    return learn.robot_host_detection(visit_log(spark, tables_dir), host_lookup(spark, tables_dir))
