"""A SparkSession configured for these jobs.

Adaptive execution re-plans joins from measured sizes, coalesces small
shuffle partitions and splits skewed join partitions; string ordering is
binary UTF-8 and times are shown in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "weblens", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the defaults above plus ``conf`` (dots as '__')."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
