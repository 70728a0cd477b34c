"""Turning raw log lines into request rows.

Every operator keeps the columns it is given and adds its own, so position
columns (``log_file``, ``byte_offset``) and any others flow through to later
steps; Catalyst prunes whatever the final projection does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.clf import clf_fields
from weblens.functions.logline import is_blank_line, log_host, log_url

PARSED_COLUMNS = (
    "host", "ident", "auth_user", "ts", "method", "url", "protocol",
    "status", "bytes", "referer", "agent", "ok",
)


def extract_host(lines: DataFrame) -> DataFrame:
    """Add ``host``: token 0 of each line, unvalidated (empty for blank lines)."""
    return lines.withColumn("host", log_host("line"))


def extract_host_url(lines: DataFrame) -> DataFrame:
    """Add ``host`` and ``url`` (token 6, NULL when the line is too short)."""
    return lines.withColumns({"host": log_host("line"), "url": log_url("line")})


def drop_comma_urls(requests: DataFrame) -> DataFrame:
    """Keep requests whose URL exists and holds no comma."""
    return requests.where(F.col("url").isNotNull() & ~F.col("url").contains(","))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Add the Common/Combined Log Format fields and ``ok`` to each line."""
    parsed = lines.withColumn("_clf", clf_fields("line"))
    return parsed.select(
        *[c for c in lines.columns if c not in PARSED_COLUMNS],
        *[F.col(f"_clf.{name}").alias(name) for name in PARSED_COLUMNS],
    )


def with_request_time(requests: DataFrame) -> DataFrame:
    """Add ``ts``, the UTC request time of lines that fit the log format (else NULL)."""
    return requests.withColumn("ts", clf_fields("line")["ts"])


def quarantine_bad_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot yield a URL, with ``reason`` 'blank' or 'short'."""
    return lines.where(log_url("line").isNull()).withColumn(
        "reason", F.when(is_blank_line("line"), F.lit("blank")).otherwise(F.lit("short"))
    )
