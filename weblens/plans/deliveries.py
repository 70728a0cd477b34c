"""Telling of log files that are not complete before reports count them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.operators.quality import delivery_status
from weblens.sources.store import VersionedTable


def report_incomplete(root: str, status: DataFrame) -> int:
    """Store the log files whose ``status`` is not complete under ``root``, warn of them, and return their number."""
    table = VersionedTable(status.sparkSession, f"{root}/incomplete")
    version = (table.latest() or 0) + 1
    table.commit(version, {"files": status.where(F.col("status") != "complete")})
    found = table.read("files", version).count()
    if found:
        logging.getLogger(__name__).warning("%d log files are not complete; see %s", found, table.path(version, "files"))
    return found


def status_before_report(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The status of each log file that a report is about to read.

    Lines of a line table count once for each position, those of text files as they
    stand.  Text files go by the last two parts of their path, ``<server>/<file>``, as in the manifest.
    """
    if "byte_offset" in lines.columns:
        received = lines.select("log_file", "byte_offset").distinct().groupBy("log_file")
    else:
        received = lines.groupBy(F.substring_index("log_file", "/", -2).alias("log_file"))
    return delivery_status(received.agg(F.count("*").alias("received_lines")), manifest)
