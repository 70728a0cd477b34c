"""Watching arriving requests for failures and for visitors who see a page again.

Log files arrive in the order of the days in their names, those of one day in
any order.  When lines of a later day arrive, the days before are complete, and
failures that no missing line can bear on any more are settled: they are written once
and never change.  The requests that may still matter, about a day of page views and
failures, are carried over from batch to batch in a ``VersionedTable``.  A
batch's results and what it carries over become visible together, so
a stream that was stopped goes on from its checkpoint without losing or
repeating a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.functions.clf import file_date
from weblens.plans.failures import RECOVERY, page_views_and_failures, recoveries
from weblens.sources.store import VersionedTable, pinned
from weblens.streaming.reports import start_stream


def error_recovery(stream: DataFrame, root: str, within: int = RECOVERY, available_now: bool = True) -> StreamingQuery:
    """Settle failures as their days become complete; ``settled`` and ``outcomes`` read them."""
    table = VersionedTable(stream.sparkSession, f"{root}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if table.has(version):
            return
        previous = table.latest(below=version)
        arrived = page_views_and_failures(batch).withColumn("day", file_date("log_file"))
        if previous is not None:
            arrived = arrived.unionByName(table.read("open", previous)).distinct()  # files may arrive again
        requests = pinned(arrived, "open-requests")
        complete = F.unix_seconds(requests.agg(F.max("day").cast("timestamp")).scalar())
        settled = F.coalesce(F.unix_seconds("ts") + within < complete, F.lit(False))
        # Page views are needed for as long as a failure up to ``within`` seconds before them is open.
        table.commit(version, {"settled": recoveries(requests.drop("day"), within).where(settled), "open": requests.where(~settled)})

    return start_stream(stream, handle, f"{root}/checkpoint", available_now)


def settled(spark: SparkSession, root: str) -> DataFrame | None:
    """The failures whose outcome can no longer change."""
    table = VersionedTable(spark, f"{root}/table")
    paths = [table.path(version, "settled") for version in table.versions()]
    return spark.read.parquet(*paths) if paths else None


def outcomes(spark: SparkSession, root: str, within: int = RECOVERY) -> DataFrame | None:
    """All failures so far: the settled ones, and the others as if no more lines came."""
    waiting = VersionedTable(spark, f"{root}/table").read("open")
    return None if waiting is None else settled(spark, root).unionByName(recoveries(waiting.drop("day"), within))
