"""Streaming versions of the reports and checks.

Arriving log lines are read with ``readStream`` from a landing folder (or
any streaming DataFrame with ``log_file, byte_offset, line``).  Every
micro-batch is handled with ``foreachBatch`` as an ordinary batch job, so
it gets adaptive execution and the same skew-safe plans as the batch
reports: lines are counted per host (or per host and URL) before they meet
the lookup.  The batch's changes are added to a ``ChangeTable`` as the step
numbered by the batch id plus one.  A restarted query replays the last
uncommitted batch from its checkpoint; if that batch's step was already
written, the replay is skipped, so no row is lost or counted twice.

The lookup is read whole when a stream starts and pinned with a reliable
checkpoint, so every batch joins against the same table.

``hourly_country_requests_with_watermark`` instead uses Spark's own
event-time watermark: an hour is final once the watermark passes its end,
and lines arriving after that are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.functions.clf import file_date, local_bracket_date
from weblens.operators.lookup import host_country
from weblens.operators.parse import extract_host, with_request_time
from weblens.plans.incremental import KINDS, LineStore
from weblens.sources.changes import ChangeTable
from weblens.sources.files import is_file, list_names, work_root
from weblens.sources.lines import place_lines, text_lines

LOG_LINE_SCHEMA = "log_file string, byte_offset bigint, line string"


def log_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving log lines from Parquet line tables or text files.

    ``path`` is a folder that files arrive in, or a single file.
    """
    if not set("*?[{") & set(path) and is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"  # a stream takes a single file only as a pattern
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return text_lines(reader, path) if fmt == "text" else reader.schema(LOG_LINE_SCHEMA).parquet(path)


def pinned_hosts(lookup: DataFrame) -> DataFrame:
    """The deduplicated lookup, computed once and pinned for the life of a stream."""
    work_root(lookup.sparkSession)
    return host_country(lookup).checkpoint(eager=True)


def start_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                 available_now: bool, output_mode: str = "append") -> StreamingQuery:
    """Run ``handle`` on every batch of a stream, until the input is used up or for good."""

    def placed(batch: DataFrame, batch_id: int) -> None:
        # A text file arrives whole in one batch, so its lines' positions can be worked out there.
        handle(place_lines(batch) if "block_start" in batch.columns else batch, batch_id)

    writer = stream.writeStream.foreachBatch(placed).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _changing_stream(stream: DataFrame, lookup: DataFrame, root: str, kind: str, available_now: bool) -> StreamingQuery:
    hosts = pinned_hosts(lookup)
    table = ChangeTable(stream.sparkSession, f"{root}/{kind}", KINDS[kind].merge)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 > table.last_step():
            table.add(batch_id + 1, KINDS[kind].changes(batch, hosts))

    return start_stream(stream, handle, f"{root}/checkpoint", available_now)


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The result so far of the stream rooted at ``root``."""
    for name in list_names(spark, root):
        if name in KINDS:
            rows = ChangeTable(spark, f"{root}/{name}", KINDS[name].merge).read()
            return None if rows is None else KINDS[name].result(rows)
    return None


def country_request_count(stream: DataFrame, lookup: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Requests per country."""
    return _changing_stream(stream, lookup, root, "country_request_count", available_now)


def country_url_count(stream: DataFrame, lookup: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Requests per country and URL."""
    return _changing_stream(stream, lookup, root, "country_url_count", available_now)


def url_country_list(stream: DataFrame, lookup: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Each URL's sorted visiting countries; lists only grow."""
    return _changing_stream(stream, lookup, root, "url_country_list", available_now)


def unmatched_hosts(stream: DataFrame, lookup: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Log hosts unknown to the lookup with their line counts."""
    return _changing_stream(stream, lookup, root, "unmatched_hosts", available_now)


def hourly_country_requests(stream: DataFrame, lookup: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Matched lines per country and UTC hour; late lines count in their own hour."""
    return _changing_stream(stream, lookup, root, "hourly_country_requests", available_now)


def country_url_count_per_host(stream: DataFrame, lookup: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Hosts per country and kept URL; a host moves when a later line changes its kept URL."""
    return _changing_stream(stream, lookup, root, "country_url_count_per_host", available_now)


def ingest_lines(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving lines to a line table, each file position once, across restarts."""
    store = LineStore(stream.sparkSession, f"{root}/lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.ingest(batch, run=batch_id + 1)

    return start_stream(stream, handle, f"{root}/checkpoint", available_now)


def hourly_country_requests_with_watermark(
    stream: DataFrame, lookup: DataFrame, root: str, delay: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Final hourly requests per country, emitted once the event-time watermark passes the hour.

    Lines are counted per (hour, host) in Spark's state store; when an hour
    closes, its per-host counts are labelled with countries and appended.
    All hosts of an hour close together, so each (country, hour) is written
    once.  Lines whose time is older than the watermark are dropped, and so are
    lines dated after the day in their file's name.
    """
    hosts = pinned_hosts(lookup)
    kind = "hourly_country_requests"
    table = ChangeTable(stream.sparkSession, f"{root}/{kind}", KINDS[kind].merge)
    # A clock that is ahead would move the watermark past other servers' lines.
    ahead = F.coalesce(local_bracket_date("line") > file_date("log_file"), F.lit(False))
    timed = with_request_time(extract_host(stream.where(~ahead))).where(F.col("ts").isNotNull()).select("host", "ts")
    per_host = (
        timed.withWatermark("ts", delay)
        .groupBy(F.window("ts", "1 hour").alias("w"), "host")
        .agg(F.count("*").alias("n"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 > table.last_step():
            # Hours close when no new lines come, and Spark takes such a batch to be empty: it would broadcast all of its rows.
            closed = batch.hint("merge").join(hosts, "host", "inner").select("country", F.col("w.start").alias("hour_start"), "n")
            table.add(batch_id + 1, table.merge(closed))

    return start_stream(per_host, handle, f"{root}/checkpoint", available_now, output_mode="append")
