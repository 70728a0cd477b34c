"""Keeping stored tables current as log files are delivered.

Two stores work together:

* ``LineStore`` is the ingested line table, one row per file position
  ``(log_file, byte_offset)``.  Every run appends only positions it has never
  seen, in a folder ``run=<n>`` committed by rename and partitioned by the
  day in the file name.  A second delivery of a file therefore adds nothing,
  and only partitions of the days present in a new batch are read to find
  positions already stored.
* ``IncrementalReport`` keeps one report of ``KINDS`` as a ``ChangeTable``,
  whose steps are the line runs.  After a stop the next call first adds every
  committed run that is not yet included: nothing is lost and nothing is
  counted twice.

A run adds only the rows it changes: counts to be added up, pairs of URL and
country, or the last URL of each host.  The stored rows are not written anew.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions.clf import file_date
from weblens.operators.aggregate import count_by_country_url, countries_per_url, distinct_url_country, sum_by_country
from weblens.operators.join import host_counts, join_host_counts
from weblens.operators.lookup import host_country
from weblens.operators.parse import drop_comma_urls, extract_host, extract_host_url, with_request_time
from weblens.operators.quality import validate_log_deliveries
from weblens.plans.analyses import utc_hour
from weblens.plans.deliveries import report_incomplete
from weblens.sources.changes import ChangeTable
from weblens.sources.files import delete_path, fresh_path, list_names, path_exists, rename_path
from weblens.sources.store import pinned

#: Columns of the line table; the last two are its folders.
STORED_LINES = "log_file string, byte_offset bigint, line string, run bigint, file_day date"
_RUN = re.compile(r"^run=(\d+)$")


class LineStore:
    """The ingested access-log line table, one row per file position."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def runs(self) -> list[int]:
        return sorted(int(m.group(1)) for m in map(_RUN.match, list_names(self.spark, self.root)) if m)

    def _run_path(self, run: int) -> str:
        return f"{self.root}/run={run:012d}"

    def read(self, after_run: int | None = None) -> DataFrame | None:
        """Stored lines (``log_file, byte_offset, line, run, file_day``), optionally only later runs."""
        if not self.runs():
            return None
        df = self.spark.read.schema(STORED_LINES).option("basePath", self.root).parquet(self.root)
        if after_run is not None:
            df = df.where(F.col("run") > after_run)
        return df

    def merged_files(self) -> DataFrame | None:
        """Which log files each run merged, with how many new positions."""
        df = self.read()
        if df is None:
            return None
        return df.groupBy("run", "log_file").agg(F.count("*").alias("positions"))

    def ingest(self, batch: DataFrame, run: int | None = None) -> int | None:
        """Append the batch's unseen positions as run ``run`` (next free number by default).

        Returns the run number, or None when the run already exists.
        """
        known = self.runs()
        run = (known[-1] + 1 if known else 1) if run is None else run
        target = self._run_path(run)
        if path_exists(self.spark, target):
            return None
        fresh = (
            batch.select("log_file", "byte_offset", "line")
            .dropDuplicates(["log_file", "byte_offset"])
            .withColumn("file_day", file_date("log_file"))
        )
        stored = self.read()
        if stored is not None:
            days = [r[0] for r in fresh.select("file_day").distinct().collect()]
            # One value per calendar day in the batch, a small and bounded list.
            on_days = F.col("file_day").isin([d for d in days if d is not None])
            if None in days:
                on_days = on_days | F.col("file_day").isNull()
            seen = stored.where(on_days).select("log_file", "byte_offset")
            fresh = fresh.join(seen, ["log_file", "byte_offset"], "left_anti")
        staging = f"{self.root}/.run={run:012d}.staging-{uuid.uuid4().hex}"
        try:
            # A day's lines come together in few files, but adaptive execution splits a large day among tasks.
            fresh.hint("rebalance", "file_day").write.partitionBy("file_day").parquet(staging)
            rename_path(self.spark, staging, target)
        except BaseException:
            delete_path(self.spark, staging)
            raise
        return run


@dataclass(frozen=True)
class Kind:
    """How a report is kept current.

    ``changes`` gives the rows that new lines add, from the lines and the table of hosts and countries;
    ``merge`` turns the rows of several runs into those of one; ``result`` makes the report of them.
    """

    changes: Callable[[DataFrame, DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    result: Callable[[DataFrame], DataFrame] = lambda rows: rows


def add_up(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that adds up the counts ``n`` of equal keys."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))


def _per_country(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    return sum_by_country(join_host_counts(host_counts(extract_host(lines)), hosts))


def _per_country_url(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    per = extract_host_url(lines).where(F.col("url").isNotNull()).groupBy("host", "url").agg(F.count("*").alias("n"))
    return count_by_country_url(per.join(hosts, "host", "inner"), "n")


def _url_countries(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    pairs = extract_host_url(lines).where(F.col("url").isNotNull()).select("host", "url").distinct()
    return distinct_url_country(pairs.join(hosts, "host", "inner"))


def _per_unmatched_host(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    return host_counts(extract_host(lines)).join(hosts, "host", "left_anti")


def _per_country_hour(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    timed = with_request_time(extract_host(lines)).where(F.col("ts").isNotNull())
    per_host = timed.groupBy("host", utc_hour(F.col("ts")).alias("hour_start")).agg(F.count("*").alias("n"))
    return add_up("country", "hour_start")(per_host.join(hosts, "host", "inner"))


def _last_urls(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    usable = drop_comma_urls(extract_host_url(lines)).select("host", "url", "log_file", "byte_offset")
    return _latest(usable).join(hosts, "host", "inner")


def _latest(urls: DataFrame) -> DataFrame:
    """The row with the last position of each host."""
    others = [name for name in urls.columns if name != "host"]
    latest = F.max_by(F.struct(*others), F.struct("log_file", "byte_offset")).alias("latest")
    return urls.groupBy("host").agg(latest).select("host", "latest.*")


#: The reports that can be kept current.
KINDS = {
    "country_request_count": Kind(_per_country, add_up("country")),
    "country_url_count": Kind(_per_country_url, add_up("country", "url")),
    "url_country_list": Kind(_url_countries, distinct_url_country, countries_per_url),
    "country_url_count_per_host": Kind(_last_urls, _latest, count_by_country_url),
    "unmatched_hosts": Kind(_per_unmatched_host, add_up("host")),
    "hourly_country_requests": Kind(_per_country_hour, add_up("country", "hour_start")),
}


class IncrementalReport:
    """One report kept current from a ``LineStore``."""

    def __init__(self, spark: SparkSession, root: str, kind: str):
        if kind not in KINDS:
            raise ValueError(f"unknown report kind {kind!r}; expected one of {sorted(KINDS)}")
        self.kind = KINDS[kind]
        self.table = ChangeTable(spark, root, self.kind.merge)

    def read(self) -> DataFrame | None:
        rows = self.table.read()
        return None if rows is None else self.kind.result(rows)

    def catch_up(self, lines: LineStore, lookup: DataFrame) -> int | None:
        """Add every committed line run not yet included; returns the run now included."""
        through = self.table.last_step()
        pending = [r for r in lines.runs() if r > through]
        if not pending:
            return through or None
        new_lines = lines.read(after_run=through).where(F.col("run") <= pending[-1])
        self.table.add(pending[-1], self.kind.changes(new_lines, host_country(lookup)))
        return pending[-1]


def delivery_runs(manifest: DataFrame, lines: DataFrame, period: str = "week") -> list[tuple[str, DataFrame]]:
    """Split landed lines into arrival runs by the manifest's delivery time.

    A file belongs to the first ``period`` (as in ``date_trunc``) in which it was
    delivered, since later deliveries of the same file add nothing; lines of
    files the manifest does not list come last.  The log is read once, to
    store each line under its period; every run then reads its own folder.
    The list of periods is bounded by the calendar span of the deliveries.
    """
    spark = lines.sparkSession
    first = manifest.groupBy("log_file").agg(F.date_format(F.date_trunc(period, F.min("delivered_at")), "yyyy-MM-dd-HH").alias("period"))
    path = fresh_path(spark, "deliveries")
    parted = lines.select("log_file", "byte_offset", "line").join(pinned(first, "periods"), "log_file", "left")
    parted.fillna("unlisted", "period").write.partitionBy("period").parquet(path)
    names = sorted(name.removeprefix("period=") for name in list_names(spark, path) if name.startswith("period="))
    schema = "log_file string, byte_offset bigint, line string"
    return [(name, spark.read.schema(schema).parquet(f"{path}/period={name}")) for name in names]


def backfill(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    manifest: DataFrame,
    lookup: DataFrame,
    kind: str,
    period: str = "week",
) -> DataFrame:
    """Bring report ``kind`` under ``root`` up to date, one delivery run at a time."""
    store = LineStore(spark, f"{root}/lines")
    report = IncrementalReport(spark, f"{root}/{kind}", kind)
    report_incomplete(root, validate_log_deliveries(lines, manifest))
    report.catch_up(store, lookup)
    for _, batch in delivery_runs(manifest, lines, period):
        store.ingest(batch)
        report.catch_up(store, lookup)
    return report.read()
