"""Tables made for others: a daily report, restated reports and a log that can be shared."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions.clf import file_date
from weblens.functions.logline import log_host
from weblens.operators.join import host_counts, join_host_counts, pinned_hosts
from weblens.operators.lookup import host_country
from weblens.operators.aggregate import sum_by_country
from weblens.operators.parse import extract_host
from weblens.operators.quality import delivery_status
from weblens.plans.visits import fitting_requests
from weblens.sources.files import delete_path, list_names, rename_path
from weblens.sources.store import VersionedTable, pinned


def daily_country_report(lines: DataFrame, manifest: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requests per log day and country, beside how many files of the day are not complete.

    A file position counts once, on the day in its file's name.  Days without a
    matched line have one row with a NULL country and ``n`` 0.

    Columns: log_date (NULL for files without a date), country, n, files, incomplete_files.
    """
    positions = lines.select("log_file", "byte_offset", log_host("line").alias("host")).distinct()
    counts = pinned(positions.groupBy("log_file", "host").agg(F.count("*").alias("n")), "file-hosts")
    received = counts.groupBy("log_file").agg(F.sum("n").alias("received_lines"))
    days = delivery_status(received, manifest).groupBy(file_date("log_file").alias("log_date")).agg(
        F.count("*").alias("files"), F.count_if(F.col("status") != "complete").alias("incomplete_files")
    )
    per_day_host = counts.groupBy(file_date("log_file").alias("day"), "host").agg(F.sum("n").alias("n"))
    matched = per_day_host.join(pinned_hosts(lookup), "host").groupBy("day", "country").agg(F.sum("n").alias("n"))
    return days.join(matched, F.col("log_date").eqNullSafe(F.col("day")), "left").select(
        "log_date", "country", F.coalesce("n", F.lit(0)).alias("n"), "files", "incomplete_files"
    )


class DailyReport:
    """The published daily report: folders ``run=<n>/log_date=<day>``, of which a day's latest counts.

    A run is written aside and renamed into place when complete.  A run that was
    stopped leaves nothing that readers see, and publishing again replaces each
    day as a whole.
    """

    SCHEMA = "country string, n bigint, files bigint, incomplete_files bigint, run bigint, log_date date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def runs(self) -> list[int]:
        found = (re.match(r"run=(\d+)$", name) for name in list_names(self.spark, self.root))
        return sorted(int(m.group(1)) for m in found if m)

    def publish(self, lines: DataFrame, manifest: DataFrame, lookup: DataFrame, days: list[dt.date | None] | None = None) -> None:
        """Publish ``days`` (None in the list: files without a date), by default every day that has files.

        After a delivery, give the days of the new files: only these are counted and replaced.
        """
        if days is not None:
            day = file_date("log_file")
            wanted = F.coalesce(day.isin([d for d in days if d is not None]), F.lit(False)) | (day.isNull() & F.lit(None in days))
            lines, manifest = lines.where(wanted), manifest.where(wanted)
        name = f"run={max(self.runs(), default=0) + 1:012d}"
        staging = f"{self.root}/.{name}.staging-{uuid.uuid4().hex}"
        try:
            daily_country_report(lines, manifest, lookup).repartition("log_date").write.partitionBy("log_date").parquet(staging)
            rename_path(self.spark, staging, f"{self.root}/{name}")
        except BaseException:
            delete_path(self.spark, staging)
            raise

    def read(self) -> DataFrame:
        """The latest rows of every day."""
        latest = {}
        for run in self.runs():
            for name in list_names(self.spark, f"{self.root}/run={run:012d}"):
                if name.startswith("log_date="):
                    latest[name] = f"{self.root}/run={run:012d}/{name}"
        if not latest:
            columns = self.spark.createDataFrame([], self.SCHEMA)
        else:
            columns = self.spark.read.schema(self.SCHEMA).option("basePath", self.root).parquet(*latest.values())
        return columns.select("log_date", "country", "n", "files", "incomplete_files")


def country_moves(counts: DataFrame, old_hosts: DataFrame, new_hosts: DataFrame) -> DataFrame:
    """Hosts and requests whose country differs between two lookups; NULL is a host the lookup lacks.

    ``counts`` has one row per log host.  Columns: old_country, new_country, hosts, n.
    """
    both = counts.join(old_hosts.withColumnRenamed("country", "old_country"), "host", "left").join(
        new_hosts.withColumnRenamed("country", "new_country"), "host", "left"
    )
    changed = both.where(~F.col("old_country").eqNullSafe(F.col("new_country")))
    return changed.groupBy("old_country", "new_country").agg(F.count("*").alias("hosts"), F.sum("n").alias("n"))


def restate_country_report(
    table: VersionedTable, lines: DataFrame | None, old_lookup: DataFrame, new_lookup: DataFrame, version: int = 2
) -> DataFrame:
    """Bring a stored report of requests per country from the old lookup to the new one; returns what moved.

    Every version holds the lines per host (``counts``), the ``report`` and the
    ``moves``, all from the same counts, so the report is right however the log has grown since the
    version before.  Where it has not grown, pass None for ``lines``: the
    stored counts are used, and the log is not read again.  The first call
    stores the report under the old lookup as version 1.  A rerun finds its
    version and changes nothing.
    """
    if not table.has(version):
        old_hosts, new_hosts = host_country(old_lookup), host_country(new_lookup)
        if lines is not None:
            counts = pinned(host_counts(extract_host(lines)), "host-counts")
        elif table.latest(below=version) is not None:
            counts = table.read("counts", table.latest(below=version))
        else:
            raise ValueError("the first version needs the log lines")
        if table.latest() is None:
            table.commit(1, {"counts": counts, "report": sum_by_country(join_host_counts(counts, old_hosts)), "moves": country_moves(counts, old_hosts, old_hosts)})
        report = sum_by_country(join_host_counts(counts, new_hosts))
        table.commit(version, {"counts": counts, "report": report, "moves": country_moves(counts, old_hosts, new_hosts)})
    return table.read("moves", version)


def pseudonyms(spark: SparkSession, key: bytes) -> tuple[DataFrame, DataFrame]:
    """The two padded keys of HMAC-SHA256, each as a table of one value.

    Tables keep them out of query plans and event logs, where constants would be printed.
    """
    if not key:
        raise ValueError("the key must not be empty")
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = [bytearray(b ^ pad for b in block) for pad in (0x36, 0x5C)]
    inner, outer = (spark.createDataFrame([(pad,)], "pad binary") for pad in pads)
    return inner, outer


def anonymise(lines: DataFrame, lookup: DataFrame, key: bytes) -> DataFrame:
    """A log without personal data: one row per position whose line fits the log format.

    ``visitor`` is the HMAC-SHA256 of the host under the secret ``key``, in hex.  Without
    the key nobody can test whether it belongs to a known host.

    Columns: visitor, country (NULL if the lookup lacks the host), ts, method,
    path (the URL up to its first '?'), status, bytes.
    """
    inner, outer = pseudonyms(lines.sparkSession, key)
    requests = fitting_requests(lines, "host", "ts", "method", F.substring_index("url", "?", 1).alias("path"), "status", "bytes")
    digest = F.unhex(F.sha2(F.concat(inner.scalar(), F.encode("host", "UTF-8")), 256))
    labelled = requests.join(pinned_hosts(lookup), "host", "left")
    return labelled.select(F.sha2(F.concat(outer.scalar(), digest), 256).alias("visitor"), "country", "ts", "method", "path", "status", "bytes")
