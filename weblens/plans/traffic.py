"""Traffic over time: hours with unusually many requests, subtotals for dashboards, and returning visitors.

All count every file position once, however often its file was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.operators.lookup import host_country
from weblens.plans.analyses import utc_day
from weblens.plans.visits import fitting_requests
from weblens.sources.store import VersionedTable, pinned

#: Hours in the week that an hour is compared with.
WEEK = 7 * 24
LABELS = ("country", "server", "req_day", "status_class")
#: A summary of visitors keeps 2 to this power hashes: 512 KB, and a standard error of 0.4 %.
SKETCH_BITS = 16


def request_spikes(lines: DataFrame, lookup: DataFrame, least: int = 20, factor: float = 3.0) -> DataFrame:
    """Hours in which a country sends at least ``least`` requests and ``factor`` times its average of the week before.

    Hours without requests count as 0.  The log's first week has no week before it and gives no rows.

    Columns: country, hour_start, n, week_n (requests of the 168 hours before), factor (NULL if week_n is 0).
    """
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    counts = pinned(fitting_requests(lines, "host", "ts").groupBy("host", hour).agg(F.count("*").alias("n")), "host-hours")
    per_hour = counts.join(host_country(lookup), "host").groupBy("country", "hour").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("country").orderBy("hour").rangeBetween(-WEEK, -1)  # one row per country and hour
    compared = per_hour.withColumn("week_n", F.coalesce(F.sum("n").over(before), F.lit(0)))
    spikes = compared.where((F.col("n") >= least) & (F.col("n") * WEEK >= factor * F.col("week_n")))
    return spikes.where(F.col("hour") >= counts.agg(F.min("hour")).scalar() + WEEK).select(
        "country", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "n", "week_n",
        F.when(F.col("week_n") > 0, F.col("n") / (F.col("week_n") / WEEK)).alias("factor"),
    )


def traffic_subtotals(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requests and bytes by country, server, day and status class, with every subtotal up to the grand total.

    ``level`` names the labels that a row is broken down by; the others are NULL.
    So hosts that the lookup lacks (country NULL at a level with countries) stay apart
    from totals.  Requests are summed up by all labels first, so subtotals are made
    from few rows.

    Columns: level, country, server, req_day, status_class, n, bytes.
    """
    server = F.substring_index("log_file", "/", 1).alias("server")
    requests = fitting_requests(lines, "host", "ts", "status", "bytes")
    per_host = requests.groupBy("host", server, utc_day("ts").alias("req_day"), F.floor(F.col("status") / 100).cast("int").alias("status_class"))
    counts = per_host.agg(F.count("*").alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    labelled = counts.join(host_country(lookup), "host", "left").groupBy(*LABELS).agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    level = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in LABELS])
    return labelled.cube(*LABELS).agg(level.alias("level"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).select("level", *LABELS, "n", "bytes")


class VisitorSummaries:
    """One small summary of its visitors for every day, from which any set of days can be compared.

    A summary is a theta sketch: its size is bounded however many hosts it covers,
    and repeated requests change nothing.  New lines add summaries and old ones are never read again,
    neither lines nor summaries; several summaries of one day count as one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def add(self, lines: DataFrame) -> None:
        """Summarise the visitors of newly arrived lines."""
        requests = fitting_requests(lines, "host", utc_day("ts").alias("day"))
        summaries = requests.groupBy("day").agg(F.theta_sketch_agg("host", SKETCH_BITS).alias("hosts"))
        self.table.commit((self.table.latest() or 0) + 1, {"days": summaries})

    def read(self) -> DataFrame:
        """All summaries: ``day, hosts``."""
        paths = [self.table.path(version, "days") for version in self.table.versions()]
        schema = "day date, hosts binary"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def returning_visitors(summaries: DataFrame) -> DataFrame:
    """For each week and each later one, estimates of the week's visitors and of those seen again in the later week.

    Weeks begin on Monday, UTC.  Each estimate is within 2 % of the hosts seen in either week (five standard errors).

    Columns: week, later_week, visitors_est, returning_est.
    """
    weeks = summaries.groupBy(F.date_trunc("week", "day").cast("date").alias("week")).agg(F.theta_union_agg("hosts", SKETCH_BITS).alias("hosts"))
    weeks = pinned(weeks, "week-summaries")
    span = F.sequence(F.date_add("week", 7), weeks.agg(F.max("week")).scalar(), F.expr("INTERVAL 7 DAYS"))
    later = weeks.where(F.col("week") < weeks.agg(F.max("week")).scalar()).withColumn("later_week", F.explode(span))
    return later.join(weeks.select(F.col("week").alias("later_week"), F.col("hosts").alias("later_hosts")), "later_week").select(
        "week", "later_week",
        F.theta_sketch_estimate("hosts").cast("double").alias("visitors_est"),
        F.theta_sketch_estimate(F.theta_intersection("hosts", "later_hosts")).cast("double").alias("returning_est"),
    )
