"""Partitions of busy hosts are split by adaptive execution."""

import pytest

from pyspark.sql import functions as F

from weblens.operators.join import join_requests_country, pinned_hosts
from weblens.plans.reports import url_visits

SMALL = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def small_partitions(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL}
    for key, value in SMALL.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_busy_host_is_split_in_both_joins(spark, small_partitions):
    host = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("h"), F.col("id") % 500))
    line = F.concat(host, F.lit(' - - [02/Mar/2026:10:00:00 +0000] "GET /'), F.sha2(F.col("id").cast("string"), 256), F.lit(' HTTP/1.0" 200 1'))
    lines = spark.range(0, 60_000, 1, 8).select(F.lit("s/access.log-20260302").alias("log_file"), F.col("id").alias("byte_offset"), line.alias("line"), host.alias("host"))
    lookup = spark.createDataFrame([("l", "hot,Robot"), *[("l", f"h{i},C") for i in range(500)]], "list_file string, line string")
    for joined in (join_requests_country(lines, pinned_hosts(lookup)), url_visits(lines.drop("host"), lookup)):
        assert len(joined.collect()) == 60_000
        assert "skewed" in joined._jdf.queryExecution().executedPlan().toString()
