"""Report orderings and positional numbering.

Sorting uses a range exchange, so the order is total at any parallelism.
``with_position`` numbers the rows of a sorted DataFrame without moving them
into one task: it fixes the sorted partitions with a reliable checkpoint,
counts rows per partition (one small row per partition), turns the counts into
starting offsets and adds each row's ordinal inside its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.sources.files import work_root


def sort_by_count(df: DataFrame) -> DataFrame:
    """Count descending, ties by country (binary order)."""
    return df.orderBy(F.desc("n"), F.asc("country"))


def sort_by_country_count(df: DataFrame) -> DataFrame:
    """Country ascending, count descending, URL ascending."""
    return df.orderBy(F.asc("country"), F.desc("n"), F.asc("url"))


def sort_by_url(df: DataFrame) -> DataFrame:
    """URL ascending in binary UTF-8 order."""
    return df.orderBy(F.asc("url"))


def with_position(sorted_df: DataFrame, name: str = "pos") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in the DataFrame's current row order."""
    work_root(sorted_df.sparkSession)
    fixed = sorted_df.checkpoint(eager=True)
    tagged = fixed.withColumns(
        {"_pid": F.spark_partition_id(), "_rid": F.monotonically_increasing_id()}
    )
    per_partition = tagged.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # offsets has one row per partition of the sorted data, a bounded size.
    numbered = tagged.join(F.broadcast(offsets), "_pid", "inner")
    ordinal = F.col("_rid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return numbered.withColumn(name, (F.col("_off") + ordinal + 1).cast("bigint")).select(
        *sorted_df.columns, name
    )


def top_per_group(df: DataFrame, group: str, order: list, k: int, name: str = "pos") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a partial per-group
    limit before the shuffle, so a huge group ships at most ``k`` rows per
    task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
