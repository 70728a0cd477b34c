"""Approximate summaries with stated error, built for one pass at scale.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``).  A sketch
  has a fixed size per group, merges across tasks and never holds the
  distinct values, so a group with a third of the data costs no more memory
  than a small one.  With ``lg_k = 14`` the relative standard error is about
  0.8%; small sets are counted exactly.
* Heavy hitters use Misra-Gries summaries: each task keeps at most ``k``
  counters, and the merged estimate of an item undercounts by at most
  ``N / (k + 1)`` for ``N`` items in total.
* Quantiles use ``percentile_approx`` (a mergeable quantile sketch per group);
  its rank error is at most ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: HLL sketch size: 2**14 buckets, about 0.8% relative standard error.
DEFAULT_LG_K = 14


def approx_distinct_by(
    df: DataFrame, group: str, value: str, name: str, lg_k: int = DEFAULT_LG_K, via: tuple[str, DataFrame] | None = None
) -> DataFrame:
    """Estimated number of distinct ``value`` per ``group`` as DOUBLE column ``name``.

    The sketch ignores empty strings, so every value gets a one-character
    prefix first; the mapping stays one-to-one and the empty value counts.
    With ``via``, a key and a table that gives each key its group, values are
    sketched per key first, so that only one sketch per key is joined.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("v"), F.col(value).cast("string")), lg_k)
    if via:
        key, groups = via
        df = df.groupBy(key).agg(sketch.alias("sketch")).join(groups, key)
        sketch = F.hll_union_agg("sketch")
    return df.groupBy(group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with at most ``k`` counters between batches.

    After each batch all counters lose the (k+1)-th largest count, and those
    that are used up go.  Each loss takes as much from at least ``k + 1``
    items, so all losses together are at most 1 / (k + 1) of the rows.  One
    more row with a NULL item carries the partition's size.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            total += len(batch)
            counts = counts.add(batch["item"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                counts = counts - counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > 0]
        if total:
            out = pd.DataFrame({"item": counts.index.astype(object), "c": counts.to_numpy()})
            yield pd.concat([out, pd.DataFrame({"item": [None], "c": [total]})], ignore_index=True)

    return summarise


def heavy_hitters(items: DataFrame, column: str, min_share: float, slack: float, k: int = 1000) -> DataFrame:
    """Items of ``column`` holding at least ``min_share`` of all non-NULL rows.

    Returns ``(column, n_est)`` where ``f - N/(k+1) <= n_est <= f``.  Items
    with an estimate of at least ``(min_share - slack) * N`` are reported; with
    ``N/(k+1) <= slack * N`` every item at ``min_share`` or above is found and
    none below ``min_share - slack`` is.  Each task ships at most ``k + 1``
    rows, and at most ``1 / (min_share - slack)`` items can qualify, so the
    final selection works on a bounded set.
    """
    if 1.0 / (k + 1) > slack:
        raise ValueError("k too small for the requested slack")
    schema = T.StructType([T.StructField("item", T.StringType()), T.StructField("c", T.LongType())])
    summaries = items.select(F.col(column).alias("item")).where(F.col("item").isNotNull()).mapInPandas(
        _misra_gries(k), schema
    )
    merged = summaries.groupBy("item").agg(F.sum("c").alias("n_est"))
    bound = int(1.0 / (min_share - slack)) + 2
    # The NULL item carries N and is always the largest, so it is kept.
    top = merged.orderBy(F.desc("n_est"), F.asc_nulls_first("item")).limit(bound)
    everything = Window.partitionBy()
    total = F.max(F.when(F.col("item").isNull(), F.col("n_est"))).over(everything)
    # ``top`` holds at most ``bound`` rows, so this window is small by construction.
    flagged = top.withColumn("_n", total)
    return flagged.where(
        F.col("item").isNotNull() & (F.col("n_est") >= F.lit(min_share - slack) * F.col("_n"))
    ).select(F.col("item").alias(column), F.col("n_est").cast("bigint").alias("n_est"))


def approx_quantiles_by(df: DataFrame, group: str, value: str, quantiles: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Per group, approximate quantiles of ``value`` (each an element of the group's values)."""
    probs = list(quantiles.values())
    agg = df.groupBy(group).agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    return agg.select(group, *[F.get("_q", i).cast("bigint").alias(name) for i, name in enumerate(quantiles)])
