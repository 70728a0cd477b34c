"""Mixing sources to target weights.

Every source gets a target number of words: its weight's share of all words,
but at most ``most`` times its own.  If a source must give r times its words,
each of its documents is taken floor(r) times for certain.  The rest is drawn
by Pareto order sampling: documents are ranked by their random odds divided by
their inclusion odds and taken in that order until the target is reached.  The
sample thus has a fixed size, in words, though documents have unequal chances:
short ones, which say little without their surroundings, are repeated less.

A source may be as large as it likes: its documents are ranked in thousands
of slices, and only the slices' word counts are put in order.  Documents are ranked
by their sizes and numbers alone; the rest of their columns joins the result at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.common import stored

#: Slices in which the documents of a source are ranked.
SLICES = 4096
#: A document of so many words has half the inclusion odds of an endless one.
SHORT = 50


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, most: float = 3.0, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source its words ``source_size`` and its ``target``.

    Sources in code-point order, null last, get ``weights`` in turn.  What a
    source's limit cuts off is shared among the others by weight, until none
    is above its limit.  All targets are then a common level times the weight, or
    the limit; the level is found by going through the sources in the order in
    which they reach their limits.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source from here on
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    weighed = per_source.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before, all = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words = F.sum("source_size").over(all) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(all) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", words / open_weight)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(all)
    return levels.select("source", "source_size", F.least("limit", reached * F.col("weight")).alias("target"))


def mix(docs: DataFrame, seed: int = 0, keep: list[str] | None = None) -> DataFrame:
    """How many ``copies`` of each row of ``docs`` the mix takes.

    Returns the row (or the columns ``keep`` of it) as a struct ``doc`` with
    ``size``, ``source_size``, ``target`` and ``copies``.  The same seed draws
    the same documents again.  Documents without words are taken like others
    and add nothing; rows that repeat are drawn together, in order.  The words taken from
    a source differ from its target by at most half a document.
    """
    source, size = F.col("source").cast("string"), n_words(F.col("text"))
    drawn = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    sized = docs.select(F.struct(*(keep or ["*"])).alias("doc"), source.alias("source"), size.alias("size"), drawn.alias("u"), F.col("doc_id").alias("id"))
    # The numbers are written with the rows, so they stay the same however often the rows are read.
    sized = stored(sized.withColumns({"tie": F.xxhash64("doc"), "row": F.monotonically_increasing_id()}), "sizes")
    rows = sized.drop("doc")
    given = stored(targets(rows.select("source", "size")), "targets")
    rows = rows.join(given.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(times + 1e-9))  # a limit of 3 must not become 2.999...
    # Within a source all odds share one factor, so only the random odds and the document's own matter for the order.
    odds = F.col("u") / (1 - F.col("u")) * (F.col("size") + SHORT) / F.col("size")
    rank = F.when(F.col("size") > 0, odds / (1 + odds)).otherwise(F.col("u"))  # documents without words spread evenly
    rows = rows.withColumn("rank", rank).withColumn("slice", F.floor(F.col("rank") * SLICES))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("of"), F.col("slice").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("source", "slice").orderBy("rank", "id", "tie", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    left = F.col("target") - F.col("whole") * F.col("source_size")
    more = F.col("earlier") + F.col("before") + F.col("size") / 2 < left
    placed = placed.select("row", "source_size", "target", (F.col("whole") + more.cast("int")).cast("int").alias("copies"))
    return sized.select("row", "doc", "size").join(placed, "row").select("doc", "size", "source_size", "target", "copies")
