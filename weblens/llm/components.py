"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of nodes, ``a`` and ``b``.  Returns ``node`` and
    ``component`` for all nodes that have a link to another node; links with a
    null end and links of a node to itself say nothing and are left out.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones.  The
    number of links never grows, and the number of rounds grows with the
    logarithm of the longest path.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "links"), None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("least")), "least")
        larger = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        highest = least.where(F.col("least") < F.col("a")).select("a", F.col("least").alias("b"))
        links = stored(larger.union(highest).distinct(), "links")
        least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "least")
        smaller = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct()


def _state(links: DataFrame) -> tuple:
    """The number of links and a checksum over them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
