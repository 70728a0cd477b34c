"""Joining requests with the deduplicated lookup.

All joins are inner equi-joins on ``host`` against a table holding one row
per host, so they never multiply rows.  No side is forced to broadcast: the
lookup grows with the number of hosts, so Catalyst and adaptive execution
decide from measured sizes.  Where a report only needs per-host totals,
callers aggregate first (see ``weblens.plans.reports``), which collapses a
very busy host to a single row before any join shuffle.

A join that keeps many rows per host (every line, or every URL of a host)
takes its hosts from ``pinned_hosts``: both sides are then plain shuffles, and
adaptive execution splits the partition of a busy host across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.operators.lookup import host_country
from weblens.sources.store import pinned


def pinned_hosts(lookup: DataFrame) -> DataFrame:
    """The deduplicated lookup as a stored table, for joins that keep many rows per host."""
    return pinned(host_country(lookup), "hosts")


def host_counts(requests: DataFrame) -> DataFrame:
    """Lines per host (``host, n``); the map-side partial count absorbs busy hosts."""
    return requests.groupBy("host").agg(F.count("*").alias("n"))


def join_host_counts(counts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per-host counts labelled with the host's country; unmatched hosts drop out."""
    return counts.join(hosts, "host", "inner")


def join_requests_country(requests: DataFrame, hosts: DataFrame) -> DataFrame:
    """Every request labelled with its host's country; unmatched requests drop out."""
    return requests.join(hosts, "host", "inner")


def join_host_one_url(one_url: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each host's kept URL paired with its country."""
    return one_url.join(hosts, "host", "inner")
