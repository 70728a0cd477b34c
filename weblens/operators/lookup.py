"""Cleaning and deduplicating the host-to-country lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.lookup import drop_bom, lookup_fields, strip_control


def with_lookup_fields(lookup: DataFrame) -> DataFrame:
    """Add ``_fields`` (the split line) and ``fields`` (their number) to raw lookup lines."""
    return lookup.withColumn("_fields", lookup_fields(drop_bom("line"))).withColumn(
        "fields", F.size("_fields")
    )


def clean_host_country(lookup: DataFrame) -> DataFrame:
    """``(host, country)`` from every raw lookup line giving exactly two fields.

    Repeated lines give repeated rows; case is kept.
    """
    split = with_lookup_fields(lookup).where(F.col("fields") == 2)
    return split.select(
        strip_control(F.get("_fields", 0)).alias("host"),
        strip_control(F.get("_fields", 1)).alias("country"),
    )


def rejected_lookup_lines(lookup: DataFrame) -> DataFrame:
    """Raw lookup lines that do not give exactly two fields, with ``fields``."""
    split = with_lookup_fields(lookup).where(F.col("fields") != 2)
    return split.select("list_file", "line", "fields")


def one_country_per_host(pairs: DataFrame) -> DataFrame:
    """One row per host with its greatest country (binary UTF-8 order).

    Joining against this never multiplies rows.  ``max`` is partially
    aggregated on the map side, so repeated lines cost nothing extra.
    """
    return pairs.groupBy("host").agg(F.max("country").alias("country"))


def host_country(lookup: DataFrame) -> DataFrame:
    """Raw lookup lines to the deduplicated ``(host, country)`` table."""
    return one_country_per_host(clean_host_country(lookup))


def conflicting_lookup_hosts(pairs: DataFrame) -> DataFrame:
    """Hosts given at least two distinct countries, their sorted labels and the chosen one."""
    grouped = pairs.groupBy("host").agg(
        F.array_sort(F.collect_set("country")).alias("_labels"),
        F.max("country").alias("chosen"),
    )
    return grouped.where(F.size("_labels") >= 2).select(
        "host", F.array_join("_labels", ", ").alias("countries"), "chosen"
    )


def lookup_label_inventory(hosts: DataFrame) -> DataFrame:
    """Each chosen country label with its number of hosts."""
    return hosts.groupBy("country").agg(F.count("*").alias("hosts"))
