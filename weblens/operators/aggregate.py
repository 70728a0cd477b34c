"""Aggregations behind the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.operators.parse import drop_comma_urls


def one_url_per_host(requests: DataFrame, order_by: Column | None = None) -> DataFrame:
    """Each host's URL from its last usable line.

    A usable line has a URL without a comma; "last" means greatest
    ``(log_file, byte_offset)``, or place in a text file read without positions,
    unless ``order_by`` is given.  ``max_by`` is a
    declarative aggregate, so it combines on the map side and a host with a
    huge share of the log still ships one row per task.
    """
    place = ("log_file", "byte_offset") if "byte_offset" in requests.columns else ("log_file", "block_start", "row")
    key = order_by if order_by is not None else F.struct(*place)
    usable = drop_comma_urls(requests)
    return usable.groupBy("host").agg(F.max_by("url", key).alias("url"))


def sum_by_country(labelled_counts: DataFrame) -> DataFrame:
    """Sum per-host counts ``n`` by country."""
    return labelled_counts.groupBy("country").agg(F.sum("n").cast("bigint").alias("n"))


def count_by_country_url(visits: DataFrame, weight: str | None = None) -> DataFrame:
    """Requests per ``(country, url)``: rows counted, or ``weight`` summed when pre-aggregated."""
    total = F.sum(weight) if weight else F.count("*")
    return visits.groupBy("country", "url").agg(total.cast("bigint").alias("n"))


def distinct_url_country(visits: DataFrame) -> DataFrame:
    """Each distinct ``(url, country)`` pair once."""
    return visits.select("url", "country").distinct()


def countries_per_url(visits: DataFrame) -> DataFrame:
    """Per URL, its distinct countries sorted in binary order and joined by ', '.

    ``collect_set`` is bounded by the number of country labels, and partial
    aggregation removes repeats before the shuffle.
    """
    return visits.groupBy("url").agg(
        F.array_join(F.array_sort(F.collect_set("country")), ", ").alias("countries")
    )
