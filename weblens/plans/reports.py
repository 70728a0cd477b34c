"""The three access-log reports and their per-host variants.

* Requests per country: lines per host are counted first, so the join with
  the lookup sees one row per host however busy the host is.
* Requests per country and URL (documented meaning): lines are counted per
  ``(host, url)`` before the join, then summed per ``(country, url)``.
  ``per_host=True`` gives the variant where each host contributes only the
  URL of its last usable line, and ``n`` counts hosts.
* Countries per URL (documented meaning): distinct ``(host, url)`` pairs are
  joined with the lookup and folded into a sorted list per URL.
  ``per_host=True`` again keeps one URL per host.

``run_report`` is the file-level entry point: it reads raw text (or landed
line tables), runs one report chosen by name and writes it as ordered TSV.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators.aggregate import (
    count_by_country_url,
    countries_per_url,
    one_url_per_host,
    sum_by_country,
)
from weblens.operators.join import host_counts, join_host_counts, join_host_one_url, pinned_hosts
from weblens.operators.lookup import host_country
from weblens.operators.order import sort_by_count, sort_by_country_count, sort_by_url
from weblens.operators.parse import extract_host, extract_host_url
from weblens.plans.deliveries import report_incomplete, status_before_report
from weblens.sources.files import fresh_path
from weblens.sources.lines import read_log_lines, read_lookup_lines
from weblens.sources.tsv import read_lines_in_order, write_report


def requests_with_url(lines: DataFrame) -> DataFrame:
    """Request rows (host, url, ...) whose URL exists."""
    return extract_host_url(lines).where(F.col("url").isNotNull())


def host_url_counts(lines: DataFrame) -> DataFrame:
    """Lines per ``(host, url)`` for lines with a URL."""
    return requests_with_url(lines).groupBy("host", "url").agg(F.count("*").alias("n"))


def labelled_host_counts(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """``host, n, country`` for every log host the lookup lists."""
    return join_host_counts(host_counts(extract_host(lines)), host_country(lookup))


def requests_by_country(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Matched lines per country, unordered."""
    return sum_by_country(labelled_host_counts(lines, lookup))


def country_request_count(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Matched lines per country, largest count first, ties by country."""
    return sort_by_count(requests_by_country(lines, lookup))


def kept_url_visits(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each matched host's kept URL with its country (``host, url, country``)."""
    return join_host_one_url(one_url_per_host(extract_host_url(lines)), host_country(lookup))


def url_visits(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """``host, url, n, country`` per matched ``(host, url)`` with its line count.

    A host can hold a large share of all ``(host, url)`` pairs, as a crawler
    does that visits every URL; adaptive execution splits its partition.
    """
    return host_url_counts(lines).join(pinned_hosts(lookup), "host", "inner")


def country_url_counts(lines: DataFrame, lookup: DataFrame, per_host: bool = False) -> DataFrame:
    """Requests (or, with ``per_host``, hosts) per ``(country, url)``, unordered."""
    if per_host:
        return count_by_country_url(kept_url_visits(lines, lookup))
    return count_by_country_url(url_visits(lines, lookup), weight="n")


def country_url_count(lines: DataFrame, lookup: DataFrame, per_host: bool = False) -> DataFrame:
    """Requests per country and URL, by country, then count descending, then URL."""
    return sort_by_country_count(country_url_counts(lines, lookup, per_host))


def url_countries(lines: DataFrame, lookup: DataFrame, per_host: bool = False) -> DataFrame:
    """Per URL, the sorted list of its visiting countries, unordered."""
    if per_host:
        return countries_per_url(kept_url_visits(lines, lookup))
    return countries_per_url(url_visits(lines, lookup))


def url_country_list(lines: DataFrame, lookup: DataFrame, per_host: bool = False) -> DataFrame:
    """Per URL, its sorted visiting countries joined by ', ', ordered by URL."""
    return sort_by_url(url_countries(lines, lookup, per_host))


#: Report names accepted by ``run_report`` (matched ignoring case).
REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "countryrequestcount": country_request_count,
    "countryurlcount": country_url_count,
    "urlcountrylist": url_country_list,
}


class UsageError(ValueError):
    """Raised for missing arguments or an unknown report name."""


def resolve_report(name: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """The report function for a job name such as ``CountryRequestCount``."""
    try:
        return REPORTS[name.lower()]
    except KeyError:
        raise UsageError(f"unknown report {name!r}; expected one of CountryRequestCount, CountryURLCount, URLCountryList") from None


def run_report(
    spark: SparkSession,
    job: str,
    log_path: str,
    lookup_path: str,
    output: str,
    log_format: str | None = None,
    lookup_format: str | None = None,
    manifest_path: str | None = None,
) -> DataFrame:
    """Run the named report and write it as TSV into the new folder ``output``.

    With a delivery manifest (a Parquet table), log files that are not complete are
    reported first: a warning names the table of them, below the session's work root.  The report
    then counts the lines that are there.

    Returns the written lines, read back in file and line order.  Nothing is
    written if the name is unknown, the folder exists, or a value cannot be
    represented in TSV.
    """
    for label, value in (("job", job), ("log", log_path), ("lookup", lookup_path), ("output", output)):
        if not value:
            raise UsageError(f"missing {label} argument; usage: <job> <log path> <lookup path> <output folder>")
    report = resolve_report(job)
    lines = read_log_lines(spark, log_path, log_format, positions=False)
    lookup = read_lookup_lines(spark, lookup_path, lookup_format)
    if manifest_path:
        report_incomplete(fresh_path(spark, "deliveries"), status_before_report(lines, spark.read.parquet(manifest_path)))
    write_report(report(lines, lookup), output)
    return read_lines_in_order(spark, output)
