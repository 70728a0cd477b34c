"""Analyses around the reports: shares, top lists, per-country statistics,
request times, approximate summaries, and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.clf import clf_fields
from weblens.operators.approx import approx_distinct_by, approx_quantiles_by, heavy_hitters
from weblens.operators.join import host_counts
from weblens.operators.lookup import host_country
from weblens.operators.order import top_per_group
from weblens.operators.parse import extract_host, extract_host_url, with_request_time
from weblens.plans.reports import (
    country_url_counts,
    labelled_host_counts,
    requests_by_country,
    requests_with_url,
    url_countries,
    url_visits,
)


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts) -> F.Column:
    """Timestamp truncated to the UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def country_request_share(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requests per country with the country's share of all matched requests.

    The total is a scalar subquery over the per-country result, so no row is
    moved into a single task.
    """
    by_country = requests_by_country(lines, lookup)
    total = by_country.agg(F.sum("n")).scalar()
    return by_country.withColumn("share", F.col("n") / total).orderBy(F.desc("n"), F.asc("country"))


def top_urls_per_country(lines: DataFrame, lookup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs of each country, ties by URL."""
    counts = country_url_counts(lines, lookup)
    ranked = top_per_group(counts, "country", [F.desc("n"), F.asc("url")], k)
    return ranked.select("country", F.col("pos").cast("int").alias("pos"), "url", "n")


def top_hosts(lines: DataFrame, lookup: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest client hosts, matched or not, with their country where known.

    The top list is taken with a distributed top-k; only its ``k`` hosts are
    then looked up, by a broadcast semi-join whose small side is bounded by ``k``.
    """
    counts = host_counts(extract_host(lines))
    top = counts.orderBy(F.desc("n"), F.asc("host")).limit(k)
    hosts = host_country(lookup)
    wanted = hosts.join(F.broadcast(top.select("host")), "host", "left_semi")
    labelled = top.join(wanted, "host", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("host")))
    # At most k rows reach this window.
    return labelled.select(rank.cast("int").alias("pos"), "host", "n", "country").orderBy("pos")


def hosts_per_country(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per country: distinct matched hosts, matched lines, and lines per host."""
    per_country = labelled_host_counts(lines, lookup).groupBy("country").agg(
        F.count("*").alias("hosts"), F.sum("n").cast("bigint").alias("n")
    )
    return per_country.withColumn("per_host", F.col("n") / F.col("hosts"))


def distinct_urls_per_country(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per country, the number of distinct URLs its hosts requested."""
    pairs = url_visits(lines, lookup).select("country", "url").distinct()
    return pairs.groupBy("country").agg(F.count("*").alias("urls"))


def country_count_per_url(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per URL, the number of distinct countries that requested it."""
    pairs = url_visits(lines, lookup).select("url", "country").distinct()
    return pairs.groupBy("url").agg(F.count("*").alias("countries"))


def url_request_count(lines: DataFrame) -> DataFrame:
    """Lines per URL over the whole log, matched or not, largest first."""
    counts = requests_with_url(lines).groupBy("url").agg(F.count("*").alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("url"))


def timed_requests(lines: DataFrame) -> DataFrame:
    """Request rows with ``ts`` for lines that fit the log format; others are left out."""
    return with_request_time(extract_host(lines)).where(F.col("ts").isNotNull())


def country_request_count_daily(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Matched lines per country and UTC day of the request time."""
    per_host_day = timed_requests(lines).groupBy("host", utc_day(F.col("ts")).alias("req_day")).agg(
        F.count("*").alias("n")
    )
    labelled = per_host_day.join(host_country(lookup), "host", "inner")
    return labelled.groupBy("country", "req_day").agg(F.sum("n").cast("bigint").alias("n"))


def host_activity_span(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per matched host: country, timed lines, first and last request time."""
    per_host = timed_requests(lines).groupBy("host").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_host.join(host_country(lookup), "host", "inner").select(
        "host", "country", "n", "first_ts", "last_ts"
    )


def lookup_label_inventory(lookup: DataFrame) -> DataFrame:
    """Each chosen country label with its number of hosts."""
    return host_country(lookup).groupBy("country").agg(F.count("*").alias("hosts"))


def approx_hosts_per_country(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estimated distinct matched hosts per country (HLL sketch per country)."""
    return approx_distinct_by(labelled_host_counts(lines, lookup), "country", "host", "hosts_est")


def approx_urls_per_country(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estimated distinct URLs per country: one sketch per host, merged by country."""
    return approx_distinct_by(requests_with_url(lines), "country", "url", "urls_est", via=("host", host_country(lookup)))


def approx_top_urls(lines: DataFrame, min_share: float = 0.005, slack: float = 0.001) -> DataFrame:
    """URLs with at least ``min_share`` of all requests with a URL, with undercounting estimates."""
    return heavy_hitters(requests_with_url(lines), "url", min_share, slack)


def approx_requests_per_host_quantiles(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per country, approximate median, 90th and 99th percentile of lines per matched host."""
    return approx_quantiles_by(
        labelled_host_counts(lines, lookup), "country", "n", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def report_reconciliation(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per country, independent totals checked against the three reports.

    ``requests``, ``url_requests``, ``hosts`` and ``kept_hosts`` come from one
    per-host pass; ``urls`` from distinct matched ``(country, url)`` pairs.
    ``ok`` compares them with report 1, the sums of both report 2 variants
    and the number of report 3 rows listing the country.
    """
    hosts = host_country(lookup)
    usable = F.col("url").isNotNull() & ~F.col("url").contains(",")
    per_host = extract_host_url(lines).groupBy("host").agg(
        F.count("*").alias("n"), F.count("url").alias("n_url"), F.max(usable).alias("kept")
    )
    base = per_host.join(hosts, "host", "inner").groupBy("country").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("n_url").cast("bigint").alias("url_requests"),
        F.count("*").alias("hosts"),
        F.count_if("kept").alias("kept_hosts"),
    )
    urls = url_visits(lines, lookup).select("country", "url").distinct().groupBy("country").agg(
        F.count("*").alias("urls")
    )
    r1 = requests_by_country(lines, lookup).select("country", F.col("n").alias("_r1"))
    r2 = country_url_counts(lines, lookup).groupBy("country").agg(F.sum("n").alias("_r2"))
    r3 = country_url_counts(lines, lookup, per_host=True).groupBy("country").agg(F.sum("n").alias("_r3"))
    r4 = (
        url_countries(lines, lookup)
        .select(F.explode(F.split("countries", ", ")).alias("country"))
        .groupBy("country").agg(F.count("*").alias("_r4"))
    )
    joined = base.join(urls, "country", "left")
    for side in (r1, r2, r3, r4):
        joined = joined.join(side, "country", "left")

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    ok = (
        (zero("requests") == zero("_r1"))
        & (zero("url_requests") == zero("_r2"))
        & (zero("kept_hosts") == zero("_r3"))
        & (zero("urls") == zero("_r4"))
    )
    return joined.select(
        "country", "requests", "url_requests", "hosts", "kept_hosts",
        zero("urls").cast("bigint").alias("urls"), ok.alias("ok"),
    )


def country_error_rate_daily(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per country and UTC day, matched lines that fit the log format and the share answered with an error."""
    parsed = extract_host(lines).withColumn("p", clf_fields("line")).where(F.col("p.ok"))
    per_host = parsed.groupBy("host", utc_day(F.col("p.ts")).alias("req_day")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("p.status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("p.status").between(500, 599)).alias("server_errors"),
    )
    sums = [F.sum(name).cast("bigint").alias(name) for name in ("n", "client_errors", "server_errors")]
    daily = per_host.join(host_country(lookup), "host", "inner").groupBy("country", "req_day").agg(*sums)
    return daily.withColumn("error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("n"))


def country_traffic_profile(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per country, from matched lines that fit the log format: lines, bytes served, 4xx and 5xx answers.

    Statistics are summed per host first, so the join sees one row per host.
    """
    parsed = extract_host(lines).withColumn("p", clf_fields("line")).where(F.col("p.ok"))
    per_host = parsed.groupBy("host").agg(
        F.count("*").alias("parsed_lines"),
        F.sum("p.bytes").alias("bytes"),
        F.count_if((F.col("p.status") >= 400) & (F.col("p.status") < 500)).alias("client_errors"),
        F.count_if(F.col("p.status") >= 500).alias("server_errors"),
    )
    labelled = per_host.join(host_country(lookup), "host", "inner")
    return labelled.groupBy("country").agg(
        F.sum("parsed_lines").cast("bigint").alias("parsed_lines"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.sum("client_errors").cast("bigint").alias("client_errors"),
        F.sum("server_errors").cast("bigint").alias("server_errors"),
    )
