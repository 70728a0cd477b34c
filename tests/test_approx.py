"""Approximate summaries checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from weblens.jobs import reports
from weblens.operators.approx import approx_distinct_by, heavy_hitters
from weblens.plans.reports import labelled_host_counts, requests_with_url, url_visits
from weblens.jobs.tables import access_log, host_lookup


def test_distinct_hosts_within_five_percent(spark, sf_mid):
    est = {r.country: r.hosts_est for r in reports.approx_hosts_per_country(spark, sf_mid).collect()}
    exact = {r.country: r.c for r in labelled_host_counts(access_log(spark, sf_mid), host_lookup(spark, sf_mid))
             .groupBy("country").agg(F.count("*").alias("c")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_distinct_urls_within_five_percent(spark, sf_mid):
    est = {r.country: r.urls_est for r in reports.approx_urls_per_country(spark, sf_mid).collect()}
    exact = {r.country: r.c for r in url_visits(access_log(spark, sf_mid), host_lookup(spark, sf_mid))
             .groupBy("country").agg(F.countDistinct("url").alias("c")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_sketch_on_large_distinct_set(spark):
    df = spark.range(200_000).select((F.col("id") % 2).alias("g"), F.col("id").cast("string").alias("v"))
    got = {r.g: r.d for r in approx_distinct_by(df, "g", "v", "d").collect()}
    assert all(abs(got[g] - 100_000) <= 5_000 for g in (0, 1))


def test_heavy_hitters_guarantee(spark, sf_mid):
    urls = [r.url for r in requests_with_url(access_log(spark, sf_mid)).select("url").collect()]
    freq, n = Counter(urls), len(urls)
    got = {r.url: r.n_est for r in reports.approx_top_urls(spark, sf_mid).collect()}
    for url, f in freq.items():
        if f >= 0.005 * n:
            assert url in got
        if f < 0.004 * n:
            assert url not in got
    for url, est in got.items():
        assert freq[url] - 0.001 * n <= est <= freq[url]


def test_heavy_hitters_on_skewed_partitions(spark):
    # One value holds a third of all rows, the rest are spread thin.
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("u")
    ).repartition(6)
    got = {r.u: r.n_est for r in heavy_hitters(df, "u", 0.005, 0.001).collect()}
    assert set(got) == {"hot"} and 10_000 - 30 <= got["hot"] <= 10_000


def test_quantiles_are_members_near_the_rank(spark, sf_mid):
    counts = labelled_host_counts(access_log(spark, sf_mid), host_lookup(spark, sf_mid)).collect()
    by_country: dict[str, list[int]] = {}
    for r in counts:
        by_country.setdefault(r.country, []).append(r.n)
    for r in reports.approx_requests_per_host_quantiles(spark, sf_mid).collect():
        values = sorted(by_country[r.country])
        h = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * h)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * h + 1
