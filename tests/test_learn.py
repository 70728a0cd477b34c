"""Learned host labels, judged on held-out hosts and on a log made up for the test."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from weblens.jobs import learn as learn_jobs
from weblens.jobs.tables import host_lookup, visit_log
from weblens.plans import learn
from weblens.sources.store import pinned
from tests.fixtures import lookup_df


def test_suggested_countries_are_as_right_as_they_claim(spark, sf_mid):
    labelled = learn.labelled_hosts(host_lookup(spark, sf_mid)).withColumn("is_ip", F.col("host").rlike("^[0-9.]+$"))
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    scored = learn.suggest(learn.learn_parts(train.drop("is_ip")), test).where("suggested_country IS NOT NULL")
    right = F.avg((F.col("suggested_country") == F.col("country")).cast("double")).alias("right")
    for row in scored.groupBy("is_ip").agg(right, F.avg("confidence").alias("claimed")).collect():
        assert abs(row.right - row.claimed) < 0.15, row
    majority = test.groupBy("country").count().agg(F.max("count")).first()[0] / test.count()
    assert scored.agg(right).first()[0] > majority + 0.15


def test_only_countries_are_suggested(spark, sf_small):
    rows = learn_jobs.infer_host_country(spark, sf_small).collect()
    assert rows and all(r.current_label in (None, learn.UNKNOWN) for r in rows)
    assert not {r.suggested_country for r in rows} & set(learn.NOT_COUNTRIES)
    assert all((r.confidence is None) == (r.suggested_country is None) and 0 <= (r.confidence or 0) <= 1 for r in rows)


def test_robots_are_known_by_their_behaviour(spark):
    """Made-up clients with names that say nothing: robots ask for robots.txt and many pages, people for few."""
    lines, lookup = [], []
    for i in range(120):
        robot = i % 3 == 0
        urls = ["/robots.txt", *[f"/page{k}" for k in range(12)]] if robot else ["/home", "/home", "/news", "/home"]
        for k, url in enumerate(urls):
            method = "HEAD" if robot and k % 2 else "GET"
            lines.append(("s/access.log-20260302", len(lines), f'h{i} - - [02/Mar/2026:{k:02d}:00:00 +0000] "{method} {url} HTTP/1.1" 200 5'))
        if i < 90:
            lookup.append(f"h{i},{'Robot' if robot else 'France'}")
    log = spark.createDataFrame(lines, "log_file string, byte_offset bigint, line string")
    found = {r.host: r.is_robot for r in learn.robot_host_detection(log, lookup_df(spark, lookup)).collect()}
    assert found == {f"h{i}": i % 3 == 0 for i in range(90, 120)}


def test_held_out_robots_are_found_better_than_by_robots_txt(spark, sf_mid):
    behaviour = pinned(learn.host_behaviour(visit_log(spark, sf_mid)), "behaviour")
    known = learn.robot_training_set(behaviour, host_lookup(spark, sf_mid))
    held_out = F.pmod(F.xxhash64("host"), F.lit(3)) == 0
    model = learn.robot_model().fit(known.where(~held_out))
    scored = model.transform(known.where(held_out)).select(
        F.col("label") == 1, vector_to_array("probability")[1] >= 0.5, F.col("robots_share") > 0).collect()
    robots = sum(robot for robot, _, _ in scored)
    found, flagged = sum(robot and flag for robot, flag, _ in scored), sum(flag for _, flag, _ in scored)
    assert found > sum(robot and rule for robot, _, rule in scored)
    assert found >= 0.7 * robots and found >= 0.8 * flagged
