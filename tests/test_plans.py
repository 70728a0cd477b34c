"""Plan shape: built-in operators only, pruned scans, partial limits, join-strategy independence."""

from __future__ import annotations

import pytest

from weblens.jobs import reports, steps
from tests.oracle import spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.country_request_count, reports.country_url_count, reports.country_url_count_per_host,
    reports.url_country_list, reports.url_country_list_per_host, reports.top_urls_per_country,
    reports.report_reconciliation, steps.join_requests_country,
])
def test_reports_run_without_python(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_of(reports.country_request_count(spark, sf_small))
    assert "ReadSchema: struct<line:string>" in plan
    assert "ReadSchema: struct<log_file" not in plan


def test_top_urls_use_a_partial_group_limit(spark, sf_small):
    plan = plan_of(reports.top_urls_per_country(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_same_rows_without_broadcast_joins(spark, sf_small):
    jobs = [reports.country_request_count, reports.country_url_count, reports.url_country_list,
            steps.join_requests_country]
    before = [spark_rows(job(spark, sf_small)) for job in jobs]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        after = [spark_rows(job(spark, sf_small)) for job in jobs]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [sorted(rows) for rows in before] == [sorted(rows) for rows in after]
