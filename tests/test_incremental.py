"""Incremental merging and streaming: order independence, re-delivery and restarts."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from weblens.plans.incremental import IncrementalReport, LineStore, add_up, backfill
from weblens.plans.reports import country_url_counts, requests_by_country, url_countries
from weblens.sources.changes import ChangeTable
from weblens.streaming import reports as streams
from weblens.jobs.tables import access_log, host_lookup, log_files
from tests.fixtures import clf_line, lookup_df, raw_log_df


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_equals_batch_by_any_run_size(spark, sf_small, scratch):
    lines, lookup = access_log(spark, sf_small), host_lookup(spark, sf_small)
    distinct_lines = lines.dropDuplicates(["log_file", "byte_offset"])
    want = as_set(requests_by_country(distinct_lines, lookup))
    for period in ("day", "week"):
        got = backfill(spark, os.path.join(scratch, period), lines, log_files(spark, sf_small), lookup,
                       "country_request_count", period)
        assert as_set(got) == want


def test_redelivery_adds_nothing_and_resume_catches_up(spark, sf_small, scratch):
    lines, lookup = access_log(spark, sf_small), host_lookup(spark, sf_small)
    store = LineStore(spark, os.path.join(scratch, "lines"))
    report = IncrementalReport(spark, os.path.join(scratch, "urls"), "url_country_list")
    first = lines.where(F.col("log_file") < "web-000-001")
    store.ingest(first)
    report.catch_up(store, lookup)
    # A run that stops after ingesting but before merging: the next call merges it.
    store.ingest(lines)
    store.ingest(lines)
    assert report.catch_up(store, lookup) == store.runs()[-1]
    assert store.read().count() == lines.dropDuplicates(["log_file", "byte_offset"]).count()
    assert as_set(report.read()) == as_set(url_countries(lines, lookup))


def test_country_url_counts_merge(spark, sf_small, scratch):
    lines, lookup = access_log(spark, sf_small), host_lookup(spark, sf_small)
    got = backfill(spark, scratch, lines, log_files(spark, sf_small), lookup, "country_url_count", "day")
    assert as_set(got) == as_set(country_url_counts(lines.dropDuplicates(["log_file", "byte_offset"]), lookup))


def _landing(spark, sf_small, folder, parts=4):
    lines = access_log(spark, sf_small)
    for i in range(parts):
        lines.where(F.abs(F.hash("log_file", "byte_offset")) % parts == i).write.parquet(
            os.path.join(folder, f"batch-{i}"))
    return lines


def test_stream_counts_over_many_batches_and_restart(spark, sf_small, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    os.makedirs(landing)
    lines = access_log(spark, sf_small)
    lookup = host_lookup(spark, sf_small)
    staged = os.path.join(scratch, "staged")
    _landing(spark, sf_small, staged)
    batches = sorted(os.listdir(staged))
    # First two deliveries, then a stop; the restart picks up from the checkpoint.
    for name in batches[:2]:
        shutil.copytree(os.path.join(staged, name), os.path.join(landing, name))
    stream = streams.log_stream(spark, landing + "/*", max_files_per_trigger=1)
    streams.country_url_count(stream, lookup, root).awaitTermination()
    for name in batches[2:]:
        shutil.copytree(os.path.join(staged, name), os.path.join(landing, name))
    stream = streams.log_stream(spark, landing + "/*", max_files_per_trigger=1)
    streams.country_url_count(stream, lookup, root).awaitTermination()
    assert as_set(streams.current(spark, root)) == as_set(country_url_counts(lines, lookup))


def test_stream_per_host_moves_hosts(spark, sf_small, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    lines = _landing(spark, sf_small, landing)
    lookup = host_lookup(spark, sf_small)
    stream = streams.log_stream(spark, landing + "/*", max_files_per_trigger=1)
    streams.country_url_count_per_host(stream, lookup, root).awaitTermination()
    assert as_set(streams.current(spark, root)) == as_set(country_url_counts(lines, lookup, per_host=True))


def test_stream_ingest_is_exactly_once(spark, sf_small, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    lines = _landing(spark, sf_small, landing)
    lines.write.parquet(os.path.join(landing, "redelivered"))
    stream = streams.log_stream(spark, landing + "/*", max_files_per_trigger=1)
    streams.ingest_lines(stream, root).awaitTermination()
    stored = LineStore(spark, os.path.join(root, "lines")).read()
    assert stored.count() == lines.dropDuplicates(["log_file", "byte_offset"]).count()


def test_merged_files_are_recorded(spark, sf_small, scratch):
    lines = access_log(spark, sf_small)
    store = LineStore(spark, os.path.join(scratch, "lines"))
    store.ingest(lines.where(F.col("log_file") < "web-000-001"))
    store.ingest(lines)
    record = store.merged_files()
    first = {r.log_file for r in record.where("run = 1").collect()}
    assert first and all(f < "web-000-001" for f in first)
    assert record.agg(F.sum("positions")).first()[0] == lines.dropDuplicates(["log_file", "byte_offset"]).count()


def test_host_table_rebuild_replaces_both_parts(spark, sf_small, scratch):
    from weblens.jobs.delivery import build_host_country
    from weblens.sources.store import VersionedTable
    from tests.fixtures import lookup_df

    root = os.path.join(scratch, "hosts")
    build_host_country(spark, host_lookup(spark, sf_small), root)
    hosts = build_host_country(spark, lookup_df(spark, ["a,X", "bad"]), root)
    table = VersionedTable(spark, root)
    assert as_set(hosts) == [("a", "X")]
    assert [tuple(r) for r in table.read("rejected").select("line", "fields").collect()] == [("bad", 1)]


def test_batch_stored_before_a_stop_counts_once(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    for i in range(2):
        raw_log_df(spark, [clf_line("a", "/")] * 3, f"s/{i}").write.parquet(f"{landing}/b{i}")
        streams.country_request_count(streams.log_stream(spark, f"{landing}/*"), lookup_df(spark, ["a,X"]), root).awaitTermination()
        for name in (f"{i}", f".{i}.crc"):  # as if the stream had stopped before it noted the batch
            os.remove(os.path.join(root, "checkpoint", "commits", name))
        streams.country_request_count(streams.log_stream(spark, f"{landing}/*"), lookup_df(spark, ["a,X"]), root).awaitTermination()
        assert as_set(streams.current(spark, root)) == [("X", 3 * (i + 1))]


def test_changes_add_up_in_few_folders(spark, scratch):
    table = ChangeTable(spark, scratch, add_up("key"))
    assert table.read() is None and table.last_step() == 0
    for step in range(1, 31):
        rows = spark.createDataFrame([("all", 1), (f"k{step}", step)], "key string, n bigint").coalesce(1)
        assert table.add(step, rows) and not table.add(step, rows)
        assert len(table.folders()) <= 8
    assert dict(as_set(table.read())) == {"all": 30} | {f"k{step}": step for step in range(1, 31)}
    assert ChangeTable(spark, scratch, add_up("key")).last_step() == 30
    assert len(os.listdir(scratch)) <= 8 + 8  # merged folders do not pile up
