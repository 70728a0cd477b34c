"""Byte positions of text lines, and streams over single files, folders and text."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from weblens.jobs import streams as jobs
from weblens.jobs.tables import access_log, host_lookup
from weblens.plans.incremental import LineStore
from weblens.plans import reports
from weblens.plans.reports import country_url_counts, requests_by_country
from weblens.sources.changes import ChangeTable
from weblens.sources.lines import read_log_lines
from weblens.sources.tsv import write_report
from weblens.streaming import reports as streams
from tests.fixtures import clf_line, lookup_df

#: Made up: all line ends, empty lines and letters of several bytes.
TEXT = "a b\r\nü\rc\n\n\r\nlast é\r\r\nend".encode()


def expected(data: bytes) -> list[tuple[int, str]]:
    at, out = 0, []
    for part in data.splitlines(keepends=True):
        out.append((at, part.rstrip(b"\r\n").decode()))
        at += len(part)
    return out


def test_positions_do_not_depend_on_splits(spark, scratch):
    data = TEXT + b"\n" + b"\n".join(b"line %d" % i for i in range(3000)) + b"\n"
    with open(os.path.join(scratch, "one.log"), "wb") as file:
        file.write(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "1000b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_log_lines(spark, scratch, "text").orderBy("byte_offset").collect()
            assert [(r.byte_offset, r.line) for r in rows] == expected(data)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_reports_scan_text_once_and_keep_the_last_url(spark, scratch):
    folder, lookup = f"{scratch}/logs", lookup_df(spark, ["a,Canada", "b,Peru"])
    os.makedirs(folder)
    for name in ("1.log", "2.log"):
        urls = [("ab"[i % 2], f"/{name}/{i}") for i in range(400)] + [("a", "/with,comma")]
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write("".join(clf_line(host, url) + "\r\n" for host, url in urls))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "3000b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            lines = read_log_lines(spark, folder, positions=False)
            kept = {tuple(r) for r in reports.country_url_count(lines, lookup, per_host=True).collect()}
            assert kept == {("Canada", "/2.log/398", 1), ("Peru", "/2.log/399", 1)}
            assert {tuple(r) for r in reports.country_request_count(lines, lookup).collect()} == {("Canada", 402), ("Peru", 400)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for report in (reports.country_request_count, reports.country_url_count, reports.url_country_list):
        plan = report(lines, lookup)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan text") == 1 and "hashpartitioning(log_file" not in plan


def test_placing_lines_opens_text_files_once(spark, scratch):
    for name in "ab":
        with open(f"{scratch}/{name}.log", "w", encoding="utf-8") as file:
            file.write("one\ntwo\n")
    lines = read_log_lines(spark, scratch, "text")
    for name in "ab":  # what was read once is not read again
        os.truncate(f"{scratch}/{name}.log", 0)
    assert sorted((r.byte_offset, r.line) for r in lines.collect()) == [(0, "one"), (0, "one"), (4, "two"), (4, "two")]


def test_bytes_of_other_encodings_stay(spark, scratch):
    data = "caf\u00e9 1\nend".encode("latin-1")
    with open(os.path.join(scratch, "latin.log"), "wb") as file:
        file.write(data)
    rows = read_log_lines(spark, scratch, "text").select("byte_offset", F.hex("line").alias("line")).orderBy("byte_offset")
    assert [tuple(r) for r in rows.collect()] == [(0, data[:6].hex().upper()), (7, b"end".hex().upper())]


def test_a_large_day_is_written_by_many_tasks(spark, scratch):
    store, day = LineStore(spark, scratch), "s/access.log-20240101"
    lines = spark.range(60_000).select(F.lit(day).alias("log_file"), F.col("id").alias("byte_offset"), F.sha2(F.col("id").cast("string"), 512).alias("line"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    try:
        store.ingest(lines)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert store.read().select("_metadata.file_path").distinct().count() >= 4
    assert store.read().select("byte_offset").distinct().count() == store.read().count() == 60_000


def test_text_files_offered_again_add_only_new_lines(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), LineStore(spark, os.path.join(scratch, "lines"))
    os.makedirs(landing)
    for batch in (range(10), range(10, 13)):
        for i in batch:
            with open(os.path.join(landing, f"f{i}.log"), "w", encoding="utf-8") as file:
                file.write("same\nsame\n" * (i + 1))
        store.ingest(read_log_lines(spark, landing, "text"))
        assert store.read().count() == sum(2 * (i + 1) for i in range(batch[-1] + 1))
    root = os.path.join(scratch, "stream")
    streams.ingest_lines(streams.log_stream(spark, landing, "text", max_files_per_trigger=4), root).awaitTermination()
    streamed = LineStore(spark, f"{root}/lines").read().select("byte_offset", "line")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, store.read().select("byte_offset", "line").collect()))


def test_first_run_without_lines_is_no_obstacle(spark, sf_small, scratch):
    store = LineStore(spark, scratch)
    lines = access_log(spark, sf_small)
    store.ingest(lines.where(F.lit(False)))
    assert store.read().count() == 0
    store.ingest(lines)
    assert store.read().count() == lines.dropDuplicates(["log_file", "byte_offset"]).count()


def test_stream_jobs_read_one_file_a_folder_and_an_empty_table(spark, sf_small, scratch):
    lines, lookup = access_log(spark, sf_small), host_lookup(spark, sf_small)
    for name, rows in (("folder", lines.repartition(3)), ("empty", lines.where(F.lit(False)))):
        rows.write.parquet(f"{scratch}/{name}/access_log.parquet")
        lookup.write.parquet(f"{scratch}/{name}/host_lookup.parquet")
    whole = sorted(map(tuple, requests_by_country(lines, lookup).collect()))
    for tables, want in ((sf_small, whole), (f"{scratch}/folder", whole), (f"{scratch}/empty", [])):
        assert sorted(map(tuple, jobs.stream_country_request_count(spark, tables).collect())) == want


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, streams.LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _hour(host: str, day: str, hour: int) -> str:
    return clf_line(host, "/x").replace("01/Jan/2024:00", f"{day}:{hour:02d}")


def test_one_wrong_clock_costs_no_other_line(spark, scratch):
    landing, root, file = f"{scratch}/landing", f"{scratch}/state", "s/access.log-20240101"
    day = "01/Jan/2024"
    batches = [
        [_hour("a", day, 1), _hour("a", "01/Jan/2099", 1)],
        [_hour("a", day, 2), _hour("a", day, 1), _hour("a", day, 6)],
        [_hour("a", day, 1), _hour("a", day, 9)],  # the first of these is hours late
        [_hour("a", day, 12)],
    ]
    for i, batch in enumerate(batches):
        _land(spark, landing, f"b{i}", [(file, 10 * i + k, line) for k, line in enumerate(batch)])
        stream = streams.log_stream(spark, f"{landing}/*")
        streams.hourly_country_requests_with_watermark(stream, lookup_df(spark, ["a,X"]), root).awaitTermination()
    found = [(r.hour_start.hour, r.n) for r in streams.current(spark, root).orderBy("hour_start").collect()]
    assert found == [(1, 2), (2, 1), (6, 1), (9, 1)][: len(found)] and len(found) >= 3


def test_closed_hours_are_not_broadcast(spark, sf_small, monkeypatch):
    plans, add = [], ChangeTable.add

    def noted(table, step, changes):
        plans.append(changes._jdf.queryExecution().executedPlan().toString())
        return add(table, step, changes)

    monkeypatch.setattr(ChangeTable, "add", noted)
    assert jobs.stream_hourly_country_requests_watermark(spark, sf_small).count() > 0
    assert plans and not any("BuildLeft" in plan for plan in plans)


def test_changed_label_moves_the_host(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/state"
    for i, label in enumerate(("Canada", "France")):
        _land(spark, landing, f"b{i}", [("s/access.log-20240101", i, clf_line("a", "/same"))])
        streams.country_url_count_per_host(streams.log_stream(spark, f"{landing}/*"), lookup_df(spark, [f"a,{label}"]), root).awaitTermination()
    assert [tuple(r) for r in streams.current(spark, root).collect()] == [("France", "/same", 1)]


def test_report_goes_to_a_relative_folder(spark, scratch, monkeypatch):
    target = os.path.relpath(os.path.join(scratch, "output"), os.getcwd())
    write_report(spark.createDataFrame([("a", 1)], "country string, n bigint"), target)
    assert os.listdir(scratch) == ["output"]
