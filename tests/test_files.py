"""TSV report files, text inputs and the command-line entry point."""

from __future__ import annotations

import gzip
import os

import pytest

from weblens.__main__ import main
from weblens.plans.reports import UsageError, run_report
from weblens.sources.tsv import read_lines_in_order, read_report, write_report
from tests.fixtures import SMALL_LOG, SMALL_LOOKUP, clf_line, raw_log_df


def test_write_then_read_round_trip(spark, scratch):
    df = spark.createDataFrame([('Côte "d"', 5), ("", 3), ("Ünïcode 𝔘", 2)], "country string, n bigint").orderBy("n")
    out = write_report(df.orderBy("n"), os.path.join(scratch, "r1"))
    assert [r.line for r in read_lines_in_order(spark, out).collect()] == ["Ünïcode 𝔘\t2", "\t3", 'Côte "d"\t5']
    back = read_report(spark, out, "country string, n bigint")
    assert [tuple(r) for r in back.collect()] == [("Ünïcode 𝔘", 2), ("", 3), ('Côte "d"', 5)]
    assert dict(back.dtypes) == {"country": "string", "n": "bigint"}


@pytest.mark.parametrize("bad", ["a\tb", "a\nb", "a\rb", None])
def test_unrepresentable_values_fail_and_leave_nothing(spark, scratch, bad):
    df = spark.createDataFrame([("ok", 1), (bad, 2)], "country string, n bigint")
    target = os.path.join(scratch, "out")
    with pytest.raises(Exception):
        write_report(df, target)
    assert os.listdir(scratch) == []


def test_existing_folder_is_refused(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "country string, n bigint")
    write_report(df, os.path.join(scratch, "out"))
    with pytest.raises(FileExistsError):
        write_report(df, os.path.join(scratch, "out"))


def test_reading_a_malformed_report_fails(spark, scratch):
    folder = os.path.join(scratch, "bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w") as f:
        f.write("a\t1\nb\tnot-a-number\n")
    with pytest.raises(Exception):
        read_report(spark, folder, "country string, n bigint").collect()


def _write_text_inputs(folder: str) -> tuple[str, str]:
    logs = os.path.join(folder, "logs")
    hosts = os.path.join(folder, "hosts")
    os.makedirs(os.path.join(logs, "web-1"))
    os.makedirs(hosts)
    lines = [clf_line(h, u, s) for s, h, u in SMALL_LOG]
    with open(os.path.join(logs, "web-1", "access.log-20240101"), "w", newline="") as f:
        f.write("\r\n".join(lines[:5]) + "\r\n")
    with gzip.open(os.path.join(logs, "web-1", "access.log-20240102.gz"), "wt") as f:
        f.write("\n".join(lines[5:]) + "\n")
    with open(os.path.join(hosts, "hosts.csv"), "w", encoding="utf-8") as f:
        f.write("﻿" + "\n".join(SMALL_LOOKUP) + "\n")
    return logs, hosts


def test_run_report_on_text_files(spark, scratch):
    logs, hosts = _write_text_inputs(scratch)
    out = os.path.join(scratch, "report")
    lines = [r.line for r in run_report(spark, "countryRequestCount", logs, hosts, out).collect()]
    assert lines == ["Canada\t4", "United States\t3", "Unknown Location\t1"]


def test_run_report_rejects_bad_arguments(spark, scratch):
    logs, hosts = _write_text_inputs(scratch)
    with pytest.raises(UsageError):
        run_report(spark, "Nope", logs, hosts, os.path.join(scratch, "x"))
    with pytest.raises(UsageError):
        run_report(spark, "URLCountryList", logs, hosts, "")
    assert not os.path.exists(os.path.join(scratch, "x"))


def test_command_line_exit_status(spark, scratch):
    logs, hosts = _write_text_inputs(scratch)
    out = os.path.join(scratch, "cli")
    assert main(["URLCountryList", logs, hosts, out], spark=spark) == 0
    assert main(["URLCountryList", logs, hosts, out], spark=spark) == 1
    assert main(["URLCountryList", logs], spark=spark) == 2
    assert main(["Other", logs, hosts, os.path.join(scratch, "o")], spark=spark) == 2


@pytest.mark.parametrize("fmt", ["text", "parquet"])
def test_incomplete_files_are_reported_before_a_report(spark, scratch, caplog, fmt):
    logs, hosts = f"{scratch}/logs", os.path.join(scratch, "hosts.csv")
    lines = raw_log_df(spark, [clf_line("a", "/")] * 2, "s/one").union(raw_log_df(spark, [clf_line("a", "/")], "s/two"))
    if fmt == "text":
        for name, n in (("one", 2), ("two", 1)):
            os.makedirs(f"{logs}/s", exist_ok=True)
            with open(f"{logs}/s/{name}", "w", encoding="utf-8") as file:
                file.write((clf_line("a", "/") + "\n") * n)
    else:
        logs += ".parquet"
        lines.union(lines.where("log_file = 's/one'")).write.parquet(logs)  # one file came twice
    with open(hosts, "w", encoding="utf-8") as file:
        file.write("a,Canada\n")
    manifest = [("s/one", 2), ("s/two", 5), ("s/never", 1)]
    spark.createDataFrame(manifest, "log_file string, line_count bigint").write.parquet(f"{scratch}/manifest")
    run_report(spark, "CountryRequestCount", logs, hosts, f"{scratch}/out", lookup_format="text", manifest_path=f"{scratch}/manifest")
    warning = [r for r in caplog.records if "not complete" in r.message]
    assert len(warning) == 1 and warning[0].args[0] == 2
    assert {tuple(r) for r in spark.read.parquet(warning[0].args[1]).select("log_file", "status").collect()} == {("s/two", "short"), ("s/never", "missing")}
