"""Small hand-built inputs with answers derived by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "log_file string, byte_offset bigint, line string"
LOOKUP_SCHEMA = "list_file string, line string"

#: (sequence, host, url) of a tiny log; host x is not in the lookup.
SMALL_LOG = [
    (1, "a", "/home"), (2, "a", "/home"), (3, "a", "/docs"), (4, "b", "/home"), (5, "c", "/home"),
    (6, "c", "/Zed?q=1"), (7, "c", "/diff?r=1,2"), (8, "d", "/docs"), (9, "x", "/home"),
]

#: Lookup lines of the tiny fixture; lookup host e sends no request.
SMALL_LOOKUP = ["a,Canada", "b,Canada", "c,United States", "d,Unknown Location", "e,France"]


def clf_line(host: str, url: str, second: int = 0) -> str:
    return f'{host} - - [01/Jan/2024:00:00:{second:02d} +0000] "GET {url} HTTP/1.1" 200 512'


def log_df(spark: SparkSession, rows: list[tuple[int, str, str]], log_file: str = "web-1/access.log-20240101") -> DataFrame:
    data = [(log_file, seq, clf_line(host, url, seq % 60)) for seq, host, url in rows]
    return spark.createDataFrame(data, LOG_SCHEMA)


def raw_log_df(spark: SparkSession, lines: list[str], log_file: str = "web-1/access.log-20240101") -> DataFrame:
    return spark.createDataFrame([(log_file, i * 100, line) for i, line in enumerate(lines)], LOG_SCHEMA)


def lookup_df(spark: SparkSession, lines: list[str], list_file: str = "hosts.csv") -> DataFrame:
    return spark.createDataFrame([(list_file, line) for line in lines], LOOKUP_SCHEMA)
