"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("access_log", "host_lookup", "log_files", "visit_log")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "__int__") and not isinstance(value, (bool, str, dt.date)):
        return int(value)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return rows_of(duck(tables_dir).execute(sql).fetchall())


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {only_a} / sql-only {only_b} (spark {len(left)} rows, sql {len(right)} rows)"


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = sql_rows(tables_dir, sql)
    if ordered:
        assert got == want, diff(got, want)
    else:
        assert Counter(got) == Counter(want), diff(got, want)
