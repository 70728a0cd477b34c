"""Headerless tab-separated report files.

Reports are written as plain text: values joined by single tabs, counts in
decimal, no header, quoting or escaping.  A value that is NULL or holds a tab,
carriage return or newline cannot be represented, so the write fails before
any file becomes visible.  Output goes to a hidden staging folder beside the
target and is renamed into place only when complete, so a stopped or failed
run never leaves a partial report and a rerun produces exactly one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblens.sources.files import delete_path, path_exists, qualified, rename_path

_BAD_CHARS = "[\t\r\n]"


def report_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: the row's values joined by tabs.

    A NULL value, or one holding a tab, carriage return or newline, raises
    an error when the rows are computed.
    """
    values = [F.col(name).cast("string") for name in df.columns]
    bad = F.lit(False)
    for v in values:
        bad = bad | v.isNull() | v.rlike(_BAD_CHARS)
    line = F.concat_ws("\t", *values)
    checked = F.when(bad, F.raise_error(F.concat(F.lit("value not representable in TSV: "), line))).otherwise(line)
    return df.select(checked.cast("string").alias("line"))


def write_report(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` (already in report order) as TSV text files into the new folder ``path``.

    Part files are numbered in row order, so reading them by name, then line,
    returns the rows in order.  ``single_file`` coalesces to one part.
    """
    spark = df.sparkSession
    target = qualified(spark, path).rstrip("/")
    if path_exists(spark, target):
        raise FileExistsError(f"output folder already exists: {target}")
    parent, _, name = target.rpartition("/")
    staging = f"{parent}/.{name}.staging-{uuid.uuid4().hex}"
    lines = report_lines(df)
    if single_file:
        lines = lines.coalesce(1)
    try:
        lines.write.option("lineSep", "\n").text(staging)
        rename_path(spark, staging, target)
    except BaseException:
        delete_path(spark, staging)
        raise
    return target


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files in ``path``, ordered by file name, then position in the file."""
    text = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    return text.orderBy("_file", "_block", "_row").select("line")


def read_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a TSV report back into typed columns, keeping its row order.

    A line with the wrong number of fields, or a field that does not convert
    to its column type, fails the job.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    n = len(schema.fields)
    fields = F.split(F.col("line"), "\t")
    checked = F.when(
        F.size(fields) != n,
        F.raise_error(F.concat(F.lit(f"expected {n} tab-separated fields: "), F.col("line"))),
    ).otherwise(fields)
    lines = read_lines_in_order(spark, path).select(checked.alias("_f"))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
            continue
        typed = raw.try_cast(field.dataType)
        invalid = F.raise_error(F.concat(F.lit(f"not a valid {field.dataType.simpleString()}: "), raw))
        cols.append(F.when(typed.isNull(), invalid).otherwise(typed).alias(field.name))
    return lines.select(*cols)
