"""Loading raw log and lookup lines.

Log and lookup files are plain text.  They may also arrive already landed as
line tables in Parquet (``log_file, byte_offset, line`` for the log and
``list_file, line`` for the lookup); both shapes lead to the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.functions.lookup import drop_bom
from weblens.sources.store import pinned


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _is_parquet(path: str, fmt: str | None) -> bool:
    if fmt is not None:
        return fmt == "parquet"
    return path.rstrip("/").endswith(".parquet")


def text_lines(reader, path: str) -> DataFrame:
    """Text files cut at newlines, with what ``place_lines`` needs to find each line's position."""
    text = reader.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return text.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def place_lines(text: DataFrame) -> DataFrame:
    """Lines of text files with their byte position in the file, however the files were split for reading.

    The bytes of a file's earlier blocks and of the earlier lines of the same
    block are added up.  A carriage return ends a line too, alone or before a
    newline, and is no part of it.  The lines are stored first, so that each text file is opened
    once: a log may consist of very many small ones.
    """
    rows = pinned(text.withColumn("row", F.monotonically_increasing_id()), "text-lines").withColumn("bytes", F.octet_length("line") + 1)
    block = ["log_file", "block_start"]
    earlier_blocks = Window.partitionBy("log_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*block).agg(F.sum("bytes").alias("bytes"))
    blocks = blocks.select(*block, F.coalesce(F.sum("bytes").over(earlier_blocks), F.lit(0)).alias("before"))
    earlier_rows = Window.partitionBy(*block).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("bytes").over(earlier_rows), F.lit(0))).join(blocks, block)
    # Other lines keep their bytes, even those that are not valid UTF-8.
    parts = F.when(F.col("line").contains("\r"), F.split(F.regexp_replace("line", r"\r\z", ""), "\r")).otherwise(F.array("line"))
    start = F.col("before") + F.col("within")
    cut = placed.select("log_file", start.alias("start"), parts.alias("parts"), F.posexplode(parts).alias("nth", "line"))
    skipped = F.when(F.col("nth") == 0, 0).otherwise(F.octet_length(F.array_join(F.slice("parts", F.lit(1), F.col("nth")), "\r")) + 1)
    return cut.select("log_file", (F.col("start") + skipped).cast("bigint").alias("byte_offset"), "line")


def ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``log_file, block_start, row, line``, in a single scan.

    ``block_start`` and ``row`` order the lines of a file as they stand in it,
    but differ with the way Spark splits the files.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    return text.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )


def read_log_lines(spark: SparkSession, path: str, fmt: str | None = None, positions: bool = True) -> DataFrame:
    """Access-log lines as ``log_file, byte_offset, line``.

    For a line table the stored ``byte_offset`` is used.  For text files
    ``log_file`` is the file path and ``byte_offset`` the line's byte position.
    Positions cost a stored copy and a shuffle of all lines; reports need none, so
    they read text without (see ``ordered_lines``).
    """
    if _is_parquet(path, fmt):
        return spark.read.parquet(path).select("log_file", "byte_offset", "line")
    return place_lines(text_lines(spark.read, path)) if positions else ordered_lines(spark, path)


def read_lookup_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw lookup lines as ``list_file, line``, unparsed and unquoted."""
    if _is_parquet(path, fmt):
        return spark.read.parquet(path).select("list_file", "line")
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    return text.select(F.col("_metadata.file_name").alias("list_file"), F.col("value").alias("line"))


def scan_host_country(lookup: DataFrame) -> DataFrame:
    """Lookup lines without their leading byte-order mark, otherwise unchanged."""
    return lookup.select(drop_bom("line").alias("line"))
