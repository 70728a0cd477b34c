"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.sources.files import fresh_path

#: White space that separates words: a space and the characters from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there.

    Later steps then start from files every executor can read, so a lost
    executor never makes earlier steps run again.
    """
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, though ``use`` may read it for every array element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def held_out(key: Column) -> Column:
    """True for the third of all keys that no model may learn from."""
    return F.crc32(key.cast("string")) % 3 == 1


def drawn(rows: DataFrame, group: str, most: int) -> DataFrame:
    """At most ``most`` rows of each ``group``, chosen by a hash of the ``doc_id``.

    Where a group is much larger, a bound on the hash leaves about twice as many rows
    before they are dealt out by group, so that no task has to read or order a whole group.
    """
    sizes = F.broadcast(rows.groupBy(F.col(group).alias("of")).count())  # one row for each label or language
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    near = rows.join(sizes, F.col(group) == F.col("of")).withColumn("place", place).where(F.col("place") * F.col("count") < 2 * most)
    order = Window.partitionBy(group).orderBy("place", "doc_id")
    return near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most).select(*rows.columns)


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI; local files are memory-mapped when read."""
    fs, inner = pa.fs.FileSystem.from_uri(path)
    return (pa.fs.LocalFileSystem(use_mmap=True) if isinstance(fs, pa.fs.LocalFileSystem) else fs), inner
