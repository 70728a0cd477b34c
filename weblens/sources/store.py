"""Stored tables that change by whole, atomically committed versions.

A table lives in a folder of versions ``v=<number>``.  A new version is
written to a hidden staging folder beside them and renamed into place when
complete, so readers only ever see whole versions, and a job stopped while
writing leaves nothing a reader would pick up.  Committing a version that
already exists is a no-op, which makes a replayed step (the same batch or
run processed again after a restart) idempotent.

Several related outputs (for example a result and its bookkeeping) can be
written into one version as named parts; they become visible together.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from weblens.sources.files import delete_path, fresh_path, list_names, path_exists, rename_path

_VERSION = re.compile(r"^v=(\d+)$")


def pinned(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there.

    A join with a pinned table shuffles both of its sides itself, which lets
    adaptive execution split a partition that one busy key makes too large.
    """
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A folder of atomically committed versions, each holding named Parquet parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in list_names(self.spark, self.root):
            match = _VERSION.match(name)
            if match:
                found.append(int(match.group(1)))
        return sorted(found)

    def latest(self, below: int | None = None) -> int | None:
        candidates = [v for v in self.versions() if below is None or v < below]
        return candidates[-1] if candidates else None

    def path(self, version: int, part: str) -> str:
        return f"{self.root}/v={version:012d}/{part}"

    def read(self, part: str, version: int | None = None) -> DataFrame | None:
        """A part of a version (the latest by default), or None if there is none."""
        v = self.latest() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.path(v, part))

    def has(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.root}/v={version:012d}")

    def commit(self, version: int, parts: dict[str, DataFrame]) -> bool:
        """Write ``parts`` as version ``version``; False if that version already exists."""
        final = f"{self.root}/v={version:012d}"
        if path_exists(self.spark, final):
            return False
        staging = f"{self.root}/.v={version:012d}.staging-{uuid.uuid4().hex}"
        try:
            for name, df in parts.items():
                df.write.parquet(f"{staging}/{name}")
            rename_path(self.spark, staging, final)
        except BaseException:
            delete_path(self.spark, staging)
            raise
        return True
