"""Stored tables that take in changes without being written anew.

Every step adds only the rows it changes, such as the counts of newly arrived
lines.  ``merge`` turns the rows of several steps into those of one, for
example by adding up counts of the same key, and is applied when the table is read.

So that readers find few folders, small neighbouring steps are merged into one
now and then.  A folder is merged only with newer ones of at least half its size in all, so a
row is written anew a few times however many steps follow, and the
number of folders grows with the logarithm of the table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weblens.sources.files import delete_path, folder_bytes, list_names, rename_path

_STEPS = re.compile(r"^steps=(\d+)-(\d+)$")
#: Folders that are merged at once, at least.
MERGED = 4
#: Merged folders that stay for readers who began before the merge.
KEPT = 8


class ChangeTable:
    """A table in folders ``steps=<first>-<last>``, each renamed into place when complete.

    A step that is already there is left alone, so it may be repeated after a stop.
    Folders whose rows were merged into another are removed a few merges later, but only
    if this object wrote them; those of earlier runs take no part in reads and can be deleted.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge = merge
        self._written: set[str] = set()
        self._merged: list[str] = []

    def folders(self) -> list[tuple[int, int]]:
        """First and last step of the folders that make up the table, newest first."""
        found = [(int(m.group(1)), int(m.group(2))) for m in map(_STEPS.match, list_names(self.spark, self.root)) if m]
        current: list[tuple[int, int]] = []
        for first, last in sorted(found, key=lambda steps: (-steps[1], steps[0])):
            if not current or last < current[-1][0]:
                current.append((first, last))
        return current

    def last_step(self) -> int:
        """The number of the latest step, 0 if there is none."""
        return max((last for _, last in self.folders()), default=0)

    def read(self) -> DataFrame | None:
        """The table after its latest step, None before the first."""
        folders = self.folders()
        return self.merge(self._rows(folders)) if folders else None

    def add(self, step: int, changes: DataFrame) -> bool:
        """Store the changes of ``step``, a number above all before it; False if it is already there."""
        before = self.last_step()
        if step <= before:
            return False
        self._write((before + 1, step), changes)
        self._merge_small()
        return True

    def _path(self, steps: tuple[int, int]) -> str:
        return f"{self.root}/steps={steps[0]:012d}-{steps[1]:012d}"

    def _rows(self, folders: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.parquet(*map(self._path, folders))

    def _write(self, steps: tuple[int, int], rows: DataFrame) -> None:
        staging = f"{self.root}/.staging-{uuid.uuid4().hex}"
        try:
            rows.write.parquet(staging)
            rename_path(self.spark, staging, self._path(steps))
        except BaseException:
            delete_path(self.spark, staging)
            raise
        self._written.add(self._path(steps))

    def _merge_small(self) -> None:
        small, size = [], 0
        for steps in self.folders():
            more = folder_bytes(self.spark, self._path(steps))
            if small and more > 2 * size:
                break
            small.append(steps)
            size += more
        if len(small) < MERGED:
            return
        self._write((small[-1][0], small[0][1]), self.merge(self._rows(small)))
        self._merged += [path for path in map(self._path, small) if path in self._written]
        while len(self._merged) > KEPT:
            delete_path(self.spark, self._merged.pop(0))
