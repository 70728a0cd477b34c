"""File-system helpers that go through Hadoop's FileSystem API.

Every path may live on HDFS, an object store or the local disk; the
FileSystem for a path comes from the session's Hadoop configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in full, with its file system and the working folder of a relative path."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; fails when ``dst`` exists or the rename is refused."""
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    if fs.exists(hdst):
        raise FileExistsError(dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created itself in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files in a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either falls back to a fresh temporary
    folder, which is then also made the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return str(configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="weblens-")
    sc.setCheckpointDir(local)
    return local


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the work root."""
    return f"{work_root(spark)}/weblens/{purpose}-{uuid.uuid4().hex}"
