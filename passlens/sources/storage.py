"""Small file-system helpers over Hadoop's FileSystem API, so they work the
same on a local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (``_SUCCESS`` exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process wrote during the current run. Callers
    pass only paths they created themselves."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def mark(spark: SparkSession, path: str) -> None:
    """Make an empty file at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in a folder; none if it is missing."""
    fs, hpath = _fs_and_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []
