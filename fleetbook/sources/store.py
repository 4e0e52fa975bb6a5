"""Folders in any store that Spark writes to, and removal of those this process made."""

from __future__ import annotations

from pyspark.sql import SparkSession

_made: set[str] = set()


def place(spark: SparkSession, path: str):
    """The file system and path object of a path."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    store, at = place(spark, path)
    return store.exists(at)


def names(spark: SparkSession, folder: str) -> list[str]:
    """What lies directly in a folder; nothing if there is no such folder."""
    store, at = place(spark, folder)
    return sorted(status.getPath().getName() for status in store.listStatus(at)) if store.exists(at) else []


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file that this process may remove again."""
    store, at = place(spark, path)
    store.create(at, False).close()
    mark_own(path)


def mark_own(path: str) -> str:
    """Note a new folder or file that this process is about to make."""
    _made.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a path, but only if this process made it; says whether it did."""
    if path not in _made:
        return False
    store, at = place(spark, path)
    store.delete(at, True)
    _made.discard(path)
    return True
