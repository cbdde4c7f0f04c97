"""Versioned Parquet tables: each write is a new snapshot folder beside the last.

A snapshot is ``<root>/v=<n>`` and counts once its ``_SUCCESS`` marker is
written (``MARKED`` asks for it, since a cluster may have markers off), so a reader never sees a half-written version and a writer never
overwrites the version it reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="

# Writer options for folders whose success marker is read later.
MARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


# Spark then deletes a query's shuffle files as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_step(df: DataFrame, path: str) -> DataFrame:
    """Write a table between two steps of a job and return a reader of it.

    Later steps read the table, so the shuffle files that led to it are freed at
    once. Otherwise those of all steps would fill the disks until the driver
    happens to collect its garbage.
    """
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write completed, in ascending order."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:010d}"


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(snapshot_path(root, versions[-1]))


def write_next(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next snapshot and return a reader of it."""
    versions = committed_versions(spark, root)
    path = snapshot_path(root, (versions[-1] + 1) if versions else 0)
    df.write.mode("overwrite").options(**MARKED).parquet(path)
    return spark.read.parquet(path)


def merge_snapshot(
    spark: SparkSession,
    root: str,
    updates: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``updates`` into the latest snapshot and write the result as a new one."""
    current = read_latest(spark, root)
    merged = updates if current is None else merge(current, updates)
    return write_next(spark, root, merged)
