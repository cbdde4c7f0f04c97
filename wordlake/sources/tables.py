"""Readers for the tables the jobs work on, in batch and as streams.

A *tables folder* holds one Parquet dataset per table, either as a single
file ``<name>.parquet`` or as a directory of part files. Every job takes
the folder as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Batch read of one table. Columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(tables, name))


# Tables above this many bytes on disk are never spread.
SPREAD_MAX_BYTES = 256 * 1024 * 1024


def scanned_bytes(scan: DataFrame) -> int:
    """Bytes of the files that a scan reads from, before any column is dropped."""
    leaves = scan._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def spread(scan: DataFrame, max_bytes: int = SPREAD_MAX_BYTES) -> DataFrame:
    """Spread the scan of a small table that has fewer partitions than there are cores.

    A small table written as one row group is scanned by one task; text
    work on it then runs on one core. Such a scan is spread over two tasks
    per core, which balances rows of very different lengths better than one
    per core. A table above ``max_bytes`` is returned untouched however many
    cores there are, so its content is never shuffled for this.

    Pass a plain scan (with projections and filters only): counting the
    partitions of a plan that shuffles would run its shuffles.
    """
    if "Exchange" in scan._jdf.queryExecution().executedPlan().toString():
        raise ValueError("spread() takes a table scan, not a plan that shuffles")
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scanned_bytes(scan) <= max_bytes and scan.rdd.getNumPartitions() < cores:
        return scan.repartition(2 * cores)
    return scan


# What opening a file costs, as bytes that could be read meanwhile.
OPEN_COST = 128 * 1024


@contextmanager
def many_files_a_task(spark: SparkSession) -> Iterator[None]:
    """Let tasks that start in this block read or list many small files each.

    Spark counts an opened file as 4 MB and lists each of many folders in a task
    of its own, so a few KB take a task that costs more to start than to run. A
    task still reads no more bytes than ``spark.sql.files.maxPartitionBytes``, and
    every core gets its share.
    """
    settings = {
        "spark.sql.files.openCostInBytes": OPEN_COST,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4 * spark.sparkContext.defaultParallelism,
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def table_schema(spark: SparkSession, tables: str, name: str):
    return read_table(spark, tables, name).schema


# Default bound on the new files one micro-batch takes from a watched table.
MAX_FILES_PER_TRIGGER = 16


def stream_table(
    spark: SparkSession,
    tables: str,
    name: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of newly arriving Parquet files.

    A directory dataset is watched directly. A single-file dataset is
    watched through its folder with a file-name filter, because the file
    source only watches directories. Each micro-batch takes at most
    ``max_files_per_trigger`` files or, when it is given, about
    ``max_bytes_per_trigger`` bytes; Spark takes one bound only.
    """
    schema = table_schema(spark, tables, name)
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, in whatever file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
