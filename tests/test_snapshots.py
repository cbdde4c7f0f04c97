"""Versioned Parquet snapshots: each write is a new version beside the last."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from wordlake.sinks import tables
from wordlake.sinks.tables import committed_versions, merge_snapshot, read_latest, write_next


def test_versions_follow_each_other_and_merges_read_the_latest(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_latest(spark, root) is None
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    write_next(spark, root, first)

    def merge(current, updates):
        return current.unionByName(updates).groupBy("k").agg(F.max("v").alias("v"))

    updates = spark.createDataFrame([("b", 5), ("c", 3)], "k string, v bigint")
    merged = merge_snapshot(spark, root, updates, merge)
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1), ("b", 5), ("c", 3)]
    again = merge_snapshot(spark, root, updates, merge)
    assert sorted(tuple(r) for r in again.collect()) == [("a", 1), ("b", 5), ("c", 3)]
    assert committed_versions(spark, root) == [0, 1, 2]
    assert sorted(tuple(r) for r in read_latest(spark, root).collect()) == [("a", 1), ("b", 5), ("c", 3)]


def test_a_written_step_leaves_no_shuffle_files(spark, tmp_path):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = lambda: {n for n in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in n}
    setting = spark.conf.get(tables.FREE_SHUFFLES)
    before = held()
    step = tables.write_step(spark.range(1_000).repartition(3), str(tmp_path / "step"))
    until = time.monotonic() + 20
    while held() - before and time.monotonic() < until:
        time.sleep(0.1)  # files are deleted in the background
    assert not held() - before
    assert step.count() == 1_000 and spark.conf.get(tables.FREE_SHUFFLES) == setting
