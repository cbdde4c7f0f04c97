"""Cases that went wrong once: odd payloads, byte-order marks, settings and sizes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wordlake.cli import main
from wordlake.functions.payload import parse_object
from wordlake.operators import joins
from wordlake.plans import notifications, published, words
from wordlake.sinks.files import write_tsv_sorted
from wordlake.sinks.tables import merge_snapshot
from wordlake.sources.objects import newest_versions
from wordlake.sources.tables import read_table, spread, stream_table
from wordlake.streaming.arrivals import LatestCountPublisher, RawCountWriter, read_raw_counts
from wordlake.streaming.common import BatchLog, committed_children

# Payloads made up for this test.
NOT_ONE_OBJECT = ['{"bucket":"b"}] junk', '{"bucket":"b"},1] x', '{"a":1} {"b":2}', '{"a":1},{"b":2}', "[{}]", "", "1"]


def test_text_after_the_payload_object_is_refused(spark):
    rows = [(t, False) for t in NOT_ONE_OBJECT] + [('{"bucket":"b"}', True), (" {} \n", True)]
    df = spark.createDataFrame(rows, "data string, ok boolean")
    assert df.where(parse_object(F.col("data")).isNotNull() != F.col("ok")).count() == 0


def test_quarantine_passes_the_other_rows_on(spark, sf0001, tmp_path):
    bad = notifications.notification_quarantine(spark, sf0001, str(tmp_path / "bad"), str(tmp_path / "good"))
    everything = read_table(spark, sf0001, "notifications")
    good = spark.read.parquet(str(tmp_path / "good"))
    assert good.schema == everything.schema
    assert good.count() + bad.count() == everything.count()


def _objects(spark, rows):
    now = dt.datetime(2026, 10, 1)
    return spark.createDataFrame(
        [(f"{b}/{n}/{g}", b, n, g, bytearray(c.encode()), now) for b, n, g, c in rows],
        "id string, bucket string, name string, generation long, content binary, time_created timestamp",
    )


def test_bucket_of_empty_objects_has_no_words(spark, tmp_path):
    _objects(spark, [("a", "x", 1, "one two"), ("b", "y", 1, "")]).write.parquet(f"{tmp_path}/objects.parquet")
    found = words.approx_distinct_words_per_bucket(spark, str(tmp_path)).collect()
    assert {r["bucket"]: r["distinct_words"] for r in found} == {"a": 2, "b": 0}


def test_words_keep_their_byte_order_mark(spark, tmp_path):
    counts = spark.createDataFrame([("﻿word", 2), ("zoo", 1)], "word string, count long")
    write_tsv_sorted(counts, str(tmp_path / "tsv"), parts=2)
    assert sorted(map(tuple, published.read_tsv_counts(spark, str(tmp_path / "tsv")).collect())) == [("zoo", 1), ("﻿word", 2)]
    RawCountWriter(str(tmp_path / "raw"))(_objects(spark, [("a", "in/x +%é.txt", 7, "﻿﻿word zoo")]), 0)
    assert sorted(map(tuple, read_raw_counts(spark, str(tmp_path / "raw")).collect())) == [
        ("in/x +%é.txt", 7, "zoo", 1), ("in/x +%é.txt", 7, "﻿word", 1)
    ]


@pytest.fixture
def no_markers(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    yield
    conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_state_survives_a_cluster_without_success_markers(spark, tmp_path, no_markers):
    row = lambda k: spark.createDataFrame([(k,)], "k string")
    for k in "ab":
        merged = merge_snapshot(spark, str(tmp_path / "t"), row(k), lambda old, new: old.union(new))
    assert sorted(r["k"] for r in merged.collect()) == ["a", "b"]
    writer = RawCountWriter(str(tmp_path / "raw"))
    writer(_objects(spark, [("a", "x", 1, "one")]), 0)
    writer(_objects(spark, [("a", "x", 1, "two")]), 0)  # a replay leaves the complete batch alone
    assert [r["word"] for r in read_raw_counts(spark, str(tmp_path / "raw")).collect()] == ["one"]


def test_newest_versions_do_not_depend_on_the_broadcast_bound(spark, sf0001, monkeypatch):
    objects = read_table(spark, sf0001, "objects").select("id", "bucket", "name", "generation")
    small = sorted(r["id"] for r in newest_versions(objects).collect())
    monkeypatch.setattr(joins.broadcast_if_small, "__defaults__", (0, 0))
    assert sorted(r["id"] for r in newest_versions(objects).collect()) == small


def test_only_small_scans_are_spread(spark, sf0001):
    scan = read_table(spark, sf0001, "objects").select("name")
    assert spread(scan).rdd.getNumPartitions() > scan.rdd.getNumPartitions()
    assert spread(scan, max_bytes=1_000) is scan


def test_stream_with_a_bytes_bound_runs(spark, sf0001, tmp_path):
    stream = stream_table(spark, sf0001, "uploads", max_bytes_per_trigger=1_000_000).select("upload_id")
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/c").trigger(availableNow=True)
    query.start(str(tmp_path / "out")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == read_table(spark, sf0001, "uploads").count()


def test_log_reads_look_only_at_recent_folders(spark, tmp_path):
    log = BatchLog(str(tmp_path / "log"), spark.range(0).schema)
    for epoch in range(4):
        log.write(spark.range(1), epoch)
    assert committed_children(spark, log.root, "epoch=", after=1) == [2, 3]
    assert committed_children(spark, log.root, "epoch=", after=0, before=3) == [1, 2]


def test_markers_are_compacted_when_a_batch_publishes_nothing(spark, tmp_path):
    publisher = LatestCountPublisher(str(tmp_path / "out"), str(tmp_path / "markers"), compact_every=2)
    publisher(_objects(spark, [("a", "x", 5, "one")]), 0)
    publisher(_objects(spark, [("a", "x", 3, "old")]), 2)
    assert publisher.markers.snapshots(spark) == [2]


def test_counts_of_real_text_files(spark, tmp_path, monkeypatch):
    folder = tmp_path / "in[1]"
    folder.mkdir()
    (folder / "a.txt").write_text("Hello, hello world!\nOne two. Two\n")
    monkeypatch.setattr(spark, "stop", lambda: None)
    for source, out in ((folder / "a.txt", "file"), (folder, "folder")):
        assert main(["wordcount-text", str(source), str(tmp_path / out)]) == 0
        found = published.read_published_csv(spark, str(tmp_path / out)).collect()
        assert {r["word"]: r["count"] for r in found} == {"hello": 2, "world": 1, "one": 1, "two": 2}
        assert main(["wordcount-text-raw", str(source), str(tmp_path / f"{out}-raw")]) == 0
        found = published.read_tsv_counts(spark, str(tmp_path / f"{out}-raw")).collect()
        assert {r["word"]: r["count"] for r in found} == {
            "Hello,": 1, "hello": 1, "world!": 1, "One": 1, "two.": 1, "Two": 1
        }
