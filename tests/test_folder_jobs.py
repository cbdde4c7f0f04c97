"""Uploading, counting and watching real files, on files made up for these tests."""

from __future__ import annotations

import os
import time
import uuid

import pytest

from wordlake.cli import main
from wordlake.plans.files import IF_ABSENT, REPLACE, count_each_file, upload_files, watch_and_count
from wordlake.sinks.store import read_objects
from wordlake.sources.files import list_files
from wordlake.streaming.arrivals import PerObjectCounter


def put(folder, **files: bytes) -> None:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / f".{name}").write_bytes(content)
        os.rename(folder / f".{name}", folder / f"{name}.txt")


def counted(spark, out) -> dict:
    found: dict = {}
    for name, word, n in PerObjectCounter(f"{out}/counts").published(spark).collect():
        found.setdefault(name, {})[word] = n
    return found


def test_watched_folder_counts_each_new_file_once(spark, tmp_path):
    folder, out = tmp_path / "in[1] a", tmp_path / "out"
    put(folder, a=b"\xef\xbb\xbfOne two, one\r\nTWO \xff", b=b"", c=b"...")
    watch = lambda: watch_and_count(spark, str(folder), str(out), max_files_per_trigger=1, available_now=True)
    watch().awaitTermination()
    assert counted(spark, out) == {"a.txt": {"one": 2, "two": 2, "�": 1}}
    put(folder, d=b"new file")
    (folder / ".half").write_bytes(b"not complete")
    watch().awaitTermination()
    logged = PerObjectCounter(f"{out}/counts").versions.read(spark).collect()
    assert sorted(r["name"] for r in logged) == ["a.txt", "c.txt", "d.txt"]  # none of them twice
    assert counted(spark, out) == {"a.txt": {"one": 2, "two": 2, "�": 1}, "d.txt": {"new": 1, "file": 1}}
    with pytest.raises(ValueError):
        watch_and_count(spark, str(folder), f"{folder}/out")


def test_running_watch_sees_later_files(spark, tmp_path):
    put(tmp_path / "in", a=b"first")
    query = watch_and_count(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    try:
        query.processAllAvailable()
        put(tmp_path / "in", b=b"second")
        query.processAllAvailable()
    finally:
        query.stop()
    assert counted(spark, tmp_path / "out") == {"a.txt": {"first": 1}, "b.txt": {"second": 1}}


def test_running_watch_does_not_wait_between_full_batches(spark, tmp_path):
    put(tmp_path / "in", a=b"first", b=b"second", c=b"third", d=b"fourth")
    began = time.monotonic()
    query = watch_and_count(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_trigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert time.monotonic() - began < 60
    assert len(counted(spark, tmp_path / "out")) == 4


def parts(store) -> dict[str, list[str]]:
    return {p: sorted(os.listdir(store / p)) for p in os.listdir(store) if p.startswith("part=")}


def test_uploads_touch_only_the_folders_of_their_names(spark, tmp_path):
    source, store = tmp_path / "files", tmp_path / "store"
    put(source, **{f"n{i}": bytes([i, 255, 10]) for i in range(40)})
    (source / "sub").mkdir()
    (source / "sub" / "é b.txt").write_bytes(b"")
    report = upload_files(spark, str(source), str(store), "lake").collect()
    assert len(report) == 41 and {r["status"] for r in report} == {"uploaded"}
    held = {r["name"]: r["content"] for r in read_objects(spark, str(store)).collect()}
    assert held == {f"n{i}.txt": bytes([i, 255, 10]) for i in range(40)} | {"sub/é b.txt": b""}

    before = parts(store)
    one = upload_files(spark, str(source / "n3.txt"), str(store), "lake", name="n7.txt").collect()
    assert [tuple(r) for r in one] == [("n7.txt", "uploaded", 3, "gs://lake/n7.txt")]
    changed = [p for p, files in parts(store).items() if files != before[p]]
    assert len(changed) == 1
    held = {r["name"]: r["content"] for r in read_objects(spark, str(store)).collect()}
    assert len(held) == 41 and held["n7.txt"] == bytes([3, 255, 10])

    put(source, new=b"x", n1=b"changed")
    before = parts(store)
    report = {r["name"]: r["status"] for r in upload_files(spark, str(source), str(store), "lake", IF_ABSENT).collect()}
    assert [n for n, status in report.items() if status == "uploaded"] == ["new.txt"] and len(report) == 42
    after = parts(store)
    assert sum(len(set(after[p]) - set(before.get(p, []))) > 0 for p in after) == 1
    assert all(set(before[p]) <= set(after[p]) for p in before)
    assert set(r["status"] for r in upload_files(spark, str(source), str(store), "lake", IF_ABSENT).collect()) == {"rejected"}
    with pytest.raises(Exception):
        upload_files(spark, str(tmp_path / "missing"), str(store), "lake")


def test_each_file_has_a_result_of_its_own(spark, tmp_path, capsys):
    put(tmp_path / "in", **{"a b": b"One one, two", "none": b"", "marks": b"?!\n"})
    for _ in range(2):
        found = {r["file"]: r for r in count_each_file(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
        assert {k: (r["tokens"], r["words"]) for k, r in found.items()} == {"a b.txt": (3, 2), "none.txt": (0, 0), "marks.txt": (0, 0)}
        for r in found.values():
            path = r["message"].removeprefix("Result is saved to ")
            assert open(path).read() == "word,count\n" + "one,2\ntwo,1\n" * (r["file"] == "a b.txt")
    assert main(["wordcount-each", str(tmp_path / "in"), str(tmp_path / "more")]) == 0
    assert capsys.readouterr().out.count("Result is saved to ") == 3


def test_jobs_print_where_their_result_is(spark, tmp_path, capsys):
    put(tmp_path / "in", a=b"one")
    assert main(["wordcount-text", str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    assert capsys.readouterr().out == f"Result is saved to {tmp_path}/out\n"
    assert main(["upload", str(tmp_path / "in"), str(tmp_path / "store"), "lake"]) == 0
    assert capsys.readouterr().out == "a.txt uploaded: gs://lake/a.txt\n"


def test_listing_starts_at_the_folder_of_the_prefix(spark, tmp_path):
    put(tmp_path / "a", x=b"1", y=b"2")
    put(tmp_path / "b", x=b"1")
    found = list_files(spark, str(tmp_path), "a/x")
    assert [r["name"] for r in found.collect()] == ["a/x.txt"]
    assert all("/a/" in f for f in found.inputFiles())


def most_tasks(spark, job) -> int:
    """The most tasks that any stage of a job had."""
    group, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "test")
    job()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


@pytest.fixture
def two_files_a_task(spark):
    """Tasks take so few bytes that Spark alone would give them two small files each."""
    bound = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(bound)
    spark.conf.set(bound, "8m")
    yield
    spark.conf.set(bound, before)


def test_small_files_are_counted_many_at_a_time(spark, tmp_path, two_files_a_task):
    put(tmp_path / "in", **{f"n{i}": b"one two" for i in range(80)})
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    assert most_tasks(spark, lambda: count_each_file(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()) < 30
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost


@pytest.mark.parametrize("mode", [REPLACE, IF_ABSENT])
def test_small_files_are_stored_many_at_a_time(spark, tmp_path, two_files_a_task, mode):
    put(tmp_path / "in", **{f"n{i}": b"one" for i in range(80)})
    put(tmp_path / "old", n0=b"old", m=b"old")
    upload_files(spark, str(tmp_path / "old"), str(tmp_path / "store"), "lake")
    assert most_tasks(spark, lambda: upload_files(spark, str(tmp_path / "in"), str(tmp_path / "store"), "lake", mode)) < 30
    held = {r["name"]: r["content"] for r in read_objects(spark, str(tmp_path / "store")).collect()}
    new = {f"n{i}.txt": b"one" for i in range(80)} | {"m.txt": b"old"}
    assert held == (new if mode == REPLACE else new | {"n0.txt": b"old"})
