"""Text-file readers, the file lister and the file sinks on made-up files."""

from __future__ import annotations

import gzip
import os

import pytest

from wordlake.sinks.files import write_csv_single, write_tsv_sorted
from wordlake.sources.files import list_files, read_text_file, read_text_folder


def test_one_file_framing_and_literal_names(spark, tmp_path):
    data = b"\xef\xbb\xbfA\r\nB\rC\n\nD\xff E"
    for name in ("a b.txt", "a,b.txt", "a[1].txt", "plain.txt"):
        (tmp_path / name).write_bytes(data)
    for name in ("a b.txt", "a,b.txt", "a[1].txt"):
        lines = [r.value for r in read_text_file(spark, str(tmp_path / name)).collect()]
        assert lines == ["A", "B", "C", "", "D� E"], name
    with pytest.raises(ValueError):
        read_text_file(spark, str(tmp_path / "_hidden.txt"))


def test_folder_skips_hidden_files_and_reads_gzip(spark, tmp_path):
    (tmp_path / "1.txt").write_text("one\n")
    (tmp_path / "2.txt.gz").write_bytes(gzip.compress(b"two\n"))
    (tmp_path / "_h.txt").write_text("hidden\n")
    (tmp_path / ".d").write_text("hidden\n")
    os.mkdir(tmp_path / "sub")
    (tmp_path / "sub" / "3.txt").write_text("three\n")
    flat = sorted(r.value for r in read_text_folder(spark, str(tmp_path)).collect())
    assert flat == ["one", "two"]
    deep = sorted(r.value for r in read_text_folder(spark, str(tmp_path), recursive=True).collect())
    assert deep == ["one", "three", "two"]


def test_listing_by_prefix_without_content(spark, tmp_path):
    (tmp_path / "wordcount-output").mkdir()
    (tmp_path / "wordcount-output" / "part-00000.csv").write_text("word,count\n")
    (tmp_path / "other.txt").write_text("x")
    got = {(r.name, r.length) for r in list_files(spark, str(tmp_path), "wordcount-output/part").collect()}
    assert got == {("wordcount-output/part-00000.csv", 11)}
    assert list_files(spark, str(tmp_path), "nothing").count() == 0


def test_csv_sink_replaces_and_writes_a_header_when_empty(spark, tmp_path):
    out = str(tmp_path / "csv")
    write_csv_single(spark.createDataFrame([(" a", 1)], "word string, count bigint"), out)
    write_csv_single(spark.createDataFrame([], "word string, count bigint"), out)
    parts = [p for p in os.listdir(out) if not p.startswith((".", "_"))]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as f:
        assert f.read() == "word,count\n"
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def test_tsv_sink_refuses_an_existing_folder(spark, tmp_path):
    out = str(tmp_path / "tsv")
    counts = spark.createDataFrame([("b", 1), ("a", 2), ("Z", 3)], "word string, count bigint")
    write_tsv_sorted(counts, out, parts=2)
    with pytest.raises(Exception):
        write_tsv_sorted(counts, out)
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in sorted(os.listdir(out)) if p.startswith("part-"))
    assert text == "Z\t3\na\t2\nb\t1\n"


def test_listing_keeps_names_as_they_are(spark, tmp_path):
    (tmp_path / "out dir").mkdir()
    (tmp_path / "out dir" / "a b[1],c.txt").write_text("xy")
    got = [(r.name, r.length) for r in list_files(spark, str(tmp_path), "out dir/").collect()]
    assert got == [("out dir/a b[1],c.txt", 2)]
