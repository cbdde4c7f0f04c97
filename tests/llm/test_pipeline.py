"""Stages of the corpus pipeline on small documents made up for these tests."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_one_of_each_group_of_copies_stays(spark):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcde")
    rows = [
        (1, a), (1, a), (None, a), (2, a + " more"),
        (None, b), (5, b), (None, b + " more"), (9, b),
        (None, c), (None, c),
        (7, d), (7, e),
    ]
    docs = spark.createDataFrame([(t, i, "kept") for i, t in rows], "text string, doc_id long, key string").repartition(3)
    found = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(a, 1, "kept"), (b, 5, "kept"), (c, None, "kept"), (d, 7, "kept"), (e, 7, "kept")]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_take_odd_rows(spark, tmp_path, stage):
    good = " ".join(f"the {w} of a long day and the old house by the sea is here" for w in ("door", "roof", "wall"))
    # Columns named like the stages' own results, a missing text, an empty one and repeated rows.
    schema = "doc_id long, text string, source string, n_chars long, spans string, copy int, n_words int, doc string, key int"
    rows = [(i, t, "s", 1, "own", 7, -1, "mine", 3) for i, t in enumerate([good, None, "", good + " mail a@b.example"] + [good] * 2)]
    rows += [(None, "x " * 20, None, None, None, None, None, None, None)] * 2
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    found = stage(spark, docs, "")
    assert found.schema.names == docs.schema.names
    assert {r["spans"] for r in found.collect()} <= {"own", None} and {r["copy"] for r in found.collect()} <= {7, None}
    assert stage(spark, docs.limit(0), "").count() == 0
