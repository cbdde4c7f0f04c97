"""Searches and keywords from the stored index, against their formulas in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests import plain_text as P
from tests.test_current import newest_texts
from wordlake.plans import search


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def indexed(request, spark, sf001, odd):
    tables = sf001 if request.param == "sf0.01" else odd
    counts = {key: Counter(P.normalized_tokens(text)) for key, text in newest_texts(tables).items()}
    counts = {key: c for key, c in counts.items() if c}
    return tables, search.index_objects(spark, tables), counts, Counter(w for c in counts.values() for w in c)


def test_searches_rank_objects_by_their_words(spark, indexed):
    tables, index, counts, holding = indexed
    frequent = " ".join(w for w, _ in holding.most_common(3))
    searches = [*search.SEARCHES, frequent, "no-such-word-anywhere", ""]
    n, average = len(counts), sum(c.total() for c in counts.values()) / len(counts)
    want = set()
    for text in searches:
        words = set(P.normalized_tokens(text))
        scores = {
            key: round(sum(
                math.log(1 + (n - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * c.total() / average)
                for w in sorted(words & c.keys())
            ), 6)
            for key, c in counts.items() if words & c.keys()
        }
        best = sorted(scores, key=lambda key: (-scores[key], key))[:10]
        want |= {(text, i + 1, *key, scores[key]) for i, key in enumerate(best)}
    assert {tuple(r) for r in search.search_objects(spark, tables, searches, index).collect()} == want


def test_keywords_are_frequent_here_and_rare_elsewhere(spark, indexed):
    tables, index, counts, holding = indexed
    want = set()
    for key, c in counts.items():
        scores = {w: round(n * math.log(len(counts) / holding[w]), 6) for w, n in c.items()}
        best = sorted(scores, key=lambda w: (-scores[w], w))[:10]
        want |= {(*key, i + 1, w, c[w], scores[w]) for i, w in enumerate(best)}
    assert {tuple(r) for r in search.keywords_per_object(spark, tables, index).collect()} == want


def test_an_empty_store_has_an_empty_index(spark, tmp_path):
    texts = spark.createDataFrame([("b", "n", None), ("b", "m", " ")], "bucket string, name string, text string")
    index = search.write_index(texts, str(tmp_path / "index"))
    assert search.search(spark, index, ["a word"]).collect() == search.keywords(spark, index).collect() == []


def test_a_search_reads_only_its_words(spark, indexed):
    _, index, _, _ = indexed
    plan = search.search(spark, index, ["Straße"])._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan and "EqualTo(word,straße)" in plan


def test_words_are_counted_row_by_row(spark):
    texts = spark.createDataFrame(
        [("b", "n", "To be, or not to be"), ("b", "m", "one"), ("b", "e", " . "), (None, None, "x x"), ("b", "z", None)],
        "bucket string, name string, text string",
    )
    counted = search.words_of_rows(texts)
    assert {tuple(r) for r in counted.collect()} == {
        ("b", "n", 6, "to", 2), ("b", "n", 6, "be", 2), ("b", "n", 6, "or", 1), ("b", "n", 6, "not", 1),
        ("b", "m", 1, "one", 1), (None, None, 2, "x", 2),
    }
    # A table of all rows' words would take as much memory as a task has text.
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_rows_of_one_object_are_indexed_together(spark, tmp_path):
    texts = spark.createDataFrame([("b", "n", "a b a")] * 2 + [("b", "m", "a")], "bucket string, name string, text string")
    index = search.write_index(texts, str(tmp_path / "index"))
    postings = {tuple(r) for r in spark.read.parquet(f"{index}/postings").select("name", "length", "word", "count").collect()}
    assert postings == {("n", 3, "a", 4), ("n", 3, "b", 2), ("m", 1, "a", 1)}
