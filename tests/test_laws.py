"""Laws the counts obey, and plan shapes that keep the work in the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import normalize
from wordlake.operators.counts import word_counts
from wordlake.plans import words
from wordlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("text")
    one = word_counts(docs.repartition(1)).collect()
    many = word_counts(docs.repartition(7)).collect()
    assert normalize(one) == normalize(many)


def test_per_object_counts_sum_to_the_corpus_count(spark, odd):
    per_object = words.wordcount_per_object(spark, odd).groupBy("word").agg(
        F.sum("count").cast("bigint").alias("count")
    )
    assert normalize(per_object.collect()) == normalize(words.wordcount_corpus(spark, odd).collect())
    total = words.token_totals_per_object(spark, odd).agg(F.sum("normalized_tokens")).first()[0]
    assert total == words.wordcount_corpus(spark, odd).agg(F.sum("count")).first()[0]


def test_object_counts_send_only_compressed_objects_to_python(spark, sf001):
    plan = _plan(words.wordcount_corpus(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "gunzip(CASE WHEN EndsWith(name" in plan
    assert "ReadSchema: struct<name:string,content:binary>" in plan
