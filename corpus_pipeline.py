"""Prepare a text corpus for training: filter, de-duplicate, redact, mix, encode.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result to shared storage and reads it back, so that a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.llm import bpe, jaccard, mixing, pii, quality
from wordlake.operators.joins import broadcast_if_small
from wordlake.session import fresh_dir
from wordlake.sources.tables import read_table, spread


def keeping_columns(docs: DataFrame, used: set[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` while all columns but the ``used`` ones have names that clash with nothing."""
    names = [c if c in used else f"kept_{i}" for i, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; null texts go too, having no words."""
    work = fresh_dir(spark, "quality")

    def rate(rows: DataFrame) -> DataFrame:
        quality.with_measures(spread(rows)).write.parquet(work)
        rated = quality.judge(spark.read.parquet(work))
        return rated.where(~quality.failed() & (F.col("p_good") >= 0.5))

    return keeping_columns(docs, {"text"}, rate)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of least id of each group that shares most five-word sequences.

    Ids may be missing or repeated, so every row gets a key of its own. Exactly
    one row of a group stays, one without an id only if no other has one.
    """
    work = fresh_dir(spark, "near-copies")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    groups = jaccard.similar_groups(rows.select(F.col("key").alias("doc_id"), "doc.text"), f"{work}/similar")
    groups = groups.select(F.col("doc_id").alias("key"), "component_id")
    groups.join(rows.select("key", "doc.doc_id"), "key").write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")
    least = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key"))
    kept = members.groupBy("component_id").agg(least.alias("least")).select("least.key")
    copies = members.join(kept, "key", "left_anti").select("key")
    return rows.join(broadcast_if_small(copies), "key", "left_anti").select("doc.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; null texts become empty, repeated rows stay."""
    model = pii.train(pii.labelled_examples(spark))
    n_chars = F.char_length("text").cast("long")
    find = lambda rows: pii.find_personal_data(rows, model, redacted="text").withColumn("n_chars", n_chars)
    return keeping_columns(docs, {"text", "n_chars"}, find)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that large sources do not dominate, and shuffle them.

    Documents without a source form one of their own. Equal rows are repeated equally often.
    """
    return keeping_columns(docs, {"doc_id", "text", "source"}, mixing.mix)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, ids``: the token ids of each document, none for a null or empty text."""
    return bpe.encode(docs, bpe.tokenizer_file(), keep=["doc_id", "source"])


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", redact),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
