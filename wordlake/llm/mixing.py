"""Mix sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson variable says whose mean is
its source's target repetition rate. The variable is read off the document's
hash, so the same table and seed give the same mixture. The copies are then
shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.operators.joins import broadcast_if_small
from wordlake.sources.tables import read_table, spread

# A greater rate is split into equal parts, whose Poisson variables add up.
MAX_MEAN = 16

# Steps of the distribution that are told apart; beyond lies less than 1e-15.
_STEPS = 80


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source, size``: characters of all texts, and one for each document."""
    size = F.coalesce(F.char_length("text"), F.lit(0)) + 1
    return docs.groupBy("source").agg(F.sum(size.cast("double")).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights ``source, weight`` that grow with a power of a source's size.

    An exponent of 1 keeps the shares of the sources, 0 makes them equal.
    """
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """``source, rate`` at which the mixture gets its weights and ``epochs`` times the input's size.

    A source without a weight has the rate 0. Weights need not add up to 1.
    """
    w = weights.select(F.col("source").alias("of"), "weight")
    joined = sizes.join(w, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "weight", F.coalesce("weight", F.lit(0.0))
    )
    total = joined.agg(F.sum("weight").alias("weights"), F.sum("size").alias("sizes"))
    share = F.try_divide(F.col("weight"), F.col("weights"))
    rate = F.lit(epochs) * share * F.col("sizes") / F.col("size")
    return joined.crossJoin(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 and so on, as an array."""
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(state["sums"], F.element_at(state["sums"], -1) + p).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), first, add, lambda state: state["sums"])


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat and shuffle documents: their columns and ``copy``, a number that tells copies apart.

    Needs a column ``source``; null is a source of its own. Equal rows are
    repeated equally often. A column ``copy`` of the input is replaced.
    """
    parts = F.ceil(F.col("rate") / MAX_MEAN)
    table = rates.where("rate > 0").select(
        F.col("source").alias("of"), parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("sums")
    )
    columns = [c for c in docs.columns if c.lower() != "copy"]
    key = [c for c in columns if c in ("doc_id", "text")] or columns
    rows = docs.select(F.struct(*columns).alias("doc"), F.xxhash64(F.lit(seed), *key).alias("hash"))
    drawn = F.shiftrightunsigned(F.xxhash64("hash", "part"), 11) / float(1 << 53)
    copies = (
        rows.join(broadcast_if_small(table), F.col("doc.source").eqNullSafe(F.col("of")))
        .select("doc", "hash", "sums", F.explode(F.sequence(F.lit(1), F.col("parts"))).alias("part"))
        .withColumn("drawn", drawn)
        .withColumn("n", F.size(F.filter("sums", lambda s: s <= F.col("drawn"))))
        .where("n > 0")
        .select("doc", "hash", "part", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k"))
        .select("doc", ((F.col("part") - 1) * (_STEPS + 1) + F.col("k")).alias("copy"), "hash")
        .withColumn("place", F.xxhash64("copy", "hash"))
    )
    return copies.repartition("place").sortWithinPartitions("place").select("doc.*", "copy")


def mix(docs: DataFrame, exponent: float = 0.5, seed: int = 0) -> DataFrame:
    """A mixture as large as ``docs`` in which large sources are tempered."""
    sizes = source_sizes(docs)
    return replicate(docs, repetition_rates(sizes, tempered_weights(sizes, exponent)), seed)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents with each source weighted by the square root of its size."""
    return mix(spread(read_table(spark, tables, "documents")))
