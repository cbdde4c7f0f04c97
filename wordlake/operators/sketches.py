"""Heavy hitters from per-partition summaries.

Each input partition counts its own tokens with Arrow's C++ hash
(``pyarrow.compute.value_counts``, no Python objects per token) and keeps
only the words that reach ``epsilon`` of that partition's tokens. At most
``1/epsilon`` words per partition are shuffled, instead of its whole
vocabulary. Summing the kept counts undercounts a word by at most
``epsilon`` times the total, never overcounts, so thresholds on the
estimates can be made exact in both directions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the partition summary function to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "word string, count long"


def _summarize(epsilon: float):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        total = 0
        for batch in batches:
            words = batch.column(0)
            total += len(words)
            if len(words):
                counted = pc.value_counts(words)
                parts.append(pa.table({"word": counted.field("values"), "count": counted.field("counts")}))
        if not total:
            return
        merged = pa.concat_tables(parts).group_by("word").aggregate([("count", "sum")])
        kept = merged.filter(pc.greater_equal(merged["count_sum"], epsilon * total))
        yield pa.RecordBatch.from_arrays(
            [kept["word"].combine_chunks(), kept["count_sum"].combine_chunks().cast(pa.int64())],
            names=["word", "count"],
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.string()), pa.array([total], pa.int64())], names=["word", "count"]
        )

    return summarize


def partition_summaries(words: DataFrame, epsilon: float) -> DataFrame:
    """Per partition: ``word, count`` for words reaching ``epsilon`` of its tokens,
    and one row with a null word holding the partition's token total."""
    return words.select(F.col(words.columns[0]).alias("word")).mapInArrow(
        _summarize(epsilon), SUMMARY_SCHEMA
    )


def heavy_hitters(words: DataFrame, share: float, epsilon: float) -> DataFrame:
    """Words whose count is at least ``share`` of all tokens, with estimated counts.

    Every word at or above ``share`` is returned, no word below
    ``share - epsilon``, and each estimate is within ``epsilon`` of the
    total below the true count. The summaries are checkpointed, so the
    tokens are read once.
    """
    summaries = partition_summaries(words, epsilon).checkpoint()
    total = summaries.where(F.col("word").isNull()).agg(F.sum("count")).first()[0] or 0
    estimates = summaries.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.sum("count").alias("est_count")
    )
    return estimates.where(F.col("est_count") >= F.lit((share - epsilon) * total))
