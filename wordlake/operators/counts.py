"""Word counting and ranking.

A count is ``explode`` of a token array followed by ``groupBy().count()``:
Spark combines map-side (partial aggregation) before the shuffle, which
also absorbs the skew of very frequent words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordlake.functions.text import split_normalized, split_raw, tokenize_normalized, tokenize_raw

NORMALIZED = "normalized"
RAW = "raw"


def tokens(text: Column, mode: str = NORMALIZED) -> Column:
    """Token array of ``text`` in the given mode."""
    if mode == NORMALIZED:
        return tokenize_normalized(text)
    if mode == RAW:
        return tokenize_raw(text)
    raise ValueError(f"unknown tokenizer mode {mode!r}")


def splits(text: Column, mode: str = NORMALIZED) -> Column:
    """Split array of ``text`` that may hold empty strings at its ends."""
    if mode == NORMALIZED:
        return split_normalized(text)
    if mode == RAW:
        return split_raw(text)
    raise ValueError(f"unknown tokenizer mode {mode!r}")


def count_by_key(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Occurrences of each key combination, as BIGINT ``count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def explode_tokens(
    df: DataFrame, text: str = "text", by: Sequence[str] = (), mode: str = NORMALIZED,
    word: str = "word",
) -> DataFrame:
    """One row per token: ``*by, word``. Null text contributes nothing.

    Exploding the plain split and filtering the empty strings skips
    building a second, cleaned array per row.
    """
    exploded = df.select(*by, F.explode(splits(F.col(text), mode)).alias(word))
    return exploded.where(F.col(word) != "")


def word_counts(
    df: DataFrame, text: str = "text", by: Sequence[str] = (), mode: str = NORMALIZED
) -> DataFrame:
    """``*by, word, count`` over the tokens of column ``text``."""
    return count_by_key(explode_tokens(df, text, by, mode), *by, "word")


def positioned_tokens(
    df: DataFrame, key: str, text: str = "text", mode: str = NORMALIZED
) -> DataFrame:
    """``key, pos, token`` with ``pos`` from 1 in text order."""
    return df.select(
        key, F.posexplode(tokens(F.col(text), mode)).alias("pos", "token")
    ).withColumn("pos", (F.col("pos") + 1).cast("bigint"))


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``by`` group), numbered from 1.

    A global top-k is a ``TakeOrderedAndProject``: each partition keeps its
    own k rows. A per-group top-k filters ``row_number() <= k``, which
    Spark turns into a partial window group limit before the shuffle.
    """
    if not by:
        first = df.orderBy(*order).limit(k)
        window = Window.orderBy(*order)
        return first.withColumn(rank, F.row_number().over(window))
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)
