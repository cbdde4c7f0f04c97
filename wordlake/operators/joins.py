"""Join helpers that keep large payload columns out of shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast only when it is measured at or below both bounds.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _size_of(c: Column, kind: T.DataType) -> Column:
    """Approximate in-memory bytes of one column value."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8)
    if isinstance(kind, T.ArrayType):
        total = F.aggregate(c, F.lit(0), lambda n, x: n + _size_of(x, kind.elementType))
        return F.coalesce(total, F.lit(0)) + F.lit(8)
    return F.lit(8)


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast after measuring it; otherwise leave it to a shuffle join.

    The measurement is one aggregate, combined within each task. ``df`` is
    computed once to measure and once to join, so pass a written or
    checkpointed table where that is costly. Beyond either bound the join stays
    a shuffle join, which adaptive execution may still convert at run time.
    """
    row_bytes = sum((_size_of(F.col(f.name), f.dataType) for f in df.schema.fields), F.lit(0))
    measured = df.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("bytes")
    ).first()
    if measured["rows"] <= max_rows and (measured["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df
