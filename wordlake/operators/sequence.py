"""Previous and next values along an ordering, safe for very hot keys.

A window over all rows of a key puts every row of that key in one task,
which breaks when one object holds a large share of all versions. Here the
rows of a key are cut into chunks of a fixed width of the ordering column
(an hour of generation time by default, generations being microsecond
times). Neighbours are found inside each chunk with a window, and the
chunk edges are joined up through a small table of per-chunk bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_OF_MICROSECONDS = 3_600_000_000


def neighbours(
    df: DataFrame, keys: Sequence[str], order: str, chunk_width: int = HOUR_OF_MICROSECONDS
) -> DataFrame:
    """``*keys, order, previous_<order>, next_<order>`` for every row of ``df``.

    Values of ``order`` must be distinct within a key.
    """
    keys = list(keys)
    rows = df.select(*keys, order).withColumn("_chunk", F.floor(F.col(order) / chunk_width))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order)
    local = rows.select(
        *keys, order, "_chunk",
        F.lag(order).over(inside).alias("_prev"),
        F.lead(order).over(inside).alias("_next"),
    )
    across = Window.partitionBy(*keys).orderBy("_chunk")
    bounds = (
        rows.groupBy(*keys, "_chunk")
        .agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
        .select(
            *keys, "_chunk",
            F.lag("_last").over(across).alias("_carry_prev"),
            F.lead("_first").over(across).alias("_carry_next"),
        )
    )
    return local.join(bounds, [*keys, "_chunk"]).select(
        *keys, order,
        F.coalesce("_prev", "_carry_prev").alias(f"previous_{order}"),
        F.coalesce("_next", "_carry_next").alias(f"next_{order}"),
    )
