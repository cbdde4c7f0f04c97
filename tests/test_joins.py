"""The size-checked broadcast helper."""

from __future__ import annotations

from wordlake.operators.joins import broadcast_if_small


def _is_broadcast(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    keys = spark.range(100).selectExpr("cast(id as string) as k")
    assert _is_broadcast(broadcast_if_small(keys))
    assert not _is_broadcast(broadcast_if_small(keys, max_rows=10))
    assert not _is_broadcast(broadcast_if_small(keys, max_bytes=100))


def test_arrays_count_by_their_elements(spark):
    rows = spark.range(100).selectExpr("id", "array_repeat(0.5d, 80) as xs", "array(repeat('x', 500), null) as texts", "cast(null as array<int>) as none")
    assert _is_broadcast(broadcast_if_small(rows.select("id", "none"), max_bytes=2_000))
    assert not _is_broadcast(broadcast_if_small(rows.select("id", "xs"), max_bytes=60_000))
    assert not _is_broadcast(broadcast_if_small(rows.select("id", "texts"), max_bytes=40_000))
