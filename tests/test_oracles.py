"""Jobs checked row by row against reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wordlake.plans import notifications, uploads


def test_distinct_events_per_day_within_bounds(spark, sf001):
    import duckdb

    got = {r.day: (r.deliveries, r.events) for r in notifications.approx_distinct_events_per_day(spark, sf001).collect()}
    exact = duckdb.sql(
        f"SELECT CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*), count(DISTINCT event_id) "
        f"FROM read_parquet('{sf001}/notifications.parquet') GROUP BY 1"
    ).fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for day, deliveries, events in exact:
        assert got[day][0] == deliveries
        assert got[day][1] <= deliveries and abs(got[day][1] - events) <= 0.05 * events


def test_delivery_lag_quantiles_within_rank_bounds(spark, sf001):
    import duckdb

    lags = duckdb.sql(
        f"SELECT event_type, (epoch_us(delivered_at) - epoch_us(event_time)) / 1e6 AS lag "
        f"FROM (SELECT DISTINCT event_id, delivered_at, event_type, event_time "
        f"FROM read_parquet('{sf001}/notifications.parquet') WHERE event_time IS NOT NULL)"
    ).fetchall()
    groups = {}
    for t, lag in lags:
        groups.setdefault(t, []).append(lag)
    got = {r.event_type: r for r in notifications.approx_delivery_lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        assert got[t].deliveries == n
        for q, col in ((0.5, "p50_lag_s"), (0.99, "p99_lag_s")):
            exact_rank = -(-q * n // 1)
            ranks = [k + 1 for k, v in enumerate(values) if abs(v - got[t][col]) < 1e-9]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1
