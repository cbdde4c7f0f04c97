"""Rising words and peaks of function runs, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests import plain_text as P
from wordlake.plans import notifications, runs, words


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_words_that_rose_against_the_week_before(spark, tables):
    weeks = defaultdict(Counter)
    o = pd.read_parquet(f"{tables}/objects.parquet")
    for name, content, created in zip(o["name"], o.content, pd.to_datetime(o.time_created, utc=True)):
        day = created.date()
        weeks[day - dt.timedelta(day.weekday())].update(P.normalized_tokens(P.object_text(name, bytes(content))))
    want = set()
    for week, now in weeks.items():
        before = weeks.get(week - dt.timedelta(7), Counter())
        s, r = now.total(), before.total()
        if not (s and r):
            continue
        scores = {}
        for w, a in now.items():
            b = before[w]
            p = (a + b) / (s + r)
            if a * r > b * s:
                scores[w] = round(2 * (a * math.log(a / (s * p)) + (b * math.log(b / (r * p)) if b else 0)), 6)
        best = sorted(scores, key=lambda w: (-scores[w], w))[:20]
        want |= {(week, i + 1, w, now[w], scores[w]) for i, w in enumerate(best)}
    assert want and {tuple(r) for r in words.weekly_rising_words(spark, tables).collect()} == want


def test_most_runs_under_way_at_once(spark, tables):
    deliveries = pd.read_parquet(f"{tables}/notifications.parquet")[["event_id", "delivered_at"]].drop_duplicates()
    timeouts = pd.read_parquet(f"{tables}/triggers.parquet").set_index("function_name").timeout_s
    functions = notifications.trigger_dispatch(spark, tables).select("event_id", "function_name").toPandas()
    routed = deliveries.merge(functions, on="event_id")
    routed["at"] = pd.to_datetime(routed.delivered_at, utc=True)
    want = set()
    for function, each in routed.groupby("function_name"):
        length = pd.Timedelta(seconds=int(timeouts[function]))
        under_way = [int(((each["at"] <= t) & (each["at"] > t - length)).sum()) for t in each["at"]]
        for day, part in each.assign(n=under_way).groupby(each["at"].dt.date):
            peak = part.n.max()
            want.add((function, day, len(part), peak, part[part.n == peak]["at"].min().value // 1000))
    got = runs.peak_function_runs(spark, tables).selectExpr("function_name", "day", "runs", "peak", "unix_micros(peak_at)")
    assert want and {tuple(r) for r in got.collect()} == want


def test_runs_over_hours_and_equal_moments(spark):
    # Made-up runs: one ends just as another starts, one reaches into the next day.
    rows = [("f", "2026-11-01 23:50:00", 600), ("f", "2026-11-01 23:55:00", 600), ("f", "2026-11-02 00:00:00", 600),
            ("f", "2026-11-02 00:00:00", 600), ("f", "2026-11-02 05:00:00", 600)]
    made = spark.createDataFrame(rows, "function_name string, start string, seconds long")
    got = runs.peak_runs(made.withColumn("start", made.start.cast("timestamp"))).orderBy("day")
    found = [(r.runs, r.peak, r.at) for r in got.selectExpr("runs", "peak", "string(peak_at) AS at").collect()]
    assert found == [(2, 2, "2026-11-01 23:55:00"), (3, 3, "2026-11-02 00:00:00")]
