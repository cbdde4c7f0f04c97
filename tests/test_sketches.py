"""Heavy hitters from per-partition summaries, against exact counts."""

from __future__ import annotations

import random
from collections import Counter

from wordlake.operators.sketches import heavy_hitters


def test_heavy_hitters_meet_their_bounds(spark):
    random.seed(3)
    words = []
    for part in range(6):
        # Each made-up partition favours a different word, so local and global ranks differ.
        words += [f"w{part}"] * 300 + ["common"] * 50 + [f"rare{random.randrange(5000)}" for _ in range(2000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    share, epsilon = 0.01, 0.002
    got = {r.word: r.est_count for r in heavy_hitters(df, share, epsilon).collect()}
    exact = Counter(words)
    n = len(words)
    assert {w for w, c in exact.items() if c >= share * n} <= set(got)
    for w, est in got.items():
        assert exact[w] >= (share - epsilon) * n
        assert exact[w] - epsilon * n <= est <= exact[w]
