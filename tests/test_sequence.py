"""Neighbours along an ordering, with a key spread over many chunks."""

from __future__ import annotations

import random

from wordlake.operators.sequence import neighbours


def test_neighbours_match_a_sorted_scan(spark):
    random.seed(7)
    rows = [("hot", g) for g in random.sample(range(1, 10_000), 500)]
    rows += [(f"k{i}", g) for i in range(50) for g in random.sample(range(1, 10_000), 3)]
    df = spark.createDataFrame(rows, "key string, generation bigint")
    got = {
        (r.key, r.generation): (r.previous_generation, r.next_generation)
        for r in neighbours(df, ["key"], "generation", chunk_width=100).collect()
    }
    want = {}
    for key in {k for k, _ in rows}:
        gens = sorted(g for k, g in rows if k == key)
        for i, g in enumerate(gens):
            want[(key, g)] = (gens[i - 1] if i else None, gens[i + 1] if i + 1 < len(gens) else None)
    assert got == want
