"""Operators on vectors against comparisons of all rows with each other."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordlake.llm import hard_negatives, lattice


def plain_negatives(rows: list[tuple], step: int) -> set[tuple]:
    out = set()
    for anchor, label, vector in rows:
        if anchor % step:
            continue
        score = lambda r: sum(x * y for x, y in zip(vector, r[2]))
        ranked = sorted((-score(r), r[0], r[1]) for r in rows if r[0] != anchor and len(r[2]) == len(vector))
        for positive in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -positive[0] <= 100 * -r[0] <= 100 * -positive[0]]
            out |= {(anchor, positive[1], i + 1, r[1], -positive[0], -r[0]) for i, r in enumerate(near[:5])}
    return out


@pytest.mark.parametrize("size", [1, 40, 3_000, 200_000_000])
def test_hard_negatives(spark, tmp_path, size):
    pick = np.random.default_rng(size)
    rows = [(i, int(pick.integers(0, 3)), pick.integers(-size, size + 1, 6).tolist()) for i in range(250)]
    rows += [(1000 + i, 1, rows[i][2]) for i in range(20)] + [(2000, 2, [size, 1]), (2010, 2, [size, 2]), (2011, 1, [size, 1])]
    odd = [(3000, None, [1] * 6), (3010, 1, None), (3020, 1, [None] * 6), (3030, 1, []), (None, 1, [size] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").repartition(3)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, str(tmp_path / "a")).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_negatives(rows, 10)


def test_no_hard_negatives_without_rows(spark, tmp_path):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(none, F.lit(True), str(tmp_path / "a")).count() == 0


def test_scaled_components(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([math.nan],), ([math.inf],), ([],), (None,)]
    df = spark.createDataFrame(rows, "embedding array<double>")
    assert [r[0] for r in df.select(hard_negatives.scaled()).collect()] == [[128, -1], None, None, None, [], None]


def test_lattice_points():
    pick = np.random.default_rng(1)
    x = pick.normal(size=(2_000, 8)) * 3
    points = lattice.nearest_points(x)
    assert ((points % 1 == 0).all(1) | (points % 1 == 0.5).all(1)).all() and (points.sum(1) % 2 == 0).all()
    off = x - points
    steps = lattice.shortest_vectors()
    assert len(steps) == 240 and (steps @ steps[0] <= 2).all()
    assert ((off**2).sum(1)[:, None] <= ((off[:, None] - steps) ** 2).sum(2) + 1e-9).all()


def near(pick, vector: np.ndarray, cosine: float) -> np.ndarray:
    other = pick.normal(size=len(vector))
    other -= other @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def test_similar_vectors(spark, tmp_path):
    pick = np.random.default_rng(2)
    unit = lambda: (v := pick.normal(size=32)) / np.linalg.norm(v)
    vectors = [unit() for _ in range(200)]
    for cosine, times in ((0.9999, 300), (0.98, 60), (0.95, 40), (0.93, 20)):  # groups of near copies
        centre = unit()
        vectors += [near(pick, centre, cosine) for _ in range(times)]
    for v in vectors[:50]:  # pairs just above and below the threshold
        vectors += [near(pick, v, 0.905), near(pick, v, 0.895)]
    vectors += [3 * vectors[0], *vectors[:20], *vectors[200:230]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] * 32, [math.nan] * 32, [math.inf] * 32, [1.0], [1e-300, 1e300]]
    rows += [(5000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = {r["vec_id"]: r for r in lattice.similar_vectors(df, str(tmp_path / "a")).collect()}
    assert len(found) == len(rows)
    assert all((found[5000 + i]["n_links"], found[5000 + i]["component_id"]) == (0, 5000 + i) for i in range(len(odd)))
    m = np.array(vectors)
    m /= np.linalg.norm(m, axis=1)[:, None]
    linked = m @ m.T >= 0.9
    right = linked.sum(1) - 1
    counts = np.array([found[i]["n_links"] for i in range(len(m))])
    assert (counts <= right).all() and counts.sum() >= 0.98 * right.sum()
    assert (counts[200:500] == right[200:500]).all()
    least = np.arange(len(m))
    while (now := np.where(linked, least, len(m)).min(1)).tolist() != least.tolist():
        least = now
    assert np.mean([found[i]["component_id"] == least[i] for i in range(len(m))]) > 0.97


def test_similar_vectors_of_odd_tables(spark, tmp_path):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (4, [2.0, 4.0]), (4, [2.0, 4.0])], "vec_id long, embedding array<float>")
    found = lattice.similar_vectors(df, str(tmp_path / "a")).collect()
    assert sorted(map(str, map(tuple, found))) == ["(4, 2, 4)", "(4, 2, 4)", "(None, 2, 4)"]
    assert lattice.similar_vectors(df.limit(0), str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("side, tables", [g[1:] for g in lattice.GRIDS])
def test_near_vectors_share_a_cell(side, tables):
    pick = np.random.default_rng(3)
    unit = [(v := pick.normal(size=64)) / np.linalg.norm(v) for _ in range(1_000)]
    cells = lattice.Cells(64, side, 0, tables)
    shared = cells(np.array(unit)) == cells(np.array([near(pick, v, 0.9) for v in unit]))
    assert shared.any(axis=1).mean() >= 0.98


def test_tables_between_steps_are_small(spark, tmp_path):
    vectors = np.random.default_rng(4).normal(size=(4_000, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert lattice.similar_vectors(df, str(tmp_path / "a")).where("n_links = 0").count() == len(vectors)
    written = sum(f.stat().st_size for f in (tmp_path / "a").rglob("*.parquet"))
    assert written < 3 * 4 * vectors.size
