"""Find near-duplicate vectors by hashing them to points of the E8 lattice.

Random projections take every vector to eight dimensions, twice per table, where
the nearest lattice points name its cell. Vectors with a high cosine share a cell
in some table. Those that do and whose signs on random directions agree well
enough are then compared exactly.

Cells are smaller for larger collections, or pairs of unrelated vectors would grow
with the square of their number. A few tables are searched at a time, so that the
space for them grows with the vectors alone.

A large group of near copies would need a comparison of all its pairs. So vectors
within half the allowed angle of one of them form a ball first: they are all
linked. Two balls that are close enough to link all their members, or too far
apart to link any, need one comparison. Only between others are members compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.llm.columns import add_columns
from wordlake.llm.components import connected_components, with_least_member
from wordlake.llm.jaccard import mixed
from wordlake.operators.joins import broadcast_if_small
from wordlake.session import fresh_dir
from wordlake.sinks.tables import write_step
from wordlake.sources.tables import read_table, spread

POINTS = 2  # lattice points that name a cell

# The lattice's scale, against vectors of length 1, up to a number of vectors, and the
# tables that find 99 of 100 pairs at a cosine of 0.9.
GRIDS = ((50_000, 0.9, 29), (2_000_000, 0.75, 51), (100_000_000, 0.6, 120), (math.inf, 0.5, 310))

# Tables from which balls are formed, and those searched at a time: more if there are few vectors.
BALL_TABLES = 12
TABLES_AT_ONCE = 6
ROWS_AT_ONCE = 1 << 21

# Signs on random directions that tell vectors apart before they are compared, in 64-bit words.
SIGNS = [f"signs{i}" for i in range(4)]

# Members of a ball that are compared together with those of another.
CHUNK = 512


def shortest_vectors() -> np.ndarray:
    """The 240 differences between neighbouring points of the lattice."""
    ones = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(s) / 2 for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0]
    return np.array(ones + halves)


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest lattice point of each row: all whole or all half numbers with an even sum."""
    found = []
    for shift in (0.0, 0.5):
        point = np.rint(x - shift)
        off = x - shift - point
        odd = np.flatnonzero(point.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)  # the cheapest coordinate to round the other way
        point[odd, worst] += np.where(off[odd, worst] < 0, -1, 1)
        found.append(point + shift)
    nearer = ((x - found[0]) ** 2).sum(1) <= ((x - found[1]) ** 2).sum(1)
    return np.where(nearer[:, None], *found)


class Cells:
    """The cells of vectors of one length in the tables from ``first`` on."""

    def __init__(self, length: int, side: float, first: int, tables: int, seed: int = 0):
        size = max(length, 8 * POINTS)
        down, factors, salts = [], [], []
        for table in range(first, first + tables):
            random = np.random.default_rng([seed, length, table])
            turned = np.linalg.qr(random.normal(size=(size, 8 * POINTS)))[0]
            down.append(turned[:length] * math.sqrt(size / 8) / side)
            factors.append(random.integers(1 << 63, size=8 * POINTS, dtype=np.uint64) | np.uint64(1))
            salts.append(random.integers(1 << 63, dtype=np.uint64))
        self._down = np.concatenate(down, axis=1).astype(np.float32)
        self._factors, self._salts = np.stack(factors), np.array(salts)

    def __call__(self, unit: np.ndarray) -> np.ndarray:
        """Each row's cells, one per table."""
        points = nearest_points((unit.astype(np.float32) @ self._down).reshape(-1, 8))
        twice = (2 * points).astype(np.int64).view(np.uint64)
        cells = (twice.reshape(len(unit), *self._factors.shape) * self._factors).sum(2, dtype=np.uint64)
        return mixed(cells + self._salts)


class Signs:
    """On which side of random planes vectors of one length lie, as 64-bit words."""

    def __init__(self, length: int, seed: int = 1):
        self._planes = np.random.default_rng([seed, length]).normal(size=(length, 64 * len(SIGNS)))

    def __call__(self, unit: np.ndarray) -> np.ndarray:
        return np.packbits(unit @ self._planes > 0, axis=1).view(np.uint64)


def _differing(angle: float) -> float:
    """The mean number of signs in which vectors at this angle differ."""
    return 64 * len(SIGNS) * angle / math.pi


def _most_differing(angle: float) -> float:
    """A number of signs that vectors at this angle exceed about three times in a million."""
    mean = _differing(angle)
    return mean + 4.5 * math.sqrt(mean * (1 - angle / math.pi))


def _apart(a: str, b: str) -> Column:
    """The number of signs in which two rows' vectors differ."""
    return reduce(Column.__add__, (F.bit_count(F.col(f"{a}{s}").bitwiseXOR(F.col(f"{b}{s}"))) for s in SIGNS))


def _matrix(lists: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    whole = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    whole /= np.abs(whole).max(1, keepdims=True)
    return whole / np.linalg.norm(whole, axis=1, keepdims=True)


def _cosines(rows: pa.RecordBatch, left: str, right: str) -> np.ndarray:
    """The cosine of two vector columns in each row, 0 for different lengths."""
    lengths = [rows.column(c).value_lengths().to_numpy() for c in (left, right)]
    out = np.zeros(rows.num_rows)
    for length in np.unique(lengths[0]):
        at = np.flatnonzero((lengths[0] == length) & (lengths[1] == length))
        if len(at):
            a, b = (_matrix(rows.column(c).take(pa.array(at)), length) for c in (left, right))
            out[at] = np.einsum("ij,ij->i", a, b)
    return out


def _with_cosine(pairs: DataFrame, left: str, right: str, keep: list[str]) -> DataFrame:
    return add_columns(pairs, "cosine double", lambda: lambda rows: [pa.array(_cosines(rows, left, right))], keep)


def _hashed(vectors: DataFrame, fields: str, words: int, hasher, keep: list[str]) -> DataFrame:
    """Add the ``words`` 64-bit numbers that ``hasher(length)`` gives for each vector, as one array or as columns."""

    def start():
        hashers: dict = {}

        def step(rows):
            lengths = rows.column("vector").value_lengths().to_numpy()
            out = np.zeros((rows.num_rows, words), np.uint64)
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                if length not in hashers:
                    hashers[length] = hasher(length)
                out[at] = hashers[length](_matrix(rows.column("vector").take(pa.array(at)), length))
            out = out.view(np.int64)
            if "array<" not in fields:
                return [pa.array(c) for c in out.T]
            ends = np.arange(0, out.size + 1, words, dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(out.reshape(-1)))]

        return step

    return add_columns(vectors, fields, start, keep)


def _with_cells(nodes: DataFrame, side: float, first: int, tables: int) -> DataFrame:
    """``node``, its signs and ``cells``, one for each of the tables."""
    cells = lambda length: Cells(length, side, first, tables)
    return _hashed(nodes, "cells array<bigint>", tables, cells, ["node", *SIGNS])


def _with_vectors(pairs: DataFrame, nodes: DataFrame, a: str, b: str) -> DataFrame:
    """Add ``vector_a`` and ``vector_b``, the vectors of the nodes in columns ``a`` and ``b``."""
    wanted = pairs.select(F.explode(F.array(a, b)).alias("node")).distinct()
    held = nodes.join(broadcast_if_small(wanted), "node", "left_semi")
    side = lambda node, name: held.select(F.col("node").alias(node), F.col("vector").alias(name))
    return pairs.join(side(a, "vector_a"), a).join(side(b, "vector_b"), b)


def _near_centres(nodes: DataFrame, most: float, side: float) -> DataFrame:
    """``node, ball, cosine``: another vector at most ``most`` radians away, for those that have one.

    Each cell proposes its least node as a centre; a vector takes the proposal of
    its fullest cell that seems near enough.
    """
    homes = _with_cells(nodes, side, 0, BALL_TABLES).select("node", *SIGNS, F.explode("cells").alias("cell"))
    least = F.min(F.struct("node", *SIGNS)).alias("least")
    full = homes.groupBy("cell").agg(least, F.count(F.lit(1)).alias("size")).where("size > 1")
    full = full.select("cell", "size", F.col("least.node").alias("ball"), *(F.col(f"least.{s}").alias(f"ball_{s}") for s in SIGNS))
    offers = homes.join(full, "cell").where(_apart("", "ball_") <= _differing(most))
    return offers.groupBy("node").agg(F.max(F.struct("size", "ball")).alias("best")).select("node", "best.ball").where("node <> ball")


def _candidates(nodes: DataFrame, balls: DataFrame, n: int, limit: float, kept) -> DataFrame:
    """``a, b``: balls that share a cell and may hold vectors within ``limit`` radians of each other.

    ``balls`` has ``node, ball, radius`` and the centre's signs for vectors that are not alone.
    """
    _, side, tables = next(g for g in GRIDS if n <= g[0])
    at_once = min(tables, max(TABLES_AT_ONCE, ROWS_AT_ONCE // max(n, 1)))
    balls = broadcast_if_small(balls)
    found = []
    for first in range(0, tables, at_once):
        rows = _with_cells(nodes, side, first, min(at_once, tables - first)).join(balls, "node", "left")
        # A ball's members differ from its centre in this many signs, and more by chance.
        room = F.when(F.isnull("ball"), 0.0).otherwise(_differing(1) * F.col("radius") + 6).alias("room")
        signs = [F.coalesce(f"ball_{s}", s).alias(s) for s in SIGNS]
        rows = rows.select(F.explode("cells").alias("cell"), F.coalesce("ball", "node").alias("ball"), room, *signs)
        seen = rows.groupBy("cell", "ball").agg(*(F.max(c).alias(c) for c in ("room", *SIGNS)))
        others = seen.select("cell", *(F.col(c).alias(f"other_{c}") for c in ("ball", "room", *SIGNS)))
        near = _apart("", "other_") <= _most_differing(limit) + F.col("room") + F.col("other_room")
        pairs = seen.join(others, "cell").where((F.col("ball") < F.col("other_ball")) & near)
        found.append(kept(pairs.select(F.col("ball").alias("a"), F.col("other_ball").alias("b")).distinct(), f"pairs-{first}"))
    return reduce(DataFrame.union, found).distinct()


def _compare(pairs: DataFrame, members: DataFrame, nodes: DataFrame, cosine: float) -> DataFrame:
    """``a, b, node, links``: rows that members of one ball of a pair link to in the other."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("ball")).distinct()
    held = members.join(broadcast_if_small(wanted), "ball", "left_semi")
    held = nodes.select("node", "vector").join(broadcast_if_small(held), "node")
    chunks = held.groupBy("ball").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    held = held.join(broadcast_if_small(chunks), "ball").groupBy("ball", F.pmod(F.xxhash64("node"), "chunks").alias("chunk"))
    held = held.agg(F.collect_list(F.struct("node", "n", "vector")).alias("rows")).select("ball", "rows")
    side = lambda ball, rows: held.select(F.col("ball").alias(ball), F.col("rows").alias(rows))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = (batch.column(c)[i].values for c in ("left", "right"))
                length = len(a.field("vector")[0])
                linked = _matrix(a.field("vector"), length) @ _matrix(b.field("vector"), length).T >= cosine
                times = [linked @ b.field("n").to_numpy(), a.field("n").to_numpy() @ linked]
                nodes = np.concatenate([x.field("node").to_numpy() for x in (a, b)])
                times = np.concatenate(times)
                found = np.flatnonzero(times)
                pair = [pa.array(np.full(len(found), batch.column(c)[i].as_py())) for c in ("a", "b")]
                yield pa.RecordBatch.from_arrays([*pair, pa.array(nodes[found]), pa.array(times[found])], ["a", "b", "node", "links"])

    both = pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")
    return both.select("a", "b", "left", "right").mapInArrow(links, "a long, b long, node long, links long")


def similar_vectors(vectors: DataFrame, work: str, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id``: groups of vectors linked by a cosine of at least ``cosine``.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. ``n_links``
    counts the other rows found with a link, ``component_id`` is the least
    ``vec_id`` that links lead to. Null, empty and zero vectors and those with a
    null or a component that is not finite stay alone; vectors of different
    lengths have no link. Equal vectors are compared once for all their rows,
    whose ids may repeat or be missing. No pair below ``cosine`` is linked; of
    those just above it about one in a hundred is not found. Vectors are told
    apart by 64-bit hashes. Tables between the steps are kept below the new
    folder ``work``.
    """
    kept = lambda df, name: write_step(df, f"{work}/{name}")

    x = F.col("embedding")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = finite & F.exists(x, lambda c: c != 0)
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64(x)).alias("node"), x.alias("vector"))
    distinct = rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("n"))
    signs = ", ".join(f"{s} bigint" for s in SIGNS)
    nodes = kept(_hashed(distinct, signs, len(SIGNS), Signs, ["node", "n", "vector"]), "nodes")
    n = nodes.count()

    limit, slack = math.acos(cosine), 1e-6
    most = limit / 2 - slack
    offers = kept(_near_centres(nodes, most, next(side for up_to, side, _ in GRIDS if n <= up_to)), "offers")
    taken = _with_cosine(_with_vectors(offers, nodes, "node", "ball"), "vector_a", "vector_b", ["node", "ball"])
    taken = kept(taken.where(F.col("cosine") >= math.cos(most)), "taken")
    placed = nodes.select("node", "n").join(taken, "node", "left")
    placed = placed.select("node", "n", F.coalesce("ball", "node").alias("ball"), F.coalesce("cosine", F.lit(1.0)).alias("cosine"))
    # A vector that is alone with another's proposal is its own centre.
    alone = placed.groupBy("ball").agg(F.count(F.lit(1)).alias("count")).where("count = 1").select("ball", F.lit(True).alias("alone"))
    own = lambda other, c: F.when(F.col("alone"), other).otherwise(F.col(c)).alias(c)
    members = placed.join(alone, "ball", "left").select("node", "n", own(F.col("node"), "ball"), own(F.lit(1.0), "cosine"))
    members = kept(members, "members")
    radius = F.acos(F.least(F.lit(1.0), F.min("cosine"))).alias("radius")
    balls = kept(members.groupBy("ball").agg(F.count(F.lit(1)).alias("count"), F.sum("n").alias("rows"), radius), "balls")

    centres = nodes.select(F.col("node").alias("ball"), *(F.col(s).alias(f"ball_{s}") for s in SIGNS))
    centres = centres.join(broadcast_if_small(balls.where("count > 1").select("ball", "radius")), "ball")
    grouped = kept(members.select("node", "ball").join(broadcast_if_small(centres), "ball"), "grouped")
    pairs = kept(_candidates(nodes, grouped, n, limit, kept), "pairs")

    of = lambda name: balls.select(F.col("ball").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("count", "rows", "radius")))
    about = [f"{c}_{name}" for c in ("count", "rows", "radius") for name in "ab"]
    near = _with_cosine(_with_vectors(pairs, nodes, "a", "b"), "vector_a", "vector_b", ["a", "b"])
    near = near.join(of("a"), "a").join(of("b"), "b").select("a", "b", "cosine", *about)
    angle, reach = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cosine")))), F.col("radius_a") + F.col("radius_b")
    single = (F.col("count_a") == 1) & (F.col("count_b") == 1)
    every = F.when(single, F.col("cosine") >= cosine).otherwise(angle + reach < limit - slack)
    some = ~single & ~every & (angle - reach < limit + slack)
    near = kept(near.withColumns({"every": every, "some": some}).where("every or some"), "near")

    whole = near.where("every")
    partial = kept(_compare(near.where("some").select("a", "b"), members.select("node", "ball", "n"), nodes, cosine), "partial")
    by_ball = whole.select(F.col("a").alias("ball"), F.col("rows_b").alias("m")).union(whole.select("b", "rows_a"))
    by_ball = by_ball.groupBy("ball").agg(F.sum("m").alias("m"))
    by_node = partial.groupBy("node").agg(F.sum("links").alias("links"))
    counted = members.select("node", "ball").join(balls.select("ball", "rows"), "ball").join(by_ball, "ball", "left").join(by_node, "node", "left")
    n_links = F.col("rows") - 1 + F.coalesce("m", F.lit(0)) + F.coalesce("links", F.lit(0))
    counted = counted.select("node", "ball", n_links.alias("n_links"))

    groups = connected_components(whole.select("a", "b").union(partial.select("a", "b")).distinct(), f"{work}/groups")
    found = rows.select(F.col("vec_id").alias("doc_id"), F.col("node").alias("vector")).join(counted, F.col("vector") == F.col("node"), "left")
    found = found.select("doc_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.col("ball").alias("node"))
    return with_least_member(found, groups).withColumnRenamed("doc_id", "vec_id")


def distinct_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, of which the least id is kept."""
    vectors = spread(read_table(spark, tables, "embeddings").select("vec_id", "embedding"))
    found = similar_vectors(vectors, fresh_dir(spark, "similar-vectors"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
