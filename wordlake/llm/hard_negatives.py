"""Mine hard negatives: rows of other labels that score almost as high as a positive.

Scores are inner products of integer vectors. Several candidates are packed into
one wide integer: each has a field, to which its component is added with a bias
that keeps it from being negative. One multiplication per anchor component then
serves all of them, and the fields of the sum are the exact scores but for
the biases, which are taken off again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordlake.operators.joins import broadcast_if_small

# Rows of a block of candidates or anchors.
BLOCK_ROWS = 1024

# Bits of the integers that a float holds exactly, so that numpy multiplies at full speed.
_FLOAT_BITS = 53

# No score is smaller or greater.
_LEAST, _MOST = -(1 << 62), 1 << 62

_BLOCK = "size int, length int, ids binary, labels binary, vectors binary, lows binary, highs binary"


class Packing:
    """How integer components from ``least`` to ``greatest`` are packed for sums of ``length`` products."""

    def __init__(self, least: int, greatest: int, length: int):
        if length * max(least**2, greatest**2) >= _MOST:
            raise ValueError("components too large for 64-bit scores")
        self.bias = -least
        self.width = max(1, (length * (greatest - least) ** 2).bit_length())
        # Wider sums than a float holds need Python's integers, which have no limit.
        self.exact_floats = self.width <= _FLOAT_BITS
        self.fields = _FLOAT_BITS // self.width if self.exact_floats else 4

    def _biased(self, rows: np.ndarray) -> np.ndarray:
        return (rows + self.bias).astype(np.float64 if self.exact_floats else object)

    def pack(self, rows: np.ndarray) -> np.ndarray:
        """The components of ``fields`` rows at a time in one integer each."""
        groups = -(-len(rows) // self.fields)
        held = self._biased(np.concatenate([rows, np.zeros((groups * self.fields - len(rows), rows.shape[1]), np.int64)]))
        held = held.reshape(groups, self.fields, rows.shape[1])
        return sum(held[:, k] * (1 << k * self.width) for k in range(self.fields))

    def scores(self, anchors: np.ndarray, rows: np.ndarray, packed: np.ndarray) -> np.ndarray:
        """The inner products of anchors and the packed ``rows``, as 64-bit integers."""
        sums = self._biased(anchors) @ packed.T
        sums = sums.astype(np.int64) if self.exact_floats else sums
        fields = [sums >> k * self.width & (1 << self.width) - 1 for k in range(self.fields)]
        sums = np.stack(fields, axis=2).reshape(len(anchors), -1)[:, : len(rows)]
        wide = np.int64 if self.exact_floats else object
        biases = anchors.astype(wide).sum(1)[:, None] + rows.astype(wide).sum(1) + self.bias * rows.shape[1]
        return (sums - self.bias * biases).astype(np.int64)


def _blocks(rows: DataFrame) -> DataFrame:
    """Pack rows ``vec_id, label, vector, low, high`` into blocks of vectors of one length."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                chosen = np.flatnonzero(lengths == length)
                for at in range(0, len(chosen), BLOCK_ROWS):
                    part = batch.take(pa.array(chosen[at : at + BLOCK_ROWS]))
                    whole = [part.column(c).to_numpy(zero_copy_only=False).astype("<i8") for c in ("vec_id", "label")]
                    whole += [part.column(c).flatten().to_numpy().astype("<i8") for c in ("vector", "low", "high")]
                    row = dict(zip(names[2:], (x.tobytes() for x in whole)))
                    yield pa.RecordBatch.from_pylist([{"size": part.num_rows, "length": int(length)} | row], schema)

    names = ["size", "length", "ids", "labels", "vectors", "lows", "highs"]
    schema = pa.schema([(n, pa.int32() if i < 2 else pa.binary()) for i, n in enumerate(names)])
    return rows.select("vec_id", "label", "vector", "low", "high").mapInArrow(build, _BLOCK)


class _Best:
    """The best rows so far for each anchor of a block and each of its score ranges."""

    def __init__(self, ids: np.ndarray, ranges: int, count: int):
        self.ids, self.count = ids, count
        self.found = [np.zeros((3, 0), np.int64)] * ranges  # anchor, score, id
        self.worst = np.full((ranges, len(ids)), _LEAST)

    def add(self, k: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        allowed = allowed & (scores >= self.worst[k][:, None])
        if scores.shape[1] > self.count and allowed.sum() > 8 * self.count * len(scores):
            held = np.where(allowed, scores, _LEAST)
            allowed &= scores >= np.partition(held, -self.count, axis=1)[:, -self.count, None]
        anchor, row = np.nonzero(allowed)
        new = np.stack([anchor, scores[anchor, row], ids[row]])
        both = np.concatenate([self.found[k], new], axis=1)
        both = both[:, np.lexsort((both[2], -both[1], both[0]))]
        place = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
        self.found[k] = both[:, place < self.count]
        full = place == self.count - 1
        self.worst[k][both[0, full]] = both[1, full]


def best_rows(anchors: DataFrame, rows: DataFrame, packing: Packing, same_label: bool, count: int) -> DataFrame:
    """``anchor_id, place, vec_id, score``: the best ``count`` rows for each anchor and score range.

    Both tables hold blocks. The ``place``-th range of an anchor goes from its
    ``low`` to its ``high`` value. Equal scores are ordered by ``vec_id``. An
    anchor is compared with all rows of its own label or with all of others.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, _Best] = {}
        last, held, packed = None, None, None
        for batch in batches:
            for i in range(batch.num_rows):
                of = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                if of["length"] != of["length_a"]:
                    continue
                whole = lambda c, n=0: np.frombuffer(of[c], "<i8").reshape((n, -1) if n else -1)
                if of["ids"] != last:
                    last, held = of["ids"], whole("vectors", of["size"])
                    packed = packing.pack(held)
                scores = packing.scores(whole("vectors_a", of["size_a"]), held, packed)
                ids, own = whole("ids"), whole("ids_a")
                low, high = whole("lows_a", of["size_a"]), whole("highs_a", of["size_a"])
                if of["ids_a"] not in best:
                    best[of["ids_a"]] = _Best(own, low.shape[1], count)
                usable = (whole("labels_a")[:, None] == whole("labels")) == same_label
                usable &= own[:, None] != ids
                for k in range(low.shape[1]):
                    inside = (scores >= low[:, k, None]) & (scores <= high[:, k, None])
                    best[of["ids_a"]].add(k, scores, usable & inside, ids)
        for b in best.values():
            for k, (anchor, score, vec_id) in enumerate(b.found):
                columns = [b.ids[anchor], np.full(len(anchor), k), vec_id, score]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "place", "vec_id", "score"])

    named = anchors.select(*(F.col(c).alias(f"{c}_a") for c in anchors.columns))
    pairs = rows.drop("lows", "highs").crossJoin(broadcast_if_small(named))
    found = pairs.mapInArrow(search, "anchor_id long, place long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchor: Column, work: str, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    ``vectors`` has ``vec_id, label`` and ``vector``, an array of integers;
    ``anchor`` tells the anchors among them. An anchor's positives are the best
    rows of its label. The negatives of a positive are the best rows of other
    labels that score no more than it and at least ``percent`` of its score.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows with a null take no part, nor do empty vectors. Vectors of different
    lengths are not compared. An id that repeats is one anchor, but each of its
    rows can be a positive or a negative of others. The anchors are compared
    with all rows block by block. Tables between the steps are kept below the new
    folder ``work``.
    """
    spark = vectors.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull)
    rows = vectors.where(whole).select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
    bounds = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).first()
    packing = Packing(*(b or 0 for b in bounds))
    every = lambda value: F.array(F.lit(value).cast("long"))
    rows = rows.withColumns({"low": every(_LEAST), "high": every(_MOST)})
    tasks = 2 * spark.sparkContext.defaultParallelism
    blocks = kept(_blocks(rows), "rows")
    blocks = blocks.repartition(tasks) if blocks.rdd.getNumPartitions() < tasks else blocks
    chosen = rows.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "low", "high")).alias("a")).select("vec_id", "a.*")
    near = kept(best_rows(kept(_blocks(chosen), "anchors"), blocks, packing, True, positives), "positives")

    # One range for each positive; ranges that an anchor lacks are empty.
    goals = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("goals"))
    score = lambda k: F.get("goals", F.lit(k))["score"]
    least = lambda k: F.coalesce(F.ceil(percent * score(k).cast("decimal(20,0)") / 100).cast("long"), F.lit(_MOST))
    ranged = chosen.drop("low", "high").join(goals, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector",
        F.array(*map(least, range(positives))).alias("low"),
        F.array(*(F.coalesce(score(k), F.lit(_LEAST)) for k in range(positives))).alias("high"),
    )
    found = best_rows(kept(_blocks(ranged), "ranges"), blocks, packing, False, negatives)
    of = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(of, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def scaled(embedding: str = "embedding", factor: int = 256) -> Column:
    """Components times ``factor``, rounded down; null where one is null or not finite."""
    x = F.col(embedding).cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(x, lambda c: F.floor(factor * c)))
