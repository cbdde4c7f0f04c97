"""Join documents whose sets of word n-grams overlap.

The overlaps are entries of the product of the document by n-gram incidence
matrix with its transpose. Only entries that the sizes of two sets allow to
reach the threshold are computed, in blocks of pairs:

* Documents with equal sets are one row of the matrix.
* The n-grams of each set are put in one order for all documents, frequent ones
  last. Sets that are similar enough share an n-gram among the first few, so
  only these n-grams are exchanged between tasks. How far down the first shared
  n-gram stands, and how many of the first ones are shared, bound the overlap;
  pairs below the bounds are dropped.
* Per n-gram, every set is first compared with one of them. Sets that this puts
  in one component need no comparison with each other, so a large group of near
  copies costs as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.llm.columns import SLICE_ROWS, add_columns, texts
from wordlake.llm.components import similar_components, with_least_member
from wordlake.operators.joins import broadcast_if_small
from wordlake.session import fresh_dir
from wordlake.sources.tables import read_table, spread

# The most frequent n-grams that the order puts last. The bound only affects
# speed: any order gives the same links.
FREQUENT = 1 << 20

# Words whose hashes a task remembers.
_REMEMBERED = 200_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def ngram_sets(whole: list[str], n: int, hashes: dict[bytes, int] | None = None) -> list[np.ndarray]:
    """Each text's distinct word n-grams as sorted 64-bit hashes.

    Letters A to Z count as lower case; words end at ASCII white space. A text
    with fewer than ``n`` words has its whole sequence as its one n-gram.
    """
    hashes = _Hashes() if hashes is None else hashes
    out = []
    for text in whole:
        words = text.encode().lower().split()
        codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        size = min(n, len(words))
        total = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
        for i in range(size):
            total = mixed(total) + codes[i : i + len(total)]
        out.append(np.unique(mixed(total)))
    return out


def frequent_ngrams(docs: DataFrame, n: int, work: str) -> np.ndarray:
    """Frequent n-grams by falling frequency, at most ``FREQUENT``.

    Counts all documents, but leaves out n-grams that repeat within no
    slice of rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 16 * SLICE_ROWS):
                hashes.clear()
                sets = ngram_sets(texts(batch.slice(at, 16 * SLICE_ROWS), "text"), n, hashes)
                found, times = np.unique(np.concatenate(sets).view(np.int64), return_counts=True)
                often = times >= 2
                yield pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(times[often])], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts.write.parquet(work)
    counts = docs.sparkSession.read.parquet(work)
    # No more than FREQUENT n-grams can each have this share of all repeats.
    least = (counts.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    top = sorted((-r["n"], r["shingle"]) for r in counts.where(F.col("n") >= least).where("n > 8").collect())
    return np.array([shingle for _, shingle in top], np.int64).view(np.uint64)


def incidence(docs: DataFrame, n: int, percent: int, work: str) -> DataFrame:
    """``doc_id, key, n_shingles, node, first``: what other documents' sets are compared by.

    ``key`` is a 64-bit hash of the text.

    ``node`` is a 64-bit hash of the set, null for an empty one. ``first`` holds
    the first n-grams of the set in the common order: of a set of ``s``, similar
    sets share at least ``percent`` of ``s``, hence one of the first
    ``s - needed + 1``. A task gives them once per node and null on further
    copies, so that copies add nothing to later exchanges.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs, n, work))

    def start():
        by_value = np.argsort(shared.value)
        frequent = shared.value[by_value]
        hashes, written = _Hashes(), set()

        def first(s: np.ndarray) -> np.ndarray:
            keep = len(s) - -(-percent * len(s) // 100) + 1
            if len(frequent):
                near = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                late = np.where(frequent[near] == s, len(frequent) - by_value[near], 0)
                s = s[np.argsort(late, kind="stable")]
            return s[:keep].view(np.int64)

        def step(rows):
            if len(hashes) > _REMEMBERED:
                hashes.clear()
            sets = ngram_sets(texts(rows, "text"), n, hashes)
            nodes = [int(mixed(s).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None for s in sets]
            firsts = []
            for node, s in zip(nodes, sets):
                firsts.append(None if node is None or node in written else first(s))
                written.add(node)
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(nodes, pa.int64()),
                pa.array(firsts, pa.list_(pa.int64())),
            ]

        return step

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    return add_columns(rows, "n_shingles long, node long, first array<bigint>", start, ["doc_id", "key"])


def plausible(pairs: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """Those of the node pairs ``a, b`` whose first n-grams leave room for a link.

    Of the two sets, take the one whose first n-grams end earlier in the common
    order. The other has all n-grams they share so far among its own first ones,
    so the overlap is at most their count and what the set has left.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    rows = (
        matrix.where("first is not null")
        .join(broadcast_if_small(wanted), "node", "left_semi")
        .groupBy("node")
        .agg(F.first("n_shingles").alias("size"), F.first("first").alias("first"))
    )
    side = lambda name: rows.select(F.col("node").alias(name), F.struct("size", "first").alias(f"of_{name}"))
    left = lambda name: F.col(f"of_{name}.size") - F.size(f"of_{name}.first")
    bound = F.size(F.array_intersect("of_a.first", "of_b.first")) + F.greatest(left("a"), left("b"))
    enough = (100 + percent) * bound >= percent * (F.col("of_a.size") + F.col("of_b.size"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(enough).select("a", "b")


def linked(pairs: DataFrame, matrix: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the node pairs ``a, b`` whose sets reach the threshold.

    Each batch is one block of the product: the n-grams of its pairs become
    columns, and equal entries of both sides are counted per pair. Sets are made
    from the texts of the documents that pairs need, one for each node.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = (
        matrix.where("first is not null")
        .join(broadcast_if_small(wanted), "node", "left_semi")
        .groupBy("node")
        .agg(F.min("key").alias("key"))
    )
    # Copies of a text have one key, and ids may be missing; one text for each node is enough.
    needed = docs.withColumn("key", F.xxhash64("text")).join(broadcast_if_small(chosen), "key")
    needed = needed.groupBy("node").agg(F.first("text").alias("text"))

    def start():
        return lambda rows: [pa.array([s.astype("<u8").tobytes() for s in ngram_sets(texts(rows, "text"), n)], pa.binary())]

    sets = add_columns(needed, "shingles binary", start, ["node"])
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                entries, pair = [], []
                sizes = np.zeros(part.num_rows, np.int64)
                for side in ("left", "right"):
                    held = part.column(side).to_pylist()
                    counts = np.array([len(s) // 8 for s in held])
                    sizes += counts
                    entries.append(np.frombuffer(b"".join(held), "<u8"))
                    pair.append(np.repeat(np.arange(part.num_rows), counts))
                ngrams, columns = np.unique(np.concatenate(entries), return_inverse=True)
                cells = np.sort(np.concatenate(pair) * len(ngrams) + columns.ravel())
                both = cells[1:][cells[1:] == cells[:-1]] // max(1, len(ngrams))
                overlap = np.bincount(both, minlength=part.num_rows)
                enough = 100 * overlap >= percent * (sizes - overlap)
                yield part.select(["a", "b"]).filter(pa.array(enough))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(multiply, "a long, b long")


def similar_groups(docs: DataFrame, work: str, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents linked by similar n-gram sets.

    Two documents are linked if their sets' intersection is at least
    ``percent`` of the union. ``component_id`` is the least ``doc_id`` of all
    documents that links lead to. Null and empty texts have no n-grams and stay
    alone. Ids may repeat or be missing; a component without any has a null id.
    Tables between the steps are kept below the new folder ``work``.
    """
    spark = docs.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    matrix = kept(incidence(docs, n, percent, f"{work}/frequent"), "incidence")
    rows = matrix.select("doc_id", "node", F.col("n_shingles").alias("size"), F.posexplode("first").alias("place", "entry"))

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        return linked(kept(plausible(pairs, matrix, percent), f"near_{name}"), matrix, docs, n, percent)

    groups = similar_components(rows, percent, compare, work)
    return with_least_member(matrix.select("doc_id", "n_shingles", "node"), groups)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    docs = spread(read_table(spark, tables, "documents").select("doc_id", "text"))
    return similar_groups(docs, fresh_dir(spark, "near-copies"), n=3, percent=90)
