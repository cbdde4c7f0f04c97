"""Fingerprints of documents from the content words that follow common words.

Every common word of a text is an anchor. It and the next few content words
after it form a signature, and a document's fingerprint is its set of
signatures. Tables, menus, lists and texts of other languages have few common
words or none. Where they are missing, the content word of least hash among
neighbours is an anchor, so that every word is in some signature and a change
only affects the signatures around it.

Documents with similar fingerprints are found in partitions by set length, which
are so wide that similar sets lie in the same or in neighbouring ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlake.llm.columns import add_columns, texts
from wordlake.llm.components import similar_components, with_least_member
from wordlake.llm.jaccard import mixed, plausible
from wordlake.operators.joins import broadcast_if_small
from wordlake.sinks.tables import write_step

# Common words of English, German, French and Spanish.
ANCHORS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "als das dem den der die ein eine für ist mit nicht sich und von zu "
    "au aux avec dans des du est et la le les pour que qui sur un une "
    "con de del el en las los no por se su y".split()
)

# Content words in a signature.
CHAIN = 3

# Signatures that the common order puts last, by frequency. The bound only affects speed.
FREQUENT = 1 << 20

# The width of a partition by set length, in steps of the greatest ratio of linked lengths.
PARTITION = 6

# Words whose hashes a task remembers.
_REMEMBERED = 200_000

# Words of short texts whose signatures are computed at once.
_TOGETHER = 1 << 14

_WORD = re.compile(r"\w+")


class _Codes(dict):
    """64-bit hashes of words, odd ones for common words."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word.encode()) & ~1 | (word in ANCHORS)
        return value


def _distinct(ordered: np.ndarray) -> np.ndarray:
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


def signatures(text: str, codes: dict[str, int] | None = None) -> np.ndarray:
    """A text's distinct signatures as sorted 32-bit hashes.

    The start of the text is an anchor too, so every text with a word has a
    signature. Of any ``CHAIN + 1`` content words without a common word between
    them one is an anchor, which leaves no gap between signatures. A text of
    other characters has one signature, an empty text none.
    """
    return signature_sets([text], codes)[0]


def signature_sets(whole: list[str], codes: dict[str, int] | None = None) -> list[np.ndarray]:
    """The ``signatures`` of each text, computed for some thousand words at a time."""
    codes = _Codes() if codes is None else codes
    sets: dict[int, np.ndarray] = {}
    waiting: dict[int, np.ndarray] = {}
    n_words = 0
    for i, text in enumerate(whole):
        words = _WORD.findall(text.lower())
        if ANCHORS.issuperset(words):
            plain = " ".join(words) or text.strip()
            sets[i] = np.array([xxhash.xxh32_intdigest(plain.encode())] if plain else [], np.uint32)
            continue
        waiting[i] = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
        n_words += len(words)
        del words  # those of a long text take more memory than all that follows
        if n_words >= _TOGETHER:
            sets.update(zip(waiting, _chained([*waiting.values()])))
            waiting, n_words = {}, 0
    if waiting:
        sets.update(zip(waiting, _chained([*waiting.values()])))
    return [sets[i] for i in range(len(whole))]


def _chained(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The signatures of texts given as the codes of their words, a content word in each."""
    # Each text begins with an anchor and ends with room for the last signature.
    start, room = np.ones(1, np.uint64), np.zeros(CHAIN, np.uint64)
    hashes = np.concatenate([part for text in texts for part in (start, text, room)])
    common = (hashes & np.uint64(1)).astype(bool)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [1 + len(text) + CHAIN for text in texts])
    content = hashes[~common]
    earlier = np.cumsum(common)[~common]  # anchors before each content word
    alone = np.flatnonzero((earlier[CHAIN:] == earlier[:-CHAIN]) & (content[CHAIN:] != 0))
    near = np.stack([content[alone + i] for i in range(CHAIN + 1)])
    least = _distinct(alone + near.argmin(axis=0))
    anchors = np.concatenate([hashes[common], content[least]])
    anchors[anchors == 1] = 0
    after = np.concatenate([np.cumsum(~common)[common], least + 1])
    for i in range(CHAIN):
        anchors = mixed(anchors) + content[after + i]
    owner = np.concatenate([owner[common], owner[~common][least]])
    found = _distinct(np.sort(owner << np.uint64(32) | mixed(anchors) & np.uint64(0xFFFFFFFF)))
    ends = np.searchsorted(found, np.arange(1, len(texts), dtype=np.uint64) << np.uint64(32))
    return np.split(found.astype(np.uint32), ends)


def printer() -> Callable[[list[list[str]]], list[pa.Array]]:
    """A function that gives the signatures of columns of texts; a text that repeats among them is read once."""
    codes = _Codes()

    def prints(columns: list[list[str]]) -> list[pa.Array]:
        if len(codes) > _REMEMBERED:
            codes.clear()
        distinct = [*dict.fromkeys(chain.from_iterable(columns))]
        known = dict(zip(distinct, signature_sets(distinct, codes)))
        out = []
        for whole in columns:
            sets = [known[t] for t in whole]
            ends = np.cumsum([0] + [len(s) for s in sets], dtype=np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int32))))
        return out

    return prints


def fingerprints(df: DataFrame, columns: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Add the signatures (array of int) of text columns; ``columns`` maps a text to its result.

    Null texts count as empty and have an empty array. A text that repeats among
    neighbouring rows, in whatever column, is fingerprinted once.
    """

    def start():
        prints = printer()
        return lambda rows: prints([texts(rows, c) for c in columns])

    return add_columns(df, ", ".join(f"`{c}` array<int>" for c in columns.values()), start, keep)


def likeness(a: str, b: str, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two fingerprint columns, 1 for two empty ones.

    Sets whose sizes alone keep them below ``at_least`` give 0 without being compared.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return (
        F.when(large == 0, 1.0)
        .when(small < at_least * large, 0.0)
        .otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))
    )


def _frequent(members: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Signatures with a share of at least ``1 / FREQUENT``, and about how often they occur.

    Each batch of sets passes on only those with that share of its own, so the
    rare ones, nearly all, need no shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(batch.column("fingerprint").flatten().to_numpy(zero_copy_only=False), return_counts=True)
            often = times >= max(2, times.sum() / FREQUENT)
            yield pa.RecordBatch.from_arrays([pa.array(found[often], pa.int32()), pa.array(times[often])], ["signature", "times"])

    total = members.agg(F.sum(F.size("fingerprint"))).first()[0] or 0
    counts = members.select("fingerprint").mapInArrow(count, "signature int, times long")
    counts = counts.groupBy("signature").agg(F.sum("times").alias("times"))
    # No more than FREQUENT signatures can each have this share of all.
    often = counts.where((F.col("times") > 8) & (F.col("times") >= total / FREQUENT)).toArrow().sort_by("signature")
    return often["signature"].to_numpy(), often["times"].to_numpy()


def _first_signatures(members: DataFrame, percent: int) -> DataFrame:
    """``node, size, first``: the signatures of which similar sets share at least one, rare ones first."""
    known, times = _frequent(members)

    def start():
        def first(rows: pa.RecordBatch) -> list:
            prints = rows.column("fingerprint")
            sizes = pc.list_value_length(prints).to_numpy(zero_copy_only=False).astype(np.int64)
            s = prints.flatten().to_numpy(zero_copy_only=False)
            often = np.zeros(len(s), np.int64)
            if len(known):
                near = np.minimum(np.searchsorted(known, s), len(known) - 1)
                often = np.where(known[near] == s, times[near], 0)
            s = s[np.lexsort((s, often, np.repeat(np.arange(len(sizes)), sizes)))]
            kept = np.minimum(sizes, sizes - -(-percent * sizes // 100) + 1)
            place = np.arange(len(s)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ends = np.append(0, np.cumsum(kept)).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(s[place < np.repeat(kept, sizes)]))]

        return first

    sizes = members.select("node", F.size("fingerprint").alias("size"), "fingerprint")
    sets = add_columns(sizes, "first array<int>", start, ["node", "size"])
    return sets.groupBy("node").agg(F.first("size").alias("size"), F.first("first").alias("first"))


def similar_fingerprints(prints: DataFrame, work: str, percent: int = 80) -> DataFrame:
    """``doc_id, component_id``: groups of documents linked by similar fingerprints.

    ``prints`` has ``doc_id`` and ``fingerprint``, a column of ``fingerprints``.
    Two documents are linked if their sets' intersection is at least ``percent``
    (1 to 99) of the union; ``component_id`` is the least ``doc_id`` that links
    lead to. Null and empty fingerprints stay alone. Equal fingerprints are
    compared once for all their documents. Further columns of ``prints`` are
    passed on. ``prints`` is read several times, so it should be a written table.
    Tables between the steps are kept below the new folder ``work``.
    """
    kept = lambda df, name: write_step(df, f"{work}/{name}")

    node = F.when(F.size("fingerprint") > 0, F.xxhash64("fingerprint"))
    passed = [c for c in prints.columns if c != "fingerprint"]
    members = prints.select(*passed, node.alias("node"))
    filled = prints.select(node.alias("node"), "fingerprint").where("node is not null")
    sets = kept(_first_signatures(filled, percent), "first")

    # A set is in the partition of its length, and in the next one if a linked set can be
    # long enough to lie there. Partitions are wide, so that few sets are in two.
    widest, width = 1.001 * math.log(100 / percent), PARTITION * math.log(100 / percent)
    length = F.log(F.col("size").cast("double"))
    parts = F.array_distinct(F.array(F.floor(length / width), F.floor((length + widest) / width)))
    rows = (
        sets.select("node", "first", "size", F.explode(parts).alias("part"))
        .select("node", "size", "part", F.posexplode("first").alias("place", "signature"))
        .select("node", "size", "place", F.struct("part", "signature").alias("entry"))
    )

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        # Most pairs are told apart by their first signatures, so few need the whole sets.
        pairs = kept(plausible(pairs, sets.withColumnRenamed("size", "n_shingles"), percent), f"near_{name}")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        held = filled.join(broadcast_if_small(wanted), "node", "left_semi").groupBy("node").agg(F.first("fingerprint").alias("own"))
        side = lambda node, own: held.select(F.col("node").alias(node), F.col("own").alias(own))
        sizes = F.size("left") + F.size("right")
        alike = 100 * F.least(F.size("left"), F.size("right")) >= percent * F.greatest(F.size("left"), F.size("right"))
        enough = (100 + percent) * F.size(F.array_intersect("left", "right")) >= percent * sizes
        return pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").where(alike & enough).select("a", "b")

    groups = similar_components(rows, percent, compare, work)
    return with_least_member(members.select(*passed, "node"), groups)
