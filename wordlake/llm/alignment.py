"""Align the tokens of two tokenizers and count which tokens stand for each other.

Byte offsets at which tokens of both tokenizers end cut a text into groups.
Within a group every token of one tokenizer is linked with every token of the
other. An inverted index holds, per linked pair of token ids, bitmaps of the
documents: the k-th plane marks the documents whose number of links has its
k-th bit set. All planes merged by OR give the documents that hold the pair.
Counting bits gives the pair's documents and links, and the postings carry the
scores of pairs back to the documents.

Neither tokenizer lets a token reach over a single space between two words, so
texts are aligned word by word, and each distinct word once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordlake.llm.bpe import byte_characters, tokenizer_file
from wordlake.llm.columns import SLICE_ROWS, texts
from wordlake.operators.joins import broadcast_if_small
from wordlake.session import fresh_dir
from wordlake.sources.tables import read_table, spread

PIECES = "piece_bpe_32k.model"

# Documents of one part of the index; a part also ends after so many links.
PART_DOCUMENTS = 4096
PART_LINKS = 2_000_000

# Characters of words a worker remembers before it starts afresh.
REMEMBERED_CHARS = 4_000_000

# Index entries whose bits are unpacked at once.
_TOGETHER = 1 << 17

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_ENTRY = np.dtype([("pair", "<u4"), ("plane", "u1"), ("place", "<u2"), ("bits", "<u8")])
_LONGS = pa.list_(pa.int64())
_INDEX = pa.schema(
    [
        ("part", pa.int64()), *((c, _LONGS) for c in ["doc_id", *_COUNTS]), ("groups_sha256", pa.list_(pa.string())),
        ("pairs", _LONGS), ("n_docs", _LONGS), ("n_links_per_pair", _LONGS), ("bitmaps", pa.binary()),
    ]
)
_UNSPELLED = (0, 0, 0, 0), "", b""
_SPACES = regex.compile(r"\s\s")


def words_between_spaces(text: str) -> list[str]:
    """Split at each single space that has no white space beside it."""
    parts = text.split(" ")
    if not (_SPACES.search(text) or text[:1].isspace() or text[-1:].isspace()):
        return parts
    out = [[parts[0]]]
    for before, part in zip(parts, parts[1:]):
        if before and part and not before[-1].isspace() and not part[0].isspace():
            out.append([part])
        else:
            out[-1].append(part)
    return [" ".join(p) for p in out]


class WordAligner(dict):
    """The alignment of words by their text, each with a space in front.

    A value holds the counts of tokens of both kinds, groups and links, the
    groups as text, and the linked pairs as bytes of 64-bit codes: the first
    tokenizer's id in the upper half, the second's in the lower. It is None if
    the tokens of one tokenizer do not spell the word.
    """

    def __init__(self, tokenizer: str, pieces: bytes):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._a = Tokenizer.from_str(tokenizer)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        as_byte = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self._a.get_vocab()
        first = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            first[i] = bytes(as_byte[c] for c in token) if as_byte.keys() >= set(token) else token.encode()
        second = []
        for i in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(i)
            if "▁" in piece.lstrip("▁"):
                raise ValueError(f"the piece {piece!r} reaches over a space")
            second.append(bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode())
        self._spelled = first, second
        self._lengths = [np.array(list(map(len, side))) for side in self._spelled]
        self._names = [str(i) for i in range(max(map(len, self._spelled)))]
        self._chars = 0

    def learn(self, words: list[str]) -> None:
        """Align the words that are not known yet."""
        if self._chars > REMEMBERED_CHARS:
            self.clear()
            self._chars = 0
        new = [w for w in words if w not in self]
        self._chars += sum(map(len, new))
        for at in range(0, len(new), 4096):
            part = new[at : at + 4096]
            spaced = [" " + w for w in part]
            first = [x.ids for x in self._a.encode_batch_fast(spaced, add_special_tokens=False)]
            second = self._b.encode(part, num_threads=1)
            wrong = {i for side in (0, 1) for i in self._misspelled(side, (first, second)[side], spaced)}
            right = [i for i in range(len(part)) if i not in wrong]
            self.update(dict.fromkeys(part))
            found = self._align([first[i] for i in right], [second[i] for i in right])
            self.update(zip([part[i] for i in right], found))

    def _misspelled(self, side: int, ids: list[list[int]], words: list[str]) -> Iterator[int]:
        spell = self._spelled[side].__getitem__
        for i, (own, word) in enumerate(zip(ids, words)):
            if b"".join(map(spell, own)) != word.encode():
                yield i

    def _align(self, *ids: list[list[int]]) -> Iterator[tuple]:
        """Align words whose tokens spell them; ``ids`` are those of both tokenizers."""
        n = len(ids[0])
        flat, ends, counts = [], [], []
        for own, lengths in zip(ids, self._lengths):
            counts.append(np.fromiter(map(len, own), np.int64, n))
            flat.append(np.fromiter(chain.from_iterable(own), np.int64, counts[-1].sum()))
            ends.append(np.cumsum(lengths[flat[-1]]))
        # Both sides spell the same bytes, so ends at the same offset cut the words.
        cuts = np.intersect1d(*ends, assume_unique=True)
        group_a, group_b = (np.searchsorted(cuts, e) for e in ends)
        size_a, size_b = (np.bincount(g, minlength=len(cuts)) for g in (group_a, group_b))

        times = size_b[group_a]
        partner = np.repeat((np.cumsum(size_b) - size_b)[group_a] - np.cumsum(times) + times, times) + np.arange(times.sum())
        links = (np.repeat(flat[0], times) << 32 | flat[1][partner]).tobytes()

        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        turn = np.concatenate([2 * group_a, 2 * group_b + 1])[order]
        mark = np.where(np.append(turn[1:] != turn[:-1], True)[: len(turn)], 1 + turn % 2, 0)
        listed = [""] * (2 * len(order))
        listed[::2] = map(self._names.__getitem__, np.concatenate(flat)[order].tolist())
        listed[1::2] = map(",|;".__getitem__, mark.tolist())

        last = np.cumsum(counts[0]) - 1  # every word has a token of both kinds
        n_groups = np.diff(group_a[last], prepend=-1)
        n_links = np.diff(np.cumsum(times)[last], prepend=0)
        rows = np.stack([*counts, n_groups, n_links], axis=1)
        text_ends = 2 * np.cumsum(counts[0] + counts[1])
        link_ends = 8 * np.cumsum(n_links)
        texts_from, links_from = [0, *text_ends.tolist()], [0, *link_ends.tolist()]
        for i, row in enumerate(rows.tolist()):
            groups = "".join(listed[texts_from[i] : texts_from[i + 1] - 1])
            yield tuple(row), groups, links[links_from[i] : links_from[i + 1]]


def _set_bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).astype(np.int64)


def _documents_per_pair(bitmaps: np.ndarray, n_pairs: int) -> np.ndarray:
    """Merge the planes of each pair by OR and count the documents left."""
    if not len(bitmaps):
        return np.zeros(n_pairs, np.int64)
    bitmaps = bitmaps[np.lexsort((bitmaps["place"], bitmaps["pair"]))]
    pair, place = bitmaps["pair"], bitmaps["place"]
    starts = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (place[1:] != place[:-1])))
    merged = np.bitwise_or.reduceat(bitmaps["bits"], starts)
    return np.bincount(pair[starts], _set_bits(merged), n_pairs).astype(np.int64)


class _Part:
    """Collects documents and their links for one row of the index."""

    def __init__(self) -> None:
        self.ids: list[pa.Array] = []
        self.counts: list[np.ndarray] = []
        self.digests: list[str] = []
        self.links: list[np.ndarray] = []  # rows: document, pair, times
        self.n_links = 0

    def add(self, ids: pa.Array, whole: list[str], aligner: WordAligner) -> None:
        split = [words_between_spaces(t) if t else [] for t in whole]
        words = list(set().union(*split))
        aligner.learn(words)
        found = [aligner[w] or _UNSPELLED for w in words]
        place = {w: i for i, w in enumerate(words)}
        codes = [np.fromiter(map(place.__getitem__, s), np.int64, len(s)) for s in split]
        spelled = np.array([f is not _UNSPELLED for f in found], bool)
        codes = [c if spelled[c].all() else c[:0] for c in codes]
        listed = [f[1] for f in found]
        digest = lambda c: hashlib.sha256(";".join([listed[i] for i in c.tolist()]).encode()).hexdigest()
        first = len(self.digests)
        self.ids.append(ids)
        self.digests += [digest(c) if len(c) else "" for c in codes]

        counts = np.array([f[0] for f in found], np.int64).reshape(-1, len(_COUNTS))
        self.counts += [counts[c].sum(0) for c in codes]
        document = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        held, times = np.unique(document * max(1, len(words)) + np.concatenate(codes), return_counts=True)
        document, word = np.divmod(held, max(1, len(words)))
        n = counts[word, 3]
        starts = np.cumsum(counts[:, 3]) - counts[:, 3]
        of_word = np.repeat(starts[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs = np.frombuffer(b"".join([f[2] for f in found]), np.int64)[of_word]
        self.links.append(np.stack([np.repeat(document + first, n), pairs, np.repeat(times, n)]))
        self.n_links += len(pairs)

    def row(self, number: int) -> dict:
        """The part's documents, its pairs with their counts, and the bitmaps."""
        document, code, times = np.concatenate(self.links, axis=1)
        order = np.lexsort((document, code))
        document, code, times = document[order], code[order], times[order]
        new = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (document[1:] != document[:-1]))[: len(code)])
        document, code = document[new], code[new]
        times = np.add.reduceat(times, new) if len(new) else times
        pairs, pair = np.unique(code, return_inverse=True)
        planes = []
        for k in range(int(times.max(initial=0)).bit_length()):
            held = np.flatnonzero(times >> k & 1)
            word = pair[held] << 16 | document[held] >> 6
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
            plane = np.zeros(len(starts), _ENTRY)
            plane["pair"], plane["place"], plane["plane"] = word[starts] >> 16, word[starts] & 0xFFFF, k
            plane["bits"] = np.bitwise_or.reduceat(np.uint64(1) << (document[held] & 63).astype(np.uint64), starts)
            planes.append(plane)
        bitmaps = np.concatenate(planes) if planes else np.zeros(0, _ENTRY)
        n_links = np.bincount(bitmaps["pair"], _set_bits(bitmaps["bits"]) * 2.0 ** bitmaps["plane"], len(pairs))
        return {
            "part": number,
            "doc_id": pa.concat_arrays(self.ids).to_pylist(),
            **dict(zip(_COUNTS, np.stack(self.counts).T)),
            "groups_sha256": self.digests,
            "pairs": pairs,
            "n_docs": _documents_per_pair(bitmaps, len(pairs)),
            "n_links_per_pair": n_links.astype(np.int64),
            "bitmaps": bitmaps.tobytes(),
        }


def pair_index(docs: DataFrame, tokenizer: str, pieces: bytes, work: str) -> DataFrame:
    """The inverted index of linked token pairs, one row per up to ``PART_DOCUMENTS`` documents.

    ``docs`` has ``doc_id, text``; ``tokenizer`` is the content of a byte-level
    tokenizer file, ``pieces`` that of a sentencepiece model whose normaliser
    keeps texts as they are. Each text gets a space in front, and strings of
    special tokens are plain text. Documents with a null or empty text, or one
    that the tokens do not spell, have no tokens. The index is written to the
    new folder ``work``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((tokenizer, pieces))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = None, _Part()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            aligner = aligner or WordAligner(*shared.value)
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                part.add(rows.column("doc_id"), texts(rows, "text"), aligner)
                if len(part.digests) >= PART_DOCUMENTS or part.n_links >= PART_LINKS:
                    yield pa.RecordBatch.from_pylist([part.row(number)], _INDEX)
                    part, number = _Part(), number + 1
        if part.digests:
            yield pa.RecordBatch.from_pylist([part.row(number)], _INDEX)

    lists = ", ".join(f"{c} array<long>" for c in ["doc_id", *_COUNTS])
    schema = f"part long, {lists}, groups_sha256 array<string>, pairs array<long>, n_docs array<long>, n_links_per_pair array<long>, bitmaps binary"
    docs.select("doc_id", "text").mapInArrow(build, schema).write.option("compression", "zstd").parquet(work)
    return spark.read.parquet(work)


def pair_counts(index: DataFrame) -> DataFrame:
    """``a, b, n_docs, n_links`` of every pair of token ids that some document links."""
    each = index.select(F.explode(F.arrays_zip("pairs", F.col("n_docs"), F.col("n_links_per_pair"))).alias("p"))
    total = each.groupBy("p.pairs").agg(F.sum("p.n_docs").alias("n_docs"), F.sum("p.n_links_per_pair").alias("n_links"))
    return total.select(
        F.shiftright("pairs", 32).cast("int").alias("a"), F.col("pairs").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"),
        "n_docs", "n_links",
    )


def document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document its tokens, groups and links, and the scores that its pairs' postings carry.

    ``n_best`` counts the links whose pair is in the most documents of all
    pairs with its first id, ties included; ``count_sum`` adds up the documents
    of all links' pairs.
    """
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    code = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long"))
    scores = counts.join(most, "a").select(code.alias("pair"), "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))
    held = index.select("part", F.posexplode("pairs").alias("place", "pair")).join(broadcast_if_small(scores), "pair")
    held = held.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("place", "n_docs", "best"))).alias("scores"))
    rows = index.join(held, "part", "left").select(
        "doc_id", *_COUNTS, "groups_sha256", "bitmaps",
        F.col("scores.n_docs").alias("weights"), F.col("scores.best").alias("best"),
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                ids = row["doc_id"].values
                n_best, count_sum = np.zeros(len(ids)), np.zeros(len(ids))
                bitmaps = np.frombuffer(row["bitmaps"].as_py(), _ENTRY)
                for at in range(0, len(bitmaps), _TOGETHER):
                    part = bitmaps[at : at + _TOGETHER]
                    bits = np.unpackbits(np.ascontiguousarray(part["bits"]).view(np.uint8), bitorder="little")
                    entry, bit = np.divmod(np.flatnonzero(bits), 64)
                    document = part["place"][entry].astype(np.int64) * 64 + bit
                    links = 2.0 ** part["plane"][entry]
                    pair = part["pair"][entry]
                    n_best += np.bincount(document, links * row["best"].values.to_numpy(False)[pair], len(ids))
                    count_sum += np.bincount(document, links * row["weights"].values.to_numpy(False)[pair], len(ids))
                kept = [row[c].values for c in ["doc_id", *_COUNTS, "groups_sha256"]]
                scored = [pa.array(x.astype(np.int64)) for x in (n_best, count_sum)]
                yield pa.RecordBatch.from_arrays(kept + scored, ["doc_id", *_COUNTS, "groups_sha256", "n_best", "count_sum"])

    counted = ", ".join(f"{c} long" for c in ["doc_id", *_COUNTS])
    return rows.mapInArrow(score, f"{counted}, groups_sha256 string, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Align two public tokenizers over all documents and score each document's links."""
    docs = spread(read_table(spark, tables, "documents").select("doc_id", "text"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        pieces = f.read()
    work = fresh_dir(spark, "alignment")
    index = pair_index(docs, tokenizer_file(), pieces, f"{work}/index")
    pair_counts(index).write.parquet(f"{work}/counts")
    return document_scores(index, spark.read.parquet(f"{work}/counts"))
