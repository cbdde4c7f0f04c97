"""Byte-level BPE encoding and decoding.

The pairs of adjacent symbols of a word are the leaves of a segment tree that
holds their merge ranks. Its root is the leftmost pair of lowest rank; merging
it changes three leaves, each in logarithmic time. The word is done when no
pair at the root can merge. The trees of short words are equally large, so many
words are merged at once as rows of numpy arrays.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.llm.chunks import ChunkEncoder
from wordlake.llm.columns import add_columns, texts
from wordlake.sources.tables import read_table, spread

TOKENIZER = "byte_bpe_50k.json"

# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

_NOTHING = 1 << 62

# Symbols of the words that are merged together; longer ones are merged alone.
SHORT = 16

# Words merged together, few enough for a processor's cache.
_TOGETHER = 4096


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairs:
    """The merges and the vocabulary of a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("not a byte-level BPE tokenizer")
        ids: dict[str, int] = model["vocab"]
        characters = byte_characters()
        self.byte_ids = [ids[c] for c in characters]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left], ids[right]] = rank
            self.merged.append(ids[left + right])
        keys = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        self._by_key = np.argsort(keys)
        self._keys = np.append(keys[self._by_key], _NOTHING)
        self._merged = np.array(self.merged, np.int64)
        self._byte_ids = np.array(self.byte_ids, np.int64)
        self._byte_ranks = self._rank(self._byte_ids[:, None], self._byte_ids)
        as_byte = {c: b for b, c in enumerate(characters)}
        self.tokens = {i: bytes(as_byte[c] for c in token) for token, i in ids.items()}
        self.special: dict[str, int] = {}
        for token in spec["added_tokens"]:
            text = token["content"]
            if token["lstrip"] or token["rstrip"] or token["single_word"] or set(text) & set(" \n"):
                raise ValueError(f"unsupported rule of the added token {text!r}")
            self.special[text] = token["id"]
            self.tokens[token["id"]] = text.encode()
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = longest_first and regex.compile(
            "(" + "|".join(map(regex.escape, longest_first)) + ")"
        )

    def encode(self, text: str) -> list[int]:
        """The token ids of a text."""
        ids: list[int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in WORDS.findall(part):
                ids += self.merge([self.byte_ids[b] for b in word.encode()])
        return ids

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The token ids of many texts, each as little-endian 32-bit integers."""
        coded = {t: np.array([i], "<i4").tobytes() for t, i in self.special.items()}
        # A space with letters is one word, and most chunks of a text are that.
        single = {t for t in texts if t[:1] == " " and t[1:].isalpha()}
        split = {}
        for text in set(texts) - single:
            split[text] = found = []
            for part in self._special.split(text) if self._special else [text]:
                found += [part] if part in self.special else WORDS.findall(part)
        words = list(single.union(*split.values()).difference(coded))
        raw = [w.encode() for w in words]
        short = [i for i, b in enumerate(raw) if len(b) <= SHORT]
        for at in range(0, len(short), _TOGETHER):
            part = short[at : at + _TOGETHER]
            coded.update(zip([words[i] for i in part], self._merge_short([raw[i] for i in part])))
        for word, b in zip(words, raw):
            if len(b) > SHORT:
                coded[word] = np.array(self.merge([self.byte_ids[x] for x in b]), "<i4").tobytes()
        for text, found in split.items():
            coded[text] = b"".join(map(coded.__getitem__, found))
        return list(map(coded.__getitem__, texts))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge ranks of pairs of symbols, -1 for pairs that cannot merge."""
        wanted = left << 32 | right
        at = np.searchsorted(self._keys, wanted)
        return np.where(self._keys[at] == wanted, self._by_key[at - (at == len(self._by_key))], -1)

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """``merge`` for words of up to ``SHORT`` bytes, one row of each array per word."""
        n = len(words)
        raw = np.frombuffer(b"".join(w.ljust(SHORT, b"\0") for w in words), np.uint8).reshape(n, SHORT)
        place = np.arange(SHORT)
        length = np.array([len(w) for w in words], np.int64)[:, None]
        # The last column stands for "no symbol", which both ends of a word lead to.
        symbols = np.full((n, SHORT + 1), -1)
        symbols[:, :-1] = np.where(place < length, self._byte_ids[raw], -1)
        after = np.tile(np.arange(1, SHORT + 2), (n, 1))
        before = np.tile(np.arange(-1, SHORT), (n, 1))

        def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank < 0, _NOTHING, rank * SHORT + at)

        tree = np.full((n, 2 * SHORT), _NOTHING)
        pairs = leaf(self._byte_ranks[raw[:, :-1], raw[:, 1:]], place[:-1])
        tree[:, SHORT:-1] = np.where(place[1:] < length, pairs, _NOTHING)
        level = SHORT
        while level > 1:
            tree[:, level // 2 : level] = tree[:, level : 2 * level].reshape(n, level // 2, 2).min(2)
            level //= 2
        rows = np.arange(n)
        while len(rows := rows[tree[rows, 1] != _NOTHING]):
            rank, i = np.divmod(tree[rows, 1], SHORT)
            j, h = after[rows, i], before[rows, i]
            k = after[rows, j]
            after[rows, i], before[rows, k] = k, i
            symbol = self._merged[rank]
            symbols[rows, i], symbols[rows, j] = symbol, -1
            # The last leaf is never used, so it serves where there is no symbol before.
            node = SHORT + np.stack([i, j, h % SHORT])
            tree[rows, node] = np.stack(
                [
                    leaf(self._rank(symbol, symbols[rows, k]), i),
                    np.full(len(rows), _NOTHING),
                    leaf(self._rank(symbols[rows, h], symbol), h),
                ]
            )
            while node[0, 0] > 1:
                node = node // 2
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        left = symbols >= 0
        ids = symbols[left].astype("<i4").tobytes()
        ends = (4 * np.cumsum(left.sum(1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols, always the leftmost pair of lowest rank."""
        n = len(symbols)
        if n < 2:
            return symbols
        ranks = self.ranks.get
        size = 1 << (n - 2).bit_length()
        # A leaf holds rank * size + position, so the least leaf is the leftmost of its rank.
        tree = [_NOTHING] * (2 * size)
        node = size
        for pair in zip(symbols, symbols[1:]):
            if (rank := ranks(pair)) is not None:
                tree[node] = rank * size + node - size
            node += 1
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        while (top := tree[1]) != _NOTHING:
            rank, i = divmod(top, size)
            j = after[i]
            k = after[i] = after[j]
            h = before[i]
            symbol = symbols[i] = self.merged[rank]
            symbols[j] = -1
            changed = [(i, _NOTHING)]
            if k < n:
                before[k] = i
                if (rank := ranks((symbol, symbols[k]))) is not None:
                    changed = [(i, rank * size + i)]
                changed.append((j, _NOTHING))
            if h >= 0:
                rank = ranks((symbols[h], symbol))
                changed.append((h, _NOTHING if rank is None else rank * size + h))
            for leaf, value in changed:
                node = size + leaf
                if tree[node] == value:
                    continue
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    if other < value:
                        value = other
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [s for s in symbols if s >= 0]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids. Unknown ids are skipped, broken UTF-8 gives U+FFFD."""
        return b"".join(map(self.tokens.get, ids, repeat(b""))).decode("utf-8", "replace")


_LOADED: dict[str, tuple[BytePairs, ChunkEncoder]] = {}


def _load(content: str) -> tuple[BytePairs, ChunkEncoder]:
    """Parse a tokenizer file once per worker process."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _LOADED:
        pairs = BytePairs(content)
        _LOADED[key] = pairs, ChunkEncoder(pairs.encode_all)
    return _LOADED[key]


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the 50k vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def encode(
    df: DataFrame,
    tokenizer: str,
    text: str = "text",
    decoded: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``ids`` (array of int), the token ids of each whole text.

    ``tokenizer`` is the content of a tokenizer file; it is sent to the
    executors, which need not have the file. With ``decoded``, a column of that
    name gets the text that the ids decode to, so that a round trip can be
    checked in one pass. Null and empty texts have no ids. ``keep`` names the
    input columns to pass on.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        pairs, encoder = _load(shared.value)

        def step(rows):
            coded = encoder(texts(rows, text))
            ends = np.cumsum([0] + [len(c) // 4 for c in coded], dtype=np.int32)
            values = np.frombuffer(b"".join(coded), "<i4")
            out = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values))]
            if decoded:
                out.append(pa.array([pairs.decode(np.frombuffer(c, "<i4").tolist()) for c in coded], pa.string()))
            return out

        return step

    fields = "ids array<int>" + (f", `{decoded}` string" if decoded else "")
    return add_columns(df, fields, start, keep)


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text of each row's token ids; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        pairs, _ = _load(shared.value)
        return lambda rows: [pa.array([pairs.decode(x or []) for x in rows.column(ids).to_pylist()], pa.string())]

    return add_columns(df, "decoded string", start, keep)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document; per document the token count and both digests."""
    docs = spread(read_table(spark, tables, "documents").select("doc_id", "text"))
    coded = encode(docs, tokenizer_file(), decoded="decoded", keep=["doc_id"])
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
