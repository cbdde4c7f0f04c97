"""Token files: frequency-ranked ids in a byte-aligned variable-length coding.

Frequent tokens get small ranks. A rank takes one to four bytes; its length
is kept apart, as two bits in a stream of control bytes. A reader looks up each
control byte in a table of byte positions and spreads the data bytes of a
whole block at once.

A file holds the marker, the table from rank to token id, then blocks of
documents in ascending order of their id: the counts of documents, tokens and
data bytes, the document ids, the tokens of each, control bytes and data.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordlake.llm import storage
from wordlake.llm.bpe import byte_characters, tokenizer_file
from wordlake.llm.chunks import REMEMBERED_CHARS, chunk_keys, chunk_pieces, chunk_text
from wordlake.llm.columns import SLICE_ROWS, add_columns, texts
from wordlake.session import fresh_dir
from wordlake.sources.tables import read_table, spread

MARKER = b"RANKED1\n"
_BLOCK = "<QQQ"  # documents, tokens, data bytes

# The id that ends a document in token files.
END_OF_DOCUMENT = 2

# For each control byte, which of 4 x 4 bytes its four values fill.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
FILLED = (np.arange(4) <= _LENGTHS[:, :, None]).reshape(256, 16)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values of ``pack``."""
    filled = FILLED[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[filled] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


# The characters that byte-level vocabularies write for the bytes 0 to 255.
_WRITTEN = dict(enumerate(byte_characters()))
_SPACE = _WRITTEN[0x20]


class ChunkIds(dict):
    """The ids of chunks by their key, each as little-endian integers of ``width`` bytes.

    A chunk is encoded when it is first looked up. A space with letters is one
    word to a byte-level tokenizer. It goes straight to the merges, which spares
    the search for words and special tokens.
    """

    def __init__(self, library: Tokenizer, width: int):
        super().__init__()
        self._library = library
        # Every word comes once, so the library's own memory of words only costs time.
        self._model = library.model
        self._model._resize_cache(0)
        self._kind = {2: "H", 4: "I"}[width]
        self._chars = 0

    def __missing__(self, key: str) -> bytes:
        if key.isalpha():
            written = key if key.isascii() else key.encode().decode("latin-1").translate(_WRITTEN)
            ids = array(self._kind, [t.id for t in self._model.tokenize(_SPACE + written)]).tobytes()
        elif len(pieces := chunk_pieces(key)) > 1:
            ids = b"".join(map(self.__getitem__, pieces))
        else:
            found = self._library.encode(chunk_text(key), add_special_tokens=False)
            ids = array(self._kind, found.ids).tobytes()
        self._chars += len(key)
        self[key] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids."""
        if self._chars > REMEMBERED_CHARS:
            self.clear()
            self._chars = 0
        return [b"".join(map(self.__getitem__, chunk_keys(t))) if t else b"" for t in texts]


_LOADED: dict[tuple[str, int], ChunkIds] = {}


def _library(content: str) -> Tokenizer:
    library = Tokenizer.from_str(content)
    library.no_truncation()
    library.no_padding()
    return library


def id_width(tokenizer: str) -> int:
    """The bytes that hold every id of a tokenizer: 2 or 4."""
    return 2 if max(_library(tokenizer).get_vocab().values(), default=0) < 1 << 16 else 4


def _load(content: str, width: int) -> ChunkIds:
    """Read a tokenizer file once per worker process."""
    if (content, width) not in _LOADED:
        _LOADED[content, width] = ChunkIds(_library(content), width)
    return _LOADED[content, width]


def tokenize(
    df: DataFrame, tokenizer: str, end_id: int | None = None, keep: list[str] | None = None, width: int = 4
) -> DataFrame:
    """Add ``tokens``, each whole text's ids as little-endian unsigned integers of ``width`` bytes.

    The ``tokenizers`` library encodes each distinct chunk of text once.
    ``end_id`` is appended to every document, also to one without text.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    end = b"" if end_id is None else end_id.to_bytes(width, "little")

    def start():
        encode = _load(shared.value, width).encode
        return lambda rows: [pa.array([x + end for x in encode(texts(rows, "text"))], pa.binary())]

    return add_columns(df, "tokens binary", start, keep)


def ranked_tokens(tokenized: DataFrame, width: int = 4) -> np.ndarray:
    """Token ids by falling frequency over all rows; as long as the used vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                joined = b"".join(batch.column(0).slice(at, SLICE_ROWS).to_pylist())
                part = np.bincount(np.frombuffer(joined, f"<u{width}"), minlength=len(total))
                part[: len(total)] += total
                total = part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = tokenized.select("tokens").mapInArrow(count, "id long, n long")
    ranked = counts.groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id")
    return np.array([r["id"] for r in ranked.collect()], "<u4")


def write_token_files(tokenized: DataFrame, folder: str, width: int = 4) -> DataFrame:
    """Write ``doc_id, tokens`` as token files; one row per file, in document order.

    ``width`` is that of the ids in ``tokens``, as given to ``tokenize``.

    Returns ``part, file, n_tokens``. Rows without an id come first; rows that
    share an id keep together in no fixed order. An empty table gives no files.
    """
    ranks = ranked_tokens(tokenized, width)
    shared = tokenized.sparkSession.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of = np.zeros(int(shared.value.max(initial=0)) + 1, "<u4")
        rank_of[shared.value] = np.arange(len(shared.value), dtype="<u4")
        out, name, total = None, "", 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                if out is None:
                    name = storage.new_file(folder, ".tokens")
                    out = storage.create(name)
                    out.write(MARKER + struct.pack("<Q", len(shared.value)) + shared.value.tobytes())
                rows = batch.slice(at, SLICE_ROWS)
                tokens = rows.column("tokens").to_pylist()
                ids = rows.column("doc_id")
                values = np.frombuffer(b"".join(tokens), f"<u{width}")
                control, data = pack(rank_of[values])
                out.write(struct.pack(_BLOCK, len(tokens), len(values), len(data)))
                out.write(np.asarray(ids.is_valid().to_numpy(zero_copy_only=False), np.uint8).tobytes())
                out.write(np.asarray(ids.fill_null(0).to_numpy(), "<i8").tobytes())
                out.write(np.array([len(t) // width for t in tokens], "<u4").tobytes())
                out.write(control + data)
                total += len(values)
        if out is not None:
            out.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_tokens": total}])

    ordered = tokenized.select("doc_id", "tokens").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listing = f"{folder}/files"
    ordered.mapInArrow(write, "part long, file string, n_tokens long").write.parquet(listing)
    return tokenized.sparkSession.read.parquet(listing)


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of token files: ``doc_id, start, tokens``.

    ``start`` counts the tokens of all documents before, over all files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with storage.open_at_random(row["file"]) as f:
                    if f.read(len(MARKER)) != MARKER:
                        raise ValueError(f"{row['file']} is not a token file")
                    token_of = np.frombuffer(f.read(4 * struct.unpack("<Q", f.read(8))[0]), "<u4")
                    start = row["start"]
                    while head := f.read(struct.calcsize(_BLOCK)):
                        docs, n, size = struct.unpack(_BLOCK, head)
                        valid = np.frombuffer(f.read(docs), np.uint8) == 0
                        ids = np.frombuffer(f.read(8 * docs), "<i8")
                        counts = np.frombuffer(f.read(4 * docs), "<u4").astype(np.int64)
                        tokens = token_of[unpack(f.read(-(-n // 4)), f.read(size), n)].tobytes()
                        ends = np.cumsum(counts)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(ids, mask=valid),
                                pa.array(start + ends - counts),
                                pa.array([tokens[4 * (e - c) : 4 * e] for e, c in zip(ends, counts)], pa.binary()),
                            ],
                            ["doc_id", "start", "tokens"],
                        )
                        start += n

    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, tokens binary"
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's tokens to token files and read them back, with checksums."""
    folder = fresh_dir(spark, "token-files")
    docs = spread(read_table(spark, tables, "documents").select("doc_id", "text"))
    tokenizer = tokenizer_file()
    width = id_width(tokenizer)
    tokens = tokenize(docs, tokenizer, END_OF_DOCUMENT, ["doc_id"], width)
    tokens.write.option("compression", "zstd").parquet(f"{folder}/tokenized")
    files = write_token_files(spark.read.parquet(f"{folder}/tokenized"), folder, width)
    return read_token_files(files).select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
