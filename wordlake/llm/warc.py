"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent Zstandard frames. A skippable frame at
the end lists the frames' sizes, as in the seekable format of Zstandard. An
index maps each record to its file, its frame and its place in the frame, so
that a reader unpacks one frame to get at a record.

Of records with equal payloads the one with the smallest page id is stored as
a response; the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.llm import storage
from wordlake.operators.joins import broadcast_if_small
from wordlake.session import fresh_dir
from wordlake.sources.tables import read_table, spread

# Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 1024 * 1024

# Uncompressed bytes that one reading task takes.
TASK_BYTES = 64 * 1024 * 1024

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER = "<IBI"  # frames, descriptor, magic number
_ENTRY = "<II"  # compressed and uncompressed size

INDEX = "page_id long, file string, frame int, offset long, length long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;=~"


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``digest, first_id`` of the payloads of ``min_bytes`` or more that several pages share."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return (
        pages.where(F.octet_length(payload) >= min_bytes)
        .groupBy(F.sha2(payload, 256).alias("digest"))
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first_id")
    )


def _record(name: str, date: str, url: str | None, first: int | None, payload: bytes) -> bytes:
    kind = "response" if first is None else "revisit"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    body = http + (payload if first is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=_URI_CHARACTERS)}")
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_PROFILE}"]
    lines += [
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "").startswith("<urn:page:") else None
    whole = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": len(payload) if whole else int(stated["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if whole else None,
    }


class _Bundle:
    """Writes one archive: frames, then the seek table."""

    def __init__(self, folder: str):
        self.name = storage.new_file(folder, ".warc.zst")
        self._out = storage.create(self.name)
        self._sizes: list[tuple[int, int]] = []
        self._open: list[bytes] = []
        self._length = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame and the offset at which the record is stored."""
        if self._length >= FRAME_BYTES:
            self._end_frame()
        place = len(self._sizes), self._length
        self._open.append(record)
        self._length += len(record)
        return place

    def _end_frame(self) -> None:
        packed = zstandard.compress(b"".join(self._open))
        self._out.write(packed)
        self._sizes.append((len(packed), self._length))
        self._open, self._length = [], 0

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack(_ENTRY, *s) for s in self._sizes)
        table += struct.pack(_FOOTER, len(self._sizes), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._out.close()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``page_id, url, html``; returns the index of the records.

    A null ``html`` is an empty payload. Payloads under ``min_bytes`` are stored
    as responses even where they repeat. A page without an id gets a record with
    an id of its own, and a row that repeats a page's id and payload is stored as
    another response. Records are dated when they are written. Each task writes
    one archive.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    shared = broadcast_if_small(revisits(pages, min_bytes))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = (
        pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
        .join(shared, "digest", "left")
        .select("page_id", "url", "payload", F.expr("nullif(first_id, page_id)").alias("first_id"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            bundle = bundle or _Bundle(folder)
            index = []
            for i in range(batch.num_rows):
                page_id, url, body, first = (c[i].as_py() for c in batch.columns)
                name = f"urn:page:{page_id}" if page_id is not None else uuid.uuid4().urn
                record = _record(name, date, url, first, body)
                frame, offset = bundle.add(record)
                index.append((page_id, bundle.name, frame, offset, len(record)))
            columns = zip(*index)
            kinds = pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()
            names = ["page_id", "file", "frame", "offset", "length"]
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        if bundle:
            bundle.close()

    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _frame_starts(f, name: str) -> list[int]:
    """Where each frame of an open archive starts, and where the last one ends."""
    footer = struct.calcsize(_FOOTER)
    f.seek(f.size() - footer)
    n, _, magic = struct.unpack(_FOOTER, f.read(footer))
    if magic != _SEEKABLE:
        raise ValueError(f"{name} has no seek table")
    f.seek(f.size() - footer - n * struct.calcsize(_ENTRY))
    starts = [0]
    for packed, _ in struct.iter_unpack(_ENTRY, f.read(n * struct.calcsize(_ENTRY))):
        starts.append(starts[-1] + packed)
    return starts


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, checked against their digests.

    A revisit record has no ``payload``, but states its size and digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = frame = f = None
        starts: list[int] = []
        unpacked = b""
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                found = []
                for row in batch.slice(at, 64).to_pylist():
                    if row["file"] != name:
                        if f:
                            f.close()
                        name, frame = row["file"], None
                        f = storage.open_at_random(name)
                        starts = _frame_starts(f, name)
                    if row["frame"] != frame:
                        frame = row["frame"]
                        f.seek(starts[frame])
                        unpacked = zstandard.decompress(f.read(starts[frame + 1] - starts[frame]))
                    found.append(_parse(unpacked[row["offset"] : row["offset"] + row["length"]]))
                yield pa.RecordBatch.from_pylist(found, schema)
        if f:
            f.close()

    schema = pa.schema(
        [
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("payload", pa.binary()),
        ]
    )
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    by_frame = index.repartition(tasks, "file", "frame").sortWithinPartitions("file", "frame", "offset")
    return by_frame.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page and read the archives back."""
    pages = spread(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    index = write_archives(pages, fresh_dir(spark, "warc"))
    return read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
