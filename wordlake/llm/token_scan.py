"""Count the tokens of each document in flat token files without an index.

A flat file is a run of fixed-width token ids in which an end-of-document id
closes each document. Files are scanned in blocks of equal size, each by
itself. A prefix sum over the separators per block then tells which document a
block starts in, and the pieces of a document that crosses blocks are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordlake.llm import storage

BLOCK_BYTES = 16 * 1024 * 1024


def token_counts(
    files: DataFrame, end_id: int, work: str, width: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``file, position, start, n_tokens`` of every document in flat token files.

    ``files`` has the columns ``path`` and ``length`` (bytes). ``position``
    counts the documents of a file from 0, ``start`` is the document's first
    token in it, and ``n_tokens`` leaves out the end-of-document id. Ids are
    little-endian unsigned integers of ``width`` bytes. Tokens after the last
    separator count as a document; an empty file has none. The scan's result,
    one row per block, is kept in the new folder ``work``.
    """
    if block_bytes % width:
        raise ValueError("a block must hold whole token ids")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with storage.open_at_random(row["file"]) as f:
                    f.seek(row["block"] * block_bytes)
                    ids = np.frombuffer(f.read(min(block_bytes, row["length"] - f.tell())), f"<u{width}")
                ends = np.flatnonzero(ids == end_id)
                pieces = np.diff(ends, prepend=-1, append=len(ids)) - 1
                found = {"file": row["file"], "block": row["block"], "ends": len(ends), "pieces": pieces}
                yield pa.RecordBatch.from_pylist([found], schema)

    schema = pa.schema(
        [("file", pa.string()), ("block", pa.int32()), ("ends", pa.int64()), ("pieces", pa.list_(pa.int64()))]
    )
    last = F.expr(f"cast((length - 1) div {block_bytes} as int)")
    blocks = files.where("length > 0").select(
        F.col("path").alias("file"), "length", F.explode(F.sequence(F.lit(0), last)).alias("block")
    )
    tasks = max(1, files.agg(F.sum(F.ceil(F.col("length") / block_bytes))).first()[0] or 1)
    spark = files.sparkSession
    blocks.repartition(min(tasks, 100_000)).mapInArrow(
        scan, "file string, block int, ends long, pieces array<long>"
    ).write.parquet(work)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        spark.read.parquet(work)
        .withColumn("first", F.coalesce(F.sum("ends").over(earlier), F.lit(0)))
        .select("file", "block", "first", "ends", F.posexplode("pieces").alias("k", "n"))
    )
    documents = pieces.groupBy("file", (F.col("first") + F.col("k")).alias("position")).agg(
        F.sum("n").alias("n_tokens"), F.max(F.col("k") < F.col("ends")).alias("closed")
    )
    so_far = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("n_tokens") + 1).over(so_far), F.lit(0))
    return (
        documents.withColumn("start", start)
        .where("closed or n_tokens > 0")
        .select("file", "position", "start", "n_tokens")
    )
