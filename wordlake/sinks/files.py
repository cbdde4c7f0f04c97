"""File sinks: one-part CSV results and sorted tab-separated counts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.sinks.tables import MARKED
from wordlake.sources.tables import spread

# CSV options that keep words exactly as they are: no trimming on write.
CSV_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_single(df: DataFrame, folder: str) -> None:
    """Replace ``folder`` with one CSV part that has a header and no ``_SUCCESS``.

    ``repartition(1)`` adds an exchange, so the aggregation upstream keeps
    its parallelism and only the final write runs in one task.
    """
    (
        df.repartition(1)
        .write.mode("overwrite")
        .options(**CSV_EXACT)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .csv(folder)
    )


# Lines of one part at most. Parts are read back whole, and a reader takes up to 2 GB.
PART_LINES = 10_000_000


def write_tsv_sorted(
    counts: DataFrame, folder: str, parts: int | None = None, word: str = "word", count: str = "count"
) -> None:
    """Write ``word<TAB>count`` lines, unquoted, sorted by word within each part.

    Fails if ``folder`` exists, leaving it untouched. Words are range
    partitioned (into the session's shuffle partitions by default), so each
    part is sorted by its own task and the parts are in order one after
    another; no single task sorts the whole vocabulary.
    """
    if parts is None:
        parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (
        counts.repartitionByRange(parts, word)
        .sortWithinPartitions(word)
        .select(F.concat_ws("\t", F.col(word), F.col(count).cast("string")).alias("value"))
    )
    lines.write.mode("errorifexists").option("maxRecordsPerFile", PART_LINES).text(folder)


def split_counts(lines: DataFrame, *keep: str) -> DataFrame:
    """``*keep, word, count`` of ``word<TAB>count`` lines; the count follows the last tab."""
    count_text = F.substring_index("value", "\t", -1)
    word = F.substring("value", F.lit(1), F.length("value") - F.length(count_text) - 1)
    return lines.select(*keep, word.alias("word"), count_text.cast("bigint").alias("count"))


# The table of files in a folder of text folders. Readers of the folder itself do not see it.
LISTING = "_files"

# Text that a task reads before it passes it on, one whole file at least.
READ_BYTES = 4 * 1024 * 1024

# Characters that Spark escapes in the names of partition folders.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _folder_name(column: str, value: object) -> str:
    text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    return f"{column}=" + (text if value is None else _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", text))


def write_text_folders(lines: DataFrame, folder: str) -> None:
    """Write one text file for each combination of keys, in a folder of its own below ``folder``.

    ``lines`` has the keys and, last, ``value``; rows with equal keys follow one
    another in one partition. The folders are named as ``partitionBy`` names them.
    Tasks put each file in place themselves, so that a great number of small files
    is not left for the driver to move. ``LISTING`` in ``folder`` has the keys and
    place of each file, and is complete when all files are.
    """
    keys = lines.columns[:-1]
    listed = T.StructType([*lines.schema.fields[:-1], T.StructField("file", T.StringType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, root = fs.FileSystem.from_uri(folder)
        current, out, hidden, file = None, None, "", ""

        def finish() -> None:
            if out is not None:
                out.close()
                where.move(hidden, f"{root}/{file}")

        for batch in batches:
            differs = np.zeros(max(batch.num_rows - 1, 0), bool)
            for key in keys:
                codes = batch.column(key).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
                differs |= codes[1:] != codes[:-1]
            starts = np.append(0, np.flatnonzero(differs) + 1)[: batch.num_rows].tolist()
            begun, files = [], []
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                found = tuple(batch.column(key)[start].as_py() for key in keys)
                if found != current:
                    finish()
                    place = "/".join(map(_folder_name, keys, found))
                    where.create_dir(f"{root}/{place}", recursive=True)
                    current, hidden, file = found, f"{root}/{place}/.{uuid.uuid4().hex}", f"{place}/part-00000.txt"
                    out = where.open_output_stream(hidden, compression=None)
                    begun.append(start)
                    files.append(file)
                out.write(b"".join(batch.column("value").slice(start, end - start).to_pylist()))
            new = batch.select(keys).take(pa.array(begun, pa.int64()))
            yield pa.RecordBatch.from_arrays([*new.columns, pa.array(files, pa.string())], [*keys, "file"])
        finish()

    ended = lines.withColumn("value", F.concat("value", F.lit("\n")).cast("binary"))
    ended.mapInArrow(write, listed).write.mode("overwrite").options(**MARKED).parquet(f"{folder}/{LISTING}")


def read_text_folders(spark: SparkSession, folder: str) -> DataFrame:
    """The keys and lines that ``write_text_folders`` wrote to ``folder``. Each file is read whole."""
    listing = spark.read.parquet(f"{folder}/{LISTING}")
    keys = listing.columns[:-1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            start, size, texts = 0, 0, []
            for i, file in enumerate(batch.column("file").to_pylist(), 1):
                with where.open_input_stream(f"{root}/{file}", compression=None) as f:
                    texts.append(f.read())
                size += len(texts[-1])
                if size >= READ_BYTES or i == batch.num_rows:
                    columns = batch.select(keys).slice(start, i - start).columns
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], [*keys, "content"])
                    start, size, texts = i, 0, []

    schema = T.StructType([*listing.schema.fields[:-1], T.StructField("content", T.BinaryType())])
    lines = F.split(F.col("content").cast("string"), "\n")
    return spread(listing).mapInArrow(read, schema).select(*keys, F.explode(F.slice(lines, 1, F.size(lines) - 1)).alias("value"))
