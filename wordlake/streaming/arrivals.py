"""Streaming jobs driven by objects arriving in a bucket.

Each new ``objects`` row of the watched bucket is one arrival. The source
is Spark's file stream over the objects table, so a restart from the same
checkpoint reads only files it has not seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.operators.counts import RAW, word_counts
from wordlake.operators.joins import broadcast_if_small
from wordlake.sinks.files import (
    CSV_EXACT,
    LISTING,
    read_text_folders,
    split_counts,
    write_csv_single,
    write_text_folders,
)
from wordlake.sinks.tables import exists
from wordlake.sources.objects import lines, object_uri, with_text
from wordlake.sources.tables import MAX_FILES_PER_TRIGGER, stream_table
from wordlake.streaming.common import (
    EPOCH,
    BatchLog,
    KeyedChanges,
    committed_children,
    run_to_end,
    start_batches,
    start_parquet_append,
    stream_root,
)

INBOUND_BUCKET = "lake-inbound-4q7x"
ARCHIVE_BUCKET = "lake-archive-4q7x"
COMPACT_EVERY = 50

COUNTS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]
)


def arrivals(
    spark: SparkSession, tables: str, bucket: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream of object versions written to ``bucket``."""
    objects = stream_table(spark, tables, "objects", max_files_per_trigger)
    return objects.where(F.col("bucket") == bucket)


def arrival_lines(stream: DataFrame, bucket: str, scheme: str = "gs") -> DataFrame:
    """Text lines of each arrival: ``file, generation, modified, line_no, line``."""
    tagged = stream.select(
        object_uri(F.lit(bucket), F.col("name"), scheme).alias("file"),
        "generation",
        F.col("time_created").alias("modified"),
        "name",
        "content",
    )
    return lines(with_text(tagged), "file", "generation", "modified")


def object_arrival_stream(
    spark: SparkSession, tables: str, bucket: str = INBOUND_BUCKET, root: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Arrivals of a bucket as a stream of tagged text lines, appended exactly once.

    Each micro-batch takes at most ``max_files_per_trigger`` new files of
    the objects table.
    """
    root = root or stream_root(spark, "object_arrival_stream")
    stream = arrivals(spark, tables, bucket, max_files_per_trigger)
    query = start_parquet_append(arrival_lines(stream, bucket), f"{root}/lines", f"{root}/checkpoint")
    run_to_end(query)
    return spark.read.parquet(f"{root}/lines")


# --- only the latest arrival's counts are published ---------------------------

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("time_created", T.TimestampType()),
        T.StructField("generation", T.LongType()),
        T.StructField("id", T.StringType()),
    ]
)


def _texts(rows: DataFrame) -> DataFrame:
    """Rows with a column ``text``, decoded from ``content`` where they have none."""
    return rows if "text" in rows.columns else with_text(rows)


class LatestCountPublisher:
    """foreachBatch handler that republishes the counts of the newest version seen.

    Versions are ordered by ``order`` columns. A batch whose newest version
    is not newer than the published one changes nothing, so an older
    arrival read later never replaces a newer result.
    """

    def __init__(
        self, out: str, markers: str, order: tuple[str, ...] = ("time_created", "generation"),
        compact_every: int = COMPACT_EVERY,
    ):
        self.out = out
        self.markers = BatchLog(markers, MARKER_SCHEMA)
        self.order = order
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rank = [F.col(c).desc() for c in self.order]
        self._publish(batch, epoch, rank)
        if epoch and epoch % self.compact_every == 0:
            self.markers.compact(spark, lambda rows: rows.orderBy(*rank).limit(1), epoch)

    def _publish(self, batch: DataFrame, epoch: int, rank: list) -> None:
        spark = batch.sparkSession
        best = batch.select(*MARKER_SCHEMA.fieldNames()).orderBy(*rank).limit(1).collect()
        if not best:
            return
        newest = best[0]
        published = (
            self.markers.read(spark, before=epoch)
            .orderBy(*rank)
            .limit(1)
            .collect()
        )
        key = tuple(newest[c] for c in self.order)
        if published and tuple(published[0][c] for c in self.order) >= key:
            return
        version = batch.where(F.col("id") == newest["id"])
        write_csv_single(word_counts(_texts(version)), self.out)
        self.markers.write(spark.createDataFrame([newest], MARKER_SCHEMA), epoch)


def read_published_csv(spark: SparkSession, folder: str) -> DataFrame:
    if not exists(spark, folder):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).options(**CSV_EXACT).csv(folder)


def wordcount_arrivals_latest(
    spark: SparkSession, tables: str, bucket: str = INBOUND_BUCKET, root: str | None = None,
) -> DataFrame:
    """Count each arrival on its own and publish only the newest arrival's counts as CSV."""
    root = root or stream_root(spark, "wordcount_arrivals_latest")
    stream = arrivals(spark, tables, bucket)
    run_to_end(start_arrival_counts(stream, f"{root}/result", f"{root}/checkpoint", available_now=True))
    return read_published_csv(spark, f"{root}/result")


# --- one result per object name -------------------------------------------------

VERSIONS_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("generation", T.LongType())]
)
NAMED_COUNTS_SCHEMA = T.StructType([*VERSIONS_SCHEMA.fields, *COUNTS_SCHEMA.fields])


class PerObjectCounter:
    """foreachBatch handler logging the counts of the newest version of each name.

    Versions and counts go to two batch logs; the published table is, per
    name, the counts of its greatest logged generation, so a name whose
    newest version has no tokens shows no rows.
    """

    def __init__(self, root: str, mode: str = "normalized", compact_every: int = COMPACT_EVERY):
        self.versions = BatchLog(f"{root}/versions", VERSIONS_SCHEMA)
        self.counts = BatchLog(f"{root}/counts", NAMED_COUNTS_SCHEMA)
        self.mode = mode
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.versions.write(batch.groupBy("name").agg(F.max("generation").alias("generation")), epoch)
        # Read back, so that the batch's files are not opened again for it.
        newest = batch.sparkSession.read.schema(VERSIONS_SCHEMA).parquet(self.versions.folder(epoch))
        versions = batch.join(broadcast_if_small(newest), ["name", "generation"], "left_semi")
        counts = word_counts(_texts(versions), by=["name", "generation"], mode=self.mode)
        self.counts.write(counts, epoch)
        if epoch and epoch % self.compact_every == 0:
            self._compact(batch.sparkSession, epoch)

    @staticmethod
    def _chosen(versions: DataFrame) -> DataFrame:
        """Per name: its newest logged generation and the first batch that logged it."""
        newest = versions.groupBy("name").agg(F.max("generation").alias("generation"))
        first_batch = versions.groupBy("name", "generation").agg(F.min(EPOCH).alias(EPOCH))
        return newest.join(first_batch, ["name", "generation"])

    def _compact(self, spark: SparkSession, upto: int) -> None:
        """Keep only each name's published version and its counts in the snapshots."""
        chosen = self._chosen(self.versions.read(spark, before=upto + 1))

        def keep(rows: DataFrame) -> DataFrame:
            return rows.join(chosen, ["name", "generation", EPOCH], "left_semi")

        self.versions.compact(spark, keep, upto)
        self.counts.compact(spark, keep, upto)

    def published(self, spark: SparkSession) -> DataFrame:
        """Per name, the counts of its newest logged version (first batch that logged it)."""
        chosen = self._chosen(self.versions.read(spark))
        return self.counts.read(spark).join(chosen, ["name", "generation", EPOCH], "left_semi").select(
            "name", "word", "count"
        )


def wordcount_arrivals_per_object(
    spark: SparkSession, tables: str, bucket: str = INBOUND_BUCKET, root: str | None = None,
) -> DataFrame:
    """Keep one normalized word count per object name, replaced when the object is rewritten."""
    root = root or stream_root(spark, "wordcount_arrivals_per_object")
    stream = arrivals(spark, tables, bucket)
    run_to_end(
        start_arrival_counts(stream, f"{root}/log", f"{root}/checkpoint", "per_object", available_now=True)
    )
    return PerObjectCounter(f"{root}/log").published(spark)


# --- one raw count per arrival, never overwritten ----------------------------------

class RawCountWriter:
    """foreachBatch handler writing each arrival's raw counts as sorted TSV.

    Batch ``n`` goes to ``<out>/batch=<n>/name=<name>/generation=<g>/``,
    one folder per object version, ``word<TAB>count`` sorted by word. A
    replayed batch whose folder is complete (lists its files) is skipped;
    an incomplete one is written again.
    """

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.out}/batch={epoch:012d}"
        if exists(spark, f"{folder}/{LISTING}/_SUCCESS"):
            return
        counts = word_counts(with_text(batch), by=["name", "generation"], mode=RAW)
        lines = (
            counts.withColumn("name", F.nullif("name", F.lit("")))
            .repartition("name", "generation")
            .sortWithinPartitions("name", "generation", "word")
            .select("name", "generation", F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
        )
        write_text_folders(lines, folder)


def read_raw_counts(spark: SparkSession, out: str) -> DataFrame:
    """Read back the per-arrival TSV folders of complete batches as ``name, generation, word, count``."""
    out = out.rstrip("/")
    batches = committed_children(spark, out, "batch=", marker=f"{LISTING}/_SUCCESS")
    if not batches:
        return spark.createDataFrame([], "name string, generation bigint, word string, count bigint")
    lines = [read_text_folders(spark, f"{out}/batch={n:012d}") for n in batches]
    return split_counts(reduce(DataFrame.unionAll, lines), "name", "generation")


def raw_wordcount_arrivals(
    spark: SparkSession, tables: str, bucket: str = ARCHIVE_BUCKET, root: str | None = None,
) -> DataFrame:
    """Raw word count of each arriving object, one folder per batch and object."""
    root = root or stream_root(spark, "raw_wordcount_arrivals")
    stream = arrivals(spark, tables, bucket)
    run_to_end(start_raw_arrival_counts(stream, f"{root}/out", f"{root}/checkpoint", available_now=True))
    return read_raw_counts(spark, f"{root}/out")


# --- running totals ------------------------------------------------------------------

TOTALS_SCHEMA = COUNTS_SCHEMA


def running_word_totals(
    spark: SparkSession, tables: str, bucket: str = INBOUND_BUCKET, root: str | None = None,
) -> DataFrame:
    """Running normalized word totals over every arrival, kept in the state store.

    The streaming aggregation emits the words whose totals changed in each
    batch (update mode); they are logged per batch and the published table
    is the latest total of each word.
    """
    root = root or stream_root(spark, "running_word_totals")
    changes = KeyedChanges(f"{root}/totals", TOTALS_SCHEMA, ["word"])
    stream = arrivals(spark, tables, bucket).select("name", "content")
    totals = word_counts(with_text(stream))
    run_to_end(start_batches(totals, changes, f"{root}/checkpoint", "update"))
    return changes.table(spark)


# --- starting the counting streams on any arrivals ------------------------------------

ARRIVAL_COLUMNS = ("id", "name", "generation", "time_created", "content")


def start_arrival_counts(
    arrivals_stream: DataFrame, out: str, checkpoint: str, mode: str = "latest",
    available_now: bool = False,
):
    """Start the normalized count of arriving objects.

    ``arrivals_stream`` has ``id, name, generation, time_created`` and either
    ``content`` or, with one row per line, ``text``.
    Mode ``latest`` publishes the newest arrival's counts as one CSV file in
    ``out``; mode ``per_object`` keeps one result per object name in a log
    under ``out`` (read it with ``PerObjectCounter(out).published``).
    Returns the running query.
    """
    of_lines = "text" in arrivals_stream.columns
    stream = arrivals_stream.select(*("text" if of_lines and c == "content" else c for c in ARRIVAL_COLUMNS))
    if mode == "latest":
        handler = LatestCountPublisher(out, f"{checkpoint}-published")
    elif mode == "per_object":
        handler = PerObjectCounter(out)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'latest' or 'per_object'")
    return start_batches(stream, handler, checkpoint, available_now=available_now)


def start_raw_arrival_counts(
    arrivals_stream: DataFrame, out: str, checkpoint: str, available_now: bool = False
):
    """Start the raw count of each arriving object, one TSV folder per batch and object."""
    stream = arrivals_stream.select("name", "generation", "content")
    return start_batches(stream, RawCountWriter(out), checkpoint, available_now=available_now)
