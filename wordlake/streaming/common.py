"""Building blocks for the streaming jobs.

Sinks that are not plain appends use a *batch log*: each micro-batch
writes its rows to ``<root>/epoch=<batch id>``. A replayed batch overwrites
only its own folder and reads only earlier batches, so a replay changes
nothing. Published tables are views over the log (the latest row per key),
which makes results independent of how input falls into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordlake.session import fresh_dir
from wordlake.sinks.tables import MARKED, exists

EPOCH = "epoch"
COMPACTED = "_compacted"
# How often a running stream looks for input. A batch that takes longer is followed by
# the next at once, so a backlog of many batches is not held up by waiting.
PROCESSING_INTERVAL = "1 second"


def committed_children(
    spark: SparkSession, folder: str, prefix: str, after: int = -1, before: int | None = None,
    marker: str = "_SUCCESS",
) -> list[int]:
    """Numbers ``n`` of sub-folders ``<prefix><n>`` holding the file ``marker``, ascending.

    Only folders with ``after < n < before`` are looked into.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            n = int(name[len(prefix):])
            if after < n and (before is None or n < before):
                if fs.exists(status.getPath().suffix(f"/{marker}")):
                    found.append(n)
    return sorted(found)


class BatchLog:
    """An append-only Parquet table partitioned by micro-batch id.

    With ``partition_by``, rows are laid out as ``<col>=<v>/epoch=<id>`` and
    written with dynamic partition overwrite, so a batch rewrites only its
    own partitions and readers filtering on those columns prune folders.
    """

    def __init__(self, root: str, schema: T.StructType, partition_by: tuple[str, ...] = ()):
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    def folder(self, epoch: int) -> str:
        return f"{self.root}/{EPOCH}={epoch:012d}"

    def write(self, df: DataFrame, epoch: int) -> None:
        """Write (or, on replay, rewrite) the rows of one batch."""
        rows = df.select(*self.schema.fieldNames())
        if not self.partition_by:
            rows.write.mode("overwrite").options(**MARKED).parquet(self.folder(epoch))
            return
        (
            rows.withColumn(EPOCH, F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, EPOCH)
            .parquet(self.root)
        )

    def _full_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(EPOCH, T.LongType())])

    def snapshot_path(self, upto: int) -> str:
        return f"{self.root}/{COMPACTED}/upto={upto:012d}"

    def snapshots(self, spark: SparkSession) -> list[int]:
        """Batch ids covered by completed compaction snapshots, ascending."""
        return committed_children(spark, f"{self.root}/{COMPACTED}", "upto=")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Logged rows with their ``epoch``; only batches before ``before`` if given.

        The newest usable compaction snapshot stands in for the batches it
        covers, and only the batch folders after it are listed, so reading
        costs the size of the state plus the recent batches.
        """
        full = self._full_schema()
        if not exists(spark, self.root):
            return spark.createDataFrame([], full)
        usable = [c for c in self.snapshots(spark) if before is None or c < before - 1]
        if usable and not self.partition_by:
            recent = [
                self.folder(n)
                for n in committed_children(spark, self.root, f"{EPOCH}=", usable[-1], before)
            ]
            df = spark.read.schema(full).parquet(self.snapshot_path(usable[-1]))
            if recent:
                df = df.unionByName(
                    spark.read.schema(full).option("basePath", self.root).parquet(*recent)
                )
        else:
            df = spark.read.schema(full).option("basePath", self.root).parquet(self.root)
        if before is not None:
            df = df.where(F.col(EPOCH) < before)
        return df

    def read_partitions(
        self, spark: SparkSession, values: list, before: int | None = None
    ) -> DataFrame:
        """Rows whose first partition column has one of ``values``.

        Only those partition folders are listed, so the cost follows the
        values asked for, not the whole history of the log.
        """
        full = self._full_schema()
        column = self.partition_by[0]
        paths = [f"{self.root}/{column}={v}" for v in values]
        paths = [p for p in paths if exists(spark, p)]
        if not paths:
            return spark.createDataFrame([], full)
        df = spark.read.schema(full).option("basePath", self.root).parquet(*paths)
        if before is not None:
            df = df.where(F.col(EPOCH) < before)
        return df

    def compact(self, spark: SparkSession, keep: Callable[[DataFrame], DataFrame], upto: int) -> None:
        """Write ``keep(rows up to batch upto)`` as a snapshot covering those batches.

        ``keep`` must return rows of the log's schema with their ``epoch``.
        Batch folders are left in place; readers simply stop reading them.
        """
        rows = keep(self.read(spark, before=upto + 1))
        rows.select(*self._full_schema().fieldNames()).write.mode("overwrite").options(**MARKED).parquet(
            self.snapshot_path(upto)
        )


class KeyedChanges:
    """foreachBatch handler logging changed rows per key, compacted every few batches.

    Suited to streaming aggregations in update mode: each batch carries the
    new value of every key it changed, and the published table is the
    latest value per key.
    """

    def __init__(self, root: str, schema: T.StructType, keys: list[str], compact_every: int = 50):
        self.log = BatchLog(root, schema)
        self.keys = keys
        self.values = [f for f in schema.fieldNames() if f not in keys]
        self.compact_every = compact_every

    def _latest_with_epoch(self, rows: DataFrame) -> DataFrame:
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*self.values, EPOCH), F.col(EPOCH)).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in [*self.values, EPOCH]])

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        self.log.write(batch, epoch)
        if epoch and epoch % self.compact_every == 0:
            self.log.compact(spark, self._latest_with_epoch, epoch)

    def table(self, spark: SparkSession) -> DataFrame:
        """The latest value of every key."""
        return latest_per_key(self.log.read(spark), self.keys, self.values)


def stream_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job: checkpoint and outputs."""
    return fresh_dir(spark, f"streams/{job}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on each micro-batch, with a checkpoint."""
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=PROCESSING_INTERVAL
    )
    return writer.start()


def start_parquet_append(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append a stream to Parquet with the file sink (exactly once through its log)."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=PROCESSING_INTERVAL
    )
    return writer.start()


def latest_per_key(log: DataFrame, keys: list[str], value_columns: list[str]) -> DataFrame:
    """The row of the greatest epoch for each key."""
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.col(EPOCH)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_columns])
