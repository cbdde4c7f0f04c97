"""Store-only-if-absent uploads decided continuously as requests arrive.

Each micro-batch is decided like a batch of uploads: the first request for a
name is accepted if the name is free, that is neither stored nor accepted in an
earlier batch. Taken names are laid out by name, so a batch reads only the folders
that its requests fall into, however large the store is. Decisions see the requests' keys only. Content is read afterwards,
and only for accepted requests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordlake.operators import ingest
from wordlake.operators.joins import broadcast_if_small
from wordlake.sinks.current import put, read_current
from wordlake.sources.tables import read_table, stream_table
from wordlake.streaming.common import EPOCH, BatchLog, run_to_end, start_batches, stream_root

REQUEST_COLUMNS = ("upload_id", "bucket", "name", "requested_at")
NAMES_SCHEMA = T.StructType([T.StructField("bucket", T.StringType()), T.StructField("name", T.StringType())])
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        *NAMES_SCHEMA.fields,
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)
STORED_SCHEMA = T.StructType(
    [
        *NAMES_SCHEMA.fields,
        T.StructField("upload_id", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


class UploadDecider:
    """foreachBatch handler logging every decision and storing accepted uploads.

    ``uploads`` reads the table of requests. ``objects`` takes a batch's
    requests and returns the stored objects that may have their names, such as
    ``read_current`` on a kept table; None if there are none. Both are called for
    each batch, so that files added meanwhile are seen.
    """

    def __init__(
        self, root: str, uploads: Callable[[], DataFrame], objects: Callable[[DataFrame], DataFrame | None]
    ):
        self.statuses = BatchLog(f"{root}/statuses", STATUS_SCHEMA)
        self.names = f"{root}/names"
        self.stored = BatchLog(f"{root}/stored", STORED_SCHEMA)
        self.uploads = uploads
        self.objects = objects

    def __call__(self, requests: DataFrame, epoch: int) -> None:
        spark = requests.sparkSession
        # The keys come out of a stateful step and are read more than once.
        requests.persist()
        try:
            taken = spark.createDataFrame([], NAMES_SCHEMA)
            stored, accepted_before = self.objects(requests), read_current(spark, self.names, requests)
            if stored is not None:
                taken = taken.union(stored.select("bucket", "name"))
            if accepted_before is not None:  # a replayed batch must not find its own names taken
                taken = taken.union(accepted_before.where(F.col(EPOCH) < epoch).select("bucket", "name"))
            self.statuses.write(ingest.if_absent(taken, requests), epoch)
        finally:
            requests.unpersist()
        decided = spark.read.schema(STATUS_SCHEMA).parquet(self.statuses.folder(epoch))
        accepted = decided.where(F.col("status") == ingest.ACCEPTED)
        self.stored.write(self._with_content(accepted), epoch)
        put(accepted.select("bucket", "name", F.lit(epoch).alias(EPOCH)), self.names)

    def _with_content(self, accepted: DataFrame) -> DataFrame:
        """The request rows of accepted uploads; the range of ids lets the scan skip row groups."""
        low, high = accepted.agg(F.min("upload_id"), F.max("upload_id")).first()
        rows = self.uploads().where(F.col("upload_id").between(low, high))
        ids = broadcast_if_small(accepted.select("upload_id"))
        return ingest.distinct_requests(rows.join(ids, "upload_id", "left_semi"))


def start_if_absent_uploads(
    requests: DataFrame, uploads: Callable[[], DataFrame], objects: Callable[[DataFrame], DataFrame | None],
    out: str, checkpoint: str, available_now: bool = False,
) -> StreamingQuery:
    """Start deciding a stream of upload requests; logs go to folders under ``out``.

    A request is decided once, however often it is logged: its id stays in
    the state store. See ``UploadDecider`` for ``uploads`` and ``objects``.
    """
    keys = requests.where(F.col("precondition") == "does_not_exist").select(*REQUEST_COLUMNS)
    handler = UploadDecider(out, uploads, objects)
    return start_batches(ingest.distinct_requests(keys), handler, checkpoint, available_now=available_now)


def upload_if_absent_stream(
    spark: SparkSession, tables: str, root: str | None = None,
) -> DataFrame:
    """Accept or reject store-only-if-absent uploads as they arrive; returns every decision.

    The stored names are laid out once, at the start of the run.
    """
    root = root or stream_root(spark, "upload_if_absent_stream")
    stored = f"{root}/stored-names"
    put(read_table(spark, tables, "objects").select("bucket", "name"), stored)
    query = start_if_absent_uploads(
        stream_table(spark, tables, "uploads"),
        lambda: read_table(spark, tables, "uploads"),
        lambda requests: read_current(spark, stored, requests),
        root, f"{root}/checkpoint", available_now=True,
    )
    run_to_end(query)
    return BatchLog(f"{root}/statuses", STATUS_SCHEMA).read(spark).select(*STATUS_SCHEMA.fieldNames())
