"""Streaming jobs driven by storage notifications.

Notifications are read as a file stream of the notifications table. They
arrive at least once, so every job states how it treats redeliveries:
stateful de-duplication in the state store, or an idempotent log sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordlake.functions.times import utc_day
from wordlake.operators import events as E
from wordlake.operators.joins import broadcast_if_small
from wordlake.plans.notifications import TRIGGER_DISPATCH_SQL
from wordlake.sources.tables import MAX_FILES_PER_TRIGGER, read_table, stream_table
from wordlake.streaming.arrivals import (
    ARRIVAL_COLUMNS,
    LatestCountPublisher,
    PerObjectCounter,
    RawCountWriter,
    read_published_csv,
    read_raw_counts,
)
from wordlake.streaming.common import (
    BatchLog,
    KeyedChanges,
    run_to_end,
    start_batches,
    start_parquet_append,
    stream_root,
)

INBOUND_BUCKET = "lake-inbound-4q7x"
ARCHIVE_BUCKET = "lake-archive-4q7x"

# Bytes of notifications in one batch of counts. Every batch searches the stored objects,
# so a backlog of many small files is taken up in few batches.
COUNTED_BYTES = 128 * 1024 * 1024


def notification_stream(
    spark: SparkSession, tables: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    return stream_table(spark, tables, "notifications", max_files_per_trigger)


# --- audit -------------------------------------------------------------------------

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)


class AuditAppender:
    """foreachBatch handler appending seven audit rows per new delivery.

    Each delivery is formatted on its own. A delivery already audited in an
    earlier batch (a row stored twice) is skipped by an anti join against
    the audit log; the log is partitioned by delivery day, so only the
    folders of the days present in the batch are listed. Of their files only
    the parts within the batch's range of delivery times are read.
    """

    def __init__(self, root: str):
        schema = T.StructType([*AUDIT_SCHEMA.fields, T.StructField("day", T.DateType())])
        self.log = BatchLog(root, schema, partition_by=("day",))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        deliveries = E.distinct_deliveries(batch).withColumn("day", utc_day(F.col("delivered_at")))
        days = [r.day for r in deliveries.select("day").distinct().collect()]
        micros = F.unix_micros("delivered_at")
        first, last = deliveries.agg(F.min(micros), F.max(micros)).first()
        earlier = (
            self.log.read_partitions(spark, [d.isoformat() for d in days if d is not None], before=epoch)
            .where(F.col("delivered_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
            .select("event_id", "delivered_at")
            .distinct()
        )
        fresh = deliveries.join(earlier, ["event_id", "delivered_at"], "left_anti")
        audit = E.notification_audit(fresh).withColumn("day", utc_day(F.col("delivered_at")))
        self.log.write(audit, epoch)

    def table(self, spark: SparkSession) -> DataFrame:
        return self.log.read(spark).select(*AUDIT_SCHEMA.fieldNames())


def start_event_audit(
    notifications: DataFrame, out: str, checkpoint: str, available_now: bool = False
):
    """Start auditing a notification stream into the day-partitioned audit table at ``out``."""
    return start_batches(notifications, AuditAppender(out), checkpoint, available_now=available_now)


def storage_event_audit(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Audit every delivered notification as it arrives: seven labelled messages each."""
    root = root or stream_root(spark, "storage_event_audit")
    stream = notification_stream(spark, tables)
    run_to_end(start_event_audit(stream, f"{root}/audit", f"{root}/checkpoint", available_now=True))
    return AuditAppender(f"{root}/audit").table(spark)


# --- exactly-once event stream -----------------------------------------------------------

def notification_dedup_stream(
    spark: SparkSession, tables: str, root: str | None = None,
) -> DataFrame:
    """Pass each event on once, at its first delivery, however late a copy comes.

    ``dropDuplicates`` keeps every seen event id in the state store; no
    watermark is set because a redelivery may come at any time.
    """
    root = root or stream_root(spark, "notification_dedup_stream")
    firsts = notification_stream(spark, tables).dropDuplicates(["event_id"]).select(
        "event_id", "event_type", "event_time", "data"
    )
    run_to_end(start_parquet_append(firsts, f"{root}/events", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/events")


# --- live counts per type ------------------------------------------------------------------

TYPE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("deliveries", T.LongType()),
    ]
)


def events_per_type_stream(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Live distinct events and deliveries per event type.

    The state store keeps deliveries per (type, event id); changed entries
    are logged each batch and the published counts roll them up per type.
    """
    root = root or stream_root(spark, "events_per_type_stream")
    changes = KeyedChanges(f"{root}/per_event", TYPE_EVENT_SCHEMA, ["event_type", "event_id"])
    per_event = notification_stream(spark, tables).groupBy("event_type", "event_id").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    run_to_end(start_batches(per_event, changes, f"{root}/checkpoint", "update"))
    latest = changes.table(spark)
    return latest.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum("deliveries").cast("bigint").alias("deliveries")
    )


# --- routing to functions ---------------------------------------------------------------------

def trigger_dispatch_stream(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Route events to matching functions as they arrive, once per (event, function).

    The trigger table is a small static side of a stream-static join; the
    state store remembers routed (event, function) pairs.
    """
    root = root or stream_root(spark, "trigger_dispatch_stream")
    decoded = E.decode(notification_stream(spark, tables))
    routed = E.route(decoded, read_table(spark, tables, "triggers"))
    once = routed.dropDuplicates(["event_id", "function_name"]).select(
        "event_id", "function_name", "bucket", "name", "event_time"
    )
    run_to_end(start_parquet_append(once, f"{root}/invocations", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/invocations")


# --- object state ----------------------------------------------------------------------------

def object_state_stream(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Maintain object state from the notification stream, late and repeated events included.

    The state store holds per-generation summaries (last finalize, update
    and removal by event time), which merge in any order; changed
    summaries are logged per batch and folded into one row per object.
    """
    root = root or stream_root(spark, "object_state_stream")
    events = E.state_events(E.decode(notification_stream(spark, tables)))
    summaries = E.generation_summaries(events)
    changes = KeyedChanges(f"{root}/summaries", summaries.schema, ["bucket", "name", "generation"])
    run_to_end(start_batches(summaries, changes, f"{root}/checkpoint", "update"))
    return E.object_state(changes.table(spark))


# --- counting jobs launched by notifications -------------------------------------------------

def notified_versions(notifications: DataFrame, bucket: str) -> DataFrame:
    """Stream of object URIs and generations named by finalize events of ``bucket``, each once.

    The URI is built from the payload's bucket and name, as the trigger
    function does before launching a job. ``dropDuplicates`` keeps the
    handled versions in the state store, so a redelivered or repeated event
    launches nothing.
    """
    return (
        E.with_uri(E.of_type_and_bucket(E.decode(notifications), bucket))
        .where(F.col("uri").isNotNull() & F.col("generation").isNotNull())
        .select("uri", "generation")
        .dropDuplicates(["uri", "generation"])
    )


class _EventDriven:
    """Adapts a per-version handler to batches of notified versions.

    ``objects`` reads the stored objects of the watched bucket anew for each
    batch, so that versions written since the last one are found. They are first narrowed to the batch's generation range,
    a filter the Parquet scan uses to skip row groups (notifications come
    roughly in time order, so a batch spans a short range); the exact match
    is then a semi join with the batch's keys, broadcast after a size check.
    """

    def __init__(self, objects: Callable[[], DataFrame], bucket: str, handler):
        self.objects = objects
        self.bucket = bucket
        self.handler = handler

    def __call__(self, keys: DataFrame, epoch: int) -> None:
        # The keys come out of a stateful step and are read more than once.
        keys.persist()
        try:
            low, high = keys.agg(F.min("generation"), F.max("generation")).first()
            if low is None:
                return
            stored = self.objects().where((F.col("bucket") == self.bucket) & F.col("generation").between(low, high))
            candidates = E.with_uri(stored).select("uri", *ARRIVAL_COLUMNS)
            versions = candidates.join(broadcast_if_small(keys), ["uri", "generation"], "left_semi")
            self.handler(versions, epoch)
        finally:
            keys.unpersist()


def start_notified_counts(
    notifications: DataFrame, objects: Callable[[], DataFrame], bucket: str, out: str, checkpoint: str,
    mode: str = "latest", available_now: bool = False,
) -> StreamingQuery:
    """Start counting the object versions that finalize events of ``bucket`` name.

    ``objects`` returns the table of stored objects, which must hold a version
    before its event arrives. Modes ``latest`` and ``per_object`` publish as
    ``start_arrival_counts`` does; mode ``raw`` writes one TSV folder per
    version, as ``start_raw_arrival_counts``.
    """
    if mode == "latest":
        handler = LatestCountPublisher(out, f"{checkpoint}-published", order=("generation",))
    elif mode == "per_object":
        handler = PerObjectCounter(out)
    elif mode == "raw":
        handler = RawCountWriter(out)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'latest', 'per_object' or 'raw'")
    keys = notified_versions(notifications, bucket)
    return start_batches(keys, _EventDriven(objects, bucket, handler), checkpoint, available_now=available_now)


def _count_notified(spark: SparkSession, tables: str, bucket: str, root: str, mode: str) -> str:
    """Count all versions notified so far; returns the folder of the results."""
    notifications = stream_table(spark, tables, "notifications", max_bytes_per_trigger=COUNTED_BYTES)
    run_to_end(
        start_notified_counts(
            notifications, lambda: read_table(spark, tables, "objects"), bucket,
            f"{root}/out", f"{root}/checkpoint", mode, available_now=True,
        )
    )
    return f"{root}/out"


def wordcount_events_latest(
    spark: SparkSession, tables: str, bucket: str = INBOUND_BUCKET, root: str | None = None,
) -> DataFrame:
    """Count the version each finalize event names and publish the newest one's counts."""
    root = root or stream_root(spark, "wordcount_events_latest")
    return read_published_csv(spark, _count_notified(spark, tables, bucket, root, "latest"))


def wordcount_events_per_object(
    spark: SparkSession, tables: str, bucket: str = INBOUND_BUCKET, root: str | None = None,
) -> DataFrame:
    """Per-object normalized counts driven by finalize events; rewrites are recounted."""
    root = root or stream_root(spark, "wordcount_events_per_object")
    return PerObjectCounter(_count_notified(spark, tables, bucket, root, "per_object")).published(spark)


def raw_wordcount_events(
    spark: SparkSession, tables: str, bucket: str = ARCHIVE_BUCKET, root: str | None = None,
) -> DataFrame:
    """Raw word count per notified object version, each version counted once."""
    root = root or stream_root(spark, "raw_wordcount_events")
    return read_raw_counts(spark, _count_notified(spark, tables, bucket, root, "raw"))


# Reference SQL (DuckDB): once drained, the streams equal these batch queries.

FIRST_DELIVERIES_SQL = """
SELECT DISTINCT ON (event_id) event_id, event_type, event_time, data FROM notifications
"""


ROUTED_ONCE_SQL = (
    f"SELECT event_id, function_name, bucket, name, event_time FROM ({TRIGGER_DISPATCH_SQL})"
)
