"""Operators on storage notifications: decoding, audit messages, routing, state.

Notifications arrive at least once: a redelivered event repeats its id,
type, time and data with a later ``delivered_at``, and some rows are stored
twice exactly. Operators say which of these they count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlake.functions.payload import (
    PAYLOAD,
    decode_payload,
    json_text,
    print_utc_seconds,
    string_value,
    utc_time_text,
    with_payload,
)
from wordlake.operators.joins import broadcast_if_small
from wordlake.sources.objects import object_uri

FINALIZE = "object.finalize"
METADATA_UPDATE = "object.metadataUpdate"
DELETE = "object.delete"
ARCHIVE = "object.archive"

NOTIFICATION_COLUMNS = ("event_id", "event_type", "event_time", "delivered_at")

# Labels of the seven audit messages, in the order they are written.
AUDIT_LABELS = (
    "Event", "Event Type", "Bucket", "File", "Metageneration", "Created", "Updated",
)


def decode(notifications: DataFrame) -> DataFrame:
    """Notification columns plus the typed payload columns."""
    return decode_payload(notifications, list(NOTIFICATION_COLUMNS))


def quarantine_reason(data: Column, payload: Column) -> Column:
    """First reason a payload cannot drive a job, or null when it can."""
    return (
        F.when(data.isNull(), "null_data")
        .when(payload.isNull(), "not_json")
        .when(string_value(payload, "bucket").isNull(), "missing_bucket")
        .when(string_value(payload, "name").isNull(), "missing_name")
    )


def split_quarantine(notifications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(failing rows with ``reason``, passing rows unchanged). Together they partition the input."""
    marked = with_payload(notifications).withColumn(
        "reason", quarantine_reason(F.col("data"), F.col(PAYLOAD))
    )
    failing = marked.where(F.col("reason").isNotNull()).select(
        "event_id", "delivered_at", "reason", "data"
    )
    passing = marked.where(F.col("reason").isNull()).select(*notifications.columns)
    return failing, passing


def with_uri(events: DataFrame, scheme: str = "gs") -> DataFrame:
    """Add ``uri`` = ``<scheme>://<bucket>/<name>``, unescaped; null if a part is missing."""
    return events.withColumn("uri", object_uri(F.col("bucket"), F.col("name"), scheme))


def of_type_and_bucket(events: DataFrame, bucket: str, event_type: str = FINALIZE) -> DataFrame:
    """Events of one exact type from one bucket."""
    return events.where((F.col("event_type") == event_type) & (F.col("bucket") == bucket))


def distinct_events(df: DataFrame) -> DataFrame:
    """One row per event id (its rows carry the same type, time and data)."""
    return df.dropDuplicates(["event_id"])


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per delivery (event_id, delivered_at): exact copies collapse."""
    return df.dropDuplicates(["event_id", "delivered_at"])


def audit_messages(events: DataFrame, values: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """Seven ``Label: value`` rows per input row, ``pos`` 0 to 6; null prints ``null``."""
    messages = [
        F.concat(F.lit(f"{label}: "), F.coalesce(value, F.lit("null")))
        for label, value in zip(AUDIT_LABELS, values)
    ]
    return events.select(
        *keep, F.posexplode(F.array(*messages)).alias("pos", "message")
    ).withColumn("pos", F.col("pos").cast("int"))


def object_event_audit(events: DataFrame) -> DataFrame:
    """Seven audit rows per typed object event: ``event_id, pos, message``.

    ``events`` has ``event_id``, ``event_type``, ``bucket``, ``name``,
    ``metageneration`` (text), ``time_created`` and ``updated``; times print
    as ``yyyy-MM-dd HH:mm:ss``. Every input row is audited, repeats included.
    """
    def printed(c: str) -> Column:
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")

    values = [
        F.col("event_id"), F.col("event_type"), F.col("bucket"), F.col("name"),
        F.col("metageneration"), printed("time_created"), printed("updated"),
    ]
    return audit_messages(events, values, ["event_id"])


def notification_audit(notifications: DataFrame) -> DataFrame:
    """Audit rows for each delivery: ``event_id, delivered_at, pos, message``."""
    parsed = with_payload(distinct_deliveries(notifications))
    p = F.col(PAYLOAD)
    values = [
        F.col("event_id"),
        F.col("event_type"),
        string_value(p, "bucket"),
        string_value(p, "name"),
        json_text(p, "metageneration"),
        print_utc_seconds(utc_time_text(p, "timeCreated")),
        print_utc_seconds(utc_time_text(p, "updated")),
    ]
    return audit_messages(parsed, values, ["event_id", "delivered_at"])


def route(events: DataFrame, triggers: DataFrame) -> DataFrame:
    """Pair events with the triggers they fire.

    A trigger fires when the event type equals its type exactly, the
    payload bucket equals its bucket, and the event time is known and not
    before deployment. The trigger table is small and is broadcast after
    its size is checked.
    """
    t = triggers.select(
        "function_name",
        F.col("event_type").alias("_t_type"),
        F.col("trigger_bucket"),
        "deployed_at",
        "output_uri",
    )
    cond = (
        (F.col("event_type") == F.col("_t_type"))
        & (F.col("bucket") == F.col("trigger_bucket"))
        & F.col("event_time").isNotNull()
        & (F.col("event_time") >= F.col("deployed_at"))
    )
    return events.join(broadcast_if_small(t), cond, "inner").drop(
        "_t_type", "trigger_bucket", "deployed_at"
    )


# --- object state ------------------------------------------------------------

STATE_EVENT_TYPES = (FINALIZE, METADATA_UPDATE, DELETE, ARCHIVE)
OBJECT_KEY = ("bucket", "name")


def state_events(decoded: DataFrame) -> DataFrame:
    """Events that can change object state: known type, full key and a time."""
    return decoded.where(
        F.col("event_type").isin(*STATE_EVENT_TYPES)
        & F.col("bucket").isNotNull()
        & F.col("name").isNotNull()
        & F.col("generation").isNotNull()
        & F.col("event_time").isNotNull()
    ).select("event_id", "event_type", "event_time", *OBJECT_KEY, "generation", "metageneration", "size")


def generation_summaries(events: DataFrame) -> DataFrame:
    """Per (bucket, name, generation): its last finalize, metadata update and removal.

    "Last" is by (event_time, event_id). These summaries are associative
    and idempotent (a ``max_by`` per kind), so they can be merged across
    batches in any order and a replayed or redelivered event changes
    nothing. This is the persistent form of the object state.
    """
    order = F.struct("event_time", "event_id")
    t = F.col("event_type")

    def last(kind: Column, value: Column) -> Column:
        return F.max_by(F.when(kind, F.struct(order.alias("o"), value.alias("v"))), F.when(kind, order))

    return events.groupBy(*OBJECT_KEY, "generation").agg(
        last(t == FINALIZE, F.struct("metageneration", "size")).alias("fin"),
        last(t == METADATA_UPDATE, F.col("metageneration")).alias("upd"),
        last(t.isin(DELETE, ARCHIVE), F.lit(True)).alias("rem"),
    )


def merge_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two summary tables: the later entry of each kind wins."""
    both = a.unionByName(b)

    def later(c: str) -> Column:
        return F.max_by(F.col(c), F.col(f"{c}.o"))

    return both.groupBy(*OBJECT_KEY, "generation").agg(
        later("fin").alias("fin"), later("upd").alias("upd"), later("rem").alias("rem")
    )


def object_state(summaries: DataFrame) -> DataFrame:
    """Fold summaries into one state row per (bucket, name) with a finalize.

    Applying events in (event_time, event_id) order, only the last finalize
    F matters: it sets generation, metageneration and size; a later
    metadata update of F's generation sets metageneration; a later delete
    or archive of it clears ``exists``. ``last_event_time`` is the latest
    event that took effect.
    """
    per_key = summaries.where(F.col("fin").isNotNull()).groupBy(*OBJECT_KEY).agg(
        F.max_by(F.struct("generation", "fin", "upd", "rem"), F.col("fin.o")).alias("s")
    )
    fin_o = F.col("s.fin.o")
    upd_after = F.col("s.upd").isNotNull() & (F.col("s.upd.o") > fin_o)
    rem_after = F.col("s.rem").isNotNull() & (F.col("s.rem.o") > fin_o)
    return per_key.select(
        *OBJECT_KEY,
        (~rem_after).alias("exists"),
        F.col("s.generation").alias("generation"),
        F.when(upd_after, F.col("s.upd.v"))
        .otherwise(F.col("s.fin.v.metageneration"))
        .alias("metageneration"),
        F.col("s.fin.v.size").alias("size"),
        F.greatest(
            fin_o.event_time,
            F.when(upd_after, F.col("s.upd.o.event_time")),
            F.when(rem_after, F.col("s.rem.o.event_time")),
        ).alias("last_event_time"),
    )
