"""Batch jobs over storage notifications and function triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.functions.payload import decode_payload
from wordlake.functions.times import seconds_between, utc_day, utc_hour
from wordlake.operators import events as E
from wordlake.session import fresh_dir
from wordlake.sinks.tables import merge_snapshot
from wordlake.sources.tables import read_table

INBOUND_BUCKET = "lake-inbound-4q7x"

# HyperLogLog sketches use 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14


def _notifications(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "notifications")


def decode_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered notification with its JSON payload decoded into typed columns."""
    return E.decode(_notifications(spark, tables))


def notification_quarantine(
    spark: SparkSession, tables: str, quarantine: str | None = None, passed: str | None = None
) -> DataFrame:
    """Notifications whose payload cannot drive a job, with the first reason.

    The failing rows are written to the quarantine table at ``quarantine``
    and returned as read from it; the others are written unchanged to
    ``passed`` for the jobs that follow. Both are fresh folders by default.
    """
    failing, passing = E.split_quarantine(_notifications(spark, tables))
    target = quarantine or fresh_dir(spark, "notification-quarantine")
    failing.write.mode("errorifexists").parquet(target)
    passing.write.mode("errorifexists").parquet(passed or fresh_dir(spark, "notification-passed"))
    return spark.read.parquet(target)


def finalize_events_for_bucket(
    spark: SparkSession, tables: str, bucket: str = INBOUND_BUCKET, event_type: str = E.FINALIZE
) -> DataFrame:
    """Notifications of one exact type from one bucket: the ones that start a job."""
    decoded = E.decode(_notifications(spark, tables).where(F.col("event_type") == event_type))
    return E.of_type_and_bucket(decoded, bucket, event_type).select(
        "event_id", "delivered_at", "name", "generation"
    )


def event_object_uris(spark: SparkSession, tables: str, scheme: str = "gs") -> DataFrame:
    """The object URI each notification refers to (null when bucket or name is missing)."""
    return E.with_uri(decode_notifications(spark, tables), scheme).select(
        "event_id", "delivered_at", "uri"
    )


def dedup_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """One row per event id with its first and last delivery and delivery count."""
    return _notifications(spark, tables).groupBy("event_id").agg(
        F.any_value("event_type").alias("event_type"),
        F.any_value("event_time").alias("event_time"),
        F.any_value("data").alias("data"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def events_per_type(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct events and deliveries per event type as sent (null is a group)."""
    return _notifications(spark, tables).groupBy("event_type").agg(
        F.count_distinct("event_id").alias("events"), F.count(F.lit(1)).alias("deliveries")
    )


def finalize_events_per_bucket_hour(spark: SparkSession, tables: str) -> DataFrame:
    """New-content events and their known bytes per payload bucket and UTC hour."""
    n = _notifications(spark, tables).where(
        (F.col("event_type") == E.FINALIZE) & F.col("event_time").isNotNull()
    )
    events = E.decode(E.distinct_events(n))
    return events.groupBy("bucket", utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def _lags(spark: SparkSession, tables: str) -> DataFrame:
    n = _notifications(spark, tables).where(F.col("event_time").isNotNull())
    return E.distinct_deliveries(n).select(
        "event_type", seconds_between(F.col("event_time"), F.col("delivered_at")).alias("lag")
    )


def notification_delivery_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Delivery lag in seconds per event type: deliveries, min, mean and max."""
    return _lags(spark, tables).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("lag").alias("min_lag_s"),
        F.avg("lag").alias("avg_lag_s"),
        F.max("lag").alias("max_lag_s"),
    )


def approx_delivery_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 99th percentile delivery lag per event type (rank error 1e-4)."""
    q = _lags(spark, tables).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("lag", [0.5, 0.99], 10000).alias("q"),
    )
    return q.select(
        "event_type", "deliveries",
        F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p99_lag_s"),
    )


def approx_distinct_events_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries per UTC delivery day, with a HyperLogLog estimate of distinct events.

    Sketches have 2^14 registers (about 0.8% relative standard error); the
    estimate is capped at the exact delivery count.
    """
    per_day = _notifications(spark, tables).groupBy(utc_day(F.col("delivered_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.hll_sketch_estimate(F.hll_sketch_agg("event_id", HLL_LG_K)).alias("events"),
    )
    return per_day.select(
        "day", "deliveries", F.least(F.col("events"), F.col("deliveries")).cast("bigint").alias("events")
    )


def latest_event_per_object(spark: SparkSession, tables: str) -> DataFrame:
    """Per (bucket, name) named in notifications: the latest event (ties by greatest id)."""
    decoded = E.decode(E.distinct_events(_notifications(spark, tables))).where(
        F.col("bucket").isNotNull() & F.col("name").isNotNull()
        & F.col("generation").isNotNull() & F.col("event_time").isNotNull()
    )
    latest = decoded.groupBy("bucket", "name").agg(
        F.max_by(
            F.struct("event_id", "event_type", "generation", "event_time"),
            F.struct("event_time", "event_id"),
        ).alias("e")
    )
    return latest.select("bucket", "name", "e.event_id", "e.event_type", "e.generation", "e.event_time")


def _finalize_keys(spark: SparkSession, tables: str) -> DataFrame:
    n = _notifications(spark, tables).where(F.col("event_type") == E.FINALIZE)
    return E.decode(n).where(
        F.col("bucket").isNotNull() & F.col("name").isNotNull() & F.col("generation").isNotNull()
    )


def events_without_object(spark: SparkSession, tables: str) -> DataFrame:
    """Finalize events whose object version is not among the stored versions."""
    events = E.distinct_events(_finalize_keys(spark, tables)).select(
        "event_id", "bucket", "name", "generation"
    )
    stored = read_table(spark, tables, "objects").select("bucket", "name", "generation")
    return events.join(stored, ["bucket", "name", "generation"], "left_anti").select(
        "event_id", "bucket", "name", "generation"
    )


def objects_without_finalize(spark: SparkSession, tables: str) -> DataFrame:
    """Stored object versions for which no finalize event was ever delivered."""
    covered = _finalize_keys(spark, tables).select("bucket", "name", "generation")
    stored = read_table(spark, tables, "objects").select("id", "bucket", "name", "generation")
    return stored.join(covered, ["bucket", "name", "generation"], "left_anti").select(
        "id", "bucket", "name", "generation"
    )


def event_audit_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Seven labelled audit messages per delivery, as a batch backfill of the audit log."""
    return E.notification_audit(_notifications(spark, tables))


def _routed(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct events with their delivery count, routed to matching triggers."""
    per_event = _notifications(spark, tables).groupBy("event_id").agg(
        F.any_value("event_type").alias("event_type"),
        F.any_value("event_time").alias("event_time"),
        F.any_value("data").alias("data"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    decoded = decode_payload(per_event, ["event_id", "event_type", "event_time", "deliveries"])
    return E.route(decoded, read_table(spark, tables, "triggers"))


def trigger_dispatch(spark: SparkSession, tables: str) -> DataFrame:
    """Every (event, function) invocation the platform makes, with its delivery count."""
    return _routed(spark, tables).select(
        "event_id", "function_name", "bucket", "name", "event_time", "deliveries"
    )


def invocations_per_function_day(spark: SparkSession, tables: str) -> DataFrame:
    """Routed events and invocations (deliveries) per function and UTC day."""
    return _routed(spark, tables).groupBy(
        "function_name", utc_day(F.col("event_time")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("events"), F.sum("deliveries").cast("bigint").alias("invocations")
    )


def job_arguments_from_events(spark: SparkSession, tables: str) -> DataFrame:
    """Job arguments launched by counting functions: input object URI and output folder."""
    events = E.decode(E.distinct_events(_notifications(spark, tables)))
    counting = read_table(spark, tables, "triggers").where(F.col("output_uri").isNotNull())
    routed = E.route(events, counting)
    return E.with_uri(routed).select(
        "event_id", "function_name", F.col("uri").alias("input_uri"), "output_uri"
    )


def object_state_from_events(
    spark: SparkSession, tables: str, state: str | None = None
) -> DataFrame:
    """Object state (current generation, existence) merged from all notifications.

    The per-generation summaries are merged into the persistent state table
    at ``state`` (a fresh folder by default) and written as a new snapshot
    beside the one read; merging the same events again changes nothing.
    """
    summaries = E.generation_summaries(E.state_events(E.decode(_notifications(spark, tables))))
    root = state or fresh_dir(spark, "object-state")
    return E.object_state(merge_snapshot(spark, root, summaries, E.merge_summaries))


# --- reference SQL (DuckDB) over views named after the tables ------------------------------

_RFC3339 = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+]00:00)"


def _sql_string(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'VARCHAR' THEN json_extract_string(j, '$.{key}') END"


def _sql_integer(key: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{key}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{key}') AS BIGINT) "
        f"WHEN json_type(j, '$.{key}') = 'VARCHAR' "
        f"AND regexp_full_match(json_extract_string(j, '$.{key}'), '-?[0-9]+') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{key}') AS BIGINT) END"
    )


def _sql_time_text(key: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{key}') = 'VARCHAR' "
        f"AND regexp_full_match(json_extract_string(j, '$.{key}'), '{_RFC3339}') "
        f"THEN json_extract_string(j, '$.{key}') END"
    )


def decoded_sql(source: str = "notifications") -> str:
    """A SELECT decoding ``source`` rows into the typed payload columns."""
    return f"""
SELECT event_id, event_type, event_time, delivered_at, data,
       {_sql_string('bucket')} AS bucket,
       {_sql_string('name')} AS name,
       {_sql_integer('generation')} AS generation,
       {_sql_integer('metageneration')} AS metageneration,
       {_sql_string('contentType')} AS content_type,
       {_sql_integer('size')} AS size,
       TRY_CAST({_sql_time_text('timeCreated')} AS TIMESTAMPTZ) AS time_created,
       TRY_CAST({_sql_time_text('updated')} AS TIMESTAMPTZ) AS updated,
       CASE WHEN json_type(j, '$.metageneration') = 'VARCHAR'
            THEN json_extract_string(j, '$.metageneration')
            WHEN json_type(j, '$.metageneration') <> 'NULL'
            THEN CAST(json_extract(j, '$.metageneration') AS VARCHAR) END AS metageneration_text,
       {_sql_time_text('timeCreated')} AS created_text,
       {_sql_time_text('updated')} AS updated_text
FROM (SELECT *, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS j
      FROM {source})
"""


DECODE_NOTIFICATIONS_SQL = f"""
SELECT event_id, event_type, event_time, delivered_at, bucket, name, generation, metageneration,
       content_type, size, time_created, updated
FROM ({decoded_sql()})
"""

NOTIFICATION_QUARANTINE_SQL = f"""
SELECT event_id, delivered_at,
       CASE WHEN data IS NULL THEN 'null_data'
            WHEN NOT coalesce(json_valid(data), false) OR json_type(data) <> 'OBJECT' THEN 'not_json'
            WHEN bucket IS NULL THEN 'missing_bucket'
            ELSE 'missing_name' END AS reason,
       data
FROM ({decoded_sql()})
WHERE data IS NULL OR NOT coalesce(json_valid(data), false) OR json_type(data) <> 'OBJECT'
   OR bucket IS NULL OR name IS NULL
"""

FINALIZE_EVENTS_FOR_INBOUND_SQL = f"""
SELECT event_id, delivered_at, name, generation
FROM ({decoded_sql()})
WHERE event_type = 'object.finalize' AND bucket = 'lake-inbound-4q7x'
"""

EVENT_OBJECT_URIS_SQL = f"""
SELECT event_id, delivered_at, 'gs://' || bucket || '/' || name AS uri
FROM ({decoded_sql()})
"""

DEDUP_NOTIFICATIONS_SQL = """
SELECT event_id, any_value(event_type) AS event_type, any_value(event_time) AS event_time,
       any_value(data) AS data, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at, count(*) AS deliveries
FROM notifications GROUP BY event_id
"""

EVENTS_PER_TYPE_SQL = """
SELECT event_type, count(DISTINCT event_id) AS events, count(*) AS deliveries
FROM notifications GROUP BY event_type
"""

FINALIZE_EVENTS_PER_BUCKET_HOUR_SQL = f"""
SELECT bucket, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour,
       count(*) AS events, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM ({decoded_sql("(SELECT DISTINCT ON (event_id) * FROM notifications WHERE event_type = 'object.finalize' AND event_time IS NOT NULL)")})
GROUP BY 1, 2
"""

NOTIFICATION_DELIVERY_LAG_SQL = """
SELECT event_type, count(*) AS deliveries, min(lag) AS min_lag_s, avg(lag) AS avg_lag_s,
       max(lag) AS max_lag_s
FROM (SELECT DISTINCT event_id, delivered_at, event_type,
             (epoch_us(delivered_at) - epoch_us(event_time)) / 1e6 AS lag
      FROM notifications WHERE event_time IS NOT NULL)
GROUP BY event_type
"""

LATEST_EVENT_PER_OBJECT_SQL = f"""
SELECT bucket, name, event_id, event_type, generation, event_time
FROM (SELECT *, row_number() OVER (PARTITION BY bucket, name
                                   ORDER BY event_time DESC, event_id DESC) AS rn
      FROM ({decoded_sql("(SELECT DISTINCT ON (event_id) * FROM notifications)")})
      WHERE bucket IS NOT NULL AND name IS NOT NULL AND generation IS NOT NULL
        AND event_time IS NOT NULL)
WHERE rn = 1
"""

_FINALIZE_KEYS = f"""
SELECT * FROM ({decoded_sql()})
WHERE event_type = 'object.finalize' AND bucket IS NOT NULL AND name IS NOT NULL
  AND generation IS NOT NULL
"""

EVENTS_WITHOUT_OBJECT_SQL = f"""
SELECT DISTINCT ON (event_id) event_id, bucket, name, generation
FROM ({_FINALIZE_KEYS}) e
WHERE NOT EXISTS (SELECT 1 FROM objects o
                  WHERE o.bucket = e.bucket AND o.name = e.name AND o.generation = e.generation)
"""

OBJECTS_WITHOUT_FINALIZE_SQL = f"""
SELECT id, bucket, name, generation
FROM objects o
WHERE NOT EXISTS (SELECT 1 FROM ({_FINALIZE_KEYS}) e
                  WHERE o.bucket = e.bucket AND o.name = e.name AND o.generation = e.generation)
"""


def _audit_sql(keys: str, source: str) -> str:
    parts = [
        ("Event", "event_id"), ("Event Type", "event_type"), ("Bucket", "bucket"),
        ("File", "name"), ("Metageneration", "metageneration_text"),
        ("Created", "created_print"), ("Updated", "updated_print"),
    ]
    selects = [
        f"SELECT {keys}, CAST({pos} AS INTEGER) AS pos, '{label}: ' || coalesce({col}, 'null') AS message FROM a"
        for pos, (label, col) in enumerate(parts)
    ]
    union = "\nUNION ALL\n".join(selects)
    return f"""
WITH a AS (
  SELECT *,
         CASE WHEN TRY_CAST(created_text AS TIMESTAMPTZ) IS NOT NULL
              THEN substr(created_text, 1, 10) || ' ' || substr(created_text, 12, 8) END AS created_print,
         CASE WHEN TRY_CAST(updated_text AS TIMESTAMPTZ) IS NOT NULL
              THEN substr(updated_text, 1, 10) || ' ' || substr(updated_text, 12, 8) END AS updated_print
  FROM ({decoded_sql(source)}))
{union}
"""


EVENT_AUDIT_MESSAGES_SQL = _audit_sql(
    "event_id, delivered_at",
    "(SELECT DISTINCT ON (event_id, delivered_at) * FROM notifications)",
)

_ROUTED = f"""
SELECT d.event_id, t.function_name, d.bucket, d.name, d.event_time, p.deliveries, t.output_uri
FROM ({decoded_sql("(SELECT DISTINCT ON (event_id) * FROM notifications)")}) d
JOIN (SELECT event_id, count(*) AS deliveries FROM notifications GROUP BY event_id) p
  ON p.event_id = d.event_id
JOIN triggers t
  ON d.event_type = t.event_type AND d.bucket = t.trigger_bucket
 AND d.event_time IS NOT NULL AND d.event_time >= t.deployed_at
"""

TRIGGER_DISPATCH_SQL = f"""
SELECT event_id, function_name, bucket, name, event_time, deliveries FROM ({_ROUTED})
"""

INVOCATIONS_PER_FUNCTION_DAY_SQL = f"""
SELECT function_name, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS events, CAST(sum(deliveries) AS BIGINT) AS invocations
FROM ({_ROUTED}) GROUP BY 1, 2
"""

JOB_ARGUMENTS_FROM_EVENTS_SQL = f"""
SELECT event_id, function_name, 'gs://' || bucket || '/' || name AS input_uri, output_uri
FROM ({_ROUTED}) WHERE output_uri IS NOT NULL
"""

OBJECT_STATE_SQL = f"""
WITH ev AS (
  SELECT * FROM ({decoded_sql("(SELECT DISTINCT ON (event_id) * FROM notifications)")})
  WHERE event_type IN ('object.finalize', 'object.metadataUpdate', 'object.delete', 'object.archive')
    AND bucket IS NOT NULL AND name IS NOT NULL AND generation IS NOT NULL
    AND event_time IS NOT NULL),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bucket, name
                                              ORDER BY event_time DESC, event_id DESC) AS rn
                 FROM ev WHERE event_type = 'object.finalize')
  WHERE rn = 1),
later AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.bucket, e.name, e.event_type = 'object.metadataUpdate'
                                 ORDER BY e.event_time DESC, e.event_id DESC) AS rn
  FROM ev e JOIN f ON e.bucket = f.bucket AND e.name = f.name AND e.generation = f.generation
  WHERE e.event_type <> 'object.finalize'
    AND (e.event_time > f.event_time OR (e.event_time = f.event_time AND e.event_id > f.event_id)))
SELECT f.bucket, f.name,
       NOT EXISTS (SELECT 1 FROM later r WHERE r.bucket = f.bucket AND r.name = f.name
                   AND r.event_type IN ('object.delete', 'object.archive')) AS "exists",
       f.generation,
       CASE WHEN u.event_id IS NOT NULL THEN u.metageneration ELSE f.metageneration END AS metageneration,
       f.size,
       greatest(f.event_time, coalesce((SELECT max(event_time) FROM later r
                                        WHERE r.bucket = f.bucket AND r.name = f.name), f.event_time))
         AS last_event_time
FROM f LEFT JOIN later u
  ON u.bucket = f.bucket AND u.name = f.name AND u.event_type = 'object.metadataUpdate' AND u.rn = 1
"""

def notification_coverage_per_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Per bucket and UTC day written: stored versions, and how many a finalize event announced.

    A falling share of announced versions points at lost notifications.
    """
    announced = _finalize_keys(spark, tables).select("bucket", "name", "generation").distinct()
    flagged = read_table(spark, tables, "objects").select(
        "bucket", "name", "generation", utc_day(F.col("time_created")).alias("day")
    ).join(announced.withColumn("_announced", F.lit(1)), ["bucket", "name", "generation"], "left")
    return flagged.groupBy("bucket", "day").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count("_announced").alias("announced"),
        (F.count(F.lit(1)) - F.count("_announced")).alias("unannounced"),
    )


NOTIFICATION_COVERAGE_SQL = f"""
SELECT o.bucket, CAST(o.time_created AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS versions, count(a.bucket) AS announced, count(*) - count(a.bucket) AS unannounced
FROM objects o
LEFT JOIN (SELECT DISTINCT bucket, name, generation FROM ({_FINALIZE_KEYS})) a
  ON a.bucket = o.bucket AND a.name = o.name AND a.generation = o.generation
GROUP BY 1, 2
"""
