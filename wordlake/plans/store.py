"""Jobs over the store itself: listings, usage, version history and whole-bucket reads.

Metadata jobs project only key, size and time columns, so the Parquet scan
never reads object content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.functions.decode import GZIP_SUFFIX, bytes_to_text, object_bytes
from wordlake.operators.counts import top_k
from wordlake.session import fresh_dir
from wordlake.sources.objects import (
    OBJECT_KEY,
    lines,
    listing,
    newest_versions,
    visible,
    with_text,
)
from wordlake.sources.tables import read_table, spread

INBOUND_BUCKET = "lake-inbound-4q7x"


def _meta(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "objects").select(
        "bucket", "name", "generation", "size", "time_created", "updated"
    )


def _per_name(meta: DataFrame) -> DataFrame:
    """One row per (bucket, name): version count, bytes and the newest version."""
    return meta.groupBy(*OBJECT_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("size").alias("total_bytes"),
        F.min("time_created").alias("first_created"),
        F.max("time_created").alias("last_created"),
        F.max("generation").alias("newest_generation"),
        F.max_by("size", "generation").alias("newest_size"),
    )


def object_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """How often each object was written, when, and the size of its newest version."""
    return _per_name(_meta(spark, tables)).select(
        "bucket", "name",
        F.col("versions").cast("bigint"), "first_created", "last_created",
        "newest_generation", "newest_size", F.col("total_bytes").cast("bigint"),
    )


def most_rewritten_objects(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` objects with the most versions (ties by bucket, then name)."""
    versions = _meta(spark, tables).groupBy(*OBJECT_KEY).agg(
        F.count(F.lit(1)).alias("versions")
    )
    ranked = top_k(
        versions, k,
        [F.col("versions").desc(), F.col("bucket").asc(), F.col("name").asc()],
    )
    return ranked.select("rank", "bucket", "name", "versions")


def bucket_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Objects and bytes per bucket, now and over all versions; empty buckets show zeros."""
    per_bucket = _per_name(_meta(spark, tables)).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("current_objects"),
        F.sum("newest_size").alias("current_bytes"),
        F.sum("versions").alias("versions"),
        F.sum("total_bytes").alias("version_bytes"),
    )
    buckets = read_table(spark, tables, "buckets").select("bucket")
    counts = ["current_objects", "current_bytes", "versions", "version_bytes"]
    return buckets.join(per_bucket, "bucket", "left").select(
        "bucket", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def folder_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Current objects and bytes per bucket and top-level folder ('' for no folder)."""
    newest = _meta(spark, tables).groupBy(*OBJECT_KEY).agg(
        F.max_by("size", "generation").alias("size")
    )
    name = F.col("name")
    folder = F.when(name.contains("/"), F.substring_index(name, "/", 1)).otherwise(F.lit(""))
    return newest.groupBy("bucket", folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes")
    )


def approx_object_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """p50, p90 and p99 of current object sizes per bucket (rank error 1e-4)."""
    newest = _meta(spark, tables).groupBy(*OBJECT_KEY).agg(
        F.max_by("size", "generation").alias("size")
    )
    q = newest.groupBy("bucket").agg(
        F.percentile_approx("size", [0.5, 0.9, 0.99], 10000).alias("q")
    )
    return q.select(
        "bucket", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def list_objects_prefix(
    spark: SparkSession, tables: str, bucket: str = INBOUND_BUCKET, prefix: str = "incoming/"
) -> DataFrame:
    """Objects of a bucket whose names start with ``prefix``, without reading content."""
    return listing(read_table(spark, tables, "objects"), bucket, prefix)


def locate_result_part(
    spark: SparkSession, tables: str, bucket: str = INBOUND_BUCKET, prefix: str = "incoming/cur"
) -> DataFrame:
    """URI of the first object (in name order) under ``prefix``; zero rows when none."""
    first = listing(read_table(spark, tables, "objects"), bucket, prefix).orderBy("name").limit(1)
    return first.select(
        "path", F.concat(F.lit("Result is saved to "), F.col("path")).alias("message")
    )


def bucket_lines(
    spark: SparkSession, tables: str, bucket: str = INBOUND_BUCKET, recursive: bool = True
) -> DataFrame:
    """A whole bucket read as one text input: ``name, line`` for its visible objects."""
    objects = read_table(spark, tables, "objects").select(
        "bucket", "name", "generation", "content"
    ).where(F.col("bucket") == bucket)
    current = newest_versions(spread(visible(objects, recursive)))
    return lines(with_text(current.select("name", "content")), "name")


def text_object_validation(
    spark: SparkSession, tables: str, quarantine: str | None = None
) -> DataFrame:
    """Classify each version as readable text or not.

    ``status`` is the first of ``empty``, ``bad_gzip``, ``invalid_utf8``
    that applies, else ``ok``; ``has_bom`` and ``line_ending`` describe the
    (decompressed) bytes. The rows that are not ok are written with their
    content to the quarantine table at ``quarantine`` (a fresh folder by
    default).
    """
    objects = spread(read_table(spark, tables, "objects").select("id", "name", "size", "content"))
    # One projection per step, so that bytes and text are made once for all that use them.
    text = F.col("_text")
    data = (
        objects.withColumn("_bytes", object_bytes(F.col("content"), F.col("name")))
        .withColumn("_text", bytes_to_text(F.col("_bytes")))
        .withColumns(
            {
                "_crlf": _occurrences(text, "\r\n"),
                "_all_cr": _occurrences(text, "\r"),
                "_all_lf": _occurrences(text, "\n"),
            }
        )
    )
    crlf = F.col("_crlf")
    cr = F.col("_all_cr") - crlf
    lf = F.col("_all_lf") - crlf
    kinds = (crlf > 0).cast("int") + (cr > 0).cast("int") + (lf > 0).cast("int")
    status = (
        F.when(F.col("size") == 0, "empty")
        .when(F.col("name").endswith(GZIP_SUFFIX) & F.col("_bytes").isNull(), "bad_gzip")
        .when(~F.is_valid_utf8(F.col("_bytes").cast("string")), "invalid_utf8")
        .otherwise("ok")
    )
    readable = ~status.isin("empty", "bad_gzip")
    has_bom = F.coalesce(
        F.substring(F.col("_bytes"), 1, 3) == F.lit(bytearray(b"\xef\xbb\xbf")), F.lit(False)
    )
    line_ending = (
        F.when(kinds == 0, "none")
        .when(kinds > 1, "mixed")
        .when(crlf > 0, "CRLF")
        .when(cr > 0, "CR")
        .otherwise("LF")
    )
    classified = data.select(
        "id",
        status.alias("status"),
        F.when(readable, has_bom).otherwise(F.lit(False)).alias("has_bom"),
        F.when(readable, line_ending).alias("line_ending"),
        F.when(status != "ok", F.col("content")).alias("content"),
    )
    # Kept, so that the objects' content is read and checked once.
    kept = fresh_dir(spark, "text-validation")
    classified.write.parquet(kept)
    classified = spark.read.parquet(kept)
    target = quarantine or fresh_dir(spark, "text-quarantine")
    classified.where(F.col("status") != "ok").write.mode("errorifexists").parquet(target)
    return classified.drop("content")


def _occurrences(text, needle: str):
    """Occurrences of ``needle`` in ``text`` (0 for null text)."""
    removed = F.length(F.replace(text, F.lit(needle), F.lit("")))
    return F.coalesce((F.length(text) - removed) / F.lit(len(needle)), F.lit(0)).cast("bigint")



# Reference SQL (DuckDB) over views named after the tables.

OBJECT_VERSION_HISTORY_SQL = """
SELECT bucket, name, count(*) AS versions, min(time_created) AS first_created,
       max(time_created) AS last_created, max(generation) AS newest_generation,
       arg_max(size, generation) AS newest_size, CAST(sum(size) AS BIGINT) AS total_bytes
FROM objects GROUP BY bucket, name
"""

MOST_REWRITTEN_OBJECTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY versions DESC, bucket, name) AS INTEGER) AS rank,
       bucket, name, versions
FROM (SELECT bucket, name, count(*) AS versions FROM objects GROUP BY bucket, name)
ORDER BY versions DESC, bucket, name
LIMIT 10
"""

BUCKET_USAGE_SQL = """
WITH per_name AS (
  SELECT bucket, name, count(*) AS v, sum(size) AS b, arg_max(size, generation) AS s
  FROM objects GROUP BY bucket, name),
per_bucket AS (
  SELECT bucket, count(*) AS co, sum(s) AS cb, sum(v) AS vs, sum(b) AS vb
  FROM per_name GROUP BY bucket)
SELECT k.bucket,
       CAST(coalesce(co, 0) AS BIGINT) AS current_objects,
       CAST(coalesce(cb, 0) AS BIGINT) AS current_bytes,
       CAST(coalesce(vs, 0) AS BIGINT) AS versions,
       CAST(coalesce(vb, 0) AS BIGINT) AS version_bytes
FROM buckets k LEFT JOIN per_bucket p ON p.bucket = k.bucket
"""

FOLDER_USAGE_SQL = """
SELECT bucket, CASE WHEN contains(name, '/') THEN split_part(name, '/', 1) ELSE '' END AS folder,
       count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes
FROM (SELECT bucket, name, arg_max(size, generation) AS size FROM objects GROUP BY bucket, name)
GROUP BY 1, 2
"""

LIST_INCOMING_OBJECTS_SQL = """
SELECT 'gs://lake-inbound-4q7x/' || name AS path, name,
       arg_max(size, generation) AS length, arg_max(updated, generation) AS modified
FROM objects
WHERE bucket = 'lake-inbound-4q7x' AND starts_with(name, 'incoming/')
GROUP BY name
"""

LOCATE_CURRENT_RESULT_SQL = """
SELECT 'gs://lake-inbound-4q7x/' || name AS path,
       'Result is saved to gs://lake-inbound-4q7x/' || name AS message
FROM objects
WHERE bucket = 'lake-inbound-4q7x' AND starts_with(name, 'incoming/cur')
ORDER BY name
LIMIT 1
"""
