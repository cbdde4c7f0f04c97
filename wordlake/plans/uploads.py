"""Bulk upload jobs: apply the upload log to the stored objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.operators import ingest
from wordlake.operators.joins import broadcast_if_small
from wordlake.session import fresh_dir
from wordlake.sinks.store import add_objects, read_objects, replace_objects, write_objects
from wordlake.sinks.tables import exists, write_next
from wordlake.sources.objects import newest_versions
from wordlake.sources.tables import read_table

OVERWRITE = ("none",)
IF_ABSENT = "does_not_exist"


def upload_overwrite(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Apply replacing uploads (precondition ``none`` or unset) to the current objects.

    The result is a table of objects laid out by name at ``store`` (a fresh
    folder by default), never over the input. It is first made from the newest
    stored versions. Later uploads rewrite only the folders their names fall into.
    """
    uploads = read_table(spark, tables, "uploads")
    incoming = uploads.where(
        F.col("precondition").isin(*OVERWRITE) | F.col("precondition").isNull()
    )
    store = store or fresh_dir(spark, "store")
    if exists(spark, store):
        replace_objects(ingest.last_uploads(incoming), store)
    else:
        objects = read_table(spark, tables, "objects").select("bucket", "name", "generation", "size", "content")
        write_objects(ingest.overwrite(newest_versions(objects).drop("generation"), incoming), store)
    return read_objects(spark, store)


def upload_if_absent(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Accept store-only-if-absent uploads whose name is free; reject the rest and go on.

    Taken names and accepted uploads are tables laid out by name under
    ``store_root`` (a fresh folder by default). The names are first made from the
    stored objects. A later batch reads only the folders its requests fall into,
    and a replay finds its names taken.
    """
    root = store_root or fresh_dir(spark, "store-appends")
    uploads = read_table(spark, tables, "uploads").where(F.col("precondition") == IF_ABSENT)
    requests = ingest.distinct_requests(
        uploads.select("upload_id", "bucket", "name", "requested_at")
    )
    if not exists(spark, f"{root}/names"):
        write_objects(read_table(spark, tables, "objects").select("bucket", "name").distinct(), f"{root}/names")
    taken = read_objects(spark, f"{root}/names", requests)
    statuses = ingest.if_absent(requests.limit(0) if taken is None else taken, requests).select(
        "upload_id", "bucket", "name", "requested_at", "status"
    )
    written = write_next(spark, root, statuses)
    accepted = written.where(F.col("status") == ingest.ACCEPTED)
    chosen = broadcast_if_small(accepted.select("upload_id"))
    content = ingest.distinct_requests(uploads.join(chosen, "upload_id", "left_semi"))
    add_objects(content.select("bucket", "name", "upload_id", "size", "content"), f"{root}/objects")
    add_objects(accepted.select("bucket", "name"), f"{root}/names")
    return written


# Reference SQL (DuckDB) over views named after the tables.

UPLOAD_OVERWRITE_SQL = """
WITH cur AS (
  SELECT bucket, name, arg_max(size, generation) AS size, arg_max(content, generation) AS content
  FROM objects GROUP BY bucket, name),
inc AS (SELECT DISTINCT * FROM uploads WHERE precondition = 'none' OR precondition IS NULL),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bucket, name
                                              ORDER BY requested_at DESC, upload_id DESC) AS rn
                 FROM inc)
  WHERE rn = 1)
SELECT bucket, name, 'upload' AS source, upload_id, size, content FROM win
UNION ALL
SELECT bucket, name, 'stored', CAST(NULL AS BIGINT), size, content FROM cur
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.bucket = cur.bucket AND w.name = cur.name)
"""

UPLOAD_IF_ABSENT_SQL = """
WITH req AS (
  SELECT DISTINCT upload_id, bucket, name, requested_at FROM uploads
  WHERE precondition = 'does_not_exist'),
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bucket, name
                                              ORDER BY requested_at, upload_id) AS rn FROM req)
  WHERE rn = 1)
SELECT r.upload_id, r.bucket, r.name, r.requested_at,
       CASE WHEN f.upload_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM objects o WHERE o.bucket = r.bucket AND o.name = r.name)
            THEN 'accepted' ELSE 'rejected' END AS status
FROM req r LEFT JOIN first f ON f.upload_id = r.upload_id
"""


def client_folder(path):
    """Folder part of a client file path, POSIX (``/``) or Windows (``\\``); '' for a bare name."""
    cut = F.greatest(F.instr(F.reverse(path), "/"), F.instr(F.reverse(path), "\\"))
    return F.when(path.isNull(), F.lit(None).cast("string")).when(cut == 0, F.lit("")).otherwise(
        F.substring(path, F.lit(1), F.length(path) - cut)
    )


def uploads_per_client_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, distinct names and bytes per uploading client folder and precondition.

    The folder is the part of ``source_path`` before its last ``/`` or
    ``\\``; a bare file name has the empty folder and an unknown path a
    null one. Rows logged twice count once. It shows which clients replace
    objects and which only insert them.
    """
    requests = read_table(spark, tables, "uploads").select(
        "upload_id", "bucket", "name", "source_path", "precondition", "size"
    ).dropDuplicates(["upload_id"])
    return requests.groupBy(client_folder(F.col("source_path")).alias("folder"), "precondition").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("bucket", "name").alias("names"),
        F.sum("size").cast("bigint").alias("bytes"),
    )


UPLOADS_PER_CLIENT_FOLDER_SQL = r"""
WITH req AS (SELECT DISTINCT upload_id, bucket, name, source_path, precondition, size FROM uploads),
f AS (
  SELECT *, greatest(strpos(reverse(source_path), '/'), strpos(reverse(source_path), '\')) AS cut FROM req)
SELECT CASE WHEN source_path IS NULL THEN NULL WHEN cut = 0 THEN ''
            ELSE substr(source_path, 1, length(source_path) - cut) END AS folder,
       precondition, count(*) AS requests, count(DISTINCT (bucket, name)) AS names,
       CAST(sum(size) AS BIGINT) AS bytes
FROM f GROUP BY 1, 2
"""
