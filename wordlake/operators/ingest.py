"""Bulk uploads into the store: replace-always and store-only-if-absent.

Both operators work on name keys first and fetch content only for the
winning requests, so bytes are not shuffled for requests that lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlake.operators.joins import broadcast_if_small

KEY = ("bucket", "name")
ACCEPTED = "accepted"
REJECTED = "rejected"


def distinct_requests(uploads: DataFrame) -> DataFrame:
    """Requests with rows logged twice collapsed (copies repeat the upload id exactly)."""
    return uploads.dropDuplicates(["upload_id"])


def last_uploads(incoming: DataFrame) -> DataFrame:
    """Per name the upload of the latest (requested_at, upload_id).

    ``bucket, name, source, upload_id, size, content`` with the source ``upload``.
    """
    winners = incoming.groupBy(*KEY).agg(
        F.max_by("upload_id", F.struct("requested_at", "upload_id")).alias("upload_id")
    )
    won = incoming.join(broadcast_if_small(winners.select("upload_id")), "upload_id", "left_semi")
    return won.dropDuplicates(["upload_id"]).select(*KEY, F.lit("upload").alias("source"), "upload_id", "size", "content")


def overwrite(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply replacing uploads to ``current``, which has ``bucket, name, size, content``.

    ``incoming`` is upload rows. Names without an upload keep their stored
    row with ``source = 'stored'``.
    """
    names = broadcast_if_small(incoming.select(*KEY).distinct())
    kept = current.join(names, list(KEY), "left_anti").select(
        *KEY, F.lit("stored").alias("source"), F.lit(None).cast("bigint").alias("upload_id"),
        "size", "content",
    )
    return last_uploads(incoming).unionByName(kept)


def if_absent(stored_names: DataFrame, requests: DataFrame) -> DataFrame:
    """Status of each request: only the first request for a free name is accepted.

    ``stored_names`` has ``bucket, name``; ``requests`` has one row per
    upload id. Returns the requests with ``status``.
    """
    first = requests.groupBy(*KEY).agg(
        F.min(F.struct("requested_at", "upload_id")).alias("f")
    )
    free_first = first.join(stored_names.select(*KEY).distinct(), list(KEY), "left_anti").select(
        F.col("f.upload_id").alias("upload_id"), F.lit(ACCEPTED).alias("status")
    )
    return requests.join(free_first, "upload_id", "left").withColumn(
        "status", F.coalesce(F.col("status"), F.lit(REJECTED))
    )
