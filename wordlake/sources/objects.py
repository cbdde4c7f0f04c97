"""Stored objects as tables: versions, listings, decoded text and lines.

``objects`` holds one row per object version: ``id`` (bucket/name/
generation), ``bucket``, ``name``, ``generation``, ``size``, ``content``
and times. A version's text is its content decoded as a text-file reader
would (see :mod:`wordlake.functions.decode`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlake.functions.decode import object_text
from wordlake.functions.text import split_lines
from wordlake.operators.joins import broadcast_if_small
from wordlake.session import ensure_checkpoint_dir

OBJECT_KEY = ("bucket", "name")

# A name is hidden from a whole-bucket read when any of its '/'-separated
# parts starts with '_' or '.', as Hadoop input formats skip such paths.
HIDDEN_PART = r"(^|/)[_.]"


def newest_versions(objects: DataFrame) -> DataFrame:
    """The newest version (greatest generation) of each (bucket, name).

    The newest generations are found on the key columns alone, with
    partial aggregation absorbing heavily rewritten names, and checkpointed.
    The full rows (content included) are then kept by a semi join, broadcast
    when the key set is measured small so the content is never shuffled.
    """
    ensure_checkpoint_dir(objects.sparkSession)
    newest = objects.groupBy(*OBJECT_KEY).agg(F.max("generation").alias("generation")).checkpoint()
    return objects.join(
        broadcast_if_small(newest), [*OBJECT_KEY, "generation"], "left_semi"
    )


def visible(df: DataFrame, recursive: bool = True) -> DataFrame:
    """Drop hidden names; without recursion also drop names inside folders."""
    keep = ~F.col("name").rlike(HIDDEN_PART)
    if not recursive:
        keep = keep & ~F.col("name").contains("/")
    return df.where(keep)


def object_uri(bucket, name, scheme: str = "gs"):
    """``<scheme>://<bucket>/<name>`` with no escaping; null when a part is null."""
    return F.concat(F.lit(f"{scheme}://"), bucket, F.lit("/"), name)


def with_text(objects: DataFrame, column: str = "text") -> DataFrame:
    """Add the decoded text and drop the raw content."""
    return objects.withColumn(column, object_text(F.col("content"), F.col("name"))).drop(
        "content"
    )


def lines(df: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """One row per line of each row's text: ``*keep, line_no, line``.

    ``line_no`` starts at 1. Empty lines are kept; empty text gives none.
    """
    return df.select(
        *keep, F.posexplode(split_lines(F.col(text))).alias("line_no", "line")
    ).withColumn("line_no", (F.col("line_no") + 1).cast("bigint"))


def listing(objects: DataFrame, bucket: str, prefix: str = "", scheme: str = "gs") -> DataFrame:
    """Objects of ``bucket`` whose name starts with ``prefix``, at their newest version.

    Reads only metadata columns: ``path, name, length, modified``.
    """
    meta = objects.select("bucket", "name", "generation", "size", "updated").where(
        (F.col("bucket") == bucket) & F.col("name").startswith(prefix)
    )
    newest = meta.groupBy("name").agg(
        F.max_by(F.struct("size", "updated"), "generation").alias("v")
    )
    return newest.select(
        object_uri(F.lit(bucket), F.col("name"), scheme).alias("path"),
        "name",
        F.col("v.size").alias("length"),
        F.col("v.updated").alias("modified"),
    )
