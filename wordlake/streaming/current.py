"""A kept table of what the store holds now, for jobs on current content.

Object versions are read as a stream and upserted into a table with one row
per (bucket, name). Jobs that read this table need not search all versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordlake.sinks.current import put_newest, read_current
from wordlake.sinks.store import PARTS
from wordlake.sources.tables import read_table, stream_table
from wordlake.streaming.common import run_to_end, start_batches, stream_root

CURRENT_COLUMNS = ("bucket", "name", "id", "generation", "content_type", "size", "time_created", "content")


def start_current_objects(
    versions: DataFrame, table: str, checkpoint: str, parts: int = PARTS, available_now: bool = False
) -> StreamingQuery:
    """Start keeping ``table`` at each object's newest version.

    Versions may arrive in any order and more than once: one that is not newer
    than the stored one changes nothing, so neither does a replayed batch.
    """
    rows = versions.select(*CURRENT_COLUMNS)
    return start_batches(
        rows, lambda batch, _: put_newest(batch, table, parts), checkpoint, available_now=available_now
    )


def current_objects_stream(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Bring the table of newest versions up to date with all that has arrived, and return it."""
    root = root or stream_root(spark, "current_objects_stream")
    stream = stream_table(spark, tables, "objects")
    run_to_end(start_current_objects(stream, f"{root}/table", f"{root}/checkpoint", available_now=True))
    table = read_current(spark, f"{root}/table")
    return read_table(spark, tables, "objects").select(*CURRENT_COLUMNS).limit(0) if table is None else table
