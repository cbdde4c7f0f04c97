"""Compute columns from texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Rows handled at once within an Arrow batch, which bounds a task's memory.
SLICE_ROWS = 256

Step = Callable[[pa.RecordBatch], list]


def add_columns(
    df: DataFrame, fields: str, start: Callable[[], Step], keep: Iterable[str] | None = None
) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL string) computed batch by batch.

    ``start`` runs once per task and returns the function that turns a slice
    of rows into one Arrow array (or list) per field. ``keep`` names the input
    columns to pass on, all by default. A new column takes the place of an
    input column of the same name, whatever its case.
    """
    added = T._parse_datatype_string(fields)
    taken = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([df.schema[c] for c in kept] + added.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                arrays = [rows.column(c) for c in kept]
                arrays += [x if isinstance(x, pa.Array) else pa.array(x) for x in step(rows)]
                yield pa.RecordBatch.from_arrays(arrays, names)
        pa.default_memory_pool().release_unused()  # workers live on and serve other jobs

    return df.mapInArrow(run, schema)


def texts(rows: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, null as empty."""
    return [x or "" for x in rows.column(column).to_pylist()]
