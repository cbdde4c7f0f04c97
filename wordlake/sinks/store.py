"""Tables of named objects, laid out by a hash of the name.

A row's folder follows from its ``bucket`` and ``name``. A batch therefore reads
and writes only the folders that its names fall into, however large the table
is. The number of folders is fixed when the table is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.operators.joins import broadcast_if_small
from wordlake.sinks.tables import _fs, exists

PART = "part"
KEY = ["bucket", "name"]

# Folders of a new table. Take so many that one holds a few GB at most.
PARTS = 16


def part_of(parts: int) -> Column:
    """The folder that a row's name falls into."""
    return F.concat(F.pmod(F.xxhash64(*KEY), F.lit(parts)).cast("string"), F.lit(f"-of-{parts}"))


def _parts(spark: SparkSession, root: str) -> int | None:
    """The number of folders an existing table was made with."""
    if not exists(spark, root):
        return None
    fs, path = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return next((int(n.rsplit("-of-", 1)[1]) for n in names if n.startswith(f"{PART}=")), None)


def write_objects(rows: DataFrame, root: str, parts: int = PARTS) -> None:
    """Make a new table of objects; fails if ``root`` exists."""
    placed = rows.withColumn(PART, part_of(parts))
    placed.repartition(parts, PART).write.partitionBy(PART).parquet(root)


def read_objects(spark: SparkSession, root: str, names: DataFrame | None = None) -> DataFrame | None:
    """The table's rows, or only the folders that ``names`` fall into; None if there are none yet."""
    parts = _parts(spark, root)
    if parts is None:
        return None
    table = spark.read.parquet(root)
    if names is not None:
        table = table.where(F.col(PART).isin(touched(names, parts)))
    return table.drop(PART)


def touched(names: DataFrame, parts: int) -> list[str]:
    """The folders that ``names`` fall into, at most ``parts``."""
    return sorted(r[0] for r in names.select(part_of(parts)).distinct().collect())


def add_objects(rows: DataFrame, root: str, parts: int = PARTS) -> None:
    """Append rows; nothing that is stored is written again."""
    parts = _parts(rows.sparkSession, root) or parts
    rows.withColumn(PART, part_of(parts)).write.mode("append").partitionBy(PART).parquet(root)


def replace_objects(rows: DataFrame, root: str, parts: int = PARTS) -> None:
    """Store ``rows``, one per name, in place of what the table holds under their names.

    Rewrites the folders of these names only. A folder is swapped when all of
    its new files are written, one folder after another.
    """
    spark = rows.sparkSession
    stored = read_objects(spark, root, rows.select(*KEY))
    if stored is None:
        return write_objects(rows, root, parts)
    others = stored.join(broadcast_if_small(rows.select(*KEY)), KEY, "left_anti")
    merged = others.unionByName(rows).withColumn(PART, part_of(_parts(spark, root)))
    overwriting = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return overwriting.partitionBy(PART).parquet(root)
