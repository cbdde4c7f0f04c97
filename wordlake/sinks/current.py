"""Tables with one row per object name, updated so that readers never see half an update.

Rows lie in folders by a hash of their name, as in :mod:`wordlake.sinks.store`.
An update writes the folders it changes anew, beside the old ones, and then
publishes the list of folders that make up the table. A reader takes the newest
complete list, so it sees all of an update or nothing of it. Old folders stay
for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.operators.joins import broadcast_if_small
from wordlake.session import ensure_checkpoint_dir
from wordlake.sinks.store import KEY, PART, PARTS, part_of, touched
from wordlake.sinks.tables import read_latest, write_next

FOLDERS_SCHEMA = "part string, folder string"


def folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder below ``root`` of each part of the table; at most one entry for each part."""
    listed = read_latest(spark, f"{root}/folders")
    return {} if listed is None else {r.part: r.folder for r in listed.collect()}


def _number_of_parts(current: dict[str, str]) -> int | None:
    return next((int(part.rsplit("-of-", 1)[1]) for part in current), None)


def read_current(spark: SparkSession, root: str, names: DataFrame | None = None) -> DataFrame | None:
    """The table's rows, or only the folders that ``names`` fall into; None if these have none."""
    current = folders(spark, root)
    if names is not None and current:
        wanted = touched(names, _number_of_parts(current))
        current = {part: folder for part, folder in current.items() if part in wanted}
    paths = [f"{root}/{folder}" for folder in current.values()]
    return spark.read.parquet(*paths) if paths else None


def put(rows: DataFrame, root: str, parts: int = PARTS) -> None:
    """Store ``rows`` in place of what the table holds under their names.

    Equal names within ``rows`` must be copies of one row; one of them is
    kept. A new table gets ``parts`` folders; take so many that one holds a
    few GB at most. Only the folders of these names are written.
    """
    spark = rows.sparkSession
    current = folders(spark, root)
    parts = _number_of_parts(current) or parts
    changed = touched(rows, parts)
    if not changed:
        return
    # Rows are dealt by folder once; removing copies needs no further shuffle.
    placed = rows.withColumn(PART, part_of(parts)).repartition(parts, PART)
    merged = placed.dropDuplicates([PART, *KEY])
    stored = read_current(spark, root, rows.select(*KEY))
    if stored is not None:
        others = stored.join(broadcast_if_small(rows.select(*KEY)), KEY, "left_anti")
        merged = merged.unionByName(others.withColumn(PART, part_of(parts)))
    data = f"data/{uuid.uuid4().hex}"
    merged.write.partitionBy(PART).parquet(f"{root}/{data}")
    current |= {part: f"{data}/{PART}={part}" for part in changed}
    write_next(spark, f"{root}/folders", spark.createDataFrame(sorted(current.items()), FOLDERS_SCHEMA))


def put_newest(versions: DataFrame, root: str, parts: int = PARTS) -> None:
    """Store each name's newest version (greatest ``generation``) unless the table has it or a newer one.

    Versions are chosen by their keys alone. Content is read for the chosen
    ones only, so versions that arrive late or again cost no writing.
    """
    spark = versions.sparkSession
    ensure_checkpoint_dir(spark)
    newest = versions.groupBy(*KEY).agg(F.max("generation").alias("generation"))
    stored = read_current(spark, root, newest)
    if stored is not None:
        known = stored.select(*KEY, F.col("generation").alias("known"))
        newer = F.col("known").isNull() | (F.col("generation") > F.col("known"))
        newest = newest.join(known, KEY, "left").where(newer).drop("known")
    chosen = broadcast_if_small(newest.checkpoint())
    rows = versions.join(chosen, [*KEY, "generation"], "left_semi")
    put(rows.select(*versions.columns), root, parts)
