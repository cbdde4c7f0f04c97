"""Split a table into shards of bounded size by extendible hashing.

A directory, indexed by the leading bits of a row's hash, points to the
shards. A shard that is too large is split on one more bit, the others stay.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.operators.joins import broadcast_if_small
from wordlake.session import fresh_dir
from wordlake.sources.tables import read_table, spread

SHARD_BYTES = 64 * 1024 * 1024

# Bits by which the directory grows while some shard is too large.
GROWTH = 8


def _leading(hash_: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hash_, 64 - bits) if bits else F.lit(0).cast("long")


def directory(sizes: DataFrame, limit: int, work: str) -> list[tuple[int, DataFrame]]:
    """The directory for rows ``hash, bytes``: pairs of a count of bits and a table.

    A table maps ``entry``, the value of so many leading bits, to ``shard``, the
    shortest prefix of them (as text, after an ``s``) under which no more than
    ``limit`` bytes lie. Only entries without such a prefix are in the next,
    longer table. Rows that agree in all 64 bits have one entry, whatever their size.
    """
    spark = sizes.sparkSession
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits, known, tables = min(64, max(1, math.ceil(math.log2(total / limit + 1)) + 2)), 0, []
    while True:
        entries = sizes.groupBy(_leading(F.col("hash"), bits).alias("entry")).agg(F.sum("bytes").alias("bytes"))
        levels = entries.select(
            "entry", "bytes", F.explode(F.sequence(F.lit(known), F.lit(bits))).alias("depth")
        ).withColumn("prefix", F.when(F.col("depth") == 0, 0).otherwise(F.expr(f"shiftrightunsigned(entry, {bits} - depth)")))
        fitting = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("held"))
        fitting = fitting.where((F.col("held") <= limit) | (F.col("depth") == 64)).drop("held")
        depth = levels.join(fitting, ["depth", "prefix"], "left_semi").groupBy("entry").agg(F.min("depth").alias("depth"))
        prefix = F.when(F.col("depth") == 0, "").otherwise(F.substring(F.lpad(F.bin("entry"), bits, "0"), F.lit(1), F.col("depth")))
        path = f"{work}/{bits}"
        entries.join(depth, "entry", "left").select(
            "entry", F.when(F.col("depth").isNotNull(), F.concat(F.lit("s"), prefix)).alias("shard")
        ).write.parquet(path)
        table = spark.read.parquet(path)
        tables.append((bits, table.where("shard is not null")))
        large = table.where("shard is null").select("entry")
        if large.isEmpty():
            return tables
        sizes = sizes.join(broadcast_if_small(large), _leading(F.col("hash"), bits) == F.col("entry"), "left_semi")
        known, bits = bits + 1, min(64, bits + GROWTH)


def split_equal(rows: DataFrame, sizes: DataFrame, limit: int, work: str) -> DataFrame:
    """Deal equal rows over several shards where together they exceed ``limit``.

    No bit of a hash can part them. They are written to the new folder ``work``,
    and each run of as many as fit the limit is a shard of its own.
    """
    held = sizes.groupBy("hash").agg(F.sum("bytes").alias("held"), F.max("bytes").alias("each"))
    large = broadcast_if_small(held.where((F.col("held") > limit) & (F.col("held") > F.col("each"))).select("hash", "each"))
    rows.join(large, "hash").write.parquet(work)
    written = rows.sparkSession.read.parquet(work).select("*", "_metadata.file_name", "_metadata.row_index")
    file = F.regexp_replace("file_name", r"^part-(\d+)-.*-c(\d+)\..*$", "$1-$2")
    run = F.floor(F.col("row_index") / F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("each"))))
    dealt = written.withColumn("shard", F.format_string("%s-%s-%012d", "shard", file, run))
    return rows.join(large, "hash", "left_anti").unionByName(dealt.select(*rows.columns))


def assign_shards(docs: DataFrame, work: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` and ``n_bytes``; the texts of a shard take at most ``limit`` bytes of UTF-8.

    A text over the limit has a shard of its own. Null texts take no bytes. Columns of ``docs`` with
    these names are replaced. The directory is kept in the new folder ``work``.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "n_bytes")]
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*columns).alias("doc"), F.xxhash64("doc_id", "text").alias("hash"), n_bytes.alias("n_bytes"))
    rows.select("hash", F.col("n_bytes").alias("bytes")).write.parquet(f"{work}/sizes")
    sizes = docs.sparkSession.read.parquet(f"{work}/sizes")
    shard, tables = [], directory(sizes, limit, f"{work}/directory")
    for bits, table in tables:
        found = table.select(F.col("entry").alias(f"entry_{bits}"), F.col("shard").alias(f"shard_{bits}"))
        rows = rows.join(broadcast_if_small(found), _leading(F.col("hash"), bits) == F.col(f"entry_{bits}"), "left")
        shard.append(F.col(f"shard_{bits}"))
    rows = rows.select("doc", "hash", "n_bytes", F.coalesce(*shard, F.lit("s")).alias("shard"))
    if tables[-1][0] == 64:
        rows = split_equal(rows, sizes, limit, f"{work}/equal")
    return rows.select("doc.*", "shard", "n_bytes")


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` with one folder per shard, ``shard=<name>``, and return the written table."""
    placed = assign_shards(docs, f"{folder}-work", limit)
    placed.repartition("shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents in shards of at most 64 MB of text; the shard of each document."""
    docs = spread(read_table(spark, tables, "documents"))
    return write_shards(docs, fresh_dir(spark, "shards")).select("doc_id", "shard", "n_bytes")
