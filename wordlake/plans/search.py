"""A stored word index of current text, with searches and keywords that read only the index.

The index is a folder of three tables. ``postings`` has one row per object and
word (``bucket, name, length, word, count``) in the order of the words, so a
search skips all row groups without its words. ``words`` has the number of
objects of each word, ``totals`` the objects and tokens of the whole store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordlake.functions.text import tokenize_normalized
from wordlake.operators.counts import top_k
from wordlake.operators.joins import broadcast_if_small
from wordlake.plans.words import object_texts
from wordlake.session import fresh_dir
from wordlake.sinks.tables import write_step
from wordlake.sources.tables import scanned_bytes

SEARCHES = ("well-known e-mail", "Straße", "ROCK'N'ROLL re-run")

# How fast further occurrences of a word stop adding to a score, and how much
# an object's length counts: the usual values of the BM25 ranking.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

# Bytes of counted words, as written, that one task puts in order.
PART_BYTES = 16 * 1024 * 1024


def words_of_rows(texts: DataFrame) -> DataFrame:
    """``bucket, name, length, word, count``: how often each row's text has each of its words.

    A row's words are sorted, so that equal ones follow one another, and no row needs another one.
    """
    words = texts.select("bucket", "name", F.sort_array(tokenize_normalized(F.col("text"))).alias("t"))
    # The last of equal words, with the number of words up to it.
    last = F.transform("t", lambda word, i: F.when(
        ~word.eqNullSafe(F.get("t", i + 1)), F.struct(word.alias("word"), (i + 1).alias("end"))
    ))
    ends = words.select("bucket", "name", F.size("t").cast("bigint").alias("length"), F.filter(last, F.isnotnull).alias("ends"))
    before = lambda i: F.coalesce(F.get("ends", i - 1)["end"], F.lit(0))
    each = F.transform("ends", lambda x, i: F.struct(x["word"].alias("word"), (x["end"] - before(i)).cast("bigint").alias("count")))
    return ends.select("bucket", "name", "length", F.inline(each))


def write_index(texts: DataFrame, index: str) -> str:
    """Index ``bucket, name, text``, one row per object, in the new folder ``index``; returns it."""
    spark = texts.sparkSession
    counted = write_step(words_of_rows(texts), fresh_dir(spark, "counted-words"))
    # A frequent word spreads over many files, since names are part of the order.
    order = ["word", "bucket", "name"]
    parts = scanned_bytes(counted) // PART_BYTES
    many = [parts] if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    # Rows of one object are added up as they follow one another in this order. A
    # hash table of all objects' words would be as large as a task's whole input.
    same = Window.partitionBy(*order, "length").orderBy("count")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    postings = counted.repartitionByRange(*many, *order).select(
        "bucket", "name", "length", "word", F.sum("count").over(whole).alias("count"), F.row_number().over(same).alias("row")
    )
    postings.where("row = 1").drop("row").sortWithinPartitions(*order).write.parquet(f"{index}/postings")
    written = spark.read.parquet(f"{index}/postings")
    written.groupBy("word").agg(F.count(F.lit(1)).alias("objects")).write.parquet(f"{index}/words")
    lengths = written.select("bucket", "name", "length").distinct()
    totals = lengths.agg(F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("length"), F.lit(0)).alias("tokens"))
    totals.write.parquet(f"{index}/totals")
    return index


def search(spark: SparkSession, index: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best objects for each search: ``search, rank, bucket, name, score``.

    An object scores for every distinct word of the search that it contains:
    more for words that few objects have, for more occurrences, and if it is short.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(tokenize_normalized(F.col("search")))).alias("word"))
    # The words of the searches themselves, so that the scans can skip all others.
    wanted = F.col("word").isin(sorted({r.word for r in asked.collect()}))
    total = spark.read.parquet(f"{index}/totals").first()
    holding = spark.read.parquet(f"{index}/words").where(wanted)
    rarity = F.log(1 + (total.objects - F.col("objects") + 0.5) / (F.col("objects") + 0.5))
    weights = asked.join(holding, "word").select("search", "word", rarity.alias("rarity"))

    postings = spark.read.parquet(f"{index}/postings").where(wanted)
    relative = F.col("length") * total.objects / F.lit(float(max(total.tokens, 1)))
    damped = F.col("count") + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * relative
    score = F.col("rarity") * (SATURATION + 1) * F.col("count") / damped
    found = postings.join(F.broadcast(weights), "word").groupBy("search", "bucket", "name").agg(
        F.round(F.sum(score), 6).alias("score")
    )
    ranked = top_k(found, k, [F.col("score").desc(), F.col("bucket"), F.col("name")], by=["search"])
    return ranked.select("search", "rank", "bucket", "name", "score")


def keywords(spark: SparkSession, index: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each object apart: ``bucket, name, rank, word, count, score``.

    The score is a word's count in the object times the logarithm of how rare
    objects with this word are.
    """
    total = spark.read.parquet(f"{index}/totals").first()
    holding = broadcast_if_small(spark.read.parquet(f"{index}/words"))
    score = F.round(F.col("count") * F.log(F.lit(float(total.objects)) / F.col("objects")), 6)
    scored = spark.read.parquet(f"{index}/postings").join(holding, "word").withColumn("score", score)
    ranked = top_k(scored, k, [F.col("score").desc(), F.col("word")], by=["bucket", "name"])
    return ranked.select("bucket", "name", "rank", "word", "count", "score")


def index_objects(spark: SparkSession, tables: str, current: DataFrame | None = None) -> str:
    """Index the newest version of every object in a fresh folder; see ``object_texts`` for ``current``."""
    texts = object_texts(spark, tables, "bucket", "name", newest=True, current=current)
    return write_index(texts, fresh_dir(spark, "index"))


def search_objects(
    spark: SparkSession, tables: str, searches: Sequence[str] = SEARCHES, index: str | None = None
) -> DataFrame:
    """Rank the ten best current objects for each search, from ``index`` or a new one."""
    return search(spark, index or index_objects(spark, tables), searches)


def keywords_per_object(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """The ten words that set each current object apart, from ``index`` or a new one."""
    return keywords(spark, index or index_objects(spark, tables))
