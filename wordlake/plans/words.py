"""Word jobs over the stored objects: counts, tokens, rankings and profiles.

Each job takes the Spark session and the tables folder and returns a
DataFrame. Object text is decoded in the JVM (only ``.gz`` objects visit
Python to be gunzipped), tokenized with Spark string functions, and
counted with partial aggregation before the one shuffle on the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.functions.text import normalize, split_lines, tokenize_normalized, tokenize_raw
from wordlake.functions.times import utc_day
from wordlake.operators.counts import (
    RAW,
    explode_tokens,
    positioned_tokens,
    top_k,
    word_counts,
)
from wordlake.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from wordlake.operators.sequence import neighbours
from wordlake.operators.sketches import heavy_hitters
from wordlake.session import ensure_checkpoint_dir
from wordlake.sources.objects import lines, newest_versions, with_text
from wordlake.sources.tables import read_table, spread

# HyperLogLog sketches use 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14


def _no_words() -> Column:
    return F.array().cast("array<string>")


def _length(array: Column) -> Column:
    """Elements in an array column, 0 for null whatever the ANSI setting."""
    return F.size(F.coalesce(array, _no_words())).cast("bigint")


def object_texts(
    spark: SparkSession, tables: str, *columns: str, newest: bool = False, current: DataFrame | None = None
) -> DataFrame:
    """``*columns, text`` for every object version, or only the newest ones.

    ``current`` is a table that already holds just the newest versions, as kept
    by :mod:`wordlake.streaming.current`. They are then read without a search
    among all versions, and no content is shuffled. The scan is spread before
    any join, so counting its partitions never runs a shuffle.
    """
    if current is not None:
        kept = current.select(*dict.fromkeys([*columns, "name", "content"]))
        return with_text(spread(kept)).select(*columns, "text")
    wanted = dict.fromkeys([*columns, "bucket", "name", "generation", "content"] if newest
                           else [*columns, "name", "content"])
    objects = spread(read_table(spark, tables, "objects").select(*wanted))
    if newest:
        objects = newest_versions(objects)
    return with_text(objects).select(*columns, "text")


# --- counts over all versions -------------------------------------------------

def wordcount_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized word count over every stored object version."""
    return word_counts(object_texts(spark, tables))


def raw_wordcount_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Raw whitespace word count over every stored object version."""
    return word_counts(object_texts(spark, tables), mode=RAW)


def wordcount_per_object(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized word counts per object version (``id``) in one job."""
    return word_counts(object_texts(spark, tables, "id"), by=["id"])


def raw_wordcount_per_object(spark: SparkSession, tables: str) -> DataFrame:
    """Raw word counts per object version (``id``) in one job."""
    return word_counts(object_texts(spark, tables, "id"), by=["id"], mode=RAW)


def normalized_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """``id, pos, token``: normalized tokens of every version, in order."""
    return positioned_tokens(object_texts(spark, tables, "id"), "id")


def raw_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """``id, pos, token``: raw tokens of every version, in order."""
    return positioned_tokens(object_texts(spark, tables, "id"), "id", mode=RAW)


def token_totals_per_object(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals per version in both modes and its distinct normalized words.

    Array sizes are computed per row, so this job has no shuffle.
    """
    texts = object_texts(spark, tables, "id")
    norm = tokenize_normalized(F.col("text"))
    return texts.select(
        "id",
        _length(norm).alias("normalized_tokens"),
        _length(tokenize_raw(F.col("text"))).alias("raw_tokens"),
        _length(F.array_distinct(norm)).alias("distinct_words"),
    )


def top_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalized words, ties by word in code-point order."""
    counts = wordcount_corpus(spark, tables)
    ranked = top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "count")


def raw_forms_per_word(spark: SparkSession, tables: str) -> DataFrame:
    """Which raw spellings collapse into each normalized word.

    Raw tokens are counted first, so each distinct spelling is normalized
    once, not once per occurrence.
    """
    raw = word_counts(object_texts(spark, tables), mode=RAW).withColumnRenamed("word", "raw")
    norm = tokenize_normalized(F.col("raw"))
    return (
        raw.withColumn("_norm", norm)
        .where(F.size("_norm") == 1)
        .select(F.col("_norm")[0].alias("word"), "raw", "count")
    )


def vanishing_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Raw tokens that normalization removes entirely, with their counts."""
    raw = word_counts(object_texts(spark, tables), mode=RAW).withColumnRenamed("word", "raw")
    return raw.where(F.size(tokenize_normalized(F.col("raw"))) == 0).select("raw", "count")


def word_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """When each normalized word first appeared, and in which version (least id on ties).

    Versions are numbered by time and id first. The least number of each word is
    then kept in a hash table as large as a task's vocabulary; times and ids
    themselves would have to be sorted with every occurrence of every word.
    """
    ensure_checkpoint_dir(spark)
    # A row's key follows from the files' splits, which are the same in every scan.
    objects = read_table(spark, tables, "objects").select("id", "time_created", "name", "content").withColumn(
        "row", F.monotonically_increasing_id()
    )
    versions = objects.select("row", "id", "time_created").orderBy("time_created", "id").withColumn(
        "place", F.monotonically_increasing_id()
    ).checkpoint()
    places = broadcast_if_small(versions.select("row", "place"), max_rows=4 * BROADCAST_MAX_ROWS)
    texts = with_text(spread(objects.select("row", "name", "content"))).join(places, "row")
    words = texts.select("place", F.explode(F.array_distinct(tokenize_normalized(F.col("text")))).alias("word"))
    first = words.groupBy("word").agg(F.min("place").alias("place"))
    return first.join(versions, "place").select(
        "word", F.col("time_created").alias("first_seen"), F.col("id").alias("first_id")
    )


def daily_token_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Versions, bytes and tokens written per bucket and UTC day."""
    texts = object_texts(spark, tables, "bucket", "time_created", "size")
    per_object = texts.select(
        "bucket",
        utc_day(F.col("time_created")).alias("day"),
        "size",
        _length(tokenize_normalized(F.col("text"))).alias("n"),
        _length(tokenize_raw(F.col("text"))).alias("r"),
    )
    return per_object.groupBy("bucket", "day").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.sum("n").cast("bigint").alias("normalized_tokens"),
        F.sum("r").cast("bigint").alias("raw_tokens"),
    )


def weekly_rising_words(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` words whose use rose most clearly against the week before: ``week, rank, word, count, score``.

    ``week`` is the Monday (UTC) of the versions' creation. The score is the
    log-likelihood ratio of a word's share in both weeks. A week whose
    predecessor has no words is left out.
    """
    ensure_checkpoint_dir(spark)
    monday = F.date_sub(F.next_day(utc_day(F.col("time_created")), "Monday"), 7)
    texts = object_texts(spark, tables, "time_created").select(monday.alias("week"), "text")
    counts = word_counts(texts, by=["week"]).checkpoint()
    totals = counts.groupBy("week").agg(F.sum("count").alias("total"))

    def week_before(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("week", F.date_add("week", 7)).withColumnRenamed(column, f"{column}_before")

    # One row per week; words absent from the week before count 0 there.
    weeks = broadcast_if_small(totals.join(week_before(totals, "total"), "week"))
    both = counts.join(week_before(counts, "count"), ["week", "word"], "left").fillna(0, ["count_before"])
    a, b, s, r = (F.col(c).cast("double") for c in ["count", "count_before", "total", "total_before"])
    share = (a + b) / (s + r)
    earlier = F.when(b > 0, b * F.log(b / (r * share))).otherwise(0.0)
    rising = both.join(weeks, "week").where(a * r > b * s).withColumn(
        "score", F.round(2 * (a * F.log(a / (s * share)) + earlier), 6)
    )
    ranked = top_k(rising, k, [F.col("score").desc(), F.col("word")], by=["week"])
    return ranked.select("week", "rank", "word", "count", "score")


def approx_top_words(
    spark: SparkSession, tables: str, share: float = 0.001, epsilon: float = 0.0001
) -> DataFrame:
    """Heavy hitters: words holding at least ``share`` of all normalized tokens.

    One pass over the text: each partition keeps only the words reaching
    ``epsilon`` of its own tokens, so the shuffle carries at most
    ``1/epsilon`` words per partition. Estimates are at most ``epsilon`` of
    the token total below the true counts.
    """
    ensure_checkpoint_dir(spark)
    words = explode_tokens(object_texts(spark, tables))
    return heavy_hitters(words, share, epsilon)


# --- counts over current content (newest version of each name) --------------
#
# ``current`` may name a kept table of newest versions; see ``object_texts``.

def wordcount_current_objects(spark: SparkSession, tables: str, current: DataFrame | None = None) -> DataFrame:
    """Normalized word count over the newest version of every object."""
    return word_counts(object_texts(spark, tables, newest=True, current=current))


def wordcount_per_bucket(spark: SparkSession, tables: str, current: DataFrame | None = None) -> DataFrame:
    """Normalized word counts of what each bucket holds now."""
    return word_counts(object_texts(spark, tables, "bucket", newest=True, current=current), by=["bucket"])


def top_words_per_bucket(
    spark: SparkSession, tables: str, k: int = 20, current: DataFrame | None = None
) -> DataFrame:
    """The ``k`` most frequent normalized words of each bucket's current content."""
    counts = wordcount_per_bucket(spark, tables, current)
    ranked = top_k(counts, k, [F.col("count").desc(), F.col("word").asc()], by=["bucket"])
    return ranked.select("bucket", "rank", "word", "count")


def item_frequency(arrays: DataFrame, items: str, name: str) -> DataFrame:
    """Per distinct item of an array column: ``name``, the rows that hold it and its occurrences.

    Each row contributes one presence row per distinct item and one
    occurrence row per item, so a single aggregation on the item does both.
    """
    def tagged(values: Column, presence: int) -> Column:
        return F.transform(
            values,
            lambda v: F.struct(v.alias("item"), F.lit(presence).alias("o"), F.lit(1 - presence).alias("n")),
        )

    both = F.concat(tagged(F.col(items), 0), tagged(F.array_distinct(items), 1))
    return arrays.select(F.explode(both).alias("r")).groupBy(F.col("r.item").alias(name)).agg(
        F.sum("r.o").cast("bigint").alias("objects"),
        F.sum("r.n").cast("bigint").alias("occurrences"),
    )


def word_object_frequency(spark: SparkSession, tables: str, current: DataFrame | None = None) -> DataFrame:
    """Per normalized word: current objects containing it and its occurrences."""
    texts = object_texts(spark, tables, newest=True, current=current)
    words = texts.select(tokenize_normalized(F.col("text")).alias("t"))
    return item_frequency(words, "t", "word").withColumnRenamed("occurrences", "tokens")


# Web addresses up to the next blank; only ASCII letters match in either case.
WEB_ADDRESS = r"(?i:https?)://[^ \t\n\r\f]+"


def pattern_matches(
    spark: SparkSession, tables: str, pattern: str = WEB_ADDRESS, current: DataFrame | None = None
) -> DataFrame:
    """Each distinct match of a regular expression in current text: ``match, count, objects``.

    Matches are found from left to right, do not overlap and are returned as written.
    """
    texts = object_texts(spark, tables, newest=True, current=current)
    found = texts.select(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("m"))
    return item_frequency(found, "m", "match").select("match", F.col("occurrences").alias("count"), "objects")


def next_words(spark: SparkSession, tables: str, current: DataFrame | None = None) -> DataFrame:
    """How often each normalized word follows another within a line of current text.

    ``word, next_word, count, share``; ``share`` is the pair's part of all pairs
    that start with ``word``. Pairs are counted once and written; the totals per
    word come from these counts, combined before they are shuffled.
    """
    ensure_checkpoint_dir(spark)
    each_line = lines(object_texts(spark, tables, "name", newest=True, current=current), "name")
    tokens = each_line.select(tokenize_normalized(F.col("line")).alias("t")).where(F.size("t") > 1)
    pairs = tokens.select(F.explode(F.transform(
        F.slice("t", F.lit(2), F.size("t") - 1),
        lambda following, i: F.struct(F.col("t")[i].alias("word"), following.alias("next_word")),
    )).alias("p"))
    counts = pairs.groupBy("p.word", "p.next_word").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    return counts.join(totals, "word").select(
        "word", "next_word", "count", (F.col("count") / F.col("total")).alias("share")
    )


def approx_distinct_words_per_bucket(
    spark: SparkSession, tables: str, current: DataFrame | None = None
) -> DataFrame:
    """Estimate of distinct normalized words per bucket from HyperLogLog sketches.

    Each task builds one mergeable sketch per bucket (2^14 registers, about
    0.8% relative standard error), so the shuffle carries sketches, not words.
    A bucket whose objects hold no words has 0.
    """
    texts = object_texts(spark, tables, "bucket", newest=True, current=current)
    words = texts.select("bucket", F.explode_outer(tokenize_normalized(F.col("text"))).alias("word"))
    return words.groupBy("bucket").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_LG_K)).cast("bigint").alias("distinct_words")
    )


# --- lines -------------------------------------------------------------------

def object_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``id, line_no, line`` for every stored object version."""
    return lines(object_texts(spark, tables, "id"), "id")


def normalize_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``id, line_no, normalized``: each line lowercased with punctuation deleted."""
    return object_lines(spark, tables).select(
        "id", "line_no", normalize(F.col("line")).alias("normalized")
    )


def object_line_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, empty lines, longest line and characters of each version, without a shuffle."""
    texts = object_texts(spark, tables, "id").withColumn("_l", split_lines(F.col("text")))
    return texts.select(
        "id",
        _length(F.col("_l")).alias("lines"),
        _length(F.filter("_l", lambda s: s == "")).alias("empty_lines"),
        F.coalesce(F.array_max(F.transform("_l", F.length)), F.lit(0)).cast("bigint").alias("max_line_chars"),
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars"),
    )



def word_churn_between_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Per object version: distinct normalized words gained and lost since the previous version.

    Versions of a name are ordered by generation on metadata alone, in
    bounded chunks so that a constantly rewritten object does not land in
    one task. Each version's set of distinct words is emitted twice, as the
    current set of its own generation and as the previous set of the next
    generation; grouping by version pairs the two sets, and set differences
    give the counts. Words are never exploded into rows.
    """
    meta = read_table(spark, tables, "objects").select("bucket", "name", "generation")
    sequence = neighbours(meta, ["bucket", "name"], "generation")
    texts = object_texts(spark, tables, "bucket", "name", "generation")
    sets = texts.select(
        "bucket", "name", "generation",
        F.array_distinct(F.coalesce(tokenize_normalized(F.col("text")), _no_words())).alias("words"),
    ).join(sequence, ["bucket", "name", "generation"])
    roles = F.array(
        F.struct(F.col("generation").alias("g"), F.col("words").alias("cur"),
                 F.lit(None).cast("array<string>").alias("prev")),
        F.struct(F.col("next_generation").alias("g"), F.lit(None).cast("array<string>").alias("cur"),
                 F.col("words").alias("prev")),
    )
    paired = (
        sets.select("bucket", "name", F.explode(roles).alias("r"))
        .where(F.col("r.g").isNotNull())
        .groupBy("bucket", "name", F.col("r.g").alias("generation"))
        .agg(
            F.first("r.cur", ignorenulls=True).alias("cur"),
            F.first("r.prev", ignorenulls=True).alias("prev"),
        )
    )
    none = _no_words()
    churn = paired.select(
        "bucket", "name", "generation",
        F.size(F.array_except("cur", F.coalesce("prev", none))).cast("bigint").alias("words_added"),
        F.size(F.array_except(F.coalesce("prev", none), "cur")).cast("bigint").alias("words_removed"),
    )
    return sequence.join(churn, ["bucket", "name", "generation"]).select(
        "bucket", "name", "generation", "previous_generation", "words_added", "words_removed"
    )
