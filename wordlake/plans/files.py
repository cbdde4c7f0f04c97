"""Jobs on real files: upload them into a store, count each on its own, count them as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordlake.operators.counts import word_counts
from wordlake.operators.ingest import ACCEPTED, if_absent
from wordlake.operators.joins import broadcast_if_small
from wordlake.plans.published import check_output_outside
from wordlake.session import fresh_dir
from wordlake.sinks.files import CSV_EXACT
from wordlake.sinks.store import KEY, add_objects, read_objects, replace_objects
from wordlake.sinks.tables import write_step
from wordlake.sources.files import decoded_uri, file_name, file_names, read_files, read_text_folder, watch_text_files
from wordlake.sources.objects import object_uri
from wordlake.sources.tables import MAX_FILES_PER_TRIGGER, many_files_a_task
from wordlake.streaming.arrivals import start_arrival_counts

REPLACE = "replace"
IF_ABSENT = "if_absent"


def upload_files(
    spark: SparkSession, source: str, store: str, bucket: str, mode: str = REPLACE, name: str | None = None
) -> DataFrame:
    """Store a file, or all files below a folder, in ``bucket`` of the object table at ``store``.

    Mode ``replace`` stores every file, whatever is there. Mode ``if_absent``
    stores a file only if its name is free, rejects it otherwise and goes on.
    Objects are named by the file's path below the folder; one file may be given
    another ``name``. Bytes are stored unchanged. Returns ``name, status, size,
    destination`` for each file. A missing ``source`` fails, and nothing is stored.
    """
    if mode not in (REPLACE, IF_ABSENT):
        raise ValueError(f"unknown mode {mode!r}; use {REPLACE!r} or {IF_ABSENT!r}")
    files = read_files(spark, source)
    if name is not None:
        if files.select("name").limit(2).count() > 1:
            raise ValueError("only a single file can be given a name")
        files = files.withColumn("name", F.lit(name))
    files = files.select(F.lit(bucket).alias("bucket"), "name", "size", "content")
    with many_files_a_task(spark):
        keys = files.select(*KEY, "size")
        if mode == IF_ABSENT:
            # Files have no request time or id, and each name comes once.
            requests = keys.select("*", F.lit(0).alias("requested_at"), F.col("name").alias("upload_id"))
            stored = read_objects(spark, store, keys)
            decided = if_absent(keys.limit(0) if stored is None else stored, requests)
            status = F.when(F.col("status") == ACCEPTED, "uploaded").otherwise("rejected")
        else:
            decided, status = keys, F.lit("uploaded")
        report = fresh_dir(spark, "upload-reports")
        destination = object_uri(F.col("bucket"), F.col("name"))
        decided.select("name", status.alias("status"), "size", destination.alias("destination")).write.parquet(report)
        decided = spark.read.parquet(report)
        if mode == IF_ABSENT:
            accepted = decided.where("status = 'uploaded'").select("name")
            add_objects(files.join(broadcast_if_small(accepted), "name", "left_semi"), store)
        else:
            replace_objects(files, store)
        return decided


def count_each_file(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the normalized words of every text file of a folder into a CSV file of its own.

    The file lies in ``output/file=<name>`` and has the header ``word,count``; a
    file without words has only that. Running the job again replaces the results
    of the files it counts and leaves others. Returns ``file, tokens, words,
    message`` as read back; the message tells where the result is saved.
    """
    check_output_outside(source, output)
    lines = read_text_folder(spark, source).select(file_name(F.col("file")).alias("file"), "value")
    counts = word_counts(lines, text="value", by=["file"])
    files = file_names(spark, source, recursive=False).select(F.col("name").alias("file"))
    headers = files.select("file", F.lit("word").alias("word"), F.lit("count").alias("count"))
    rows = headers.withColumn("line", F.lit(0)).unionByName(
        counts.select("file", "word", F.col("count").cast("string"), F.lit(1).alias("line"))
    )
    with many_files_a_task(spark):
        (
            rows.repartition("file").sortWithinPartitions("file", "line", "word").drop("line")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .options(**(CSV_EXACT | {"header": "false"})).partitionBy("file").csv(output)
        )
        saved = saved_counts(spark, output).join(broadcast_if_small(files), "file", "left_semi")
        return write_step(saved, fresh_dir(spark, "count-reports"))


def saved_counts(spark: SparkSession, output: str) -> DataFrame:
    """``file, tokens, words, message`` of the results that ``count_each_file`` saved."""
    saved = spark.read.schema("word string, count string, file string").options(**(CSV_EXACT | {"header": "false"})).csv(output)
    found = saved.select("file", F.col("_metadata.file_path").alias("path"), F.col("count").try_cast("long").alias("n"))
    return found.groupBy("file", "path").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("n").alias("words")).select(
        "file", "tokens", "words", F.concat(F.lit("Result is saved to "), F.regexp_replace(decoded_uri(F.col("path")), "^file:/+", "/")).alias("message")
    )


def watch_and_count(
    spark: SparkSession, folder: str, output: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Count the normalized words of each text file that arrives in ``folder`` on its own.

    Results and the checkpoint go to ``output``; a restart reads only files that
    are new. ``PerObjectCounter(f"{output}/counts").published(spark)`` reads the
    counts, at any time. Returns the running query.
    """
    check_output_outside(folder, output)
    lines = watch_text_files(spark, folder, max_files_per_trigger)
    return start_arrival_counts(lines, f"{output}/counts", f"{output}/checkpoint", "per_object", available_now)
