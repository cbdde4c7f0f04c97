"""Counting jobs that publish files: one object to CSV, a whole bucket to sorted TSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.operators.counts import RAW, word_counts
from wordlake.session import fresh_dir
from wordlake.sinks.files import split_counts, write_csv_single, write_tsv_sorted
from wordlake.sources.files import read_text_file, read_text_folder, read_text_parts
from wordlake.sources.objects import lines, newest_versions, visible, with_text
from wordlake.sources.tables import is_directory, read_table, spread
from wordlake.streaming.arrivals import read_published_csv

INBOUND_BUCKET = "lake-inbound-4q7x"
ARCHIVE_BUCKET = "lake-archive-4q7x"
SCHEME = "gs://"


def parse_object_uri(uri: str) -> tuple[str, str]:
    """Split ``gs://bucket/name`` into bucket and name (the name may contain '/')."""
    if not uri.startswith(SCHEME) or "/" not in uri[len(SCHEME):]:
        raise ValueError(f"expected {SCHEME}<bucket>/<name>, got {uri!r}")
    bucket, name = uri[len(SCHEME):].split("/", 1)
    if not bucket or not name:
        raise ValueError(f"expected {SCHEME}<bucket>/<name>, got {uri!r}")
    return bucket, name


def check_output_outside(input_uri: str, output: str) -> None:
    """Refuse an output folder equal to or inside the input."""
    source = input_uri.rstrip("/")
    target = output.rstrip("/")
    if target == source or target.startswith(source + "/"):
        raise ValueError(f"output folder {output!r} lies inside the input {input_uri!r}")


def count_object_to_csv(spark: SparkSession, tables: str, args: Sequence[str]) -> DataFrame:
    """Count the normalized words of one stored object and publish one CSV file.

    ``args`` is exactly ``[input_uri, output_folder]``. The newest version
    of the object is read as lines and counted; the output folder is
    replaced by one CSV part with header ``word,count`` and no success
    marker (header only when there are no words). Returns the published
    counts read back.
    """
    if len(args) != 2:
        raise ValueError(f"an object URI and an output folder are needed, got {len(args)} arguments")
    input_uri, output = args
    check_output_outside(input_uri, output)
    bucket, name = parse_object_uri(input_uri)
    objects = read_table(spark, tables, "objects").select("bucket", "name", "generation", "content")
    version = newest_versions(objects.where((F.col("bucket") == bucket) & (F.col("name") == name)))
    text_lines = lines(with_text(version.select("name", "content")), "name")
    write_csv_single(word_counts(text_lines, text="line"), output)
    return read_published_csv(spark, output)


def count_text_to_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the normalized words of a text file, or of all files of a folder, into one CSV file."""
    check_output_outside(source, output)
    write_csv_single(word_counts(_text_lines(spark, source), text="value"), output)
    return read_published_csv(spark, output)


def count_text_to_tsv(spark: SparkSession, source: str, output: str, parts: int | None = None) -> DataFrame:
    """Count the raw words of a text file or folder into sorted ``word<TAB>count`` text.

    Fails if ``output`` exists.
    """
    check_output_outside(source, output)
    write_tsv_sorted(word_counts(_text_lines(spark, source), text="value", mode=RAW), output, parts)
    return read_tsv_counts(spark, output)


def _text_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_text_folder(spark, source) if is_directory(spark, source) else read_text_file(spark, source)


def wordcount_file_csv(
    spark: SparkSession, tables: str,
    input_uri: str = f"{SCHEME}{INBOUND_BUCKET}/incoming/current.txt", output: str | None = None,
) -> DataFrame:
    """The command-line count of one object, published as CSV into a fresh folder by default."""
    return count_object_to_csv(spark, tables, [input_uri, output or fresh_dir(spark, "wordcount-csv")])


def read_tsv_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read published ``word<TAB>count`` lines back, every word exactly as written."""
    return split_counts(read_text_parts(spark, folder))


def count_bucket_to_tsv(
    spark: SparkSession, tables: str, bucket: str, output: str, parts: int | None = None
) -> DataFrame:
    """Raw word count over a whole bucket, written as sorted ``word<TAB>count`` text.

    Reads the newest version of every visible name (folders recursively) as
    one data set. Fails if ``output`` exists. Returns the counts read back.
    """
    objects = read_table(spark, tables, "objects").select("bucket", "name", "generation", "content")
    current = newest_versions(spread(visible(objects.where(F.col("bucket") == bucket))))
    counts = word_counts(with_text(current.select("name", "content")), mode=RAW)
    write_tsv_sorted(counts, output, parts)
    return read_tsv_counts(spark, output)


def raw_wordcount_bucket_tsv(
    spark: SparkSession, tables: str, bucket: str = ARCHIVE_BUCKET, output: str | None = None
) -> DataFrame:
    """The classic whole-bucket raw count, published as sorted TSV into a fresh folder by default."""
    return count_bucket_to_tsv(spark, tables, bucket, output or fresh_dir(spark, "wordcount-tsv"))
