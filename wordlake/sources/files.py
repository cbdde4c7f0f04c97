"""Readers for text files: one file, a folder, and a partitioned folder.

Paths are taken literally: glob characters in a file name are escaped, so
``a[1].txt`` is read as that one file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.sources.tables import MAX_FILES_PER_TRIGGER, is_directory

GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so the path names exactly one file."""
    return GLOB_CHARACTERS.sub(r"\\\1", path)


def read_text_file(spark: SparkSession, uri: str) -> DataFrame:
    """Lines of one file as ``value``, empty lines kept, invalid UTF-8 replaced."""
    name = uri.rstrip("/").rsplit("/", 1)[-1]
    if name.startswith(("_", ".")):
        raise ValueError(f"{uri}: names starting with '_' or '.' are hidden from file readers")
    df = spark.read.text(escape_glob(uri))
    return df.select(F.make_valid_utf8("value").alias("value"))


def read_text_folder(spark: SparkSession, uri: str, recursive: bool = False) -> DataFrame:
    """Lines of every visible file of a folder: ``file, value``.

    ``file`` is the file's URI as Spark reports it, with special characters
    percent-encoded (a space is ``%20``).
    """
    df = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(escape_glob(uri))
    return df.select(
        F.col("_metadata.file_path").alias("file"), F.make_valid_utf8("value").alias("value")
    )


def file_name(uri: Column) -> Column:
    """The name without folders of a percent-encoded file URI, as in ``_metadata.file_path``."""
    return decoded_uri(F.element_at(F.split(uri, "/"), -1))


def decoded_uri(uri: Column) -> Column:
    """A percent-encoded URI as a plain path; a plus sign stays one."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def file_names(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """``name``, the path below ``folder`` of every visible file, empty ones included.

    Spark's readers skip empty files, but its listing of the folder has them.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(escape_glob(folder)).inputFiles()
    uris = spark.createDataFrame([(uri,) for uri in listed], "uri string")
    path = F.regexp_replace(decoded_uri(F.col("uri")), "^file:/+", "file:/")
    names = uris.select(F.substring(path, len(_below(spark, folder)) + 1, 2147483647).alias("name"))
    return names if recursive else names.where(~F.col("name").contains("/"))


def read_files(spark: SparkSession, source: str) -> DataFrame:
    """Whole files as ``name, size, content``: one file, or all visible ones below a folder.

    ``name`` is the path below the folder, or the name of the one file. A
    missing ``source`` fails. A file may have up to 2 GB.
    """
    whole = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(escape_glob(source))
    if is_directory(spark, source):
        folder, names = source, file_names(spark, source)
    else:
        folder, _, name = source.rstrip("/").rpartition("/")
        names = spark.createDataFrame([(name,)], "name string")
    name = F.substring("path", len(_below(spark, folder)) + 1, 2147483647)
    filled = whole.select(name.alias("name"), F.col("length").alias("size"), "content")
    empty = names.join(filled.select("name"), "name", "left_anti")
    return filled.union(empty.select("name", F.lit(0).cast("long"), F.lit(b"")))


def watch_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream of the text lines of files as they arrive in a folder.

    ``id, name, generation, time_created, text``: a file's URI with its time, its
    name, its time as a number and as a timestamp, and one line. Each batch takes at
    most ``max_files_per_trigger`` new files. A file is read once; if it is
    replaced later it is read again, as a newer generation. Files whose name
    starts with ``_`` or ``.`` are not seen, so a writer gives a file its real
    name only when it is complete.
    """
    lines = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(escape_glob(folder))
    time, uri = F.col("_metadata.file_modification_time"), F.col("_metadata.file_path")
    return lines.select(
        F.concat(uri, F.lit("/"), F.unix_micros(time).cast("string")).alias("id"),
        file_name(uri).alias("name"),
        F.unix_micros(time).alias("generation"),
        time.alias("time_created"),
        F.make_valid_utf8("value").alias("text"),
    )


def read_text_partitioned(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Lines of a folder partitioned by ``column``; the partition value stays a string."""
    schema = T.StructType(
        [T.StructField("value", T.StringType()), T.StructField(column, T.StringType())]
    )
    return spark.read.schema(schema).text(escape_glob(folder))


def read_text_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the part files below ``folder`` as ``path, value``, exactly as written.

    Lines end at LF. Spark's text reader would drop a byte-order mark at the
    start of a part, which here may belong to a word. Each part is read whole.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .load(escape_glob(folder))
    )
    lines = F.split(F.col("content").cast("string"), "\n")
    return files.select("path", F.explode(F.slice(lines, 1, F.size(lines) - 1)).alias("value"))


def _below(spark: SparkSession, folder: str) -> str:
    """The full path of a folder, with a slash at its end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder or ".")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/") + "/"


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Files under ``root`` whose path below it starts with ``prefix``.

    ``path, name, length, modified``; the ``binaryFile`` source is asked for
    metadata columns only, so file contents are never read.
    """
    base = _below(spark, root)
    # Only the prefix's own folder is listed, not its siblings.
    inner = prefix.rpartition("/")[0]
    folder = base + inner
    if inner and not is_directory(spark, folder):
        return spark.createDataFrame([], "path string, name string, length long, modified timestamp")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(folder))
        .select("path", "length", F.col("modificationTime").alias("modified"))
    )
    name = F.substring(F.col("path"), len(base) + 1, 2147483647)
    return files.where(F.col("path").startswith(base)).select(
        "path", name.alias("name"), "length", "modified"
    ).where(F.col("name").startswith(prefix))
