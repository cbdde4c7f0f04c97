"""Command-line jobs.

``python -m wordlake.cli wordcount --tables DIR <input object URI> <output folder>``
counts the normalized words of one stored object into one CSV file.

``python -m wordlake.cli wordcount-raw --tables DIR <bucket> <output folder>``
writes the raw word count of a whole bucket as sorted tab-separated text.

``python -m wordlake.cli wordcount-text <file or folder> <output folder>`` and
``wordcount-text-raw`` do the same for text files.

``wordcount-each <folder> <output folder>`` counts every text file on its own, and
``wordcount-watch`` keeps counting files as they arrive in the folder.

``upload <file or folder> <store> <bucket> [name]`` stores files in a table of
objects, ``upload-if-absent`` only those whose name is free.

Each job prints where its result is.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wordlake.plans.files import IF_ABSENT, REPLACE, count_each_file, upload_files, watch_and_count
from wordlake.plans.published import (
    count_bucket_to_tsv,
    count_object_to_csv,
    count_text_to_csv,
    count_text_to_tsv,
)

# Jobs with the arguments they take; those in brackets may be left out.
JOBS = {
    "wordcount": "<object URI> <output folder>",
    "wordcount-raw": "<bucket> <output folder>",
    "wordcount-text": "<file or folder> <output folder>",
    "wordcount-text-raw": "<file or folder> <output folder>",
    "wordcount-each": "<folder> <output folder>",
    "wordcount-watch": "<folder> <output folder>",
    "upload": "<file or folder> <store> <bucket> [name]",
    "upload-if-absent": "<file or folder> <store> <bucket> [name]",
}
ON_TABLES = ("wordcount", "wordcount-raw")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wordlake")
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument("--tables", help="folder holding the Parquet tables; jobs on files need none")
    parser.add_argument("args", nargs="*")
    ns = parser.parse_intermixed_args(argv)
    job, args = ns.job, ns.args
    if job in ON_TABLES and not ns.tables:
        parser.error(f"{job} needs --tables")
    most = JOBS[job].count("<") + JOBS[job].count("[")
    if job != "wordcount" and not JOBS[job].count("<") <= len(args) <= most:
        parser.error(f"{job} takes exactly these arguments: {JOBS[job]}")
    spark = SparkSession.builder.appName(f"wordlake-{job}").getOrCreate()
    if job.startswith("upload"):
        mode = REPLACE if job == "upload" else IF_ABSENT
        for row in upload_files(spark, *args[:3], mode, *args[3:]).orderBy("name").toLocalIterator():
            print(f"{row['name']} {row['status']}: {row['destination']}")
        return 0
    if job == "wordcount-each":
        for row in count_each_file(spark, *args).orderBy("file").toLocalIterator():
            print(row["message"])
        return 0
    if job == "wordcount-watch":
        query = watch_and_count(spark, *args)
        print(f"Results are saved to {args[1]}/counts", flush=True)
        query.awaitTermination()
        return 0
    if job == "wordcount":
        count_object_to_csv(spark, ns.tables, args)
    elif job == "wordcount-raw":
        count_bucket_to_tsv(spark, ns.tables, *args)
    else:
        count = {"wordcount-text": count_text_to_csv, "wordcount-text-raw": count_text_to_tsv}[job]
        count(spark, *args)
    print(f"Result is saved to {args[1]}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
