"""The kept table of newest versions, and jobs that read it."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from tests import plain_text as P
from tests.compare import assert_same, normalize
from tests.test_streams import BUCKET, FIRST, SECOND, stage, version
from wordlake.operators import joins
from wordlake.plans import words
from wordlake.sinks.current import folders, put_newest, read_current
from wordlake.streaming.current import CURRENT_COLUMNS, current_objects_stream

NEWEST_SQL = f"""
SELECT {', '.join(CURRENT_COLUMNS)} FROM objects o
WHERE generation = (SELECT max(generation) FROM objects n WHERE n.bucket = o.bucket AND n.name = o.name)
"""


def contents(table):
    return {r.name: (r.generation, bytes(r.content).decode()) for r in table.collect()}


def test_table_holds_the_newest_version_of_every_object(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(current_objects_stream(spark, tables), tables, NEWEST_SQL)


def test_restarts_take_up_new_versions_and_late_ones_change_nothing(spark, tmp_path):
    tables, root = str(tmp_path / "t"), str(tmp_path / "run")
    stage(spark, tables, 0, FIRST)
    assert contents(current_objects_stream(spark, tables, root)) == {"1.txt": (10, "a a"), "2.txt": (20, "b")}
    stage(spark, tables, 1, [*SECOND, version("2.txt", 7, "late", 9)])
    want = {"1.txt": (30, "c"), "2.txt": (20, "b"), "3.txt": (5, "old Old")}
    assert contents(current_objects_stream(spark, tables, root)) == want
    before = folders(spark, f"{root}/table")
    put_newest(spark.read.parquet(f"{tables}/objects.parquet").select(*CURRENT_COLUMNS), f"{root}/table")
    assert folders(spark, f"{root}/table") == before


def test_an_update_writes_only_its_folders_and_older_readers_keep_theirs(spark, tmp_path):
    tables, root = str(tmp_path / "t"), str(tmp_path / "current")
    stage(spark, tables, 0, [version(f"{i}.txt", 1, f"text {i}", 0) for i in range(40)])
    rows = spark.read.parquet(f"{tables}/objects.parquet")
    put_newest(rows, root, parts=8)
    before, reader = folders(spark, root), read_current(spark, root)
    stage(spark, str(tmp_path / "u"), 0, [version("5.txt", 2, "new", 1), version("5.txt", 2, "new", 1)])
    put_newest(spark.read.parquet(str(tmp_path / "u" / "objects.parquet")), root)
    after = folders(spark, root)
    assert sum(before[part] != after[part] for part in after) == 1
    assert contents(reader)["5.txt"] == (1, "text 5")
    assert contents(read_current(spark, root)) == contents(reader) | {"5.txt": (2, "new")}
    one = read_current(spark, root, rows.where("name = '5.txt'"))
    assert {os.path.dirname(f).rsplit("/", 1)[1] for f in one.inputFiles()} == {
        folder.rsplit("/", 1)[1] for part, folder in after.items() if before[part] != folder
    }


def test_jobs_on_the_kept_table_shuffle_no_content(spark, sf001, monkeypatch):
    monkeypatch.setattr(joins.broadcast_if_small, "__defaults__", (0, 0))
    current = current_objects_stream(spark, sf001)
    monkeypatch.setattr("wordlake.sources.tables.spread.__defaults__", (0,))
    for job in (words.wordcount_current_objects, words.wordcount_per_bucket, words.word_object_frequency):
        counts = job(spark, sf001, current=current)
        plan = counts._jdf.queryExecution().executedPlan().toString()
        exchanges = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
        assert exchanges and not any("content" in e or "name" in e for e in exchanges)
        assert "Join" not in plan
        assert normalize(counts.collect()) == normalize(job(spark, sf001).collect())


def newest_texts(tables: str) -> dict:
    import pandas as pd

    o = pd.read_parquet(f"{tables}/objects.parquet").sort_values("generation")
    return {(b, n): P.object_text(n, bytes(c)) for b, n, c in zip(o.bucket, o["name"], o.content)}


def test_matches_of_a_pattern(spark, sf001, odd):
    for tables in (sf001, odd):
        found = {key: re.findall(r"(?:[hH][tT][tT][pP][sS]?)://[^ \t\n\r\f]+", text or "") for key, text in newest_texts(tables).items()}
        count = Counter(m for each in found.values() for m in each)
        objects = Counter(m for each in found.values() for m in set(each))
        got = {r.match: (r["count"], r.objects) for r in words.pattern_matches(spark, tables).collect()}
        assert got == {m: (count[m], objects[m]) for m in count}


def test_words_that_follow_words(spark, sf001, odd):
    for tables in (sf001, odd):
        pairs = Counter()
        for text in newest_texts(tables).values():
            for line in P.split_lines(text):
                tokens = P.normalized_tokens(line)
                pairs.update(zip(tokens, tokens[1:]))
        starts = Counter()
        for (word, _), n in pairs.items():
            starts[word] += n
        got = {(r.word, r.next_word): (r["count"], r.share) for r in words.next_words(spark, tables).collect()}
        assert {k: n for k, (n, _) in got.items()} == dict(pairs)
        assert all(math.isclose(share, n / starts[word]) for (word, _), (n, share) in got.items())


def test_a_batch_of_uploads_reads_only_the_folders_of_its_names(spark, tmp_path, monkeypatch):
    from wordlake.sinks.current import put
    from wordlake.streaming import uploads

    root, stored = str(tmp_path / "run"), str(tmp_path / "stored")
    names = spark.createDataFrame([(BUCKET, f"{i}.txt") for i in range(60)], "bucket string, name string")
    put(names, stored, parts=8)
    read = []

    def watched(session, table, wanted):
        found = read_current(session, table, wanted)
        read.append(0 if found is None else len({os.path.dirname(f) for f in found.inputFiles()}))
        return found

    monkeypatch.setattr(uploads, "read_current", watched)
    schema = "upload_id long, bucket string, name string, requested_at timestamp, size long, content binary"
    rows = [(1, BUCKET, "5.txt", None, 1, b"a"), (2, BUCKET, "free.txt", None, 1, b"b")]
    requests = spark.createDataFrame(rows, schema)
    decide = uploads.UploadDecider(root, lambda: requests, lambda wanted: watched(spark, stored, wanted))
    keys = requests.select("upload_id", "bucket", "name", "requested_at")
    for epoch, want in [(0, {1: "rejected", 2: "accepted"})] * 2 + [(1, {1: "rejected", 2: "rejected"})]:
        decide(keys, epoch)
        statuses = decide.statuses.read(spark).where(f"epoch = {epoch}").collect()
        assert {r.upload_id: r.status for r in statuses} == want
    assert max(read) <= 2
