"""Streaming jobs: restarts, replays and independence from batch boundaries.

Inputs are small made-up object versions written as Parquet part files;
each file is one unit of arrival for the file stream.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import types as T

from tests import plain_text as P
from tests.compare import normalize
from wordlake.plans import notifications, words
from wordlake.streaming import arrivals
from wordlake.streaming import notifications as notification_streams

BUCKET = "lake-inbound-4q7x"
OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("generation", T.LongType()),
        T.StructField("metageneration", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_encoding", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("time_created", T.TimestampType()),
        T.StructField("updated", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def version(name: str, generation: int, text: str, minute: int):
    """A made-up object version of the watched bucket."""
    ts = dt.datetime(2026, 11, 1, 12, minute, tzinfo=dt.timezone.utc)
    data = text.encode()
    return (f"{BUCKET}/{name}/{generation}", BUCKET, name, generation, 1, "text/plain", None,
            len(data), ts, ts, bytearray(data))


def stage(spark, folder, part: int, rows) -> None:
    spark.createDataFrame(rows, OBJECT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{folder}/objects.parquet"
    )


FIRST = [version("1.txt", 10, "a a", 1), version("2.txt", 20, "b", 2)]
SECOND = [version("1.txt", 30, "c", 3), version("3.txt", 5, "old Old", 0)]


def test_running_totals_survive_restart(spark, tmp_path):
    tables, root = str(tmp_path / "t"), str(tmp_path / "run")
    stage(spark, tables, 0, FIRST)
    first = {r.word: r["count"] for r in arrivals.running_word_totals(spark, tables, root=root).collect()}
    assert first == {"a": 2, "b": 1}
    stage(spark, tables, 1, SECOND)
    again = {r.word: r["count"] for r in arrivals.running_word_totals(spark, tables, root=root).collect()}
    assert again == {"a": 2, "b": 1, "c": 1, "old": 2}


def test_latest_arrival_is_not_replaced_by_an_older_one(spark, tmp_path):
    tables, root = str(tmp_path / "t"), str(tmp_path / "run")
    stage(spark, tables, 0, FIRST)
    got = {r.word: r["count"] for r in arrivals.wordcount_arrivals_latest(spark, tables, root=root).collect()}
    assert got == {"b": 1}
    stage(spark, tables, 1, SECOND)
    got = {r.word: r["count"] for r in arrivals.wordcount_arrivals_latest(spark, tables, root=root).collect()}
    assert got == {"c": 1}
    stage(spark, tables, 2, [version("4.txt", 1, "older", 0)])
    got = {r.word: r["count"] for r in arrivals.wordcount_arrivals_latest(spark, tables, root=root).collect()}
    assert got == {"c": 1}


def test_per_object_results_are_replaced_on_rewrite(spark, tmp_path):
    tables, root = str(tmp_path / "t"), str(tmp_path / "run")
    stage(spark, tables, 0, FIRST)
    arrivals.wordcount_arrivals_per_object(spark, tables, root=root)
    stage(spark, tables, 1, SECOND + [version("2.txt", 40, "--- !!!", 4)])
    got = {(r.name, r.word): r["count"] for r in arrivals.wordcount_arrivals_per_object(spark, tables, root=root).collect()}
    assert got == {("1.txt", "c"): 1, ("3.txt", "old"): 2}


def test_raw_arrivals_keep_every_version_once(spark, tmp_path):
    tables, root = str(tmp_path / "t"), str(tmp_path / "run")
    stage(spark, tables, 0, FIRST)
    stage(spark, tables, 1, SECOND)
    got = arrivals.raw_wordcount_arrivals(spark, tables, bucket=BUCKET, root=root).collect()
    want = Counter()
    for rows in (FIRST, SECOND):
        for r in rows:
            for w in P.raw_tokens(r[-1].decode()):
                want[(r[2], r[3], w)] += 1
    assert {(r.name, r.generation, r.word): r["count"] for r in got} == dict(want)


def test_replayed_raw_batch_is_not_written_twice(spark, tmp_path):
    out = str(tmp_path / "out")
    writer = arrivals.RawCountWriter(out)
    batch = spark.createDataFrame(FIRST, OBJECT_SCHEMA).select("name", "generation", "content")
    writer(batch, 0)
    writer(batch, 0)
    got = arrivals.read_raw_counts(spark, out).collect()
    assert sorted((r.name, r.word, r["count"]) for r in got) == [("1.txt", "a", 2), ("2.txt", "b", 1)]


def test_raw_results_have_a_sorted_file_each_and_only_complete_batches_are_read(spark, tmp_path):
    out = str(tmp_path / "out")
    texts = {("a/x=1 +é.txt", 7): b"d b c a b", ("a/x=1 +é.txt", 8): b"a e", ("b", 8): b"f", ("empty", 1): b""}
    batch = spark.createDataFrame([(*key, text) for key, text in texts.items()], "name string, generation long, content binary")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "2")  # an object's lines come in several pieces
    try:
        arrivals.RawCountWriter(out)(batch, 0)
        (tmp_path / "out/batch=000000000001/name=b/generation=9").mkdir(parents=True)
        (tmp_path / "out/batch=000000000001/name=b/generation=9/part-00000.txt").write_text("half\t1\n")
        got = {(r.name, r.generation, r.word): r["count"] for r in arrivals.read_raw_counts(spark, out).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {(*key, w.decode()): n for key, text in texts.items() for w, n in Counter(text.split()).items()}
    written = tmp_path / "out/batch=000000000000/name=a%2Fx%3D1 +é.txt/generation=7"
    assert [p.read_text() for p in written.iterdir() if p.suffix == ".txt"] == ["a\t1\nb\t2\nc\t1\nd\t1\n"]


def test_notified_versions_have_a_listed_file_each(spark, sf0001, tmp_path):
    got = notification_streams.raw_wordcount_events(spark, sf0001, root=str(tmp_path)).select("name", "generation").distinct()
    listed = spark.read.parquet(f"{tmp_path}/out/batch=000000000000/_files")
    assert sorted(map(tuple, listed.select("name", "generation").collect())) == sorted(map(tuple, got.collect())) != []
    assert all((tmp_path / "out/batch=000000000000" / r.file).exists() for r in listed.collect())


def test_streams_equal_batch_jobs(spark, sf001):
    totals = arrivals.running_word_totals(spark, sf001)
    batch = words.word_counts(
        words.object_texts(spark, sf001, "bucket").where(f"bucket = '{BUCKET}'")
    )
    assert normalize(totals.collect()) == normalize(batch.select("word", "count").collect())
    audit = notification_streams.storage_event_audit(spark, sf001)
    assert normalize(audit.collect()) == normalize(notifications.event_audit_messages(spark, sf001).collect())
    state = notification_streams.object_state_stream(spark, sf001)
    assert normalize(state.collect()) == normalize(notifications.object_state_from_events(spark, sf001).collect())


def test_batch_state_merge_is_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path / "state")
    once = notifications.object_state_from_events(spark, sf001, state=root).collect()
    twice = notifications.object_state_from_events(spark, sf001, state=root).collect()
    assert normalize(once) == normalize(twice)


def _notified_versions(tables: str, bucket: str):
    import json

    import pandas as pd

    n = pd.read_parquet(f"{tables}/notifications.parquet")
    keys = set()
    for t, d in zip(n.event_type, n.data):
        if t != "object.finalize" or d is None:
            continue
        try:
            j = json.loads(d)
        except ValueError:
            continue
        if not isinstance(j, dict) or j.get("bucket") != bucket or not isinstance(j.get("name"), str):
            continue
        g = j.get("generation")
        if isinstance(g, str) and g.lstrip("-").isdigit():
            g = int(g)
        if isinstance(g, int):
            keys.add((j["name"], g))
    o = pd.read_parquet(f"{tables}/objects.parquet")
    o = o[o.bucket == bucket]
    return o[[(a, b) in keys for a, b in zip(o.name, o.generation)]]


def test_event_driven_counts_match_the_notified_versions(spark, sf001):
    matched = _notified_versions(sf001, BUCKET)
    texts = {(r.name, r.generation): P.object_text(r.name, bytes(r.content)) for r in matched.itertuples()}
    newest = matched.loc[matched.groupby("name")["generation"].idxmax()]
    want = Counter()
    for r in newest.itertuples():
        for w in P.normalized_tokens(texts[(r.name, r.generation)]):
            want[(r.name, w)] += 1
    got = notification_streams.wordcount_events_per_object(spark, sf001).collect()
    assert {(r.name, r.word): r["count"] for r in got} == dict(want)
    top = matched.loc[matched["generation"].idxmax()]
    want_latest = Counter(P.normalized_tokens(texts[(top["name"], top["generation"])]))
    got = notification_streams.wordcount_events_latest(spark, sf001).collect()
    assert {r.word: r["count"] for r in got} == dict(want_latest)
    archive = _notified_versions(sf001, "lake-archive-4q7x")
    want_raw = Counter()
    for r in archive.itertuples():
        for w in P.raw_tokens(P.object_text(r.name, bytes(r.content))):
            want_raw[(r.name, r.generation, w)] += 1
    got = notification_streams.raw_wordcount_events(spark, sf001).collect()
    assert {(r.name, r.generation, r.word): r["count"] for r in got} == dict(want_raw)


def test_arrival_jobs_on_the_store(spark, sf001):
    import pandas as pd

    o = pd.read_parquet(f"{sf001}/objects.parquet")
    o = o[o.bucket == BUCKET]
    top = o.sort_values(["time_created", "generation"]).iloc[-1]
    want = Counter(P.normalized_tokens(P.object_text(top["name"], bytes(top["content"]))))
    got = arrivals.wordcount_arrivals_latest(spark, sf001).collect()
    assert {r.word: r["count"] for r in got} == dict(want)
    newest = o.loc[o.groupby("name")["generation"].idxmax()]
    want = Counter()
    for r in newest.itertuples():
        for w in P.normalized_tokens(P.object_text(r.name, bytes(r.content))):
            want[(r.name, w)] += 1
    got = arrivals.wordcount_arrivals_per_object(spark, sf001).collect()
    assert {(r.name, r.word): r["count"] for r in got} == dict(want)
    lines = arrivals.object_arrival_stream(spark, sf001).collect()
    want_lines = {
        (f"gs://{BUCKET}/{r.name}", r.generation, n + 1, line)
        for r in o.itertuples()
        for n, line in enumerate(P.split_lines(P.object_text(r.name, bytes(r.content))))
    }
    assert {(r.file, r.generation, r.line_no, r.line) for r in lines} == want_lines


def test_if_absent_stream_matches_the_batch_decision(spark, sf001):
    from wordlake.plans import uploads as upload_jobs
    from wordlake.streaming import uploads as upload_streams

    streamed = upload_streams.upload_if_absent_stream(spark, sf001).collect()
    batch = upload_jobs.upload_if_absent(spark, sf001).collect()
    assert normalize(streamed) == normalize(batch)


def test_keyed_changes_compact_without_changing_the_view(spark, tmp_path):
    from wordlake.streaming.common import KeyedChanges

    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    changes = KeyedChanges(str(tmp_path / "log"), schema, ["word"], compact_every=2)
    want = {}
    for epoch in range(6):
        update = {f"w{epoch % 3}": epoch + 1, f"v{epoch}": 1}
        batch = spark.createDataFrame(list(update.items()), schema)
        changes(batch, epoch)
        changes(batch, epoch)
        want.update(update)
        assert {r.word: r["count"] for r in changes.table(spark).collect()} == want
    assert changes.log.snapshots(spark) == [2, 4]


NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("data", T.StringType()),
    ]
)


def notification(event_id: str, minute: int, delivered: int, name: str = "1.txt"):
    """A made-up finalize notification of the watched bucket."""
    ts = dt.datetime(2026, 11, 1, 12, minute, tzinfo=dt.timezone.utc)
    at = dt.datetime(2026, 11, 1, 13, delivered, tzinfo=dt.timezone.utc)
    data = f'{{"bucket":"{BUCKET}","name":"{name}","generation":"{minute}"}}'
    return (event_id, "object.finalize", ts, at, data)


def stage_notifications(spark, folder, rows) -> None:
    spark.createDataFrame(rows, NOTIFICATION_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{folder}/notifications.parquet"
    )


def test_notification_streams_skip_handled_events_after_restart(spark, tmp_path):
    tables = str(tmp_path / "t")
    stage_notifications(spark, tables, [notification("e1", 1, 1), notification("e2", 2, 2)])
    dedup_root, audit_root = str(tmp_path / "dedup"), str(tmp_path / "audit")
    first = notification_streams.notification_dedup_stream(spark, tables, root=dedup_root).collect()
    assert sorted(r.event_id for r in first) == ["e1", "e2"]
    audited = notification_streams.storage_event_audit(spark, tables, root=audit_root).count()
    assert audited == 14
    # A redelivery of e1 (later delivery time), an exact copy of e2 and a new event.
    stage_notifications(
        spark, tables, [notification("e1", 1, 30), notification("e2", 2, 2), notification("e3", 3, 3)]
    )
    again = notification_streams.notification_dedup_stream(spark, tables, root=dedup_root).collect()
    assert sorted(r.event_id for r in again) == ["e1", "e2", "e3"]
    audit = notification_streams.storage_event_audit(spark, tables, root=audit_root).collect()
    assert len(audit) == 28
    assert len({(r.event_id, r.delivered_at, r.pos) for r in audit}) == 28


def test_per_object_log_compaction_keeps_the_published_counts(spark, tmp_path):
    counter = arrivals.PerObjectCounter(str(tmp_path / "log"), compact_every=2)
    batches = [
        [version("1.txt", 10, "a a", 1)],
        [version("1.txt", 30, "c", 3), version("2.txt", 20, "b", 2)],
        [version("1.txt", 20, "older", 2)],
        [version("2.txt", 40, "--- !!!", 4)],
        [version("3.txt", 5, "x", 5)],
    ]
    for epoch, rows in enumerate(batches):
        counter(spark.createDataFrame(rows, OBJECT_SCHEMA).select("name", "generation", "content"), epoch)
    got = {(r.name, r.word): r["count"] for r in counter.published(spark).collect()}
    assert got == {("1.txt", "c"): 1, ("3.txt", "x"): 1}
    assert counter.versions.snapshots(spark) == [2, 4]


def test_state_summaries_merge_in_any_order(spark, odd):
    from pyspark.sql import functions as F

    from wordlake.operators import events as E
    from wordlake.sources.tables import read_table

    events = E.state_events(E.decode(read_table(spark, odd, "notifications")))
    cut = events.agg(F.percentile_approx(F.unix_micros("event_time"), 0.5)).first()[0]
    early = events.where(F.unix_micros("event_time") <= cut)
    late = events.where(F.unix_micros("event_time") > cut)
    whole = E.object_state(E.generation_summaries(events)).collect()
    forward = E.merge_summaries(E.generation_summaries(early), E.generation_summaries(late))
    backward = E.merge_summaries(E.generation_summaries(late), E.generation_summaries(early))
    assert normalize(E.object_state(forward).collect()) == normalize(whole)
    assert normalize(E.object_state(backward).collect()) == normalize(whole)


def test_arrival_batches_are_bounded_by_files(spark, tmp_path):
    import os

    tables, root = str(tmp_path / "t"), str(tmp_path / "run")
    for part, rows in enumerate([FIRST, SECOND, [version("4.txt", 50, "d\ne", 5)]]):
        stage(spark, tables, part, rows)
    lines = arrivals.object_arrival_stream(spark, tables, root=root, max_files_per_trigger=1).collect()
    assert sorted(n for n in os.listdir(f"{root}/checkpoint/commits") if not n.startswith(".")) == ["0", "1", "2"]
    assert sorted((r.file.rsplit("/", 1)[-1], r.generation, r.line_no, r.line) for r in lines) == [
        ("1.txt", 10, 1, "a a"), ("1.txt", 30, 1, "c"), ("2.txt", 20, 1, "b"),
        ("3.txt", 5, 1, "old Old"), ("4.txt", 50, 1, "d"), ("4.txt", 50, 2, "e"),
    ]


def made_up_upload(upload_id: int, name: str, minute: int, text: str):
    ts = dt.datetime(2026, 11, 1, 12, minute, tzinfo=dt.timezone.utc)
    return (upload_id, BUCKET, name, "x.txt", "does_not_exist", ts, len(text), bytearray(text.encode()))


def test_a_name_is_accepted_once_over_batches(spark, tmp_path):
    from wordlake.streaming import uploads as upload_streams

    tables, root = str(tmp_path / "t"), str(tmp_path / "run")
    schema = (
        "upload_id long, bucket string, name string, source_path string, precondition string, "
        "requested_at timestamp, size long, content binary"
    )
    stage(spark, tables, 0, FIRST)
    batches = [
        [made_up_upload(i, "new.txt", 50 - i, f"text {i}") for i in range(40)] + [made_up_upload(90, "1.txt", 1, "taken")],
        [made_up_upload(100 + i, "new.txt", 0, "later batch") for i in range(40)] + [made_up_upload(39, "new.txt", 11, "text 39")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tables}/uploads.parquet")
        decided = upload_streams.upload_if_absent_stream(spark, tables, root=root).collect()
        assert [r.upload_id for r in decided if r.status == "accepted"] == [39]
    assert len(decided) == 81
    stored = spark.read.parquet(f"{root}/stored").collect()
    assert [(r.name, r.upload_id, bytes(r.content)) for r in stored] == [("new.txt", 39, b"text 39")]


def test_notified_counts_follow_new_events(spark, tmp_path, monkeypatch):
    from wordlake.sources.tables import read_table

    monkeypatch.setattr("wordlake.streaming.common.PROCESSING_INTERVAL", "1 second")
    tables = str(tmp_path / "t")
    stage(spark, tables, 0, [version("1.txt", 1, "a a", 1)])
    stage_notifications(spark, tables, [notification("e1", 1, 1)])
    queries = {
        mode: notification_streams.start_notified_counts(
            notification_streams.notification_stream(spark, tables), lambda: read_table(spark, tables, "objects"),
            BUCKET, str(tmp_path / mode), str(tmp_path / f"{mode}-checkpoint"), mode,
        )
        for mode in ("latest", "per_object", "raw")
    }
    read = {
        "latest": lambda out: arrivals.read_published_csv(spark, out),
        "per_object": lambda out: arrivals.PerObjectCounter(out).published(spark),
        "raw": lambda out: arrivals.read_raw_counts(spark, out),
    }
    counts = lambda mode: sorted((r["word"], r["count"]) for r in read[mode](str(tmp_path / mode)).collect())
    try:
        for query in queries.values():
            query.processAllAvailable()
        assert {mode: counts(mode) for mode in queries} == dict.fromkeys(queries, [("a", 2)])
        stage(spark, tables, 1, [version("1.txt", 2, "b", 2)])
        stage_notifications(spark, tables, [notification("e2", 2, 2)])
        for query in queries.values():
            query.processAllAvailable()
        assert {mode: counts(mode) for mode in queries} == {
            "latest": [("b", 1)], "per_object": [("b", 1)], "raw": [("a", 2), ("b", 1)]
        }
    finally:
        for query in queries.values():
            query.stop()


def test_many_small_files_of_notifications_are_counted_at_once(spark, tmp_path):
    tables, root = str(tmp_path / "t"), tmp_path / "run"
    stage(spark, tables, 0, [version("1.txt", n, f"a a {n}", n) for n in range(1, 41)])
    told = spark.createDataFrame([notification(f"e{n}", n, n) for n in range(1, 41)], NOTIFICATION_SCHEMA)
    told.coalesce(1).repartition(40).write.parquet(f"{tables}/notifications.parquet")
    got = notification_streams.raw_wordcount_events(spark, tables, BUCKET, str(root)).collect()
    assert sorted((r.generation, r.word, r["count"]) for r in got) == sorted(
        x for n in range(1, 41) for x in [(n, "a", 2), (n, str(n), 1)]
    )
    # Each batch searches all stored objects.
    assert [p.name for p in (root / "out").iterdir()] == ["batch=000000000000"]
