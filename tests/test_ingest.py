"""Bulk uploads on a small made-up store: replace-always and store-only-if-absent."""

from __future__ import annotations

import datetime as dt

from wordlake.operators import ingest


def _ts(minute: int) -> dt.datetime:
    return dt.datetime(2026, 11, 1, 12, minute, tzinfo=dt.timezone.utc)


def test_overwrite_last_upload_wins_and_untouched_objects_stay(spark):
    stored = spark.createDataFrame(
        [("b", "a", 3, bytearray(b"old")), ("b", "c", 4, bytearray(b"keep"))],
        "bucket string, name string, size bigint, content binary",
    )
    incoming = spark.createDataFrame(
        [(1, "b", "a", _ts(1), 3, bytearray(b"new")), (2, "b", "b", _ts(2), 1, bytearray(b"1")),
         (3, "b", "b", _ts(3), 1, bytearray(b"2")), (3, "b", "b", _ts(3), 1, bytearray(b"2"))],
        "upload_id bigint, bucket string, name string, requested_at timestamp, size bigint, content binary",
    )
    got = {(r.name, r.source, bytes(r.content)) for r in ingest.overwrite(stored, incoming).collect()}
    assert got == {("a", "upload", b"new"), ("b", "upload", b"2"), ("c", "stored", b"keep")}
    replay = ingest.overwrite(ingest.overwrite(stored, incoming).drop("source", "upload_id"), incoming)
    assert {(r.name, bytes(r.content)) for r in replay.collect()} == {(n, c) for n, _, c in got}


def test_if_absent_accepts_only_the_first_request_for_a_free_name(spark):
    stored = spark.createDataFrame([("b", "a"), ("b", "c")], "bucket string, name string")
    requests = spark.createDataFrame(
        [(1, "b", "a", _ts(1)), (2, "b", "b", _ts(2)), (3, "b", "b", _ts(3)), (4, "b", "B", _ts(2))],
        "upload_id bigint, bucket string, name string, requested_at timestamp",
    )
    got = {r.upload_id: r.status for r in ingest.if_absent(stored, requests).collect()}
    assert got == {1: "rejected", 2: "accepted", 3: "rejected", 4: "accepted"}
    grown = stored.unionByName(requests.where("upload_id in (2, 4)").select("bucket", "name"))
    again = {r.upload_id: r.status for r in ingest.if_absent(grown, requests).collect()}
    assert set(again.values()) == {"rejected"}
