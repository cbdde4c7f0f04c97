"""Notification payload decoding on malformed and oddly typed JSON."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordlake.functions.payload import decode_payload, parse_object
from wordlake.operators.events import quarantine_reason

# Made-up notification payloads for the test.
PAYLOADS = [
    ('{"bucket":"b","name":"n","generation":"12","metageneration":3,"size":"7",'
     '"timeCreated":"2026-10-01T07:22:05.0425Z","updated":"2026-10-01T07:22:05+00:00"}', "ok"),
    ('{"bucket":"b","name":"caf\\u00e9 [1].txt","generation":12.5,"size":"1e3",'
     '"timeCreated":"2026-10-01 07:22:05Z","updated":"2026-13-01T00:00:00Z"}', "ok"),
    ('{"bucket":"b","name":"n"} trailing', "not_json"),
    ('[{"bucket":"b","name":"n"}]', "not_json"),
    ("null", "not_json"),
    ("", "not_json"),
    ('{"bucket": "lake-in', "not_json"),
    ('{"bucket":5,"name":"n"}', "missing_bucket"),
    ('{"bucket":"b","name":null}', "missing_name"),
    (None, "null_data"),
]


def test_decoding_and_quarantine(spark):
    df = spark.createDataFrame([(n, d) for n, (d, _) in enumerate(PAYLOADS)], "n int, data string")
    reasons = df.select("n", quarantine_reason(F.col("data"), parse_object(F.col("data"))).alias("reason"))
    rows = decode_payload(df, ["n"]).join(reasons, "n").orderBy("n").collect()
    assert [r.reason or "ok" for r in rows] == [want for _, want in PAYLOADS]
    first, second = rows[0], rows[1]
    assert (first.bucket, first.name, first.generation, first.metageneration, first.size) == ("b", "n", 12, 3, 7)
    utc = dt.timezone.utc
    assert first.time_created.replace(tzinfo=utc) == dt.datetime(2026, 10, 1, 7, 22, 5, 42500, tzinfo=utc)
    assert first.updated.replace(tzinfo=utc) == dt.datetime(2026, 10, 1, 7, 22, 5, tzinfo=utc)
    assert second.name == "café [1].txt"
    assert (second.generation, second.size, second.time_created, second.updated) == (None, None, None, None)
    assert all(r.bucket is None for r in rows[2:7])


def test_minimal_payload_and_its_uri(spark):
    from wordlake.operators.events import decode, with_uri

    # A made-up notification carrying only the two keys a trigger needs.
    df = spark.createDataFrame(
        [("1", "object.finalize", None, None, '{"bucket":"input","name":"rose.txt"}')],
        "event_id string, event_type string, event_time timestamp, delivered_at timestamp, data string",
    )
    row = with_uri(decode(df)).first()
    assert (row.bucket, row.name, row.uri) == ("input", "rose.txt", "gs://input/rose.txt")
    assert (row.generation, row.metageneration, row.size, row.time_created, row.updated) == (None,) * 5


def test_audit_of_a_sparse_event(spark):
    import datetime as dt

    from wordlake.operators.events import notification_audit

    # A made-up delivery that sets only the object name and the event type.
    at = dt.datetime(2026, 11, 1, 12, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("e1", "google.storage.object.finalize", None, at, '{"name":"foo.txt"}')],
        "event_id string, event_type string, event_time timestamp, delivered_at timestamp, data string",
    )
    messages = [r.message for r in notification_audit(df).orderBy("pos").collect()]
    assert len(messages) == 7
    assert messages[3] == "File: foo.txt"
    assert messages[2] == "Bucket: null"
    assert messages[1] == "Event Type: google.storage.object.finalize"


_TIMES = [
    "2026-10-01T07:22:05Z", "2026-10-01T07:22:05.5Z", "2026-10-01T07:22:05.123456+00:00",
    "2026-10-01 07:22:05Z", "2026-10-01T07:22:05", "2026-13-01T00:00:00Z", "2026-10-01T07:22:05.1234567Z",
    "2026-10-01T07:22:05+01:00", "yesterday",
]
_VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8),
    st.from_regex(r"-?[0-9]{1,20}", fullmatch=True), st.sampled_from(_TIMES),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)
_KEYS = ["bucket", "name", "generation", "metageneration", "contentType", "size", "timeCreated", "updated"]


def _expected(obj: dict) -> tuple:
    import re
    from datetime import datetime, timezone

    def string(v):
        return v if isinstance(v, str) else None

    def integer(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v if -(2**63) <= v < 2**63 else None
        if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63:
            return int(v)
        return None

    def time(v):
        if not isinstance(v, str):
            return None
        pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)"
        if not re.fullmatch(pattern, v):
            return None
        try:
            return datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(timezone.utc)
        except ValueError:
            return None

    g = obj.get
    return (
        string(g("bucket")), string(g("name")), integer(g("generation")), integer(g("metageneration")),
        string(g("contentType")), integer(g("size")), time(g("timeCreated")), time(g("updated")),
    )


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(_KEYS), _VALUES), min_size=1, max_size=12),
       st.booleans())
def test_decoding_follows_the_json_types(spark, objects, ascii_only):
    import datetime as dt
    import json

    rows = [(n, json.dumps(o, ensure_ascii=ascii_only)) for n, o in enumerate(objects)]
    df = spark.createDataFrame(rows, "n int, data string")
    got = decode_payload(df, ["n"]).orderBy("n").collect()
    for obj, row in zip(objects, got):
        want = _expected(obj)
        have = tuple(row)[1:]
        have = tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in have)
        assert have == want, (obj, have, want)
