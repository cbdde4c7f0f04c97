"""Tokenizers, line framing and byte decoding on hand-made edge cases."""

from __future__ import annotations

import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_text as P
from wordlake.functions.decode import object_text
from wordlake.functions.text import normalize, split_lines, tokenize_normalized, tokenize_raw

# (text, normalized tokens, raw tokens)
CASES = [
    ("Rose rose ROSE.", ["rose", "rose", "rose"], ["Rose", "rose", "ROSE."]),
    ("don't re-run a_b 3.14", ["dont", "rerun", "ab", "314"], ["don't", "re-run", "a_b", "3.14"]),
    ("“It’s” ‘a’—b", ["its", "ab"], ["“It’s”", "‘a’—b"]),
    ("¿Qué? a–b «c»…", ["¿qué", "a–b", "«c»…"], ["¿Qué?", "a–b", "«c»…"]),
    ("--- | !!!", [], ["---", "|", "!!!"]),
    ("  a\t\tb  ", ["a", "b"], ["a", "b"]),
    ("a\u00a0b c\u3000d", ["a", "b", "c", "d"], ["a\u00a0b", "c\u3000d"]),
    ("ΟΔΟΣ-Α", ["οδοςα"], ["ΟΔΟΣ-Α"]),
    ("Straße STRASSE", ["straße", "strasse"], ["Straße", "STRASSE"]),
    ("a\u00a0b c\u3000d", ["a", "b", "c", "d"], ["a\u00a0b", "c\u3000d"]),
    ("a\u200bb", ["a\u200bb"], ["a\u200bb"]),
    ("", [], []),
    (None, [], []),
]


def test_tokenizers_on_fixed_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "text string")
    rows = df.select(
        F.coalesce(tokenize_normalized("text"), F.array().cast("array<string>")).alias("n"),
        F.coalesce(tokenize_raw("text"), F.array().cast("array<string>")).alias("r"),
    ).collect()
    for (text, norm, raw), row in zip(CASES, rows):
        assert row.n == norm, text
        assert row.r == raw, text


def test_lowercase_keeps_special_letters(spark):
    row = spark.createDataFrame([("İ ΟΔΟΣ Straße",)], "t string").select(normalize("t").alias("n")).first()
    assert row.n == "i̇ οδος straße"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=20))
def test_tokenizers_agree_with_plain_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(tokenize_normalized("text").alias("n"), tokenize_raw("text").alias("r")).collect()
    for text, row in zip(texts, rows):
        assert row.n == P.normalized_tokens(text)
        assert row.r == P.raw_tokens(text)


def test_line_framing_from_bytes(spark):
    data = b"\xef\xbb\xbfA\r\nB\rC\n\nD\xff E"
    df = spark.createDataFrame([("f.txt", bytearray(data))], "name string, content binary")
    row = df.select(split_lines(object_text(F.col("content"), F.col("name"))).alias("l")).first()
    assert row.l == ["A", "B", "C", "", "D� E"]


@pytest.mark.parametrize(
    "text, lines",
    [("", []), ("\n", [""]), ("a", ["a"]), ("a\n", ["a"]), ("a\r\n\r\nb\r", ["a", "", "b"]), ("a b", ["a b"])],
)
def test_final_line_ending_starts_no_line(spark, text, lines):
    row = spark.createDataFrame([(text,)], "t string").select(split_lines("t").alias("l")).first()
    assert row.l == lines


def test_gzip_objects_are_decompressed_and_damaged_ones_give_null(spark):
    good = gzip.compress("﻿Hello World".encode())
    rows = [("a.txt.gz", bytearray(good)), ("b.txt.gz", bytearray(good[:-5])), ("c.txt", bytearray(good[:4]))]
    df = spark.createDataFrame(rows, "name string, content binary")
    got = [r.t for r in df.select(object_text(F.col("content"), F.col("name")).alias("t")).collect()]
    assert got[0] == "Hello World"
    assert got[1] is None
    assert got[2] == P.object_text("c.txt", good[:4])


def test_object_event_audit(spark):
    import datetime as dt

    from wordlake.operators.events import object_event_audit

    # A made-up object event with two missing fields.
    ts = dt.datetime(2026, 11, 1, 12, 30, 5)
    df = spark.createDataFrame(
        [("7", "object.finalize", None, "src7.txt", None, ts, ts)],
        "event_id string, event_type string, bucket string, name string, metageneration string, "
        "time_created timestamp_ntz, updated timestamp_ntz",
    )
    got = [r.message for r in object_event_audit(df).orderBy("pos").collect()]
    assert got == [
        "Event: 7", "Event Type: object.finalize", "Bucket: null", "File: src7.txt",
        "Metageneration: null", "Created: 2026-11-01 12:30:05", "Updated: 2026-11-01 12:30:05",
    ]
