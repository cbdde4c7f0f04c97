"""Object-text jobs checked against the plain-Python rules on every objects row."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import plain_text as P
from wordlake.plans import published, store, words


def _objects(tables: str) -> pd.DataFrame:
    o = pd.read_parquet(f"{tables}/objects.parquet")
    o["text"] = [P.object_text(n, bytes(c)) for n, c in zip(o["name"], o["content"])]
    return o


def _newest(o: pd.DataFrame) -> pd.DataFrame:
    idx = o.groupby(["bucket", "name"])["generation"].idxmax()
    return o.loc[idx]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, sf001, odd):
    tables = sf001 if request.param == "sf0.01" else odd
    return tables, _objects(tables)


def test_corpus_counts(spark, case):
    tables, o = case
    want = Counter(w for t in o.text for w in P.normalized_tokens(t))
    got = {r.word: r["count"] for r in words.wordcount_corpus(spark, tables).collect()}
    assert got == dict(want)
    want_raw = Counter(w for t in o.text for w in P.raw_tokens(t))
    got_raw = {r.word: r["count"] for r in words.raw_wordcount_corpus(spark, tables).collect()}
    assert got_raw == dict(want_raw)


def test_per_object_counts_sum_to_corpus(spark, case):
    tables, o = case
    want = Counter()
    for i, t in zip(o.id, o.text):
        for w in P.normalized_tokens(t):
            want[(i, w)] += 1
    got = {(r.id, r.word): r["count"] for r in words.wordcount_per_object(spark, tables).collect()}
    assert got == dict(want)


def test_tokens_in_order(spark, case):
    tables, o = case
    want = {(i, n + 1, tok) for i, t in zip(o.id, o.text) for n, tok in enumerate(P.raw_tokens(t))}
    got = {(r.id, r.pos, r.token) for r in words.raw_tokens(spark, tables).collect()}
    assert got == want
    want = {(i, n + 1, tok) for i, t in zip(o.id, o.text) for n, tok in enumerate(P.normalized_tokens(t))}
    got = {(r.id, r.pos, r.token) for r in words.normalized_tokens(spark, tables).collect()}
    assert got == want


def test_token_totals(spark, case):
    tables, o = case
    want = {
        i: (len(P.normalized_tokens(t)), len(P.raw_tokens(t)), len(set(P.normalized_tokens(t))))
        for i, t in zip(o.id, o.text)
    }
    got = {
        r.id: (r.normalized_tokens, r.raw_tokens, r.distinct_words)
        for r in words.token_totals_per_object(spark, tables).collect()
    }
    assert got == want


def test_lines_and_stats(spark, case):
    tables, o = case
    want = {(i, n + 1, line) for i, t in zip(o.id, o.text) for n, line in enumerate(P.split_lines(t))}
    got = {(r.id, r.line_no, r.line) for r in words.object_lines(spark, tables).collect()}
    assert got == want
    want_stats = {}
    for i, t in zip(o.id, o.text):
        ls = P.split_lines(t)
        want_stats[i] = (len(ls), sum(1 for x in ls if x == ""), max((len(x) for x in ls), default=0), len(t or ""))
    got_stats = {
        r.id: (r.lines, r.empty_lines, r.max_line_chars, r.chars)
        for r in words.object_line_stats(spark, tables).collect()
    }
    assert got_stats == want_stats


def test_normalize_lines(spark, case):
    tables, o = case
    want = {(i, n + 1, P.normalize(x)) for i, t in zip(o.id, o.text) for n, x in enumerate(P.split_lines(t))}
    got = {(r.id, r.line_no, r.normalized) for r in words.normalize_lines(spark, tables).collect()}
    assert got == want


def test_current_content_jobs(spark, case):
    tables, o = case
    cur = _newest(o)
    want = Counter(w for t in cur.text for w in P.normalized_tokens(t))
    got = {r.word: r["count"] for r in words.wordcount_current_objects(spark, tables).collect()}
    assert got == dict(want)
    per_bucket = Counter((b, w) for b, t in zip(cur.bucket, cur.text) for w in P.normalized_tokens(t))
    got = {(r.bucket, r.word): r["count"] for r in words.wordcount_per_bucket(spark, tables).collect()}
    assert got == dict(per_bucket)
    presence = Counter(w for t in cur.text for w in set(P.normalized_tokens(t)))
    got = {r.word: (r.objects, r.tokens) for r in words.word_object_frequency(spark, tables).collect()}
    assert got == {w: (presence[w], want[w]) for w in want}


def test_rankings(spark, case):
    tables, o = case
    counts = Counter(w for t in o.text for w in P.normalized_tokens(t))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r["rank"], r.word, r["count"]) for r in words.top_words(spark, tables).orderBy("rank").collect()]
    assert got == [(n + 1, w, c) for n, (w, c) in enumerate(ranked)]
    cur = _newest(o)
    per_bucket = Counter((b, w) for b, t in zip(cur.bucket, cur.text) for w in P.normalized_tokens(t))
    want = set()
    for b in set(cur.bucket):
        items = sorted(((w, c) for (bb, w), c in per_bucket.items() if bb == b),
                       key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
        want |= {(b, n + 1, w, c) for n, (w, c) in enumerate(items)}
    got = {(r.bucket, r["rank"], r.word, r["count"]) for r in words.top_words_per_bucket(spark, tables).collect()}
    assert got == want


def test_raw_forms_and_vanishing(spark, case):
    tables, o = case
    raw = Counter(w for t in o.text for w in P.raw_tokens(t))
    forms = {}
    vanish = {}
    for r, c in raw.items():
        n = P.normalized_tokens(r)
        if len(n) == 1:
            forms[(n[0], r)] = c
        elif not n:
            vanish[r] = c
    got = {(x.word, x.raw): x["count"] for x in words.raw_forms_per_word(spark, tables).collect()}
    assert got == forms
    got = {x.raw: x["count"] for x in words.vanishing_tokens(spark, tables).collect()}
    assert got == vanish


def test_first_seen_and_daily_volume(spark, case):
    tables, o = case
    first = {}
    for i, ts, t in zip(o.id, o.time_created, o.text):
        for w in set(P.normalized_tokens(t)):
            key = (ts, i.encode("utf-8"))
            if w not in first or key < first[w][0]:
                first[w] = (key, i)
    got = {r.word: r.first_id for r in words.word_first_seen(spark, tables).collect()}
    assert got == {w: v[1] for w, v in first.items()}
    o = o.assign(day=o.time_created.dt.tz_convert("UTC").dt.date)
    want = {}
    for (b, d), g in o.groupby(["bucket", "day"]):
        want[(b, d)] = (
            len(g), int(g["size"].sum()),
            sum(len(P.normalized_tokens(t)) for t in g.text), sum(len(P.raw_tokens(t)) for t in g.text),
        )
    got = {
        (r.bucket, r.day): (r.versions, r.bytes, r.normalized_tokens, r.raw_tokens)
        for r in words.daily_token_volume(spark, tables).collect()
    }
    assert got == want


def test_approximate_jobs_within_bounds(spark, case):
    tables, o = case
    counts = Counter(w for t in o.text for w in P.normalized_tokens(t))
    total = sum(counts.values())
    got = {r.word: r.est_count for r in words.approx_top_words(spark, tables).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0009 * total and abs(c - counts[w]) <= 0.0001 * total for w, c in got.items())
    cur = _newest(o)
    exact = {b: len({w for t in g.text for w in P.normalized_tokens(t)}) for b, g in cur.groupby("bucket")}
    got = {r.bucket: r.distinct_words for r in words.approx_distinct_words_per_bucket(spark, tables).collect()}
    assert set(exact) == set(got)
    assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] for b in got)


def test_size_quantiles_within_rank_bounds(spark, case):
    tables, o = case
    cur = _newest(o)
    got = {r.bucket: r for r in store.approx_object_size_quantiles(spark, tables).collect()}
    for b, g in cur.groupby("bucket"):
        sizes = sorted(g["size"])
        n = len(sizes)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = -(-q * n // 1)
            ranks = [k + 1 for k, s in enumerate(sizes) if s == got[b][col]]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_bucket_lines_and_validation(spark, case):
    tables, o = case
    cur = _newest(o[o.bucket == "lake-inbound-4q7x"])
    visible = cur[~cur.name.str.contains(r"(?:^|/)[_.]", regex=True)]
    want = Counter((n, line) for n, t in zip(visible.name, visible.text) for line in P.split_lines(t))
    got = Counter((r.name, r.line) for r in store.bucket_lines(spark, tables).collect())
    assert got == want
    statuses = {r.id: r.status for r in store.text_object_validation(spark, tables).collect()}
    for i, n, c, size in zip(o.id, o.name, o.content, o["size"]):
        data = bytes(c)
        if size == 0:
            assert statuses[i] == "empty"
            continue
        if n.endswith(".gz"):
            data = __import__("gzip").decompress(data)
        try:
            data.decode("utf-8")
            assert statuses[i] == "ok"
        except UnicodeDecodeError:
            assert statuses[i] == "invalid_utf8"


def test_published_csv_and_tsv(spark, sf001, tmp_path):
    o = _objects(sf001)
    cur = _newest(o)
    row = cur[(cur.bucket == "lake-inbound-4q7x") & (cur.name == "incoming/current.txt")].iloc[0]
    out = str(tmp_path / "csv")
    got = published.count_object_to_csv(spark, sf001, ["gs://lake-inbound-4q7x/incoming/current.txt", out])
    assert {r.word: r["count"] for r in got.collect()} == dict(Counter(P.normalized_tokens(row.text)))
    parts = [p for p in (tmp_path / "csv").iterdir() if not p.name.startswith((".", "_"))]
    assert len(parts) == 1 and parts[0].read_text(encoding="utf-8").startswith("word,count\n")
    assert not (tmp_path / "csv" / "_SUCCESS").exists()
    arch = cur[(cur.bucket == "lake-archive-4q7x") & ~cur.name.str.contains(r"(?:^|/)[_.]", regex=True)]
    tsv = str(tmp_path / "tsv")
    got = published.count_bucket_to_tsv(spark, sf001, "lake-archive-4q7x", tsv)
    assert {r.word: r["count"] for r in got.collect()} == dict(Counter(w for t in arch.text for w in P.raw_tokens(t)))
    lines = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "tsv").glob("part-*"))).split("\n")[:-1]
    keys = [line.rsplit("\t", 1)[0] for line in lines]
    assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))
    with pytest.raises(Exception):
        published.count_bucket_to_tsv(spark, sf001, "lake-archive-4q7x", tsv)


def test_word_churn_between_versions(spark, case):
    tables, o = case
    want = {}
    for (b, n), g in o.sort_values("generation").groupby(["bucket", "name"]):
        before, prev_gen = set(), None
        for r in g.itertuples():
            now = set(P.normalized_tokens(r.text))
            want[(b, n, r.generation)] = (prev_gen, len(now - before), len(before - now))
            before, prev_gen = now, r.generation
    got = {
        (r.bucket, r.name, r.generation): (r.previous_generation, r.words_added, r.words_removed)
        for r in words.word_churn_between_versions(spark, tables).collect()
    }
    assert got == want


def test_validation_marks_and_line_endings(spark, case):
    import gzip
    import zlib

    tables, o = case
    got = {r.id: (r.has_bom, r.line_ending) for r in store.text_object_validation(spark, tables).collect()}
    for i, n, c, size in zip(o.id, o.name, o.content, o["size"]):
        data = bytes(c)
        if n.endswith(".gz"):
            try:
                data = gzip.decompress(data)
            except (OSError, EOFError, zlib.error):
                data = None
        if size == 0 or data is None:
            assert got[i] == (False, None)
            continue
        text = P.object_text(n, bytes(c))
        crlf = text.count("\r\n")
        kinds = [k for k, v in (("CRLF", crlf), ("CR", text.count("\r") - crlf), ("LF", text.count("\n") - crlf)) if v]
        ending = "none" if not kinds else kinds[0] if len(kinds) == 1 else "mixed"
        assert got[i] == (data.startswith(b"\xef\xbb\xbf"), ending), i


def test_first_version_of_a_word_is_found_without_sorting_its_occurrences(spark, tmp_path):
    rows = [("b", 2, "old new"), ("a", 2, "new"), ("c", 1, "old"), ("a", 3, "old new late"), ("c", 1, "old")]
    objects = spark.createDataFrame([(i, i, t, x.encode()) for i, t, x in rows], "id string, name string, t long, content binary")
    objects = objects.select("id", "name", F.timestamp_seconds("t").alias("time_created"), "content")
    objects.write.parquet(f"{tmp_path}/objects.parquet")
    found = words.word_first_seen(spark, str(tmp_path))
    assert {(r.word, r.first_seen.second, r.first_id) for r in found.collect()} == {("old", 1, "c"), ("new", 2, "a"), ("late", 3, "a")}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
