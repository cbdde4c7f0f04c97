"""Operators on documents and pages against plain statements of their rules."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from wordlake.llm import crf, jaccard, mixing, pii, quality, sharding, spotsigs, storage, warc

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def right(kind: str, found: str) -> bool:
        digits = re.sub(r"[^0-9]", "", found)
        if kind == "ip":
            return all(int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and pii.luhn(digits)
        return kind == "email" or 10 <= len(digits) <= 15

    return sorted(
        (m.start(), i, m.end())
        for i, (kind, pattern) in enumerate(PATTERNS)
        for m in re.finditer(pattern, text)
        if right(kind, m.group())
    )


def test_fixed_personal_data_matches_the_patterns(made_up_texts):
    odd = ["0" * 5_000 + "12.1.2.3", "a@b.c_d@e.f", "@x.y a@b", "1.2.3.4.5.6.7.8", "+1 2345678901+1 (23) 4567-8901", "4111-1111 1111-1111 1", "a@b.c@d.e"]
    for text in [*odd, *(t or "" for t in made_up_texts)]:
        assert pii.fixed_spans(text) == plain_spans(text), text[:80]
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_random_field_on_held_out_rows(spark, docs, no_docs):
    rows = pii.labelled_examples(spark, 1_200, seed=11).collect()
    model = crf.train([pii.sequence(r["words"]) for r in rows[:900]], [r["tags"] for r in rows[:900]])
    decoded = model.decode([pii.sequence(r["words"]) for r in rows[900:]])
    assert np.mean([a == r["tags"] for a, r in zip(decoded, rows[900:])]) > 0.95
    found = {r["doc_id"]: r for r in pii.find_personal_data(docs, model, redacted="text").collect()}
    assert [s["kind"] for r in found.values() for s in r["spans"]].count("card") == 1
    assert any("mail [EMAIL], or [PHONE]; [IP]" in r["text"] for r in found.values())
    # An invented card number with a wrong check digit: only the random field finds it.
    assert pii.find_spans(["pay 4111111111111112 now"], model) == [[(4, 2, 20, False)]]
    # Invented numbers with separators standing free, and a long decimal.
    assert pii.find_spans(["pay 4111 - 1111 - 1111 - 1112 now", "call 030 / 1234567"], model) == [[(4, 2, 29, False)], [(5, 3, 18, False)]]
    assert pii.find_spans(["pi is 3.14159265358979 or so", "from 1999 - 2004 on"], model) == [[], []]
    assert pii.find_personal_data(no_docs, model).count() == 0


def test_measures(made_up_texts):
    for text in (t or "" for t in made_up_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert quality.measure(text)[:5] == expected, text[:80]


def test_votes_separate_good_from_bad(spark, no_docs, tmp_path):
    good = [("g%d the quick brown fox jumps over a lazy dog and runs far away " % i) for i in range(90)]
    bad = [" | ".join(f"w{i}{k}###" for k in range(20)) for i in range(15)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    quality.with_measures(df).write.parquet(str(tmp_path / "m"))
    rated = quality.judge(spark.read.parquet(str(tmp_path / "m"))).collect()
    assert all((r["p_good"] > 0.5) == (r["doc_id"] < 90) for r in rated)
    assert quality.judge(quality.with_measures(no_docs)).count() == 0


def least_linked(sets: dict[int, set], percent: int) -> dict[int, int]:
    """The least id that links lead to, by comparing all sets with each other."""
    least = {i: i for i in sets}
    for _ in sets:  # spread the least id along the links
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in sets):
            break
    return least


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_similar_groups(docs, no_docs, made_up_texts, tmp_path, n, percent):
    sets = {}
    for i, text in enumerate(made_up_texts):
        words = (text or "").encode().lower().split()
        sets[3 * i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    least = least_linked(sets, percent)
    found = jaccard.similar_groups(docs, str(tmp_path / "a"), n, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), least[i]) for i in sets
    }
    assert jaccard.similar_groups(no_docs, str(tmp_path / "b"), n, percent).count() == 0


def test_similar_groups_without_ids(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(7, text), (None, text + " more"), (None, text + " more"), (9, text + " other"), (None, None), (None, "alone")]
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(str(r["component_id"]) for r in found) == ["7", "7", "7", "7", "None", "None"]


@pytest.mark.parametrize("percent", [80, 55])
def test_similar_fingerprints(spark, tmp_path, percent):
    pick = random.Random(percent)
    sets: dict[int, set] = {0: set(), 1: {7}, 2: {7}, 3: {7, 8}, 4: set(range(4)), 5: set(range(5))}
    for _ in range(25):  # groups of sets that differ in length and in some members
        whole = pick.sample(range(-400, 400), pick.randint(5, 60))
        for _ in range(6):
            kept = pick.sample(whole, pick.randint(len(whole) * 3 // 4, len(whole)))
            sets[len(sets)] = {*kept, *pick.sample(range(1000, 1010), 2)}
    rows = [(i, list(s)) for i, s in sets.items()]
    prints = spark.createDataFrame([*rows, (-1, None)], "doc_id long, fingerprint array<int>")
    prints = prints.withColumn("fingerprint", F.array_sort("fingerprint"))
    found = spotsigs.similar_fingerprints(prints, str(tmp_path / "a"), percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == least_linked(sets, percent) | {-1: -1}
    assert len(found) == len(rows) + 1
    assert len({r["component_id"] for r in found}) < len(rows)
    assert spotsigs.similar_fingerprints(prints.limit(0), str(tmp_path / "b"), percent).count() == 0


def test_mixture_follows_the_rates(spark, docs):
    many = spark.range(4_000).selectExpr("id as doc_id", "cast(id as string) as text", "if(id % 4 = 0, null, 'b') as source")
    rates = spark.createDataFrame([(None, 40.0), ("b", 0.5)], "source string, rate double")
    out = mixing.replicate(many, rates, seed=1)
    n = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert abs(n[None] / 40_000 - 1) < 0.03 and abs(n["b"] / 1_500 - 1) < 0.1
    assert out.select("doc_id", "copy").distinct().count() == out.count()
    times = [r["count"] for r in out.where("source is null").groupBy("doc_id").count().collect()]
    assert abs(np.var(times) / 40 - 1) < 0.2  # a Poisson variable's variance is its mean
    assert mixing.mix(docs).columns == [*docs.columns, "copy"]
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()


def test_shards_fit_their_limit(docs, no_docs, tmp_path):
    shards = sharding.write_shards(docs, str(tmp_path / "a"), limit=4_000)
    held: dict[str, list[int]] = {}
    for r in shards.collect():
        held.setdefault(r["shard"], []).append(r["n_bytes"])
    assert sum(map(len, held.values())) == docs.count()
    assert all(sum(sizes) <= 4_000 or len([s for s in sizes if s]) == 1 for sizes in held.values())
    assert not any(a != b and b.startswith(a) for a in held for b in held)
    assert sharding.write_shards(no_docs, str(tmp_path / "b")).count() == 0


def test_equal_rows_fit_the_limit_too(spark, tmp_path):
    rows = [(1, "x" * 1_000)] * 50 + [(2, "y" * 5_000)] * 3 + [(3, "z"), (4, None), (None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    held: dict[str, list[int]] = {}
    for r in sharding.write_shards(docs, str(tmp_path / "a"), limit=4_000).collect():
        held.setdefault(r["shard"], []).append(r["n_bytes"])
    assert sorted(n for sizes in held.values() for n in sizes) == sorted(len(t or "") for _, t in rows)
    assert all(sum(sizes) <= 4_000 or len(sizes) == 1 for sizes in held.values())
    assert len(held) < 25


def test_fingerprints(docs, made_up_texts):
    df = spotsigs.fingerprints(docs, {"text": "own"})
    sets = {r["doc_id"]: r["own"] for r in df.collect()}
    assert all((len(sets[3 * i]) > 0) == bool((t or "").strip()) for i, t in enumerate(made_up_texts))
    text = "The cat sat on the mat, and a dog lay in the warm sun by the door of an old house."
    near, far = text.replace("warm", "hot"), "Zwei Hunde liefen mit den Katzen durch die Stadt zum Fluss."
    a, b, c = (set(spotsigs.signatures(t).tolist()) for t in (text, near, far))
    assert 0.4 < len(a & b) / len(a | b) < 1 and not a & c


def test_texts_have_the_same_signatures_together_as_alone(monkeypatch):
    stored = {  # of earlier runs, whose fingerprints stay comparable
        "The cat sat on the mat, and a dog lay down.": [1741116446, 2057364056, 2240658209, 2288699584, 2872412046, 3672841932],
        "one two three four five six seven": [617108850, 1514413290, 3692791913],
        "of the": [3694431759], " ?! ": [1198839303], "": [], "word": [4049588055],
    }
    pick = random.Random(1)
    words = ["the", "of", "in", "a", "cat", "dog", "sun", "door", "ΑΣ", "?", "\n"]
    mixed = [*stored, *(" ".join(pick.choices(words, k=pick.randrange(30))) for _ in range(300))]
    alone = [spotsigs.signatures(t).tolist() for t in mixed]
    assert alone[: len(stored)] == [*stored.values()]
    for together in (1, 50, 1 << 14):
        monkeypatch.setattr(spotsigs, "_TOGETHER", together)
        assert [s.tolist() for s in spotsigs.signature_sets(mixed)] == alone


def test_fingerprints_cover_texts_without_common_words():
    likeness = lambda a, b: len(a & b) / len(a | b)
    prints = lambda words: set(spotsigs.signatures(" ".join(words)).tolist())
    listed = [f"item{i * i % 97}x{i}" for i in range(300)]  # a made-up list
    own = prints(listed)
    assert 0.4 < likeness(own, prints(listed[:200] + [f"new{i}" for i in range(100)])) < 0.6
    assert likeness(own, prints(listed[:3] + [f"new{i}" for i in range(297)])) < 0.05
    for some in (listed[:40], [*listed[:9], "the", *listed[9:14], "of", "and", *listed[14:30]]):
        for i in range(len(some)):  # every word counts, and only around its place
            changed = prints([*some[:i], "changed", *some[i + 1 :]])
            assert 0.4 < likeness(prints(some), changed) < 1, i


def test_archives_round_trip(spark, tmp_path):
    rows = [(5, "http://a/ü b\r\n", "x"), (1, None, "x"), (2, "u", None), (3, "u", ""), (4, "u", "y" * 3_000_000), (None, "n", "z"), (7, "v", "q\r\n\r\nq")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(pages, str(tmp_path / "a"))
    found = {r["page_id"]: r for r in warc.read_records(index).collect()}
    first = {"x": 1, "": 2}
    for page_id, _, html in rows:
        body = (html or "").encode()
        r = found[page_id]
        original = first.get(html or "", page_id)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (r["payload_bytes"], r["record_type"]) == (len(body), "response" if original == page_id else "revisit")
        assert r["refers_to"] == (None if original == page_id else original)
        assert r["payload"] == (body if original == page_id else None)
    for r in index.collect():
        with storage.open_at_random(r["file"]) as f:
            whole = zstandard.ZstdDecompressor().stream_reader(f.read(), read_across_frames=True).read()
        heads = re.findall(rb"WARC/1\.1\r\n(.*?)\r\n\r\n", whole, re.S)
        assert heads and all(b"WARC-Record-ID: <urn:" in h and re.search(rb"WARC-Date: \d{4}-\d\d-\d\dT", h) for h in heads)
    assert warc.read_records(warc.write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0
