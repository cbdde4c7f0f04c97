"""Token alignment against a plain statement of its rules, over whole texts at once."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from wordlake.llm import alignment, bpe


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECES), "rb") as f:
        return f.read()


def plain_alignment(texts: dict[int, str | None], pieces: bytes) -> dict[int, tuple]:
    a = Tokenizer.from_str(bpe.tokenizer_file())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    as_byte = {c: i for i, c in enumerate(bpe.byte_characters())}
    groups_of = {}
    for doc, text in texts.items():
        first = a.encode(" " + (text or ""), add_special_tokens=False)
        tokens_a = [(i, bytes(as_byte[c] for c in t)) for i, t in zip(first.ids, first.tokens)]
        second = b.encode(text or "")
        named = [(i, b.id_to_piece(i)) for i in second]
        tokens_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in named]
        whole = (" " + (text or "")).encode()
        groups_of[doc] = groups = []
        if not text or any(b"".join(t for _, t in tokens) != whole for tokens in (tokens_a, tokens_b)):
            continue
        ends = []
        for tokens in (tokens_a, tokens_b):
            at, own = 0, []
            for i, spelled in tokens:
                at += len(spelled)
                own.append((at, i))
            ends.append(own)
        before = 0
        for cut in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
            groups.append([[i for e, i in own if before < e <= cut] for own in ends])
            before = cut
    links_of = {d: [(x, y) for left, right in g for x in left for y in right] for d, g in groups_of.items()}
    count = Counter(pair for links in links_of.values() for pair in set(links))
    most: dict[int, int] = {}
    for (x, _), n in count.items():
        most[x] = max(most.get(x, 0), n)
    out = {}
    for doc, groups in groups_of.items():
        links = links_of[doc]
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out[doc] = (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            hashlib.sha256(listed.encode()).hexdigest() if groups else "",
            sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
        )
    return out


def test_documents_and_pairs(spark, docs, no_docs, made_up_texts, pieces, tmp_path):
    odd = [" a", "a ", "a  b", "a\tb c", "\n a", "a \n b", "x y z", "▁ a", "a▁b", "<s> </s> <unk> a<|endoftext|>b", "\x00 \x1c a \x85 b", "é ﬁ Ⅷ", "it's we'll 12,345.678 don't", "<0x0A> a"]
    texts = {3 * i: t for i, t in enumerate(made_up_texts)} | {10_000 + i: t for i, t in enumerate(odd)}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    expected = plain_alignment(texts, pieces)
    index = alignment.pair_index(rows, bpe.tokenizer_file(), pieces, str(tmp_path / "a"))
    counts = alignment.pair_counts(index)
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.document_scores(index, counts).collect()}
    assert found == expected
    assert counts.agg({"n_links": "sum"}).first()[0] == sum(r[3] for r in expected.values())
    none = alignment.pair_index(no_docs, bpe.tokenizer_file(), pieces, str(tmp_path / "b"))
    assert alignment.document_scores(none, alignment.pair_counts(none)).count() == 0


def test_small_parts_give_the_same(docs, pieces, tmp_path):
    index = alignment.pair_index(docs, bpe.tokenizer_file(), pieces, str(tmp_path / "a"))
    whole = alignment.document_scores(index, alignment.pair_counts(index)).collect()
    spread = alignment.pair_index(docs.repartition(40), bpe.tokenizer_file(), pieces, str(tmp_path / "b"))
    parted = alignment.document_scores(spread, alignment.pair_counts(spread)).collect()
    assert sorted(whole) == sorted(parted)
