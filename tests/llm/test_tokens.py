"""Encoding, token files and token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordlake.llm import bpe, token_files, token_scan
from wordlake.sources.files import list_files


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))


@pytest.fixture(scope="module")
def expected(library, made_up_texts):
    return {3 * i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(made_up_texts)}


def test_encodes_and_decodes_like_the_library(docs, expected, library):
    coded = bpe.encode(docs, bpe.tokenizer_file(), decoded="text")
    assert coded.columns == ["doc_id", "lang", "source", "n_chars", "SPANS", "ids", "text"]
    for row in coded.collect():
        assert row["ids"] == expected[row["doc_id"]]
        assert row["text"] == library.decode(row["ids"], skip_special_tokens=False)


def test_random_texts_and_ids(library):
    pairs, encoder = bpe._load(bpe.tokenizer_file())
    pick = random.Random(1)
    parts = [*" \n\t\r'sdé中½²!?.,_\x1c\x85 　", "  ", "'ll", "the", " the", "<|endoftext|>", "x.\nY", "😀"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(3_000)]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    for encode in (encoder, token_files._load(bpe.tokenizer_file(), 4).encode):
        for text, ids, coded in zip(texts, expected, encode(texts)):
            assert np.frombuffer(coded, "<i4").tolist() == ids, repr(text)
    for _ in range(1_000):
        ids = pick.choices(range(50_257), k=4)
        assert pairs.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_words_of_every_length(library):
    pairs, _ = bpe._load(bpe.tokenizer_file())
    pick = random.Random(2)
    words = [" " + "".join(pick.choices("etaoinshrdé", k=k)) for k in range(40) for _ in range(50)]
    expected = [library.encode(w, add_special_tokens=False).ids for w in words]
    for encode in (pairs.encode_all, token_files._load(bpe.tokenizer_file(), 4).encode):
        assert [np.frombuffer(x, "<i4").tolist() for x in encode(words)] == expected
    assert [pairs.encode(w) for w in words] == expected


def test_empty_table(no_docs):
    assert bpe.encode(no_docs, bpe.tokenizer_file()).count() == 0


def test_variable_length_coding_round_trip():
    pick = np.random.default_rng(3)
    for n in (0, 1, 3, 4, 5, 1000):
        values = pick.integers(0, 2 ** pick.integers(1, 33, n), dtype=np.uint64).astype("<u4")
        assert (token_files.unpack(*token_files.pack(values), n) == values).all()
    assert len(token_files.pack(np.array([0, 255, 256, 70_000], "<u4"))[1]) == 1 + 1 + 2 + 3


@pytest.mark.parametrize("width", [2, 4])
def test_token_files_round_trip(docs, no_docs, expected, tmp_path, width):
    assert token_files.id_width(bpe.tokenizer_file()) == 2
    tokens = token_files.tokenize(docs, bpe.tokenizer_file(), end_id=2, width=width)
    files = token_files.write_token_files(tokens, str(tmp_path / "files"), width)
    start = 0
    for row in token_files.read_token_files(files).orderBy("doc_id").collect():
        ids = np.frombuffer(row["tokens"], "<u4").tolist()
        assert ids == [*expected[row["doc_id"]], 2]
        assert row["start"] == start
        start += len(ids)
    none = token_files.write_token_files(token_files.tokenize(no_docs, bpe.tokenizer_file()), str(tmp_path / "none"))
    assert token_files.read_token_files(none).count() == 0


@pytest.mark.parametrize("block", [4, 8, 12, 1 << 20])
def test_scan_finds_documents_across_blocks(spark, tmp_path, block):
    files = {"a.bin": [5, 6, 9, 9, 7, 9], "b.bin": [1, 2, 3], "c.bin": [9], "d.bin": []}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u4").tobytes())
    listed = list_files(spark, str(tmp_path)).select("path", "length")
    counts = token_scan.token_counts(listed, 9, f"{tmp_path}-scan", block_bytes=block).collect()
    found = sorted((r["file"][-5:], r["position"], r["start"], r["n_tokens"]) for r in counts)
    assert found == [("a.bin", 0, 0, 2), ("a.bin", 1, 3, 0), ("a.bin", 2, 4, 1), ("b.bin", 0, 0, 3), ("c.bin", 0, 0, 0)]
