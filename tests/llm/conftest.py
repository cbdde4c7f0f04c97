"""Small documents made up for these tests, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, SPANS int"


@pytest.fixture(scope="session")
def made_up_texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["".join(pick.choices("aeionrst", k=pick.randint(1, 8))) for _ in range(400)]
    texts: list[str | None] = [" ".join(pick.choices(words, k=pick.randint(8, 120))) + "." for _ in range(60)]
    base = pick.choices(words, k=100)
    for i in range(12):  # near copies
        changed = list(base)
        changed[7 * i + 3] = "other"
        texts.append(" ".join(changed))
    # Invented personal data, line ends, spaces, marks, letters beyond ASCII and repeats.
    texts += [
        None, "", " ", "\n\n  \t", "one", "One", "a b", "A  B", texts[0], texts[0], "ß É　中文 😀​ x\x1cy",
        "mail a.b@c.example.com, or +1 (555) 010-0199; 10.0.0.1 10.0.0.999 4111 1111 1111 1111",
        "it's <|endoftext|> we'll\r\n  go\n", "same line\nsame line\n" * 5, "x" * 30_000, "go " * 9_000,
    ]
    return texts


@pytest.fixture(scope="session")
def docs(spark, made_up_texts):
    """The texts as documents whose other columns clash with the names of results."""
    rows = [
        (3 * i, t, None, f"s{i % 4}" if i % 7 else None, None, "kept", 1) for i, t in enumerate(made_up_texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
