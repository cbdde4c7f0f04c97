"""Quality rules combined by weak supervision.

Each rule votes that a document is good, votes that it is bad, or abstains.
Expectation-maximisation over all documents estimates how often each rule's
votes are right, without labels, and how common good documents are. A document
is kept if it is more probably good than bad given all its votes, so that one
odd measure does not reject it.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.llm.columns import add_columns, texts
from wordlake.session import fresh_dir
from wordlake.sources.tables import read_table, spread

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words",
    "n_other_words",
]

# Rules (measure, per what, good up to, bad from): a share in between abstains.
# Natural text of any language lies well inside the good side.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1, 0.3),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.05, 0.2),
    "capitals": ("n_upper_words", "n_words", 0.1, 0.5),
    "long_words": ("word_chars", "n_words", 8.0, 12.0),
    "not_letters": ("n_other_words", "n_words", 0.3, 0.45),
}

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found more than once."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    seen = Counter(runs)
    total = covered = 0
    for i, run in enumerate(runs):
        if seen[run] > 1:
            total += i + window - max(i, covered)
            covered = i + window
    return total


def measure(text: str) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    words = text.encode().split()  # bytes split at the six ASCII white spaces only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        len(words) - sum(map(str.isalpha, text.split())),
    )


def with_measures(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the measures of each whole ``text`` as long columns; null texts count as empty."""

    def start():
        def step(rows):
            table = np.array([measure(t) for t in texts(rows, "text")], np.int64)
            return [pa.array(column) for column in table.reshape(-1, len(MEASURES)).T]

        return step

    return add_columns(df, ", ".join(f"{m} long" for m in MEASURES), start, keep)


def votes() -> list[Column]:
    """One column per rule: 1 for good, -1 for bad, 0 to abstain."""
    out = []
    for name, (part, whole, good, bad) in RULES.items():
        share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        out.append(F.when(share >= bad, -1).when(share <= good, 1).otherwise(0).alias(name))
    return out


def fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Estimate the share of good documents and the rules' accuracies.

    ``patterns`` holds distinct rows of votes, ``counts`` how many documents
    cast them. Returns the prior log-odds of good and, per rule, the log-odds
    that a bad vote and a good vote add. The start assumes that rules are right
    more often than not, which settles which side is called good.
    """
    good = np.where((patterns < 0).any(1), 0.2, 0.95)
    prior, weights = 0.0, np.zeros((patterns.shape[1], 2))
    for _ in range(rounds):
        n_good, n_bad = (counts * good).sum() + 1, (counts * (1 - good)).sum() + 1
        prior = math.log(n_good / n_bad)
        for j, column in enumerate(patterns.T):
            # Of the votes on good and on bad documents, how many say bad and how many good.
            cast = [[(counts * side)[column == vote].sum() + 1 for vote in (-1, 1)] for side in (good, 1 - good)]
            right = np.array(cast) / np.sum(cast, 1, keepdims=True)
            weights[j] = np.log(right[0] / right[1])
            # A rule never counts against its own vote.
            weights[j] = min(weights[j, 0], 0), max(weights[j, 1], 0)
        odds = prior + np.where(patterns < 0, weights[:, 0], np.where(patterns > 0, weights[:, 1], 0)).sum(1)
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return prior, weights


def judge(measured: DataFrame) -> DataFrame:
    """Add ``p_good``, the probability that a document is good given all its votes.

    ``measured`` has the columns of ``with_measures``; it is read twice, so pass
    a written table. At most 3 to the number of rules distinct vote patterns
    come to the driver.
    """
    rules = list(RULES)
    rows = measured.groupBy(*votes()).count().collect()
    if not rows:
        return measured.withColumn("p_good", F.lit(None).cast("double"))
    patterns = np.array([[r[name] for name in rules] for r in rows])
    prior, weights = fit(patterns, np.array([r["count"] for r in rows], float))
    odds = F.lit(prior)
    for vote, (bad, good) in zip(votes(), weights.tolist()):
        odds += F.when(vote < 0, bad).when(vote > 0, good).otherwise(0.0)
    return measured.withColumn("p_good", 1 / (1 + F.exp(-odds)))


def failed() -> Column:
    """Documents too short or too repetitive to be judged by votes."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def rated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The measures of every document, whether it fails outright, and whether it is kept."""
    docs = spread(read_table(spark, tables, "documents").select("doc_id", "text"))
    work = fresh_dir(spark, "quality")
    with_measures(docs, ["doc_id"]).write.parquet(work)
    rated = judge(spark.read.parquet(work))
    return rated.select(
        "doc_id",
        *MEASURES[:5],
        failed().alias("base_failed"),
        (~failed() & (F.col("p_good") >= 0.5)).alias("kept"),
        "p_good",
    )
