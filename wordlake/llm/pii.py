"""Find personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the regular forms. A conditional random field over word
shapes adds what they miss, such as mistyped card numbers and phone numbers
without a country code. It is trained from a small labelled table.

Only words with a digit or an ``@``, and separators between them, can be personal
data; every other word has the label "outside". Such a word splits the chain, so
labelling each run of the others gives the same labels as labelling the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.llm import crf
from wordlake.llm.columns import add_columns, texts
from wordlake.sources.tables import read_table, spread

KINDS = ["email", "ip", "card", "phone"]

# Rows of the labelled table that training reads at most.
MAX_LABELLED_ROWS = 5_000

SPANS = "array<struct<kind:string,start:int,end:int,fixed:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

_MARKED = re.compile(r"[0-9@]")
_SEPARATORS = re.compile(r"[-/.()+]+")
_WORD = re.compile(r"\S+")
_OUTER = "\"'.,;:!?#*$%&|<>[]{}=~`"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the regular forms, each kind's matches leftmost first.

    A match that fails its check (a part of an IP address over 255, a wrong
    count of digits or check digit) is dropped and not tried again from within.
    """
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    for kind, pattern, low, high in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() < low:
                continue
            digits = "".join(_DIGITS.findall(m.group()))
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def shape(word: str) -> str:
    """Letters as one ``a``, each digit as ``9``, other characters kept."""
    return re.sub(r"\d", "9", re.sub(r"[^\W\d_]+", "a", word.strip(_OUTER)))


def _runs(text: str) -> Iterator[tuple[list[re.Match], str, str]]:
    """Runs of neighbouring words with a digit or ``@``, and the shapes around them.

    Words made of separators only belong to a run if it goes on after them.
    """
    done = 0
    while mark := _MARKED.search(text, done):
        start = mark.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        words, between, after = [], [], ""
        for word in _WORD.finditer(text, start):
            if _MARKED.search(word.group()):
                words += [*between, word]
                between = []
            elif _SEPARATORS.fullmatch(word.group()):
                between.append(word)
            else:
                between.append(word)
                break
        if between:
            after = shape(between[0].group())
        end = start
        while end and text[end - 1].isspace():
            end -= 1
        first = end
        while first and not text[first - 1].isspace():
            first -= 1
        done = words[-1].end()
        yield words, shape(text[first:end]), after


def sequence(words: list[str], before: str = "a", after: str = "a") -> list[tuple[int, ...]]:
    """The features of neighbouring words for the random field."""
    shapes = [before, *map(shape, words), after]
    return [crf.word_features(*around) for around in zip(shapes, shapes[1:], shapes[2:])]


def labelled_examples(spark: SparkSession, rows: int = 1_500, seed: int = 7) -> DataFrame:
    """A small labelled table ``words, tags`` of invented numbers and addresses.

    Tags are ``O`` or ``B-`` and ``I-`` with a kind. A third of the rows hold
    harmless numbers: years, dates, times, versions, prices, counts and keys.
    """
    pick = random.Random(seed)
    digits = lambda pattern: "".join(str(pick.randrange(10)) if c == "9" else c for c in pattern)
    name = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(3, 9)))
    forms = {
        "card": ["9999999999999999", "999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999", "9999 999999 99999", "9999 - 9999 - 9999 - 9999"],
        "phone": ["+9 (999) 999-9999", "(999) 999-9999", "999-999-9999", "+99 9 99 99 99 99", "999 9999 9999", "+99 999 9999999", "999 / 9999999", "(999) 999 - 9999"],
    }
    harmless = ["1999", "2024", "2.0", "9.9.9", "99:99", "2024-99-99", "99/99/2024", "9,999.99", "99%", "9", "99", "999", "99-99", "9999-9999", "99999", "9.99999999999999", "99.999999", "999.9999", "9 - 9", "9999 - 9999", "99 / 99"]
    table = []
    for _ in range(rows):
        words, tags = [], []
        for _ in range(pick.choice([1, 1, 1, 2])):
            kind = pick.choice([*KINDS, None, None])
            if kind == "email":
                found = f"{name()}.{pick.randrange(99)}@{name()}{pick.choice(['', digits('9')])}.{pick.choice(['com', 'org', 'example.com'])}"
            elif kind == "ip":
                found = ".".join(str(pick.randrange(256)) for _ in range(4))
            elif kind:
                found = digits(pick.choice(forms[kind]))
            elif pick.random() < 0.2:
                found = "".join(pick.choices("0123456789abcdef", k=pick.choice([8, 32, 40]))) + digits("9")
            else:
                found = digits(pick.choice(harmless))
            parts = found.split(" ")
            words += parts
            tags += ["O"] * len(parts) if kind is None else [f"B-{kind}"] + [f"I-{kind}"] * (len(parts) - 1)
        words[-1] += pick.choice(["", "", ".", ",", "!!", "###"])
        table.append((words, tags))
    return spark.createDataFrame(table, "words array<string>, tags array<string>")


def train(labelled: DataFrame) -> crf.Chain:
    """Fit the random field to a table ``words, tags``; rows with a null are left out."""
    rows = labelled.dropna(subset=["words", "tags"]).limit(MAX_LABELLED_ROWS).collect()
    return crf.train([sequence(r["words"]) for r in rows], [r["tags"] for r in rows])


def find_spans(slice_texts: list[str], model: crf.Chain) -> list[list[tuple[int, int, int, bool]]]:
    """``start, kind, end, fixed`` of each text's personal data, in order."""
    found = [[(*s, True) for s in fixed_spans(t)] for t in slice_texts]
    runs = [(i, *run) for i, t in enumerate(slice_texts) for run in _runs(t)]
    tags = model.decode([sequence([w.group() for w in words], a, b) for _, words, a, b in runs])
    for (i, words, _, _), row in zip(runs, tags):
        taken = [(s[0], s[2]) for s in found[i]]
        first = 0
        while first < len(row):
            last = first + 1
            if row[first] != "O":
                kind = row[first][2:]
                while last < len(row) and row[last] == f"I-{kind}":
                    last += 1
                whole = slice_texts[i][words[first].start() : words[last - 1].end()]
                start = words[last - 1].end() - len(whole.lstrip(_OUTER))
                end = words[first].start() + len(whole.rstrip(_OUTER))
                if start < end and not any(a < end and start < b for a, b in taken):
                    found[i].append((start, KINDS.index(kind), end, False))
            first = last
    return [sorted(s) for s in found]


def find_personal_data(
    df: DataFrame, model: crf.Chain, redacted: str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Add ``spans``, the personal data of each whole ``text`` in order of position.

    Positions count code points, the end is exclusive, and ``fixed`` tells the
    matches of the patterns from those that the random field added. With
    ``redacted``, a column of that name gets the text with ``[EMAIL]`` and the
    like in place of each span. Null texts count as empty.
    """
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())])
    )

    def start():
        def step(rows):
            whole = texts(rows, "text")
            found = find_spans(whole, model)
            out = [
                pa.array(
                    [[{"kind": KINDS[k], "start": a, "end": b, "fixed": f} for a, k, b, f in s] for s in found], kind
                )
            ]
            if redacted:
                out.append(pa.array([_redact(t, s) for t, s in zip(whole, found)], pa.string()))
            return out

        return step

    return add_columns(df, f"spans {SPANS}" + (f", `{redacted}` string" if redacted else ""), start, keep)


def _redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    parts, done = [], 0
    for start, kind, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest and all spans."""
    docs = spread(read_table(spark, tables, "documents").select("doc_id", "text"))
    found = find_personal_data(docs, train(labelled_examples(spark)), keep=["doc_id"])
    fixed = F.filter("spans", lambda s: s["fixed"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(_listed(fixed), 256).alias("base_sha256"),
        F.size("spans").cast("long").alias("n_spans"),
        _listed(F.col("spans")).alias("spans"),
    )
