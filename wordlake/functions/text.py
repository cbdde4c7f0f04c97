"""Column expressions for the two tokenizers and for line framing.

Everything here is a plain ``Column -> Column`` function built from Spark's
own string functions, so it runs inside whole-stage code generation and is
shared by batch jobs and Structured Streaming queries.

Normalized mode lowercases, deletes a fixed punctuation set and splits on
Unicode whitespace. Raw mode splits on five ASCII whitespace characters and
keeps everything else, as a Hadoop-style word count does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters deleted by normalization: the 32 ASCII punctuation
# characters (0x21-0x2F, 0x3A-0x40, 0x5B-0x60, 0x7B-0x7E), then the em dash
# and the left and right single and double quotation marks.
PUNCTUATION = (
    "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    "—‘’“”"
)

# PUNCTUATION as one regular-expression character class, for SQL engines.
PUNCTUATION_CLASS = (
    "[\\x{21}-\\x{2F}\\x{3A}-\\x{40}\\x{5B}-\\x{60}\\x{7B}-\\x{7E}"
    "\\x{2014}\\x{2018}\\x{2019}\\x{201C}\\x{201D}]"
)

# Runs of the 29 characters that Python's str.split() treats as whitespace,
# as one regular expression for SQL engines: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and
# U+3000. Java's \s covers only six of them.
WHITESPACE_RUN = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)

# The 29 whitespace characters, in code-point order: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000. Tokenizing maps them all to a space in the same
# translate pass that deletes punctuation, then splits on the single space,
# which Java splits without a regular expression.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Runs of the separators of a raw word count: space, tab, LF, CR and FF;
# the second form is the possessive Java pattern the tokenizer uses.
RAW_WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"
RAW_SPLIT = "[\\t\\n\\f\\r ]++"

# A line ends at CR LF, a lone CR or LF, as in Hadoop's line reader.
LINE_BREAK = "\\r\\n|\\r|\\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode lowercase (not case folding): ``ß`` stays, final sigma is kept."""
    return F.lower(_col(c))


def strip_punctuation(c: Column | str) -> Column:
    """Delete every character of PUNCTUATION, putting nothing in its place."""
    return F.translate(_col(c), PUNCTUATION, "")


def normalize(c: Column | str) -> Column:
    """Lowercase, then strip punctuation. The order matters for Greek sigma."""
    return strip_punctuation(lowercase(c))


def split_normalized(c: Column | str) -> Column:
    """Normalized text split on whitespace; may hold empty strings.

    Lowercases, then in one ``translate`` pass deletes punctuation and turns
    every whitespace character into a space, then splits on the space.
    Empty strings come from leading, trailing and repeated whitespace.
    """
    spaced = F.translate(lowercase(c), WHITESPACE + PUNCTUATION, " " * len(WHITESPACE))
    return F.split(spaced, " ", -1)


def split_raw(c: Column | str) -> Column:
    """Text split on raw separator runs; may hold a leading and a trailing ''.

    Here a possessive regular-expression split beats translating first.
    """
    return F.split(_col(c), RAW_SPLIT, -1)


def tokenize_normalized(c: Column | str) -> Column:
    """ARRAY<STRING> of normalized tokens in input order; null text gives null."""
    return F.array_remove(split_normalized(c), "")


def tokenize_raw(c: Column | str) -> Column:
    """ARRAY<STRING> of raw tokens: case and punctuation kept."""
    return F.array_remove(split_raw(c), "")


def split_lines(c: Column | str) -> Column:
    """ARRAY<STRING> of lines as a text-file reader frames them.

    A final line ending starts no extra line and empty text has no lines;
    empty lines in between are kept.
    """
    text = _col(c)
    parts = F.split(text, LINE_BREAK, -1)
    ends_with_break = text.endswith("\n") | text.endswith("\r")
    return (
        F.when(text == "", F.array().cast("array<string>"))
        .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )
