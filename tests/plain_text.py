"""A plain-Python statement of the text rules, used to check the Spark jobs.

It follows the written rules directly: gunzip ``.gz`` names, drop a
byte-order mark, replace invalid UTF-8, lowercase, delete the punctuation
set and split on Python's whitespace.
"""

from __future__ import annotations

import gzip
import re
import zlib

PUNCTUATION = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" + "—‘’“”")


def object_text(name: str, content: bytes) -> str | None:
    data = content
    if name.endswith(".gz"):
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    return data.decode("utf-8", "replace")


def normalize(text: str) -> str:
    return "".join(ch for ch in text.lower() if ch not in PUNCTUATION)


def normalized_tokens(text: str | None) -> list[str]:
    return [] if text is None else normalize(text).split()


def raw_tokens(text: str | None) -> list[str]:
    return [] if text is None else [t for t in re.split(r"[ \t\n\r\f]+", text) if t]


def split_lines(text: str | None) -> list[str]:
    if not text:
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    if text.endswith(("\n", "\r")):
        parts = parts[:-1]
    return parts
