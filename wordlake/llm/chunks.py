"""Encode texts with a byte-level BPE by looking up the chunks between spaces.

The pre-tokenizer of a byte-level BPE never lets a token reach from one word
into the space before the next. So a text falls into chunks that can be
encoded alone, and most chunks of a corpus repeat.
"""

from __future__ import annotations

import re
from collections.abc import Callable

# A space that belongs to a longer run of whitespace or ends the text.
_RUN = re.compile(r" (?:\s|\Z)")

# Characters of chunks a worker remembers before it starts afresh, some 150 MB.
REMEMBERED_CHARS = 5_000_000

# Marks that end many words and always are a token apart from the letters before.
_MARKS = ".,;:!?*#$%&"


def chunk_keys(text: str) -> list[str]:
    """Split before each space that a non-space character follows.

    A key is a chunk without its leading space. The first chunk has none, so
    its key gets a space in front to tell it from the others.
    """
    parts = text.split(" ")
    if _RUN.search(text):
        groups: list[list[str]] = [[parts[0]]]
        for part in parts[1:]:
            if part and not part[0].isspace():
                groups.append([part])
            else:
                groups[-1].append(part)
        parts = [" ".join(g) for g in groups]
    parts[0] = " " + parts[0]
    return parts


def chunk_text(key: str) -> str:
    return key[1:] if key[0] == " " else " " + key


def chunk_pieces(key: str) -> list[str]:
    """Keys of parts that can be encoded alone too, since a word occurs with many marks."""
    first = key[0] == " "
    bare = key.rstrip(_MARKS)
    if len(bare) < len(key) and (bare[1:] if first else bare).isalpha():
        return [bare, " " + key[len(bare) :]]
    before, line, after = key.partition("\n")
    if line and after and not after[0].isspace() and not before[-1:].isspace() and len(before) > first:
        return [*chunk_pieces(before), " \n", *chunk_pieces(" " + after)]
    return [key]


class ChunkEncoder:
    """Encodes texts with ``encode``, which gives the token ids of some chunks as bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._chars = 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        keys = [chunk_keys(t) if t else [] for t in texts]
        if self._chars > REMEMBERED_CHARS:
            self._known.clear()
            self._chars = 0
        known = self._known
        new = {k: chunk_pieces(k) for k in set().union(*keys).difference(known) if k}
        words = list(set().union(*new.values()).difference(known))
        if words:
            known.update(zip(words, self._encode([chunk_text(k) for k in words])))
            self._chars += sum(map(len, words))
        for key, pieces in new.items():
            if len(pieces) > 1:
                known[key] = b"".join(map(known.__getitem__, pieces))
                self._chars += len(key)
        return [b"".join(map(known.__getitem__, k)) for k in keys]
