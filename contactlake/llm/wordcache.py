"""Encodes texts word by word, each distinct word once.

Byte-level BPE never merges across the start of a run of white space, so a
text can be cut there and its parts encoded alone. Words repeat: a cache of
their encodings leaves only new words to the encoder.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

# Code points with Unicode's White_Space property, as a regular-expression class.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PARTS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


def safe_parts(text: str) -> list[str]:
    """Cuts before each run of white space; joined, the parts are the text."""
    return _PARTS.findall(text)


class WordCache:
    """Values of word parts by a batch encoder, with about ``limit`` bytes of them remembered."""

    ENTRY_BYTES = 200

    def __init__(self, encode: Callable[[list[str]], Sequence], limit: int = 160 << 20):
        self._encode, self._limit, self._held = encode, limit, 0
        # Keys of _spaced stand for a space and the key, or, if it begins with a line break, for the key alone.
        self._spaced: dict = {}
        self._whole: dict = {}

    def values(self, texts: list[str]) -> list[list]:
        """For each text the values of its parts, in order."""
        spaced, whole = [], []
        for text in texts:
            words = text.replace("\n", " \n").split(" ")
            if text.split() == text.replace("\n", " ").split(" "):  # single blanks and line breaks only
                whole.append(words[:1])
                spaced.append(words[1:])
            else:
                whole.append(safe_parts(text))
                spaced.append([])
        self._learn(self._spaced, spaced, lambda w: w if w[:1] == "\n" else " " + w)
        self._learn(self._whole, whole, lambda w: w)
        first, rest = self._whole.__getitem__, self._spaced.__getitem__
        return [[*map(first, a), *map(rest, b)] for a, b in zip(whole, spaced)]

    def _learn(self, known: dict, lists: list[list[str]], spell: Callable[[str], str]) -> None:
        new = set().union(*(set(words).difference(known) for words in lists))
        size = sum(map(len, new)) + self.ENTRY_BYTES * len(new)
        if self._held + size > self._limit:
            known.clear()
            new, self._held = set().union(*lists), 0
        self._held += size
        keys = list(new)
        known.update(zip(keys, self._encode([spell(k) for k in keys])))
