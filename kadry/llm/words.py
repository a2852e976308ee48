"""Words of a text and their hashes, as several operators count them.

A word is a run of characters other than the space and the control characters
from tab to carriage return.  Where case doesn't count, A-Z are lower-cased.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased; none for null."""
    return text.encode().lower().split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
