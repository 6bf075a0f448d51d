"""Word shingles of whole texts as sets of 64-bit hashes.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
of fewer than ``size`` words has one shingle, its whole word sequence; a text
without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a worker keeps; the table starts anew beyond this.
CACHED_WORDS = 300_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class WordHashes(dict):
    """Hash of each word seen, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def shingle_set(text: str | None, hashes: WordHashes, size: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    words = hashes.of((text or "").encode("utf-8", "replace").lower().split())
    if not len(words):
        return words
    width = min(size, len(words))
    rolled = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        rolled = rolled * _FACTOR + words[i : len(words) - width + 1 + i]
    return np.unique(mixed(rolled))


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
