"""FM-index over a sequence of word numbers, searched for many phrases at once.

The index is the Burrows-Wheeler transform of the text, held as a wavelet matrix
(one bit vector per bit of a word number, with running counts), and a sample of
the suffix positions.  Backward search narrows the range of suffixes that begin
with a phrase, one word at a time from its end.
"""

from __future__ import annotations

import numpy as np

#: Every so-many-th text position is stored; others are found by walking left to one.
SAMPLED = 8
_ONE, _LOW = np.uint64(1), np.uint64(63)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    Zeros are breaks: each sorts before all words and is unlike any other, so
    comparisons end there.  The text ends with one.
    """
    breaks = text == 0
    rank = text.astype(np.int64) + np.count_nonzero(breaks)
    rank[breaks] = np.arange(np.count_nonzero(breaks))
    width = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-width] = rank[width:] + 1
        # What follows a break doesn't matter: its own rank is unique.
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order], prepend=key[order[:1]]) != 0
        rank[order] = np.cumsum(steps)
        if rank[order[-1]] == len(text) - 1:
            return order
        width *= 2


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (_ONE << (at.astype(np.uint64) & _LOW)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    def __init__(self, text: np.ndarray):
        """``text`` holds word numbers from 1 and breaks (0), and ends with a break."""
        order = suffix_order(text)
        self.last = text[order - 1]
        self.n = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        values = self.last
        for level in reversed(range(int(text.max()).bit_length())):
            bits = (values >> level) & 1 == 1
            self.levels.append((level, Bits(bits), len(bits) - np.count_nonzero(bits)))
            values = np.concatenate([values[~bits], values[bits]])
        # A suffix right after a break is always sampled, so no walk crosses one.
        stored = (order % SAMPLED == 0) | (self.last == 0)
        self.stored, self.positions = Bits(stored), order[stored]
        self.is_stored = stored

    def rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``word`` stands in the transform before ``at``."""
        start = np.zeros_like(at)
        for level, bits, zeros in self.levels:
            one = (word >> level) & 1 == 1
            a, b = bits.ones(start), bits.ones(at)
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
        return at - start

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of word numbers, the range of suffixes that begin with it."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        known = phrases.max(axis=1) < len(self.first) - 1
        high[~known] = 0
        for words in np.where(known[:, None], phrases, 0).T[::-1]:
            low, high = (np.where(low < high, self.first[words] + self.rank(words, end), 0) for end in (low, high))
        return low, high

    def locate(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the phrase's row number, and the text position."""
        low, high = self.ranges(phrases)
        counts = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), counts)
        row = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        walked = np.zeros(len(row), np.int64)
        while len(moving := np.flatnonzero(~self.is_stored[row])):
            word = self.last[row[moving]]
            row[moving] = self.first[word] + self.rank(word, row[moving])
            walked[moving] += 1
        return which, self.positions[self.stored.ones(row)] + walked
