"""Content-defined chunks of text by a gear rolling hash.

A chunk ends where the hash of the last 32 characters has enough leading zeros, so
the ends move with the text and an insertion changes only the chunks around it.
Chunking is normalised: before the usual length an end needs more zeros than after it.
"""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint32(0x9E3779B1)


def rolling(text: str) -> np.ndarray:
    """Gear hash at every character: each of the last 32 shifted one bit further left."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32) * _SPREAD
    value = (codes ^ (codes >> np.uint32(15))) * _SPREAD
    for back in (1, 2, 4, 8, 16):
        value[back:] = value[back:] + (value[:-back] << np.uint32(back))
    return value


def cut(text: str, least: int, usual: int, most: int) -> list[int]:
    """Ends of the chunks of ``text``: none shorter than ``least`` (but the last), none longer than ``most``."""
    bits = max(1, usual - least).bit_length()
    value = rolling(text)
    ends = np.flatnonzero(value < np.uint32(1 << (33 - bits)))
    strict = value[ends] < np.uint32(1 << (31 - bits))
    found, at = [], 0
    for end, sure in zip((ends + 1).tolist(), strict.tolist()):
        while end - at > most:
            at += most
            found.append(at)
        if end - at >= (least if sure else usual):
            found.append(end)
            at = end
    while len(text) - at > most:
        at += most
        found.append(at)
    if at < len(text):
        found.append(len(text))
    return found
