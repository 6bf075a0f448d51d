"""Token ids of whole texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside Latin letters and plain signs, and very long runs: there the two libraries could split differently.
_UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7e\xa1-ɏ]|\S{1000}|\s{1000}")

END_OF_TEXT = 0


@lru_cache(maxsize=2)
def _encoders(folder: str):
    import tiktoken
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    exact.encode_special_tokens = True  # a marker spelled out in a text is ordinary text
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), exact


def encode(text: str | None, folder: str) -> np.ndarray:
    """Ids of one text followed by the end marker; a null text is empty.

    Texts of Latin letters and plain signs go through the faster of two
    libraries that hold the same vocabulary; all others through ``tokenizers``.
    """
    fast, exact = _encoders(folder)
    text = text or ""
    ids = exact.encode(text, add_special_tokens=False).ids if _UNUSUAL.search(text) else fast.encode_ordinary(text)
    return np.array([*ids, END_OF_TEXT], dtype="<u4")
