"""Personal data in whole texts: fixed patterns, and a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards (by their check digit) and
phone numbers.  The random field adds what they miss, such as phone numbers without a
country, account numbers, and secret keys where one is assigned.  It scores whole candidate
spans, not single words: dynamic programming over all ways to cut a stretch of text into
entities of at most ``LONGEST`` tokens and plain tokens chooses boundaries and kinds
together.  Only words with a digit or an at sign can be part of an entity; all other text is
plain by definition.  A table of numbers can be one stretch as long as its text: its spans
are scored a block at a time, and some 20 bytes are kept of each token.

The weights are fitted to generated examples (see ``examples``) by the gradient of the
likelihood.  Null and empty texts have no spans.  Positions are code points, with an
exclusive end.  Spans of patterns always stay; a learned span that touches one goes.
"""

from __future__ import annotations

import random
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that the random field tells apart, in the order that spans are listed.
KINDS = (*BASE_KINDS, "account", "secret")
LONGEST = 16
#: Tokens whose spans are scored at once.
BLOCK = 2048

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then start; kinds may overlap each other."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found.append(("email", start, domain.end()))
                done = domain.end()
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


_TOKEN = re.compile(r"[^\W_]+|.", re.S)
_MARKED = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words with a digit or an at sign, parted by single spaces at most."""
    start = end = -1
    seed = _MARKED.search(text)
    while seed:
        left = seed.start()
        while left > max(end, 0) and not text[left - 1].isspace():
            left -= 1
        space = _SPACE.search(text, seed.end())
        right = space.start() if space else len(text)
        if end >= 0 and left - end > 1:
            yield start, end
            start = left
        elif end < 0:
            start = left
        end = right
        seed = _MARKED.search(text, end)
    if end >= 0:
        yield start, end


FEATURES = 26
_NUMBERS = re.compile(r"[0-9 ().+-]+")
_PHONE_GROUPS = re.compile(r"[0-9]{3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}")
_PERSON_NUMBER = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
_DECIMAL = re.compile(r"[0-9]+\.[0-9]+")
_KEY = re.compile(r"(?=[^\W_]*[0-9])(?=[^\W_]*[A-Za-z])[A-Za-z0-9]+")


def span_features(text: str, before: str) -> list[float]:
    """What a whole candidate span looks like; ``before`` is the text just before it."""
    n = sum(map(str.isdigit, text))
    plain = bool(_NUMBERS.fullmatch(text))
    key = bool(_KEY.fullmatch(text))
    ends = text[0].isalnum() or text[0] == "+"
    address = "@" in text[1:-1] and bool(_DOMAIN.fullmatch(text, text.index("@")))
    four = text.count(".") == 3 and all(part.isdigit() and len(part) <= 3 and int(part) < 256 for part in text.split("."))
    whole = ends and text[-1].isalnum()
    decimal = plain and bool(_DECIMAL.fullmatch(text))
    long_number = plain and whole and 13 <= n <= 19 and not decimal
    assigned = before.rstrip()[-1:] in ("=", ":", '"', "'")
    return [
        1.0,
        float(whole),
        float(address),
        float(address and text[0].isalnum() and text.count("@") == 1),
        float(four),
        float(long_number),
        float(long_number and passes_luhn(_digits(text))),
        float(plain and whole and 9 <= n <= 15 and text[0] == "+"),
        float(plain and whole and 9 <= n <= 12 and "." not in text),
        float(plain and n < 9),
        float(plain and n > 19),
        float(key and 16 <= len(text) < 32),
        float(key and len(text) >= 32),
        float(key and len(text) < 16),
        float(assigned),
        float(key and len(text) >= 16 and assigned),
        float(n == 10 and bool(_PHONE_GROUPS.fullmatch(text))),
        float(n == 9 and bool(_PERSON_NUMBER.fullmatch(text))),
        float(plain and n == 13 and text.startswith(("978", "979"))),
        float(decimal),
        float(before[-1:] == "." and before[:1].isdigit()),
        float(" " in text),
        float(text.isdigit()),
        float(before[-1:].isalnum() or before[-1:] in ("@", "+")),
        min(len(text), 64) / 64,
        float(not plain and not key and not address),
    ]


def token_borders(text: str, start: int, end: int) -> Sequence[int]:
    borders = array("q", [start])
    borders.extend(m.end() for m in _TOKEN.finditer(text, start, end))
    return borders


def candidates(text: str, borders: Sequence[int], first: int, last: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Candidate spans (as border numbers) that begin at the borders from ``first`` to before ``last``, with their features.

    A candidate begins and ends with a letter, digit or plus, and has a digit or an at sign.
    """
    spans, rows = [], []
    for i in range(first, last):
        if not (text[borders[i]].isalnum() or text[borders[i]] == "+"):
            continue
        for j in range(i + 1, min(i + LONGEST, len(borders) - 1) + 1):
            span = text[borders[i] : borders[j]]
            if span[-1].isalnum() and _MARKED.search(span):
                spans.append((i, j))
                rows.append(span_features(span, text[max(0, borders[i] - 2) : borders[i]]))
    return spans, np.array(rows).reshape(-1, FEATURES)


def best_cut(text: str, borders: Sequence[int], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Most likely entities (first border, last border, kind) of a stretch; plain tokens score 0.

    Spans come in the order of their first border, so the best score up to there is settled
    when they are weighed, and only their scores, lengths and kinds are kept.
    """
    n = len(borders) - 1
    best, length, kind = array("d", bytes(8 * (n + 1))), bytearray(n + 1), bytearray(n + 1)

    def settle(first: int, last: int) -> None:
        for j in range(first, last):
            if best[j - 1] >= best[j]:
                best[j], length[j] = best[j - 1], 0

    settled = 1
    for first in range(0, n, BLOCK):
        spans, features = candidates(text, borders, first, min(first + BLOCK, n))
        scores = features @ weights
        for row in np.flatnonzero((scores > 0).any(axis=1)).tolist():
            i, j = spans[row]
            settle(settled, i + 1)
            settled, which = max(settled, i + 1), int(scores[row].argmax())
            if best[i] + scores[row, which] > best[j]:
                best[j], length[j], kind[j] = best[i] + scores[row, which], j - i, which
    settle(settled, n + 1)
    found, j = [], n
    while j:
        if length[j]:
            found.append((j - length[j], j, kind[j]))
        j -= length[j] or 1
    return found[::-1]


def examples(n: int = 360, seed: int = 11) -> Iterator[tuple[str, list[Span]]]:
    """Generated sentences with invented personal data, and with numbers that are none."""
    chance = random.Random(seed)
    digits = lambda k: "".join(chance.choices("0123456789", k=k))
    word = lambda: "".join(chance.choices("abcdefghilmnoprstu", k=chance.randint(2, 8)))
    key = lambda k: "a1" + "".join(chance.choices("0123456789abcdef", k=k - 2))
    phone = lambda: chance.choice([f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(6)}", f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}"])
    kinds = {
        "email": lambda: f"{word()}{chance.choice(['.', '_', ''])}{digits(2)}@{word()}{chance.choice(['', digits(1)])}.{word()}.com",
        "ip": lambda: ".".join(str(chance.randint(0, 255)) for _ in range(4)),
        "phone": lambda: phone().lstrip("("),
        "account": lambda: chance.choice([digits(16), digits(14), " ".join(digits(4) for _ in range(4)), f"{digits(3)}-{digits(2)}-{digits(4)}"]),
        "secret": lambda: key(chance.choice([20, 32, 40, 64])),
    }
    others = [
        lambda: digits(chance.randint(1, 6)),
        lambda: f"{digits(1)}.{digits(1)}",
        lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
        lambda: f"{word()}{digits(2)}",
        lambda: f"{digits(2)}{word()[:2]} {digits(3)} {digits(2)}",
        lambda: digits(chance.randint(24, 40)),
        lambda: f"{digits(1)}.{digits(chance.randint(8, 20))}",
        lambda: chance.choice([f"978{digits(10)}", f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"979-{digits(2)}-{digits(4)}-{digits(3)}-{digits(1)}"]),
        lambda: key(chance.choice([16, 20, 32, 40, 64])),
        lambda: "-".join([word().upper() + digits(2), digits(4), key(4)]),
    ]
    for _ in range(n):
        text, spans = word() + " ", []
        for _ in range(chance.randint(1, 3)):
            kind = chance.choice([*kinds, None, None])
            what = kinds[kind]() if kind else chance.choice(others)()
            text += chance.choice([f'{word()} = "', f"{word()}=", f"{word()}: "]) if kind == "secret" else ""
            if kind == "account" and passes_luhn(_digits(what)):
                kind = "card"
            if kind:
                spans.append((kind, len(text), len(text) + len(what)))
            text += what + chance.choice([" ", ". ", ", ", "!! ", f" {word()} "])
        yield text, spans


def _logsum(values: list[float]) -> float:
    top = max(values)
    return top + float(np.log(np.exp(np.array(values) - top).sum()))


@lru_cache(maxsize=1)
def fitted_weights(rounds: int = 60) -> np.ndarray:
    """Weights (features by kinds) that make the examples' spans likely, by gradient ascent."""
    cases = []
    for text, gold in examples():
        for start, end in stretches(text):
            borders = token_borders(text, start, end)
            spans, features = candidates(text, borders, 0, len(borders) - 1)
            right = np.zeros((len(spans), len(KINDS)))
            for row, (i, j) in enumerate(spans):
                for kind, a, b in gold:
                    right[row, KINDS.index(kind)] = borders[i] == a and borders[j] == b
            if spans:
                cases.append((len(borders) - 1, spans, features, right))
    weights, slope = np.zeros((FEATURES, len(KINDS))), np.full((FEATURES, len(KINDS)), 1e-6)
    for _ in range(rounds):
        gradient = -0.05 * weights
        for n, spans, features, right in cases:
            scores = features @ weights
            either = np.logaddexp.reduce(scores, axis=1)
            ending, beginning = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
            for (i, j), score in zip(spans, either):
                ending[j].append((i, score))
                beginning[i].append((j, score))
            forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                forward[j] = _logsum([forward[j - 1], *(forward[i] + s for i, s in ending[j])]) if ending[j] else forward[j - 1]
            for i in range(n - 1, -1, -1):
                backward[i] = _logsum([backward[i + 1], *(backward[j] + s for j, s in beginning[i])]) if beginning[i] else backward[i + 1]
            outside = np.array([forward[i] + backward[j] for i, j in spans]) - forward[n]
            gradient += features.T @ (right - np.exp(scores + outside[:, None]))
        slope += gradient**2
        weights += 0.5 * gradient / np.sqrt(slope)
    return weights


def personal_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those that the random field adds."""
    base, added = pattern_spans(text), []
    begins: list[int] = []  # what the patterns cover, as stretches apart from each other
    ends: list[int] = []
    for _, start, end in sorted(base, key=lambda s: s[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            begins.append(start)
            ends.append(end)
    for start, end in stretches(text):
        borders = token_borders(text, start, end)
        for i, j, kind in best_cut(text, borders, weights):
            last = bisect_left(begins, borders[j]) - 1
            if last < 0 or ends[last] <= borders[i]:
                added.append((KINDS[kind], borders[i], borders[j]))
    return base, sorted(added, key=lambda s: (KINDS.index(s[0]), s[1]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (pattern spans) and ``spans`` (all), each as ``kind:start:end`` joined by commas."""
    weights = fitted_weights()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [personal_spans(text.as_py() or "", weights) for text in batch.column(1)]
            columns = [pa.array([_listed(b) for b, _ in found], pa.string()), pa.array([_listed(b + a) for b, a in found], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "base", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, base string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans, by the first one's."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data masked in ``text``; all columns and rows stay, and ``n_chars`` follows the text."""
    weights = fitted_weights()

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t is None else masked(t, sum(personal_spans(t, weights), [])) for t in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    clean = docs.mapInArrow(mask, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
