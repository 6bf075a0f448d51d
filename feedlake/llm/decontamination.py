"""Benchmark passages in training documents, found by an FM-index of each shard.

A window is ten consecutive words of a benchmark item, or the whole item if it is
shorter.  Every batch of documents is a shard: its words become numbers, and an
FM-index of it is searched for all windows at once.  Only words that occur in the
benchmark can lie in a window, so every stretch of other words is one break, and
stretches too short for any window are breaks too.

Windows are sent to the executors in blocks of at most ``BLOCK_ITEMS`` items of at
most ``BLOCK_BYTES`` together (or one longer item), and each block is searched in
all documents as they came; what is found goes along in the document's row, so the
blocks make no difference to the result.  Null and empty texts have no words; items without words, and null
texts, have no windows; items with equal ids count once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.fm_index import FMIndex

WINDOW = 10
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 16_000_000

#: A-Z become a-z; digits, a-z and all bytes of non-ASCII characters stay; the rest parts words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SPANS = "spans array<struct<start: int, end: int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ITEMS = pa.list_(pa.string())

#: Words of a text, its spans inside windows, and the items found.
Found = tuple[int, list[tuple[int, int]], list[str]]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class Phrases:
    """The windows of a block of benchmark items, as rows of word numbers by window length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            width = min(window, len(words))
            for at in range(len(words) - width + 1 if words else 0):
                found.setdefault(words[at : at + width], set()).update([] if item_id is None else [item_id])
        self.groups = []
        for width in sorted({len(w) for w in found}):
            same = [w for w in found if len(w) == width]
            self.groups.append((width, np.array(same, np.int64), [sorted(found[w]) for w in same]))
        self.shortest = self.groups[0][0] if self.groups else 0

    def search(self, texts: list[str | None]) -> Iterator[Found]:
        """For each text: its words, the merged spans of words inside windows, and the items found."""
        number, parts, sizes = self.numbers.get, [], []
        for text in texts:
            words = words_of(text)
            sizes.append(len(words))
            parts.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
        starts = np.cumsum([0, *(n + 1 for n in sizes)])  # a break follows each text
        joined = np.zeros(starts[-1] + 1, np.int64)
        for at, part in zip(starts, parts):
            joined[at : at + len(part)] = part
        cover, items = np.zeros(len(joined) + 1, np.int64), [set() for _ in texts]
        kept = self._searchable(joined)
        if len(kept):
            index = FMIndex(joined[kept])
            for width, rows, names in self.groups:
                which, position = index.locate(rows)
                position = kept[position]
                np.add.at(cover, position, 1)
                np.add.at(cover, position + width, -1)
                owner = np.searchsorted(starts, position, "right") - 1
                for pair in np.unique(owner * len(rows) + which):
                    items[pair // len(rows)].update(names[pair % len(rows)])
        edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))
        begins, ends = edges[::2], edges[1::2]
        owner = np.searchsorted(starts, begins, "right") - 1
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for text, begin, end in zip(owner.tolist(), begins.tolist(), ends.tolist()):
            spans[text].append((begin - int(starts[text]), end - int(starts[text])))
        yield from zip(sizes, spans, map(sorted, items))

    def _searchable(self, joined: np.ndarray) -> np.ndarray:
        """Positions of stretches of known words that can hold a window, each with the break after it."""
        if not self.groups:
            return np.zeros(0, np.int64)
        edges = np.flatnonzero(np.diff(joined > 0, prepend=False, append=False))
        begins, ends = edges[::2], edges[1::2]
        long = ends - begins >= self.shortest
        cover = np.zeros(len(joined) + 2, np.int64)
        cover[begins[long]] += 1
        cover[ends[long] + 1] -= 1
        return np.flatnonzero(np.cumsum(cover) > 0)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        if block and (len(block) >= BLOCK_ITEMS or size + len(text) > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that overlap or touch as one."""
    done: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if done and start <= done[-1][1]:
            done[-1] = done[-1][0], max(done[-1][1], end)
        else:
            done.append((start, end))
    return done


def _arrays(found: list[Found]) -> list[pa.Array]:
    pairs = [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found]
    return [pa.array(pairs, _SPANS), pa.array([items for *_, items in found], _ITEMS)]


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, finish: Callable[[pa.RecordBatch, list[Found]], pa.RecordBatch], schema) -> DataFrame:
    """What ``finish`` makes of each batch of ``docs`` and all that was found in it."""
    carried = "found"
    while carried.lower() in map(str.lower, docs.columns):
        carried += "_"
    blocks = [docs.sparkSession.sparkContext.broadcast(Phrases(block, window)) for block in _blocks(benchmark)]
    kind = f"struct<{SPANS.replace(' array', ': array')}>"

    def search(batch: pa.RecordBatch, phrases) -> list[Found]:
        found = list(phrases.value.search(batch.column("text").to_pylist()))
        if carried not in batch.schema.names:
            return found
        earlier = batch.column(carried).to_pylist()
        return [
            (n, merged(spans + [(s["start"], s["end"]) for s in old["spans"]]), sorted({*items, *old["items"]}))
            for (n, spans, items), old in zip(found, earlier)
        ]

    for phrases in blocks[:-1]:

        def carry(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = pa.StructArray.from_arrays(_arrays(search(batch, phrases)), ["spans", "items"])
                others = [name for name in batch.schema.names if name != carried]
                yield pa.RecordBatch.from_arrays([*map(batch.column, others), column], [*others, carried])

        docs = docs.mapInArrow(carry, docs.schema if carried in docs.columns else docs.withColumn(carried, F.lit(None).cast(kind)).schema)

    def last(batches: Iterator[pa.RecordBatch], phrases=blocks[-1]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield finish(batch, search(batch, phrases))

    return docs.mapInArrow(last, schema)


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What of each document lies in the benchmark.

    Returns for every row of ``docs``: ``doc_id``, ``n_words``, ``spans`` (merged
    removal spans, as word positions with an exclusive end) and ``items`` (ids of
    the items with occurring windows, sorted as strings).
    """

    def listed(batch: pa.RecordBatch, found: list[Found]) -> pa.RecordBatch:
        counts = pa.array([n for n, *_ in found], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, *_arrays(found)], ["doc_id", "n_words", "spans", "items"])

    return _searched(docs.select("doc_id", "text"), benchmark, window, listed, f"doc_id long, n_words long, {SPANS}")


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans of words."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut out of the texts.

    All columns and rows stay; ``n_chars``, where there is one, follows the text.
    """

    def cut(batch: pa.RecordBatch, found: list[Found]) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        for row, (_, spans, _) in enumerate(found):
            if spans:
                texts[row] = without_spans(texts[row], spans)
        columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
        return pa.RecordBatch.from_arrays(columns, names)

    names = docs.columns
    docs = _searched(docs, benchmark, window, cut, docs.schema)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs
