"""Best-fit packing of documents into training sequences of a fixed length.

Hierarchical residual packing: every task packs its own pieces by best fit and
hands on full sequences; the underfull ones are merged in fewer and fewer tasks,
each sequence now being one item, until merging brings nothing more.  A task
holds at most ``bins_per_task`` sequences' lengths and piece rows, never texts.

Null and empty texts are one end marker.  Equal lengths are packed in the order
they come, so which document joins which sequence is free, while every piece has
exactly one place.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tokens import encode
from feedlake.session import freeze

CAPACITY = 2048
BINS_PER_TASK = 200_000
#: Sequences with this many free places or fewer are handed on as full.
SLACK = 1

PIECES = pa.struct(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())]
)
BINS = pa.schema([("size", pa.int64()), ("full", pa.bool_()), ("sequence_id", pa.int64()), ("pieces", pa.list_(PIECES))])
BINS_DDL = (
    "size long, full boolean, sequence_id long, "
    "pieces array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long, offset: long>>"
)


def cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece: all but the first are as long as a sequence."""
    first = length - (math.ceil(length / capacity) - 1) * capacity
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that can hold it."""
    bins = np.empty(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free places
    some, used = 0, 0  # the bits of ``some`` tell which lists are not empty
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fitting = some >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            into = room[free].pop()
            if not room[free]:
                some ^= 1 << free
        else:
            free, into, used = capacity, used, used + 1
        bins[item] = into
        room[free - size].append(into)
        some |= 1 << (free - size)
    return bins


def merged(items: pa.Table, capacity: int, level: int) -> pa.RecordBatch:
    """One packing round over the items of a task."""
    items = items.combine_chunks()
    sizes = items["size"].to_numpy()
    into = best_fit(sizes, capacity)
    order = np.argsort(into, kind="stable")
    starts = np.flatnonzero(np.diff(into[order], prepend=-1))
    before = np.cumsum(sizes[order]) - sizes[order]
    bases = before - np.repeat(before[starts], np.diff(np.append(starts, len(order))))
    lists = items["pieces"].combine_chunks().take(pa.array(order))
    counts = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten()
    fields = {field.name: flat.field(field.name) for field in PIECES}
    fields["offset"] = pa.array(fields["offset"].to_numpy() + np.repeat(bases, counts))
    ends = np.append(np.append(0, np.cumsum(counts))[starts], counts.sum()).astype(np.int32)
    filled = np.add.reduceat(sizes[order], starts)
    identity = (level << 56) + (TaskContext.get().partitionId() << 32) + np.arange(len(starts))
    pieces = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(fields.values()), fields=list(PIECES)))
    return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(filled >= capacity - SLACK), pa.array(identity), pieces], schema=BINS)


def _cut_and_pack(batches: Iterator[pa.RecordBatch], folder: str, capacity: int) -> Iterator[pa.RecordBatch]:
    columns: list[list[int]] = [[] for _ in PIECES]
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py(), folder)
            for piece, (start, length) in enumerate(cuts(len(ids), capacity)):
                crc = zlib.crc32(ids[start : start + length].tobytes())
                for column, value in zip(columns, (doc_id, piece, start, length, crc, 0)):
                    column.append(value)
    if columns[0]:
        rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], fields=list(PIECES))
        n = len(rows)
        single = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32), rows)
        items = pa.table([rows.field("length"), pa.array(np.zeros(n, bool)), pa.array(np.zeros(n, np.int64)), single], schema=BINS)
        yield merged(items, capacity, 0)


def _pack_again(batches: Iterator[pa.RecordBatch], capacity: int, level: int) -> Iterator[pa.RecordBatch]:
    items = [batch for batch in batches if len(batch)]
    if items:
        yield merged(pa.Table.from_batches(items), capacity, level)


def pack_documents(docs: DataFrame, tokenizer_folder: str, capacity: int = CAPACITY, bins_per_task: int = BINS_PER_TASK) -> DataFrame:
    """Place every token of ``docs`` (``doc_id``, ``text``) in a sequence.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` in
    the document's ids, ``ids_crc32``, ``sequence_id`` and ``offset`` there.
    """
    bins = freeze(
        docs.select("doc_id", "text").mapInArrow(lambda rows: _cut_and_pack(rows, tokenizer_folder, capacity), BINS_DDL), "packing"
    )
    placed, rest = [bins.where("full")], bins.where("not full")
    left, level = rest.count(), 0
    while left:
        tasks, level = math.ceil(left / bins_per_task), level + 1
        bins = freeze(rest.repartition(tasks).mapInArrow(lambda rows, level=level: _pack_again(rows, capacity, level), BINS_DDL), "packing")
        now = bins.where("not full").count()
        if tasks == 1 or now > 0.99 * left:
            placed.append(bins)
            break
        placed.append(bins.where("full"))
        rest, left = bins.where("not full"), now
    result = placed[0]
    for more in placed[1:]:
        result = result.unionAll(more)
    return result.select("sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def sequence_ids(docs: DataFrame, plan: DataFrame, tokenizer_folder: str) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and its ``input_ids``, made from texts and their places."""

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [encode(text, tokenizer_folder).astype(np.int32) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.list_(pa.int32()))], ["doc_id", "ids"])

    tokens = docs.select("doc_id", "text").mapInArrow(ids, "doc_id long, ids array<int>")
    parts = plan.join(tokens, "doc_id").select("sequence_id", "offset", F.expr("slice(ids, int(start) + 1, int(length))").alias("ids"))
    return parts.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda part: part["ids"])).alias("input_ids")
    )
