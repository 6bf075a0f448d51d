"""Passages that repeat across documents, by windows of content-defined chunks.

Texts are cut into small chunks where a gear hash says so.  From every chunk on, the
fewest chunks that reach ``least`` characters are a window; a window whose digest
occurs in more than one document is repeated, and repeated windows that touch make a
passage.  So small chunks find a passage's ends closely, and only text that another
document has for ``least`` characters in a row counts.  The first document (smallest
id) that holds a window keeps it.

A passage's outermost characters, up to its first and after its last chunk end, are
not reported.  Passages under ``least`` characters are left alone, as are repeats within
one document.  Null and empty texts have no chunks.  A window that very many documents
share is counted by partial aggregation and joined back, never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.chunks import cut

#: Shortest, usual and longest chunk, in characters.
CHUNK = (8, 16, 64)
LEAST = 80


def windows(text: str, least: int) -> Iterator[tuple[int, int]]:
    """From every chunk of ``text`` on, start and end of the fewest chunks that have ``least`` characters."""
    ends, last = cut(text, *CHUNK), 0
    for start in [0, *ends]:
        while last < len(ends) and ends[last] - start < least:
            last += 1
        if last == len(ends):
            return
        yield start, ends[last]


def _windows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, starts, ends, digests = [], [], [], []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(np.array(digests, np.uint64).view(np.int64))],
                ["doc_id", "start", "end", "digest"],
            )

        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            for start, end in windows(text, least):
                ids.append(doc_id)
                starts.append(start)
                ends.append(end)
                digests.append(xxhash.xxh3_64_intdigest(text[start:end].encode("utf-8", "replace")))
            if len(ids) > 200_000:
                yield rows()
                ids, starts, ends, digests = [], [], [], []
        yield rows()


def repeated_passages(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Documents that share a passage of ``least`` characters or more with another.

    Returns ``doc_id``, ``n_repeated`` (characters in such passages), ``n_removable``
    (those that an earlier document holds too), ``passages`` (start, end, and whether
    an earlier document holds any of it) in order.
    """
    least = max(1, int(least))
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    # Made twice, to be counted and to be joined: cheaper than room for a table of them.
    found = texts.mapInArrow(lambda rows: _windows(rows, least), "doc_id long, start int, end int, digest long")
    shared = found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    found = found.join(shared, "digest").select("doc_id", F.struct("start", "end", (F.col("doc_id") > F.col("first")).alias("later")).alias("window"))
    # ``until`` is the end of the text that an earlier document holds too: windows overlap, and each character counts once.
    kind = "array<struct<start: int, end: int, chars: int, until: int>>"
    merged = f"""aggregate(array_sort(collect_list(window)), cast(array() as {kind}), (done, w) ->
        if(size(done) > 0 and try_element_at(done, 1).end >= w.start,
           concat(array(named_struct('start', done[0].start, 'end', greatest(done[0].end, w.end),
                                     'chars', done[0].chars + if(w.later, w.end - greatest(w.start, done[0].until), 0),
                                     'until', if(w.later, w.end, done[0].until))),
                  slice(done, 2, size(done))),
           concat(array(named_struct('start', w.start, 'end', w.end, 'chars', if(w.later, w.end - w.start, 0), 'until', if(w.later, w.end, 0))), done)))"""
    passages = found.groupBy("doc_id").agg(F.array_sort(F.expr(merged)).alias("runs"))
    return passages.select(
        "doc_id",
        F.expr("aggregate(runs, 0L, (n, r) -> n + r.end - r.start)").alias("n_repeated"),
        F.expr("aggregate(runs, 0L, (n, r) -> n + r.chars)").alias("n_removable"),
        F.expr("transform(runs, r -> struct(r.start as start, r.end as end, r.until > 0 as later))").alias("passages"),
    )
