"""Document fingerprints that tell how much of one text another contains.

A fingerprint is the set of a text's content-defined chunks, each as a digest and a
length.  Edits change only the chunks they touch, so the summed length of shared
chunks, against the shorter text's, measures containment.

All texts are cut alike, so likeness does not depend on how long they are.  A passage of
a few chunks, under about 60 characters, may go unrecognised inside a longer text.

Null texts are empty; an empty text's fingerprint is empty, alike to other empty
texts (1) and unlike all else (0).  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.chunks import cut

#: Shortest, usual and longest chunk, in characters.
CHUNK = (4, 16, 120)

Chunks = dict[int, int]


def chunk_set(text: str) -> Chunks:
    """Digest and length of each distinct chunk."""
    found, at = {}, 0
    for end in cut(text, *CHUNK):
        found[xxhash.xxh3_64_intdigest(text[at:end].encode("utf-8", "replace")) >> 32] = end - at
        at = end
    return found


def written(chunks: Chunks) -> str:
    """The set as text: four bytes of digest and one of length for each chunk, in order, in base 64."""
    packed = np.sort(np.fromiter((digest << 8 | length for digest, length in chunks.items()), ">u8", len(chunks)))
    return base64.b64encode(packed.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()).decode()


def read(fingerprint: str) -> Chunks:
    data = base64.b64decode(fingerprint)
    return {int.from_bytes(data[at : at + 4], "big"): data[at + 4] for at in range(0, len(data), 5)}


def containment(a: Chunks, b: Chunks) -> float:
    """Share of the shorter text, by length, whose chunks the other has too."""
    if not a or not b:
        return float(not a and not b)
    both = sum(a[digest] for digest in a.keys() & b.keys())
    return min(1.0, both / min(sum(a.values()), sum(b.values())))


def with_following(docs: DataFrame, parts: int) -> DataFrame:
    """Rows ``part``, ``extra``, ``doc_id``, ``text``, sorted within partitions, where each document's follower comes next.

    Ids are cut into ranges; each range also gets the first document of the next
    one (the last range: the very first document), marked ``extra``.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    inner = texts.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts) if parts > 1 else []
    splits = [-math.inf, *sorted(set(inner)), math.inf]
    ranges = Bucketizer(splits=splits, inputCol="at", outputCol="range")
    placed = ranges.transform(texts.withColumn("at", F.col("doc_id").cast("double"))).withColumn("part", F.col("range").cast("int"))
    # One row per range: few, whatever the number of documents.
    firsts = placed.groupBy("part").agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("part")
    before = F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy()))
    firsts = firsts.select("doc_id", before.alias("part"))
    extra = texts.join(F.broadcast(firsts), "doc_id").dropDuplicates(["doc_id"]).select("part", F.lit(True).alias("extra"), "doc_id", "text")
    return (
        placed.select("part", F.lit(False).alias("extra"), "doc_id", "text")
        .unionAll(extra)
        .repartition(len(splits) - 1, "part")
        .sortWithinPartitions("part", "extra", "doc_id")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of another."""
    changed = len(text) // 4
    return text[: len(text) - changed] + following[:changed]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        rows = []
        for part, extra, doc_id, text in zip(*(batch.column(c).to_pylist() for c in range(4))):
            text = text or ""
            chunks = chunk_set(text)
            if held and held[0] == part:
                _, before, whole, own = held
                changed = edited(whole, text)
                theirs = chunk_set(changed)
                rows.append(
                    {
                        "doc_id": before,
                        "n_chars": len(whole),
                        "edited_sha256": hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(),
                        "fingerprint": written(own),
                        "edited_fingerprint": written(theirs),
                        "near_edited": containment(own, theirs),
                        "near_next": containment(own, chunks),
                    }
                )
            held = None if extra else (part, doc_id, text, chunks)
        yield pa.RecordBatch.from_pylist(rows, _COMPARED)


_COMPARED = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string())]
    + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [written(chunk_set(text or "")) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, fingerprint string")


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How far fingerprints recognise edited texts and tell neighbours apart.

    Each document's text, in order of ``doc_id``, is compared with itself after its
    last quarter was replaced from the next document, and with that next document.
    Documents without an id are left out.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_following(docs, parts).mapInArrow(
        _compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
