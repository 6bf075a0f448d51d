"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  Equal sets are one class from the start, so copies
never meet each other.  Classes that share a band of their MinHash signature are
candidates.  Each bucket of candidates is compared in place: signatures are read
in batches, a pair is dropped as soon as the posterior chance that it reaches the
threshold falls below ``MISS``, and what survives is confirmed on the full sets.  A
bucket hands on one link for each class that joins another, never all pairs.

Buckets with more than ``BLOCK`` classes are cut into blocks, and every pair of
blocks is a bucket of its own, so a task holds two blocks at most.

Documents without words are linked with nothing.  Rows have numbers of their own, so
ids may repeat or be null: a row stands for its text, not for its id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.shingles import WordHashes, shared, shingle_set
from feedlake.session import freeze

#: Values in a band, and the chance that a pair exactly at the threshold shares no band.
ROWS, UNSEEN = 6, 2e-6
#: A candidate is dropped once its posterior chance of reaching the threshold is below this.
MISS = 1e-6
BATCH = 28
BLOCK = 1000


@lru_cache(maxsize=8)
def bands_for(percent: int) -> int:
    """Bands that leave a pair at ``percent`` unseen with a chance of ``UNSEEN`` at most: 28 for 85, 44 for 80."""
    each = (percent / 100) ** ROWS
    return 1 if each >= 1 else math.ceil(math.log(UNSEEN) / math.log1p(-each))


@lru_cache(maxsize=8)
def _hashes(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20240229)
    factors, terms = (random.integers(0, 1 << 32, count, dtype=np.uint64).astype(np.uint32) for _ in range(2))
    return factors | np.uint32(1), terms


def signature(shingles: np.ndarray, bands: int) -> np.ndarray:
    """MinHash values of one non-empty set."""
    factors, terms = _hashes(bands * ROWS)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(lowest, (values[at : at + 512, None] * factors + terms).min(0), out=lowest)
    return lowest


@lru_cache(maxsize=8)
def fewest_matches(percent: int, miss: float = MISS) -> list[int]:
    """After each batch, the fewest equal values with which a pair still has a chance of ``miss`` to reach the threshold.

    The similarity has a uniform prior, so after m of n equal values its posterior
    is Beta(m + 1, n - m + 1), whose upper tail is a binomial sum.
    """
    fewest, threshold = [], percent / 100
    for n in range(BATCH, bands_for(percent) * ROWS + 1, BATCH):
        tail, m = 0.0, 0
        while True:  # P(similarity >= t) = P(Binomial(n + 1, t) <= m)
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if tail >= miss:
                break
            m += 1
        fewest.append(m)
    return fewest


def links(ids: list[int], sets: list[np.ndarray], percent: int, across: int = 0) -> Iterator[tuple[int, int]]:
    """Links (smaller id, larger id) that join what is connected within one bucket.

    Pairs already connected are skipped: they change nothing.  With ``across``,
    only pairs of one of the first ``across`` members and a later one are compared.
    """
    signatures = np.stack([signature(s, bands_for(percent)) for s in sets])
    lengths = np.array([len(s) for s in sets])
    group = np.arange(len(ids))
    fewest = fewest_matches(percent)
    for i in range(max(1, across), len(ids)):
        others = np.arange(across or i)
        near = 100 * np.minimum(lengths[others], lengths[i]) >= percent * np.maximum(lengths[others], lengths[i])
        others = others[near & (group[others] != group[i])]
        matches = np.zeros(len(others), np.int64)
        for step, least in enumerate(fewest):
            part = slice(step * BATCH, (step + 1) * BATCH)
            matches += np.count_nonzero(signatures[others, part] == signatures[i, part], axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
            if not len(others):
                break
        for other in others[np.argsort(-matches, kind="stable")]:
            if group[other] == group[i]:
                continue
            both = shared(sets[other], sets[i])
            if 100 * both >= percent * (lengths[other] + lengths[i] - both):
                group[group == group[i]] = group[other]
                yield min(ids[other], ids[i]), max(ids[other], ids[i])


def _describe(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        counts, digests, bands = [], [], []
        for text in pc.struct_field(batch.column("doc"), "text"):
            shingles = shingle_set(text.as_py(), hashes)
            counts.append(len(shingles))
            # Two sums over the set: equal sets, and for all practical purposes only those, agree in both and in size.
            digests.append((int(shingles.sum()) << 64 | int((shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum())).to_bytes(16, "big"))
            if len(shingles):
                rows = signature(shingles, n_bands).reshape(n_bands, ROWS).astype(np.uint64)
                key = np.arange(n_bands, dtype=np.uint64)
                for column in rows.T:
                    key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                bands.append(key.view(np.int64))
            else:
                bands.append(np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc", "n_shingles", "digest", "bands"],
        )


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of a partition sorted by bucket and side."""
    hashes = WordHashes()
    bucket, ids, sets, first = None, [], [], 0

    def found() -> Iterator[pa.RecordBatch]:
        if len(ids) > 1 and first < len(ids):
            pairs = list(links(ids, sets, percent, first))
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*pairs)], ["a", "b"])

    for batch in batches:
        for key, i, j, block, class_id, text in zip(*(batch.column(c).to_pylist() for c in range(5)), batch.column(5)):
            if (key, i, j) != bucket:
                yield from found()
                bucket, ids, sets, first = (key, i, j), [], [], 0
            ids.append(class_id)
            sets.append(shingle_set(text.as_py(), hashes))
            first += i != j and block == i
    yield from found()


def components(links: DataFrame) -> DataFrame:
    """Each linked id but the smallest, with the smallest id it is connected to: ``id``, ``component``.

    ``links`` has ``a`` < ``b``.  Every id repeatedly takes the smallest id seen by
    its neighbours, and links are rewritten to those, until all point at their
    component's smallest id.
    """
    edges = freeze(links.select("a", "b").distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # Each id hands its lowest neighbour to all of its neighbours that are larger, and to itself.
        handed = both.join(lowest, "a").where("b > low").select(F.col("low").alias("a"), "b")
        own = lowest.where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
        following = freeze(handed.unionAll(own).distinct(), "links")
        # Done when every id has one link and no id is on both sides.
        roots = following.select(F.col("a").alias("b")).distinct()
        if following.join(roots, "b", "left_semi").isEmpty() and following.groupBy("b").count().where("count > 1").isEmpty():
            return following.select(F.col("b").alias("id"), F.col("a").alias("component"))
        edges = following


def _groups(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Numbered rows of ``docs`` with their whole row in ``doc``, and the group of each.

    Groups have ``row_id``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    """
    n_bands = bands_for(percent)
    kind = docs.select(F.struct("*").alias("doc")).schema["doc"].dataType.simpleString()
    described = docs.select(F.struct("*").alias("doc")).mapInArrow(
        lambda rows: _describe(rows, n_bands), f"doc {kind}, n_shingles long, digest binary, bands array<long>"
    )
    described = freeze(described.withColumn("row_id", F.monotonically_increasing_id()), "signatures")
    rows = described.select("row_id", "doc.doc_id", "n_shingles", "digest")
    # Of a group's rows the one with the smallest id stays; rows without an id come last, and equals go by number.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first")
    classes = freeze(rows.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("row_id").alias("class_id"), first), "classes")
    # Every class is known by one of its rows; its signature and text are that row's.
    members = described.select(F.col("row_id").alias("class_id"), "bands").join(classes.select("class_id"), "class_id", "left_semi")
    banded = members.select("class_id", F.explode("bands").alias("key"))
    buckets = (
        banded.groupBy("key")
        .agg(F.count("*").alias("size"), F.sum(F.shiftright(F.xxhash64("class_id"), 16)).alias("who"))
        .where("size > 1")
        .groupBy("size", "who")  # bands that hold the same classes are compared once
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    sides = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(o, "block").alias("i"), F.greatest(o, "block").alias("j")))
    placed = banded.join(buckets, "key").withColumn("block", block).select("key", "class_id", "block", F.explode(sides).alias("part"))
    placed = freeze(placed.select("key", "part.i", "part.j", "block", "class_id"), "buckets")
    texts = described.select(F.col("row_id").alias("class_id"), "doc.text")
    compared = (
        placed.join(texts.hint("merge"), "class_id")  # one way at every size
        .select("key", "i", "j", "block", "class_id", "text")
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j", "block", "class_id")
    )
    merged = components(compared.mapInArrow(lambda rows: _compare(rows, percent), "a long, b long"))
    # Only linked classes look for the first row of their component; all others have their own.
    roots = merged.select(F.col("component").alias("id"), "component").distinct()
    linked = classes.join(merged.unionAll(roots).withColumnRenamed("id", "class_id"), "class_id")
    firsts = linked.groupBy("component").agg(F.min("first").alias("shared"))
    shared = linked.join(firsts, "component").select("class_id", "shared")
    named = classes.join(shared, "class_id", "left").select("digest", "n_shingles", F.coalesce("shared", "first").alias("first"))
    columns = ["row_id", "doc_id", "n_shingles"]
    grouped = rows.where("n_shingles > 0").join(named, ["digest", "n_shingles"]).select(
        *columns, F.col("first.doc_id").alias("component_id"), (F.col("row_id") == F.col("first.row_id")).alias("kept")
    )
    wordless = rows.where("n_shingles = 0").select(*columns, F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return described, grouped.unionAll(wordless)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked, directly or through others, at ``percent`` of shared shingles or more.

    Returns for every row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable, null if none has
    one) and ``kept`` (true for one row of each group: the first with that id).
    """
    return _groups(docs.select("doc_id", "text"), percent)[1].drop("row_id")


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one row of each group, with all its columns; rows without words stay."""
    rows, groups = _groups(docs, percent)
    return rows.join(groups.where("not kept").select("row_id"), "row_id", "left_anti").select("doc.*")
