"""Hard negatives: rows of another label that score just below an anchor's positives.

Vectors become integers, and a score is an inner product, so results are exact.  Anchors
are a stated query set and are compared with all rows, in blocks of ``BLOCK`` anchors:
a block is what the driver holds and a task gets, however many anchors there are.

Each comparison is a threshold join.  A block's vectors form an inverted index by groups
of dimensions.  An anchor's leading dimensions are left out while their norm, times the
longest row, stays below the anchor's threshold: they alone can't lift a row over it.
Partial scores are summed over the index, a pair is dropped once its partial score and
the product of both remaining norms stay below the threshold, and survivors are finished
on the dimensions left out.

A first threshold comes from the mean and spread of an anchor's scores, as expected to
leave a few times as many rows as are wanted.  Anchors that find fewer try again with a
lower one, down to the lowest that counts, so thresholds decide on speed only.

Each task hands on an anchor's best rows only, so neither equal vectors nor frequent
labels make a large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.session import freeze

#: Anchors compared at once, dimensions in an index group, and pairs held at once in a task.
BLOCK, GROUP, PAIRS = 8192, 8, 1 << 21
#: Rows expected above a first threshold for each one wanted, and the factor for every further try.
AMPLE, WIDER = 4.0, 16.0


def _exact(bound: float) -> type:
    """The fastest type in which sums up to ``bound`` are exact."""
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


class ThresholdIndex:
    """Vectors of one block by groups of dimensions, without the dimensions that a threshold makes needless."""

    def __init__(self, vectors: np.ndarray, least: np.ndarray, longest: float):
        width = vectors.shape[1]
        self.cuts = list(range(0, width, GROUP)) + [width]
        squares = np.cumsum(vectors.astype(np.float64) ** 2, axis=1)
        #: Norm of the first 0, GROUP, 2 * GROUP ... dimensions of each vector.
        norms = np.sqrt(np.column_stack([np.zeros(len(vectors)), *(squares[:, cut - 1] for cut in self.cuts[1:])]))
        skipped = np.maximum((norms * longest * (1 + 1e-9) < least[:, None]).sum(axis=1) - 1, 0)
        self.order = np.argsort(skipped, kind="stable")  # those in the first groups' lists come first in all lists
        self.skipped, self.norms, self.least = skipped[self.order], norms[self.order], least[self.order]
        self.type = _exact(longest * float(norms[:, -1].max(initial=0)) + 1)
        self.vectors = vectors[self.order].astype(self.type)

    def join(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vector, row and score of every pair that reaches the vector's threshold."""
        rows = rows.astype(self.type)
        sums = np.zeros((len(self.vectors), len(rows)), self.type)
        for group, (start, end) in enumerate(zip(self.cuts, self.cuts[1:])):
            listed = np.searchsorted(self.skipped, group, "right")
            if listed:
                sums[:listed] += self.vectors[:listed, start:end] @ rows[:, start:end].T
        squares = np.cumsum(rows.astype(np.float64) ** 2, axis=1)
        lengths = np.sqrt(np.vstack([np.zeros(len(rows)), *(squares[:, cut - 1] for cut in self.cuts[1:])]))
        vector, row = [], []
        for group in np.unique(self.skipped):
            of = slice(*np.searchsorted(self.skipped, [group, group + 1]))
            rest = self.norms[of, group, None] * lengths[group] * (1 + 1e-9)
            found = np.nonzero(sums[of] + rest >= self.least[of, None])
            vector.append(found[0] + of.start)
            row.append(found[1])
        vector, row = np.concatenate(vector), np.concatenate(row)
        scores = sums[vector, row].astype(np.int64)
        for group in range(self.skipped.max(initial=0)):
            late = np.flatnonzero(self.skipped[vector] > group)
            part = slice(self.cuts[group], self.cuts[group + 1])
            scores[late] += np.einsum("ij,ij->i", self.vectors[vector[late], part], rows[row[late], part]).astype(np.int64)
        kept = scores >= self.least[vector]
        return self.order[vector[kept]], row[kept], scores[kept]


def best(found: pd.DataFrame, most: int) -> pd.DataFrame:
    """The first ``most`` rows of every ``slot``: higher scores, then smaller ids."""
    found = found.sort_values(["slot", "score", "id"], ascending=[True, False, True], kind="stable")
    return found[found.groupby("slot").cumcount() < most]


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The integer vectors of a batch, filled up with zeros to one width."""
    lists = batch.column("vector")
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(rows: DataFrame, block: pd.DataFrame, slots: pd.DataFrame, same: bool, most: int, width: int, longest: float) -> DataFrame:
    """The best rows of each slot: of its anchor's label or of others, with ``low`` <= score <= ``high``.

    ``slots`` has ``slot``, ``anchor`` (a position in ``block``), ``low`` and ``high``.
    """
    vectors, ids, labels = np.stack(block["vector"].to_list()), block["vec_id"].to_numpy(), block["label"].to_numpy()
    anchors, at = np.unique(slots["anchor"].to_numpy(), return_inverse=True)
    least = np.full(len(anchors), np.inf)
    np.minimum.at(least, at, slots["low"].to_numpy(np.float64))
    wanted = slots.assign(at=at)[["at", "slot", "low", "high"]]
    held = rows.sparkSession.sparkContext.broadcast((vectors[anchors], ids[anchors], labels[anchors], least, wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, ids, labels, least, wanted = held.value
        index = ThresholdIndex(vectors, least, longest)
        top = pd.DataFrame({"slot": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
        for batch in batches:
            row_ids, row_labels, all_rows = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _vectors(batch, width)
            step = max(1, PAIRS // len(ids))
            for start in range(0, len(row_ids), step):
                anchor, row, score = index.join(all_rows[start : start + step])
                row += start
                fit = ((row_labels[row] == labels[anchor]) == same) & (row_ids[row] != ids[anchor])
                pairs = pd.DataFrame({"at": anchor[fit], "id": row_ids[row[fit]], "score": score[fit]}).merge(wanted, on="at")
                pairs = pairs[(pairs["score"] >= pairs["low"]) & (pairs["score"] <= pairs["high"])]
                if len(pairs):
                    top = best(pd.concat([top, pairs[["slot", "id", "score"]]]), most)
        yield pa.RecordBatch.from_pandas(top, preserve_index=False)

    found = rows.mapInArrow(search, "slot long, id long, score long")
    return found.withColumn("rank", F.expr("row_number() over (partition by slot order by score desc, id)")).where(F.col("rank") <= most)


def _fill(
    rows: DataFrame, block: pd.DataFrame, slots: pd.DataFrame, thresholds: Callable[[pd.DataFrame, float], np.ndarray], **how
) -> list[DataFrame]:
    """Search with falling thresholds until each slot has its rows or its ``floor`` is reached."""
    found, wider = [], AMPLE
    while len(slots):
        low = np.maximum(slots["floor"].to_numpy(), np.floor(thresholds(slots, wider * how["most"])))
        step = freeze(_search(rows, block, slots.assign(low=low), **how), "scored")
        counts = step.groupBy("slot").count().toPandas().set_index("slot")["count"]  # a row for each slot of this block at most
        full = (slots["slot"].map(counts).fillna(0).to_numpy() >= how["most"]) | (low <= slots["floor"].to_numpy())
        done = rows.sparkSession.createDataFrame(pd.DataFrame({"slot": slots["slot"].to_numpy()[full]}), "slot long")
        found.append(step.join(done, "slot", "left_semi"))
        slots, wider = slots[~full], wider * WIDER
    return found


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """Negatives of the rows for which ``anchors`` holds, for each of their best positives.

    ``rows`` has ``vec_id`` long, ``label`` int and ``vector`` array of integers.  An
    anchor's positives are the best other rows of its label; a positive's negatives are
    the best rows of other labels that score between ``least_percent`` and
    ``most_percent`` of what the positive scores.  Ties go to smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label or vector, or a null in
    the vector, take no part.  Rows that repeat an id count once, with the smallest label
    and then the smallest vector.  Shorter vectors are filled up with zeros.
    """
    spark = rows.sparkSession
    sound = rows.where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    single = sound.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    table = freeze(single.select("vec_id", F.col("row.label").cast("int").alias("label"), F.col("row.vector").cast("array<long>").alias("vector")), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    size = table.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.max(norm).alias("longest")).first()
    if not size.rows:
        return spark.createDataFrame([], RESULT)
    how = {"width": max(1, size.width), "longest": size.longest}
    spread = _spread(table, how["width"])
    chosen = freeze(table.where(anchors), "anchors")
    blocks = -(-chosen.count() // BLOCK)
    found = []
    for number in range(blocks):
        mine = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        found.append(_block_negatives(table, mine, size.rows, spread, positives, negatives, least_percent, most_percent, how))
    result = spark.createDataFrame([], RESULT)
    for part in found:
        result = result.unionAll(part)
    return result


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _spread(table: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of each dimension over all rows."""
    at = lambda i: F.coalesce(F.get("vector", F.lit(i)), F.lit(0)).cast("double")
    row = table.agg(*(F.avg(at(i)) for i in range(width)), *(F.var_pop(at(i)) for i in range(width))).first()
    return np.array(row[:width]), np.array(row[width:])


def _block_negatives(table, mine, total, spread, positives, negatives, least_percent, most_percent, how) -> DataFrame:
    block = mine.toPandas()  # about BLOCK rows
    block["vector"] = [np.pad(np.array(v, np.int64), (0, how["width"] - len(v))) for v in block["vector"]]
    vectors = np.stack(block["vector"].to_list())
    mean, deviation = vectors @ spread[0], np.sqrt(vectors.astype(np.float64) ** 2 @ spread[1]) + 1e-9
    normal = NormalDist()

    def thresholds(slots: pd.DataFrame, expected: float) -> np.ndarray:
        """Scores that about ``expected`` rows lie above, not counting those above ``high``."""
        middle, width = mean[slots["anchor"]], deviation[slots["anchor"]]
        above = np.array([normal.cdf(-min(z, 30.0)) for z in (slots["high"] - middle) / width])
        share = above + expected * slots["odds"].to_numpy() / total
        return np.array([-np.inf if s >= 0.5 else m - d * normal.inv_cdf(s) for s, m, d in zip(share, middle, width)])

    labels = table.groupBy("label").count().join(F.broadcast(table.sparkSession.createDataFrame(pd.DataFrame({"label": block["label"].unique()}), "label int")), "label")
    share = labels.toPandas().set_index("label")["count"] / total
    slots = pd.DataFrame({"slot": np.arange(len(block)), "anchor": np.arange(len(block)), "high": np.inf, "floor": -np.inf})
    slots["odds"] = (1 / block["label"].map(share)).to_numpy()
    nearest = pd.concat([part.toPandas() for part in _fill(table, block, slots, thresholds, same=True, most=positives, **how)])
    nearest = nearest.sort_values(["slot", "rank"], ignore_index=True)  # at most `positives` rows for each anchor of the block
    windows = pd.DataFrame(
        {
            "slot": np.arange(len(nearest)),
            "anchor": nearest["slot"],
            "floor": -(-nearest["score"] * least_percent // 100),
            "high": nearest["score"] * most_percent // 100,
            "odds": 1.0,
        }
    )
    open_windows = windows[windows["floor"] <= windows["high"]]
    named = pd.DataFrame(
        {
            "slot": windows["slot"],
            "anchor_id": block["vec_id"].to_numpy()[windows["anchor"]],
            "positive_id": nearest["id"],
            "positive_score": nearest["score"],
        }
    )
    names = table.sparkSession.createDataFrame(named, "slot long, anchor_id long, positive_id long, positive_score long")
    result = table.sparkSession.createDataFrame([], RESULT)
    for part in _fill(table, block, open_windows, thresholds, same=False, most=negatives, **how):
        result = result.unionAll(
            part.join(names, "slot").select(
                "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            )
        )
    return result
