"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from feedlake.llm import hard_negatives as negatives


def _expected(rows, is_anchor):
    rows = {i: (label, vector) for i, label, vector in sorted((r for r in rows if r[1] is not None and r[2] and None not in r[2]), reverse=True)}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    result = []
    for anchor in filter(is_anchor, rows):
        ranked = sorted((i for i in rows if i != anchor), key=lambda i: (-score(anchor, i), i))
        positives = [i for i in ranked if rows[i][0] == rows[anchor][0]][:5]
        for positive in positives:
            top = score(anchor, positive)
            fit = [i for i in ranked if rows[i][0] != rows[anchor][0] and 30 * top <= 100 * score(anchor, i) <= 90 * top]
            result += [(anchor, positive, n, i, top, score(anchor, i)) for n, i in enumerate(fit[:10], 1)]
    return sorted(result)


def _rows():
    """Made-up vectors: clusters, copies that hold a third of all rows, zeros, nulls, repeated ids, a lone label."""
    chance = random.Random(4)
    centres = [[chance.randint(-90, 90) for _ in range(21)] for _ in range(5)]
    rows = []
    for i in range(600):
        vector = centres[0] if i % 3 == 0 else [x + chance.randint(-40, 40) for x in chance.choice(centres)]
        rows.append((i, chance.randint(0, 3), vector))
    rows += [(600, 1, [0] * 21), (610, 2, None), (620, None, centres[1]), (630, 1, [None] * 21), (640, 9, centres[2]), (650, 1, [5, 5])]
    return rows + [rows[1], (2, 3, centres[3])]


def test_results_equal_all_pairs(spark, monkeypatch):
    rows = _rows()
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, label int, vector array<int>, slot int")
    expected = _expected(rows, lambda i: i % 10 == 0)
    for block, pairs in ((8192, 1 << 21), (25, 300)):  # one block, and several compared in small steps
        monkeypatch.setattr(negatives, "BLOCK", block)
        monkeypatch.setattr(negatives, "PAIRS", pairs)
        got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, got)) == expected


def test_index_finds_every_pair_above_its_threshold():
    chance = np.random.default_rng(1)
    for size in (60, 3_000, 60_000_000):  # sums that need one, two and eight byte more
        vectors, rows = chance.integers(-size, size, (70, 30)), chance.integers(-size, size, (90, 30))
        scores = vectors @ rows.T
        least = np.quantile(scores, chance.random(70), axis=None)
        index = negatives.ThresholdIndex(vectors, least, float(np.sqrt((rows.astype(float) ** 2).sum(1).max())))
        found = {(a, b): s for a, b, s in zip(*map(np.ndarray.tolist, index.join(rows)))}
        assert found == {(a, b): scores[a, b] for a in range(70) for b in range(90) if scores[a, b] >= least[a]}


def test_nothing_to_compare(spark):
    table = spark.createDataFrame([], "vec_id long, label int, vector array<int>")
    assert negatives.hard_negatives(table, F.col("vec_id") >= 0).collect() == []
    one = spark.createDataFrame([(1, 1, [3])], table.schema)
    assert negatives.hard_negatives(one, F.col("vec_id") >= 0).collect() == []
    assert negatives.hard_negatives(one, F.col("vec_id") < 0).collect() == []
