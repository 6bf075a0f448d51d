"""Text quality by a sparse ensemble of rules over text statistics.

A random forest on labelled documents proposes rules: every path from a root to a
node is a conjunction of conditions on statistics of the text.  A logistic model with
an L1 penalty keeps the few that matter, and these become one Spark column
expression.  Training reads about ``MOST_LABELLED`` labelled documents at most, chosen
by a hash of their ids; scoring reads every whole text.

Null texts are empty.  Without labels of both kinds every score is the share of
label 1 (0.5 without any label).
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.sampling import in_sample
from feedlake.session import freeze, new_run_folder

MOST_LABELLED = 10_000
STATISTICS = (
    "words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "upper",
    "digits",
    "signs",
    "sign_runs",
    "repeated_lines",
    "line_length",
    "packed",
)
_DELETE_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_SIGN_RUN = re.compile(rb"[!-/:-@\[-`{-~]{2,}")


def statistics(text: str | None) -> tuple[float, ...]:
    """Values of ``STATISTICS`` for a whole text: counts as they are, all else as shares or means."""
    data = (text or "").encode("utf-8", "replace")
    size, words = max(1, len(data)), data.split()
    n, counts = max(1, len(words)), Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        float(len(words)),
        sum(map(len, words)) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        1 - len(data.translate(None, _UPPER)) / size if data else 0.0,
        1 - len(data.translate(None, _DIGITS)) / size if data else 0.0,
        1 - len(data.translate(None, _DELETE_SIGNS)) / size if data else 0.0,
        sum(1 for _ in _SIGN_RUN.finditer(data)) / n,
        1 - sum(map(len, set(lines))) / max(1, sum(map(len, lines))) if lines else 0.0,
        size / max(1, len(lines)),
        len(zlib.compress(data, 1)) / size,
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text.as_py()) for text in batch.column(1)]
            columns = [pa.array(c, pa.float64()) for c in zip(*rows)] if rows else [pa.array([], pa.float64())] * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


#: A condition: statistic, whether it is at most (or else above) the bound, and the bound.
Condition = tuple[str, bool, float]
Rule = tuple[Condition, ...]


def rules_of(nodes: list) -> list[Rule]:
    """The conjunction that leads to each node of the saved trees, in a stable order."""
    trees: dict[int, dict[int, object]] = {}
    for row in nodes:
        trees.setdefault(row["treeID"], {})[row["nodeData"]["id"]] = row["nodeData"]
    found: set[Rule] = set()

    def walk(tree: dict[int, object], node: int, path: Rule) -> None:
        if path:
            found.add(tuple(sorted(path)))
        data = tree[node]
        if data["leftChild"] >= 0:
            name, bound = STATISTICS[data["split"]["featureIndex"]], data["split"]["leftCategoriesOrThreshold"][0]
            walk(tree, data["leftChild"], (*path, (name, True, bound)))
            walk(tree, data["rightChild"], (*path, (name, False, bound)))

    for tree in trees.values():
        walk(tree, 0, ())
    return sorted(found)


def holds(rule: Rule) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    condition = F.lit(True)
    for name, at_most, bound in rule:
        condition &= F.col(name) <= bound if at_most else F.col(name) > bound
    return condition.cast("double")


class RuleModel:
    """Weighted rules and a constant; ``score`` is the column that they compile to."""

    def __init__(self, constant: float, weights: dict[Rule, float]):
        self.constant, self.weights = constant, weights

    def score(self) -> Column:
        total = F.lit(self.constant)
        for rule, weight in self.weights.items():
            total += F.lit(weight) * holds(rule)
        return 1 / (1 + F.exp(-total))


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> RuleModel:
    """Fit rules to ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs``."""
    spark = docs.sparkSession
    chosen = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = chosen.where(in_sample(most, F.lit(chosen.count())))
    # About ``most`` ids.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = with_statistics(labelled).join(F.broadcast(chosen), "doc_id")
    rows = freeze(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(measured).repartition(4), "labelled")
    kinds = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return RuleModel({0.0: -20.0, 1.0: 20.0}.get(next(iter(kinds), None), 0.0), {})
    forest = RandomForestClassifier(labelCol="label", numTrees=12, maxDepth=3, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=7)
    folder = new_run_folder(spark, "forest")
    forest.fit(rows).write().save(folder)
    rules = rules_of(spark.read.parquet(f"{folder}/data").collect())
    if not rules:
        return RuleModel(0.0, {})
    # One column for each rule; the penalty leaves most of them without weight.
    named = rows.select("label", *[holds(rule).alias(f"rule_{i}") for i, rule in enumerate(rules)])
    named = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="rules").transform(named).select("label", "rules")
    fitted = LogisticRegression(featuresCol="rules", labelCol="label", regParam=0.002, elasticNetParam=1.0, maxIter=50).fit(named)
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray()) if w}
    return RuleModel(float(fitted.intercept), weights)


def quality_scores(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every document."""
    return with_statistics(docs).select("doc_id", model.score().alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
