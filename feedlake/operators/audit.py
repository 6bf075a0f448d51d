"""Stored status polls against the documents they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.discovery import POLL
from feedlake.schemas import STATUS_DATA_COLUMNS


def compare_polls(polls: DataFrame, documents: DataFrame, stored: DataFrame) -> DataFrame:
    """How far the stored rows of each poll agree with its document.

    ``polls`` (system_key, snapshot_ts) have a document; ``documents`` are its status rows, none
    if it was rejected.  Rows are paired at most once, whole or by station id, and NULL equals NULL.
    ``verdict`` is ``equal``, ``values`` (the same stations with other values) or ``stations``.
    Polls that are not stored are left out.
    """
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    sides = documents.select(*STATUS_DATA_COLUMNS, one.alias("sent"), zero.alias("kept")).unionAll(
        stored.select(*STATUS_DATA_COLUMNS, zero.alias("sent"), one.alias("kept"))
    )
    both = F.least("sent", "kept")
    sums = [F.sum("sent").alias("sent"), F.sum("kept").alias("kept")]
    # Rows move once: both groupings below are finer than this partitioning.
    rows = sides.repartition(*POLL, "station_id").groupBy(*STATUS_DATA_COLUMNS).agg(*sums)
    stations = rows.groupBy(*POLL, "station_id").agg(*sums, F.sum(both).alias("equal_rows"))
    found = stations.groupBy(*POLL).agg(
        F.sum("sent").alias("document_rows"), F.sum("kept").alias("stored_rows"), F.sum("equal_rows").alias("equal_rows"), F.sum(both).alias("equal_ids")
    )
    all_paired = lambda name: (F.col(name) == F.col("document_rows")) & (F.col(name) == F.col("stored_rows"))
    verdict = F.when(all_paired("equal_rows"), "equal").when(all_paired("equal_ids"), "values").otherwise("stations")
    return found.where("stored_rows > 0").join(polls, POLL, "left_semi").withColumn("verdict", verdict)
