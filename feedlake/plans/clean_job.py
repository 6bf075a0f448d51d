"""The cleaning job: a clean status table and a quarantine from the raw lake.

Every run reads the whole raw lake and writes both tables into a folder of its own, so
a repeated run gives the same tables, late rows take their place as if they had always
been there, and readers of an earlier run are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.series import deduplicated_status
from feedlake.sources.lake import PARTITION_COLUMNS, append_partitioned, with_partitions

CLEAN_TABLE = "clean_status"
QUARANTINE_TABLE = "quarantine"


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write rows by system and UTC day; a large system-day is split over several files."""
    append_partitioned(with_partitions(rows).hint("rebalance", *PARTITION_COLUMNS), path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _per_day(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("system_key", F.to_date("snapshot_ts").alias("date")).agg(F.count("*").alias(name))


def clean_status(status: DataFrame, target: str) -> DataFrame:
    """Write both tables under ``target`` (a new folder) and account for every raw row.

    Returns per system and UTC day: ``raw_rows``, and how many of them are in the clean
    table, in the quarantine (no station id), or repeat a row that was kept.
    """
    raw = status.drop(*PARTITION_COLUMNS)
    clean = _write(deduplicated_status(raw), f"{target}/{CLEAN_TABLE}")
    quarantine = _write(raw.where(F.col("station_id").isNull()), f"{target}/{QUARANTINE_TABLE}")
    day = ["system_key", "date"]
    counted = (
        _per_day(raw, "raw_rows")
        .join(_per_day(clean, "clean_rows"), day, "left")
        .join(_per_day(quarantine, "quarantined_rows"), day, "left")
        .na.fill(0, ["clean_rows", "quarantined_rows"])
    )
    return counted.withColumn("repeated_rows", F.col("raw_rows") - F.col("clean_rows") - F.col("quarantined_rows"))
