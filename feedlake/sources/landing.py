"""The landing area: one row per landed feed document or failed fetch.

A record is identified by ``landing_seq``; rows that share it are copies of
the same delivery and are collapsed.  Payloads stay text until they are
parsed, once, by ``parse_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import json as J

REQUEST_FAILED = "request_failed"
UNPARSEABLE = "unparseable"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read landed records (Parquet) with the fixed landing schema."""
    return spark.read.schema(schemas.LANDING).parquet(path)


def read_landing_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed records written as JSON lines envelopes."""
    return spark.read.schema(schemas.LANDING).json(path)


def spread_records(records: DataFrame, landing: DataFrame | None = None) -> DataFrame:
    """Hash-partition records by ``landing_seq``, so that copies meet and parsing is shared out.

    Filter first: every payload that is left moves once.  There are as many parts
    as the scan of ``landing`` (default: ``records``) has, so they stay as small as
    input splits, and ``spark.sql.shuffle.partitions`` at least.  The explicit count
    keeps adaptive execution from folding a small landing log into one task, since
    parsing is bound by CPU, not by bytes.
    """
    scan = records if landing is None else landing
    least = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(max(least, scan.rdd.getNumPartitions()), "landing_seq")


def dedup_records(records: DataFrame, landing: DataFrame | None = None) -> DataFrame:
    """One row per landed record: copies sharing ``landing_seq`` are dropped.

    Records with the same content but a different ``landing_seq`` are separate
    fetches and are all kept.  Copies are equal in every column, so any filter
    can come first; see ``spread_records`` for the partitioning.
    """
    return spread_records(records, landing).dropDuplicates(["landing_seq"])


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``doc`` (the payload as VARIANT) and the scan ``error``.

    ``error`` is ``request_failed`` for a NULL payload, ``unparseable`` for a
    payload that is not one strict JSON value, else NULL.
    """
    parsed = records.withColumn("doc", J.strict_parse(F.col("payload")))
    return parsed.withColumn(
        "error",
        F.when(F.col("payload").isNull(), F.lit(REQUEST_FAILED)).when(F.col("doc").isNull(), F.lit(UNPARSEABLE)),
    )


def scan_feed_documents(landing: DataFrame) -> DataFrame:
    """One row per record with its scan verdict (payload parsed once)."""
    parsed = parse_records(spread_records(landing))
    verdicts = parsed.select(
        "landing_seq",
        "system_key",
        "snapshot_ts",
        "url",
        "landed_at",
        F.col("error").isNull().alias("parsed"),
        "error",
    )
    return verdicts.dropDuplicates(["landing_seq"])
