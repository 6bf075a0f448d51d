"""Availability over any span of days, from one small summary per system and day.

A summary holds mergeable sketches of the bikes that stations had at the day's polls: a KLL
sketch for quantiles and a HyperLogLog sketch for the number of stations.  Their size does
not grow with the number of polls, and a span of days is reported by merging its summaries.

The lake is only appended to, so a day has new rows exactly if it has more rows than its
summary counted.  Only such days are read and summarised again; their new summaries are
appended, and readers take the one of each day that counted the most rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from feedlake.operators.analytics import STATION
from feedlake.session import freeze, use_utc
from feedlake.sources.lake import read_parquet

#: Sketch sizes: ranks are off by about 0.2 % with 2,000 items, station counts by 0.8 % with 2^14 registers.
RANK_ITEMS, REGISTERS_LOG2 = 2000, 14
#: Quantiles that a report gives, by column.
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
DAY = ["system_key", "date"]
SUMMARY = StructType([
    StructField("system_key", StringType()), StructField("date", DateType()), StructField("rows", LongType()),
    StructField("poll_values", LongType()), StructField("bikes", BinaryType()), StructField("stations", BinaryType()),
])


def summarise_days(status: DataFrame) -> DataFrame:
    """One summary per system and day of ``status``; a station's value at a poll is its largest count of bikes there."""
    polls = status.groupBy(*STATION, "date", "snapshot_ts").agg(F.count("*").alias("rows"), F.max("num_bikes_available").alias("bikes"))
    value = F.when(F.col("station_id").isNotNull(), F.col("bikes")).cast("bigint")
    return polls.withColumn("value", value).groupBy(*DAY).agg(
        F.sum("rows").alias("rows"),
        F.count("value").alias("poll_values"),
        F.kll_sketch_agg_bigint("value", RANK_ITEMS).alias("bikes"),
        F.hll_sketch_agg(F.when(F.col("value").isNotNull(), F.col("station_id")), REGISTERS_LOG2).alias("stations"),
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each system and day."""
    newest = F.max_by(F.struct("rows", "poll_values", "bikes", "stations"), "rows").alias("newest")
    return read_parquet(spark, path, SUMMARY).groupBy(*DAY).agg(newest).select(*DAY, "newest.*")


def renew_summaries(spark: SparkSession, status: DataFrame, path: str) -> DataFrame:
    """Summarise the days of ``status`` that have rows which their summary in ``path`` lacks; returns those days."""
    use_utc(spark)
    known = read_parquet(spark, path, SUMMARY).groupBy(*DAY).agg(F.max("rows").alias("known"))
    counted = status.groupBy(*DAY).agg(F.count("*").alias("rows")).join(known, DAY, "left")
    grown = freeze(counted.where(F.col("known").isNull() | (F.col("rows") > F.col("known"))).select(*DAY), "grown-days")
    summarise_days(status.join(grown, DAY, "left_semi")).write.mode("append").parquet(path)
    return grown


def availability(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per system and stored day: the values, stations and quantiles of that day and the ``days - 1`` before it."""
    ends = summaries.select(*DAY)
    reached = summaries.withColumn("date", F.explode(F.sequence("date", F.date_add("date", days - 1))))
    spans = reached.join(ends, DAY, "left_semi").groupBy(*DAY).agg(
        F.sum("poll_values").alias("poll_values"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations"),
        F.kll_merge_agg_bigint(F.when(F.col("poll_values") > 0, F.col("bikes"))).alias("bikes"),
    )
    at = lambda rank: F.when(F.col("poll_values") > 0, F.kll_sketch_get_quantile_bigint("bikes", F.lit(rank))).cast("double")
    return spans.select(*DAY, "poll_values", "stations", *(at(rank).alias(name) for name, rank in QUANTILES.items()))


def report_availability(spark: SparkSession, status: DataFrame, path: str) -> DataFrame:
    """Renew the summaries in ``path`` and report each week from them."""
    renew_summaries(spark, status, path)
    return availability(read_summaries(spark, path))
