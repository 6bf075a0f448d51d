"""Forecasting: how many bikes each station will have an hour later.

A forecast starts from the bikes at hand and moves them part of the way that the station
usually goes in the hour from then on, and part of the way back to its usual level.  Both
shares are fitted for each system by the absolute error they leave over past polls; sharing
nothing is among the choices, so a system without a daily pattern keeps its last value.

The fitted model is a table in a folder of its own.  Stations that it does not know keep
their last value too.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.operators.analytics import STATION, by_station
from feedlake.session import freeze

#: A forecast is for the first poll in this stretch of minutes after its origin.
EARLIEST, LATEST = 60, 90
SLOT_MINUTES = 30
#: Shares of the usual change and of the way back to the usual level that are tried.
CHANGES, RETURNS = (0.0, 0.25, 0.5, 0.75, 1.0), (0.0, 0.05, 0.1, 0.2, 0.35)
#: Polls for which a slot's average counts half, against the station's own average.
STEADY = 4
USUAL_TABLE, SHARES_TABLE = "usual_bikes", "shares"
ORIGIN = [*STATION, "origin_ts", "target_ts", "last_bikes", "actual_bikes"]


def station_values(status: DataFrame) -> DataFrame:
    """One row per station and poll that counted bikes: the largest count among its rows there."""
    polls = by_station(status).groupBy(*STATION, "snapshot_ts").agg(F.max("num_bikes_available").alias("bikes"))
    return polls.where(F.col("bikes").isNotNull())


def hour_ahead(values: DataFrame) -> DataFrame:
    """Each poll of a station with its first poll ``EARLIEST`` to ``LATEST`` minutes later, if there is one."""
    minutes = 60_000_000
    later = Window.partitionBy(*STATION).orderBy(F.unix_micros("snapshot_ts")).rangeBetween(EARLIEST * minutes, LATEST * minutes)
    target = F.min(F.struct("snapshot_ts", "bikes")).over(later)
    return values.withColumn("target", target).where(F.col("target").isNotNull()).select(
        *STATION,
        F.col("snapshot_ts").alias("origin_ts"),
        F.col("target.snapshot_ts").alias("target_ts"),
        F.col("bikes").alias("last_bikes"),
        F.col("target.bikes").alias("actual_bikes"),
    )


def _slot(time: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(time), F.lit(86_400)) / (SLOT_MINUTES * 60)).cast("int")


def usual_bikes(values: DataFrame) -> DataFrame:
    """Usual bikes of each station: its average (``level``), and for each half hour of the day (``slots``) as far as known.

    A slot seen in few polls leans on the level.
    """
    slots = values.groupBy(*STATION, _slot(F.col("snapshot_ts")).alias("slot")).agg(F.count("*").alias("n"), F.sum("bikes").alias("bikes"))
    stations = slots.groupBy(*STATION).agg(
        (F.sum("bikes") / F.sum("n")).alias("level"), F.map_from_entries(F.collect_list(F.struct("slot", F.struct("n", "bikes")))).alias("slots")
    )
    steady = lambda _, slot: (slot["bikes"] + STEADY * F.col("level")) / (slot["n"] + STEADY)
    return stations.withColumn("slots", F.transform_values("slots", steady))


def _moves(pairs: DataFrame, usual: DataFrame) -> DataFrame:
    """Add ``change``, the usual change from origin to target, and ``back``, the way to the usual level at the target."""
    at = lambda time: F.coalesce(F.try_element_at("slots", _slot(F.col(time))), F.col("level"))
    known = pairs.join(usual, STATION, "left")
    return known.withColumns(
        {"change": F.coalesce(at("target_ts") - at("origin_ts"), F.lit(0.0)), "back": F.coalesce(at("target_ts") - F.col("last_bikes"), F.lit(0.0))}
    ).drop("level", "slots")


def _forecast(change_share: Column, return_share: Column) -> Column:
    return F.greatest(F.lit(0.0), F.col("last_bikes") + change_share * F.col("change") + return_share * F.col("back"))


def fit(values: DataFrame, until: dt.datetime, folder: str) -> None:
    """Fit the model on the polls before ``until`` and keep it in ``folder`` (new).

    The shares are judged on the last quarter of the span, by averages of the days before
    it; the averages that are kept are of all days.
    """
    past = values.where(F.col("snapshot_ts") < F.lit(until))
    first, last = past.agg(F.min("snapshot_ts"), F.max("snapshot_ts")).first()
    judged_from = F.lit(last - (last - first) / 4 if first else until)
    pairs = _moves(hour_ahead(past.where(F.col("snapshot_ts") >= judged_from)), usual_bikes(past.where(F.col("snapshot_ts") < judged_from)))
    choices = list(product(CHANGES, RETURNS))
    errors = [F.avg(F.abs(_forecast(F.lit(c), F.lit(r)) - F.col("actual_bikes"))).alias(f"e{i}") for i, (c, r) in enumerate(choices)]
    scored = F.array(*(F.struct(F.col(f"e{i}").alias("error"), F.lit(c).alias("change_share"), F.lit(r).alias("return_share")) for i, (c, r) in enumerate(choices)))
    shares = pairs.groupBy("system_key").agg(*errors).select("system_key", F.array_min(scored).alias("best"))
    shares.select("system_key", "best.*").write.parquet(f"{folder}/{SHARES_TABLE}")
    usual_bikes(past).write.parquet(f"{folder}/{USUAL_TABLE}")


def predict(spark: SparkSession, pairs: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_bikes`` to pairs of polls by the model in ``folder``; never null or negative."""
    usual, shares = (spark.read.parquet(f"{folder}/{table}") for table in (USUAL_TABLE, SHARES_TABLE))
    moved = _moves(pairs, usual).join(shares.drop("error"), "system_key", "left")
    forecast = _forecast(F.coalesce("change_share", F.lit(0.0)), F.coalesce("return_share", F.lit(0.0)))
    return moved.select(*ORIGIN, forecast.alias("predicted_bikes"))


def forecast_station_bikes(spark: SparkSession, status: DataFrame, split: dt.datetime, folder: str) -> DataFrame:
    """Learn from the polls before ``split``, keep the model in ``folder`` and score every poll from then on."""
    values = freeze(station_values(status), "station-values")
    fit(values, split, folder)
    held_out = values.where(F.col("snapshot_ts") >= F.lit(split))
    return predict(spark, hour_ahead(held_out), folder)
