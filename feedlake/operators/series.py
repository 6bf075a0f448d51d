"""Stored status made ready for analysis: retries collapsed, regular series, typical weeks.

Each ``*_SQL`` constant states the same table in DuckDB SQL over views named after
the stored tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.analytics import STATION, by_station
from feedlake.operators.documents import feed_stamp
from feedlake.schemas import STATUS_DATA

#: Columns of a stored row beside its station and poll.
VALUES = [name for name in STATUS_DATA.names if name not in ("system_key", "station_id", "snapshot_ts")]
SLOT_SECONDS = 1800


def deduplicated_status(status: DataFrame) -> DataFrame:
    """One row per station and feed stamp, with the number of stored ``copies`` it stands for.

    A retried poll stores the same feed stamp again; its first row stays.  Without a
    usable stamp every poll is its own.  Rows without a station id are left out.
    """
    stored = status.where(F.col("station_id").isNotNull())
    first = F.min(F.struct("snapshot_ts", *VALUES))
    kept = stored.groupBy(*STATION, feed_stamp().alias("feed_stamp")).agg(first.alias("first"), F.count("*").alias("copies"))
    return kept.select(*STATION, "feed_stamp", "first.*", "copies")


STATION_STATUS_DEDUP_VIEW_SQL = """
WITH stored AS (
  SELECT * FROM (SELECT * FROM status_lake UNION ALL BY NAME SELECT * FROM status_lake_legacy) WHERE station_id IS NOT NULL),
stamped AS (
  SELECT *, coalesce(nullif(feed_last_updated, 0), CAST(floor(epoch_us(snapshot_ts) / 1000000) AS BIGINT)) AS feed_stamp FROM stored),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY system_key, station_id, feed_stamp) AS copies,
         row_number() OVER (PARTITION BY system_key, station_id, feed_stamp ORDER BY snapshot_ts,
           feed_last_updated NULLS FIRST, num_bikes_available NULLS FIRST, num_ebikes_available NULLS FIRST,
           num_bikes_disabled NULLS FIRST, num_docks_available NULLS FIRST, num_docks_disabled NULLS FIRST,
           is_installed NULLS FIRST, is_renting NULLS FIRST, is_returning NULLS FIRST, last_reported NULLS FIRST) AS place
  FROM stamped)
SELECT system_key, station_id, feed_stamp, snapshot_ts, feed_last_updated, num_bikes_available, num_ebikes_available,
       num_bikes_disabled, num_docks_available, num_docks_disabled, is_installed, is_renting, is_returning, last_reported, copies
FROM ranked WHERE place = 1
"""


def _slot() -> Column:
    return F.floor(F.unix_seconds("snapshot_ts") / F.lit(SLOT_SECONDS))


def station_half_hour_series(status: DataFrame) -> DataFrame:
    """Bikes and docks of every station in every UTC half hour from its first row to its last.

    A slot shows the station's newest poll.  One without polls has NULL counts;
    ``system_polls`` then tells whether collection paused (0) or the station was missing.
    """
    polls = by_station(status).groupBy(*STATION, _slot().alias("slot"), "snapshot_ts")
    polls = polls.agg(F.max("num_bikes_available").alias("bikes"), F.max("num_docks_available").alias("docks"))
    newest = F.max_by(F.struct("bikes", "docks"), "snapshot_ts").alias("newest")
    slots = polls.groupBy(*STATION, "slot").agg(F.count("*").alias("polls"), newest)
    # Each slot also makes the empty ones that follow it.
    following = F.lead("slot").over(Window.partitionBy(*STATION).orderBy("slot"))
    until = slots.withColumn("until", F.coalesce(following - 1, F.col("slot")))
    filled = until.select(*STATION, "polls", "newest", F.posexplode(F.sequence("slot", "until")).alias("after", "slot"))
    by_system = status.select("system_key", "snapshot_ts").distinct().groupBy("system_key", _slot().alias("slot"))
    own = F.col("after") == 0
    return filled.join(by_system.agg(F.count("*").alias("system_polls")), ["system_key", "slot"], "left").select(
        *STATION,
        F.timestamp_seconds(F.col("slot") * SLOT_SECONDS).alias("slot_start"),
        F.when(own, F.col("polls")).otherwise(0).alias("polls"),
        F.coalesce("system_polls", F.lit(0)).alias("system_polls"),
        F.when(own, F.col("newest.bikes")).alias("bikes"),
        F.when(own, F.col("newest.docks")).alias("docks"),
    )


STATION_HALF_HOUR_SERIES_SQL = """
WITH stored AS (
  SELECT system_key, station_id, snapshot_ts, num_bikes_available, num_docks_available,
         time_bucket(INTERVAL 30 MINUTES, snapshot_ts) AS slot_start
  FROM (SELECT * FROM status_lake UNION ALL BY NAME SELECT * FROM status_lake_legacy)),
systems AS (SELECT system_key, slot_start, count(DISTINCT snapshot_ts) AS system_polls FROM stored GROUP BY ALL),
polls AS (SELECT system_key, station_id, slot_start, snapshot_ts, max(num_bikes_available) AS bikes, max(num_docks_available) AS docks
          FROM stored WHERE station_id IS NOT NULL GROUP BY ALL),
newest AS (SELECT *, count(*) OVER w AS polls, row_number() OVER (w ORDER BY snapshot_ts DESC) AS place
           FROM polls WINDOW w AS (PARTITION BY system_key, station_id, slot_start)),
slots AS (SELECT system_key, station_id, unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 30 MINUTES)) AS slot_start
          FROM polls GROUP BY system_key, station_id)
SELECT s.system_key, s.station_id, s.slot_start, coalesce(n.polls, 0) AS polls, coalesce(y.system_polls, 0) AS system_polls, n.bikes, n.docks
FROM slots s
LEFT JOIN (SELECT * FROM newest WHERE place = 1) n USING (system_key, station_id, slot_start)
LEFT JOIN systems y USING (system_key, slot_start)
"""


def station_week_profile(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Usual bikes, and the chance of none, of each station per local weekday and hour.

    Systems without a time zone are shown in UTC.
    """
    polls = by_station(status).groupBy(*STATION, "snapshot_ts").agg(F.max("num_bikes_available").alias("bikes"))
    zoned = polls.where(F.col("bikes").isNotNull()).join(registry.select("system_key", "timezone"), "system_key", "left")
    local = F.coalesce(F.from_utc_timestamp("snapshot_ts", F.col("timezone")), "snapshot_ts")
    hours = zoned.withColumn("local", local).groupBy(*STATION, "timezone", F.to_date("local").alias("day"), F.hour("local").alias("hour"))
    daily = hours.agg(F.count("*").alias("polls"), F.sum("bikes").alias("bikes"), F.count_if(F.col("bikes") == 0).alias("empty"))
    return (
        daily.groupBy(*STATION, (F.weekday("day") + 1).alias("weekday"), "hour", "timezone")
        .agg(
            F.sum("polls").alias("polls"),
            F.count("*").alias("days"),
            (F.sum("bikes") / F.sum("polls")).alias("avg_bikes"),
            (F.sum("empty") / F.sum("polls")).alias("empty_share"),
        )
    )


STATION_WEEK_PROFILE_SQL = """
WITH polls AS (SELECT system_key, station_id, snapshot_ts, max(num_bikes_available) AS bikes
               FROM status_lake WHERE station_id IS NOT NULL GROUP BY ALL),
local AS (SELECT p.*, r.timezone, timezone(coalesce(r.timezone, 'UTC'), snapshot_ts) AS local_ts
          FROM polls p LEFT JOIN bike_systems r USING (system_key) WHERE bikes IS NOT NULL)
SELECT system_key, station_id, CAST(isodow(local_ts) AS INTEGER) AS weekday, CAST(hour(local_ts) AS INTEGER) AS hour, timezone,
       count(*) AS polls, count(DISTINCT CAST(local_ts AS DATE)) AS days, avg(bikes) AS avg_bikes,
       count(*) FILTER (WHERE bikes = 0) / count(*) AS empty_share
FROM local GROUP BY ALL
"""
