"""Station analytics over the stored lake: local time, availability, flows, outages, dimension.

Per-station series steps first hash-partition the rows by station, once;
the per-poll roll-up, the ordering window and the per-day or per-run
aggregate then all reuse that partitioning, so each report shuffles its input
a single time.  A station's series is bounded by its own number of polls, so
no single key can grow with the number of systems or stations.

Each ``*_SQL`` constant states the same report in DuckDB SQL over views
named after the stored tables; the tests compare the two.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


STATION = ["system_key", "station_id"]
#: Rows that a task of the series steps gets on average.
TASK_ROWS = 200_000


def task_count(rows: DataFrame) -> int:
    """As many partitions as the number of rows needs, so that a task's memory does not grow with the table."""
    return max(1, math.ceil(rows.count() / TASK_ROWS))


def by_station(rows: DataFrame) -> DataFrame:
    """Rows with a station id, hash-partitioned by station for the series steps; see ``task_count``."""
    return rows.where(F.col("station_id").isNotNull()).repartition(task_count(rows), *STATION)


def status_local_time(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Wall-clock time and day of each stored poll in its system's IANA zone."""
    polls = status.select("system_key", "snapshot_ts").distinct()
    zones = registry.select("system_key", "timezone")
    # Shift the instant by the zone's offset at that instant, then drop the zone
    # (the session clock is UTC, so the cast keeps the shifted wall-clock time).
    local = F.from_utc_timestamp("snapshot_ts", F.col("timezone")).cast("timestamp_ntz")
    joined = polls.join(zones, "system_key", "left").withColumn("local_ts", F.when(F.col("timezone").isNotNull(), local))
    offset = (F.unix_micros(F.col("local_ts").cast("timestamp")) - F.unix_micros("snapshot_ts")) / F.lit(60_000_000)
    return joined.select(
        "system_key",
        "snapshot_ts",
        "timezone",
        "local_ts",
        F.to_date("local_ts").alias("local_date"),
        offset.cast("int").alias("utc_offset_minutes"),
    )


STATUS_LOCAL_TIME_SQL = """
WITH polls AS (SELECT DISTINCT system_key, snapshot_ts FROM status_lake)
SELECT p.system_key, p.snapshot_ts, r.timezone,
       timezone(r.timezone, p.snapshot_ts) AS local_ts,
       CAST(timezone(r.timezone, p.snapshot_ts) AS DATE) AS local_date,
       CAST((epoch_us(timezone(r.timezone, p.snapshot_ts)) - epoch_us(timezone('UTC', p.snapshot_ts))) // 60000000 AS INTEGER)
         AS utc_offset_minutes
FROM polls p LEFT JOIN bike_systems r ON p.system_key = r.system_key
"""


def _per_poll(rows: DataFrame, *aggs: Column) -> DataFrame:
    return rows.groupBy(*STATION, "snapshot_ts", "date").agg(*aggs)


def station_flow_estimate(status: DataFrame) -> DataFrame:
    """Lower bounds of bikes arriving and leaving per station and UTC day."""
    polls = _per_poll(by_station(status), F.max("num_bikes_available").alias("bikes"))
    order = Window.partitionBy(*STATION).orderBy("snapshot_ts")
    paired = polls.withColumn("before", F.lag("bikes").over(order)).where(
        F.col("bikes").isNotNull() & F.col("before").isNotNull()
    )
    delta = (F.col("bikes") - F.col("before")).cast("bigint")
    return (
        paired.withColumn("delta", delta)
        .groupBy(*STATION, F.to_date("snapshot_ts").alias("date"))
        .agg(
            F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(F.lit(0))).cast("bigint").alias("arrivals"),
            F.sum(F.when(F.col("delta") < 0, -F.col("delta")).otherwise(F.lit(0))).cast("bigint").alias("departures"),
            F.count(F.lit(1)).alias("pairs"),
        )
    )


STATION_FLOW_ESTIMATE_SQL = """
WITH polls AS (SELECT system_key, station_id, snapshot_ts, max(num_bikes_available) AS bikes
               FROM status_lake WHERE station_id IS NOT NULL GROUP BY 1, 2, 3),
paired AS (SELECT *, lag(bikes) OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts) AS before FROM polls)
SELECT system_key, station_id, CAST(timezone('UTC', snapshot_ts) AS DATE) AS date,
       CAST(sum(CASE WHEN bikes > before THEN bikes - before ELSE 0 END) AS BIGINT) AS arrivals,
       CAST(sum(CASE WHEN bikes < before THEN before - bikes ELSE 0 END) AS BIGINT) AS departures,
       count(*) AS pairs
FROM paired WHERE bikes IS NOT NULL AND before IS NOT NULL GROUP BY 1, 2, 3
"""


def daily_station_availability(status: DataFrame) -> DataFrame:
    polls = _per_poll(
        by_station(status), F.max("num_bikes_available").alias("bikes"), F.max("num_docks_available").alias("docks")
    )
    return polls.groupBy(*STATION, "date").agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("bikes").alias("avg_bikes"),
        F.min("bikes").alias("min_bikes"),
        F.max("bikes").alias("max_bikes"),
        F.count_if(F.col("bikes") == 0).alias("empty_polls"),
        F.count_if(F.col("docks") == 0).alias("full_polls"),
    )


DAILY_STATION_AVAILABILITY_SQL = """
WITH polls AS (SELECT system_key, station_id, date, snapshot_ts, max(num_bikes_available) AS bikes,
                      max(num_docks_available) AS docks
               FROM status_lake WHERE station_id IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT system_key, station_id, date, count(*) AS polls, avg(bikes)::DOUBLE AS avg_bikes,
       min(bikes) AS min_bikes, max(bikes) AS max_bikes,
       count(*) FILTER (WHERE bikes = 0) AS empty_polls, count(*) FILTER (WHERE docks = 0) AS full_polls
FROM polls GROUP BY 1, 2, 3
"""


def system_daily_summary(status: DataFrame) -> DataFrame:
    return status.groupBy("system_key", "date").agg(
        F.count_distinct("snapshot_ts").alias("polls"),
        F.count_distinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("num_bikes_available").cast("bigint").alias("sum_bikes"),
        F.sum("num_ebikes_available").cast("bigint").alias("sum_ebikes"),
        F.count_if(F.col("is_renting")).alias("renting_rows"),
    )


SYSTEM_DAILY_SUMMARY_SQL = """
SELECT system_key, date, count(DISTINCT snapshot_ts) AS polls, count(DISTINCT station_id) AS stations,
       count(*) AS rows, CAST(sum(num_bikes_available) AS BIGINT) AS sum_bikes,
       CAST(sum(num_ebikes_available) AS BIGINT) AS sum_ebikes, count(*) FILTER (WHERE is_renting) AS renting_rows
FROM status_lake GROUP BY 1, 2
"""


def station_outage_periods(status: DataFrame) -> DataFrame:
    """Runs of consecutive known polls in which a station was not renting."""
    polls = _per_poll(
        by_station(status),
        F.count_if(F.col("is_renting") == F.lit(False)).alias("false_rows"),
        F.count("is_renting").alias("known_rows"),
    ).where(F.col("known_rows") > 0)
    down = polls.withColumn("down", F.col("false_rows") > 0)
    order = Window.partitionBy(*STATION).orderBy("snapshot_ts")
    starts = down.withColumn("run", F.sum(F.when(F.col("down") != F.lag("down", 1, False).over(order), 1).otherwise(0)).over(order))
    up_after = F.when(~F.col("down"), F.col("snapshot_ts"))
    runs = starts.groupBy(*STATION, "run").agg(
        F.first("down").alias("down_run"),
        F.min(F.when(F.col("down"), F.col("snapshot_ts"))).alias("start_ts"),
        F.max(F.when(F.col("down"), F.col("snapshot_ts"))).alias("last_false_ts"),
        F.count_if(F.col("down")).alias("polls"),
        F.min(up_after).alias("first_up"),
    )
    following = Window.partitionBy(*STATION).orderBy("run")
    ends = runs.withColumn("end_ts", F.lead("first_up").over(following))
    return ends.where(F.col("polls") > 0).select(*STATION, "start_ts", "last_false_ts", "end_ts", "polls")


STATION_OUTAGE_PERIODS_SQL = """
WITH polls AS (SELECT system_key, station_id, snapshot_ts,
                      bool_or(is_renting = false) AS down, count(is_renting) AS known
               FROM status_lake WHERE station_id IS NOT NULL GROUP BY 1, 2, 3),
known AS (SELECT *, coalesce(lag(down) OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts), false) AS was_down
          FROM polls WHERE known > 0),
marked AS (SELECT *, sum(CASE WHEN down <> was_down THEN 1 ELSE 0 END)
                     OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts) AS run
           FROM known),
runs AS (SELECT system_key, station_id, run, bool_or(down) AS down_run,
                min(snapshot_ts) AS start_ts, max(snapshot_ts) AS last_ts, count(*) AS polls
         FROM marked GROUP BY 1, 2, 3),
ended AS (SELECT *, lead(start_ts) OVER (PARTITION BY system_key, station_id ORDER BY run) AS end_ts FROM runs)
SELECT system_key, station_id, start_ts, last_ts AS last_false_ts, end_ts, polls
FROM ended WHERE down_run
"""


def latest_station_status(status: DataFrame) -> DataFrame:
    """Each station's newest row (ties: greatest bikes, docks, renting; NULL lowest)."""
    pick = F.struct("snapshot_ts", "num_bikes_available", "num_docks_available", "is_renting", "feed_last_updated", "num_ebikes_available")
    stored = status.where(F.col("station_id").isNotNull())
    # The newest time alone needs no sorting in the scan's tasks; only rows of that poll are then compared.
    newest = stored.groupBy(*STATION).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    rows = stored.join(newest, [*STATION, "snapshot_ts"], "left_semi")
    latest = rows.groupBy(*STATION).agg(F.max(pick).alias("top"), F.count("*").alias("rows_at_latest"))
    return latest.select(*STATION, "top.*", "rows_at_latest").select(
        *STATION,
        "snapshot_ts",
        "feed_last_updated",
        "num_bikes_available",
        "num_ebikes_available",
        "num_docks_available",
        "is_renting",
        "rows_at_latest",
    )


LATEST_STATION_STATUS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY system_key, station_id
             ORDER BY snapshot_ts DESC, num_bikes_available DESC NULLS LAST, num_docks_available DESC NULLS LAST,
                      is_renting DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY system_key, station_id, snapshot_ts) AS rows_at_ts
  FROM status_lake WHERE station_id IS NOT NULL)
SELECT system_key, station_id, snapshot_ts, feed_last_updated, num_bikes_available, num_ebikes_available,
       num_docks_available, is_renting, rows_at_ts AS rows_at_latest
FROM ranked WHERE rn = 1
"""

INFO_ATTRIBUTES = ["name", "lat", "lon", "capacity", "region_id", "station_type"]


def _copy() -> Column:
    """An information row's attributes in the order that copies are compared by, NULL first."""
    return F.struct("name", "capacity", "lat", "lon", "region_id", "station_type")


def _smallest_copy() -> Column:
    return F.min(_copy())


def station_information_current(information: DataFrame) -> DataFrame:
    """Each station's newest information row (ties: as in ``_smallest_copy``)."""
    # Newest first and then the smallest copy, as one minimum that tasks can combine early.
    newest = F.struct((-F.unix_micros("snapshot_ts")).alias("age"), "snapshot_ts", _copy().alias("copy"))
    current = information.where(F.col("station_id").isNotNull()).groupBy(*STATION).agg(F.min(newest).alias("top"))
    return current.select(*STATION, "top.snapshot_ts", *[f"top.copy.{c}" for c in INFO_ATTRIBUTES])


STATION_INFORMATION_CURRENT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY system_key, station_id
             ORDER BY snapshot_ts DESC, name ASC NULLS FIRST, capacity ASC NULLS FIRST) AS rn
  FROM info_lake WHERE station_id IS NOT NULL)
SELECT system_key, station_id, snapshot_ts, name, lat, lon, capacity, region_id, station_type
FROM ranked WHERE rn = 1
"""


def station_information_history(information: DataFrame) -> DataFrame:
    """Versions of each station's attributes with their validity days."""
    copies = by_station(information).groupBy(*STATION, "date").agg(_smallest_copy().alias("copy"))
    flat = copies.select(*STATION, "date", *[F.col(f"copy.{c}").alias(c) for c in INFO_ATTRIBUTES])
    order = Window.partitionBy(*STATION).orderBy("date")
    same = F.lit(True)
    for c in INFO_ATTRIBUTES:
        same = same & F.lag(c).over(order).eqNullSafe(F.col(c))
    first = F.lag("date").over(order).isNull()
    versions = flat.withColumn("version", F.sum(F.when(first | ~same, 1).otherwise(0)).over(order))
    runs = versions.groupBy(*STATION, "version", *INFO_ATTRIBUTES).agg(
        F.min("date").alias("valid_from"), F.count(F.lit(1)).alias("copies")
    )
    following = Window.partitionBy(*STATION).orderBy("version")
    return runs.withColumn("valid_to", F.lead("valid_from").over(following)).select(
        *STATION, "valid_from", "valid_to", *INFO_ATTRIBUTES, "copies"
    )


STATION_INFORMATION_HISTORY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY system_key, station_id, date ORDER BY name ASC NULLS FIRST, capacity ASC NULLS FIRST,
                                lat ASC NULLS FIRST, lon ASC NULLS FIRST, region_id ASC NULLS FIRST, station_type ASC NULLS FIRST) AS rn
  FROM info_lake WHERE station_id IS NOT NULL),
copies AS (SELECT system_key, station_id, date, name, lat, lon, capacity, region_id, station_type FROM ranked WHERE rn = 1),
lagged AS (SELECT *, lag(date) OVER w AS p_date, lag(name) OVER w AS p_name, lag(lat) OVER w AS p_lat,
                  lag(lon) OVER w AS p_lon, lag(capacity) OVER w AS p_capacity, lag(region_id) OVER w AS p_region_id,
                  lag(station_type) OVER w AS p_station_type
           FROM copies WINDOW w AS (PARTITION BY system_key, station_id ORDER BY date)),
marked AS (SELECT *, sum(CASE WHEN p_date IS NULL OR p_name IS DISTINCT FROM name OR p_lat IS DISTINCT FROM lat
                              OR p_lon IS DISTINCT FROM lon OR p_capacity IS DISTINCT FROM capacity
                              OR p_region_id IS DISTINCT FROM region_id OR p_station_type IS DISTINCT FROM station_type
                         THEN 1 ELSE 0 END) OVER (PARTITION BY system_key, station_id ORDER BY date) AS version
           FROM lagged),
runs AS (SELECT system_key, station_id, version, min(date) AS valid_from, count(*) AS copies,
                any_value(name) AS name, any_value(lat) AS lat, any_value(lon) AS lon, any_value(capacity) AS capacity,
                any_value(region_id) AS region_id, any_value(station_type) AS station_type
         FROM marked GROUP BY 1, 2, 3)
SELECT system_key, station_id, valid_from,
       lead(valid_from) OVER (PARTITION BY system_key, station_id ORDER BY version) AS valid_to,
       name, lat, lon, capacity, region_id, station_type, copies
FROM runs
"""


def status_with_station_info(status: DataFrame, information: DataFrame) -> DataFrame:
    """Every status row with the same day's station name, capacity and location.

    Rows without a station id cannot match and bypass the join, so a mass of
    NULL ids never lands on one join task.
    """
    daily = information.where(F.col("station_id").isNotNull()).groupBy("system_key", "date", "station_id").agg(
        _smallest_copy().alias("copy")
    )
    info = daily.select("system_key", "date", "station_id", "copy.name", "copy.capacity", "copy.lat", "copy.lon")
    cols = ["system_key", "snapshot_ts", "station_id", "num_bikes_available", "num_docks_available"]
    with_id = status.where(F.col("station_id").isNotNull()).join(info, ["system_key", "date", "station_id"], "left")
    without_id = status.where(F.col("station_id").isNull()).select(
        *cols,
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("int").alias("capacity"),
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
    )
    return with_id.select(*cols, "name", "capacity", "lat", "lon").unionByName(without_id)


STATUS_WITH_STATION_INFO_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY system_key, date, station_id
             ORDER BY name ASC NULLS FIRST, capacity ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST) AS rn
  FROM info_lake WHERE station_id IS NOT NULL),
info AS (SELECT system_key, date, station_id, name, capacity, lat, lon FROM ranked WHERE rn = 1)
SELECT s.system_key, s.snapshot_ts, s.station_id, s.num_bikes_available, s.num_docks_available,
       i.name, i.capacity, i.lat, i.lon
FROM status_lake s LEFT JOIN info i
  ON s.system_key = i.system_key AND s.date = i.date AND s.station_id = i.station_id
"""
