"""Collection monitoring over the stored lake: sampling, gaps, stamps, ids, freshness.

Each report is one or two aggregations over the status table (current and
older files together unless a report says otherwise).  Aggregates rely on
partial aggregation before their shuffle; the few window steps are keyed by
system, over distinct polls only, so a task holds one system's poll times.

Each ``*_SQL`` constant states the same report in DuckDB SQL over views
named after the stored tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.integrity import FRESHNESS_LIMIT_MINUTES, GRAIN, minutes_between
from feedlake.sources import registry as R

SCHEDULED_POLLS_PER_DAY = 48
GAP_MINUTES = 60
STALE_REPORT_SECONDS = 86_400

# The status table in the reference SQL: both file generations by column name.
STATUS_TABLE_SQL = "(SELECT * FROM status_lake UNION ALL BY NAME SELECT * FROM status_lake_legacy)"


def _stamped(status: DataFrame) -> Column:
    return F.col("feed_last_updated").isNotNull() & (F.col("feed_last_updated") != 0)


def snapshots_per_hour(status: DataFrame) -> DataFrame:
    hourly = status.withColumn("hour", F.date_trunc("hour", "snapshot_ts"))
    return hourly.groupBy("system_key", "hour").agg(
        F.count_distinct("snapshot_ts").alias("polls"), F.count(F.lit(1)).alias("rows")
    )


SNAPSHOTS_PER_HOUR_SQL = f"""
SELECT system_key, date_trunc('hour', snapshot_ts) AS hour,
       count(DISTINCT snapshot_ts) AS polls, count(*) AS rows
FROM {STATUS_TABLE_SQL} GROUP BY 1, 2
"""


def collection_gaps(status: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Neighbouring stored snapshots of a system more than ``gap_minutes`` apart.

    Polls are paired within each UTC day by a window over that day only, and
    each day's first poll is paired with the last poll of the system's
    previous day with polls, found by a window over one row per day; no
    window partition grows with the length of the history.
    """
    polls = status.select("system_key", "snapshot_ts", F.to_date("snapshot_ts").alias("day")).distinct()
    in_day = Window.partitionBy("system_key", "day").orderBy("snapshot_ts")
    same_day = polls.select("system_key", F.col("snapshot_ts").alias("gap_start"), F.lead("snapshot_ts").over(in_day).alias("gap_end"))
    days = polls.groupBy("system_key", "day").agg(F.min("snapshot_ts").alias("first"), F.max("snapshot_ts").alias("last"))
    by_day = Window.partitionBy("system_key").orderBy("day")
    across = days.select("system_key", F.lag("last").over(by_day).alias("gap_start"), F.col("first").alias("gap_end"))
    pairs = same_day.unionByName(across).where(F.col("gap_start").isNotNull() & F.col("gap_end").isNotNull())
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return pairs.where(micros > F.lit(gap_minutes * 60_000_000)).select(
        "system_key", "gap_start", "gap_end", F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("gap_seconds")
    )


COLLECTION_GAPS_SQL = f"""
WITH polls AS (SELECT DISTINCT system_key, snapshot_ts FROM {STATUS_TABLE_SQL}),
paired AS (SELECT system_key, snapshot_ts AS gap_start,
                  lead(snapshot_ts) OVER (PARTITION BY system_key ORDER BY snapshot_ts) AS gap_end FROM polls)
SELECT system_key, gap_start, gap_end, CAST(floor(epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS BIGINT) AS gap_seconds
FROM paired WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""


def polls_per_day(status: DataFrame) -> DataFrame:
    daily = status.groupBy("system_key", "date").agg(F.count_distinct("snapshot_ts").alias("polls"))
    return daily.withColumn("coverage", F.col("polls") / F.lit(float(SCHEDULED_POLLS_PER_DAY)))


POLLS_PER_DAY_SQL = f"""
SELECT system_key, date, count(DISTINCT snapshot_ts) AS polls, count(DISTINCT snapshot_ts) / 48.0 AS coverage
FROM {STATUS_TABLE_SQL} GROUP BY 1, 2
"""


def feed_staleness(status: DataFrame) -> DataFrame:
    """Age of the feed stamp at poll time, per system, over stamped polls."""
    stamped = status.where(_stamped(status)).select("system_key", "snapshot_ts", "feed_last_updated").distinct()
    lag = F.unix_seconds("snapshot_ts") - F.col("feed_last_updated")
    return stamped.withColumn("lag", lag).groupBy("system_key").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
    )


FEED_STALENESS_SQL = f"""
WITH stamped AS (SELECT DISTINCT system_key, snapshot_ts, feed_last_updated FROM {STATUS_TABLE_SQL}
                 WHERE feed_last_updated IS NOT NULL AND feed_last_updated <> 0),
lagged AS (SELECT system_key, CAST(floor(epoch_us(snapshot_ts) / 1000000) AS BIGINT) - feed_last_updated AS lag FROM stamped)
SELECT system_key, count(*) AS polls, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag)::DOUBLE AS avg_lag
FROM lagged GROUP BY 1
"""


def stale_station_reports(status: DataFrame, limit_seconds: int = STALE_REPORT_SECONDS) -> DataFrame:
    age = F.unix_seconds("snapshot_ts") - F.col("last_reported")
    rows = status.where(F.col("station_id").isNotNull() & F.col("last_reported").isNotNull()).withColumn("age", age)
    stale = rows.where(F.col("age") > limit_seconds)
    return stale.groupBy("system_key", "station_id").agg(
        F.count(F.lit(1)).alias("stale_rows"),
        F.max("age").alias("max_age"),
        F.min("snapshot_ts").alias("first_stale"),
        F.max("snapshot_ts").alias("last_stale"),
    )


STALE_STATION_REPORTS_SQL = f"""
WITH aged AS (SELECT system_key, station_id, snapshot_ts,
                     CAST(floor(epoch_us(snapshot_ts) / 1000000) AS BIGINT) - last_reported AS age
              FROM {STATUS_TABLE_SQL} WHERE station_id IS NOT NULL AND last_reported IS NOT NULL)
SELECT system_key, station_id, count(*) AS stale_rows, max(age) AS max_age,
       min(snapshot_ts) AS first_stale, max(snapshot_ts) AS last_stale
FROM aged WHERE age > 86400 GROUP BY 1, 2
"""


def unstamped_polls(status: DataFrame) -> DataFrame:
    null_stamp = F.col("feed_last_updated").isNull()
    zero_stamp = F.col("feed_last_updated") == 0
    rows = status.where(null_stamp | zero_stamp)
    return rows.groupBy("system_key").agg(
        F.count_distinct(F.when(null_stamp, F.col("snapshot_ts"))).alias("null_stamp_polls"),
        F.count_distinct(F.when(zero_stamp, F.col("snapshot_ts"))).alias("zero_stamp_polls"),
        F.count(F.lit(1)).alias("rows"),
    )


UNSTAMPED_POLLS_SQL = f"""
SELECT system_key,
       count(DISTINCT CASE WHEN feed_last_updated IS NULL THEN snapshot_ts END) AS null_stamp_polls,
       count(DISTINCT CASE WHEN feed_last_updated = 0 THEN snapshot_ts END) AS zero_stamp_polls,
       count(*) AS rows
FROM {STATUS_TABLE_SQL} WHERE feed_last_updated IS NULL OR feed_last_updated = 0 GROUP BY 1
"""


def midnight_split_stamps(status: DataFrame) -> DataFrame:
    stamped = status.where(_stamped(status))
    groups = stamped.groupBy("system_key", "feed_last_updated").agg(
        F.count_distinct("date").alias("days"),
        F.count_distinct("snapshot_ts").alias("polls"),
        F.min("snapshot_ts").alias("first_snapshot"),
        F.max("snapshot_ts").alias("last_snapshot"),
    )
    return groups.where(F.col("days") > 1)


MIDNIGHT_SPLIT_STAMPS_SQL = f"""
SELECT system_key, feed_last_updated, count(DISTINCT date) AS days, count(DISTINCT snapshot_ts) AS polls,
       min(snapshot_ts) AS first_snapshot, max(snapshot_ts) AS last_snapshot
FROM {STATUS_TABLE_SQL} WHERE feed_last_updated IS NOT NULL AND feed_last_updated <> 0
GROUP BY 1, 2 HAVING count(DISTINCT date) > 1
"""


def null_station_ids_by_system(status: DataFrame) -> DataFrame:
    missing = F.col("station_id").isNull()
    groups = status.groupBy("system_key", "date").agg(
        F.count_if(missing).alias("null_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(missing, F.col("snapshot_ts"))).alias("polls_affected"),
    )
    return groups.where(F.col("null_rows") > 0)


NULL_STATION_IDS_BY_SYSTEM_SQL = f"""
SELECT system_key, date, count(*) FILTER (WHERE station_id IS NULL) AS null_rows, count(*) AS rows,
       count(DISTINCT CASE WHEN station_id IS NULL THEN snapshot_ts END) AS polls_affected
FROM {STATUS_TABLE_SQL} GROUP BY 1, 2 HAVING count(*) FILTER (WHERE station_id IS NULL) > 0
"""


def status_grain_duplicate_groups(status: DataFrame) -> DataFrame:
    groups = status.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("snapshot_ts").alias("polls"),
        F.min("snapshot_ts").alias("first_snapshot"),
        F.max("snapshot_ts").alias("last_snapshot"),
    )
    return groups.where(F.col("rows") > 1)


STATUS_GRAIN_DUPLICATE_GROUPS_SQL = f"""
SELECT system_key, station_id, feed_last_updated, count(*) AS rows, count(DISTINCT snapshot_ts) AS polls,
       min(snapshot_ts) AS first_snapshot, max(snapshot_ts) AS last_snapshot
FROM {STATUS_TABLE_SQL} GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def _as_of(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def freshness_by_system(status: DataFrame, as_of: dt.datetime) -> DataFrame:
    newest = status.groupBy("system_key").agg(F.max("snapshot_ts").alias("newest_snapshot"))
    minutes = minutes_between(F.col("newest_snapshot"), _as_of(as_of))
    return newest.withColumn("minutes_old", minutes).withColumn(
        "fresh", F.coalesce(F.col("minutes_old") <= FRESHNESS_LIMIT_MINUTES, F.lit(False))
    )


FRESHNESS_BY_SYSTEM_SQL = f"""
WITH newest AS (SELECT system_key, max(snapshot_ts) AS newest_snapshot FROM {STATUS_TABLE_SQL} GROUP BY 1)
SELECT system_key, newest_snapshot,
       CAST((epoch_us(date_trunc('minute', TIMESTAMPTZ '2026-03-14 14:00:00+00'))
             - epoch_us(date_trunc('minute', newest_snapshot))) // 60000000 AS BIGINT) AS minutes_old,
       (epoch_us(date_trunc('minute', TIMESTAMPTZ '2026-03-14 14:00:00+00'))
             - epoch_us(date_trunc('minute', newest_snapshot))) // 60000000 <= 120 AS fresh
FROM newest
"""


def systems_not_reporting(status: DataFrame, registry: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Enabled systems with no stored rows, or whose newest row is over two hours old."""
    fresh = freshness_by_system(status, as_of)
    systems = R.enabled(registry).select("system_key")
    joined = systems.join(fresh, "system_key", "left")
    reason = F.when(F.col("newest_snapshot").isNull(), F.lit("no_rows")).when(
        F.col("minutes_old") > FRESHNESS_LIMIT_MINUTES, F.lit("stale")
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "system_key", "newest_snapshot", "minutes_old", "reason"
    )


SYSTEMS_NOT_REPORTING_SQL = f"""
WITH newest AS (SELECT system_key, max(snapshot_ts) AS newest_snapshot FROM {STATUS_TABLE_SQL} GROUP BY 1),
aged AS (SELECT s.system_key, n.newest_snapshot,
                CAST((epoch_us(date_trunc('minute', TIMESTAMPTZ '2026-03-14 14:00:00+00'))
                      - epoch_us(date_trunc('minute', n.newest_snapshot))) // 60000000 AS BIGINT) AS minutes_old
         FROM bike_systems s LEFT JOIN newest n ON s.system_key = n.system_key
         WHERE coalesce(s.enabled, true))
SELECT system_key, newest_snapshot, minutes_old,
       CASE WHEN newest_snapshot IS NULL THEN 'no_rows' ELSE 'stale' END AS reason
FROM aged WHERE newest_snapshot IS NULL OR minutes_old > 120
"""


def lake_partition_inventory(status: DataFrame, information: DataFrame) -> DataFrame:
    def inventory(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("system", "date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("snapshot_ts").alias("polls"),
            F.count_distinct("station_id").alias("stations"),
        ).select(F.lit(name).alias("table_name"), "system", "date", "rows", "polls", "stations")

    return inventory(status, "station_status").unionByName(inventory(information, "station_information"))


LAKE_PARTITION_INVENTORY_SQL = f"""
SELECT 'station_status' AS table_name, system, date, count(*) AS rows, count(DISTINCT snapshot_ts) AS polls,
       count(DISTINCT station_id) AS stations FROM {STATUS_TABLE_SQL} GROUP BY 2, 3
UNION ALL
SELECT 'station_information', system, date, count(*), count(DISTINCT snapshot_ts), count(DISTINCT station_id)
FROM info_lake GROUP BY 2, 3
"""


def missing_information_days(status: DataFrame, information: DataFrame) -> DataFrame:
    days = status.groupBy("system", "date").agg(
        F.count(F.lit(1)).alias("status_rows"), F.count_distinct("snapshot_ts").alias("polls")
    )
    return days.join(information.select("system", "date"), ["system", "date"], "left_anti")


MISSING_INFORMATION_DAYS_SQL = """
SELECT system, date, count(*) AS status_rows, count(DISTINCT snapshot_ts) AS polls
FROM status_lake s
WHERE NOT EXISTS (SELECT 1 FROM info_lake i WHERE i.system = s.system AND i.date = s.date)
GROUP BY 1, 2
"""


def orphan_status_stations(status: DataFrame, information: DataFrame) -> DataFrame:
    stations = status.where(F.col("station_id").isNotNull()).groupBy("system_key", "station_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen")
    )
    known = information.where(F.col("station_id").isNotNull()).select("system_key", "station_id")
    return stations.join(known, ["system_key", "station_id"], "left_anti")


ORPHAN_STATUS_STATIONS_SQL = """
SELECT system_key, station_id, count(*) AS rows, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM status_lake s
WHERE station_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM info_lake i WHERE i.system_key = s.system_key AND i.station_id = s.station_id)
GROUP BY 1, 2
"""
