"""Stored polls with the station information that was valid at the time.

Station information changes over the years; a poll belongs to the newest copy that is not
newer than the poll itself.  Polls and copies of a station are ordered together, once, and
each poll takes the last copy before it: no pair of them is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.analytics import STATION, task_count

#: Columns of the station information that polls are given.
DESCRIPTION = ["name", "lat", "lon", "capacity", "region_id", "station_type"]


def as_of(rows: DataFrame, versions: DataFrame, keys: Sequence[str], partitions: int, time: str = "snapshot_ts") -> DataFrame:
    """Add to each of ``rows`` the further columns of its newest version at its ``time``; NULL if there is none.

    The rows are ordered in ``partitions`` tasks.  ``versions`` has one row per key and time.  A version counts from its own time on.  Rows
    without a key have no version; they stay where they are instead of meeting in one task.
    """
    further = [name for name in versions.columns if name not in (*keys, time)]
    keyed = reduce(and_, (F.col(key).isNotNull() for key in keys))
    line = rows.where(keyed).select(*keys, time, F.struct(*rows.columns).alias("row")).unionByName(
        versions.where(keyed).select(*keys, time, F.struct(*further).alias("version")), allowMissingColumns=True
    )
    past = Window.partitionBy(*keys).orderBy(time, F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = line.repartition(partitions, *keys).withColumn("version", F.last("version", ignorenulls=True).over(past)).where(F.col("row").isNotNull())
    return dated.select("row.*", "version.*").unionByName(rows.where(~keyed), allowMissingColumns=True)


def station_versions(information: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each station at each copy; of several rows in one copy the smallest, NULL first."""
    smallest = F.min(F.struct(*columns)).alias("smallest")
    return information.where(F.col("station_id").isNotNull()).groupBy(*STATION, "snapshot_ts").agg(smallest).select(*STATION, "snapshot_ts", "smallest.*")


def status_as_of_information(status: DataFrame, information: DataFrame) -> DataFrame:
    """Every stored status row with its station's description at the time of the poll."""
    rows = status.select(*STATION, "snapshot_ts", "num_bikes_available", "num_docks_available")
    return as_of(rows, station_versions(information, DESCRIPTION), STATION, task_count(status))


STATUS_AS_OF_INFORMATION_SQL = """
WITH versions AS (SELECT system_key, station_id, snapshot_ts AS since, name, lat, lon, capacity, region_id, station_type
                  FROM info_lake WHERE station_id IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY system_key, station_id, snapshot_ts
                      ORDER BY name NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, capacity NULLS FIRST,
                               region_id NULLS FIRST, station_type NULLS FIRST) = 1)
SELECT s.system_key, s.station_id, s.snapshot_ts, s.num_bikes_available, s.num_docks_available,
       v.name, v.lat, v.lon, v.capacity, v.region_id, v.station_type
FROM status_lake s ASOF LEFT JOIN versions v
  ON s.system_key = v.system_key AND s.station_id = v.station_id AND s.snapshot_ts >= v.since
"""


def station_capacity_audit(status: DataFrame, information: DataFrame) -> DataFrame:
    """The capacity each station published against the bikes and docks counted there.

    ``usual_size`` is the count seen most often, the smallest if several are.  Polls that
    lack bikes or docks tell no size and are left out.
    """
    disabled = lambda name: F.coalesce(F.col(name).cast("bigint"), F.lit(0))
    size = F.col("num_bikes_available").cast("bigint") + F.col("num_docks_available") + disabled("num_bikes_disabled") + disabled("num_docks_disabled")
    partitions = task_count(status)
    stations = status.where(F.col("station_id").isNotNull()).repartition(partitions, *STATION)
    polls = stations.groupBy(*STATION, "snapshot_ts").agg(F.max(size).alias("size")).where(F.col("size").isNotNull())
    sizes = as_of(polls, station_versions(information, ["capacity"]), STATION, partitions).groupBy(*STATION, "size").agg(
        F.count("*").alias("polls"),
        F.count_if(F.col("capacity").isNull()).alias("unknown_polls"),
        F.count_if(F.col("capacity") == F.col("size")).alias("equal_polls"),
        F.max(F.struct("snapshot_ts", "capacity")).alias("newest"),
    )
    usual = F.max(F.struct("polls", (-F.col("size")).alias("below"), "size")).alias("usual")
    totals = [F.sum(name).alias(name) for name in ("polls", "unknown_polls", "equal_polls")]
    return sizes.groupBy(*STATION).agg(*totals, usual, F.max("newest").alias("newest")).select(
        *STATION, "polls", "unknown_polls", "equal_polls",
        F.col("usual.size").alias("usual_size"), F.col("usual.polls").alias("usual_polls"), F.col("newest.capacity").alias("last_capacity"),
    )


STATION_CAPACITY_AUDIT_SQL = """
WITH polls AS (SELECT system_key, station_id, snapshot_ts,
                      max(num_bikes_available::BIGINT + num_docks_available + coalesce(num_bikes_disabled, 0) + coalesce(num_docks_disabled, 0)) AS size
               FROM status_lake WHERE station_id IS NOT NULL GROUP BY 1, 2, 3 HAVING size IS NOT NULL),
versions AS (SELECT system_key, station_id, snapshot_ts AS since, capacity FROM info_lake WHERE station_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY system_key, station_id, snapshot_ts ORDER BY capacity NULLS FIRST) = 1),
dated AS (SELECT p.*, v.capacity FROM polls p ASOF LEFT JOIN versions v
          ON p.system_key = v.system_key AND p.station_id = v.station_id AND p.snapshot_ts >= v.since),
usual AS (SELECT system_key, station_id, size, count(*) AS n FROM dated GROUP BY 1, 2, 3
          QUALIFY row_number() OVER (PARTITION BY system_key, station_id ORDER BY n DESC, size) = 1),
newest AS (SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts DESC) = 1)
SELECT d.system_key, d.station_id, count(*) AS polls, count(*) FILTER (WHERE d.capacity IS NULL) AS unknown_polls,
       count(*) FILTER (WHERE d.capacity = d.size) AS equal_polls, any_value(u.size) AS usual_size, any_value(u.n) AS usual_polls,
       max(n.capacity) AS last_capacity
FROM dated d JOIN usual u USING (system_key, station_id) JOIN newest n USING (system_key, station_id) GROUP BY 1, 2
"""
