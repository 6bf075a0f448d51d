"""Empty stations and the stations within walking distance of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.analytics import STATION, by_station

EARTH_METRES = 6_371_000
WALK_METRES = 500
CELL = ["x", "y", "z"]


def station_positions(information: DataFrame) -> DataFrame:
    """The newest usable coordinates of each station."""
    usable = information.where("station_id is not null and lat is not null and lon is not null and not (lat = 0 and lon = 0)")
    newest = F.min(F.struct((-F.unix_micros("snapshot_ts")).alias("age"), "lat", "lon")).alias("newest")
    return usable.groupBy(*STATION).agg(newest).select(*STATION, "newest.lat", "newest.lon")


def _metres(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_METRES * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def station_neighbours(positions: DataFrame, metres: float = WALK_METRES) -> DataFrame:
    """Both directions of every pair of stations of a system that are at most ``metres`` apart, with their distance.

    Space is cut into cubes a little wider than that, so neighbours on the sphere lie in
    the same or touching cubes, also at the poles and across the 180th meridian.  The cubes
    around all stations are far larger than the stations, so they are never broadcast.
    """
    lat, lon, side = F.radians("lat"), F.radians("lon"), metres * 1.01
    axes = zip(CELL, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
    homes = positions.select("*", *[F.floor(axis * EARTH_METRES / side).alias(name) for name, axis in axes])
    around = homes.select("system_key", F.col("station_id").alias("neighbour_id"), F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"), *CELL)
    for name in CELL:
        around = around.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    apart = _metres(F.col("lat"), F.col("lon"), F.col("n_lat"), F.col("n_lon"))
    pairs = homes.join(around.hint("merge"), ["system_key", *CELL]).where((apart <= metres) & (F.col("station_id") != F.col("neighbour_id")))
    return pairs.select(*STATION, "neighbour_id", apart.alias("metres"))


def empty_station_alternatives(status: DataFrame, information: DataFrame) -> DataFrame:
    """How often each station was empty, and how often a neighbour then had bikes.

    Only empty polls are widened to their neighbours, which are then looked up by
    station and poll time.  Stations without a position have no neighbours to count.
    """
    polls = by_station(status).groupBy(*STATION, "snapshot_ts").agg(F.max("num_bikes_available").alias("bikes"))
    empty = polls.where("bikes = 0").select(*STATION, "snapshot_ts")
    stocked = polls.where("bikes > 0").select("system_key", F.col("station_id").alias("neighbour_id"), "snapshot_ts")
    positions = station_positions(information)
    pairs = station_neighbours(positions)
    covered = empty.join(pairs, STATION).join(stocked, ["system_key", "neighbour_id", "snapshot_ts"], "left_semi")
    counted = (
        empty.groupBy(*STATION).agg(F.count("*").alias("empty_polls"))
        .join(positions.select(*STATION, F.lit(0).cast("bigint").alias("none")), STATION, "left")
        .join(pairs.groupBy(*STATION).agg(F.count("*").alias("near")), STATION, "left")
        .join(covered.groupBy(*STATION).agg(F.countDistinct("snapshot_ts").alias("covered")), STATION, "left")
    )
    return counted.select(
        *STATION, F.coalesce("near", "none").alias("neighbours"), "empty_polls", F.coalesce("covered", "none").alias("covered_polls")
    )


EMPTY_STATION_ALTERNATIVES_SQL = """
WITH polls AS (SELECT system_key, station_id, snapshot_ts, max(num_bikes_available) AS bikes
               FROM status_lake WHERE station_id IS NOT NULL GROUP BY 1, 2, 3),
placed AS (SELECT system_key, station_id, lat, lon FROM info_lake
           WHERE station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
           QUALIFY row_number() OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts DESC, lat, lon) = 1),
near AS (SELECT a.system_key, a.station_id, b.station_id AS other
         FROM placed a JOIN placed b ON a.system_key = b.system_key AND a.station_id <> b.station_id
         WHERE 2 * 6371000 * asin(least(1.0, sqrt(power(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) <= 500),
counts AS (SELECT system_key, station_id, count(*) AS neighbours FROM near GROUP BY 1, 2),
helped AS (SELECT e.system_key, e.station_id, count(DISTINCT e.snapshot_ts) AS covered
           FROM polls e JOIN near n ON n.system_key = e.system_key AND n.station_id = e.station_id
           JOIN polls o ON o.system_key = n.system_key AND o.station_id = n.other AND o.snapshot_ts = e.snapshot_ts AND o.bikes > 0
           WHERE e.bikes = 0 GROUP BY 1, 2),
empty AS (SELECT system_key, station_id, count(*) AS empty_polls FROM polls WHERE bikes = 0 GROUP BY 1, 2)
SELECT e.system_key, e.station_id,
       CASE WHEN p.lat IS NOT NULL THEN coalesce(c.neighbours, 0) END AS neighbours, e.empty_polls,
       CASE WHEN p.lat IS NOT NULL THEN coalesce(h.covered, 0) END AS covered_polls
FROM empty e LEFT JOIN placed p USING (system_key, station_id)
LEFT JOIN counts c USING (system_key, station_id) LEFT JOIN helped h USING (system_key, station_id)
"""
