"""Stations whose id changed, so that their history stays in one piece.

When an operator renumbers its feed, the old ids end and new ones begin at the same places.
An id follows another if it begins after that one ended, close by, and each is the other's
best match: the shortest time between them, then the shortest way.

Every join is between tables that grow with the stations, so none is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.analytics import STATION
from feedlake.operators.neighbours import station_neighbours, station_positions
from feedlake.session import freeze

SAME_PLACE_METRES = 50


def successions(spans: DataFrame, information: DataFrame) -> DataFrame:
    """Pairs of ids of which the later (``station_id``) follows the earlier (``before``); each id has one of either at most."""
    later = spans.select(*STATION, F.col("first_date").alias("begin"))
    earlier = spans.select("system_key", F.col("station_id").alias("neighbour_id"), F.col("last_date").alias("end"))
    near = station_neighbours(station_positions(information), SAME_PLACE_METRES)
    pairs = near.join(later.hint("merge"), STATION).join(earlier.hint("merge"), ["system_key", "neighbour_id"]).where(F.col("begin") > F.col("end"))
    rank = F.struct(F.date_diff("begin", "end").alias("days"), "metres", F.col("neighbour_id").alias("before"), F.col("station_id").alias("after"))
    ranked = pairs.select(*STATION, "neighbour_id", rank.alias("rank"))
    best = lambda side: ranked.groupBy("system_key", side).agg(F.min("rank").alias("rank")).select("system_key", "rank.before", "rank.after")
    return best("station_id").join(best("neighbour_id").hint("merge"), ["system_key", "before", "after"]).select("system_key", F.col("after").alias("station_id"), "before")


def _first_ids(links: DataFrame) -> DataFrame:
    """The first id (``stable_id``) of each later id's chain and the ``steps`` to it.

    Every round joins each id's way back with the way back from where it ends, which doubles
    its length: a chain over n days takes about log2(n) rounds.
    """
    ways = freeze(links.select(*STATION, F.col("before").alias("stable_id"), F.lit(1).alias("steps")), "chains")
    while True:
        onward = ways.select("system_key", F.col("station_id").alias("stable_id"), F.col("stable_id").alias("further"), F.col("steps").alias("more"))
        joined = ways.join(onward.hint("merge"), ["system_key", "stable_id"], "left")
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return ways
        stepped = (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
        ways = freeze(joined.select(*STATION, F.coalesce("further", "stable_id").alias("stable_id"), stepped), "chains")


def station_identity_links(information: DataFrame) -> DataFrame:
    """One row per station id: the first id of its chain (``stable_id``), its ``place`` there from 1, and its days."""
    known = information.where(F.col("station_id").isNotNull())
    spans = known.groupBy(*STATION).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    chained = spans.join(_first_ids(successions(spans, known)).hint("merge"), STATION, "left")
    place = (F.coalesce("steps", F.lit(0)) + 1).cast("int").alias("place")
    return chained.select(*STATION, F.coalesce("stable_id", "station_id").alias("stable_id"), place, "first_date", "last_date")
