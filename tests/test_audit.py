"""The lake audit and station neighbours, on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlake.operators import audit, neighbours
from feedlake.plans import ingest
from feedlake.schemas import STATUS_DATA
from tests.conftest import landing_rows, registry_rows, ts


def _rows(spark, rows):
    return spark.createDataFrame([("s", ts(f"2026-03-01 {hour:02}:00:00"), None, station, bikes, *[None] * 8) for hour, station, bikes in rows], STATUS_DATA)


def test_stored_polls_are_paired_row_by_row(spark):
    sent = _rows(spark, [(1, "a", 1), (1, None, None), (2, "a", 1), (2, "b", 2), (3, "a", 1), (5, "a", 1), (7, "a", 1)])
    kept = _rows(spark, [(1, "a", 1), (1, None, None), (2, "a", 1), (2, "b", 3), (3, "a", 1), (3, "a", 1), (4, "a", 1), (6, "a", 1)])
    polls = spark.createDataFrame([("s", ts(f"2026-03-01 {hour:02}:00:00")) for hour in (1, 2, 3, 4, 5)], "system_key string, snapshot_ts timestamp")
    found = {r.snapshot_ts.hour: tuple(r)[2:] for r in audit.compare_polls(polls, sent, kept).collect()}
    assert found == {
        1: (2, 2, 2, 2, "equal"), 2: (2, 2, 1, 2, "values"), 3: (1, 2, 1, 1, "stations"), 4: (0, 1, 0, 0, "stations")
    }


def test_stored_polls_find_their_documents(spark):
    home, feed = "https://s.example/gbfs.json", "https://s.example/station_status.json"
    catalog = {"data": {"feeds": [{"name": "station_status", "url": feed}]}}
    document = lambda bikes: {"last_updated": 5, "data": {"stations": [{"station_id": "a", "num_bikes_available": bikes}]}}
    polls = [(1, document(1)), (2, document("2")), (3, "{"), (4, document(4))]
    landing = landing_rows(spark, [row for hour, doc in polls for at in [f"2026-03-01 0{hour}:00:00"] for row in [
        (2 * hour, "s", at, home, catalog), (2 * hour + 1, "s", at, feed, doc), (2 * hour + 1, "s", at, feed, doc)]])
    kept = _rows(spark, [(1, "a", 1), (2, "a", 2), (3, "a", 3), (5, "a", 5)]).withColumn("feed_last_updated", F.lit(5).cast("bigint"))
    kept = kept.withColumn("num_bikes_available", F.expr("if(hour(snapshot_ts) = 2, 9, num_bikes_available)"))
    found = ingest.verify_status(landing, registry_rows(spark, [("s", home, False)]), kept)
    flags = {r.snapshot_ts.hour: (r.document_rows, r.stored_rows, r.equal_ids) for r in found.collect()}
    assert flags == {1: (1, 1, 1), 2: (1, 1, 1), 3: (0, 1, 0)}


def test_neighbours_across_the_meridian_and_at_the_pole(spark):
    places = [("a", 10.0, 179.999), ("b", 10.0, -179.999), ("c", 10.0, 179.99), ("d", 89.999, 0.0), ("e", 89.999, 180.0), ("f", 10.0, 179.999)]
    table = spark.createDataFrame([("s", *p) for p in places] + [("t", "x", 10.0, 179.999)], "system_key string, station_id string, lat double, lon double")
    pairs = {(r.station_id, r.neighbour_id) for r in neighbours.station_neighbours(table).collect()}
    assert pairs == {(a, b) for group in ("abf", "de") for a in group for b in group if a != b}
