"""Polls and the station information valid at the time, on hand-made rows."""

from __future__ import annotations

from feedlake.operators import as_of

from .conftest import ts

STATUS = "system_key string, station_id string, snapshot_ts timestamp, num_bikes_available int, num_docks_available int, num_bikes_disabled int, num_docks_disabled int"
INFO = "system_key string, station_id string, snapshot_ts timestamp, name string, lat double, lon double, capacity int, region_id string, station_type string"


def _status(spark, rows):
    return spark.createDataFrame([(system, station, ts(f"2026-01-0{day} 00:00:00"), *counts) for system, station, day, *counts in rows], STATUS)


def _info(spark, rows):
    return spark.createDataFrame([(system, station, ts(f"2026-01-0{day} 00:00:00"), name, None, None, size, None, None) for system, station, day, name, size in rows], INFO)


def test_each_row_has_the_description_of_its_time(spark):
    status = _status(spark, [("a", station, day, day, 0, 0, 0) for station in ("s", None) for day in (1, 2, 3, 4, 4, 5)] + [("b", "s", 5, 5, 0, 0, 0)])
    info = _info(spark, [("a", "s", 2, "old", 9), ("a", "s", 4, "new", 9), ("a", "s", 4, None, 7), ("a", "s", 5, "last", None), ("a", None, 1, "nobody", 1)])
    found = as_of.status_as_of_information(status, info).collect()
    by_day = sorted((r.snapshot_ts.day, str(r.name), r.capacity or 0) for r in found if r.station_id and r.system_key == "a")
    # From its own time on; of two rows of one copy the smaller, NULL first.
    assert by_day == [(1, "None", 0), (2, "old", 9), (3, "old", 9), (4, "None", 7), (4, "None", 7), (5, "last", 0)]
    others = [r for r in found if r.station_id is None or r.system_key == "b"]
    assert len(others) == 7 and all(r.name is None and r.capacity is None for r in others)


def test_capacity_audit(spark):
    status = _status(spark, [
        ("a", "s", 1, 4, 4, None, 1), ("a", "s", 2, 5, 5, 0, 0), ("a", "s", 2, 1, 1, 0, 0), ("a", "s", 3, 5, 4, None, None),
        ("a", "s", 4, 8, 2, 0, 0), ("a", "s", 5, None, 2, 0, 0), ("a", None, 5, 1, 2, 0, 0), ("a", "none", 5, 2_000_000_000, 2_000_000_000, 0, 0),
    ])
    info = _info(spark, [("a", "s", 2, "x", 10), ("a", "s", 3, "x", 9), ("a", "s", 4, "x", 12), ("a", "s", 4, "x", None), ("a", "s", 5, "x", 3)])
    found = {tuple(row) for row in as_of.station_capacity_audit(status, info).collect()}
    assert found == {("a", "s", 4, 2, 2, 9, 2, None), ("a", "none", 1, 1, 0, 4_000_000_000, 1, None)}
