"""Chains of station ids on made-up renumbered systems, against a plain search over all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

from feedlake.operators import identity

from .conftest import ts

START = ts("2026-01-01 12:00:00")
SCHEMA = "system_key string, station_id string, snapshot_ts timestamp, date date, name string, lat double, lon double, capacity int"


def _copies(system, station, days, lat, lon):
    times = [START + dt.timedelta(days=day) for day in days]
    return [(system, station, when, when.date(), None, lat, lon, None) for when in times]


def _metres(a, b):
    lat, lon, other_lat, other_lon = map(math.radians, (*a, *b))
    part = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(part)))


def _expected(rows):
    ids = {}
    for system, station, _, day, _, lat, lon, _ in rows:
        if station is not None:
            ids.setdefault((system, station), []).append((day, lat, lon))
    span = {key: (min(c[0] for c in copies), max(c[0] for c in copies)) for key, copies in ids.items()}
    place = {key: max(copies)[1:] for key, copies in ids.items() if max(copies)[1] is not None}
    pairs = []
    for a in place:
        for b in place:
            if a[0] == b[0] and span[b][0] > span[a][1] and _metres(place[a], place[b]) <= 50:
                pairs.append(((span[b][0] - span[a][1]).days, _metres(place[a], place[b]), a, b))
    pairs.sort()
    before = {}
    for pair in pairs:
        if pair == next(p for p in pairs if p[2] == pair[2]) == next(p for p in pairs if p[3] == pair[3]):
            before[pair[3]] = pair[2]
    found = set()
    for key in ids:
        first, steps = key, 1
        while first in before:
            first, steps = before[first], steps + 1
        found.add((*key, first[1], steps, *span[key]))
    return found


def _links(spark, rows):
    return [tuple(row) for row in identity.station_identity_links(spark.createDataFrame(rows, SCHEMA)).collect()]


def test_long_chain_and_neighbours(spark):
    rows = [copy for n in range(11) for copy in _copies("a", f"id{n:02}", [2 * n, 2 * n + 1], 50.0, 8.0 + n * 1e-5)]
    # Next door all the time, at the same place in another system, without a position, and without an id.
    rows += _copies("a", "steady", range(22), 50.0001, 8.0) + _copies("b", "id99", [40], 50.0, 8.0)
    rows += _copies("a", "lost", [50], None, None) + _copies("a", None, [50], 50.0, 8.0)
    found = _links(spark, rows)
    assert set(found) == _expected(rows) and len(found) == 14
    assert ("id10", "id00", 11) in {row[1:4] for row in found}
    assert {row[1:4] for row in found if row[1] in ("steady", "id99", "lost")} == {(name, name, 1) for name in ("steady", "id99", "lost")}


def test_crowded_places(spark):
    chance, rows = random.Random(3), []
    for n in range(90):
        first = chance.randint(0, 20)
        spot = (50 + chance.randint(0, 4) * 2e-4, 8 + chance.randint(0, 4) * 2e-4)
        rows += _copies(chance.choice("ab"), f"id{n}", range(first, first + chance.randint(1, 5)), *spot)
    found = _links(spark, rows)
    assert set(found) == _expected(rows) and len(found) == 90
    assert max(row[3] for row in found) > 2


def test_no_table_of_stations_is_broadcast(spark):
    links = identity.station_identity_links(spark.createDataFrame(_copies("a", "id0", [0], 50.0, 8.0), SCHEMA))
    near = identity.station_neighbours(spark.createDataFrame([("a", "id0", 50.0, 8.0)], "system_key string, station_id string, lat double, lon double"))
    for frame in (links, near):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_rows(spark):
    assert _links(spark, []) == []
