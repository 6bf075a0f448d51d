"""Forecasts on made-up stations that fill and empty over the day."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from feedlake.plans import forecast_job

from .conftest import UTC, ts

START, SPLIT = ts("2026-01-01 00:00:00"), ts("2026-01-09 00:00:00")


def _rows():
    chance, rows = random.Random(6), []
    for station in ("tide", "calm", "new"):
        for poll in range(24 * 2 * 10):
            when = START + dt.timedelta(minutes=30 * poll + chance.randint(0, 9))
            if station == "new" and when < SPLIT or chance.random() < 0.1:
                continue
            bikes = round(15 + 12 * math.sin(poll / 48 * 2 * math.pi)) + chance.randint(-1, 1) if station == "tide" else 7
            rows += [("a", station, when, when.date(), bikes), ("a", station, when, when.date(), None)]
    return rows + [("a", None, START, START.date(), 3), ("a", "tide", START + dt.timedelta(days=11), SPLIT.date(), None)]


def test_forecasts(spark, tmp_path):
    rows, model = _rows(), str(tmp_path / "model")
    status = spark.createDataFrame(rows, "system_key string, station_id string, snapshot_ts timestamp, date date, num_bikes_available int")
    found = forecast_job.forecast_station_bikes(spark, status, SPLIT, model).collect()

    values = {(station, when): bikes for _, station, when, _, bikes in rows if station and bikes is not None}
    expected = set()
    for station, origin in values:
        later = [w for s, w in values if s == station and dt.timedelta(minutes=60) <= w - origin <= dt.timedelta(minutes=90)]
        if origin >= SPLIT and later:
            expected.add((station, origin, min(later), values[station, origin], values[station, min(later)]))
    utc = lambda when: when.astimezone(UTC)
    assert {(r.station_id, utc(r.origin_ts), utc(r.target_ts), r.last_bikes, r.actual_bikes) for r in found} == expected
    assert len(found) == len(expected)

    error = lambda column, station: sum(abs(r[column] - r.actual_bikes) for r in found if r.station_id == station)
    assert error("predicted_bikes", "tide") < 0.6 * error("last_bikes", "tide")
    assert error("predicted_bikes", "calm") < 0.5
    assert all(r.predicted_bikes == r.last_bikes for r in found if r.station_id == "new")
    assert all(r.predicted_bikes >= 0 for r in found)

    # The kept model gives the same forecasts in a later run.
    pairs = forecast_job.hour_ahead(forecast_job.station_values(status).where(F.col("snapshot_ts") >= F.lit(SPLIT)))
    assert sorted(forecast_job.predict(spark, pairs, model).collect()) == sorted(found)


def test_nothing_to_learn_from(spark, tmp_path):
    rows = [("a", "s", ts(f"2026-01-09 0{hour}:00:00"), SPLIT.date(), hour) for hour in range(3)]
    status = spark.createDataFrame(rows, "system_key string, station_id string, snapshot_ts timestamp, date date, num_bikes_available int")
    found = forecast_job.forecast_station_bikes(spark, status, SPLIT, str(tmp_path / "model")).collect()
    assert sorted((r.last_bikes, r.actual_bikes, r.predicted_bikes) for r in found) == [(0, 1, 0.0), (1, 2, 1.0)]
