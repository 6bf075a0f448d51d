"""Shortage alerts of the stream against a plain walk over the same made-up polls."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.streaming import shortages

from .conftest import UTC, ts

START = ts("2026-01-01 00:00:00")
MINUTE = dt.timedelta(minutes=1)


def _records():
    """Polls of two systems over two days; some land hours late, some too late, some twice."""
    chance, records = random.Random(4), []
    for system in ("a", "b"):
        bikes = {"s1": 0, "s2": 3, "s3": 1}
        for poll in range(180):
            when = START + (poll * 16 + chance.randint(0, 8)) * MINUTE
            stations = [{"num_bikes_available": 0}]
            for station in bikes:
                if chance.random() < 0.25:
                    bikes[station] = chance.choice([0, 5])
                counts = [bikes[station], chance.choice([None, 0])] if chance.random() < 0.9 else [None]
                stations += [{"station_id": station, "num_bikes_available": count} for count in counts]
            delay = chance.choice([1, 1, 1, 2, 100, 359, 360, 361, 900])
            payload = json.dumps({"last_updated": poll, "data": {"stations": stations}})
            record = (len(records), system, when, "https://x/station_status.json", payload, when + delay * MINUTE)
            records += [record] * chance.choice([1, 1, 2])
    return sorted(records, key=lambda record: record[5])


def _expected(records):
    values = {}
    for _, system, when, _, payload, landed in records:
        for row in json.loads(payload)["data"]["stations"]:
            if "station_id" in row and row["num_bikes_available"] is not None and landed - when <= dt.timedelta(hours=6):
                polls = values.setdefault((system, row["station_id"]), {})
                polls[when] = max(polls.get(when, 0), row["num_bikes_available"])
    alerts = set()
    for station, polls in values.items():
        start = alert = None
        for when, bikes in sorted(polls.items()):
            if bikes and alert:
                alerts.add((*station, start, alert, when))
            if bikes:
                start = alert = None
            else:
                start = start or when
                alert = alert or (when if when - start >= 30 * MINUTE else None)
        if alert:
            alerts.add((*station, start, alert, None))
    return alerts


def _found(alerts):
    rows = alerts.collect()
    found = {tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in row) for row in rows}
    assert len(found) == len(rows)
    return found


def test_alerts_are_current_after_every_batch(spark, tmp_path):
    records, chance = _records(), random.Random(5)
    for name, cuts in {"one": [], "many": sorted(chance.sample(range(1, len(records)), 4))}.items():
        root, remembered = str(tmp_path / name), []
        for batch_id, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(records)])):
            batch = spark.createDataFrame(records[start:end], schemas.LANDING)
            folder = shortages.process_batch(spark, batch, batch_id, root)
            assert _found(shortages.current_alerts(spark, root)) == _expected(records[:end])
            remembered.append(spark.read.parquet(folder).groupBy("system_key", "station_id").count().agg(F.max("count")).first()[0] or 0)
            # A finished micro-batch that comes again changes nothing.
            assert shortages.process_batch(spark, batch, batch_id, root) is None
        # Six hours of polls, and two of a shortage that goes on.
        assert max(remembered) <= 6 * 60 // 8 + 2
    assert len(_expected(records)) > 20


def test_unfinished_batch_and_restart(spark, tmp_path):
    records = _records()
    folder, root, checkpoint = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))
    land = lambda rows: spark.createDataFrame(rows, schemas.LANDING).coalesce(1).write.mode("append").parquet(folder)
    half = len(records) // 2
    land(records[: half // 2])
    land(records[half // 2 : half])
    assert _found(shortages.run_to_end(spark, folder, root, checkpoint, 1)) == _expected(records[:half])
    # What a micro-batch wrote before it was cut off does not count.
    left = spark.createDataFrame([("a", "s1", START, START, START)], shortages.ALERTS)
    left.write.parquet(f"{root}/{shortages.SETTLED_TABLE}/part=2-cut-off")
    land(records[half:])
    assert _found(shortages.run_to_end(spark, folder, root, checkpoint, 1)) == _expected(records)


def test_nothing_landed(spark, tmp_path):
    assert shortages.process_batch(spark, spark.createDataFrame([], schemas.LANDING), 0, str(tmp_path)) is None
    assert shortages.current_alerts(spark, str(tmp_path)).collect() == []
