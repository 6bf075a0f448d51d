"""Weekly availability from daily summaries, against the raw rows of made-up stations."""

from __future__ import annotations

import datetime as dt
import random

from feedlake.plans import availability_job as job

from .conftest import ts

START = ts("2026-01-01 00:00:00")
SCHEMA = "system_key string, station_id string, snapshot_ts timestamp, date date, num_bikes_available int"


def _rows():
    chance, rows = random.Random(8), []
    for day in (0, 1, 2, 3, 7, 8, 20):
        for poll in range(24):
            when = START + dt.timedelta(days=day, hours=poll)
            rows += [("a", f"s{day}-{n}", when, when.date(), int(chance.expovariate(0.05)) - 1) for n in range(120)]
            rows += [("a", f"s{day}-0", when, when.date(), None), ("a", None, when, when.date(), 900), ("b", "quiet", when, when.date(), None)]
    return rows


def _check(report, rows):
    values = {}
    for system, station, when, day, bikes in rows:
        polls = values.setdefault((system, day), {})
        if station and bikes is not None:
            polls[station, when] = max(bikes, polls.get((station, when), bikes))
    assert {(r.system_key, r.date) for r in report} == set(values) and len(report) == len(values)
    for r in report:
        week = [r.date - dt.timedelta(days=back) for back in range(7)]
        polls = {key: bikes for day in week for key, bikes in values.get((r.system_key, day), {}).items()}
        assert r.poll_values == len(polls)
        stations = len({station for station, _ in polls})
        assert abs(r.stations - stations) <= 0.05 * stations
        for name, q in job.QUANTILES.items():
            if not polls:
                assert r[name] is None and r.stations == 0
                continue
            assert sum(bikes <= r[name] for bikes in polls.values()) >= (q - 0.01) * len(polls)
            assert sum(bikes < r[name] for bikes in polls.values()) <= (q + 0.01) * len(polls)


def test_weeks_and_late_rows(spark, tmp_path):
    rows, path = _rows(), str(tmp_path / "summaries")
    _check(job.report_availability(spark, spark.createDataFrame(rows, SCHEMA), path).collect(), rows)
    before = {(r.system_key, r.date): r for r in job.read_summaries(spark, path).collect()}

    late = START + dt.timedelta(days=2, minutes=7)
    rows += [("a", f"late{n}", late, late.date(), 400) for n in range(700)]
    status = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(day) for day in job.renew_summaries(spark, status, path).collect()] == [("a", late.date())]
    after = {(r.system_key, r.date): r for r in job.read_summaries(spark, path).collect()}
    assert {day for day in after if after[day] != before[day]} == {("a", late.date())}
    _check(job.availability(job.read_summaries(spark, path)).collect(), rows)
    assert job.renew_summaries(spark, status, path).isEmpty()


def test_summaries_do_not_grow_with_the_polls(spark):
    def size(polls):
        day = spark.range(polls).selectExpr(
            "'a' system_key", "string(id % 500) station_id", "timestamp_seconds(1767225600 + id div 500) snapshot_ts",
            "date'2026-01-01' date", "int(hash(id)) num_bikes_available",
        )
        row = job.summarise_days(day).first()
        return len(row.bikes) + len(row.stations)

    assert size(400_000) < 1.2 * size(100_000) < 100_000


def test_no_rows(spark, tmp_path):
    assert job.report_availability(spark, spark.createDataFrame([], SCHEMA), str(tmp_path / "summaries")).collect() == []
