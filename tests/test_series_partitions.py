"""Reports on station series deal their rows to as many tasks as the table needs."""

from __future__ import annotations

import re

import pytest

from feedlake import schemas
from feedlake.operators import analytics, as_of, integrity, series

from .conftest import ts

REPORTS = {
    "station_week_profile": lambda status, registry: series.station_week_profile(status, registry),
    "station_outage_periods": lambda status, registry: analytics.station_outage_periods(status),
    "station_flow_estimate": lambda status, registry: analytics.station_flow_estimate(status),
    "station_half_hour_series": lambda status, registry: series.station_half_hour_series(status),
    "daily_station_availability": lambda status, registry: analytics.daily_station_availability(status),
}


@pytest.mark.parametrize("name", REPORTS)
def test_tasks_follow_the_rows(spark, monkeypatch, name):
    monkeypatch.setattr(analytics, "TASK_ROWS", 10)
    polls = [("a", f"s{n % 7}", ts(f"2026-03-01 10:00:{n % 60:02}"), ts("2026-03-01 00:00:00").date(), n % 5, n % 3, True) for n in range(125)]
    columns = "system_key string, station_id string, snapshot_ts timestamp, date date, num_bikes_available int, num_docks_available int, is_renting boolean"
    report = REPORTS[name](spark.createDataFrame(polls, columns), spark.createDataFrame([], schemas.REGISTRY))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(system_key#\d+, station_id#\d+, 13\), REPARTITION_BY_NUM", plan)


def test_latest_status_compares_only_rows_of_the_newest_poll(spark):
    plan = analytics.latest_station_status(spark.createDataFrame([], schemas.STATUS))._jdf.queryExecution().analyzed().toString()
    assert "max(snapshot_ts#" in plan


def test_grouping_tasks_follow_the_rows(spark, monkeypatch):
    """Also where nearly every row is a group of its own, and where polls are ordered with versions."""
    monkeypatch.setattr(analytics, "TASK_ROWS", 10)
    polls = [("a", f"s{n % 7}", ts(f"2026-03-01 10:00:{n % 60:02}"), n, "a", ts("2026-03-01 00:00:00").date(), n % 5, n % 3) for n in range(125)]
    columns = "system_key string, station_id string, snapshot_ts timestamp, feed_last_updated bigint, system string, date date, num_bikes_available int, num_docks_available int"
    further = "num_ebikes_available int, num_bikes_disabled int, num_docks_disabled int, is_renting boolean"
    status = spark.createDataFrame([(*poll, None, None, None, True) for poll in polls], f"{columns}, {further}")
    reports = {
        "grain": integrity.check_status_grain(status),
        "capacity": as_of.station_capacity_audit(status, spark.createDataFrame([], schemas.INFO)),
    }
    for name, report in reports.items():
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert re.search(r", 13\), REPARTITION_BY_NUM", plan), name
