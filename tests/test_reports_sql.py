"""Lake reports against their DuckDB statements over the stored tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from feedlake.operators import analytics as AN
from feedlake.operators import as_of
from feedlake.operators import monitoring as M
from feedlake.operators import neighbours as N
from feedlake.operators import series as S
from feedlake.plans import folder_jobs as jobs

REPORTS = {
    "snapshots_per_hour": (jobs.snapshots_per_hour, M.SNAPSHOTS_PER_HOUR_SQL),
    "collection_gaps": (jobs.collection_gaps, M.COLLECTION_GAPS_SQL),
    "polls_per_day": (jobs.polls_per_day, M.POLLS_PER_DAY_SQL),
    "feed_staleness": (jobs.feed_staleness, M.FEED_STALENESS_SQL),
    "stale_station_reports": (jobs.stale_station_reports, M.STALE_STATION_REPORTS_SQL),
    "unstamped_polls": (jobs.unstamped_polls, M.UNSTAMPED_POLLS_SQL),
    "midnight_split_stamps": (jobs.midnight_split_stamps, M.MIDNIGHT_SPLIT_STAMPS_SQL),
    "null_station_ids_by_system": (jobs.null_station_ids_by_system, M.NULL_STATION_IDS_BY_SYSTEM_SQL),
    "status_grain_duplicate_groups": (jobs.status_grain_duplicate_groups, M.STATUS_GRAIN_DUPLICATE_GROUPS_SQL),
    "freshness_by_system": (jobs.freshness_by_system, M.FRESHNESS_BY_SYSTEM_SQL),
    "systems_not_reporting": (jobs.systems_not_reporting, M.SYSTEMS_NOT_REPORTING_SQL),
    "lake_partition_inventory": (jobs.lake_partition_inventory, M.LAKE_PARTITION_INVENTORY_SQL),
    "missing_information_days": (jobs.missing_information_days, M.MISSING_INFORMATION_DAYS_SQL),
    "orphan_status_stations": (jobs.orphan_status_stations, M.ORPHAN_STATUS_STATIONS_SQL),
    "status_local_time": (jobs.status_local_time, AN.STATUS_LOCAL_TIME_SQL),
    "station_flow_estimate": (jobs.station_flow_estimate, AN.STATION_FLOW_ESTIMATE_SQL),
    "daily_station_availability": (jobs.daily_station_availability, AN.DAILY_STATION_AVAILABILITY_SQL),
    "system_daily_summary": (jobs.system_daily_summary, AN.SYSTEM_DAILY_SUMMARY_SQL),
    "station_outage_periods": (jobs.station_outage_periods, AN.STATION_OUTAGE_PERIODS_SQL),
    "latest_station_status": (jobs.latest_station_status, AN.LATEST_STATION_STATUS_SQL),
    "station_information_current": (jobs.station_information_current, AN.STATION_INFORMATION_CURRENT_SQL),
    "station_information_history": (jobs.station_information_history, AN.STATION_INFORMATION_HISTORY_SQL),
    "status_with_station_info": (jobs.status_with_station_info, AN.STATUS_WITH_STATION_INFO_SQL),
    "station_status_dedup_view": (jobs.station_status_dedup_view, S.STATION_STATUS_DEDUP_VIEW_SQL),
    "station_half_hour_series": (jobs.station_half_hour_series, S.STATION_HALF_HOUR_SERIES_SQL),
    "station_week_profile": (jobs.station_week_profile, S.STATION_WEEK_PROFILE_SQL),
    "empty_station_alternatives": (jobs.empty_station_alternatives, N.EMPTY_STATION_ALTERNATIVES_SQL),
    "status_as_of_information": (jobs.status_as_of_information, as_of.STATUS_AS_OF_INFORMATION_SQL),
    "station_capacity_audit": (jobs.station_capacity_audit, as_of.STATION_CAPACITY_AUDIT_SQL),
}
TABLES = ["bike_systems", "feed_landing", "status_lake", "status_lake_legacy", "info_lake"]


def _canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        return str(int(v)) if v.is_integer() else repr(round(v, 9))
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if hasattr(v, "hour") and hasattr(v, "isoformat"):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _canon(v.item())
    return str(v)


def _rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_canon(v) for v in row) for row in df.astype(object).itertuples(index=False))


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.001/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, duck, data_dir, name):
    job, sql = REPORTS[name]
    got = job(spark, f"{data_dir}/sf0.001").toPandas()
    expected = duck.execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    assert _rows(got) == _rows(expected)
