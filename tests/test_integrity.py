"""Collection-integrity checks, verdict and report history."""

from __future__ import annotations

import datetime as dt

from feedlake import schemas
from feedlake.operators import integrity as IC

from .conftest import ts

AS_OF = ts("2026-01-01 02:00:59")


def _status(spark, rows):
    full = [
        (k, ts(t), stamp, sid, 1, None, None, 1, None, True, True, True, 0, k, ts(t).date())
        for k, t, stamp, sid in rows
    ]
    return spark.createDataFrame(full, schemas.STATUS)


def _checks(df):
    return {r.name: r for r in df.collect()}


def test_empty_table_returns_only_the_first_check(spark):
    rows = IC.run_integrity_checks(_status(spark, []), AS_OF).collect()
    assert [(r.ordinal, r.name, r.passed, r.observed, r.label, r.report_passed) for r in rows] == [
        (1, "status_not_empty", False, 0, "FAIL", False)
    ]


def test_grain_counts_groups_and_null_ids(spark):
    rows = [
        ("s", "2026-01-01 00:00:00", 1, "a"),
        ("s", "2026-01-01 00:30:00", 1, "a"),
        ("s", "2026-01-01 01:00:00", 1, "a"),
        ("s", "2026-01-01 00:00:00", 2, None),
        ("s", "2026-01-01 00:00:00", 2, None),
    ]
    checks = _checks(IC.run_integrity_checks(_status(spark, rows), AS_OF))
    assert checks["status_grain_unique"].observed == 2
    assert checks["station_id_not_null"].observed == 2
    assert checks["status_not_empty"].observed == 5
    assert checks["systems_reporting"].observed == 1
    assert checks["raw_freshness"].observed == 60 and checks["raw_freshness"].label == "PASS"


def test_freshness_counts_minute_boundaries(spark):
    at_limit = _checks(IC.run_integrity_checks(_status(spark, [("s", "2026-01-01 00:00:00", 1, "a")]), AS_OF))
    assert (at_limit["raw_freshness"].observed, at_limit["raw_freshness"].passed) == (120, True)
    late = ts("2026-01-01 02:01:00")
    stale = _checks(IC.run_integrity_checks(_status(spark, [("s", "2026-01-01 00:00:59", 1, "a")]), late))
    assert (stale["raw_freshness"].observed, stale["raw_freshness"].label) == (121, "WARN")
    assert stale["raw_freshness"].report_passed is True


def test_report_history_keeps_all_and_exposes_newest(spark, tmp_path):
    status = _status(spark, [("s", "2026-01-01 00:00:00", 1, "a")])
    history = str(tmp_path / "reports")
    for hour in (1, 3, 2):
        when = dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc)
        IC.append_report(IC.report(IC.run_integrity_checks(status, when), when), history)
    assert IC.read_reports(spark, history).count() == 3
    newest = IC.latest_report(IC.read_reports(spark, history)).first()
    assert newest.generated_at == dt.datetime(2026, 1, 1, 3) and newest.passed is True
    assert [c.name for c in newest.checks][:2] == ["status_not_empty", "status_grain_unique"]
    assert len(newest.checks) == 5
