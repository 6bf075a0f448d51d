"""The batch collection job on small made-up landings."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from feedlake.plans import ingest as I
from feedlake.sources import lake as K
from feedlake.sources.registry import SelectionError

from .conftest import landing_rows, registry_rows


def _urls(system):
    base = f"https://{system}.example"
    return f"{base}/discovery.json", f"{base}/station_status.json", f"{base}/station_information.json"


def _poll(seq, system, when, stamp=None, stations=None, info=None, with_status_feed=True, status_payload=None):
    disc, status_url, info_url = _urls(system)
    feeds = [{"name": "station_information", "url": info_url}]
    if with_status_feed:
        feeds.append({"name": "station_status", "url": status_url})
    status = {"data": {"stations": stations if stations is not None else [{"station_id": "s1", "num_bikes_available": 1}]}}
    if stamp is not None:
        status["last_updated"] = stamp
    rows = [(seq, system, when, disc, {"data": {"feeds": feeds}}), (seq + 1, system, when, status_url, status_payload or status)]
    if info is not None:
        rows.append((seq + 2, system, when, info_url, {"data": {"stations": info}}))
    return rows


def _registry(spark):
    return registry_rows(
        spark,
        [("a", _urls("a")[0], True), ("b", _urls("b")[0], None), ("off", _urls("off")[0], False), ("idle", _urls("idle")[0], True)],
    )


def _landing(spark):
    # Made-up polls: retries with a repeated stamp, a midnight split, unstamped
    # and zero-stamped feeds, an empty information copy and broken documents.
    rows = []
    rows += _poll(10, "a", "2026-01-01 00:00:00", stamp=100, info=[])
    rows += _poll(20, "a", "2026-01-01 00:01:00", stamp=100, info=[{"station_id": "s1", "name": "x"}])
    rows += _poll(30, "a", "2026-01-01 23:59:00", stamp=200, info=[{"station_id": "s1"}])
    rows += _poll(40, "a", "2026-01-02 00:01:00", stamp=200, info=[{"station_id": "s1"}])
    rows += _poll(50, "b", "2026-01-01 00:00:00", stamp=None, info=[{"station_id": "s1"}])
    rows += _poll(60, "b", "2026-01-01 00:30:00", stamp=None)
    rows += _poll(70, "b", "2026-01-01 01:00:00", stamp=0)
    rows += _poll(80, "b", "2026-01-01 01:30:00", stamp=300, stations=[{"station_id": "s1", "num_bikes_available": 2147483648}])
    rows += _poll(90, "b", "2026-01-01 02:00:00", stamp=400, with_status_feed=False)
    rows += _poll(100, "off", "2026-01-01 00:00:00", stamp=500, info=[{"station_id": "o1"}])
    rows.append((90, "b", "2026-01-01 02:00:00", _urls("b")[0], {"data": {"feeds": []}}))
    return landing_rows(spark, rows)


@pytest.fixture()
def lake(tmp_path):
    return K.Lake(str(tmp_path / f"lake-{uuid.uuid4().hex[:8]}"))


def _log(df):
    return {(r.system, str(r.snapshot_ts)): r for r in df.collect()}


def test_batch_collection(spark, lake):
    log = _log(I.ingest(spark, _landing(spark), _registry(spark), lake))
    assert "off" not in {k[0] for k in log}
    a1, a2 = log[("a", "2026-01-01 00:00:00")], log[("a", "2026-01-01 00:01:00")]
    assert (a1.status_rows, a1.status_skipped, a1.info_rows, a1.info_skipped, a1.error) == (1, False, 0, False, None)
    assert (a2.status_rows, a2.status_skipped, a2.info_skipped, a2.error) == (0, True, True, None)
    assert log[("a", "2026-01-01 23:59:00")].status_skipped is False
    assert log[("a", "2026-01-02 00:01:00")].status_skipped is False
    assert log[("b", "2026-01-01 00:30:00")].status_rows == 1
    zero = log[("b", "2026-01-01 01:00:00")]
    assert zero.feed_stamp == 1767229200 and zero.status_skipped is False
    bad = log[("b", "2026-01-01 01:30:00")]
    assert (bad.error, bad.status_skipped, bad.info_skipped, bad.status_rows) == ("status", None, None, 0)
    assert log[("b", "2026-01-01 02:00:00")].error == "catalog"

    status = K.read_status(spark, lake.status_path)
    assert status.where(F.col("system") == "a").where(F.col("feed_last_updated") == 200).count() == 2
    stamps = {r.feed_last_updated for r in status.where(F.col("system") == "b").collect()}
    assert stamps == {None, 0}
    # Day one is claimed by the empty copy of the first poll; day two adds one row.
    assert K.read_information(spark, lake.info_path).where(F.col("system") == "a").count() == 1


def test_replay_adds_nothing(spark, lake):
    landing, registry = _landing(spark), _registry(spark)
    I.ingest(spark, landing, registry, lake)
    before = (K.read_status(spark, lake.status_path).count(), K.read_information(spark, lake.info_path).count())
    again = I.ingest(spark, landing, registry, lake)
    assert again.where(F.col("status_rows") + F.col("info_rows") > 0).count() == 0
    after = (K.read_status(spark, lake.status_path).count(), K.read_information(spark, lake.info_path).count())
    assert before == after


def test_run_cut_before_its_log_is_not_written_twice(spark, lake):
    landing, registry = _landing(spark), _registry(spark)
    I.ingest(spark, landing, registry, lake, write_log=False)
    rows = K.read_status(spark, lake.status_path).count()
    log = _log(I.ingest(spark, landing, registry, lake))
    assert K.read_status(spark, lake.status_path).count() == rows
    assert log[("a", "2026-01-01 00:00:00")].status_skipped is True


def test_named_systems(spark, lake):
    log = I.ingest(spark, _landing(spark), _registry(spark), lake, names=["off"])
    assert {r.system for r in log.collect()} == {"off"}
    with pytest.raises(SelectionError, match="nosuch"):
        I.ingest(spark, _landing(spark), _registry(spark), lake, names=["a", "nosuch"])


def test_run_outcome(spark, lake):
    registry = _registry(spark)
    log = I.ingest(spark, _landing(spark), registry, lake)
    from feedlake.sources.registry import select_systems

    out = I.run_outcome(log, select_systems(registry)).first()
    assert (out.polls, out.failed_polls, out.systems_attempted, out.systems_failed, out.run_failed) == (9, 2, 3, 1, True)
