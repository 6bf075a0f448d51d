"""The streaming collection job on made-up landing files."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlake.plans import ingest as I
from feedlake.sources import lake as K
from feedlake.streaming import collect

from .conftest import landing_rows
from .test_ingest import _landing, _poll, _registry


def _land(landing, folder, cut):
    landing.where(F.col("landing_seq") < cut).coalesce(1).write.mode("append").parquet(folder)
    landing.where(F.col("landing_seq") >= cut).coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_and_redo_adds_nothing(spark, tmp_path):
    landing, registry = _landing(spark), _registry(spark)
    folder = str(tmp_path / "landing")
    _land(landing, folder, 55)
    lake = K.Lake(str(tmp_path / "stream-lake"))
    log = collect.run_to_end(spark, folder, registry, lake, str(tmp_path / "checkpoint"), files_per_batch=1)
    batch = I.ingest(spark, landing, registry, K.Lake(str(tmp_path / "batch-lake")), arrival_order=True)
    assert sorted(log.collect()) == sorted(batch.collect())

    rows = (K.read_status(spark, lake.status_path).count(), K.read_information(spark, lake.info_path).count())
    collect.process_batch(spark, landing.where(F.col("landing_seq") >= 55), 1, registry, lake)
    assert (K.read_status(spark, lake.status_path).count(), K.read_information(spark, lake.info_path).count()) == rows
    assert sorted(collect.final_log(spark, lake).collect()) == sorted(log.collect())


def test_a_key_keeps_its_first_owner(spark, tmp_path):
    # Made-up polls: a late information document brings the first poll back together with a retry of the same stamp.
    first = _poll(10, "a", "2026-01-01 00:00:00", stamp=100, info=[{"station_id": "s1"}])
    retry = _poll(20, "a", "2026-01-01 00:01:00", stamp=100)
    for name, cuts in {"late": [first[:2], [first[2], *retry]], "whole": [first, retry]}.items():
        lake = K.Lake(str(tmp_path / name))
        for batch_id, rows in enumerate(cuts):
            collect.process_batch(spark, landing_rows(spark, rows), batch_id, _registry(spark), lake)
        log = {str(r.snapshot_ts)[11:16]: (r.status_rows, r.status_skipped) for r in collect.final_log(spark, lake).collect()}
        assert log == {"00:00": (1, False), "00:01": (0, True)}
        assert K.read_status(spark, lake.status_path).count() == 1
        assert K.read_information(spark, lake.info_path).count() == 1


def _outcome(spark, rows, lake, cuts):
    """Final log and lake after the records landed in micro-batches that end before each cut."""
    rows = sorted(rows, key=lambda row: row[0])
    for batch_id, (start, end) in enumerate(zip([0, *cuts], [*cuts, 1 << 60])):
        if batch := [row for row in rows if start <= row[0] < end]:
            collect.process_batch(spark, landing_rows(spark, batch), batch_id, _registry(spark), lake)
    tables = collect.final_log(spark, lake), K.read_status(spark, lake.status_path), K.read_information(spark, lake.info_path)
    return [sorted(map(str, table.collect())) for table in tables]


def test_no_cut_changes_log_or_lake(spark, tmp_path):
    """Made-up polls of one stamp whose records interleave: late information, and a broken document before a good one."""
    info = [{"station_id": "s1", "name": "x"}]
    late = _poll(10, "a", "2026-01-01 00:00:00", stamp=100, info=info)
    late[2] = (30, *late[2][1:])
    broken = _poll(12, "b", "2026-01-01 00:00:00", stamp=7, info=info, status_payload={"last_updated": 7, "data": {"stations": None}})
    broken[2] = (31, *broken[2][1:])
    rows = late + _poll(20, "a", "2026-01-01 00:01:00", stamp=100, info=info) + broken + _poll(24, "b", "2026-01-01 00:01:00", stamp=7, info=info)
    whole = _outcome(spark, rows, K.Lake(str(tmp_path / "whole")), [])
    assert "1, 0, 0), status_rows=1" in whole[0][0] and len(whole[1]) == len(whole[2]) == 2
    for number, cuts in enumerate([[30], [13, 21, 26]]):
        assert _outcome(spark, rows, K.Lake(str(tmp_path / f"cut{number}")), cuts) == whole
    batch = I.ingest(spark, landing_rows(spark, rows), _registry(spark), K.Lake(str(tmp_path / "batch")), arrival_order=True)
    assert sorted(map(str, batch.collect())) == whole[0]


def test_restart_resumes_from_checkpoint(spark, tmp_path):
    landing, registry = _landing(spark), _registry(spark)
    folder, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    lake = K.Lake(str(tmp_path / "lake"))
    landing.where(F.col("landing_seq") < 55).coalesce(1).write.mode("append").parquet(folder)
    collect.run_to_end(spark, folder, registry, lake, checkpoint, files_per_batch=1)
    landing.where(F.col("landing_seq") >= 55).coalesce(1).write.mode("append").parquet(folder)
    resumed = collect.run_to_end(spark, folder, registry, lake, checkpoint, files_per_batch=1)
    whole = collect.run_to_end(
        spark, _whole(landing, str(tmp_path / "landing2")), registry, K.Lake(str(tmp_path / "lake2")), str(tmp_path / "cp2"), 1
    )
    assert sorted(resumed.collect()) == sorted(whole.collect())


def _whole(landing, folder):
    _land(landing, folder, 55)
    return folder


def test_a_micro_batch_writes_one_file_per_system_and_day(spark, tmp_path):
    """Made-up polls; neither the join with stored polls nor small tables may hide how rows are dealt."""
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    lake = K.Lake(str(tmp_path / "lake"))
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        for batch_id, hour in enumerate(["00", "01"]):
            polls = [_poll(100 * batch_id + 10 * n, "a", f"2026-01-01 {hour}:0{n}:00", stamp=1000 * batch_id + n + 1) for n in range(6)]
            collect.process_batch(spark, landing_rows(spark, sum(polls, [])), batch_id, _registry(spark), lake)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert K.read_status(spark, lake.status_path).count() == 12
    assert len(list((tmp_path / "lake").glob("station_status/system=a/date=2026-01-01/*.parquet"))) == 2
