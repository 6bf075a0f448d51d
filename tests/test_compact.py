"""Compaction of a made-up lake with many small files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.plans import compact_job
from feedlake.sources import lake as K

from .conftest import ts


def _status(system, when, station, bikes):
    values = dict.fromkeys(schemas.STATUS_DATA_COLUMNS)
    return tuple((values | {"system_key": system, "snapshot_ts": ts(when), "station_id": station, "num_bikes_available": bikes}).values())


@pytest.fixture()
def lake(spark, tmp_path):
    lake = K.Lake(str(tmp_path / "lake"))
    for minute in range(4):  # one small file for each poll; rows repeat, ids and counts are null
        rows = [_status("0207", f"2026-01-01 00:0{minute}:00", station, bikes) for station, bikes in [("s1", 1), ("s1", 1), (None, None), ("s2", minute)]]
        K.append_status(spark.createDataFrame(rows + [_status("b", "2026-01-02 00:00:00", "x", 1)], schemas.STATUS_DATA).coalesce(1), lake.status_path)
    info = spark.createDataFrame([("b", ts("2026-01-02 00:00:00"), "x", "é", 1.0, 2.0, 3, None, None)], schemas.INFO_DATA)
    K.append_information(info, lake.info_path)
    return lake


def _rows(table):
    return sorted(map(str, table.collect()))


def test_copy_holds_the_same_rows_in_few_files(spark, lake, tmp_path, request):
    target = str(tmp_path / "compacted")
    assert compact_job.published_paths(spark, target) == {}
    days = {(r.table_name, r.system): (r.rows, r.files_before, r.files_after) for r in compact_job.compact_lake(spark, [lake.status_path], [lake.info_path], target).collect()}
    assert days == {("station_status", "0207"): (16, 4, 1), ("station_status", "b"): (4, 4, 1), ("station_information", "b"): (1, 1, 1)}
    paths = compact_job.published_paths(spark, target)
    assert _rows(K.read_status(spark, paths["station_status"])) == _rows(lake.status(spark))
    assert _rows(K.read_information(spark, paths["station_information"])) == _rows(lake.information(spark))
    # A large day is split, and a new copy takes the place of the old one.  Tasks as small as these would be joined again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    days = compact_job.compact_lake(spark, [lake.status_path], [lake.info_path], target, file_bytes=2000)
    assert days.where("system = '0207'").first().files_after > 1
    assert compact_job.published_paths(spark, target) != paths
    assert _rows(K.read_status(spark, compact_job.published_paths(spark, target)["station_status"])) == _rows(lake.status(spark))


@pytest.mark.parametrize("fault", [lambda rows: rows.dropDuplicates(), lambda rows: rows.withColumn("is_renting", F.lit(True))])
def test_a_copy_that_differs_is_not_published(spark, lake, tmp_path, monkeypatch, fault):
    target, write = str(tmp_path / "compacted"), compact_job._write
    monkeypatch.setattr(compact_job, "_write", lambda rows, *rest: write(fault(rows), *rest))
    with pytest.raises(compact_job.CopyDiffers):
        compact_job.compact_lake(spark, [lake.status_path], [lake.info_path], target)
    assert compact_job.published_paths(spark, target) == {}
