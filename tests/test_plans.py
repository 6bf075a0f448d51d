"""Plan shape: pruning reaches the scan, no Python in the plans, one pass for the checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlake.operators import integrity as IC
from feedlake.plans import folder_jobs as jobs
from feedlake.sources import lake as K


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_filters_reach_the_scan(spark, data_dir, tmp_path):
    root = str(tmp_path / "status")
    spark.read.parquet(f"{data_dir}/sf0.001/status_lake.parquet").write.partitionBy("system", "date").parquet(root)
    rows = K.scan_status_partitions(spark, root, ["metroloop"], dt.date(2026, 3, 5), dt.date(2026, 3, 7))
    plan = _plan(rows)
    assert "PartitionFilters: [isnotnull(system" in plan or "PartitionFilters: [" in plan
    assert "metroloop" in plan.split("PartitionFilters:")[1].split("\n")[0]
    every = K.read_status(spark, root).where(F.col("system") == "metroloop").where(F.col("date").between("2026-03-05", "2026-03-07"))
    assert rows.count() == every.count() > 0


def test_projection_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.polls_per_day(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<system_key:string,snapshot_ts:timestamp,date:date>" in plan


def test_url_filter_comes_before_the_payload_moves(spark, data_dir):
    plan = _plan(jobs.validate_documents(spark, f"{data_dir}/sf0.001"))
    # Plans list the scan last: the filter stands below the first exchange.
    assert plan.rindex("Filter") > plan.rindex("Exchange hashpartitioning(landing_seq")
    assert not any("payload" in line for line in plan.splitlines() if "Aggregate" in line)


def test_scan_reads_one_kind_of_document(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    status = [jobs.normalise_status, jobs.coerce_flags, jobs.coerce_counts, jobs.count_ebikes, jobs.duplicate_station_entries]
    for job, wanted, other in [*((job, "status", "information") for job in status), (jobs.normalise_information, "information", "status")]:
        pushed = [line.split("PushedFilters:")[1].split("]")[0] for line in _plan(job(spark, folder)).splitlines() if "PushedFilters:" in line]
        assert pushed and all(f"station_{wanted}" in filters and f"station_{other}" not in filters for filters in pushed)


def test_freshness_needs_no_grouping(spark, data_dir):
    status = jobs._tables(spark, f"{data_dir}/sf0.001").status()
    assert "hashpartitioning" not in _plan(IC.check_freshness(status, dt.datetime(2026, 3, 14)))


def test_no_python_in_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in (jobs.normalise_status(spark, folder), jobs.match_feed_documents(spark, folder), jobs.station_outage_periods(spark, folder)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_checks_scan_each_table_once(spark, data_dir):
    plan = _plan(IC.run_integrity_checks(jobs._tables(spark, f"{data_dir}/sf0.001").status(), dt.datetime(2026, 3, 14)))
    assert plan.count("FileScan parquet") == 2
