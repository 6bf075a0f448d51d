"""The cleaning job, and stretches of feed URLs, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlake.operators import discovery
from feedlake.plans import clean_job
from feedlake.schemas import STATUS_DATA
from feedlake.session import new_run_folder, use_utc


def _at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def _status(spark, rows):
    full = [(system, at, stamp, station, bikes, *[None] * 8) for system, at, stamp, station, bikes in rows]
    return spark.createDataFrame(full, STATUS_DATA)


ROWS = [
    ("0207", _at(1, 23, 59), 100, "a", 5),
    ("0207", _at(2, 0, 1), 100, "a", 4),  # a retry past midnight
    ("0207", _at(2, 0, 1), 100, "b", None),
    ("0207", _at(2, 0, 1), 100, "b", 1),  # twice in one poll: the smaller row stays
    ("0207", _at(2, 1), 0, "a", 3),
    ("0207", _at(2, 2), None, "a", 3),  # without a stamp every poll counts
    ("0207", _at(2, 2), None, None, 3),
    ("0207", _at(2, 2), None, None, 3),
]
LATE = [("0207", _at(1, 23, 58), 100, "a", 6)]


def _run(spark, rows):
    folder = new_run_folder(spark, "clean")
    account = {(r.system_key, r.date.day): tuple(r)[2:] for r in clean_job.clean_status(_status(spark, rows), folder).collect()}
    table = spark.read.parquet(f"{folder}/{clean_job.CLEAN_TABLE}")
    kept = sorted((r.station_id, r.feed_stamp, r.snapshot_ts.minute, r.num_bikes_available or 0, r.copies) for r in table.collect())
    return account, kept, spark.read.schema(STATUS_DATA).parquet(f"{folder}/{clean_job.QUARANTINE_TABLE}").count()


def test_every_raw_row_is_accounted_for(spark):
    use_utc(spark)
    account, kept, quarantined = _run(spark, ROWS)
    assert account == {("0207", 1): (1, 1, 0, 0), ("0207", 2): (7, 3, 2, 2)}
    assert [row[:1] + row[2:] for row in kept] == [("a", 59, 5, 2), ("a", 0, 3, 1), ("a", 0, 3, 1), ("b", 1, 0, 2)]
    assert quarantined == 2
    assert _run(spark, ROWS) == (account, kept, quarantined)


def test_late_rows_take_their_place(spark):
    use_utc(spark)
    account, kept, _ = _run(spark, ROWS + LATE)
    assert account[("0207", 1)] == (2, 1, 0, 1)
    assert ("a", 100, 58, 6, 3) in kept


def test_stretches_join_across_days_and_versions_come_from_the_path(spark):
    use_utc(spark)
    polls = [(_at(1, 22), "u"), (_at(1, 23), "u"), (_at(2, 1), "u"), (_at(2, 2), None), (_at(3, 1), None), (_at(3, 2), "u")]
    rows = spark.createDataFrame([("s", "f", at, url) for at, url in polls], "system_key string, feed_name string, snapshot_ts timestamp, url string")
    found = discovery.feed_stretches(rows, "url").orderBy("first_seen").collect()
    assert [(r.url, r.polls) for r in found] == [("u", 3), (None, 2), ("u", 1)]
    urls = {
        "https://v1.example/api/v2/en/status.json?v=3": "v2",
        "https://h.example/2.3/v9/x": "2.3",
        "https://h.example/v2x/x#/v4/": None,
        "https://h.example": None,
        None: None,
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.version for r in table.select("url", discovery.url_version(F.col("url")).alias("version")).collect()} == urls
