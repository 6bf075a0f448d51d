"""Alerts for stations that stay without bikes, kept up to date from the live feeds.

A shortage is a run of a station's polls without bikes; it gives an alert once it has lasted
half an hour, and the alert is cleared by the next poll with bikes.  Polls land late and out
of order, so an alert may change until no earlier poll can land any more: records are read
in the order in which they landed, and those that took longer than ``LATEST_LANDING`` are
left out, so polls from that long before the newest landing are settled.

Each micro-batch writes, under ``root``:

* ``settled_alerts``: alerts that can no longer change, each once;
* ``station_polls``: what is remembered of each station: its unsettled polls and, of a
  shortage that goes on, the first poll and the one that raised the alert;
* ``progress``: one row, written last, which makes both count.

A micro-batch that was cut off and is redone therefore leaves nothing twice, and what is
remembered never grows with the age of the stream.  One ``root`` belongs to one checkpoint.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from feedlake import schemas
from feedlake.operators import documents as D
from feedlake.operators.analytics import STATION
from feedlake.session import freeze, remove_made, temporary_tables, use_utc
from feedlake.sources.lake import read_parquet

SHORTAGE = dt.timedelta(minutes=30)
LATEST_LANDING = dt.timedelta(hours=6)
_STATION = [StructField(name, StringType()) for name in STATION]
SETTLED_TABLE, POLLS_TABLE, PROGRESS_TABLE = "settled_alerts", "station_polls", "progress"
POLLS = StructType([*_STATION, StructField("snapshot_ts", TimestampType()), StructField("bikes", IntegerType())])
ALERTS = StructType([*_STATION, *(StructField(name, TimestampType()) for name in ("start_ts", "alert_ts", "cleared_ts"))])
SETTLED = StructType([*ALERTS.fields, StructField("part", StringType())])
PROGRESS = StructType([StructField("batch_id", LongType()), StructField("part", StringType()), StructField("settled_before", TimestampType())])


def station_polls(landing: DataFrame) -> DataFrame:
    """Bikes of each station and poll in the status documents that landed in time."""
    in_time = landing.where(F.col("landed_at") - F.col("snapshot_ts") <= F.lit(LATEST_LANDING))
    rows = D.normalise_status(in_time).where("station_id is not null and num_bikes_available is not null")
    return rows.select(*STATION, "snapshot_ts", F.col("num_bikes_available").alias("bikes"))


def _with_shortages(polls: DataFrame) -> DataFrame:
    """Add to each poll the number of its ``run`` (a poll with bikes and the empty ones after it), and the run's start and alert."""
    ordered, run = Window.partitionBy(*STATION).orderBy("snapshot_ts"), Window.partitionBy(*STATION, "run")
    empty_since = lambda since: F.min(F.when((F.col("bikes") == 0) & since, F.col("snapshot_ts"))).over(run)
    numbered = polls.withColumn("run", F.count_if(F.col("bikes") != 0).over(ordered)).withColumn("start_ts", empty_since(F.lit(True)))
    return numbered.withColumn("alert_ts", empty_since(F.col("snapshot_ts") >= F.col("start_ts") + F.lit(SHORTAGE)))


def shortage_alerts(polls: DataFrame) -> DataFrame:
    """One row per shortage of half an hour or more among ``polls`` (one row per station and poll)."""
    runs = _with_shortages(polls).groupBy(*STATION, "run").agg(
        F.min("start_ts").alias("start_ts"),
        F.min("alert_ts").alias("alert_ts"),
        F.min(F.when(F.col("bikes") != 0, F.col("snapshot_ts"))).alias("stocked_ts"),
    )
    cleared = runs.withColumn("cleared_ts", F.lead("stocked_ts").over(Window.partitionBy(*STATION).orderBy("run")))
    return cleared.where(F.col("alert_ts").isNotNull()).select(ALERTS.names)


def _remembered(polls: DataFrame, settled_before: dt.datetime) -> DataFrame:
    """The polls that alerts which are not settled rest on."""
    settled = F.col("snapshot_ts") < F.lit(settled_before)
    last_run = F.count_if(settled & (F.col("bikes") != 0)).over(Window.partitionBy(*STATION))
    runs = _with_shortages(polls).withColumn("last_run", last_run)
    goes_on = (F.col("bikes") == 0) & (F.col("run") == F.col("last_run")) & F.col("snapshot_ts").isin(F.col("start_ts"), F.col("alert_ts"))
    return runs.where(~settled | F.coalesce(goes_on, F.lit(False))).select(POLLS.names)


def _last_progress(spark: SparkSession, root: str) -> Row | None:
    return read_parquet(spark, f"{root}/{PROGRESS_TABLE}", PROGRESS).orderBy(F.desc("batch_id")).first()


def _known_polls(spark: SparkSession, root: str, last: Row | None) -> DataFrame:
    return spark.read.schema(POLLS).parquet(f"{root}/{POLLS_TABLE}/{last.part}") if last else spark.createDataFrame([], POLLS)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert table as of the last finished micro-batch: settled alerts and those that may still change."""
    finished = read_parquet(spark, f"{root}/{PROGRESS_TABLE}", PROGRESS).select("part")
    settled = read_parquet(spark, f"{root}/{SETTLED_TABLE}", SETTLED).join(finished, "part", "left_semi")
    return settled.select(ALERTS.names).unionAll(shortage_alerts(_known_polls(spark, root, _last_progress(spark, root))))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> str | None:
    """Take up one micro-batch; returns the folder of remembered polls it wrote, or None if it was finished before.

    Polls older than what is settled are left out; none land as long as records are read in
    the order of ``landed_at``.
    """
    use_utc(spark)
    last = _last_progress(spark, root)
    newest = batch.agg(F.max("landed_at")).first()[0]
    if newest is None or last and last.batch_id >= batch_id:
        return None
    settled_before = max(newest - LATEST_LANDING, last.settled_before) if last else newest - LATEST_LANDING
    part = f"{batch_id}-{uuid.uuid4().hex}"
    with temporary_tables(spark):
        arrived = station_polls(batch)
        if last:
            arrived = arrived.where(F.col("snapshot_ts") >= F.lit(last.settled_before))
        both = _known_polls(spark, root, last).unionAll(arrived)
        polls = freeze(both.groupBy(*STATION, "snapshot_ts").agg(F.max("bikes").alias("bikes")), "polls")
        settled = shortage_alerts(polls).where(F.col("cleared_ts") < F.lit(settled_before))
        settled.write.parquet(f"{root}/{SETTLED_TABLE}/part={part}")
        _remembered(polls, settled_before).write.parquet(f"{root}/{POLLS_TABLE}/{part}")
    spark.createDataFrame([(batch_id, part, settled_before)], PROGRESS).coalesce(1).write.mode("append").parquet(f"{root}/{PROGRESS_TABLE}")
    return f"{root}/{POLLS_TABLE}/{part}"


def start(
    spark: SparkSession, landing_folder: str, root: str, checkpoint: str, files_per_batch: int | None = None, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the alerts under ``root`` current with the files that arrive in ``landing_folder``, in the order of ``landed_at``.

    ``checkpoint`` must be a durable folder.  Without ``processing_time`` the query stops after what has landed so far.
    """
    use_utc(spark)
    written: list[str] = []

    def take_up(batch: DataFrame, batch_id: int) -> None:
        if folder := process_batch(spark, batch, batch_id, root):
            written.append(folder)
        # The newest two stay: a reader may still be using the one before the last.
        while len(written) > 2:
            remove_made(spark, [written.pop(0)])

    reader = spark.readStream.schema(schemas.LANDING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return reader.parquet(landing_folder).writeStream.foreachBatch(take_up).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_to_end(spark: SparkSession, landing_folder: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Take up everything that has landed so far, stop, and return the alert table."""
    start(spark, landing_folder, root, checkpoint, files_per_batch).awaitTermination()
    return current_alerts(spark, root)
