"""The collection job as a Structured Streaming query.

``readStream`` over a landing folder of Parquet files (explicit schema) feeds
``foreachBatch``, which runs the batch chain of ``plans.ingest`` for the polls
the micro-batch touches.  The state is durable tables, not a state store:

* ``landing_records``: every record seen so far, one row per ``landing_seq``,
  partitioned by UTC day, so a poll whose records straddle micro-batches is
  judged with all of them;
* the lake and the ingest log (with the micro-batch id of each log row).

A poll is taken up (again) whenever one of its records arrives.  Polls of one
admission key rank by the record that completed each for that key, not by the poll's
last record of all, so records that don't concern a key never change who wins it.
Every key keeps the poll that wrote it as its owner, with its arrival in the log:
judged again, the owner stays written, without writing its rows twice.  Log and lake
are therefore the same however the records were cut into micro-batches.  A micro-batch that was cut off and is redone after a restart
therefore adds nothing twice.  The final log is the newest log row of
each poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake import schemas
from feedlake.operators import admission as A
from feedlake.operators import documents as D
from feedlake.plans import ingest as I
from feedlake.session import freeze, temporary_tables, use_utc
from feedlake.sources import landing as L
from feedlake.sources import lake as K
from feedlake.sources import registry as R

RECORDS_TABLE = "landing_records"
STREAM_LOG_TABLE = "stream_log"
POLL = ["system_key", "snapshot_ts"]
ARRIVALS = ["status_arrival", "info_arrival"]


def records_path(lake: K.Lake) -> str:
    return f"{lake.root}/{RECORDS_TABLE}"


def stream_log_path(lake: K.Lake) -> str:
    return f"{lake.root}/{STREAM_LOG_TABLE}"


def _read_records(spark: SparkSession, lake: K.Lake) -> DataFrame:
    schema = schemas.StructType(schemas.LANDING.fields + [schemas.StructField("date", schemas.DateType(), True)])
    try:
        return spark.read.schema(schema).parquet(records_path(lake))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_stream_log(spark: SparkSession, lake: K.Lake) -> DataFrame:
    """Every log row the stream wrote, with the poll's arrival for each key and the row's ``batch_id``."""
    further = [schemas.StructField(name, schemas.LongType()) for name in ARRIVALS + ["batch_id"]]
    schema = schemas.StructType([*schemas.INGEST_LOG.fields, *further, schemas.StructField("date", schemas.DateType())])
    try:
        return spark.read.schema(schema).parquet(stream_log_path(lake))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def final_log(spark: SparkSession, lake: K.Lake) -> DataFrame:
    """The newest log row of each poll."""
    rows = read_stream_log(spark, lake)
    newest = Window.partitionBy("system", "snapshot_ts").orderBy(F.col("batch_id").desc())
    return rows.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") == 1).select(schemas.LOG_COLUMNS)


def _new_only(polls: DataFrame, existing: DataFrame) -> I.IngestPlan:
    """The polls that have no rows in ``existing`` yet (matched on system, day and poll time).

    Polls are left out before their documents are read: joining the unnested rows would deal
    each system and day to all tasks, and every task would write a file of its own there.
    """
    have = existing.select("system", "date", "snapshot_ts").distinct()
    dated = polls.withColumn("date", F.to_date("snapshot_ts"))
    return I.IngestPlan(dated.join(have, ["system", "date", "snapshot_ts"], "left_anti").drop("date"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, registry: DataFrame, lake: K.Lake) -> None:
    """Take up the polls of one micro-batch; safe to run again for the same batch."""
    with temporary_tables(spark):
        _process_batch(spark, batch, batch_id, registry, lake)


def _process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, registry: DataFrame, lake: K.Lake) -> None:
    use_utc(spark)
    selected = R.select_systems(registry)
    arrived = freeze(L.dedup_records(batch), "arrived")
    touched = freeze(arrived.select(*POLL).distinct(), "touched")
    # The days of one micro-batch (a copy of a record always has its day)
    # prune the record table to the folders those polls can be in.
    on_days = A.day_range(touched.select(F.to_date("snapshot_ts").alias("date")))
    seen = _read_records(spark, lake).where(on_days)
    fresh = arrived.join(seen.select("landing_seq"), "landing_seq", "left_anti")
    fresh.withColumn("date", F.to_date("snapshot_ts")).write.mode("append").partitionBy("date").parquet(records_path(lake))

    # Later steps read the records of these polls only, not all that were ever seen.
    records = freeze(_read_records(spark, lake).where(on_days).join(touched, POLL, "left_semi").drop("date"), "records")
    touched_days = touched.select("system_key", F.to_date("snapshot_ts").alias("date"))
    # What this stream wrote has an owner; archived tables count as stored for all.
    own_status, own_info = K.read_status(spark, lake.status_path), K.read_information(spark, lake.info_path)
    past = read_stream_log(spark, lake)
    polls = I.plan_polls(
        records,
        registry,
        selected,
        K.read_status(spark, lake.status_archives) if lake.status_archives else own_status.limit(0),
        K.read_information(spark, lake.info_archives) if lake.info_archives else own_info.limit(0),
        past.limit(0),
        arrival_order=True,
        owned_status=A.owned_keys(own_status, past, touched_days),
        owned_information=A.owned_days(own_info, past, touched_days),
    )
    plan = I.IngestPlan(freeze(polls))

    new_status = _new_only(plan.polls, A.prune_to_days(own_status, touched_days)).status_writes()
    K.append_status(D.status_rows(I.document_rows(records, new_status, D.STATUS)).drop("landing_seq", "pos"), lake.status_path)
    new_info = _new_only(plan.polls, A.prune_to_days(own_info, touched_days)).info_writes()
    K.append_information(D.information_rows(I.document_rows(records, new_info, D.INFORMATION)).drop("landing_seq", "pos"), lake.info_path)
    K.append_log(plan.polls.select(*schemas.LOG_COLUMNS, *ARRIVALS).withColumn("batch_id", F.lit(batch_id).cast("bigint")), stream_log_path(lake))


def start(
    spark: SparkSession,
    landing_folder: str,
    registry: DataFrame,
    lake: K.Lake,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming collection over ``landing_folder``.

    ``checkpoint`` must be a durable folder; a restart with the same folder
    resumes after the last committed micro-batch.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schemas.LANDING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing_folder)
    writer = source.writeStream.foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, registry, lake)).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(
    spark: SparkSession, landing_folder: str, registry: DataFrame, lake: K.Lake, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process everything landed so far, stop, and return the final log."""
    query = start(spark, landing_folder, registry, lake, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return final_log(spark, lake)
