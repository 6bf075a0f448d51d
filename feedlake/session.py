"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
#: Bytes of stored files that a task reads at most.  A status row takes about 6 of them, but over 100 in memory.
SPLIT_BYTES = 16 * 1024 * 1024
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that ``small_batches`` hands to a Python worker at once.
BATCH_BYTES = 4 * 1024 * 1024


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: partition days and stamps are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_splits(spark: SparkSession) -> None:
    """Let no task of the session read more than ``SPLIT_BYTES`` of files; a smaller size that is set stays.

    A task that deals its rows to many others holds them in memory until it has read its whole split.
    """
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > SPLIT_BYTES:
        spark.conf.set(SPLIT_CONF, str(SPLIT_BYTES))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers ``BATCH_BYTES`` of rows at once in the jobs that run inside the block.

    A batch is held outside the heap by the executor and again by the worker, for each running task.
    """
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


def workspace(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local master may do without one: a fresh local folder is then made
    and registered.  On a cluster executors could not read such a folder, so
    that is an error.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="feedlake-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name under the workspace that no earlier run used."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:16]}"


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables frozen inside the block when it ends; nothing may read them after that."""
    outer = _made.set([])
    try:
        yield
    finally:
        made = _made.get()
        _made.reset(outer)
        remove_made(spark, made)


def remove_made(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders that the calling job wrote itself in this run."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        place = jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(conf).delete(place, True)


def freeze(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared workspace and read it back.

    This cuts the lineage in one pass (a reliable ``checkpoint()`` would run
    the plan twice), gives later joins true sizes, and lets a lost executor
    recompute from the written table instead of from the lake.  Used before a
    job appends to a table it has just read, so that the decision computed
    from the old contents cannot change while the append runs, and for small
    tables that several later steps read.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

