"""What the collection job leaves on disk."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedlake import session
from feedlake.plans import ingest as I
from feedlake.sources import lake as K
from feedlake.sources.tables import TableFolder


def test_written_files(spark, data_dir, tmp_path):
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    lake = K.Lake(str(tmp_path / "lake"))
    log = I.ingest(spark, t.landing(), t.registry(), lake)
    written = log.agg(F.sum("status_rows")).first()[0]
    files = glob.glob(os.path.join(lake.status_path, "system=*", "date=*", "*.parquet"))
    assert files and written == K.read_status(spark, lake.status_path).count()
    meta = pq.ParquetFile(files[0]).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"
    schema = pq.read_schema(files[0])
    assert str(schema.field("snapshot_ts").type).startswith("timestamp[us")
    assert "system" not in schema.names and "date" not in schema.names

    # Rows of one poll's document never spread over two files.
    rows = spark.read.parquet(lake.status_path).withColumn("file", F.input_file_name())
    spread = rows.groupBy("system_key", "snapshot_ts").agg(F.count_distinct("file").alias("files"))
    assert spread.where(F.col("files") > 1).count() == 0


def test_missing_lake_reads_empty_with_full_schema(spark, tmp_path):
    status = K.read_status(spark, str(tmp_path / "nothing-here"))
    assert status.count() == 0 and status.columns == K.read_status(spark, [str(tmp_path / "x")]).columns
    assert len(status.columns) == 15


def test_stored_status_is_read_in_small_splits(spark, monkeypatch, tmp_path):
    """However large a file is, a task reads ``SPLIT_BYTES`` of it at most; a smaller size of the session stays."""
    path = str(tmp_path / "status.parquet")
    spark.range(2000).select(F.col("id").cast("string").alias("station_id"), F.lit("a").alias("system_key")).coalesce(1).write.parquet(path)
    size = sum(os.path.getsize(file) for file in glob.glob(f"{path}/*.parquet"))
    before = spark.conf.get(session.SPLIT_CONF)
    try:
        monkeypatch.setattr(session, "SPLIT_BYTES", size // 5)
        status = K.read_status(spark, path)
        assert status.rdd.getNumPartitions() >= 5 and status.count() == 2000
        monkeypatch.setattr(session, "SPLIT_BYTES", size)
        K.read_status(spark, path)
        assert spark.conf.get(session.SPLIT_CONF) == str(size // 5)
    finally:
        spark.conf.set(session.SPLIT_CONF, before)
