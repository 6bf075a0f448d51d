"""The lake: partitioned Parquet tables ``<root>/system=<key>/date=<UTC day>/``.

Readers take any mix of lake roots and single Parquet files, match columns by
name across file generations (older status files lack some columns and store
counts as bigint), and read a missing root as an empty table so that checks
can report it.  Writers only append, as zstd Parquet with microsecond
timestamps, one folder per system and UTC day.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from feedlake import schemas
from feedlake.session import use_small_splits

STATUS_TABLE = "station_status"
INFO_TABLE = "station_information"
LOG_TABLE = "ingest_log"
REPORT_TABLE = "integrity_reports"
PARTITION_COLUMNS = ["system", "date"]


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _as_paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_status(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """The status table over every given root or file, by column name.

    Columns a file lacks read as NULL; bigint counts of older files are
    narrowed to int.  Filters on ``system`` and ``date`` prune partition
    folders of a lake root.  The session then reads files in small splits, as
    stored rows are far larger in memory.
    """
    use_small_splits(spark)
    frames = []
    for path in _as_paths(paths):
        wide = read_parquet(spark, path, schemas.STATUS_WIDE)
        frames.append(wide.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STATUS.fields]))
    return _union(frames)


def read_information(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    frames = [read_parquet(spark, p, schemas.INFO).select(schemas.INFO_COLUMNS) for p in _as_paths(paths)]
    return _union(frames)


def read_log(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Ingest log rows with their partition ``date`` (UTC day of the poll)."""
    schema = StructType([*schemas.INGEST_LOG.fields, StructField("date", DateType())])
    frames = [read_parquet(spark, p, schema) for p in _as_paths(paths)]
    return _union(frames)


def scan_status_partitions(
    spark: SparkSession,
    root: str,
    systems: Sequence[str] | None = None,
    first_day=None,
    last_day=None,
) -> DataFrame:
    """Status rows of the given systems and UTC days (inclusive), all 15 columns.

    The filters are on the partition columns, so only the matching
    ``system=``/``date=`` folders are listed and read.
    """
    rows = read_status(spark, root)
    if systems is not None:
        rows = rows.where(F.col("system").isin(list(systems)))
    if first_day is not None:
        rows = rows.where(F.col("date") >= F.lit(first_day))
    if last_day is not None:
        rows = rows.where(F.col("date") <= F.lit(last_day))
    return rows


def with_partitions(rows: DataFrame) -> DataFrame:
    """Add ``system`` (= system_key) and ``date`` (UTC day of snapshot_ts)."""
    return rows.withColumn("system", F.col("system_key")).withColumn("date", F.to_date("snapshot_ts"))


def append_partitioned(rows: DataFrame, path: str) -> None:
    """Append rows to ``system=``/``date=`` folders, with timestamps in microseconds."""
    spark = rows.sparkSession
    before = spark.conf.get("spark.sql.parquet.outputTimestampType", None)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    try:
        (
            rows.write.mode("append")
            .partitionBy(*PARTITION_COLUMNS)
            .option("compression", "zstd")
            .parquet(path)
        )
    finally:
        if before is None:
            spark.conf.unset("spark.sql.parquet.outputTimestampType")
        else:
            spark.conf.set("spark.sql.parquet.outputTimestampType", before)


def append_status(rows: DataFrame, root: str) -> None:
    """Append status rows (13 data columns, partition columns optional) to the lake."""
    if "system" not in rows.columns:
        rows = with_partitions(rows)
    append_partitioned(rows.select(schemas.STATUS_COLUMNS), root)


def append_information(rows: DataFrame, root: str) -> None:
    if "system" not in rows.columns:
        rows = with_partitions(rows)
    append_partitioned(rows.select(schemas.INFO_COLUMNS), root)


def append_log(rows: DataFrame, path: str) -> None:
    """Append ingest log rows (and further columns), by day, so that later runs read only the days they touch."""
    dated = rows.withColumn("date", F.to_date("snapshot_ts")).hint("rebalance", "date")
    dated.write.mode("append").partitionBy("date").option("compression", "zstd").parquet(path)


class Lake:
    """Where a collection job reads stored state and appends new rows.

    ``root`` holds the job's own tables (``station_status``,
    ``station_information``, ``ingest_log``).  ``status_archives`` and
    ``info_archives`` are further stored tables (roots or files) that count as
    stored but are never written.
    """

    def __init__(self, root: str, status_archives: Sequence[str] = (), info_archives: Sequence[str] = ()):
        self.root = root.rstrip("/")
        self.status_archives = list(status_archives)
        self.info_archives = list(info_archives)

    @property
    def status_path(self) -> str:
        return f"{self.root}/{STATUS_TABLE}"

    @property
    def info_path(self) -> str:
        return f"{self.root}/{INFO_TABLE}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/{LOG_TABLE}"

    def status(self, spark: SparkSession) -> DataFrame:
        return read_status(spark, [self.status_path, *self.status_archives])

    def information(self, spark: SparkSession) -> DataFrame:
        return read_information(spark, [self.info_path, *self.info_archives])

    def log(self, spark: SparkSession) -> DataFrame:
        return read_log(spark, self.log_path)


def register_raw_views(spark: SparkSession, status_paths: str | Iterable[str], info_paths: str | Iterable[str]) -> DataFrame:
    """Publish ``raw_station_status`` and ``raw_station_information`` as temp views.

    Registering again replaces the views, so it is safe to repeat after each
    ingest.  Returns one row per view with the rows a plain SELECT returns.
    """
    read_status(spark, status_paths).createOrReplaceTempView("raw_station_status")
    read_information(spark, info_paths).createOrReplaceTempView("raw_station_information")
    return spark.sql(
        "SELECT 'raw_station_status' AS view_name, count(*) AS row_count FROM raw_station_status "
        "UNION ALL SELECT 'raw_station_information', count(*) FROM raw_station_information"
    )
