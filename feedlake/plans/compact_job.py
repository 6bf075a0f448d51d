"""Compaction: a lake of many small files becomes few files per system and day.

Each run writes a whole copy into a folder of its own, compares it with the source row
for row, and only then names it in the table of published copies.  That one small append
is all that readers see, so a stopped run leaves nothing for them, and readers of an
earlier copy are never disturbed.  The source and earlier copies stay as they are.

    python -m feedlake.plans.compact_job --lake s3://bucket/lake --target s3://bucket/compacted
"""

from __future__ import annotations

import argparse
import sys
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.session import freeze, use_utc
from feedlake.sources import lake as K

#: Bytes that one file is planned for.  A day below it is one file; files of larger days hold half of it at least.
FILE_BYTES = 128 << 20
PUBLISHED = "published"
PUBLICATION = "version string, published_at timestamp"
DAY = K.PARTITION_COLUMNS

Reader = Callable[[SparkSession, str], DataFrame]


class CopyDiffers(RuntimeError):
    """The copy does not hold the source's rows; nothing was published."""


def _with_files(spark: SparkSession, read: Reader, paths: Sequence[str]) -> DataFrame:
    """Rows of all paths with the file that each comes from."""
    return reduce(DataFrame.unionByName, (read(spark, path).withColumn("file", F.input_file_name()) for path in paths))


def _account(rows: DataFrame, files: str) -> DataFrame:
    """Per system and day: rows, files, and two sums over hashes of whole rows that tell multisets apart."""
    columns = [c for c in rows.columns if c != "file"]
    total = lambda order: F.sum(F.xxhash64(*order).cast("decimal(20)"))
    per_file = rows.groupBy(*DAY, "file").agg(
        F.count("*").alias("rows"), total(columns).alias("sum"), total([F.lit(1), *columns[::-1]]).alias("other_sum")
    )
    return per_file.groupBy(*DAY).agg(
        F.sum("rows").alias("rows"), F.count("*").alias(files), F.sum("sum").alias("sum"), F.sum("other_sum").alias("other_sum")
    )


def _stored_bytes(spark: SparkSession, paths: Sequence[str]) -> int:
    """Bytes of all files under the paths; a missing path has none."""
    conf, total = spark.sparkContext._jsc.hadoopConfiguration(), 0
    for path in paths:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        system = place.getFileSystem(conf)
        total += system.getContentSummary(place).getLength() if system.exists(place) else 0
    return total


def _write(rows: DataFrame, days: DataFrame, bytes_per_row: float, path: str, file_bytes: int) -> None:
    """Write rows by system and day, each day in as many files as its expected size needs."""
    parts = F.greatest(F.lit(1), F.floor(F.col("rows") * bytes_per_row / file_bytes)).cast("int").alias("parts")
    planned = rows.join(days.select(*DAY, parts), DAY, "left")
    spread = planned.withColumn("part", F.pmod(F.xxhash64("station_id", "snapshot_ts"), F.coalesce("parts", F.lit(1))))
    # One task writes each part; sorted by station, repeated values lie together and pack well.
    sorted_rows = spread.repartition(*DAY, "part").sortWithinPartitions(*DAY, "part", "station_id", "snapshot_ts")
    K.append_partitioned(sorted_rows.select(rows.columns), path)


def copy_table(spark: SparkSession, read: Reader, paths: Sequence[str], target: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Copy one table to ``target`` (a new folder) and compare the copy with the source as multisets of rows.

    Returns per system and day ``rows``, ``files_before`` and ``files_after``; raises
    ``CopyDiffers`` if any row is missing, changed or there too often.
    """
    source = freeze(_account(_with_files(spark, read, paths), "files_before"), "source-account")
    total = source.agg(F.sum("rows")).first()[0] or 1
    rows = reduce(DataFrame.unionByName, (read(spark, path) for path in paths))
    _write(rows, source, _stored_bytes(spark, paths) / total, target, file_bytes)
    copy = freeze(_account(_with_files(spark, read, [target]), "files_after"), "copy-account")
    same = [*DAY, "rows", "sum", "other_sum"]
    if not (source.select(same).exceptAll(copy.select(same)).isEmpty() and copy.select(same).exceptAll(source.select(same)).isEmpty()):
        raise CopyDiffers(f"{target} differs from {', '.join(paths)}")
    return copy.join(source.select(*DAY, "files_before"), DAY).select(*DAY, "rows", "files_before", "files_after")


def compact_lake(
    spark: SparkSession, status_paths: Sequence[str], info_paths: Sequence[str], target: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Publish a compacted copy of both lake tables under ``target``; see ``published_paths``.

    Returns per table, system and day: ``rows``, ``files_before`` and ``files_after``.
    """
    use_utc(spark)
    version = uuid.uuid4().hex
    tables = {K.STATUS_TABLE: (K.read_status, status_paths), K.INFO_TABLE: (K.read_information, info_paths)}
    copied = [
        copy_table(spark, read, paths, f"{target}/{version}/{name}", file_bytes).select(F.lit(name).alias("table_name"), "*")
        for name, (read, paths) in tables.items()
    ]
    publication = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    publication.coalesce(1).write.mode("append").json(f"{target}/{PUBLISHED}")
    return copied[0].unionAll(copied[1])


def published_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """Paths of the newest whole copy by table name; empty if none was published."""
    try:
        newest = spark.read.schema(PUBLICATION).json(f"{target}/{PUBLISHED}").orderBy(F.desc("published_at"), "version").first()
    except AnalysisException:
        return {}
    return {name: f"{target}/{newest.version}/{name}" for name in (K.STATUS_TABLE, K.INFO_TABLE)} if newest else {}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--lake", required=True, help="root of the lake to copy")
    parser.add_argument("--target", required=True, help="folder that holds the compacted copies")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("feedlake-compaction").getOrCreate()
    lake = K.Lake(args.lake)
    days = compact_lake(spark, [lake.status_path], [lake.info_path], args.target)
    for row in days.groupBy("table_name").agg(F.sum("rows").alias("rows"), F.sum("files_before").alias("before"), F.sum("files_after").alias("after")).collect():
        print(f"{row.table_name}: {row.rows} rows, {row.before} files before, {row.after} after")
    return 0


if __name__ == "__main__":
    sys.exit(main())
