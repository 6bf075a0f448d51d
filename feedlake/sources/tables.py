"""A folder of stored tables, one Parquet file or folder per table name.

Jobs over a folder read the landing log, the registry and the stored lake
tables through this class, so each job states only which tables it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.session import use_utc
from feedlake.sources import lake, landing, registry


class TableFolder:
    LANDING = "feed_landing"
    REGISTRY = "bike_systems"
    STATUS = "status_lake"
    STATUS_LEGACY = "status_lake_legacy"
    INFO = "info_lake"

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def landing(self) -> DataFrame:
        return landing.read_landing(self.spark, self.path(self.LANDING))

    def registry(self) -> DataFrame:
        return registry.read_registry(self.spark, self.path(self.REGISTRY))

    @property
    def status_paths(self) -> list[str]:
        return [self.path(self.STATUS), self.path(self.STATUS_LEGACY)]

    @property
    def info_paths(self) -> list[str]:
        return [self.path(self.INFO)]

    def status_lake(self) -> DataFrame:
        """The current status table only."""
        return lake.read_status(self.spark, self.path(self.STATUS))

    def status(self) -> DataFrame:
        """Every stored status row: current and older files, matched by name."""
        return lake.read_status(self.spark, self.status_paths)

    def information(self) -> DataFrame:
        return lake.read_information(self.spark, self.info_paths)

    def lake(self, root: str) -> lake.Lake:
        """A lake writing under ``root`` that counts this folder's tables as stored."""
        return lake.Lake(root, status_archives=self.status_paths, info_archives=self.info_paths)
