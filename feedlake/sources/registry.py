"""The registry of systems and the choice of systems a run collects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas


class SelectionError(ValueError):
    """Raised before any work when a run's system selection is unusable."""


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.REGISTRY).parquet(path)


def enabled(registry: DataFrame) -> DataFrame:
    """Systems collected by default: ``enabled`` true or not set."""
    return registry.where(F.coalesce(F.col("enabled"), F.lit(True)))


def select_systems(registry: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Every enabled system, or exactly the named ones (disabled included).

    Names match ``system_key`` exactly.  An unknown name, or an empty
    selection, raises ``SelectionError``; only registry rows are read for this.
    """
    if not names:
        chosen = enabled(registry)
        if chosen.limit(1).count() == 0:
            raise SelectionError("no system selected: the registry has no enabled system")
        return chosen
    wanted = list(dict.fromkeys(names))
    known = {r.system_key for r in registry.where(F.col("system_key").isin(wanted)).select("system_key").collect()}
    unknown = [n for n in wanted if n not in known]
    if unknown:
        raise SelectionError(f"unknown system(s): {', '.join(repr(n) for n in unknown)}")
    return registry.where(F.col("system_key").isin(wanted))
