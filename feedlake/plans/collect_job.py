"""The collection command: one run over landed documents, with an exit status for a scheduler.

    python -m feedlake.plans.collect_job --landing PATH --registry PATH --lake ROOT [SYSTEM ...]

It collects every enabled system, or exactly the named ones.  The exit status is 1 if a
poll of any system failed, or if a name is unknown or nothing is selected; the latter two
end the command before anything is written.  A failed system never stops the others.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans import ingest as I
from feedlake.session import freeze
from feedlake.sources import lake as K
from feedlake.sources import landing as L
from feedlake.sources import registry as R


def collect_systems(spark: SparkSession, landing: DataFrame, registry: DataFrame, lake: K.Lake, names: Sequence[str] | None = None) -> DataFrame:
    """Run one collection; one row per selected system with its outcome and the run's ``exit_status``."""
    log = I.ingest(spark, landing, registry, lake, names=list(names) if names else None)
    counts = log.groupBy(F.col("system").alias("system_key")).agg(
        F.count("*").alias("polls"), F.count("error").alias("failed_polls"), F.sum("status_rows").alias("status_rows"), F.sum("info_rows").alias("info_rows")
    )
    selected = R.select_systems(registry, list(names) if names else None).select("system_key").distinct()
    systems = freeze(selected.join(counts, "system_key", "left").na.fill(0), "outcomes")  # a row for each system
    failed = F.col("failed_polls") > 0
    status = 0 if systems.where(failed).isEmpty() else 1
    return systems.select("*", F.when(failed, "failed").otherwise("ok").alias("outcome"), F.lit(status).alias("exit_status"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--landing", required=True, help="landed documents (Parquet)")
    parser.add_argument("--registry", required=True, help="systems to collect (Parquet)")
    parser.add_argument("--lake", required=True, help="root of the lake that is appended to")
    parser.add_argument("systems", nargs="*", help="collect only these systems, disabled ones included")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("feedlake-collection").getOrCreate()
    try:
        outcomes = collect_systems(spark, L.read_landing(spark, args.landing), R.read_registry(spark, args.registry), K.Lake(args.lake), args.systems)
    except R.SelectionError as err:
        print(err, file=sys.stderr)
        return 1
    rows = outcomes.orderBy("system_key").collect()
    for row in rows:
        print(f"[{row.outcome}] {row.system_key}: {row.polls} polls, {row.failed_polls} failed, {row.status_rows} status rows, {row.info_rows} information rows")
    return max((row.exit_status for row in rows), default=1)


if __name__ == "__main__":
    sys.exit(main())
