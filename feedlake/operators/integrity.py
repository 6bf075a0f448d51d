"""Collection-integrity checks over the stored status table.

Five checks, in order: the table has rows; no ``(system_key, station_id,
feed_last_updated)`` group is stored twice; no row lacks a station id; the
newest snapshot is at most two hours old; some system reports.  Errors block
a report, warnings never do.

Plan shape: one scan and one aggregation.  Rows are grouped once by the grain,
in as many tasks as there are rows for, and all five values come from a
second, global aggregate over those groups; at most five rows reach the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators.analytics import task_count

ERROR = "error"
WARN = "warn"
FRESHNESS_LIMIT_MINUTES = 120
GRAIN = ["system_key", "station_id", "feed_last_updated"]

# name, severity and detail of each check, in report order.
CHECKS = [
    ("status_not_empty", ERROR, "raw.station_status must contain rows"),
    ("status_grain_unique", ERROR, "(system_key, station_id, feed_last_updated) must be unique"),
    ("station_id_not_null", ERROR, "station_id must be set"),
    ("raw_freshness", WARN, "newest snapshot should be under 120 minutes old"),
    ("systems_reporting", WARN, "at least one enabled system should have snapshots"),
]
LABELS = {"pass": "PASS", ERROR: "FAIL", WARN: "WARN"}


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both truncated to the minute)."""
    micros = F.unix_micros(F.date_trunc("minute", end)) - F.unix_micros(F.date_trunc("minute", start))
    return (micros / F.lit(60_000_000)).cast("bigint")


def _as_of(as_of: dt.datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def check_values(status: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """One row with the five observed values, from one pass over ``status``."""
    # Nearly every row is a group of its own: grouping before the shuffle would only fill the memory of the scan's tasks.
    groups = status.repartition(task_count(status), *GRAIN).groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("n"), F.max("snapshot_ts").alias("newest"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("status_not_empty"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("status_grain_unique"),
        F.coalesce(F.sum(F.when(F.col("station_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("station_id_not_null"),
        minutes_between(F.max("newest"), _as_of(as_of)).alias("raw_freshness"),
        F.count_distinct("system_key").cast("bigint").alias("systems_reporting"),
    )


def _passed(name: str, observed: Column) -> Column:
    if name in ("status_not_empty", "systems_reporting"):
        return F.coalesce(observed > 0, F.lit(False))
    if name == "raw_freshness":
        return F.coalesce(observed <= FRESHNESS_LIMIT_MINUTES, F.lit(False))
    return F.coalesce(observed == 0, F.lit(False))


def check_rows(values: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The check rows (``ordinal``, name, passed, severity, observed, detail) of ``values``."""
    chosen = [c for c in CHECKS if names is None or c[0] in names]
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(name).alias("name"),
                _passed(name, F.col(name)).alias("passed"),
                F.lit(severity).alias("severity"),
                F.col(name).alias("observed"),
                F.lit(detail).alias("detail"),
            )
            for i, (name, severity, detail) in enumerate(CHECKS)
            if (name, severity, detail) in chosen
        ]
    )
    return values.select(F.inline(rows))


def _single(status: DataFrame, as_of, name: str) -> DataFrame:
    return check_rows(check_values(status, as_of), [name]).select(*[f.name for f in schemas.CHECK.fields])


def check_status_grain(status: DataFrame) -> DataFrame:
    return _single(status, dt.datetime(1970, 1, 1), "status_grain_unique")


def check_freshness(status: DataFrame, as_of) -> DataFrame:
    """Needs the newest snapshot only: no grouping."""
    values = status.agg(minutes_between(F.max("snapshot_ts"), _as_of(as_of)).alias("raw_freshness"))
    return check_rows(values, ["raw_freshness"]).select(*[f.name for f in schemas.CHECK.fields])


def check_completeness(status: DataFrame) -> DataFrame:
    # Counts by system, then over the systems: no grouping by station.
    systems = status.groupBy("system_key").agg(F.count("*").alias("n"), F.count_if(F.col("station_id").isNull()).alias("unnamed"))
    values = systems.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("status_not_empty"),
        F.coalesce(F.sum("unnamed"), F.lit(0)).cast("bigint").alias("station_id_not_null"),
        F.count("system_key").cast("bigint").alias("systems_reporting"),
    )
    rows = check_rows(values, ["status_not_empty", "station_id_not_null", "systems_reporting"])
    return rows.select(*[f.name for f in schemas.CHECK.fields])


def run_integrity_checks(status: DataFrame, as_of) -> DataFrame:
    """All five checks with console labels and the verdict.

    An empty table returns only the first check.  ``report_passed`` is true
    when no returned error-severity check failed; warnings never block, and
    no checks at all counts as a pass.
    """
    rows = check_rows(check_values(status, as_of))
    empty = F.max(F.when(F.col("name") == "status_not_empty", ~F.col("passed"))).over(_whole())
    kept = rows.withColumn("empty", empty).where(~F.col("empty") | (F.col("ordinal") == 1)).drop("empty")
    blocking = F.count_if(~F.col("passed") & (F.col("severity") == ERROR)).over(_whole())
    label = F.when(F.col("passed"), F.lit(LABELS["pass"])).when(F.col("severity") == ERROR, F.lit(LABELS[ERROR])).otherwise(
        F.lit(LABELS[WARN])
    )
    return kept.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        "name",
        "passed",
        "severity",
        "observed",
        "detail",
        label.alias("label"),
        (F.coalesce(blocking, F.lit(0)) == 0).alias("report_passed"),
    )


def _whole():
    """A window over all check rows (at most five)."""
    return Window.partitionBy()


def report(checks: DataFrame, generated_at) -> DataFrame:
    """One report row: time, verdict and the checks as an ordered list of structs."""
    fields = [f.name for f in schemas.CHECK.fields]
    agg = checks.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("ordinal", *fields))),
            lambda c: F.struct(*[c[n].alias(n) for n in fields]),
        ).alias("checks"),
        F.coalesce(F.min("report_passed"), F.lit(True)).alias("passed"),
    )
    return agg.select(_as_of(generated_at).alias("generated_at"), "passed", "checks")


def append_report(report_row: DataFrame, history_path: str) -> None:
    """Append a report to the history (JSON lines, NULL fields written out)."""
    report_row.coalesce(1).write.mode("append").option("ignoreNullFields", "false").json(history_path)


def read_reports(spark, history_path: str) -> DataFrame:
    """Every stored report; a history that does not exist yet is empty."""
    try:
        return spark.read.schema(schemas.REPORT).json(history_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schemas.REPORT)
        raise


def latest_report(history: DataFrame) -> DataFrame:
    """The newest report of a history (greatest ``generated_at``)."""
    newest = history.agg(F.max_by(F.struct(*history.columns), "generated_at").alias("r"))
    return newest.select("r.*").where(F.col("generated_at").isNotNull())
