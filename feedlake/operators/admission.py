"""Admission: which documents are written, skipped as already stored, or failed.

Status documents are keyed by ``(system, UTC day, stamp)`` and information
documents by ``(system, UTC day)``.  Within a key the first good document
wins; earlier failed ones fail, later ones are skipped, and a key already
stored skips them all.  Stored keys come from the lake (pruned to the days of
the batch) and from the ingest log, which also remembers empty documents that
left no file behind.

A stream ranks polls by arrival instead of poll time.  A poll arrives for its status
key with the later of its discovery and status records, and for its information day
with the latest of these and its information record.  A stream judges a poll again
whenever one of its records arrives, so it also says which poll owns a key it has
written, and when that one arrived: the owner stays written, other good polls and
failed ones after it are skipped, and failed ones before it stay failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators import documents as D
from feedlake.sources import landing as L

WRITE = "write"
SKIP = "skip"
FAIL = "fail"
STATUS_KEY = ["system_key", "date", "feed_stamp"]
DAY_KEY = ["system_key", "date"]


def stamp_of_stored(status: DataFrame) -> Column:
    """Idempotency stamp of a stored status row (feed stamp, else poll second)."""
    stamp = F.col("feed_last_updated")
    return F.when(F.coalesce(stamp, F.lit(0)) != 0, stamp).otherwise(F.unix_seconds("snapshot_ts"))


def day_range(days: DataFrame) -> Column:
    """Condition on ``date``: from the first to the last of the given days, as literals.

    One rule for every size: literals reach the partition filter of a lake scan.
    """
    first, last = days.agg(F.min("date"), F.max("date")).first()
    return F.col("date").between(F.lit(first), F.lit(last)) if first else F.lit(False)


def prune_to_days(table: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of a lake table on the given ``(system_key, date)`` days.

    Only folders in the days' range are read; the semi-join then keeps exactly
    the wanted pairs.
    """
    wanted = days.select(F.col("system_key").alias("system"), "date").distinct()
    return table.where(day_range(wanted)).join(wanted, ["system", "date"], "left_semi")


def stored_status_keys(status: DataFrame, log: DataFrame, days: DataFrame) -> DataFrame:
    """Status keys already stored, restricted to the given ``(system_key, date)`` days."""
    lake_keys = prune_to_days(status, days).select(
        F.col("system").alias("system_key"), "date", stamp_of_stored(status).alias("feed_stamp")
    )
    written = F.col("status_skipped") == F.lit(False)
    log_keys = log.where(day_range(days)).where(written & F.col("feed_stamp").isNotNull()).select(
        F.col("system").alias("system_key"), F.to_date("snapshot_ts").alias("date"), "feed_stamp"
    )
    return lake_keys.unionByName(log_keys)


def stored_information_days(information: DataFrame, log: DataFrame, days: DataFrame) -> DataFrame:
    lake_days = prune_to_days(information, days).select(
        F.col("system").alias("system_key"), "date"
    )
    log_days = log.where(day_range(days)).where(F.col("info_skipped") == F.lit(False)).select(
        F.col("system").alias("system_key"), F.to_date("snapshot_ts").alias("date")
    )
    return lake_days.unionByName(log_days)


def status_arrival() -> Column:
    """Landing position that completes a poll for its status key."""
    return F.greatest("discovery_seq", "status_seq")


def information_arrival() -> Column:
    """Landing position that completes a poll for its information day."""
    return F.greatest("discovery_seq", "status_seq", "info_seq")


def _decide(candidates: DataFrame, key: list[str], order: Column, ok: Column, always_fail: Column) -> DataFrame:
    """First ``ok`` candidate per key (by ``order``) writes; see module docstring."""
    window = Window.partitionBy(*key)
    first_ok = F.min(F.when(ok, order)).over(window)
    # A batch cut off before its log was written finds the owner in the lake and its arrival among the candidates.
    owned_at = F.coalesce(F.col("owner_arrival"), F.max(F.when(F.col("owner") == F.col("snapshot_ts"), F.col("arrival"))).over(window))
    decision = (
        F.when(F.col("owner") == F.col("snapshot_ts"), F.lit(WRITE))
        .when(always_fail, F.lit(FAIL))
        .when(F.col("stored"), F.lit(SKIP))
        .when(F.col("owner").isNotNull(), F.when(~ok & (F.col("arrival") < owned_at), F.lit(FAIL)).otherwise(F.lit(SKIP)))
        .when(first_ok.isNull(), F.lit(FAIL))
        .when(order < first_ok, F.lit(FAIL))
        .when(order == first_ok, F.lit(WRITE))
        .otherwise(F.lit(SKIP))
    )
    return candidates.withColumn("decision", decision).drop("owner", "owner_arrival", "arrival")


def _mark_stored(candidates: DataFrame, key: list[str], stored: DataFrame, owned: DataFrame | None) -> DataFrame:
    """Add ``stored``, ``owner`` (the poll time of the poll that wrote the key in this stream) and ``owner_arrival``."""
    hits = candidates.select(*key).distinct().join(stored, key, "left_semi").withColumn("stored", F.lit(True))
    marked = candidates.join(hits, key, "left").withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))
    if owned is None:
        return marked.withColumns({"owner": F.lit(None).cast("timestamp"), "owner_arrival": F.lit(None).cast("bigint")})
    owners = owned.groupBy(*key).agg(F.min("owner").alias("owner"), F.max("owner_arrival").alias("owner_arrival"))
    return marked.join(owners, key, "left")


def owned_keys(table: DataFrame, log: DataFrame, days: DataFrame) -> DataFrame:
    """Status keys written by a stream with the poll that wrote each and its arrival; see ``stored_status_keys``."""
    rows = prune_to_days(table, days)
    lake_keys = rows.select(F.col("system").alias("system_key"), "date", stamp_of_stored(rows).alias("feed_stamp"), F.col("snapshot_ts").alias("owner"))
    written = log.where(day_range(days)).where((F.col("status_skipped") == F.lit(False)) & F.col("feed_stamp").isNotNull())
    return lake_keys.distinct().unionByName(
        written.select(
            F.col("system").alias("system_key"), "date", "feed_stamp", F.col("snapshot_ts").alias("owner"), F.col("status_arrival").alias("owner_arrival")
        ),
        allowMissingColumns=True,
    )


def owned_days(table: DataFrame, log: DataFrame, days: DataFrame) -> DataFrame:
    """Days of station information written by a stream with the poll that wrote each and its arrival."""
    lake_days = prune_to_days(table, days).select(F.col("system").alias("system_key"), "date", F.col("snapshot_ts").alias("owner"))
    written = log.where(day_range(days)).where(F.col("info_skipped") == F.lit(False))
    return lake_days.distinct().unionByName(
        written.select(F.col("system").alias("system_key"), "date", F.col("snapshot_ts").alias("owner"), F.col("info_arrival").alias("owner_arrival")),
        allowMissingColumns=True,
    )


def admit_new_status(
    matched: DataFrame,
    status_verdicts: DataFrame,
    stored_status: DataFrame,
    log: DataFrame,
    arrival_order: bool = False,
    owned: DataFrame | None = None,
) -> DataFrame:
    """Decision per status document named by a poll.

    ``status_verdicts`` has ``landing_seq``, ``error``, ``feed_last_updated``
    and ``entries`` of each status document.  Candidates of a key are ordered
    by ``snapshot_ts`` then ``landing_seq``; with ``arrival_order`` by arrival, as a
    stream sees them.  A failed fetch or unparseable payload always fails.
    """
    candidates = matched.where(F.col("status_seq").isNotNull()).select(
        F.col("status_seq").alias("landing_seq"), "system_key", "snapshot_ts", status_arrival().alias("arrival")
    )
    keyed = D.with_snapshot_keys(
        candidates.join(status_verdicts.select("landing_seq", "error", "feed_last_updated", "entries"), "landing_seq")
    )
    stored = stored_status_keys(stored_status, log, keyed.select(*DAY_KEY))
    marked = _mark_stored(keyed, STATUS_KEY, stored, owned)
    order = F.struct("arrival", "landing_seq") if arrival_order else F.struct("snapshot_ts", "landing_seq")
    fatal = F.coalesce(F.col("error").isin(L.REQUEST_FAILED, L.UNPARSEABLE), F.lit(False))
    return _decide(marked, STATUS_KEY, order, F.col("error").isNull(), fatal)


def admit_daily_information(
    matched: DataFrame,
    status_decisions: DataFrame,
    info_verdicts: DataFrame,
    stored_information: DataFrame,
    log: DataFrame,
    arrival_order: bool = False,
    owned: DataFrame | None = None,
) -> DataFrame:
    """Decision per poll whose status was written or skipped: is the day's information written?"""
    admitted = status_decisions.where(F.col("decision").isin(WRITE, SKIP)).select(
        F.col("landing_seq").alias("status_seq")
    )
    candidates = (
        matched.join(admitted, "status_seq", "left_semi")
        .select("system_key", "snapshot_ts", "info_seq", F.to_date("snapshot_ts").alias("date"), information_arrival().alias("arrival"))
        .join(
            info_verdicts.select(F.col("landing_seq").alias("info_seq"), F.col("error").alias("info_error"), F.col("entries").alias("info_entries")),
            "info_seq",
            "left",
        )
    )
    stored = stored_information_days(stored_information, log, candidates.select(*DAY_KEY))
    marked = _mark_stored(candidates, DAY_KEY, stored, owned)
    order = F.struct("arrival", "snapshot_ts") if arrival_order else F.col("snapshot_ts")
    ok = F.col("info_seq").isNotNull() & F.col("info_error").isNull()
    return _decide(marked, DAY_KEY, order, ok, F.lit(False))
