"""The collection job: landed feed documents into the lake, once.

Chain (one lazy plan per output, shuffles marked *):

    landing --dedup*--> records --semi(selected systems)--> discovery records
      --> feed list --> catalog* --> poll matching* --> document roles
      --> parse, unnest, type, roll up* --> verdicts
      --> status admission* --> information admission* --> log rows
      --> checkpoint (the decision is frozen before anything is appended)
      --> append status rows, append information rows, append log rows

Only document metadata crosses the shuffles of matching and admission.  The
payloads of admitted documents are read again, rebalanced by system and day
(a skewed day is split, a document never is) and unnested in the writing
task, so all rows of one document land in one file.

The lake is written before the log: a run stopped in between leaves rows
whose keys the next run finds in the lake; the log only adds keys of empty
documents, which leave no file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import admission as A
from feedlake.operators import discovery as Disc
from feedlake.operators import documents as D
from feedlake.operators.audit import compare_polls
from feedlake.session import freeze, new_run_folder, temporary_tables, use_utc
from feedlake.sources import landing as L
from feedlake.sources import lake as K
from feedlake.sources import registry as R

CATALOG_ERROR = "catalog"
STATUS_ERROR = "status"
INFORMATION_ERROR = "information"


@dataclass
class IngestPlan:
    """The frozen decisions of one run: one row per poll."""

    polls: DataFrame

    def log(self) -> DataFrame:
        return self.polls.select(schemas.LOG_COLUMNS)

    def status_writes(self) -> DataFrame:
        return self.polls.where(F.col("status_decision") == A.WRITE).select(F.col("status_seq").alias("landing_seq"))

    def info_writes(self) -> DataFrame:
        return self.polls.where(F.col("info_decision") == A.WRITE).select(F.col("info_seq").alias("landing_seq"))


def document_roles(matched: DataFrame) -> DataFrame:
    """Each record named by a poll, with the kind it is read as."""
    status = matched.where(F.col("status_seq").isNotNull()).select(
        F.col("status_seq").alias("landing_seq"), F.lit(D.STATUS).alias("role")
    )
    info = matched.where(F.col("info_seq").isNotNull()).select(
        F.col("info_seq").alias("landing_seq"), F.lit(D.INFORMATION).alias("role")
    )
    return status.unionByName(info).distinct()


def matched_polls(records: DataFrame, registry: DataFrame, selected: DataFrame) -> DataFrame:
    """Polls of the selected systems with their documents and discovery error.

    The per-discovery-record URLs are small and read three times by the
    matching, so they are frozen first.
    """
    chosen = Disc.selected_records(records, selected)
    feed_lists = Disc.extract_feed_list(L.dedup_records(Disc.discovery_records(chosen, registry), records))
    urls = freeze(Disc.catalog_urls(feed_lists, {"status_url": Disc.STATUS_FEED, "info_url": Disc.INFO_FEED}), "catalog")
    return Disc.match_polls(records, selected, urls)


def role_verdicts(records: DataFrame, roles: DataFrame) -> DataFrame:
    docs = D.parse_documents(L.spread_records(records.join(roles, "landing_seq"), records), kind=F.col("role"))
    return D.verdicts(D.typed_entries(docs))


def plan_polls(
    records: DataFrame,
    registry: DataFrame,
    selected: DataFrame,
    stored_status: DataFrame,
    stored_information: DataFrame,
    log: DataFrame,
    arrival_order: bool = False,
    owned_status: DataFrame | None = None,
    owned_information: DataFrame | None = None,
) -> DataFrame:
    """Log rows plus the decisions behind them, one row per poll.

    The poll table, the document verdicts and the status decisions are small (one
    row per poll or document) and each feeds several later steps, so all are
    checkpointed: the landing log is parsed once, the stored status is searched
    once, and the plans stay short.
    """
    matched = freeze(matched_polls(records, registry, selected), "polls")
    verdicts = freeze(
        role_verdicts(records, document_roles(matched)).select("landing_seq", "kind", "error", "feed_last_updated", "entries"),
        "verdicts",
    )
    status_verdicts = verdicts.where(F.col("kind") == D.STATUS)
    info_verdicts = verdicts.where(F.col("kind") == D.INFORMATION)
    status = freeze(A.admit_new_status(matched, status_verdicts, stored_status, log, arrival_order, owned_status), "status-decisions")
    info = A.admit_daily_information(matched, status, info_verdicts, stored_information, log, arrival_order, owned_information)

    status_side = status.select(
        F.col("landing_seq").alias("status_seq"),
        F.col("decision").alias("status_decision"),
        "feed_stamp",
        F.col("entries").alias("status_entries"),
    )
    info_side = info.select(*Disc.POLL, F.col("decision").alias("info_decision"), "info_entries")
    polls = matched.join(status_side, "status_seq", "left").join(info_side, Disc.POLL, "left")
    error = (
        F.when(
            F.col("discovery_seq").isNull() | F.col("discovery_error").isNotNull() | ~F.coalesce(F.col("status_url_listed"), F.lit(False)),
            F.lit(CATALOG_ERROR),
        )
        .when(F.col("status_seq").isNull() | (F.col("status_decision") == A.FAIL), F.lit(STATUS_ERROR))
        .when(F.col("info_decision") == A.FAIL, F.lit(INFORMATION_ERROR))
    )
    early_failure = F.coalesce(F.col("error").isin(CATALOG_ERROR, STATUS_ERROR), F.lit(False))
    return polls.withColumn("error", error).select(
        F.col("system_key").alias("system"),
        "snapshot_ts",
        F.when(F.col("status_decision") == A.WRITE, F.col("status_entries")).otherwise(F.lit(0)).cast("bigint").alias("status_rows"),
        F.when(~early_failure, F.col("status_decision") == A.SKIP).alias("status_skipped"),
        F.when(F.col("info_decision") == A.WRITE, F.col("info_entries")).otherwise(F.lit(0)).cast("bigint").alias("info_rows"),
        F.when(F.col("error").isNull(), F.col("info_decision") == A.SKIP).alias("info_skipped"),
        "feed_stamp",
        "error",
        "status_seq",
        "status_decision",
        "info_seq",
        "info_decision",
        A.status_arrival().alias("status_arrival"),
        A.information_arrival().alias("info_arrival"),
    )


def document_rows(records: DataFrame, seqs: DataFrame, kind: str) -> DataFrame:
    """Typed entries of the given documents, unnested after a rebalance by system and day."""
    chosen = L.dedup_records(records.join(seqs, "landing_seq", "left_semi"), records).withColumn("date", F.to_date("snapshot_ts"))
    spread = chosen.hint("rebalance", "system_key", "date").drop("date")
    entries = D.typed_entries(D.parse_documents(spread, kind=F.lit(kind)))
    return entries.where(F.col("pos").isNotNull())


def append_admitted(records: DataFrame, plan: IngestPlan, lake: K.Lake, with_log: bool = True) -> None:
    """Append the written documents' rows, then (unless told not to) the log rows."""
    K.append_status(D.status_rows(document_rows(records, plan.status_writes(), D.STATUS)).drop("landing_seq", "pos"), lake.status_path)
    K.append_information(
        D.information_rows(document_rows(records, plan.info_writes(), D.INFORMATION)).drop("landing_seq", "pos"), lake.info_path
    )
    if with_log:
        K.append_log(plan.log(), lake.log_path)


def ingest(
    spark: SparkSession,
    landing: DataFrame,
    registry: DataFrame,
    lake: K.Lake,
    names: Sequence[str] | None = None,
    arrival_order: bool = False,
    write_log: bool = True,
) -> DataFrame:
    """Run one collection over ``landing``; returns this run's log rows.

    ``write_log=False`` stops after the lake appends, as a run that is cut
    off before its log is written would.

    ``names`` restricts the run to those systems (disabled ones included);
    unknown names or an empty selection raise before any document is read.
    Replays add nothing: keys already in the lake or the log are skipped.
    """
    use_utc(spark)
    selected = R.select_systems(registry, names)
    decisions = new_run_folder(spark, "decisions")
    with temporary_tables(spark):
        polls = plan_polls(
            landing, registry, selected, lake.status(spark), lake.information(spark), lake.log(spark), arrival_order
        )
        polls.write.parquet(decisions)
    plan = IngestPlan(spark.read.schema(polls.schema).parquet(decisions))  # stays: the returned log reads it
    append_admitted(landing, plan, lake, with_log=write_log)
    return plan.log()


def _frozen_plan(spark: SparkSession, landing: DataFrame, registry: DataFrame, lake: K.Lake) -> IngestPlan:
    use_utc(spark)
    selected = R.select_systems(registry)
    polls = plan_polls(landing, registry, selected, lake.status(spark), lake.information(spark), lake.log(spark))
    return IngestPlan(freeze(polls, "decisions"))


def append_new_status(spark: SparkSession, landing: DataFrame, registry: DataFrame, lake: K.Lake) -> DataFrame:
    """Append only the status rows of admitted status documents; returns the decisions."""
    plan = _frozen_plan(spark, landing, registry, lake)
    rows = D.status_rows(document_rows(landing, plan.status_writes(), D.STATUS)).drop("landing_seq", "pos")
    K.append_status(rows, lake.status_path)
    return plan.polls


def append_new_information(spark: SparkSession, landing: DataFrame, registry: DataFrame, lake: K.Lake) -> DataFrame:
    """Append only the daily information copies admitted for the polls; returns the decisions."""
    plan = _frozen_plan(spark, landing, registry, lake)
    rows = D.information_rows(document_rows(landing, plan.info_writes(), D.INFORMATION)).drop("landing_seq", "pos")
    K.append_information(rows, lake.info_path)
    return plan.polls


def run_outcome(log: DataFrame, selected: DataFrame) -> DataFrame:
    """One row: polls, failed polls, systems attempted and failed, and whether the run failed.

    The selection is a registry slice (tens of rows), so its size is counted
    on the driver and enters the plan as a literal.
    """
    attempted = selected.select("system_key").distinct().count()
    per_run = log.agg(
        F.count(F.lit(1)).alias("polls"),
        F.count("error").alias("failed_polls"),
        F.count_distinct(F.when(F.col("error").isNotNull(), F.col("system"))).alias("systems_failed"),
        F.lit(attempted).cast("bigint").alias("systems_attempted"),
    )
    return per_run.select(
        "polls",
        "failed_polls",
        "systems_attempted",
        "systems_failed",
        ((F.col("systems_failed") > 0) | (F.col("systems_attempted") == 0)).alias("run_failed"),
    )


def verify_status(records: DataFrame, registry: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the stored rows of each poll with its landed status document, for all registered systems."""
    matched = matched_polls(records, registry, registry).where(F.col("status_seq").isNotNull())
    polls = freeze(matched.select("system_key", "snapshot_ts", F.col("status_seq").alias("landing_seq")), "polls")
    documents = D.normalise_status(records).join(polls, "landing_seq", "left_semi")
    return compare_polls(polls, documents, stored)
