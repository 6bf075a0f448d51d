"""Jobs over a folder of stored tables, one function of ``(spark, folder)`` each.

The folder holds ``feed_landing``, ``bike_systems``, ``status_lake``,
``status_lake_legacy`` and ``info_lake`` (see ``sources.tables``).  Jobs that
write (ingest, reports, quarantine) write under a fresh folder of the
session's checkpoint workspace, so repeated calls never see each other's
output, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import admission as A
from feedlake.operators import analytics as AN
from feedlake.operators import discovery as Disc
from feedlake.operators import documents as D
from feedlake.operators import integrity as IC
from feedlake.operators import monitoring as M
from feedlake.operators import as_of, neighbours
from feedlake.operators import series as S
from feedlake.plans import availability_job, clean_job, collect_job, compact_job, forecast_job
from feedlake.plans import ingest as I
from feedlake.session import freeze, new_run_folder
from feedlake.sources import landing as L
from feedlake.sources import registry as R
from feedlake.sources.tables import TableFolder

UTC = dt.timezone.utc
# Time the stored span is judged at by the check jobs when none is given.
CHECK_TIME = dt.datetime(2026, 3, 14, 14, 0, 0, tzinfo=UTC)
# Systems of the named-collection job when none are given.
NAMED_SYSTEMS = ("harrowmere", "metroloop")
# Landing time at which the interrupted-run job stops its first run.
RESTART_CUTOFF = dt.datetime(2026, 3, 15, 12, 0, 0, tzinfo=UTC)

# Start of the days that the forecasting job holds out.
FORECAST_SPLIT = dt.datetime(2026, 3, 12, tzinfo=UTC)


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


# --- landing and documents -------------------------------------------------

def scan_feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return L.scan_feed_documents(_tables(spark, folder).landing())


def landing_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return L.dedup_records(_tables(spark, folder).landing())


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return D.validate_documents(_tables(spark, folder).landing())


def quarantine_rejected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected documents to a quarantine table and return that table."""
    rejected = D.quarantine_rejected_documents(_tables(spark, folder).landing())
    target = new_run_folder(spark, "quarantine")
    rejected.write.mode("append").option("compression", "zstd").parquet(target)
    return spark.read.parquet(target)


def explode_stations(spark: SparkSession, folder: str) -> DataFrame:
    return D.explode_stations(_tables(spark, folder).landing())


def normalise_status(spark: SparkSession, folder: str) -> DataFrame:
    return D.normalise_status(_tables(spark, folder).landing())


def normalise_information(spark: SparkSession, folder: str) -> DataFrame:
    return D.normalise_information(_tables(spark, folder).landing())


def derive_snapshot_keys(spark: SparkSession, folder: str) -> DataFrame:
    return D.derive_snapshot_keys(_tables(spark, folder).landing())


def coerce_flags(spark: SparkSession, folder: str) -> DataFrame:
    return D.coerce_flags(_tables(spark, folder).landing())


def coerce_counts(spark: SparkSession, folder: str) -> DataFrame:
    return D.coerce_counts(_tables(spark, folder).landing())


def coerce_ids(spark: SparkSession, folder: str) -> DataFrame:
    return D.coerce_ids(_tables(spark, folder).landing())


def count_ebikes(spark: SparkSession, folder: str) -> DataFrame:
    return D.count_ebikes(_tables(spark, folder).landing())


def duplicate_station_entries(spark: SparkSession, folder: str) -> DataFrame:
    return D.duplicate_station_entries(_tables(spark, folder).landing())


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    return Disc.late_landing_report(L.dedup_records(_tables(spark, folder).landing()))


# --- registry, discovery and matching ---------------------------------------

def select_systems(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    chosen = R.select_systems(t.registry())
    return Disc.select_systems_report(t.landing(), chosen)


def _feed_lists(t: TableFolder) -> DataFrame:
    return Disc.extract_feed_list(L.dedup_records(Disc.discovery_records(t.landing(), t.registry()), t.landing()))


def extract_feed_list(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_lists(_tables(spark, folder)).drop("feeds")


def resolve_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return Disc.resolve_feeds(_feed_lists(_tables(spark, folder)))


def _matched(t: TableFolder) -> DataFrame:
    registry = t.registry()
    return I.matched_polls(t.landing(), registry, R.select_systems(registry))


def match_feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _matched(_tables(spark, folder)).select(
        "system_key", "snapshot_ts", "discovery_seq", "status_url", "status_seq", "info_url", "info_seq"
    )


def catalog_missing_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return Disc.catalog_missing_feeds(_matched(_tables(spark, folder)))


def feed_catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    return Disc.feed_catalog_history(_feed_lists(_tables(spark, folder)))


def feed_catalog_changes_by_version(spark: SparkSession, folder: str) -> DataFrame:
    return Disc.feed_catalog_changes_by_version(_feed_lists(_tables(spark, folder)))


def unregistered_system_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return Disc.unregistered_system_documents(t.landing(), t.registry())


# --- admission ---------------------------------------------------------------

def _status_decisions(t: TableFolder) -> tuple[DataFrame, DataFrame, DataFrame]:
    spark = t.spark
    records = t.landing()
    registry = t.registry()
    matched = freeze(I.matched_polls(records, registry, R.select_systems(registry)), "polls")
    verdicts = freeze(I.role_verdicts(records, I.document_roles(matched)), "verdicts")
    empty_log = t.lake(new_run_folder(spark, "no-log")).log(spark)
    status = A.admit_new_status(matched, verdicts.where(F.col("kind") == D.STATUS), t.status(), empty_log)
    return matched, verdicts, status


def admit_new_status(spark: SparkSession, folder: str) -> DataFrame:
    _, _, status = _status_decisions(_tables(spark, folder))
    return status.select("landing_seq", "system_key", "snapshot_ts", "date", "feed_stamp", "decision")


def admit_daily_information(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    matched, verdicts, status = _status_decisions(t)
    empty_log = t.lake(new_run_folder(spark, "no-log")).log(spark)
    info = A.admit_daily_information(matched, status, verdicts.where(F.col("kind") == D.INFORMATION), t.information(), empty_log)
    return info.select("system_key", "snapshot_ts", "date", "info_seq", "decision")


# --- the collection job ------------------------------------------------------

def ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Collect every landed record into a fresh lake; the run's log rows."""
    t = _tables(spark, folder)
    return I.ingest(spark, t.landing(), t.registry(), t.lake(new_run_folder(spark, "lake")))


def summarise_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_snapshots(spark, folder)


def ingest_run_outcome(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    registry = t.registry()
    log = I.ingest(spark, t.landing(), registry, t.lake(new_run_folder(spark, "lake")))
    return I.run_outcome(log, R.select_systems(registry))


def ingest_named_systems(spark: SparkSession, folder: str, names=NAMED_SYSTEMS) -> DataFrame:
    t = _tables(spark, folder)
    return I.ingest(spark, t.landing(), t.registry(), t.lake(new_run_folder(spark, "lake")), names=list(names))


def ingest_restart_after_stop(spark: SparkSession, folder: str, cutoff: dt.datetime = RESTART_CUTOFF) -> DataFrame:
    """A first run over the records landed before ``cutoff``, then a full rerun; the rerun's log."""
    t = _tables(spark, folder)
    lake = t.lake(new_run_folder(spark, "lake"))
    landing = t.landing()
    I.ingest(spark, landing.where(F.col("landed_at") < F.lit(cutoff)), t.registry(), lake)
    return I.ingest(spark, landing, t.registry(), lake)


# --- lake ----------------------------------------------------------------------

def scan_lake_union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).status()


def lake_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return M.lake_partition_inventory(t.status(), t.information())


# --- integrity -------------------------------------------------------------------

def check_status_grain(spark: SparkSession, folder: str) -> DataFrame:
    return IC.check_status_grain(_tables(spark, folder).status())


def check_freshness(spark: SparkSession, folder: str, as_of: dt.datetime = CHECK_TIME) -> DataFrame:
    return IC.check_freshness(_tables(spark, folder).status(), as_of)


def check_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return IC.check_completeness(_tables(spark, folder).status())


def run_integrity_checks(spark: SparkSession, folder: str, as_of: dt.datetime = CHECK_TIME) -> DataFrame:
    return IC.run_integrity_checks(_tables(spark, folder).status(), as_of)


def write_integrity_report(spark: SparkSession, folder: str, as_of: dt.datetime = CHECK_TIME) -> DataFrame:
    """Append this report to a fresh history and return the history's newest report."""
    history = new_run_folder(spark, "reports")
    checks = IC.run_integrity_checks(_tables(spark, folder).status(), as_of)
    IC.append_report(IC.report(checks, as_of), history)
    return IC.latest_report(IC.read_reports(spark, history))


# --- monitoring ------------------------------------------------------------------

def status_grain_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return M.status_grain_duplicate_groups(_tables(spark, folder).status())


def null_station_ids_by_system(spark: SparkSession, folder: str) -> DataFrame:
    return M.null_station_ids_by_system(_tables(spark, folder).status())


def freshness_by_system(spark: SparkSession, folder: str, as_of: dt.datetime = CHECK_TIME) -> DataFrame:
    return M.freshness_by_system(_tables(spark, folder).status(), as_of)


def systems_not_reporting(spark: SparkSession, folder: str, as_of: dt.datetime = CHECK_TIME) -> DataFrame:
    t = _tables(spark, folder)
    return M.systems_not_reporting(t.status(), t.registry(), as_of)


def snapshots_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return M.snapshots_per_hour(_tables(spark, folder).status())


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return M.collection_gaps(_tables(spark, folder).status())


def polls_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return M.polls_per_day(_tables(spark, folder).status())


def feed_staleness(spark: SparkSession, folder: str) -> DataFrame:
    return M.feed_staleness(_tables(spark, folder).status())


def stale_station_reports(spark: SparkSession, folder: str) -> DataFrame:
    return M.stale_station_reports(_tables(spark, folder).status())


def unstamped_polls(spark: SparkSession, folder: str) -> DataFrame:
    return M.unstamped_polls(_tables(spark, folder).status())


def midnight_split_stamps(spark: SparkSession, folder: str) -> DataFrame:
    return M.midnight_split_stamps(_tables(spark, folder).status())


def missing_information_days(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return M.missing_information_days(t.status_lake(), t.information())


def orphan_status_stations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return M.orphan_status_stations(t.status_lake(), t.information())


# --- analytics -------------------------------------------------------------------

def status_local_time(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return AN.status_local_time(t.status_lake(), t.registry())


def station_flow_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return AN.station_flow_estimate(_tables(spark, folder).status_lake())


def daily_station_availability(spark: SparkSession, folder: str) -> DataFrame:
    return AN.daily_station_availability(_tables(spark, folder).status_lake())


def system_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return AN.system_daily_summary(_tables(spark, folder).status_lake())


def station_outage_periods(spark: SparkSession, folder: str) -> DataFrame:
    return AN.station_outage_periods(_tables(spark, folder).status_lake())


def latest_station_status(spark: SparkSession, folder: str) -> DataFrame:
    return AN.latest_station_status(_tables(spark, folder).status_lake())


def station_information_current(spark: SparkSession, folder: str) -> DataFrame:
    return AN.station_information_current(_tables(spark, folder).information())


def station_information_history(spark: SparkSession, folder: str) -> DataFrame:
    return AN.station_information_history(_tables(spark, folder).information())


def status_with_station_info(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return AN.status_with_station_info(t.status_lake(), t.information())


# --- clean status and series -----------------------------------------------------

def station_status_dedup_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``clean_station_status``, the status table without retried polls, and return it."""
    S.deduplicated_status(_tables(spark, folder).status()).createOrReplaceTempView("clean_station_status")
    return spark.table("clean_station_status")


def clean_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean status table and the quarantine; the account of all raw rows."""
    return clean_job.clean_status(_tables(spark, folder).status(), new_run_folder(spark, "clean"))


def collection_command(spark: SparkSession, folder: str) -> DataFrame:
    """Collect every enabled system into a fresh lake; each system's outcome and the exit status."""
    t = _tables(spark, folder)
    return collect_job.collect_systems(spark, t.landing(), t.registry(), t.lake(new_run_folder(spark, "lake")))


def compact_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a compacted copy of the stored tables; rows and files of each system and day."""
    t = _tables(spark, folder)
    return compact_job.compact_lake(spark, t.status_paths, t.info_paths, new_run_folder(spark, "compacted"))


def forecast_station_bikes(spark: SparkSession, folder: str, split: dt.datetime = FORECAST_SPLIT) -> DataFrame:
    """Bikes of each station an hour after each poll since ``split``, forecast from the days before it."""
    return forecast_job.forecast_station_bikes(spark, _tables(spark, folder).status_lake(), split, new_run_folder(spark, "forecast-model"))


def availability_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each stored day into a fresh table; availability over every seven days from it."""
    return availability_job.report_availability(spark, _tables(spark, folder).status_lake(), new_run_folder(spark, "availability"))


def station_half_hour_series(spark: SparkSession, folder: str) -> DataFrame:
    return S.station_half_hour_series(_tables(spark, folder).status())


def station_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.station_week_profile(t.status_lake(), t.registry())


def empty_station_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return neighbours.empty_station_alternatives(t.status_lake(), t.information())


def status_as_of_information(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return as_of.status_as_of_information(t.status_lake(), t.information())


def station_capacity_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return as_of.station_capacity_audit(t.status_lake(), t.information())


def verify_lake_against_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every stored poll with its landed status document, for all registered systems."""
    t = _tables(spark, folder)
    return I.verify_status(t.landing(), t.registry(), t.status_lake())
