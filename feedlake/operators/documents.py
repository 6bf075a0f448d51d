"""Status and information documents: validation, unnesting and normalisation.

A document is judged as a whole before any of it is written: a failed fetch,
an unparseable payload, a wrong structure or a value that does not fit the
stored schema rejects the whole document, without stopping the others.

Plan shape.  Records are filtered by URL in the scan and then hash-partitioned
by ``landing_seq``, copies included: what is parsed from copies is dropped
later, when it is narrow.  Each payload is parsed once, its station array unnested once
(``posexplode_outer``, so empty documents keep a row), each entry field pulled
out once and typed in staged projections, and the per-entry checks rolled up
per document by an aggregate that is already clustered on ``landing_seq``:
only one small row per document crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import coerce as C
from feedlake.functions import json as J
from feedlake.sources import landing as L

STATUS = "status"
INFORMATION = "information"
STATUS_SUFFIX = "station_status.json"
INFO_SUFFIX = "station_information.json"

BAD_STRUCTURE = "bad_structure"
SCHEMA_MISMATCH = "schema_mismatch"

STATUS_COUNT_FIELDS = ["num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled"]
STATUS_FLAG_FIELDS = ["is_installed", "is_renting", "is_returning"]
# Scalar members of a station entry read by either table.
SCALAR_FIELDS = [
    "station_id",
    *STATUS_COUNT_FIELDS,
    "num_ebikes_available",
    *STATUS_FLAG_FIELDS,
    "last_reported",
    "name",
    "lat",
    "lon",
    "capacity",
    "region_id",
    "station_type",
]
DOC_COLUMNS = ["landing_seq", "system_key", "snapshot_ts", "url", "landed_at", "kind", "error", "doc_bad", "feed_last_updated"]


def kind_from_url(url: Column) -> Column:
    """``status`` or ``information`` by the document's file name, else NULL."""
    return F.when(url.endswith(STATUS_SUFFIX), F.lit(STATUS)).when(url.endswith(INFO_SUFFIX), F.lit(INFORMATION))


def of_kind(url: Column, kind: str) -> Column:
    """Whether a URL names a document of one kind, as a condition that a Parquet scan can check."""
    return url.endswith({STATUS: STATUS_SUFFIX, INFORMATION: INFO_SUFFIX}[kind])


def station_array(doc: Column) -> Column:
    """``data.stations`` as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(doc, "$.data.stations", "array<variant>")


def feed_last_updated(doc: Column) -> Column:
    """The document's ``last_updated`` by the count rule (ISO text gives NULL)."""
    return C.count_long(J.field(doc, "$.last_updated"))


def _bad_document_shape(doc: Column) -> Column:
    """Document-level structure faults: not an object, non-object data, bad stations."""
    data = J.field(doc, "$.data")
    stations = J.field(doc, "$.data.stations")
    tag = J.scalar_type(stations)
    empty_text = (tag == F.lit("STRING")) & (J.as_string(stations) == F.lit(""))
    empty_object = (tag == F.lit("OBJECT<>"))
    not_array = stations.isNotNull() & ~J.is_array(stations) & ~(empty_text | empty_object)
    return ~J.is_object(doc) | (data.isNotNull() & ~J.is_object(data)) | not_array


def parse_documents(records: DataFrame, kind: Column | None = None) -> DataFrame:
    """Parse each record once and add its document-level facts.

    ``kind`` says how to read each document (default: by URL).  Adds ``doc``
    (VARIANT), the scan ``error``, ``doc_bad`` and ``feed_last_updated``.
    """
    kind = kind_from_url(F.col("url")) if kind is None else kind
    parsed = L.parse_records(records).withColumn("kind", kind)
    ok = F.col("error").isNull()
    return parsed.withColumn("doc_bad", F.when(ok, _bad_document_shape(F.col("doc")))).withColumn(
        "feed_last_updated", feed_last_updated(F.col("doc"))
    )


def typed_entries(docs: DataFrame) -> DataFrame:
    """One row per station entry with typed values and per-entry checks.

    Documents without entries (or not well formed) keep one row with a NULL
    ``pos`` so that the per-document roll-up sees them.  Values are computed
    for both tables' columns; ``entry_bad`` and ``misfit`` follow the
    document's kind.
    """
    well_formed = F.col("error").isNull() & ~F.col("doc_bad")
    exploded = docs.select(
        *DOC_COLUMNS,
        F.posexplode_outer(F.when(well_formed, station_array(F.col("doc")))).alias("pos", "station"),
    )
    station = F.col("station")
    fields = exploded.select(
        *DOC_COLUMNS,
        "pos",
        J.is_object(station).alias("entry_object"),
        *[J.field(station, f"$.{n}").alias(f"v_{n}") for n in SCALAR_FIELDS],
        J.field(station, "$.vehicle_types_available").alias("v_vehicle_types_available"),
    )
    tagged = fields.select("*", *[J.scalar_type(F.col(f"v_{n}")).alias(f"t_{n}") for n in SCALAR_FIELDS])

    def v(n: str) -> Column:
        return F.col(f"v_{n}")

    def t(n: str) -> Column:
        return F.col(f"t_{n}")

    is_status = F.col("kind") == F.lit(STATUS)
    longs = tagged.select(
        *DOC_COLUMNS,
        "pos",
        F.col("entry_object"),
        C.identifier(v("station_id"), t("station_id")).alias("station_id"),
        *[C.count_for_int(v(n), t(n)).alias(f"l_{n}") for n in STATUS_COUNT_FIELDS],
        F.when(is_status, C.ebikes_long(v("num_ebikes_available"), F.col("v_vehicle_types_available"), t("num_ebikes_available"))).alias("l_num_ebikes_available"),
        *[C.flag(v(n), t(n)).alias(n) for n in STATUS_FLAG_FIELDS],
        C.count_long(v("last_reported"), t("last_reported")).alias("last_reported"),
        C.json_text(v("name"), t("name")).alias("name"),
        C.coordinate(v("lat"), t("lat")).alias("lat"),
        C.coordinate(v("lon"), t("lon")).alias("lon"),
        C.count_for_int(v("capacity"), t("capacity")).alias("l_capacity"),
        C.identifier(v("region_id"), t("region_id")).alias("region_id"),
        C.json_text(v("station_type"), t("station_type")).alias("station_type"),
        (is_status & C.bad_vehicle_list(v("num_ebikes_available"), F.col("v_vehicle_types_available"))).alias("bad_types"),
        (
            C.wrong_type(v("lat"), C.tag_is_number(t("lat")))
            | C.wrong_type(v("lon"), C.tag_is_number(t("lon")))
            | C.wrong_type(v("name"), t("name") == F.lit("STRING"))
            | C.wrong_type(v("station_type"), t("station_type") == F.lit("STRING"))
        ).alias("info_wrong_type"),
    )
    status_misfit = C.outside_int(F.col("l_num_ebikes_available"))
    for n in STATUS_COUNT_FIELDS:
        status_misfit = status_misfit | C.outside_int(F.col(f"l_{n}"))
    info_misfit = C.outside_int(F.col("l_capacity")) | F.col("info_wrong_type")
    return longs.select(
        *DOC_COLUMNS,
        "pos",
        "station_id",
        *[C.to_int(F.col(f"l_{n}")).alias(n) for n in STATUS_COUNT_FIELDS],
        C.to_int(F.col("l_num_ebikes_available")).alias("num_ebikes_available"),
        *STATUS_FLAG_FIELDS,
        "last_reported",
        "name",
        "lat",
        "lon",
        C.to_int(F.col("l_capacity")).alias("capacity"),
        "region_id",
        "station_type",
        F.when(F.col("pos").isNotNull(), ~F.col("entry_object") | F.col("bad_types")).alias("entry_bad"),
        F.when(F.col("pos").isNotNull(), F.when(is_status, status_misfit).otherwise(info_misfit)).alias("misfit"),
    )


def verdicts(entries: DataFrame) -> DataFrame:
    """One row per document: its facts, entry count and final ``error``.

    The first error that applies wins: ``request_failed``, ``unparseable``,
    ``bad_structure``, ``schema_mismatch``; NULL means it can be written.
    """
    rolled = entries.groupBy(*DOC_COLUMNS).agg(
        F.coalesce(F.max("entry_bad"), F.lit(False)).alias("any_bad"),
        F.coalesce(F.max("misfit"), F.lit(False)).alias("any_misfit"),
        # The last position, not a count: copies of a record change nothing.
        F.coalesce(F.max("pos") + 1, F.lit(0)).cast("bigint").alias("entries"),
    )
    error = _document_error(F.col("error"), F.col("doc_bad"), F.col("any_bad"), F.col("any_misfit"))
    return rolled.withColumn("error", error).drop("doc_bad", "any_bad", "any_misfit")


def _document_error(scan_error, doc_bad, any_bad, any_misfit):
    return (
        F.when(scan_error.isNotNull(), scan_error)
        .when(doc_bad | any_bad, F.lit(BAD_STRUCTURE))
        .when(any_misfit, F.lit(SCHEMA_MISMATCH))
    )


def judged_entries(entries: DataFrame) -> DataFrame:
    """Entries carrying their document's final ``error``.

    The per-document roll-up is a window over ``landing_seq``; the entries
    are already clustered on it, so this adds a sort within each task but no
    shuffle, and the entries are typed only once.
    """
    document = Window.partitionBy("landing_seq")
    return entries.withColumn(
        "error",
        _document_error(
            F.col("error"),
            F.col("doc_bad"),
            F.coalesce(F.max("entry_bad").over(document), F.lit(False)),
            F.coalesce(F.max("misfit").over(document), F.lit(False)),
        ),
    )


def feed_records(landing: DataFrame, kind: str | None = None) -> DataFrame:
    """Records of one kind or, without one, status and information records; chosen by URL in the scan, copies included."""
    wanted = kind_from_url(F.col("url")).isNotNull() if kind is None else of_kind(F.col("url"), kind)
    return L.spread_records(landing.where(wanted), landing)


def document_entries(landing: DataFrame, kind: str | None = None) -> DataFrame:
    return typed_entries(parse_documents(feed_records(landing, kind)))


def validate_documents(landing: DataFrame) -> DataFrame:
    """One row per status or information record with its ``kind`` and ``error``."""
    return verdicts(document_entries(landing)).select("landing_seq", "system_key", "snapshot_ts", "kind", "error")


def quarantine_rejected_documents(landing: DataFrame) -> DataFrame:
    """Every status or information record that cannot be written, with its reason."""
    rejected = verdicts(document_entries(landing)).where(F.col("error").isNotNull()).select("landing_seq", "error")
    return L.dedup_records(landing.join(rejected, "landing_seq"), landing).select(
        "landing_seq", "system_key", "snapshot_ts", "url", "payload", "error"
    )


def _entries_with_error(landing: DataFrame, kind: str | None = None) -> DataFrame:
    entries = document_entries(landing, kind).dropDuplicates(["landing_seq", "pos"])
    return judged_entries(entries).where(F.col("pos").isNotNull())


def explode_stations(landing: DataFrame, kind: str | None = None) -> DataFrame:
    """Entries of status and information documents (or of one kind) whose error is NULL or a schema misfit."""
    rows = _entries_with_error(landing, kind).where(F.col("error").isNull() | (F.col("error") == SCHEMA_MISMATCH))
    return rows.select("landing_seq", "system_key", "snapshot_ts", "kind", "pos", "station_id")


def status_rows(entries: DataFrame) -> DataFrame:
    """Typed entries as the 13-column status table (+ landing_seq, pos)."""
    return entries.select(
        "landing_seq",
        "pos",
        "system_key",
        "snapshot_ts",
        "feed_last_updated",
        "station_id",
        "num_bikes_available",
        "num_ebikes_available",
        "num_bikes_disabled",
        "num_docks_available",
        "num_docks_disabled",
        "is_installed",
        "is_renting",
        "is_returning",
        "last_reported",
    )


def information_rows(entries: DataFrame) -> DataFrame:
    """Typed entries as the 9-column information table (+ landing_seq, pos)."""
    return entries.select(
        "landing_seq", "pos", "system_key", "snapshot_ts", "station_id", "name", "lat", "lon", "capacity", "region_id", "station_type"
    )


def normalise_status(landing: DataFrame) -> DataFrame:
    rows = _entries_with_error(landing, STATUS).where(F.col("error").isNull())
    return status_rows(rows)


def normalise_information(landing: DataFrame) -> DataFrame:
    rows = _entries_with_error(landing, INFORMATION).where(F.col("error").isNull())
    return information_rows(rows)


def _misfit_tolerant_status(landing: DataFrame) -> DataFrame:
    rows = _entries_with_error(landing, STATUS)
    return rows.where(F.col("error").isNull() | (F.col("error") == SCHEMA_MISMATCH))


def coerce_flags(landing: DataFrame) -> DataFrame:
    return _misfit_tolerant_status(landing).select("landing_seq", "pos", *STATUS_FLAG_FIELDS)


def coerce_counts(landing: DataFrame) -> DataFrame:
    return _misfit_tolerant_status(landing).select("landing_seq", "pos", *STATUS_COUNT_FIELDS, "last_reported")


def coerce_ids(landing: DataFrame) -> DataFrame:
    rows = _entries_with_error(landing).where(F.col("error").isNull() | (F.col("error") == SCHEMA_MISMATCH))
    return rows.select(
        "landing_seq", "pos", "station_id", F.when(F.col("kind") == INFORMATION, F.col("region_id")).alias("region_id")
    )


def count_ebikes(landing: DataFrame) -> DataFrame:
    return _misfit_tolerant_status(landing).select("landing_seq", "pos", "num_ebikes_available")


def feed_stamp() -> Column:
    """``feed_last_updated``, or the poll's unix second when that is NULL or 0."""
    return F.coalesce(F.nullif("feed_last_updated", F.lit(0)), F.unix_seconds("snapshot_ts"))


def with_snapshot_keys(docs: DataFrame) -> DataFrame:
    """Add the partition day and the idempotency stamp of status documents.

    The stored ``feed_last_updated`` keeps the feed's own value.
    """
    return docs.withColumn("date", F.to_date("snapshot_ts")).withColumn("feed_stamp", feed_stamp())


def derive_snapshot_keys(landing: DataFrame) -> DataFrame:
    status_records = L.spread_records(landing.where(kind_from_url(F.col("url")) == STATUS), landing)
    docs = L.parse_records(status_records).withColumn("feed_last_updated", feed_last_updated(F.col("doc")))
    keys = with_snapshot_keys(docs).select("landing_seq", "system_key", "snapshot_ts", "date", "feed_last_updated", "feed_stamp")
    return keys.dropDuplicates(["landing_seq"])


def duplicate_station_entries(landing: DataFrame) -> DataFrame:
    """Stations listed more than once within one status document."""
    rows = explode_stations(landing, STATUS).where(F.col("station_id").isNotNull())
    return (
        rows.groupBy("landing_seq", "system_key", "snapshot_ts", "station_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
