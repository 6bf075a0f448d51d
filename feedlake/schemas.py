"""Fixed schemas of the landing area, the lake tables, the ingest log and reports."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One landed record: a fetched document (or a failed fetch, payload NULL).
LANDING = _schema(
    ("landing_seq", LongType()),
    ("system_key", StringType()),
    ("snapshot_ts", TimestampType()),
    ("url", StringType()),
    ("payload", StringType()),
    ("landed_at", TimestampType()),
)

# The registry of systems to collect.
REGISTRY = _schema(
    ("system_key", StringType()),
    ("name", StringType()),
    ("timezone", StringType()),
    ("discovery_url", StringType()),
    ("enabled", BooleanType()),
)

STATUS_DATA = _schema(
    ("system_key", StringType()),
    ("snapshot_ts", TimestampType()),
    ("feed_last_updated", LongType()),
    ("station_id", StringType()),
    ("num_bikes_available", IntegerType()),
    ("num_ebikes_available", IntegerType()),
    ("num_bikes_disabled", IntegerType()),
    ("num_docks_available", IntegerType()),
    ("num_docks_disabled", IntegerType()),
    ("is_installed", BooleanType()),
    ("is_renting", BooleanType()),
    ("is_returning", BooleanType()),
    ("last_reported", LongType()),
)

INFO_DATA = _schema(
    ("system_key", StringType()),
    ("snapshot_ts", TimestampType()),
    ("station_id", StringType()),
    ("name", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("capacity", IntegerType()),
    ("region_id", StringType()),
    ("station_type", StringType()),
)

PARTITIONS = _schema(("system", StringType()), ("date", DateType()))

# The tables as read: data columns followed by the two partition columns.
STATUS = StructType(STATUS_DATA.fields + PARTITIONS.fields)
INFO = StructType(INFO_DATA.fields + PARTITIONS.fields)

# Integer columns of the status table that older files store as bigint.
STATUS_INT_COLUMNS = [f.name for f in STATUS_DATA.fields if isinstance(f.dataType, IntegerType)]

# Read schema wide enough for every status file generation: the int columns
# as bigint, so that int32 and int64 files both read and are narrowed after.
STATUS_WIDE = StructType(
    [StructField(f.name, LongType() if f.name in STATUS_INT_COLUMNS else f.dataType, True) for f in STATUS.fields]
)

INGEST_LOG = _schema(
    ("system", StringType()),
    ("snapshot_ts", TimestampType()),
    ("status_rows", LongType()),
    ("status_skipped", BooleanType()),
    ("info_rows", LongType()),
    ("info_skipped", BooleanType()),
    ("feed_stamp", LongType()),
    ("error", StringType()),
)

CHECK = _schema(
    ("name", StringType()),
    ("passed", BooleanType()),
    ("severity", StringType()),
    ("observed", LongType()),
    ("detail", StringType()),
)

REPORT = _schema(
    ("generated_at", TimestampType()),
    ("passed", BooleanType()),
    ("checks", ArrayType(CHECK, True)),
)

STATUS_COLUMNS = [f.name for f in STATUS.fields]
INFO_COLUMNS = [f.name for f in INFO.fields]
STATUS_DATA_COLUMNS = [f.name for f in STATUS_DATA.fields]
INFO_DATA_COLUMNS = [f.name for f in INFO_DATA.fields]
LOG_COLUMNS = [f.name for f in INGEST_LOG.fields]
