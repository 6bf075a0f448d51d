"""Discovery documents, feed catalogs and the pairing of polls with documents.

A poll is one visit to one system, ``(system_key, snapshot_ts)``.  Its
discovery document names the feed URLs; the catalog of the poll maps feed name
to URL, and the poll's status and information documents are the landed
records fetched from those URLs.  All steps work on record metadata: payload
text is parsed once, for discovery records only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import coerce as C
from feedlake.functions import json as J
from feedlake.sources import landing as L

NO_FEED_LIST = "no_feed_list"
STATUS_FEED = "station_status"
INFO_FEED = "station_information"
# Language members tried, in this order, when the feed list is nested by language.
PREFERRED_LANGUAGES = ["en", "en-US"]
POLL = ["system_key", "snapshot_ts"]


def discovery_records(records: DataFrame, systems: DataFrame) -> DataFrame:
    """Records whose URL is the discovery URL of their (registered) system."""
    registry = systems.select("system_key", F.col("discovery_url").alias("url"))
    return records.join(registry, ["system_key", "url"], "left_semi")


def extract_feed_list(discovery: DataFrame) -> DataFrame:
    """Where each discovery document keeps its feed list.

    Rule 1: ``data.feeds`` is an array.  Rule 2: ``data.en``, else
    ``data['en-US']``, is an object; its ``feeds`` (absent means empty, any
    other non-array is an error).  Rule 3: the first member of ``data``, in
    document order, that is an object with an array ``feeds``.  Otherwise
    ``no_feed_list``.  Keeps ``feeds`` (array of VARIANT) for the catalog.

    Each candidate is computed once in its own projection; the members of
    ``data`` are read in document order (a map keeps the order of the text,
    a VARIANT object does not) and only when rules 1 and 2 do not apply.
    """
    parsed = L.parse_records(discovery)
    doc = F.col("doc")
    data = J.field(doc, "$.data")
    languages = [J.field(doc, f"$.data['{lang}']") for lang in PREFERRED_LANGUAGES]
    candidates = parsed.select(
        "landing_seq",
        "system_key",
        "snapshot_ts",
        "error",
        "payload",
        (data.isNull() | J.is_object(data)).alias("data_ok"),
        F.try_variant_get(doc, "$.data.feeds", "array<variant>").alias("flat"),
        *[F.when(J.is_object(v), v).alias(f"lang_{i}") for i, v in enumerate(languages)],
    )
    lang_key = F.lit(None).cast("string")
    lang_value = F.lit(None).cast("variant")
    for i, lang in reversed(list(enumerate(PREFERRED_LANGUAGES))):
        hit = F.col(f"lang_{i}").isNotNull()
        lang_key = F.when(hit, F.lit(lang)).otherwise(lang_key)
        lang_value = F.when(hit, F.col(f"lang_{i}")).otherwise(lang_value)
    need_members = F.col("error").isNull() & F.col("data_ok") & F.col("flat").isNull() & lang_key.isNull()
    members = F.from_json(F.col("payload"), "data map<string,variant>").getField("data")
    usable = F.filter(
        F.map_entries(members),
        lambda e: F.try_variant_get(e["value"], "$.feeds", "array<variant>").isNotNull() & J.is_object(e["value"]),
    )
    chosen = candidates.select(
        "landing_seq",
        "system_key",
        "snapshot_ts",
        "error",
        "data_ok",
        "flat",
        lang_key.alias("lang_key"),
        J.field(lang_value, "$.feeds").alias("lang_feeds"),
        F.when(need_members, F.get(usable, 0)).alias("member"),
    )
    lang_list = F.when(F.col("lang_feeds").isNull(), F.array().cast("array<variant>")).otherwise(J.as_array(F.col("lang_feeds")))
    ruled = chosen.select(
        "landing_seq",
        "system_key",
        "snapshot_ts",
        "error",
        F.when(F.col("error").isNotNull() | ~F.col("data_ok"), F.lit(None))
        .when(F.col("flat").isNotNull(), F.lit(1))
        .when(F.col("lang_key").isNotNull(), F.when(lang_list.isNotNull(), F.lit(2)))
        .when(F.col("member").isNotNull(), F.lit(3))
        .cast("int")
        .alias("rule"),
        "flat",
        "lang_key",
        lang_list.alias("lang_list"),
        F.col("member.key").alias("member_key"),
        F.try_variant_get(F.col("member.value"), "$.feeds", "array<variant>").alias("member_list"),
    )
    rule = F.col("rule")
    feeds = F.when(rule == 1, F.col("flat")).when(rule == 2, F.col("lang_list")).when(rule == 3, F.col("member_list"))
    return ruled.select(
        "landing_seq",
        "system_key",
        "snapshot_ts",
        "rule",
        F.when(rule == 2, F.col("lang_key")).when(rule == 3, F.col("member_key")).alias("chosen_key"),
        F.when(rule.isNotNull(), F.size(feeds)).cast("int").alias("entries"),
        F.when(F.col("error").isNotNull(), F.col("error")).when(rule.isNull(), F.lit(NO_FEED_LIST)).alias("error"),
        feeds.alias("feeds"),
    )


def resolve_feeds(feed_lists: DataFrame) -> DataFrame:
    """The catalog of each discovery record: feed name to URL.

    Entries that are not objects with both a ``name`` and a ``url`` key are
    dropped; a name listed twice keeps the URL of its last occurrence.
    """
    entries = feed_lists.where(F.col("error").isNull()).select(
        "landing_seq", "system_key", "snapshot_ts", F.posexplode("feeds").alias("pos", "feed")
    )
    feed = F.col("feed")
    named = entries.where(J.is_object(feed) & J.present(feed, "$.name") & J.present(feed, "$.url")).select(
        "landing_seq",
        "system_key",
        "snapshot_ts",
        "pos",
        C.identifier(J.field(feed, "$.name")).alias("feed_name"),
        C.identifier(J.field(feed, "$.url")).alias("url"),
    )
    return named.groupBy("landing_seq", "system_key", "snapshot_ts", "feed_name").agg(
        F.max_by("url", "pos").alias("url")
    )


def selected_records(records: DataFrame, systems: DataFrame) -> DataFrame:
    return records.join(systems.select("system_key"), "system_key", "left_semi")


def catalog_urls(feed_lists: DataFrame, names: dict[str, str]) -> DataFrame:
    """Per discovery record, the URL of each named feed (its last complete entry).

    Computed inside the record's own feed list, so it needs no shuffle; the
    full catalog (``resolve_feeds``) is only built when asked for.
    """

    def last_entry(feed_name: str) -> Column:
        entries = F.filter(
            F.col("feeds"),
            lambda f: J.is_object(f)
            & J.present(f, "$.url")
            & (C.identifier(J.field(f, "$.name")) == F.lit(feed_name)),
        )
        return F.try_element_at(entries, F.lit(-1))

    usable = F.col("error").isNull() & (F.size("feeds") > 0)
    found = feed_lists.select(
        "landing_seq",
        "system_key",
        "snapshot_ts",
        "error",
        *[F.when(usable, last_entry(feed)).alias(column) for column, feed in names.items()],
    )
    return found.select(
        "landing_seq",
        "system_key",
        "snapshot_ts",
        "error",
        *[C.identifier(J.field(F.col(column), "$.url")).alias(column) for column in names],
        # An entry counts as listed even when its URL is null.
        *[F.col(column).isNotNull().alias(f"{column}_listed") for column in names],
    )


def match_polls(records: DataFrame, selected: DataFrame, urls: DataFrame) -> DataFrame:
    """One row per poll of the selected systems with its discovery, status and information records.

    ``urls`` is ``catalog_urls`` of the discovery records (``status_url``,
    ``info_url``, ``error``).  ``discovery_seq`` is the poll's first discovery
    record; ``status_seq`` and ``info_seq`` are the poll's first records
    fetched from that record's URLs.
    """
    meta = selected_records(records.select("landing_seq", "system_key", "snapshot_ts", "url"), selected)
    by_url = meta.groupBy("system_key", "snapshot_ts", "url").agg(F.min("landing_seq").alias("seq"))
    polls = by_url.select(*POLL).distinct()
    first = urls.groupBy(*POLL).agg(
        F.min("landing_seq").alias("discovery_seq"), F.max(F.col("error").isNull()).alias("any_usable_discovery")
    )
    chosen = first.join(
        urls.select(
            F.col("landing_seq").alias("discovery_seq"),
            "status_url",
            "info_url",
            "status_url_listed",
            "info_url_listed",
            F.col("error").alias("discovery_error"),
        ),
        "discovery_seq",
    )
    status_docs = by_url.select(*POLL, F.col("url").alias("status_url"), F.col("seq").alias("status_seq"))
    info_docs = by_url.select(*POLL, F.col("url").alias("info_url"), F.col("seq").alias("info_seq"))
    return (
        polls.join(chosen, POLL, "left")
        .join(status_docs, [*POLL, "status_url"], "left")
        .join(info_docs, [*POLL, "info_url"], "left")
        .select(
            "system_key",
            "snapshot_ts",
            "discovery_seq",
            "status_url",
            "status_seq",
            "info_url",
            "info_seq",
            "status_url_listed",
            "info_url_listed",
            "discovery_error",
            F.coalesce(F.col("any_usable_discovery"), F.lit(False)).alias("any_usable_discovery"),
        )
    )


def catalog_missing_feeds(matched: DataFrame) -> DataFrame:
    """Polls with no usable catalog, or a catalog without the status or information feed.

    ``no_catalog`` means none of the poll's discovery records gave a feed
    list; the two feed flags look at the catalog the poll uses (its first
    discovery record).
    """
    no_catalog = ~F.col("any_usable_discovery")
    flagged = matched.select(
        *POLL,
        no_catalog.alias("no_catalog"),
        (~F.coalesce(F.col("status_url_listed"), F.lit(False))).alias("missing_status"),
        (~F.coalesce(F.col("info_url_listed"), F.lit(False))).alias("missing_information"),
    )
    return flagged.where(F.col("no_catalog") | F.col("missing_status") | F.col("missing_information"))


def feed_catalog_history(feed_lists: DataFrame) -> DataFrame:
    """Stretches of polls during which a feed name kept the same URL.

    Each poll's catalog comes from its first discovery record, even if that one
    failed.  Polls that do not list a name neither break nor extend its stretches.
    """
    return feed_stretches(_poll_catalogs(feed_lists), "url")


def _poll_catalogs(feed_lists: DataFrame) -> DataFrame:
    """Feed names and URLs of each poll's first discovery record."""
    first_discovery = feed_lists.groupBy(*POLL).agg(F.min("landing_seq").alias("landing_seq"))
    return resolve_feeds(feed_lists).join(first_discovery, [*POLL, "landing_seq"], "left_semi")


def feed_stretches(catalogs: DataFrame, value: str) -> DataFrame:
    """Runs of polls in which a feed kept the same ``value``.

    Runs are found within each day and then joined across days, so no window holds more
    than one feed's polls of a day, or its runs.
    """
    feed = ["system_key", "feed_name"]
    polls = catalogs.select(
        *feed,
        F.to_date("snapshot_ts").alias("day"),
        value,
        F.col("snapshot_ts").alias("first_seen"),
        F.col("snapshot_ts").alias("last_seen"),
        F.lit(1).cast("bigint").alias("polls"),
    )
    return _merge_stretches(_merge_stretches(polls, [*feed, "day"], value), feed, value)


def _merge_stretches(stretches: DataFrame, keys: list[str], value: str) -> DataFrame:
    series = Window.partitionBy(*keys).orderBy("first_seen")
    changed = ~F.lag(value).over(series).eqNullSafe(F.col(value)) | F.lag("first_seen").over(series).isNull()
    numbered = stretches.withColumn("stretch", F.sum(F.when(changed, 1).otherwise(0)).over(series))
    merged = numbered.groupBy(*keys, value, "stretch").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("polls").alias("polls")
    )
    return merged.drop("stretch")


def url_version(url: Column) -> Column:
    """First path segment that is a version number (``v2``, ``2.3``), else NULL."""
    path = F.regexp_extract(url, r"^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)", 1)
    versions = F.filter(F.split(path, "/"), lambda part: part.rlike(r"\A[vV]?[0-9]+(\.[0-9]+)*\z"))
    return F.try_element_at(versions, F.lit(1))


def feed_catalog_changes_by_version(feed_lists: DataFrame) -> DataFrame:
    """Polls at which feeds of a system moved to another version path.

    Polls that list a feed without a version are passed over.  ``previous_ts`` is the
    latest poll at which one of the moving feeds still had the old version.
    """
    versions = _poll_catalogs(feed_lists).withColumn("version", url_version(F.col("url"))).where(F.col("version").isNotNull())
    series = Window.partitionBy("system_key", "feed_name").orderBy("first_seen")
    moves = feed_stretches(versions, "version").select(
        "system_key",
        F.col("first_seen").alias("snapshot_ts"),
        F.lag("version").over(series).alias("old_version"),
        F.col("version").alias("new_version"),
        F.lag("last_seen").over(series).alias("previous"),
    )
    return (
        moves.where(F.col("old_version").isNotNull())
        .groupBy("system_key", "snapshot_ts", "old_version", "new_version")
        .agg(F.count("*").alias("feeds"), F.max("previous").alias("previous_ts"))
    )


def unregistered_system_documents(records: DataFrame, systems: DataFrame) -> DataFrame:
    """Landed records of system keys missing from the registry."""
    unknown = records.join(systems.select("system_key"), "system_key", "left_anti")
    return unknown.groupBy("system_key").agg(
        F.count_distinct("landing_seq").alias("records"),
        F.count_distinct("snapshot_ts").alias("polls"),
        F.min("snapshot_ts").alias("first_snapshot"),
        F.max("snapshot_ts").alias("last_snapshot"),
    )


LANDING_BLOCK = 4096


def late_landing_report(records: DataFrame, block: int = LANDING_BLOCK) -> DataFrame:
    """Records that landed after a record of a later poll of the same system.

    ``newest_before`` is a running maximum over the system's landing order.
    The order is cut into blocks of ``block`` landing positions: a window over
    the (small) per-block maxima gives what came before each block, and a
    window within the block gives the rest, so no window partition holds more
    than one block of one system, however large that system is.
    """
    blocked = records.select(
        "landing_seq", "system_key", "snapshot_ts", "landed_at", F.floor(F.col("landing_seq") / F.lit(block)).alias("block")
    )
    block_max = blocked.groupBy("system_key", "block").agg(F.max("snapshot_ts").alias("block_newest"))
    earlier_blocks = Window.partitionBy("system_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("system_key", "block", F.max("block_newest").over(earlier_blocks).alias("carried"))
    within = Window.partitionBy("system_key", "block").orderBy("landing_seq").rowsBetween(Window.unboundedPreceding, -1)
    newest = (
        blocked.withColumn("in_block", F.max("snapshot_ts").over(within))
        .join(carried, ["system_key", "block"], "left")
        .withColumn("newest_before", F.greatest("in_block", "carried"))
    )
    return newest.where(F.col("newest_before") > F.col("snapshot_ts")).select(
        "landing_seq",
        "system_key",
        "snapshot_ts",
        "landed_at",
        whole_seconds_between("snapshot_ts", "landed_at").alias("lag_seconds"),
        "newest_before",
    )


def whole_seconds_between(start: str, end: str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def select_systems_report(records: DataFrame, systems: DataFrame) -> DataFrame:
    """Selected systems (default selection) with the number of records each has."""
    counts = records.groupBy("system_key").agg(F.count_distinct("landing_seq").alias("records"))
    return (
        systems.select("system_key", "discovery_url", "enabled")
        .join(counts, "system_key", "left")
        .withColumn("records", F.coalesce(F.col("records"), F.lit(0).cast("bigint")))
    )
