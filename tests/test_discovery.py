"""Feed list discovery, catalogs and poll matching."""

from __future__ import annotations

import pytest

from feedlake.operators import discovery as Disc

from .conftest import landing_rows, registry_rows

URL = "https://x.example/discovery.json"


def _feeds(tag):
    return [{"name": "station_status", "url": f"https://x.example/{tag}/station_status.json"}]


CASES = [
    ('{"data": {"feeds": %s, "en": {"feeds": []}}}', (1, None, 1)),
    ('{"data": {"fr": {"feeds": %s}, "en-US": {"feeds": %s}, "en": {"feeds": %s}}}', (2, "en", 1)),
    ('{"data": {"fr": {"feeds": %s}, "en-US": {"feeds": %s}}}', (2, "en-US", 1)),
    ('{"data": {"zz": 1, "fr": {"feeds": %s}, "de": {"feeds": %s}}}', (3, "fr", 1)),
    ('{"data": {"en": {"note": "moved"}, "fr": {"feeds": %s}}}', (2, "en", 0)),
    ('{"data": {"feeds": [], "en": {"feeds": %s}}}', (1, None, 0)),
    ('{"data": {"en": "text", "fr": {"feeds": %s}}}', (3, "fr", 1)),
    ('{"data": {"en": {"feeds": null}, "fr": {"feeds": %s}}}', (None, None, None)),
    ('{"data": {}}', (None, None, None)),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_feed_list_rules(spark, case):
    import json

    template, expected = CASES[case]
    payload = template.replace("%s", json.dumps(_feeds(case)))
    docs = landing_rows(spark, [(1, "sys", "2026-01-01 00:00:00", URL, payload)])
    reg = registry_rows(spark, [("sys", URL, True)])
    row = Disc.extract_feed_list(Disc.discovery_records(docs, reg)).first()
    assert (row.rule, row.chosen_key, row.entries) == expected
    assert (row.error is None) == (expected[0] is not None)


def test_catalog_drops_incomplete_and_keeps_last_name(spark):
    feeds = [
        {"name": "station_status", "url": "first"},
        {"name": "station_information"},
        {"url": "nameless"},
        "not an object",
        {"name": "station_status", "url": "last"},
        {"name": "system_information", "url": None},
    ]
    docs = landing_rows(spark, [(1, "sys", "2026-01-01 00:00:00", URL, {"data": {"feeds": feeds}})])
    reg = registry_rows(spark, [("sys", URL, True)])
    catalog = Disc.resolve_feeds(Disc.extract_feed_list(Disc.discovery_records(docs, reg)))
    assert {(r.feed_name, r.url) for r in catalog.collect()} == {("station_status", "last"), ("system_information", None)}


def test_first_discovery_record_and_null_urls(spark):
    # Made-up discovery documents: a broken first record, and an entry whose URL is null.
    listed = {"data": {"feeds": [{"name": "station_status", "url": None}, {"name": "station_information", "url": "i"}]}}
    docs = landing_rows(
        spark,
        [(1, "sys", "2026-01-01 00:00:00", URL, "{"), (2, "sys", "2026-01-01 00:00:00", URL, listed), (3, "sys", "2026-01-01 01:00:00", URL, listed)],
    )
    lists = Disc.extract_feed_list(Disc.discovery_records(docs, registry_rows(spark, [("sys", URL, True)])))
    history = {r.feed_name: (str(r.first_seen)[11:16], r.polls) for r in Disc.feed_catalog_history(lists).collect()}
    assert history == {"station_status": ("01:00", 1), "station_information": ("01:00", 1)}
    urls = Disc.catalog_urls(lists, {"status_url": Disc.STATUS_FEED, "info_url": Disc.INFO_FEED})
    polls = Disc.match_polls(docs, registry_rows(spark, [("sys", URL, True)]), urls)
    missing = {str(r.snapshot_ts)[11:16]: (r.no_catalog, r.missing_status) for r in Disc.catalog_missing_feeds(polls).collect()}
    assert missing == {"00:00": (False, True)}


@pytest.mark.parametrize("block", [2, 4096])
def test_late_records_across_blocks(spark, block):
    hours = [3, 1, 4, 2, 5, 0]
    docs = landing_rows(spark, [(i, "sys", f"2026-01-01 0{h}:00:00", URL, {}) for i, h in enumerate(hours)])
    late = {r.landing_seq: r.newest_before.hour for r in Disc.late_landing_report(docs, block=block).collect()}
    assert late == {1: 3, 3: 4, 5: 5}


def test_unregistered_and_late_records(spark):
    docs = landing_rows(
        spark,
        [
            (1, "sys", "2026-01-01 01:00:00", URL, {}),
            (2, "sys", "2026-01-01 00:30:00", URL, {}),
            (3, "ghost", "2026-01-01 00:00:00", URL, {}),
        ],
    )
    reg = registry_rows(spark, [("sys", URL, True)])
    assert [r.system_key for r in Disc.unregistered_system_documents(docs, reg).collect()] == ["ghost"]
    late = Disc.late_landing_report(docs).collect()
    assert [(r.landing_seq, str(r.newest_before)) for r in late] == [(2, "2026-01-01 01:00:00")]
