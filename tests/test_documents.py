"""Whole-document validation, unnesting and normalisation."""

from __future__ import annotations

from feedlake.operators import documents as D

from .conftest import landing_rows

S = "https://x.example/station_status.json"
I = "https://x.example/station_information.json"
T = "2026-01-01 00:00:00"


def _docs(spark):
    # Made-up feed documents covering each verdict.
    return landing_rows(
        spark,
        [
            (1, "test", T, S, {"last_updated": 5, "data": {"stations": [{"station_id": 42, "num_bikes_available": "3"}]}}),
            (2, "test", T, S, None),
            (3, "test", T, S, '{"data": {"stations": ['),
            (4, "test", T, S, '{"data": {"stations": []}} trailing'),
            (5, "test", T, S, {"data": {"stations": None}}),
            (6, "test", T, S, {"data": {"stations": [1]}}),
            (7, "test", T, S, {"data": {"stations": [{"num_bikes_available": 2147483648}]}}),
            (8, "test", T, S, {"data": {"stations": ""}}),
            (9, "test", T, S, {"data": {"stations": {}}}),
            (10, "test", T, S, {"data": {"stations": [{"vehicle_types_available": [1]}]}}),
            (11, "test", T, S, {"data": {"stations": [{"num_ebikes_available": 1, "vehicle_types_available": [1]}]}}),
            (12, "test", T, I, {"data": {"stations": [{"station_id": "a", "lat": "40.1"}]}}),
            (13, "test", T, I, {"data": {"stations": [{"station_id": 7, "name": "N", "lat": 40, "lon": -74.5, "capacity": 9, "region_id": 3, "rental_uris": {"x": 1}}]}}),
            (14, "test", T, S, [1, 2]),
            (15, "test", T, S, {"data": []}),
            (16, "test", T, I, {"data": {"stations": [{"station_id": "b", "name": 5}]}}),
            (16, "test", T, I, {"data": {"stations": [{"station_id": "b", "name": 5}]}}),
        ],
    )


def test_validate_documents(spark):
    got = {r.landing_seq: r.error for r in D.validate_documents(_docs(spark)).collect()}
    assert got == {
        1: None, 2: "request_failed", 3: "unparseable", 4: "unparseable", 5: "bad_structure", 6: "bad_structure",
        7: "schema_mismatch", 8: None, 9: None, 10: "bad_structure", 11: None, 12: "schema_mismatch", 13: None,
        14: "bad_structure", 15: "bad_structure", 16: "schema_mismatch",
    }


def test_normalise_status(spark):
    rows = {(r.landing_seq, r.pos): r for r in D.normalise_status(_docs(spark)).collect()}
    assert set(rows) == {(1, 0), (11, 0)}
    first = rows[(1, 0)]
    assert first.station_id == "42" and first.num_bikes_available == 3 and first.feed_last_updated == 5
    assert first.num_ebikes_available is None and first.num_docks_available is None
    assert rows[(11, 0)].station_id is None and rows[(11, 0)].num_ebikes_available == 1


def test_normalise_information_drops_vendor_fields(spark):
    rows = D.normalise_information(_docs(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.station_id, r.name, r.lat, r.lon, r.capacity, r.region_id, r.station_type) == ("7", "N", 40.0, -74.5, 9, "3", None)


def test_explode_keeps_misfits_and_repeats(spark):
    docs = landing_rows(spark, [(1, "t", T, S, {"data": {"stations": [{"station_id": "a"}, {"station_id": "a"}, {"station_id": 1}]}})])
    rows = D.explode_stations(docs).orderBy("pos").collect()
    assert [(r.pos, r.station_id) for r in rows] == [(0, "a"), (1, "a"), (2, "1")]
    dupes = D.duplicate_station_entries(docs).collect()
    assert [(d.station_id, d.occurrences) for d in dupes] == [("a", 2)]


def test_snapshot_keys_fall_back_to_poll_second(spark):
    docs = landing_rows(
        spark,
        [
            (1, "t", "2026-01-01 00:00:09", S, {"last_updated": 0, "data": {"stations": []}}),
            (2, "t", "2026-01-01 00:00:09", S, {"last_updated": "2026-01-01T00:00:00Z", "data": {"stations": []}}),
            (3, "t", "2026-01-01 23:59:59", S, {"last_updated": 77, "data": {"stations": []}}),
        ],
    )
    got = {r.landing_seq: (r.feed_last_updated, r.feed_stamp, str(r.date)) for r in D.derive_snapshot_keys(docs).collect()}
    assert got == {1: (0, 1767225609, "2026-01-01"), 2: (None, 1767225609, "2026-01-01"), 3: (77, 77, "2026-01-01")}
