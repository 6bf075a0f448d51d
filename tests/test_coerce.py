"""Coercions of loosely typed feed values (flags, counts, ids, e-bikes)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from feedlake.functions import coerce as C
from feedlake.functions import json as J


def _apply(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    value = J.field(J.strict_parse(F.col("t")), "$.v")
    rows = df.select("i", fn(value).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def _wrap(values):
    return ['{"v": %s}' % v if v is not None else "{}" for v in values]


FLAG_CASES = [
    ("false", False), ('"no"', False), ('" Yes "', True), ("7", True), ("-0.25", True), ("0e5", False), ('"TRUE"', True),
    ('"1.0"', False), ('"\\u00a01\\u2003"', True), ('"on"', False), ('" "', False), ("[true]", None), ('{"on": 1}', None), ("null", None), (None, None),
]


def test_flags(spark):
    got = _apply(spark, _wrap([v for v, _ in FLAG_CASES]), C.flag)
    assert got == [e for _, e in FLAG_CASES]


COUNT_CASES = [
    ('"12"', 12), ('"abc"', None), ("null", None), ("true", None), ("false", None),
    ("2", 2), ("-1", -1), ("0.0", 0), ("0.5", 0), ("3.9", 3), ("-3.9", -3), ("1e3", 1000), ('"\\u00a042\\u00a0"', 42),
    ('" 12 "', 12), ('"+12"', 12), ('"1_000"', 1000), ('"3.9"', None), ('"1e3"', None), ('""', None),
    ('"n/a"', None), ('"2026-03-01T00:00:00Z"', None), ('"1__0"', None), ("[1]", None), ('{"a":1}', None), (None, None),
]


def test_counts(spark):
    got = _apply(spark, _wrap([v for v, _ in COUNT_CASES]), C.count_long)
    assert got == [e for _, e in COUNT_CASES]


def test_count_outside_int_is_null_for_int_columns(spark):
    assert _apply(spark, _wrap(["2147483648", "2147483647", "-2147483649"]), C.count_int) == [None, 2147483647, None]


def test_count_beyond_bigint_is_seen_to_be_out_of_range(spark):
    numbers = ["1e20", "99999999999999999999", '"99999999999999999999"', "-1e20", '"-99999999999999999999"', "3000000000"]
    assert _apply(spark, _wrap(numbers), lambda v: C.outside_int(C.count_for_int(v))) == [True] * 6
    assert _apply(spark, _wrap(['"n/a"', "null", "true", "5"]), lambda v: C.outside_int(C.count_for_int(v))) == [False] * 4


ID_CASES = [("42", "42"), ("42.0", "42"), ('"007"', "007"), ('" A-1 "', " A-1 "), ("true", "true"), ("null", None), (None, None), ("1.5", "1.5"), ("1e19", "10000000000000000000"), ("2.5e3", "2500")]


def test_ids(spark):
    got = _apply(spark, _wrap([v for v, _ in ID_CASES]), C.identifier)
    assert got == [e for _, e in ID_CASES]


EBIKE_CASES = [
    # The direct field wins whenever it is there.
    ({"num_ebikes_available": "6", "vehicle_types_available": [{"vehicle_type_id": "ebike", "count": 2}]}, 6),
    ({"num_ebikes_available": "many", "vehicle_types_available": [{"vehicle_type_id": "ebike", "count": 2}]}, None),
    ({"num_ebikes_available": None}, None),
    # Else the electric types are summed, junk counting as none.
    ({"vehicle_types_available": [{"vehicle_type_id": "cargo_ELECTRIC", "count": 5}, {"vehicle_type_id": "tandem", "count": 8}]}, 5),
    ({"vehicle_types_available": [{"vehicle_type_id": "ebike_s", "count": "2"}, {"vehicle_type_id": "ebike_l", "count": []}]}, 2),
    ({"vehicle_types_available": [{"vehicle_type_id": "ebike_s"}]}, 0),
    ({"vehicle_types_available": [{"vehicle_type_id": "tandem", "count": 8}]}, None),
    ({"vehicle_types_available": {"vehicle_type_id": "ebike", "count": 1}}, None),
    ({}, None),
]


def test_ebikes(spark):
    df = spark.createDataFrame([(i, json.dumps(station)) for i, (station, _) in enumerate(EBIKE_CASES)], "i int, t string")
    s = J.strict_parse(F.col("t"))
    ebikes = C.ebikes_long(J.field(s, "$.num_ebikes_available"), J.field(s, "$.vehicle_types_available"))
    assert [r.e for r in df.select("i", ebikes.alias("e")).orderBy("i").collect()] == [e for _, e in EBIKE_CASES]


# Deliberately broken JSON texts, made up for the test.
STRICT_CASES = [
    ('  {"a":1}  ', True), ('{"a":1} x', False), ('{"a":NaN}', False), ('{"a":1,"a":2}', False),
    ('{"x":{"a":1,"a":2}}', False), ('{"a":', False), ("NaN", False), ("[1]", True), ('"s"', True),
    ('{"a":Infinity}', False), ('{"a":1}{"b":2}', False), ("", False), ('{"a":1}, 0] j', False),
]


def test_strict_parse(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(STRICT_CASES)], "i int, t string")
    got = [r.ok for r in df.select("i", J.strict_parse(F.col("t")).isNotNull().alias("ok")).orderBy("i").collect()]
    assert got == [e for _, e in STRICT_CASES]
