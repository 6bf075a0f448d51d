"""Loose feed values to typed columns.

Each function maps one VARIANT value (as returned by ``json.field``) to a
typed column with built-in expressions only.  ``tag`` is the value's type name
(``schema_of_variant``); callers that extract a field once and tag it once in
an earlier projection pass both, so that the work is not repeated.

Rules:

* flags: a boolean is kept; a number is true when non-zero; a string is true
  only for ``1``, ``true`` or ``yes`` after trimming and lower-casing, and
  false otherwise; null, absent, arrays and objects give NULL.
* counts: a number truncates toward zero; a string must be an integer literal
  (optional sign, ASCII digits, single underscores between digits, surrounding
  white space allowed); booleans, junk, arrays and objects give NULL.
* ids: strings are kept as they are; integral numbers become their digits;
  other numbers their decimal text; booleans ``true``/``false``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions import json as J

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Strings accepted as an integer: optional sign, digits with single
# underscores between them, and surrounding white space.
_INTEGER_TEXT = r"(?U)^\s*([+-]?[0-9]+(?:_[0-9]+)*)\s*$"
# Strings that count as a true flag after trimming and lower-casing.
TRUE_WORDS = ["1", "true", "yes"]


def _tag(value: Column, tag: Column | None) -> Column:
    return J.scalar_type(value) if tag is None else tag


def tag_is_number(tag: Column) -> Column:
    return tag.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | tag.startswith("DECIMAL")


def count_long(value: Column, tag: Column | None = None) -> Column:
    """A count or stamp as bigint, not range-limited to int (NULL beyond bigint)."""
    t = _tag(value, tag)
    text = F.regexp_extract(J.as_string(value), _INTEGER_TEXT, 1)
    from_text = F.when(text != F.lit(""), F.regexp_replace(text, "_", "").try_cast("bigint"))
    return F.when(tag_is_number(t), F.try_variant_get(value, "$", "bigint")).when(t == F.lit("STRING"), from_text)


def count_for_int(value: Column, tag: Column | None = None) -> Column:
    """A count meant for an int column, as bigint.

    A number beyond bigint becomes the nearest value outside the int range, so
    that it is seen to be out of range instead of missing.
    """
    t = _tag(value, tag)
    text = F.regexp_extract(J.as_string(value), _INTEGER_TEXT, 1)
    negative = F.when(t == F.lit("STRING"), text.startswith("-")).otherwise(F.try_variant_get(value, "$", "double") < 0)
    is_count = tag_is_number(t) | ((t == F.lit("STRING")) & (text != F.lit("")))
    beyond = F.when(negative, F.lit(INT_MIN - 1)).otherwise(F.lit(INT_MAX + 1)).cast("bigint")
    return F.coalesce(count_long(value, t), F.when(is_count, beyond))


def to_int(long_value: Column) -> Column:
    """Narrow a bigint to int; a value outside the int range gives NULL."""
    return F.when(long_value.between(INT_MIN, INT_MAX), long_value.cast("int"))


def outside_int(long_value: Column) -> Column:
    """True when a bigint value does not fit an int column."""
    return F.coalesce(~long_value.between(INT_MIN, INT_MAX), F.lit(False))


def count_int(value: Column, tag: Column | None = None) -> Column:
    return to_int(count_for_int(value, tag))


def flag(value: Column, tag: Column | None = None) -> Column:
    t = _tag(value, tag)
    word = F.lower(F.regexp_replace(J.as_string(value), r"(?U)^\s+|\s+$", ""))
    return (
        F.when(t == F.lit("BOOLEAN"), F.try_variant_get(value, "$", "boolean"))
        .when(tag_is_number(t), F.try_variant_get(value, "$", "double") != F.lit(0.0))
        .when(t == F.lit("STRING"), word.isin(*TRUE_WORDS))
    )


def identifier(value: Column, tag: Column | None = None) -> Column:
    """An id as text, so that integer and string ids agree; NULL stays NULL."""
    t = _tag(value, tag)
    as_double = F.try_variant_get(value, "$", "double")
    # Up to 38 digits; NULL beyond, where the number's own text is kept.
    digits = F.when(F.rint(as_double) == as_double, as_double.try_cast("decimal(38,0)").cast("string"))
    return (
        F.when(value.isNull() | (t == F.lit("VOID")), F.lit(None).cast("string"))
        .when(t == F.lit("STRING"), J.as_string(value))
        .when(t == F.lit("DOUBLE"), F.coalesce(digits, J.as_string(value)))
        .when(tag_is_number(t) | (t == F.lit("BOOLEAN")), J.as_string(value))
        .otherwise(F.to_json(value))
    )


def json_text(value: Column, tag: Column | None = None) -> Column:
    """A JSON string unchanged, NULL otherwise (used for names and station types)."""
    return F.when(_tag(value, tag) == F.lit("STRING"), J.as_string(value))


def coordinate(value: Column, tag: Column | None = None) -> Column:
    """A JSON number as double (integers accepted), NULL otherwise."""
    return F.when(tag_is_number(_tag(value, tag)), F.try_variant_get(value, "$", "double"))


def wrong_type(value: Column, right: Column) -> Column:
    """Present, not JSON null, and not of the right type."""
    return value.isNotNull() & ~J.is_json_null(value) & ~right


def _type_id_matches(vehicle_type: Column) -> Column:
    type_id = F.lower(F.coalesce(identifier(J.field(vehicle_type, "$.vehicle_type_id")), F.lit("")))
    return type_id.contains("electric") | type_id.contains("ebike")


def ebikes_long(direct: Column, vehicle_types: Column, direct_tag: Column | None = None) -> Column:
    """E-bikes of a station entry as bigint.

    ``direct`` is the entry's ``num_ebikes_available`` member and
    ``vehicle_types`` its ``vehicle_types_available`` member.  The direct
    field wins whenever its key is present, even with a null or junk value.
    Otherwise the counts of vehicle types whose id contains ``electric`` or
    ``ebike`` are summed, a junk count adding 0; with no matching type, or no
    list, the answer is NULL.
    """
    types = J.as_array(vehicle_types)
    electric = F.filter(types, _type_id_matches)
    total = F.aggregate(
        electric,
        F.lit(0).cast("bigint"),
        # A sum beyond bigint is out of range too.
        lambda acc, t: F.coalesce(
            F.try_add(acc, F.coalesce(count_for_int(J.field(t, "$.count")), F.lit(0).cast("bigint"))), F.lit(INT_MAX + 1).cast("bigint")
        ),
    )
    return F.when(direct.isNotNull(), count_for_int(direct, direct_tag)).when(F.size(electric) > 0, total)


def bad_vehicle_list(direct: Column, vehicle_types: Column) -> Column:
    """A vehicle type list that would be read (no direct field) but holds a non-object."""
    types = J.as_array(vehicle_types)
    return direct.isNull() & F.coalesce(F.exists(types, lambda t: ~J.is_object(t)), F.lit(False))
