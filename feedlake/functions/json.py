"""Column expressions over JSON text and VARIANT values.

Feed documents are parsed once into a VARIANT.  Every later step looks at the
JSON type of a value (number, string, boolean, null, array, object), because
the feeds are loosely typed and the coercions depend on that type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentinel appended after the payload inside a JSON array.  Spark's parser
# stops after the first complete value, so a payload with trailing text only
# shows up when the sentinel is not found right after it.
_SENTINEL_JSON = ',"\\u0000"]'
_SENTINEL_VALUE = "\u0000"


def strict_parse(payload: Column) -> Column:
    """Parse one strict JSON value, or NULL.

    NULL for truncated text, trailing characters, NaN or Infinity literals and
    objects with a repeated key.  Surrounding white space is allowed.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(_SENTINEL_JSON)))
    complete = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL_VALUE)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(complete, F.try_variant_get(wrapped, "$[0]", "variant"))


def field(value: Column, path: str) -> Column:
    """The member at ``path`` as a VARIANT: SQL NULL when absent, VARIANT null for JSON null."""
    return F.try_variant_get(value, path, "variant")


def present(value: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even with a JSON null value."""
    return field(value, path).isNotNull()


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_object(value: Column) -> Column:
    """True for a JSON object (a cast to an empty struct succeeds only for objects)."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def as_array(value: Column) -> Column:
    """The value as ``array<variant>``, NULL unless it is a JSON array."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_array(value: Column) -> Column:
    return as_array(value).isNotNull()


def scalar_type(value: Column) -> Column:
    """Type name of a scalar value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN or VOID."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    t = scalar_type(value)
    return t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL")


def is_string(value: Column) -> Column:
    return scalar_type(value) == F.lit("STRING")


def is_boolean(value: Column) -> Column:
    return scalar_type(value) == F.lit("BOOLEAN")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")
