"""Typed access to JSON documents parsed as VARIANT.

Documents are parsed once with `try_parse_json` (null when the text is not JSON). Field
values are then read by path and kept only when their JSON type is the declared one: an
integer field takes only JSON integers, a number field any JSON number, a text field only
JSON strings, a flag only true/false. Anything else (a string "many" in a counter, a
number in a text field, a fractional id) reads as null for that field alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = "integer"
NUMBER = "number"
STRING = "string"
BOOLEAN = "boolean"
OBJECT = "object"

_END = "end of text"
SPARK_TYPE = {INTEGER: "bigint", NUMBER: "double", STRING: "string", BOOLEAN: "boolean"}


def parse(text: Column) -> Column:
    """Parse JSON text to VARIANT; null unless the whole text is one JSON value.

    The parser ignores what follows the first value. So the text is parsed as the first of two
    elements of an array, and the second must be the marker. The array goes through a lambda so
    that the text is parsed once.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = F.transform(F.array(pair), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == _END)
        & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", "variant")))
    return whole[0]


def member(doc: Column, path: str) -> Column:
    """The VARIANT at `path` ('$.a.b'), null when absent or when a parent is not an object."""
    return F.try_variant_get(doc, path, "variant")


def json_type(value: Column) -> Column:
    """Spark's name for the JSON type of a VARIANT: BIGINT, DOUBLE, DECIMAL(p,s), STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; null for a missing value."""
    return F.schema_of_variant(value)


def is_integer(value: Column) -> Column:
    # An integer literal that fits 64 bits parses as BIGINT; 1.0 parses as a decimal.
    return json_type(value) == F.lit("BIGINT")


def is_number(value: Column) -> Column:
    t = json_type(value)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_string(value: Column) -> Column:
    return json_type(value) == F.lit("STRING")


def is_boolean(value: Column) -> Column:
    return json_type(value) == F.lit("BOOLEAN")


def is_object(value: Column) -> Column:
    return json_type(value).startswith("OBJECT")


def is_array(value: Column) -> Column:
    return json_type(value).startswith("ARRAY")


def is_null_value(value: Column) -> Column:
    """True for an explicit JSON null, false for any other value, null when absent."""
    return json_type(value) == F.lit("VOID")


_CHECKS = {INTEGER: is_integer, NUMBER: is_number, STRING: is_string, BOOLEAN: is_boolean}


def typed(value: Column, kind: str) -> Column:
    """The value cast to the Spark type of `kind` when its JSON type matches, else null."""
    return F.when(_CHECKS[kind](value), F.try_variant_get(value, "$", SPARK_TYPE[kind]))


def field(doc: Column, path: str, kind: str) -> Column:
    """Typed field at `path` of a parsed document."""
    return typed(member(doc, path), kind)


def has_wrong_type(value: Column, kind: str) -> Column:
    """True when a present, non-null value is not of the declared kind."""
    present = value.isNotNull() & ~is_null_value(value)
    if kind == OBJECT:
        ok = is_object(value)
    else:
        ok = _CHECKS[kind](value)
    return F.coalesce(present & ~ok, F.lit(False))


def object_keys(value: Column) -> Column:
    """Keys of a JSON object (array<string>), null when the value is not an object. The
    object is read as a map straight from VARIANT, without writing it back to text."""
    return F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
