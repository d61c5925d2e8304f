"""Strict typing of JSON payload fields.

A payload is parsed once into a VARIANT (``try_parse_json``: malformed text or
duplicate keys give NULL). Each field's JSON kind is then read with
``schema_of_variant``, so a quoted number is told apart from a number and a
JSON ``null`` from an absent field, without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant kinds of JSON numbers, and of JSON integers in 64-bit range.
NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_json_payload(text: Column) -> Column:
    """The text as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def is_json_object(payload: Column, text: Column | None = None) -> Column:
    """True when the payload parsed and its top level is an object.

    With the source ``text`` the check is its first non-blank character, which
    for valid JSON decides the kind without walking the value.
    """
    if text is not None:
        return payload.isNotNull() & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))
    return F.coalesce(F.schema_of_variant(payload).startswith("OBJECT"), F.lit(False))


def field(payload: Column, name: str) -> Column:
    """The field as a VARIANT; SQL NULL when absent, a variant null for JSON null."""
    return F.variant_get(payload, f"$['{name}']", "variant")


def field_kind(payload: Column, name: str) -> Column:
    """Kind of a field (STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>); NULL if absent."""
    return F.schema_of_variant(field(payload, name))


def has_field(payload: Column, name: str) -> Column:
    return field(payload, name).isNotNull()


def string_field(payload: Column, name: str) -> Column:
    """The JSON string as stored; NULL for any other kind."""
    return F.when(
        field_kind(payload, name) == F.lit("STRING"),
        F.variant_get(payload, f"$['{name}']", "string"),
    )


def number_field(payload: Column, name: str) -> Column:
    """A JSON number as a double; NULL for strings, booleans, null or absence."""
    return F.when(
        field_kind(payload, name).rlike(NUMBER_KINDS),
        F.variant_get(payload, f"$['{name}']", "double"),
    )


def boolean_field(payload: Column, name: str) -> Column:
    return F.when(
        field_kind(payload, name) == F.lit("BOOLEAN"),
        F.variant_get(payload, f"$['{name}']", "boolean"),
    )


def integer_field(payload: Column, name: str) -> Column:
    """A JSON integer in 64-bit range as a bigint; NULL otherwise."""
    return F.when(
        field_kind(payload, name).isin(INTEGER_KINDS),
        F.variant_get(payload, f"$['{name}']", "bigint"),
    )


def top_level_keys(text: Column) -> Column:
    """Field names of a JSON object, sorted by code point."""
    return F.array_sort(F.json_object_keys(text))
