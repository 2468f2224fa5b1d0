"""Parsing of strict JSON payloads with loosely typed fields.

A payload is parsed once against an explicit schema (a ``Shape``). Leaves stay VARIANT, so the accessors below
can distinguish a string from a number and an explicit null from a missing key.
"""

from __future__ import annotations

from hireloom.functions.numbers import finite_or_null
from hireloom.functions.sql import let
from hireloom.functions.text import regex_extract, non_blank, non_empty, trim_whitespace

# A payload schema: a SQL type, an object as {key: schema}, or an array as [element schema].
Shape = str | dict[str, "Shape"] | list["Shape"]

ANY = "VARIANT"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'broken')"
)
_DECIMAL_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def fields(keys: str = "", /, **nested: Shape) -> dict[str, Shape]:
    """Build an object schema from space-separated VARIANT ``keys`` and ``nested`` fields with explicit schemas."""
    return dict.fromkeys(keys.split(), ANY) | nested


def to_sql_type(schema: Shape) -> str:
    if isinstance(schema, dict):
        return (
            "STRUCT<"
            + ", ".join(
                f"`{key}`: {to_sql_type(field_schema)}"
                for key, field_schema in schema.items()
            )
            + ">"
        )
    return f"ARRAY<{to_sql_type(schema[0])}>" if isinstance(schema, list) else schema


def cast_variant(value: str, schema: Shape) -> str:
    """Cast a VARIANT to ``schema``; fields that do not match become null."""
    return f"try_cast({value} AS {to_sql_type(schema)})"


def parse_payload(text: str, schema: Shape) -> str:
    """Parse JSON text with ``schema``, returning null if it is not strict JSON or its structure does not match.

    A top-level key declared as STRING yields the content of a string, or the compact JSON of any other value.
    """
    flat_schema: Shape = ANY
    if isinstance(schema, dict):
        flat_schema = {
            key: field_schema if field_schema == "STRING" else ANY
            for key, field_schema in schema.items()
        }
    # Spark's parsers ignore anything after the first value, so the text is parsed as the first of
    # two array elements: trailing content then makes the array malformed.
    wrapped = f"""concat('{{"items":[', {text}, ',null]}}')"""
    document = f"from_json({wrapped}, 'items {to_sql_type([flat_schema])}, broken STRING', {_STRICT_JSON_OPTIONS})"
    value = let(
        "doc",
        document,
        "if(doc.broken IS NULL AND size(doc.items) = 2, doc.items[0], NULL)",
    )
    return value if flat_schema == schema else cast_variant(value, schema)


def is_absent_or_null(value: str) -> str:
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_string(value: str) -> str:
    return f"(schema_of_variant({value}) <=> 'STRING')"


def as_string(value: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return f"if({is_string(value)}, string({value}), NULL)"


def as_number(value: str) -> str:
    """Return the value if it is a JSON number, otherwise null."""
    is_number = f"substring_index(schema_of_variant({value}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    return f"if({is_number}, try_cast({value} AS DOUBLE), NULL)"


def as_whole_number(value: str) -> str:
    """Return the value if it is an integral JSON number that fits in a BIGINT, otherwise null."""
    return f"if({as_number(value)} % 1 = 0, try_cast({value} AS BIGINT), NULL)"


def as_boolean(value: str) -> str:
    """Return the value if it is a JSON boolean, otherwise null."""
    return f"if(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS BOOLEAN), NULL)"


def plain_text(value: str) -> str:
    """Return the untrimmed value if it is a non-empty JSON string, otherwise null."""
    return non_empty(as_string(value))


def loose_text(value: str) -> str:
    """Coerce a string, number or boolean to trimmed text; blank strings become null."""
    return f"if(endswith(schema_of_variant({value}), '>'), NULL, {non_blank(f'string({value})')})"


def loose_number(value: str) -> str:
    """Coerce a number or numeric string to a finite double, ignoring surrounding whitespace."""
    numeric_text = regex_extract(
        trim_whitespace(f"string({value})"), _DECIMAL_NUMBER, 0
    )
    return let("number", f"double({numeric_text})", finite_or_null("number"))


def loose_boolean(value: str) -> str:
    """Coerce a boolean, a number (true unless 0) or a string such as ``yes`` or ``off`` to a boolean."""
    normalized = f"lower({trim_whitespace(f'string({value})')})"
    return f"""CASE WHEN {normalized} IN ('1', 'true', 'yes', 'y', 'on') THEN true
                    WHEN {normalized} IN ('0', 'false', 'no', 'n', 'off') THEN false
                    ELSE {as_number(value)} != 0 END"""


def transform_non_null(values: str, element_expr: str) -> str:
    """Transform an array with ``element_expr``, an expression over ``element``, and drop null results."""
    return f"array_compact(transform({values}, element -> {element_expr}))"
