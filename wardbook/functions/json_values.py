"""Strict parsing of JSON whose values may have any type.

Spark's parsers accept some invalid JSON and ignore anything after the first value. The two
``parse`` functions wrap the input in a JSON envelope, so trailing content invalidates the envelope
and is detected. The envelope ends with a random sentinel key, so the input cannot forge its end.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from wardbook.functions.columns import ColumnOrName, as_column, bind
from wardbook.schemas import BOOLEAN, STRING, build_schema

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false|1|0)\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_SENTINEL_KEY = f"seal_{secrets.token_hex(12)}"


def parse_variant(text: ColumnOrName) -> Column:
    """Parse a string into a VARIANT; null unless it is exactly one JSON value."""

    def unwrap(envelope: Column) -> Column:
        return when(
            get_json_field(envelope, f"{_SENTINEL_KEY}[1].{_SENTINEL_KEY}", "boolean"),
            get_json_field(envelope, f"{_SENTINEL_KEY}[0]", "variant"),
        )

    return bind(try_parse_json(_wrap_with_sentinel(text)), unwrap)


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a string into a struct; null unless it is exactly one JSON object that conforms to ``schema``.

    String and VARIANT fields accept values of any JSON type. This is several times as fast as
    ``parse_variant`` followed by a lookup for each field.
    """

    def unwrap(envelope: Column) -> Column:
        is_valid = (
            get(envelope[_SENTINEL_KEY], 1)[_SENTINEL_KEY] & envelope["fault"].isNull()
        )
        return when(is_valid, envelope[_SENTINEL_KEY][0].dropFields(_SENTINEL_KEY))

    envelope_schema = build_schema(
        **{_SENTINEL_KEY: ArrayType(build_schema(schema, **{_SENTINEL_KEY: BOOLEAN}))},
        fault=STRING,
    )
    return bind(
        from_json(_wrap_with_sentinel(text), envelope_schema, _STRICT_JSON_OPTIONS),
        unwrap,
    )


def get_json_field(
    document: ColumnOrName, key: str, data_type: str = "string"
) -> Column:
    """Extract a top-level field; null if missing or not castable to ``data_type``. Nested values read as JSON text."""
    return try_variant_get(document, f"$.{key}", data_type)


def is_object(value: ColumnOrName) -> Column:
    return try_variant_get(value, "$", "struct<any:variant>").isNotNull()


def json_type(value: ColumnOrName) -> Column:
    """Return a VARIANT's JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "ARRAY", "array")
        .when(type_name == "OBJECT", "object")
        .when(type_name == "VOID", "null")
        .when(type_name.isNotNull(), "number")
    )


def to_strict_integer(value: ColumnOrName) -> Column:
    """Cast a VARIANT to long if it is a 64-bit integer literal; null for ``7.0``, ``"7"`` and anything else."""
    return when(schema_of_variant(value) == "BIGINT", as_column(value).try_cast("long"))


def is_number(text: Column) -> Column:
    """Check whether a field's text is a JSON number, quoted or unquoted in the source. Never null."""
    return coalesce(text.rlike(_JSON_NUMBER), lit(False))


def to_double(text: Column) -> Column:
    """Parse a field's text as a double; null if it is not a JSON number."""
    return when(is_number(text), text.try_cast("double"))


def to_long(text: Column) -> Column:
    """Parse a field's text as a long, truncating any fraction; null if it is not a number or overflows 64 bits."""
    has_exponent = text.contains("e") | text.contains("E")
    from_scientific = when(
        has_exponent, text.try_cast("decimal(38,18)").try_cast("long")
    )
    return when(
        is_number(text),
        from_scientific.otherwise(substring_index(text, ".", 1).try_cast("long")),
    )


def to_boolean(text: Column) -> Column:
    """Parse a field's text as a boolean: true or false (case-insensitive), 1 or 0; null otherwise."""
    return when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))


def _wrap_with_sentinel(text: ColumnOrName) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
