"""Strict parsers for string columns. Invalid input returns null and never raises.

Spark's casts and JSON functions accept input the source systems never intended (tabs around a
number, ``2024-1-5``, single quotes, partial documents), so each parser also validates the format.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StructType, VariantType

from tidemark.functions.text import regexp_extract_or_null

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DATE_OR_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_UNESCAPED_STRING_PATTERN = r'[^"\\\x00-\x1F]*+'
_SIMPLE_MEMBER_PATTERN = (
    f'"{_UNESCAPED_STRING_PATTERN}": ?(?:"{_UNESCAPED_STRING_PATTERN}"|0|[1-9][0-9]*+)'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomised so that it cannot collide with a key in the input.
_END_SENTINEL = f"closing_{uuid4().hex}"


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_DATE_OR_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz")
    )


def extract_json_string(document: Column, key: str) -> Column:
    """Extract the string at a top-level key if the input is exactly one well-formed JSON object.

    Nearly all payloads contain only a few unescaped strings and integers. A regex fast path handles
    those at a fraction of the cost of starting a JSON parser; the rest fall back to the parser.
    """
    member_pattern = f'"{re.escape(key)}": ?"({_UNESCAPED_STRING_PATTERN})"'
    object_pattern = rf"^\{{(?:{_SIMPLE_MEMBER_PATTERN}, ?){{0,8}}?{member_pattern}(?:, ?{_SIMPLE_MEMBER_PATTERN})*+\}}\z"
    return coalesce(
        regexp_extract_or_null(document, object_pattern),
        _parse_json_string(document, key),
    )


def _parse_json_string(document: Column, key: str) -> Column:
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the input
    # in an array with a sentinel, which is the second element only if nothing follows the object.
    element_schema = (
        StructType().add(key, VariantType()).add(_END_SENTINEL, BooleanType())
    )
    wrapped = concat(lit("["), document, lit(f',{{"{_END_SENTINEL}":true}}]'))

    def extract_string(elements: Column) -> Column:
        value = get(elements, 0)[key]
        is_complete = (size(elements) == 2) & get(elements, 1)[_END_SENTINEL]
        return when(
            is_complete & (schema_of_variant(value) == "STRING"), value.cast("string")
        )

    # Transforming a one-element array parses the JSON once, however often the result is referenced.
    parsed = array(from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS))
    return transform(parsed, extract_string)[0]
