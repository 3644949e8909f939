"""String cleaning, slicing and formatting functions. All comparisons are by code point."""

from __future__ import annotations

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    instr,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    substring_index,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType


def blank_to_null(text: Column) -> Column:
    """Trim surrounding spaces and return null if the result is empty. Tabs are not trimmed."""
    return nullif(trim(text), lit(""))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalise_name(name: Column) -> Column:
    """Lowercase ASCII letters, collapse non-alphanumeric ASCII runs to single spaces, and trim."""
    return trim(regexp_replace(ascii_lower(name), r"[\x00-\x7F&&[^a-z0-9]]+", " "))


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing ``suffix``, if present. Slices by byte to avoid counting characters."""
    prefix_bytes = substring(
        text.cast("binary"), 1, octet_length(text) - len(suffix.encode())
    )
    return when(text.endswith(suffix), prefix_bytes.cast("string")).otherwise(text)


def skip_bytes(text: Column, num_bytes: Column | int) -> Column:
    """Drop the first ``num_bytes`` bytes. The offset must fall on a character boundary."""
    return substr(text.cast("binary"), lit(num_bytes) + 1).cast("string")


def contains_any(text: Column, *phrases: str) -> Column:
    """Return whether the text contains any of the phrases."""
    return reduce(or_, [text.contains(phrase) for phrase in phrases])


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group, returning null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def split_code(code: Column, separator: str) -> tuple[Column, Column]:
    """Split a code into ``(prefix, suffix)`` at the first separator.

    If the separator is absent, the prefix is empty and the suffix is the whole code.
    """
    position = instr(code, separator)
    suffix = when(position == 0, code).otherwise(
        substr(code, position + len(separator))
    )
    return substring(code, 1, position - 1), suffix


def sql_substring(text: Column, start: Column, length: Column) -> Column:
    """Apply SQL-standard ``SUBSTRING``, returning null for a negative length.

    Positions before 1 count towards the length, whereas Spark's ``substring`` indexes from the end.
    """
    start_offset = greatest(1 - start, lit(0))
    return when(
        length >= 0, substring(text, start + start_offset, length - start_offset)
    )


def format_as_string(value: Column, data_type: DataType) -> Column:
    """Format a value for display, dropping fractional seconds from ``timestamp_ntz`` values."""
    text = value.cast("string")
    return (
        substring_index(text, ".", 1)
        if isinstance(data_type, TimestampNTZType)
        else text
    )
