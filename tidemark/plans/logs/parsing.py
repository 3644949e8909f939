"""Log line layout detection and header parsing."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    expr,
    instr,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
    substring,
    when,
)

from tidemark.functions.text import contains_any, remove_suffix, skip_bytes

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_DATE_PATTERN = rf"\d\d-(?:{MONTHS})-(?!0000)\d\d\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FIELD_PATTERNS = {"level": "[A-Z]+", "thread": r"[^\]]+", "logger": "[^ ]+"}


@dataclass(frozen=True)
class Header:
    """A log header format: a fixed-``width`` prefix, then fields that each end in a delimiter."""

    start: str
    width: int
    clock_at: int | None
    fields: dict[str, str]

    @property
    def pattern(self) -> str:
        field_patterns = (
            _FIELD_PATTERNS[name] + re.escape(delimiter)
            for name, delimiter in self.fields.items()
        )
        return f"^{self.start}{''.join(field_patterns)}"


HEADERS = {
    # 17-Jun-2024 23:03:34.001 INFO [main] boot.Loader message
    "dated": Header(
        rf"{_DATE_PATTERN} {_TIME_PATTERN}\.\d\d\d ",
        25,
        13,
        {"level": " [", "thread": "] ", "logger": " "},
    ),
    # 23:03:37.982 [main] INFO app.Settings - message
    "timed": Header(
        rf"{_TIME_PATTERN}\.\d\d\d \[",
        14,
        1,
        {"thread": "] ", "level": " ", "logger": " - "},
    ),
    # 23:03:37,842 |-INFO in journal.Sink - message
    "status": Header(
        rf"{_TIME_PATTERN},\d\d\d \|-", 15, 1, {"level": " in ", "logger": " - "}
    ),
    # log4j:WARN message
    "untimed": Header("log4j:", 6, None, {"level": " "}),
}
CONTINUATION_PREFIXES = ("\t", " ", "Caused by: ")
BANNER_PREFIX = "#"
LAYOUTS = (*HEADERS, "blank", "continuation", "banner", "bare")


def strip_trailing_cr(line: Column) -> Column:
    """Strip the carriage return left by a CRLF line ending."""
    return remove_suffix(line, "\r")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding layout, log_date, time_ms, level, thread, logger and message.

    ``layout`` is a key of ``HEADERS``, or blank, continuation, banner or bare for headerless lines,
    whose message is the full text. Lines with an invalid date or time are treated as headerless.
    """
    parsed = lines
    for step in _build_parse_steps():
        parsed = parsed.withColumns(step)
    return parsed.select(
        *lines.columns, "layout", "log_date", "time_ms", *_FIELD_PATTERNS, "message"
    )


def message_if_contains(*phrases: str) -> Column:
    """Return the message if the parsed line contains any of the phrases, otherwise null.

    When few lines match, use this instead of ``message`` to avoid parsing every header's fields.
    """
    text = strip_trailing_cr(col("line"))
    after_header = regexp_replace(
        text, "|".join(h.pattern for h in HEADERS.values()), ""
    )
    message = when(col("layout").isin(*HEADERS), after_header).otherwise(text)
    return when(contains_any(col("line"), *phrases), message)


@cache
def _build_parse_steps() -> list[dict[str, Column]]:
    """Build the ordered ``withColumns`` steps; ``message`` holds the unparsed remainder."""
    text = col("message")
    headers = list(HEADERS.values())
    steps = [
        {"message": strip_trailing_cr(col("line"))},
        {"log_date": when(text.rlike(HEADERS["dated"].pattern), _parse_date(text))},
        {"_layout": _detect_layout_index(text)},
        {
            "_clock": substring(
                text, _lookup_by_header([h.clock_at for h in headers], None), 12
            ),
            "message": skip_bytes(
                text, _lookup_by_header([h.width for h in headers], 0)
            ),
        },
    ]
    # The layout has already matched, so its fields can be split off at their delimiters. This
    # is several times cheaper than a regex match per field.
    slice_cols = [f"_cut{i}" for i in range(len(_FIELD_PATTERNS))]
    for slice_col in slice_cols:
        delimiter = _lookup_by_header(
            [
                dict(zip(slice_cols, h.fields.values())).get(slice_col, "")
                for h in headers
            ],
            "",
        )
        steps.append(
            {slice_col: call_function("substring_index", text, delimiter, lit(1))}
        )
        steps.append(
            {
                "message": skip_bytes(
                    text, octet_length(slice_col) + octet_length(delimiter)
                )
            }
        )
    fields = {name: _select_field_slice(name, slice_cols) for name in _FIELD_PATTERNS}
    layout = lit(list(LAYOUTS))[col("_layout")]
    return [
        *steps,
        {"layout": layout, "time_ms": _parse_time_ms(col("_clock")), **fields},
    ]


def _detect_layout_index(text: Column) -> Column:
    """Return the index in ``LAYOUTS``. Checks are mutually exclusive, so cheap ones run first."""
    checks = [
        ("dated", isnotnull("log_date")),
        *[
            ("continuation", text.startswith(prefix))
            for prefix in CONTINUATION_PREFIXES
        ],
        ("blank", text == ""),
        ("banner", text.startswith(BANNER_PREFIX)),
        *[
            (name, text.rlike(HEADERS[name].pattern))
            for name in ("timed", "status", "untimed")
        ],
    ]
    cases = [when(condition, LAYOUTS.index(name)) for name, condition in checks]
    return coalesce(*cases, lit(LAYOUTS.index("bare")))


def _lookup_by_header(values: list, default: object) -> Column:
    """Look up the value for the line's header format, or ``default`` if it has no header."""
    return lit(values + [default] * (len(LAYOUTS) - len(values)))[col("_layout")]


def _select_field_slice(field: str, slice_cols: list[str]) -> Column:
    """Select the slice holding ``field`` in the line's layout, or null if the layout lacks it."""
    field_cols = [
        dict(zip(header.fields, slice_cols)).get(field, "NULL")
        for header in HEADERS.values()
    ]
    cases = " ".join(
        f"WHEN {i} THEN {slice_col}" for i, slice_col in enumerate(field_cols)
    )
    return expr(f"CASE _layout {cases} END")


def _parse_date(text: Column) -> Column:
    month = ((instr(lit(MONTHS), substring(text, 4, 3)) + 3) / 4).cast("int")
    parts = [substring(text, 8, 4), month.cast("string"), substring(text, 1, 2)]
    return concat_ws("-", *parts).try_cast("date")


def _parse_time_ms(time_text: Column) -> Column:
    units = [(1, 2, 3_600_000), (4, 2, 60_000), (7, 2, 1_000), (10, 3, 1)]
    return sum(
        substring(time_text, pos, length).cast("bigint") * millis
        for pos, length, millis in units
    )
