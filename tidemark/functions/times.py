"""Arithmetic on times without a zone.

``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` pass through the session time zone and shift
values that fall into a daylight-saving gap. These functions do not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, minute, unix_date

MILLIS_PER_DAY = 86_400_000


def local_time(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    if moment.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {moment.isoformat()}")
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def epoch_millis(date: Column, time_ms: Column) -> Column:
    """Convert a date and milliseconds since midnight to epoch milliseconds."""
    return unix_date(date).cast("bigint") * MILLIS_PER_DAY + time_ms


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz``."""
    return local_time(datetime(1970, 1, 1)) + expr("INTERVAL '0.001' SECOND") * millis


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_millis(epoch_millis(time.cast("date"), hour(time) * 3_600_000))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(24,6)") * 1000).cast("bigint")


def epoch_minutes(time: Column) -> Column:
    """Convert a timestamp to epoch minutes. The result is non-decreasing in ``time``."""
    return (
        unix_date(time.cast("date")).cast("bigint") * 1440
        + hour(time) * 60
        + minute(time)
    )
