"""Change capture, soft-delete and latest-version filters for staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tidemark.functions.times import local_time


def is_active(flag_col: str = "deleteflag") -> Column:
    """Check whether the delete flag is false. A null flag means neither active nor deleted."""
    return col(flag_col) == lit(False)


def changed_since(since: datetime | None, *ts_cols: str) -> Column:
    """Check whether any timestamp is at or after ``since``. Always true if ``since`` is None."""
    if since is None:
        return lit(True)
    return reduce(or_, [col(ts_col) >= local_time(since) for ts_col in ts_cols])


def existed_before(cutoff: datetime, ts_col: str) -> Column:
    """Check whether the row existed before the cutoff. Always true for a null timestamp."""
    return col(ts_col).isNull() | (col(ts_col) < local_time(cutoff))


def filter_latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    candidate_filter: Column | None = None,
) -> DataFrame:
    """Keep all rows at each key's latest version, including ties. Drop null keys and versions.

    ``candidate_filter`` only restricts which rows determine the latest version. The maximum is
    pre-aggregated and the join key includes the version, so a long history is spread across tasks.
    """
    candidates = df if candidate_filter is None else df.filter(candidate_filter)
    latest = candidates.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return df.join(latest, [*keys, version_col], "left_semi").select(*df.columns)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, preserving its null values. Nulls sort lowest.

    Columns outside ``order_by`` break ties, so the result is deterministic. Partial aggregation
    means each task shuffles only one row per key.
    """
    sort_cols = [
        *order_by,
        *[name for name in df.columns if name not in (*keys, *order_by)],
    ]
    latest = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_last"))
    return latest.select(*keys, "_last.*").select(*df.columns)
