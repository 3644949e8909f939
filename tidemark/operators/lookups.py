"""Scalar lookups by name and key-based table filters."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tidemark.sources.scratch import materialize

# Above this many keys, almost every row group contains a match, so little can be skipped.
MAX_IN_LIST_KEYS = 1_000


class AmbiguousLookupError(ValueError):
    """Raised when a name resolves to more than one id."""


def collect_scalars(df: DataFrame, exprs: Mapping[str, Column]) -> list:
    """Collect the unique non-null value, or ``None``, of each expression (keyed by description).

    Collecting the values up front, rather than using a subquery, enables predicate pushdown.
    """
    ranges = df.agg(
        *[array(F.min(expr), F.max(expr)) for expr in exprs.values()]
    ).first()
    for description, (minimum, maximum) in zip(exprs, ranges):
        if minimum != maximum:
            raise AmbiguousLookupError(
                f"{description} has several ids, such as {minimum} and {maximum}"
            )
    return [minimum for minimum, _ in ranges]


def build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that semi-joins a DataFrame to the single-column ``keys_df`` on a key.

    The keys are materialized once, so the planner knows their size and can broadcast a small set
    to avoid a shuffle.
    """
    distinct_keys = materialize(keys_df.toDF("_wanted").distinct())
    return lambda df, key: df.join(
        distinct_keys, col(key) == col("_wanted"), "left_semi"
    )


def build_pushdown_predicate(keys_df: DataFrame) -> Callable[[str], Column]:
    """Return a predicate builder matching at least the values in the single-column ``keys_df``.

    A small key set becomes an IN list, which lets Parquet skip row groups. This only reduces I/O
    and is not an exact filter.
    """
    keys = [key for (key,) in keys_df.limit(MAX_IN_LIST_KEYS + 1).collect()]
    return lambda name: (
        col(name).isin(keys) if len(keys) <= MAX_IN_LIST_KEYS else lit(True)
    )
