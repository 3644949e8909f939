"""Exact order statistics for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, shiftright, when

from tidemark.operators.sequences import running_sum, add_running_columns, total

# A block holds at most 2**14 distinct values.
_BLOCK_BITS = 14


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], column: str, **ranks: Callable[[Column], Column]
) -> DataFrame:
    """Return an integer column's values at the named ascending ranks per key, ignoring nulls.

    Each rank is a function from the value count to a 1-based position; fractions are rounded up.
    Spark's exact ``percentile`` holds a whole group in memory, whereas this counts each distinct
    value and computes cumulative counts block by block.
    """
    counts = (
        df.filter(isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_count"))
        .withColumn("block", shiftright(column, _BLOCK_BITS))
    )
    count = col("_count")
    ranked = add_running_columns(
        counts, keys, [column], _reached=running_sum(count), _size=total(count)
    )
    return ranked.groupBy(*keys).agg(
        *[
            F.min(when(col("_reached") >= rank_fn(col("_size")), col(column))).alias(
                name
            )
            for name, rank_fn in ranks.items()
        ]
    )
