"""Approximate distinct counts using mergeable HyperLogLog sketches to avoid shuffling values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

# 2**14 registers give a standard error of about 0.8 %.
_HLL_LG_CONFIG_K = 14


def _build_hll_sketch(col_name: str) -> Column:
    # Hash first to support all data types and count empty strings, which the sketch would skip.
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), _HLL_LG_CONFIG_K
    )


def profile_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Profile non-key columns per group: exact row and null counts, approximate distinct counts."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            hll_sketch_estimate(_build_hll_sketch(name)).alias("distinct_estimate"),
        )
        for name in df.columns
        if name not in keys
    ]
    grouped = df.groupBy(*keys).agg(array(*profiles).alias("_profiles"))
    return grouped.select(*keys, inline("_profiles"))


def rolling_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, window_days: int
) -> DataFrame:
    """Compute rolling ``rows`` and approximate ``distinct`` counts per key and observed ``day``.

    Each day is sketched once, and only the sketches are replicated to the windows that include it.
    """
    daily = df.groupBy(*keys, "day").agg(
        count("*").alias("rows"), _build_hll_sketch(value_col).alias("seen")
    )
    return (
        daily.withColumn("_age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(*keys, date_add("day", "_age").alias("day"))
        .agg(
            F.sum("rows").alias("rows"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("distinct"),
            F.min("_age").alias("_age"),
        )
        .filter(col("_age") == 0)
        .drop("_age")
    )
