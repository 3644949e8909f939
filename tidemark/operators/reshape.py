"""Reshape DataFrames between long and wide formats."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, struct, when

from tidemark.functions.text import format_as_string


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def max_per_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Return one row per non-null key, with the maximum of every other column across ``dfs``.

    Equivalent to aggregating each DataFrame and joining the results, but needs one pre-aggregated
    shuffle. Use a struct column to select several values together, such as a latest version.
    """
    df = union_by_name(*dfs).filter(isnotnull(key))
    return df.groupBy(key).agg(
        *[F.max(name).alias(name) for name in df.columns if name != key]
    )


def flag_keys(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Select the key column and add a flag column set to true."""
    return df.select(key, lit(True).alias(flag_col))


def field_differences(
    df: DataFrame, left: str, right: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per field that differs between two struct columns, using null-safe equality.

    The structs are replaced by ``field``, ``<left>_value`` and ``<right>_value``. Values are
    compared in their original types and then formatted as strings.
    """
    schema = df.schema[left].dataType

    def diff_field(name: str) -> Column:
        values = [
            format_as_string(col(side)[name], schema[name].dataType).alias(
                f"{side}_value"
            )
            for side in (left, right)
        ]
        differs = ~col(left)[name].eqNullSafe(col(right)[name])
        return when(differs, struct(lit(name).alias("field"), *values))

    other_cols = [name for name in df.columns if name not in (left, right)]
    return (
        df.select(
            *other_cols, explode(array(*map(diff_field, fields))).alias("_difference")
        )
        .filter(isnotnull("_difference"))
        .select(*other_cols, "_difference.*")
    )
