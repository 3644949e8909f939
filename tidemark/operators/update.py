"""``UPDATE ... FROM`` and ``MERGE`` implemented as transformations of a table snapshot.

In assignments, a plain column is the current target value and ``source(name)`` the source value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    first,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tidemark.functions.times import local_time

KEEP, CLEAR, SET = "keep", "clear", "set"

_SOURCE = "_source"


def source(name: str) -> Column:
    """Return a column of the matching source row."""
    return col(_SOURCE)[name]


def is_matched() -> Column:
    """Check whether a row returned by ``join_source`` has a matching source row."""
    return isnotnull(_SOURCE)


def patch_field(old: Column, new: Column, action: Column) -> Column:
    """Keep, clear or set a field. A null action sets it, even if the new value is null."""
    return when(action == CLEAR, None).when(action == KEEP, old).otherwise(new)


def build_audit_columns(event: str, task: str, run_time: datetime) -> dict[str, Column]:
    """Build ``<event>by`` and ``<event>on`` assignments; ``event`` is created or modified."""
    return {f"{event}by": lit(task), f"{event}on": local_time(run_time)}


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null keys. Duplicate keys raise an error when the result is evaluated."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    counted = grouped.agg(
        first(struct(*df.columns)).alias("_row"), count("*").alias("_rows")
    )
    error_message = concat(lit("several source rows for key "), to_json(struct(*keys)))
    return counted.filter(
        assert_true(col("_rows") == 1, error_message).isNull()
    ).select("_row.*")


def join_source(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each target row to its source row, packed as a struct. Null keys never match."""
    source_df = changes.select(*keys, struct(*changes.columns).alias(_SOURCE))
    return target.join(source_df, list(keys), "left").select(*target.columns, _SOURCE)


def build_updated_columns(
    schema: StructType, assignments: Mapping[str, Column]
) -> list[Column]:
    """Build the updated target columns to select from the result of ``join_source``."""
    unknown_cols = sorted(set(assignments) - set(schema.names))
    if unknown_cols:
        raise ValueError(f"the target has no column {', '.join(unknown_cols)}")
    return [
        (
            when(is_matched(), assignments[field.name].cast(field.dataType))
            .otherwise(col(field.name))
            .alias(field.name)
            if field.name in assignments
            else col(field.name)
        )
        for field in schema
    ]


def update_from(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    *,
    known_unique: bool = False,
) -> DataFrame:
    """Update the target rows that match a source row. No rows are inserted or deleted.

    Duplicate source keys raise an error. ``known_unique`` skips this check and its shuffle.
    """
    unique_changes = changes if known_unique else require_unique_keys(changes, keys)
    return join_source(target, unique_changes, keys).select(
        *build_updated_columns(target.schema, assignments)
    )


def get_rows_to_insert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Return source rows with no match in the target, cast to the target schema.

    Each column comes from ``values``, falling back to the same-named source column, then null.
    """
    unmatched = changes.join(target.select(*keys).distinct(), list(keys), "left_anti")
    insert_values = {**{name: col(name) for name in changes.columns}, **values}
    return unmatched.select(
        *[
            insert_values.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema
        ]
    )
