"""Window functions over skewed keys that are too large for a single task.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module splits each key into
consecutive blocks instead. The window runs within each block, and each block is also aggregated to
one summary row. A second window over the summaries computes what each block inherits from its
neighbours, and a join that reuses the existing partitioning combines the two results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tidemark.operators.skew import find_skewed_keys
from tidemark.sources.scratch import materialize

# Duplicates of a row are numbered in batches of this size, distributed across tasks.
RUN_COPIES = 20_000

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningWindow:
    """A window function decomposed into four steps so that it works across block boundaries."""

    within_block: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def add_running_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningWindow,
) -> DataFrame:
    """Add window columns partitioned by ``keys``. ``order_by`` must define a total order.

    ``rows`` needs a ``block`` column that is non-decreasing in that order. It may be null for all
    rows of a key, which marks the key as small and skips its summary. Keys must not be null.
    """
    block_keys = [*keys, "block"]
    row_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    block_window = Window.partitionBy(*keys).orderBy("block")
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])

    summaries = (
        rows.filter(col("block").isNotNull())
        .groupBy(*block_keys)
        .agg(
            *[
                column.summarise(sort_key).alias(name)
                for name, column in columns.items()
            ]
        )
    )
    inherited = summaries.select(
        *block_keys,
        *[
            c.inherit(col(n), block_window).alias(f"_inherited_{n}")
            for n, c in columns.items()
        ],
    )
    local = rows.withColumns(
        {
            f"_local_{name}": column.within_block(row_window)
            for name, column in columns.items()
        }
    )
    return local.join(inherited, block_keys, "left").select(
        *rows.columns,
        *[
            column.combine(col(f"_local_{name}"), col(f"_inherited_{name}")).alias(name)
            for name, column in columns.items()
        ],
    )


def block_skewed_keys(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    ties: tuple[str, Column] | None = None,
) -> DataFrame:
    """Add the ``block`` column for skewed keys only; other keys get null and are not split.

    Use this when most keys have a few sparse rows that would each form their own block. Keys are
    counted eagerly, so ``rows`` should be cheap to read. If the leading sort column can have
    unbounded duplicates, ``ties`` gives its name and the block expression for tied rows.
    """
    skewed_keys = find_skewed_keys(rows, keys)
    if skewed_keys.isEmpty():
        return rows.withColumn("block", lit(None).cast("bigint"))
    flagged = rows.join(broadcast(skewed_keys), list(keys), "left")
    blocked = flagged.select(
        *rows.columns, when(isnotnull("_key_rows"), block).alias("block")
    )
    return _split_ties(blocked, [*keys, "block"], *ties) if ties else blocked


def block_by_ranges(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add evenly sized ``block`` ranges by range partitioning, for sort columns of any type.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    partitioned = rows.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("block", spark_partition_id()))


def add_row_numbers(rows: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add 1-based row numbers per key, ordered by all other columns. Scales to many duplicates."""
    aliases = [
        column if column in keys else f"_{n}" for n, column in enumerate(rows.columns)
    ]
    order_by = [*(column for column in aliases if column not in keys), "count"]
    counts = block_by_ranges(
        rows.toDF(*aliases).groupBy(*aliases).count(), keys, order_by
    )
    last_number = col("_last")
    batch_starts = sequence(
        last_number - col("count") + 1, last_number, lit(RUN_COPIES)
    )
    row_numbers = sequence("_start", least(col("_start") + RUN_COPIES - 1, last_number))
    return (
        add_running_columns(counts, keys, order_by, _last=running_sum(col("count")))
        .withColumn("_start", explode(batch_starts))
        .repartition(*keys, "_start")
        .select(*aliases, explode(row_numbers))
        .toDF(*rows.columns, output_col)
    )


def _split_ties(
    rows: DataFrame, block_keys: list[str], tie_col: str, sub_block: Column
) -> DataFrame:
    skewed_ties = find_skewed_keys(
        rows.filter(isnotnull("block")), [*block_keys, tie_col]
    )
    if skewed_ties.isEmpty():
        return rows
    skewed_blocks = skewed_ties.select(
        *block_keys, lit(True).alias("_crowded")
    ).distinct()
    block_id = struct("block", when(col("_crowded"), struct(tie_col, sub_block)))
    flagged = rows.join(broadcast(skewed_blocks), block_keys, "left")
    return flagged.withColumn("block", when(isnotnull("block"), block_id)).select(
        *rows.columns
    )


def _add_block_offset(local: Column, inherited: Column) -> Column:
    return local + coalesce(inherited, lit(0))


def row_number() -> RunningWindow:
    """Compute the 1-based row number within each key, as a bigint."""
    return RunningWindow(
        lambda rows: F.row_number().over(rows),
        lambda _: F.count("*"),
        lambda count, blocks: F.sum(count).over(blocks.rowsBetween(_FIRST, -1)),
        _add_block_offset,
    )


def running_sum(value: Column) -> RunningWindow:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return RunningWindow(
        lambda rows: F.sum(value).over(rows.rowsBetween(_FIRST, 0)),
        lambda _: F.sum(value),
        lambda block_sum, blocks: F.sum(block_sum).over(blocks.rowsBetween(_FIRST, -1)),
        _add_block_offset,
    )


def total(value: Column) -> RunningWindow:
    """Sum a value over all rows of the key."""
    return RunningWindow(
        lambda rows: F.sum(value).over(rows.rowsBetween(_FIRST, _LAST)),
        lambda _: F.sum(value),
        lambda block_sum, blocks: F.sum(block_sum).over(
            blocks.rowsBetween(_FIRST, _LAST)
        ),
        lambda local, inherited: coalesce(inherited, local),
    )


def _adjacent_value(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> RunningWindow:
    # Wrap in a struct to distinguish a null value in the adjacent row from no adjacent row.
    wrapped = struct(value.alias("value"))
    return RunningWindow(
        lambda rows: offset_fn(wrapped).over(rows),
        lambda sort_key: boundary_agg(value, sort_key),
        lambda boundary_value, blocks: offset_fn(boundary_value).over(blocks),
        lambda local, inherited: when(local.isNull(), inherited).otherwise(
            local["value"]
        ),
    )


def previous(value: Column) -> RunningWindow:
    """Get the previous row's value (``lag``); null on the key's first row."""
    return _adjacent_value(value, lag, max_by)


def next_value(value: Column) -> RunningWindow:
    """Get the next row's value (``lead``); null on the key's last row."""
    return _adjacent_value(value, lead, min_by)


def trailing_values(value: Column, count: int) -> RunningWindow:
    """Collect a non-null value from up to ``count`` preceding rows into an array, oldest first."""

    def take_last(values: Column) -> Column:
        return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)

    return RunningWindow(
        lambda rows: collect_list(value).over(rows.rowsBetween(-count, -1)),
        lambda sort_key: take_last(
            sort_array(collect_list(struct(sort_key, value.alias("value"))))["value"]
        ),
        lambda tail, blocks: flatten(
            collect_list(tail).over(blocks.rowsBetween(-count, -1))
        ),
        lambda local, inherited: take_last(coalesce(concat(inherited, local), local)),
    )
