"""Aggregations over the periods that are active at each calendar step."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence


def aggregate_per_step(
    periods: DataFrame,
    keys: Sequence[str],
    start: Column,
    stop: Column,
    num_steps: int,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate the active periods for each key and ``step`` from 0 to ``num_steps - 1``.

    A period covers the steps in ``[start, stop)``; a null ``stop`` means it is open-ended.
    ``measures`` maps columns to functions that support re-aggregation, such as sum, min or max.
    Periods with the same bounds are pre-aggregated before the explode, so its size depends on the
    length of the calendar and not on the number of periods.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    clipped = periods.withColumns(
        {"_first": greatest(start, lit(0)), "_last": least(stop, lit(num_steps)) - 1}
    )
    return (
        clipped.filter(col("_first") <= col("_last"))
        .groupBy(*keys, "_first", "_last")
        .agg(*agg_exprs)
        .withColumn("step", explode(sequence("_first", "_last")))
        .groupBy(*keys, "step")
        .agg(*agg_exprs)
    )
