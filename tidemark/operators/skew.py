"""Skewed key detection and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tidemark.sources.scratch import checkpoint

# Keys with more rows than this are considered skewed and split across tasks.
HEAVY_ROWS = 20_000
# Caps the broadcast list of skewed keys. A key beyond the cap holds at most 1/50,000 of all rows
# and is processed unsalted, with the same result.
MAX_HEAVY_KEYS = 50_000
MAX_SALTS = 4_096
# Broadcast row limit: at most tens of megabytes for a few fixed-width columns.
BROADCAST_ROWS = 500_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most skewed keys and their row counts (``_key_rows``), capped for broadcast."""
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_key_rows"))
    skewed_keys = counts.filter(col("_key_rows") > HEAVY_ROWS)
    return skewed_keys.orderBy(desc("_key_rows"), *keys).limit(MAX_HEAVY_KEYS)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    most_rows: int | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, keys, how)``, salting the skewed keys of ``rows``.

    Only lookup rows for skewed keys are replicated. The salt hashes the row and its source
    partition ID, so duplicate rows are also distributed and task retries are deterministic.
    Unlike AQE skew join handling, this also works when the lookup is an aggregate that is already
    partitioned by the join keys. ``most_rows`` is an optional upper bound on the row count; skew
    detection is skipped if it does not exceed ``HEAVY_ROWS``.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    keys = list(keys)
    if most_rows is not None and most_rows <= HEAVY_ROWS:
        return rows.join(lookup, keys, how)
    skewed_keys = broadcast(find_skewed_keys(rows, keys))
    num_salts = _num_salts("_key_rows")
    salted = rows.join(skewed_keys, keys, "left").select(
        *rows.columns,
        _assign_salt(rows, num_salts).alias("_salt"),
        num_salts.alias("_met"),
    )
    replicated = lookup.join(skewed_keys, keys, "left").withColumn(
        "_salt", _explode_salts(num_salts)
    )
    joined = salted.join(replicated, [*keys, "_salt"], how)
    if how == "right":
        # Skewed keys always have a match, so drop unmatched replicas caused by unused salts.
        joined = joined.filter(isnull("_key_rows") | isnotnull("_met"))
    return joined.drop("_salt", "_met", "_key_rows")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup, broadcasting it if small and salting otherwise."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def multiway_salted_join(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner join two or more tables, any of which may have skewed keys.

    Each skewed key is partitioned over a grid with one salt axis per table. A row gets one salt on
    its own table's axis and is replicated across all salts on the others.
    """
    keys, axes = list(keys), range(len(dfs))
    tagged = [df.select(*keys, lit(axis).alias("_axis")) for axis, df in enumerate(dfs)]
    counts = [count_if(col("_axis") == axis).alias(f"_rows{axis}") for axis in axes]
    max_count = greatest(*[f"_rows{axis}" for axis in axes])
    skewed_keys = (
        reduce(DataFrame.union, tagged)
        .groupBy(*keys)
        .agg(*counts)
        .filter(max_count > HEAVY_ROWS)
    )
    skewed_keys = checkpoint(
        skewed_keys.orderBy(max_count.desc(), *keys).limit(MAX_HEAVY_KEYS)
    )
    if skewed_keys.isEmpty():
        return reduce(lambda a, b: a.join(b, keys), dfs)
    salt_counts = {f"_salt{axis}": _num_salts(f"_rows{axis}") for axis in axes}

    def add_salts(df: DataFrame, salt_col: str) -> DataFrame:
        salted = df.join(broadcast(skewed_keys), keys, "left")
        salted = salted.withColumn(salt_col, _assign_salt(df, salt_counts[salt_col]))
        other_salts = [
            _explode_salts(count).alias(name)
            for name, count in salt_counts.items()
            if name != salt_col
        ]
        return salted.select(*df.columns, salt_col, *other_salts)

    return reduce(
        lambda a, b: a.join(b, [*keys, *salt_counts]), map(add_salts, dfs, salt_counts)
    ).drop(*salt_counts)


def _num_salts(count_col: str) -> Column:
    return expr(
        f"greatest(least(ceil(coalesce({count_col}, 0) / {HEAVY_ROWS}), {MAX_SALTS}), 1)"
    )


def _assign_salt(rows: DataFrame, num_salts: Column) -> Column:
    return pmod(xxhash64(*rows.columns, spark_partition_id()), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))
