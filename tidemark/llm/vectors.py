"""Helpers for exact and approximate vector search: input cleaning, matrix conversion, ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)


def is_finite(embedding: Column | str) -> Column:
    """Return whether all components are finite numbers, or null for a null vector."""
    return forall(
        embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def deduplicate_vectors(vectors: DataFrame, is_valid: Column) -> DataFrame:
    """Return one valid ``(vec_id, embedding)`` row per non-null id, keeping the max embedding."""
    return (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(isnotnull("vec_id") & is_valid)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def assign_block(num_blocks: Column | int) -> Column:
    """Assign a block by hashing ``vec_id``, so blocks are balanced regardless of vector values."""
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def explode_blocks(num_blocks: Column | int) -> Column:
    """Explode the block ids to replicate each row once per block."""
    return explode(sequence(lit(0), lit(num_blocks).cast("int") - 1))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the max length)."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), max(width or 0, sizes.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Rank ``(query_id, vec_id, score)`` rows, excluding self-matches, and keep k per query."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.filter("query_id != vec_id").withColumn(
        "rank", row_number().over(window)
    )
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
