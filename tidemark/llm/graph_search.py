"""Approximate top-k search by inner product over an index of robust-pruned graphs.

Rows are partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Each
shard has its own graph. A query searches every shard, and the results are merged into one top k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exists, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.pruned_graph import beam_search, build_graph
from tidemark.llm.vectors import (
    as_matrix,
    top_k_per_query,
    assign_block,
    explode_blocks,
    is_finite,
    deduplicate_vectors,
)
from tidemark.sources.scratch import materialize

SHARD_ROWS = 8_192
DEGREE = 32
RELAXATION = 1.2
BUILD_BEAM = 64
SEARCH_BEAM = 160
BLOCK_QUERIES = 8_192

_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "node": pa.int32(),
        "vec_ids": pa.list_(pa.int64()),
        "embedding": pa.list_(pa.float64()),
        "neighbours": pa.list_(pa.int32()),
        "is_entry": pa.bool_(),
    }
)
_CANDIDATES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    rows: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = DEGREE,
    relaxation: float = RELAXATION,
    beam_width: int = BUILD_BEAM,
) -> DataFrame:
    """Build an index of ``(vec_id, embedding)`` rows that can be saved and searched later.

    The index has one ``node`` per ``shard`` and distinct ``embedding``, with the ``vec_ids`` that
    share it, its ``neighbours`` and an ``is_entry`` flag. A row is dropped if its id or vector is
    null, or the vector is zero or has a null or non-finite component. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors are zero-padded. Other columns are ignored.
    """
    rows = materialize(deduplicate_vectors(rows, _usable()))
    num_shards = max(1, math.ceil(rows.count() / shard_rows))
    shards = _repartition_and_group(
        rows.withColumn("shard", assign_block(num_shards)), num_shards, "shard"
    )
    return materialize(
        shards.applyInArrow(
            lambda shard: _index_shard(shard, degree, beam_width, relaxation),
            from_arrow_schema(_INDEX_SCHEMA),
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = SEARCH_BEAM,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's approximate top k by inner product as ``(query_id, rank, vec_id, score)``.

    Queries are ``(vec_id, embedding)`` rows, filtered and deduplicated as in ``build_index``. The
    row with the query's own id is excluded. Scores are exact, in double precision. Ties go to the
    smaller id, and a query with fewer than k candidates returns them all. A larger ``beam_width``
    improves recall.
    """
    queries = materialize(deduplicate_vectors(queries, _usable()))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    grouped_queries, grouped_index = (
        _repartition_and_group(df, num_shards * num_blocks, "shard", "block")
        for df in (
            queries.withColumns(
                {"shard": explode_blocks(num_shards), "block": assign_block(num_blocks)}
            ),
            index.withColumn("block", explode_blocks(num_blocks)),
        )
    )
    # Fetch k + 1 candidates, since the query's own row may be among them.
    candidates = grouped_queries.cogroup(grouped_index).applyInArrow(
        lambda block, graph: _search_shard(block, graph, k + 1, max(beam_width, k + 1)),
        from_arrow_schema(_CANDIDATES_SCHEMA),
    )
    return top_k_per_query(candidates, k)


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact ``(query_id, vec_id)`` pairs retrieved, or 1 if none exist."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(*join_keys).join(
        retrieved_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    num_expected, num_hits = joined_df.agg(count("*"), count("hit")).first()
    return num_hits / num_expected if num_expected else 1.0


def _usable() -> Column:
    return is_finite("embedding") & exists("embedding", lambda x: x != 0)


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count.

    The groups are small but compute-heavy, so their partitions must not be coalesced by size.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(4 * min(num_groups, shuffle_partitions), *keys).groupBy(*keys)


def _index_shard(
    shard: pa.Table, degree: int, beam_width: int, relaxation: float
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors, node_ids, rows_per_node = np.unique(
        as_matrix(shard["embedding"]).astype(np.float64),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    edges, entry_points = build_graph(
        _invert_vectors(vectors), degree, beam_width, relaxation
    )

    def to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.r_[0, sizes.cumsum()], values)

    num_nodes, dim = vectors.shape
    edge_mask = edges[:num_nodes] != num_nodes
    columns = [
        np.full(num_nodes, shard["shard"][0].as_py(), np.int32),
        np.arange(num_nodes, dtype=np.int32),
        to_list_array(
            rows_per_node,
            shard["vec_id"].to_numpy()[np.argsort(node_ids.ravel(), kind="stable")],
        ),
        to_list_array(np.full(num_nodes, dim), vectors.ravel()),
        to_list_array(edge_mask.sum(axis=1), edges[:num_nodes][edge_mask]),
        np.isin(np.arange(num_nodes), entry_points),
    ]
    return pa.table(columns, schema=_INDEX_SCHEMA)


def _invert_vectors(vectors: np.ndarray) -> np.ndarray:
    """Invert each vector's norm while preserving its direction.

    High-norm vectors, which dominate inner products, then become neighbours at the centre of the
    graph (Zhou et al., "Möbius Transformation for Fast Inner Product Search on Graph", 2019).
    """
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    lengths = norms * (max_abs / max_abs.max())
    # Clip tiny norms: scaling those vectors any further would only reduce precision for the rest.
    return vectors / max_abs / norms / (lengths / lengths.max()).clip(min=1e-3)


def _search_shard(
    queries: pa.Table, graph: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(queries) or not len(graph):
        return _CANDIDATES_SCHEMA.empty_table()
    graph, sentinel_node = graph.sort_by("node"), len(graph)
    vectors = np.pad(as_matrix(graph["embedding"]), ((0, 1), (0, 0)))
    query_matrix = as_matrix(queries["embedding"], vectors.shape[1]).astype(np.float64)
    degrees = np.r_[pc.list_value_length(graph["neighbours"]).to_numpy(), 0]
    edges = np.full((sentinel_node + 1, degrees.max() + 1), sentinel_node, np.int32)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = pc.list_flatten(
        graph["neighbours"]
    )

    # Beam search runs in single precision, so scale the values to fit the float32 range.
    scales = np.abs(query_matrix).max(axis=1, keepdims=True)
    beams = beam_search(
        (vectors / np.abs(vectors).max()).astype(np.float32),
        edges,
        np.flatnonzero(graph["is_entry"].to_numpy()).astype(np.int32),
        (query_matrix / np.where(scales, scales, 1)).astype(np.float32),
        beam_width,
    )
    # Sum one component at a time so that identical vectors get identical scores in every shard.
    scores = np.zeros(beams.shape)
    for row_components, query_components in zip(
        np.ascontiguousarray(vectors.T), query_matrix.T
    ):
        scores += row_components[beams] * query_components[:, None]
    return _top_k_rows(queries["vec_id"].to_numpy(), graph["vec_ids"], beams, scores, k)


def _top_k_rows(
    query_ids: np.ndarray,
    vec_ids: pa.ChunkedArray,
    beams: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Expand each query's beam nodes to their vector ids and return the top k by score."""
    scores[beams == len(vec_ids)] = -np.inf
    cutoff = np.sort(scores, axis=1)[:, -k, None]
    query_idx, beam_idx = np.nonzero((scores >= cutoff) & (beams != len(vec_ids)))
    id_lists = pc.list_slice(vec_ids.combine_chunks(), 0, k).take(
        beams[query_idx, beam_idx]
    )
    parent_idx = id_lists.value_parent_indices().to_numpy()
    ids = id_lists.flatten().to_numpy()
    query_idx, row_scores = (
        query_idx[parent_idx],
        scores[query_idx, beam_idx][parent_idx],
    )
    order = np.lexsort((ids, -row_scores, query_idx))
    top_idx = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return pa.table(
        [query_ids[query_idx[top_idx]], ids[top_idx], row_scores[top_idx]],
        schema=_CANDIDATES_SCHEMA,
    )
