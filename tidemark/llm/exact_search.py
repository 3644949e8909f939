"""Exact top-k by integer inner product, as a Voronoi kNN join.

After Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Vectors
are put on a sphere, where the largest product is the smallest distance, and each falls in the cell
of its nearest pivot.

- A cell's summary is the radius around its pivot that holds enough rows to answer a query.
- So all answers of query q lie within bound(q), the least of distance(q, pivot) + radius.
- So all answers of a cell's queries lie within its reach, the greatest of distance(q, its pivot) +
  bound(q), and a row is sent only to the groups of cells that reach it.

Clustered vectors are hardly replicated. Vectors without structure go to every group, and the join
becomes a comparison of all blocks, which no exact method avoids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.vectors import (
    as_matrix,
    top_k_per_query,
    assign_block,
    explode_blocks,
    is_finite,
    deduplicate_vectors,
)
from tidemark.sources.scratch import materialize

# Bounds everything that is collected or broadcast: pivots, summaries and group sizes.
MAX_PIVOTS = 4_096
MIN_GROUPS = 8
BLOCK_ROWS = 16_384

# Widens every reach by far more than distances on the unit sphere can be off through rounding.
_ROUNDING_TOLERANCE = 1e-5
_BATCH_ROWS = 256
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True, eq=False)
class VoronoiDiagram:
    """The pivots on the sphere, and the scale that puts rows on it."""

    pivots: np.ndarray
    greatest_norm: float

    def row_distances(self, vectors: pa.Array) -> np.ndarray:
        return self.distances(
            _project_to_sphere(self._matrix(vectors), self.greatest_norm)
        )

    def query_distances(self, vectors: pa.Array) -> np.ndarray:
        """A query's length does not change its ranking. A zero query stays at the centre."""
        queries = self._matrix(vectors)
        norms = np.linalg.norm(queries, axis=1, keepdims=True).clip(min=1)
        return self.distances(np.c_[queries / norms, np.zeros(len(queries))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        squared = (
            (points**2).sum(axis=1, keepdims=True) + 1 - 2 * points @ self.pivots.T
        )
        return np.sqrt(squared.clip(min=0))

    def _matrix(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, self.pivots.shape[1] - 1).astype(np.float64)


def quantize(embedding: Column | str, scale: float) -> Column:
    """Each component as ``floor(scale * x)``; null unless all of them are finite."""
    integers = transform(embedding, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(embedding), integers)


def exact_top_k(
    queries: DataFrame, rows: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Each query's k highest inner products: ``(query_id, rank, vec_id, score)``.

    Both sides are ``(vec_id, embedding)`` with integer components; other columns are ignored. The
    row with the query's own id is no candidate. Ties go to the smaller id, and a query with fewer
    candidates gets them all. A shorter vector is padded with zeros. A repeated id counts once, with
    its greatest vector. A row takes no part if its id, vector or a component is null, or if its
    product with itself would not fit a long.
    """
    usable = _squared_norm() < 2.0**63
    queries, rows = (
        materialize(deduplicate_vectors(side, usable)) for side in (queries, rows)
    )
    if queries.isEmpty() or rows.isEmpty():
        return top_k_per_query(
            rows.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA), k
        )

    # One more than k, since the query's own row may be among the best.
    queries, rows = route_to_groups(queries, rows, k + 1, block_rows)
    query_blocks, row_blocks = (
        side.groupBy("group").agg(ceil(F.count("*") / block_rows).alias(name))
        for side, name in ((queries, "query_blocks"), (rows, "row_blocks"))
    )
    plan = broadcast(materialize(query_blocks.join(row_blocks, "group")))
    asking = _group_by_tile(
        queries.join(plan, "group"), own="query_block", other="row_block"
    )
    offered = _group_by_tile(
        rows.join(plan, "group"), own="row_block", other="query_block"
    )
    found = asking.cogroup(offered).applyInArrow(
        lambda a, b: _search_tile(a, b, k + 1), _CANDIDATES_SCHEMA
    )
    return top_k_per_query(found, k)


def route_to_groups(
    queries: DataFrame, rows: DataFrame, answers: int, group_queries: int
) -> tuple[DataFrame, DataFrame]:
    """Give each query its ``group``, and each row one copy per group that may need it."""
    diagram = _choose_pivots(rows)
    locate = partial(
        _assign_cells_and_bounds, diagram, _compute_cell_radii(rows, diagram, answers)
    )
    located = materialize(
        _add_vector_columns(queries, locate, "cell long, reach double")
    )
    summary = F.count("*").alias("queries"), F.max("reach").alias("reach")
    cells = located.groupBy("cell").agg(*summary).toArrow().sort_by("cell")
    cells = cells.take(
        _nearest_neighbour_order(diagram.pivots[cells["cell"].to_numpy()])
    )
    numbers, counts, reaches = (
        cells[name].to_numpy() for name in ("cell", "queries", "reach")
    )
    groups = (counts.cumsum() - counts) // min(
        group_queries, math.ceil(counts.sum() / MIN_GROUPS)
    )

    def groups_in_reach(vectors: pa.Array) -> list[pa.Array]:
        reached = (
            diagram.row_distances(vectors)[:, numbers] <= reaches + _ROUNDING_TOLERANCE
        )
        names, first_cells = np.unique(groups, return_index=True)
        row, group = np.nonzero(np.logical_or.reduceat(reached, first_cells, axis=1))
        starts = np.searchsorted(row, np.arange(len(vectors) + 1))
        return [pa.ListArray.from_arrays(starts, names[group])]

    homes = rows.sparkSession.createDataFrame(
        pa.table({"cell": numbers, "group": groups})
    )
    routed = materialize(
        _add_vector_columns(rows, groups_in_reach, "groups array<long>")
    )
    return (
        located.join(broadcast(homes), "cell").select("vec_id", "embedding", "group"),
        routed.select("vec_id", "embedding", explode("groups").alias("group")),
    )


def _project_to_sphere(vectors: np.ndarray, greatest_norm: float) -> np.ndarray:
    """Scale vectors into the unit ball and add the component that brings each to its surface.

    For a query with 0 in that component, the nearest point then has the largest inner product.
    """
    scaled = vectors / (greatest_norm or 1.0)
    return np.c_[scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))]


def _squared_norm() -> Column:
    return aggregate(
        "embedding", lit(0.0), lambda total, x: total + x.cast("double") * x
    )


def _choose_pivots(rows: DataFrame) -> VoronoiDiagram:
    """As many rows as the root of their number, picked by a hash of the id."""
    count, width, squared = rows.agg(
        F.count("*"), F.max(size("embedding")), F.max(_squared_norm())
    ).first()
    wanted = min(MAX_PIVOTS, math.isqrt(count))
    ticket = pmod(xxhash64("vec_id"), lit(count))
    # Drawing ample lots first keeps each task from sending as many rows as there are pivots.
    chosen = (
        rows.filter(ticket < 2 * wanted + 50)
        .orderBy(ticket, "vec_id")
        .limit(wanted)
        .toArrow()
    )
    greatest_norm = math.sqrt(squared)
    return VoronoiDiagram(
        _project_to_sphere(as_matrix(chosen["embedding"], width), greatest_norm),
        greatest_norm,
    )


def _compute_cell_radii(
    rows: DataFrame, diagram: VoronoiDiagram, answers: int
) -> np.ndarray:
    """Per cell, the distance from its pivot within which so many of its rows lie, or infinity."""

    def nearest_pivot(vectors: pa.Array) -> list[np.ndarray]:
        distances = diagram.row_distances(vectors)
        return [distances.argmin(axis=1), distances.min(axis=1)]

    # The limit on the rank is applied before the shuffle too, so a crowded cell sends few rows.
    outwards = Window.partitionBy("cell").orderBy("distance")
    summaries = (
        _add_vector_columns(rows, nearest_pivot, "cell long, distance double")
        .select("cell", "distance", row_number().over(outwards).alias("rank"))
        .filter(col("rank") == answers)
        .toArrow()
    )
    radii = np.full(len(diagram.pivots), np.inf)
    radii[summaries["cell"].to_numpy()] = summaries["distance"].to_numpy()
    return radii


def _assign_cells_and_bounds(
    diagram: VoronoiDiagram, radii: np.ndarray, vectors: pa.Array
) -> list[np.ndarray]:
    distances = diagram.query_distances(vectors)
    return [
        distances.argmin(axis=1),
        distances.min(axis=1) + (distances + radii).min(axis=1),
    ]


def _nearest_neighbour_order(pivots: np.ndarray) -> list[int]:
    """An order that always moves on to the nearest pivot left, so that a run of it is compact."""
    left, order = np.ones(len(pivots), bool), [0]
    for _ in range(len(pivots) - 1):
        left[order[-1]] = False
        order.append(int(np.where(left, pivots @ pivots[order[-1]], -np.inf).argmax()))
    return order


def _add_vector_columns(
    rows: DataFrame, compute: Callable[[pa.Array], list], columns: str
) -> DataFrame:
    """Add the columns that a function computes from a few vectors at a time."""
    rows = rows.select("vec_id", col("embedding").cast("array<long>"))
    names = [*rows.columns, *(column.split()[0] for column in columns.split(","))]

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                part = batch.slice(start, _BATCH_ROWS)
                yield pa.record_batch(
                    [*part.columns, *compute(part["embedding"])], names
                )

    return rows.mapInArrow(annotate, f"vec_id long, embedding array<long>, {columns}")


def _group_by_tile(side: DataFrame, own: str, other: str) -> GroupedData:
    """Put each row in one block of its own side, against every block of the other."""
    blocks = {
        own: assign_block(col(f"{own}s")),
        other: explode_blocks(col(f"{other}s")),
    }
    tile = ("group", "query_block", "row_block")
    return side.withColumns(blocks).select(*tile, "vec_id", "embedding").groupBy(*tile)


def _search_tile(queries: pa.Table, rows: pa.Table, answers: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    candidates = as_matrix(rows["embedding"])
    asking = as_matrix(queries["embedding"], candidates.shape[1])
    # Doubles multiply much faster than integers, and are as exact while every sum is below 2**53.
    if (
        math.prod(
            np.linalg.norm(m, axis=1).max(initial=0) for m in (asking, candidates)
        )
        < 2**52
    ):
        asking, candidates = asking.astype(np.float64), candidates.astype(np.float64)

    answers = min(answers, len(rows))
    found = [np.empty((3, 0), np.int64)]
    for start in range(0, len(asking) if answers else 0, _BATCH_ROWS):
        scores = asking[start : start + _BATCH_ROWS] @ candidates.T
        last = np.partition(scores, -answers, axis=1)[:, -answers, None]
        above, tied = scores > last, scores == last
        places = answers - above.sum(axis=1, keepdims=True)
        query, row = np.nonzero(
            above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= places)
        )
        found.append(
            [
                query_ids[start + query],
                row_ids[row],
                scores[query, row].astype(np.int64),
            ]
        )
    return pa.table(list(np.hstack(found)), ["query_id", "vec_id", "score"])
