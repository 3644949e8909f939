"""Per-shard ANN graph index: batched greedy insertion, robust pruning and beam search.

Based on Subramanya et al., "DiskANN" (2019). A graph is stored as a padded adjacency list: a matrix
with one row of neighbours per node. Node id ``len(points)`` is the padding sentinel and has its
own row.
"""

from __future__ import annotations

import math

import numpy as np

# Start searches from multiple entry nodes to avoid getting stuck in a dense cluster early on.
ENTRY_NODES = 64
_POINT_BATCH_SIZE = 128
# Fraction of the beam expanded in each search iteration.
_STRIDE = 0.1


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct points and return its edges and entry nodes.

    Every node is reachable from an entry node. Pruning limits a node to ``degree`` edges; between
    prunes it can grow to 1.5 times that many.
    """
    num_points = len(points)
    points = np.r_[points - points.mean(axis=0), np.zeros((1, points.shape[1]))].astype(
        np.float32
    )
    # Add a dimension so that a larger inner product means a smaller Euclidean distance.
    index_vectors = np.c_[points, -(points**2).sum(axis=1) / 2]
    query_vectors = np.c_[points, np.ones(num_points + 1, np.float32)]

    edges = np.full((num_points + 1, degree + degree // 2), num_points, np.int32)
    order = np.random.default_rng(num_points).permutation(num_points).astype(np.int32)
    num_inserted = 1
    while num_inserted < num_points:
        new_nodes = order[
            num_inserted : num_inserted + min(_POINT_BATCH_SIZE, num_inserted // 4 + 1)
        ]
        entry_nodes = order[: min(num_inserted, ENTRY_NODES)]
        nearest = beam_search(
            index_vectors, edges, entry_nodes, query_vectors[new_nodes], beam_width
        )
        # Include the entry nodes to get long-range edges that a local search would miss.
        candidates = np.c_[nearest, np.tile(entry_nodes[:degree], (len(new_nodes), 1))]
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        num_inserted += len(new_nodes)
    return edges, _ensure_reachability(edges, order[:ENTRY_NODES])


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return each query's approximate top ``width`` nodes, by descending inner product."""
    batches = np.array_split(queries, -(-len(queries) // _POINT_BATCH_SIZE))
    return np.concatenate(
        [
            _beam_search_batch(points, edges, entry_nodes, batch, width)
            for batch in batches
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` directionally diverse neighbours from each node's candidates.

    Candidates are selected nearest first, skipping any that are closer to a selected neighbour
    than to the node. Remaining slots are filled under a relaxed rule, which only skips candidates
    that are at least ``alpha`` times closer to a selected neighbour.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    invalid = (candidates == sentinel) | (candidates == nodes[:, None])
    invalid[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    deltas = points[candidates] - points[nodes, None]
    products = deltas @ deltas.transpose(0, 2, 1)
    sq_dists = products.diagonal(axis1=1, axis2=2).copy()

    # Per candidate: (distance to the node / distance to the nearest selected neighbour) squared.
    occlusion = np.where(invalid, np.float32(np.inf), np.float32(0))
    neighbours = np.full((len(nodes), degree), sentinel, np.int32)
    for slot in range(degree):
        eligible = occlusion < 1
        eligible |= (occlusion < alpha**2) & ~eligible.any(axis=1, keepdims=True)
        nearest = np.where(eligible, sq_dists, np.inf).argmin(axis=1)
        neighbours[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], sentinel
        )
        sq_dists_to_nearest = (
            sq_dists + sq_dists[rows, nearest, None] - 2 * products[rows, nearest]
        )
        occlusion = np.maximum(
            occlusion, sq_dists / sq_dists_to_nearest.clip(min=1e-30)
        )
        occlusion[rows, nearest] = np.inf
    return neighbours


def _beam_search_batch(
    points: np.ndarray,
    edges: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    sentinel = len(edges) - 1
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), sentinel + 1), bool)
    seen[:, sentinel] = True
    beam = np.full((len(queries), width), sentinel, np.int32)
    scores = np.full(beam.shape, -np.inf, np.float32)
    pending = np.zeros(beam.shape, bool)
    candidates = np.tile(entry_nodes, (len(queries), 1))
    while True:
        candidates = np.sort(candidates, axis=1)
        is_new = ~seen[rows, candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        candidates = np.sort(np.where(is_new, candidates, sentinel), axis=1)[
            :, : is_new.sum(axis=1).max()
        ]
        seen[rows, candidates] = True
        is_new = candidates != sentinel
        products = (points.take(candidates, axis=0) @ queries[:, :, None])[:, :, 0]
        scores = np.hstack([scores, np.where(is_new, products, -np.inf)])
        best = rows, np.argsort(-scores, axis=1)[:, :width]
        beam = np.hstack([beam, candidates])[best]
        pending = np.hstack([pending, is_new])[best]
        scores = scores[best]
        if not pending.any():
            return beam
        to_expand = (
            rows,
            np.argsort(~pending, axis=1, kind="stable")[
                :, : math.ceil(_STRIDE * width)
            ],
        )
        candidates = edges[
            np.where(pending[to_expand], beam[to_expand], sentinel)
        ].reshape(len(queries), -1)
        pending[to_expand] = False


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add reverse edges for the new nodes in place, pruning any adjacency list that overflows."""
    sentinel = len(edges) - 1
    capacity = edges.shape[1]
    sources, slots = np.nonzero(edges[new_nodes] != sentinel)
    targets = edges[new_nodes[sources], slots]
    target_order = np.argsort(targets, kind="stable")
    nodes, counts = np.unique(targets, return_counts=True)
    incoming = np.full((len(nodes), counts.max()), sentinel, np.int32)
    incoming[np.arange(counts.max()) < counts[:, None]] = new_nodes[
        sources[target_order]
    ]

    merged = np.sort(np.hstack([edges[nodes], incoming]), axis=1)
    edges[nodes] = merged[:, :capacity]
    overflow_rows = np.flatnonzero(merged[:, capacity] != sentinel)
    for start in range(0, len(overflow_rows), _POINT_BATCH_SIZE):
        batch = overflow_rows[start : start + _POINT_BATCH_SIZE]
        neighbours = robust_prune(points, nodes[batch], merged[batch], degree, alpha)
        edges[nodes[batch], :degree], edges[nodes[batch], degree:] = (
            neighbours,
            sentinel,
        )


def _ensure_reachability(edges: np.ndarray, entry_nodes: np.ndarray) -> np.ndarray:
    """Return the entry nodes, adding one for each subgraph that pruning left unreachable."""
    visited = np.zeros(len(edges), bool)
    visited[-1] = True
    frontier = entry_nodes
    while frontier.size:
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
        if not frontier.size:
            frontier = np.flatnonzero(~visited)[:1]
            entry_nodes = np.r_[entry_nodes, frontier]
    return entry_nodes
