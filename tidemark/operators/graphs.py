"""Root resolution and connected components in a logarithmic number of iterations.

Each iteration is written to shared storage, so losing an executor costs at most that iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import checkpoint, materialize

_JUMPS_PER_PASS = 3


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to ``(node, parent)`` edges that have one row per node.

    Both are null if the path leads into a cycle. Uses pointer jumping: each node adopts the pointer
    of its furthest known ancestor. If an iteration resolves no node, all the rest lead into cycles.
    """
    pending = materialize(
        edges.select(
            "node",
            "parent",
            col("parent").alias("root"),
            lit(1).cast("bigint").alias("depth"),
            lit(False).alias("arrived"),
        )
    )
    resolved: list[DataFrame] = []
    while True:
        pointers = reduce(DataFrame.unionByName, resolved, pending).select(
            col("node").alias("root"), struct("root", "depth", "arrived").alias("ahead")
        )
        for _ in range(_JUMPS_PER_PASS):
            pending = pending.join(pointers, "root", "left").select(
                "node",
                "parent",
                coalesce("ahead.root", "root").alias("root"),
                (col("depth") + coalesce("ahead.depth", lit(0))).alias("depth"),
                coalesce("ahead.arrived", lit(True)).alias("arrived"),
            )
        updated = materialize(pending)
        node_count, resolved_count = updated.agg(
            count("*"), count_if("arrived")
        ).first()
        resolved.append(updated.filter("arrived"))
        pending = updated.filter("not arrived")
        if resolved_count in (0, node_count):
            break
    return reduce(DataFrame.unionByName, resolved, pending).select(
        "node",
        "parent",
        *[when(col("arrived"), col(c)).alias(c) for c in ("root", "depth")],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(a, b)`` edges with the minimum node of its ``component``.

    Each iteration contracts every node into a nearby one with a lower hash and drops the resulting
    self-loops, so the graph shrinks by a constant factor for any topology (Bögeholz et al.,
    "In-database Connected Component Analysis", 2020).
    """
    edges = _symmetrize_edges(edges)
    assignments = edges.select(
        col("a").alias("node"), col("a").alias("label")
    ).distinct()
    while not edges.isEmpty():
        labels = _propagate_min_labels(edges)
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, labels)
        edges = _symmetrize_edges(edges)
        assignments = _relabel(assignments, "label", labels)
    assignments = checkpoint(assignments)
    components = assignments.groupBy("label").agg(F.min("node").alias("component"))
    return salted_join(assignments, components, ["label"]).drop("label")


def cluster_by_shared_tokens(member_tokens: DataFrame) -> DataFrame:
    """Cluster ``(member, token)`` rows by shared tokens, using the minimum member as cluster id.

    Members sharing a token are linked to its minimum member (the anchor), never pairwise. Only
    members that bridge two anchors enter the iterative step. Unlinked members are omitted.
    """
    member_tokens = materialize(member_tokens.select("member", "token"))
    anchors = (
        member_tokens.groupBy("token")
        .agg(F.min("member").alias("anchor"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = materialize(
        salted_join(member_tokens, anchors, ["token"]).select("member", "anchor")
    )
    min_anchors = edges.groupBy("member").agg(F.min("anchor").alias("node"))
    bridges = (
        salted_join(edges, min_anchors, ["member"])
        .select("anchor", "node")
        .toDF("a", "b")
    )
    return min_anchors.join(connected_components(bridges), "node", "left").select(
        "member", coalesce("component", "node").alias("cluster")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse = struct(col("b").alias("a"), col("a").alias("b"))
    non_loops = edges.filter(col("a") != col("b"))
    return materialize(
        non_loops.select(inline(array(struct("a", "b"), reverse))).distinct()
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each node with the lowest-hash node on a short walk along lowest-hash neighbours."""

    def hash_rank(endpoint: str) -> Column:
        return struct(xxhash64(endpoint).alias("rank"), col(endpoint).alias("node"))

    next_hops = checkpoint(edges.groupBy("a").agg(F.min(hash_rank("b")).alias("next")))
    walks = next_hops.select(
        col("a").alias("node"), hash_rank("a").alias("best"), "next"
    )
    for _ in range(_JUMPS_PER_PASS):
        min_rank = least("best", "next").alias("best")
        walks = walks.select("node", min_rank, col("next.node").alias("a")).join(
            next_hops, "a"
        )
    return checkpoint(
        walks.select("node", least("best", "next")["node"].alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
