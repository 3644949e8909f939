"""Near-duplicate detection with b-bit MinHash, verifying every link on the full shingle sets.

1. Sketch each text and collapse texts with identical shingle sets into one node.
2. Estimate the similarity of nodes that share an LSH band from their signatures, and cluster the
   candidate near-duplicates.
3. Recompute shingles for the clustered nodes only. Each set is shuffled once, to its cluster, where
   the links are verified by exact Jaccard similarity.

Neither comparison step materializes pairs, and both split large groups into blocks: see ``linking``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tidemark.llm.linking import link_within_groups
from tidemark.llm.minhash import SKETCH_SCHEMA, MinHash
from tidemark.llm.texts import map_texts
from tidemark.operators.graphs import connected_components
from tidemark.operators.skew import broadcast_if_small, lookup_join, salted_join
from tidemark.sources.scratch import materialize

BLOCK_SIGNATURES = 4_096
BLOCK_SHINGLES = 1_000_000
# Minimum weight of a shingle set, which bounds the number of short texts in a block.
_MIN_WEIGHT = 250


def find_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the row's connected component, with nulls sorted last.
    A text that is null or has no words is never linked. Duplicate rows are all returned, and rows
    with the same id but different text are distinct documents. Other columns are ignored.
    """
    return _assign_representatives(documents, method).select(
        "document.doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each group of near-duplicates.

    If several rows share that id and text, only one is kept. Rows without words are all kept.
    """
    grouped = _assign_representatives(documents, method).filter("in_group")
    duplicate_keys = materialize(
        grouped.groupBy("document", (col("document") == col("leader")).alias("leads"))
        .count()
        .filter("not leads or count > 1")
        .select("document.doc_id", "document.text_hash", "leads")
    )
    join_condition = _document_join_condition(documents, duplicate_keys)
    deduplicated = documents.join(
        broadcast_if_small(duplicate_keys), join_condition, "left_anti"
    )
    representative_keys = duplicate_keys.filter("leads")
    if representative_keys.isEmpty():
        return deduplicated
    representatives = documents.join(
        broadcast_if_small(representative_keys), join_condition, "left_semi"
    )
    return deduplicated.union(representatives.dropDuplicates(["doc_id", "text"]))


def _document_join_condition(documents: DataFrame, keys: DataFrame) -> Column:
    same_text = xxhash64(documents["text"]) == keys["text_hash"]
    return documents["doc_id"].eqNullSafe(keys["doc_id"]) & same_text


def _assign_representatives(documents: DataFrame, method: MinHash) -> DataFrame:
    """Assign each row the representative of its near-duplicate group.

    Returns the ``document`` key, ``n_shingles``, ``in_group`` and the representative as ``leader``.
    """
    documents = documents.select("doc_id", "text")
    key_cols = (
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    sketch = map_texts("text", lambda: method.sketch, SKETCH_SCHEMA)
    sketched = documents.select(
        struct(*key_cols).alias("document"), sketch.alias("sketch")
    )
    sketches = materialize(sketched.select("document", "sketch.*"))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "signature", "buckets")
        .agg(F.min("document").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = _find_lsh_candidates(nodes)
    clustered = _cluster_by_estimate(candidates, method)
    verified = _verify_candidates(documents, clustered, method)

    representatives = verified.groupBy("label").agg(F.min("first").alias("leader"))
    node_representatives = salted_join(verified, representatives, ["label"]).select(
        "node", "leader"
    )
    groups = materialize(
        nodes.join(node_representatives, "node", "left")
        .filter("copies > 1 or leader is not null")
        .select("fingerprint", coalesce("leader", "first").alias("leader"))
    )
    fingerprints = sketches.select("document", "n_shingles", "fingerprint")
    return lookup_join(fingerprints, groups, ["fingerprint"], "left").select(
        "document",
        "n_shingles",
        isnotnull("leader").alias("in_group"),
        coalesce("leader", "document").alias("leader"),
    )


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket with another, keeping only the shared ``buckets``.

    ``support`` is the total size of those buckets. It is highest for the text that the others are
    variants of.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    collisions = (
        lookup_join(node_buckets, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("support"))
    )
    return materialize(
        nodes.drop("fingerprint", "buckets", "copies").join(collisions, "node")
    )


def _cluster_by_estimate(candidates: DataFrame, method: MinHash) -> DataFrame:
    """Assign candidates a cluster ``group`` by estimated similarity, dropping unmatched ones."""
    members = candidates.selectExpr(
        "explode(buckets) AS group", "node", "1 AS weight", "support", "signature"
    )
    linker = partial(_estimated_jaccard_linker, method)
    links = link_within_groups(members, ["signature"], linker, BLOCK_SIGNATURES)
    edges = links.labels.toDF("a", "b")
    clusters = connected_components(
        edges if links.bridges is None else edges.union(links.bridges)
    )
    clustered = candidates.drop("buckets").join(clusters, "node")
    return materialize(clustered.withColumnRenamed("component", "group"))


def _verify_candidates(
    documents: DataFrame, clustered: DataFrame, method: MinHash
) -> DataFrame:
    """Return each clustered ``node`` with its ``first`` document and exact component ``label``."""

    def pack_shingles(texts: list[str]) -> pa.Array:
        return pa.array(
            [method.shingles(text).tobytes() for text in texts], pa.binary()
        )

    doc_keys = clustered.select("node", "first.doc_id", "first.text_hash")
    texts = documents.join(
        broadcast_if_small(doc_keys), _document_join_condition(documents, doc_keys)
    )
    shingles = map_texts("text", lambda: pack_shingles, "binary")
    shingle_sets = texts.select("node", shingles.alias("shingles")).dropDuplicates(
        ["node"]
    )
    weight = greatest("n_shingles", lit(_MIN_WEIGHT))
    members = materialize(
        clustered.withColumn("weight", weight).join(shingle_sets, "node")
    )

    payload_cols = ["node", "signature", "shingles"]
    links = link_within_groups(
        members, payload_cols, partial(_exact_jaccard_linker, method), BLOCK_SHINGLES
    )
    labelled = clustered.join(links.labels, "node", "left").select(
        "node", "first", coalesce("label", "node").alias("label")
    )
    if links.bridges is not None:
        components = connected_components(links.bridges).withColumnRenamed(
            "node", "label"
        )
        labelled = labelled.join(materialize(components), "label", "left").select(
            "node", "first", coalesce("component", "label").alias("label")
        )
    return materialize(labelled)


def _estimated_jaccard_linker(
    method: MinHash, members: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    packed = b"".join(members["signature"].to_pylist())
    signatures = np.frombuffer(packed, np.uint64).reshape(len(members), -1)
    cutoff = method.least_estimate()
    return (
        lambda row, candidates: method.estimate(signatures[row], signatures[candidates])
        >= cutoff
    )


def _exact_jaccard_linker(
    method: MinHash, members: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    passes_estimate = _estimated_jaccard_linker(method, members)
    shingle_sets = [
        np.frombuffer(packed.as_buffer(), np.uint64) for packed in members["shingles"]
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    max_overlap = sizes - _count_exclusive_shingles(
        shingle_sets, members["node"].to_numpy()
    )

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= method.percent * (
            sizes[row] + sizes[candidates] - overlap
        )

    def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
        mask = meets_threshold(
            np.minimum(max_overlap[row], max_overlap[candidates]), row, candidates
        )
        mask[mask] = passes_estimate(row, candidates[mask])
        overlap = [
            _intersection_size(shingle_sets[row], shingle_sets[other])
            for other in candidates[mask]
        ]
        mask[mask] = meets_threshold(np.array(overlap), row, candidates[mask])
        return mask

    return is_linked


def _intersection_size(own: np.ndarray, other: np.ndarray) -> int:
    return np.count_nonzero(own.take(own.searchsorted(other), mode="clip") == other)


def _count_exclusive_shingles(
    shingle_sets: list[np.ndarray], nodes: np.ndarray
) -> np.ndarray:
    """Count the shingles in each set that occur in no other node in ``nodes``.

    This gives an upper bound on intersection sizes, which avoids comparing texts generated from the
    same long template.
    """
    _, rows, row_to_node = np.unique(nodes, return_index=True, return_inverse=True)
    shingles, frequencies = np.unique(
        np.concatenate([shingle_sets[row] for row in rows]), return_counts=True
    )
    exclusive = shingles[frequencies == 1]
    counts = [
        _intersection_size(exclusive, shingle_sets[row]) if exclusive.size else 0
        for row in rows
    ]
    return np.array(counts)[row_to_node]
