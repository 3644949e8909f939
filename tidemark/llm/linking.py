"""Find the connected members of each group without materializing all pairs.

Each group is split into task-sized blocks, and its anchor node is replicated to every block. A
task merges the labels of linked members and returns one label per member. Members that reach the
anchor are connected across blocks, so a large cluster of near-duplicates takes linear time. The
remaining unanchored members (flagged ``stray``) are compared with every block in a second pass, so
no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidemark.operators.skew import lookup_join
from tidemark.sources.scratch import materialize

# Given a table of members, builds a predicate that tests which candidate rows link to a given row.
Linker = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEYS = ("group", "block", "probe_block")
_MERGED_LABELS_SCHEMA = "group long, label long, new_label long, stray boolean"


class Links(NamedTuple):
    """``labels`` maps each relabelled ``node`` to the ``label`` of a node it is connected to.
    ``bridges`` holds ``(a, b)`` edges between labels, or is None if no group was split.
    """

    labels: DataFrame
    bridges: DataFrame | None


def link_within_groups(
    members: DataFrame, payload_cols: Sequence[str], linker: Linker, block_weight: int
) -> Links:
    """Connect the ``(group, node, weight, support)`` members that ``linker`` matches.

    The linker receives ``payload_cols``. Each block's weights sum to about ``block_weight``. The
    member with the highest support is the anchor. ``members`` is read several times.
    """
    anchor = max_by("node", struct("support", "node")).alias("anchor")
    group_stats = members.groupBy("group").agg(
        _num_blocks(block_weight).alias("blocks"), anchor
    )
    large_groups = materialize(group_stats.filter("blocks > 1"))
    members = lookup_join(members, large_groups, ["group"], "left")

    hash_block = array(_block_id("node", coalesce("blocks", lit(1))))
    block_ids = when(col("node") == col("anchor"), _all_block_ids("blocks")).otherwise(
        hash_block
    )
    first_pass = members.withColumn("block", explode(block_ids)).selectExpr(
        "*", "0 AS probe_block", "node AS label", "true AS probe", "true AS target"
    )
    labels = materialize(
        _merge_labels(first_pass, payload_cols, linker)
        .filter("label != new_label or stray")
        .select(
            "group",
            col("label").alias("node"),
            col("new_label").alias("label"),
            "stray",
        )
    )
    bridges = None
    if not large_groups.isEmpty():
        labelled = members.filter("blocks > 1").join(labels, ["group", "node"], "left")
        labelled = labelled.withColumn("label", coalesce("label", "node"))
        bridges = _find_bridge_edges(
            materialize(labelled), payload_cols, linker, block_weight
        )
    return Links(labels.filter("node != label").select("node", "label"), bridges)


def _find_bridge_edges(
    members: DataFrame, payload_cols: Sequence[str], linker: Linker, block_weight: int
) -> DataFrame:
    """Find cross-block edges by comparing unanchored members with every block of their group."""
    num_probe_blocks = _num_blocks(block_weight).alias("probe_blocks")
    probe_block_counts = members.filter("stray").groupBy("group").agg(num_probe_blocks)
    members = lookup_join(members, materialize(probe_block_counts), ["group"])
    probes = members.filter("stray").withColumns(
        {
            "probe_block": _block_id("node", "probe_blocks"),
            "block": explode(_all_block_ids("blocks")),
        }
    )
    targets = members.withColumns(
        {
            "probe_block": explode(_all_block_ids("probe_blocks")),
            "block": _block_id("node", "blocks"),
        }
    )
    tiles = probes.withColumn("probe", lit(True)).union(
        targets.withColumn("probe", lit(False))
    )
    merged = _merge_labels(
        tiles.withColumn("target", ~col("probe")), payload_cols, linker
    )
    return (
        merged.filter("label != new_label").select("label", "new_label").toDF("a", "b")
    )


def _num_blocks(block_weight: int) -> Column:
    return least(ceil(F.sum("weight") / block_weight), count("*"))


def _block_id(node_col: str, num_blocks: Column | str) -> Column:
    return pmod(xxhash64(node_col), num_blocks)


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _merge_labels(
    tiles: DataFrame, payload_cols: Sequence[str], linker: Linker
) -> DataFrame:
    """Merge the labels of linked probes and targets within each tile.

    A component takes the anchor's label if it contains it, and its smallest label otherwise.
    """
    anchored = col("label").eqNullSafe(col("anchor")).alias("anchored")
    return (
        tiles.select(*_TILE_KEYS, anchored, "label", "probe", "target", *payload_cols)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, desc("anchored"), "label")
        .mapInArrow(partial(_merge_tiles, linker), _MERGED_LABELS_SCHEMA)
    )


def _merge_tiles(
    linker: Linker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches):
        groups, labels, is_probe, is_target, is_anchored = (
            table[name].to_numpy()
            for name in ("group", "label", "probe", "target", "anchored")
        )
        is_linked = linker(table)
        bounds = _tile_bounds(table)
        # Each row's initial root is the first row in its tile with the same label.
        is_run_start = np.r_[True, labels[1:] != labels[:-1]]
        is_run_start[bounds[:-1]] = True
        roots = np.maximum.accumulate(np.arange(len(table)) * is_run_start)
        for start, stop in pairwise(bounds.tolist()):
            tile_roots = roots[start:stop]
            pending = is_target[start:stop].copy()
            for row in np.flatnonzero(is_probe[start:stop]).tolist():
                pending[row] = False
                candidates = np.flatnonzero(pending & (tile_roots != tile_roots[row]))
                if (
                    candidates.size
                    and (
                        matches := candidates[
                            is_linked(start + row, start + candidates)
                        ]
                    ).size
                ):
                    merge_mask = np.zeros(len(tile_roots), bool)
                    merge_mask[tile_roots[matches] - start] = merge_mask[
                        tile_roots[row] - start
                    ] = True
                    tile_roots[merge_mask[tile_roots - start]] = (
                        start + merge_mask.argmax()
                    )
        has_anchor = np.repeat(is_anchored[bounds[:-1]], np.diff(bounds))
        is_unanchored = has_anchor & ~is_anchored[roots]
        yield pa.record_batch(
            {
                "group": groups,
                "label": labels,
                "new_label": labels[roots],
                "stray": is_unanchored,
            }
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no tile spans two tables."""
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else []), batch]
        )
        last_tile_start = int(_tile_bounds(table)[-2])
        if last_tile_start:
            yield table[:last_tile_start]
        remainder = table[last_tile_start:]
    if remainder:
        yield remainder


def _tile_bounds(table: pa.Table) -> np.ndarray:
    keys = [table[name].to_numpy() for name in _TILE_KEYS]
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.r_[0, np.flatnonzero(key_changed) + 1, len(table)]
