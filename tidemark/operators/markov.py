"""Absorption probabilities of a Markov chain built from observed transitions.

The chain is solved exactly by state elimination: a transition into an eliminated state is replaced
by that state's outgoing transitions. Each iteration eliminates every state with a lower in-degree
than all its neighbours, so a long tail of rare states is removed at once and adds few transitions.
Unlike power iteration, this does not slow down when walks stay in cycles for a long time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, xxhash64

from tidemark.sources.scratch import materialize


def absorption_probabilities(
    edges: DataFrame, target: str, sinks: Sequence[str]
) -> DataFrame:
    """Return each ``state`` with a nonzero ``chance`` of reaching ``target`` before any sink.

    ``edges`` has one row per ``state`` and ``next_state``; ``share`` is the transition probability.
    """
    edges = _remove_self_loops(
        materialize(edges.filter(~col("state").isin(target, *sinks)))
    )
    # A null next state means the target is never reached.
    while not (unresolved := edges.filter(col("next_state") != target)).isEmpty():
        edges = _remove_self_loops(
            _eliminate_states(edges, _select_independent_states(unresolved))
        )
    target_df = edges.sparkSession.range(1, numPartitions=1).select(
        lit(target), lit(1.0)
    )
    probabilities = edges.filter(col("next_state") == target).select("state", "share")
    return probabilities.union(target_df).toDF("state", "chance")


def _select_independent_states(edges: DataFrame) -> DataFrame:
    """Select an independent set (no two adjacent) of states that have incoming transitions."""
    cost = struct(count("*"), xxhash64("next_state"), col("next_state").alias("state"))
    costs = edges.groupBy("next_state").agg(cost.alias("cost"))
    neighbours = edges.join(costs, "next_state").join(
        costs.toDF("state", "own_cost"), "state"
    )
    deferred = neighbours.select(
        greatest("cost", "own_cost")["state"].alias("next_state")
    )
    return costs.join(deferred, "next_state", "left_anti").select("cost.state")


def _eliminate_states(edges: DataFrame, states: DataFrame) -> DataFrame:
    """Redirect transitions into ``states`` to their successors, or to null if they have none."""
    outgoing = states.join(edges, "state", "left").select(
        col("state").alias("next_state"),
        col("next_state").alias("beyond"),
        coalesce("share", lit(1.0)).alias("factor"),
    )
    return edges.join(outgoing, "next_state", "left").selectExpr(
        "state",
        "if(factor IS NULL, next_state, beyond) AS next_state",
        "share * coalesce(factor, 1) AS share",
    )


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay absorption, then merge parallel edges and renormalize."""
    outgoing = edges.filter("NOT state <=> next_state AND share > 0")
    merged = outgoing.groupBy("state", "next_state").agg(F.sum("share").alias("share"))
    totals = merged.groupBy("state").agg(F.sum("share").alias("total"))
    probability = (col("share") / col("total")).alias("share")
    return materialize(
        merged.join(totals, "state").select("state", "next_state", probability)
    )
