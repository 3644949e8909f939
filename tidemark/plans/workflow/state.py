"""Resolve mapping states against the workflow model of nodes, stages and workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tidemark.operators.reshape import flag_keys, max_per_key
from tidemark.operators.skew import multiway_salted_join
from tidemark.plans.workflow.history import (
    TypeIds,
    get_mapping_entries,
    parse_status,
    get_status_entries,
)
from tidemark.sources.tables import Tables

WORKFLOW_TABLES = ("mapping_details", "workflow_status", "object_history", "code_lists")


def resolve_nodes(code_lists: DataFrame) -> DataFrame:
    """Join each node to its stage and workflow, returning ``(wfn_id, wfs_id, wf_id)`` rows."""
    nodes, stages, workflows = _model(code_lists)
    return nodes.join(stages, "wfs_id").join(workflows, "wf_id")


def summarise_mapping_states(
    tables: Tables, type_ids: TypeIds, *extra_dfs: DataFrame
) -> DataFrame:
    """Return the ``known`` flag, the state and the maximum of each extra column per ``map_id``.

    A known mapping assigned to a node with a valid stage and workflow gets the ``history_seq`` and
    status (as ``workflow_state``) of its latest status change. Otherwise both columns are null.
    """
    assignments = _get_node_assignments(tables, type_ids.mapping)
    assignments = assignments.join(
        resolve_nodes(tables["code_lists"]), "wfn_id", "left_semi"
    )
    entry_struct = struct("history_seq", "historydesc").alias("last")
    merged = max_per_key(
        "map_id",
        flag_keys(tables["mapping_details"], "map_id", "known"),
        flag_keys(assignments, "map_id", "placed"),
        get_status_entries(tables["object_history"], type_ids).select(
            "map_id", entry_struct
        ),
        *extra_dfs,
    )
    masked = merged.withColumn("last", when(col("known") & col("placed"), col("last")))
    states = parse_status(masked.select("*", "last.*").drop("last", "placed"))
    return states.withColumnRenamed("status", "workflow_state")


def get_current_states(tables: Tables, type_ids: TypeIds) -> DataFrame:
    """Return the state of each mapping that has one, or null if its payload cannot be parsed."""
    states = summarise_mapping_states(tables, type_ids).filter(isnotnull("history_seq"))
    return states.select("map_id", "history_seq", "workflow_state")


def enrich_audit_entries(tables: Tables, mapping_type_id: int | None) -> DataFrame:
    """Join each audit entry to every saved version and node assignment of its mapping."""
    assignments = _get_node_assignments(tables, mapping_type_id).join(
        resolve_nodes(tables["code_lists"]), "wfn_id"
    )
    versions = tables["mapping_details"].select("map_id", "detail_seq")
    entries = get_mapping_entries(tables["object_history"], mapping_type_id)
    entries = entries.select("map_id", "history_seq", "historytypeid")
    return multiway_salted_join([versions, assignments, entries], ["map_id"]).select(
        "map_id",
        "detail_seq",
        "history_seq",
        "historytypeid",
        "wfn_id",
        "wfs_id",
        "wf_id",
    )


def find_orphaned_node_assignments(
    tables: Tables, mapping_type_id: int | None
) -> DataFrame:
    """Find node assignments with broken references and report the first missing one for each."""
    nodes, stages, workflows = _model(tables["code_lists"])
    node_flags = (
        nodes.join(stages.withColumn("stage", lit(True)), "wfs_id", "left")
        .join(workflows.withColumn("workflow", lit(True)), "wf_id", "left")
        .groupBy("wfn_id")
        .agg(
            lit(True).alias("node"),
            bool_or("stage").alias("stage"),
            bool_or(col("stage") & col("workflow")).alias("workflow"),
        )
    )
    mappings = flag_keys(tables["mapping_details"], "map_id", "mapping").distinct()
    references = ("mapping", "node", "stage", "workflow")
    problem = coalesce(*[when(isnull(ref), f"no {ref}") for ref in references])
    return (
        _get_node_assignments(tables, mapping_type_id)
        .groupBy("map_id", "wfn_id")
        .agg(count("*").alias("row_count"))
        .join(mappings, "map_id", "left")
        .join(node_flags, "wfn_id", "left")
        .select(
            col("map_id").alias("object_id"),
            "wfn_id",
            problem.alias("problem"),
            "row_count",
        )
        .filter(isnotnull("problem"))
    )


def _get_node_assignments(tables: Tables, mapping_type_id: int | None) -> DataFrame:
    assignments = tables["workflow_status"].filter(
        col("object_type_id") == mapping_type_id
    )
    return assignments.select(col("object_id").alias("map_id"), "wfn_id")


def _model(code_lists: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the nodes, stages and workflows. ``node_id`` is a node's foreign key to its stage."""

    def get_code_list(name: str) -> DataFrame:
        return code_lists.filter(col("list_name") == name)

    return (
        get_code_list("workflow_node").select(
            "wfn_id", col("node_id").alias("wfs_id"), "wf_id"
        ),
        get_code_list("workflow_stage").select("wfs_id"),
        get_code_list("workflow").select("wf_id"),
    )
