"""Standard catalogue of per-mapping queries, in SQL portable across Spark and databases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.plans.workflow.history import lookup_mapping_type_id
from tidemark.sources.database import EntityQuery

_QUERIES = {
    "nodes": EntityQuery(
        "SELECT wfn_id FROM workflow_status WHERE object_id = ? AND object_type_id = {type}",
        "wfn_id bigint",
    ),
    "last_entry": EntityQuery(
        """SELECT history_seq, createdon
           FROM object_history
           JOIN (SELECT max(history_seq) AS last_seq FROM object_history
                 WHERE objectid = ? AND objecttypeid = {type}) newest ON history_seq = last_seq
           WHERE objectid = ? AND objecttypeid = {type}""",
        "history_seq bigint, createdon timestamp_ntz",
    ),
    "entries": EntityQuery(
        """SELECT count(*) AS entry_count FROM object_history
           WHERE objectid = ? AND objecttypeid = {type}""",
        "entry_count bigint",
    ),
}


def build_mapping_catalogue(code_lists: DataFrame) -> dict[str, EntityQuery]:
    """Build the queries for a mapping's nodes, latest audit entry and entry count.

    Fails if the mapping type resolves to more than one ID.
    """
    type_id = lookup_mapping_type_id(code_lists)
    type_literal = "NULL" if type_id is None else type_id
    return {
        name: EntityQuery(query.text.format(type=type_literal), query.columns)
        for name, query in _QUERIES.items()
    }
