"""Extract mapping audit entries and status changes from the object history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    instr,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from tidemark.functions.parsing import extract_json_string
from tidemark.functions.text import sql_substring
from tidemark.operators.lookups import collect_scalars
from tidemark.operators.versions import get_latest_per_key

# Type names in the code lists, and JSON keys in the status change payload.
MAPPING_TYPE = "MM_MAPPING"
STATUS_CHANGE_TYPE = "STATUSCHANGE"
STATUS_KEY = "toStatus"
NODE_KEY = "fromNode"
USER_KEY = "user"

IN_REVIEW = "In Review"
REWORK = "Rework"
APPROVED = "Approved"
PUBLISHED, WITHDRAWN = "Published", "Withdrawn"


@dataclass(frozen=True)
class TypeIds:
    """Type ids that identify mappings and status changes. ``None`` matches no rows."""

    mapping: int | None
    status_change: int | None


def lookup_type_ids(code_lists: DataFrame) -> TypeIds:
    """Look up both type ids by name. Fails if a name maps to multiple ids."""
    id_exprs = {
        MAPPING_TYPE: _mapping_type_id_expr(),
        STATUS_CHANGE_TYPE: _status_change_id_expr(),
    }
    return TypeIds(*collect_scalars(code_lists, id_exprs))


def lookup_mapping_type_id(code_lists: DataFrame) -> int | None:
    """Look up only the mapping object type id. Fails if there are multiple ids."""
    return collect_scalars(code_lists, {MAPPING_TYPE: _mapping_type_id_expr()})[0]


def get_mapping_entries(
    object_history: DataFrame, mapping_type_id: int | None
) -> DataFrame:
    """Return the audit entries for mappings, with ``objectid`` renamed to ``map_id``."""
    is_mapping = (col("objecttypeid") == mapping_type_id) & isnotnull("objectid")
    return object_history.filter(is_mapping).withColumnRenamed("objectid", "map_id")


def get_status_entries(object_history: DataFrame, type_ids: TypeIds) -> DataFrame:
    """Return the status change entries for mappings, with their payloads unparsed."""
    entries = get_mapping_entries(object_history, type_ids.mapping)
    changes = entries.filter(col("historytypeid") == type_ids.status_change)
    return changes.select("history_seq", "map_id", "createdon", "historydesc")


def parse_status(entries: DataFrame) -> DataFrame:
    """Replace the payload with its target ``status``, or null if it cannot be parsed."""
    status = extract_json_string(col("historydesc"), STATUS_KEY)
    return entries.withColumn("status", status).drop("historydesc")


def get_latest_status(entries: DataFrame) -> DataFrame:
    """Return each mapping's latest status change by ``history_seq``, parsing only that payload."""
    return parse_status(get_latest_per_key(entries, ["map_id"], ["history_seq"]))


def find_longest_waiting(entries: DataFrame, count: int) -> DataFrame:
    """Rank the ``count`` unfinished mappings whose latest status change is oldest."""
    is_unfinished = ~col("status").isin(PUBLISHED, WITHDRAWN) & isnotnull("createdon")
    oldest = (
        get_latest_status(entries)
        .filter(is_unfinished)
        .orderBy("createdon", "map_id")
        .limit(count)
    )
    sorted_mappings = sort_array(collect_list(struct("createdon", "map_id", "status")))
    return oldest.agg(posexplode(sorted_mappings).alias("before", "mapping")).select(
        (col("before") + 1).cast("bigint").alias("place"),
        "mapping.map_id",
        "mapping.status",
        col("mapping.createdon").alias("waiting_since"),
    )


def compare_with_slicing(entries: DataFrame) -> DataFrame:
    """Compare each parsed status with a fixed-offset substring of the same payload.

    Reports that use offsets assume exactly ``"toStatus":"...", "fromNode"``. Mismatched rows are
    the ones whose state changes when such a report is migrated to this library.
    """
    payload = col("historydesc")
    start = instr(payload, f'"{STATUS_KEY}"') + len(f'"{STATUS_KEY}":"')
    stop = instr(payload, f'"{NODE_KEY}"') - len('", ')
    parsed = parse_status(
        entries.withColumn("sliced", sql_substring(payload, start, stop - start))
    )
    is_match = col("sliced").eqNullSafe(col("status"))
    return parsed.select("history_seq", "status", "sliced", is_match.alias("agrees"))


def _mapping_type_id_expr() -> Column:
    is_mapping_type = (col("list_name") == "object_type") & (
        col("object_type") == MAPPING_TYPE
    )
    return when(is_mapping_type, col("object_type_id"))


def _status_change_id_expr() -> Column:
    is_status_change = col("historytypename") == STATUS_CHANGE_TYPE
    return when(
        (col("list_name") == "history_type") & is_status_change, col("historytypeid")
    )
