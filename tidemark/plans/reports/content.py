"""Build mapping report content: named parameters and sections of ordered lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    shiftright,
    sort_array,
    struct,
    when,
)

from tidemark.functions.maps import merge_maps, create_string_map
from tidemark.operators.lookups import build_key_filter
from tidemark.operators.reshape import field_differences, flag_keys, union_by_name
from tidemark.operators.sequences import (
    block_skewed_keys,
    add_row_numbers,
    previous,
    row_number,
    add_running_columns,
)
from tidemark.operators.versions import get_latest_per_key
from tidemark.plans.workflow.history import (
    TypeIds,
    get_mapping_entries,
    parse_status,
    get_status_entries,
)
from tidemark.plans.workflow.state import summarise_mapping_states
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import Tables

USER_FIELDS = {
    f"USER_DEFINED_FIELD{number}": f"user_defined{number}" for number in range(1, 6)
}

# Maximum lines per section in one row of a stored report. Longer reports span multiple rows.
PART_LINES = 5_000
# Skewed mappings are numbered in blocks of at most 2**20 sequence numbers.
_BLOCK_BITS = 20


def filter_to_mappings(tables: Tables, ids: DataFrame | None) -> Tables:
    """Filter the report source tables to the mappings in the ``map_id`` column of ``ids``."""
    if ids is None:
        return tables
    key_filter = build_key_filter(ids.select(col("map_id").cast("bigint")))
    return {
        **tables,
        "mapping_details": key_filter(tables["mapping_details"], "map_id"),
        "workflow_status": key_filter(tables["workflow_status"], "object_id"),
        "object_history": key_filter(tables["object_history"], "objectid"),
    }


def build_headers(
    tables: Tables, type_ids: TypeIds, constants: Mapping[str, str | None]
) -> DataFrame:
    """Build the ``parameters`` map for each mapping.

    User-defined fields override the constants, and the workflow state, if present, overrides both.
    """
    version = struct("detail_seq", *USER_FIELDS.values()).alias("newest")
    mappings = summarise_mapping_states(
        tables, type_ids, tables["mapping_details"].select("map_id", version)
    )
    parameters = merge_maps(
        create_string_map({"MAPID": col("map_id"), **constants}),
        create_string_map(
            {name: col(f"newest.{column}") for name, column in USER_FIELDS.items()}
        ),
        when(
            isnotnull("history_seq"),
            create_string_map({"WORKFLOW_STATE": col("workflow_state")}),
        ),
    )
    return mappings.filter("known").select("map_id", parameters.alias("parameters"))


def get_report_names(mapping_details: DataFrame) -> DataFrame:
    """Return each mapping's ``report_name``: its latest name, or its ID if the name is empty."""
    latest_name = max_by("map_name", "detail_seq")
    name = coalesce(nullif(latest_name, lit("")), col("map_id").cast("string"))
    return mapping_details.groupBy("map_id").agg(name.alias("report_name"))


def sections(tables: Tables, type_ids: TypeIds) -> dict[str, DataFrame]:
    """Build each standard section for the known mappings as ``(map_id, position, item, value)``."""
    names = tables["mapping_details"].select("map_id", "detail_seq", "map_name")
    names = names.filter(isnotnull("map_id"))
    known_ids = names.select("map_id").distinct()
    header = get_latest_per_key(names, ["map_id"], ["detail_seq"]).withColumn(
        "position", lit(1)
    )

    entries = get_status_entries(tables["object_history"], type_ids).drop("createdon")
    changes = materialize(parse_status(entries.join(names, "map_id", "left_semi")))
    changes = block_skewed_keys(
        changes, ["map_id"], shiftright("history_seq", _BLOCK_BITS)
    )
    statuses = add_running_columns(
        changes, ["map_id"], ["history_seq"], position=row_number()
    )

    type_window = Window.partitionBy("map_id").orderBy(asc_nulls_last("historytypeid"))
    activity = (
        get_mapping_entries(tables["object_history"], type_ids.mapping)
        .groupBy("map_id", "historytypeid")
        .count()
        .join(known_ids, "map_id", "left_semi")
        .withColumn("position", F.row_number().over(type_window))
    )
    return {
        "header": _to_section_lines(header, "detail_seq", "map_name"),
        "statuses": _to_section_lines(statuses, "history_seq", "status"),
        "activity": _to_section_lines(activity, "historytypeid", "count"),
    }


def union_sections(named_sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union sections that share a schema, adding each one's name as the ``section`` column."""
    labelled = [
        lines.select("map_id", lit(name).alias("section"), *lines.columns[1:])
        for name, lines in named_sections.items()
    ]
    return union_by_name(*labelled)


def build_dataset_section(dataset: DataFrame, tables: Tables) -> DataFrame:
    """Convert any dataset with a ``map_id`` column into a section for the known mappings.

    Lines are sorted by all columns, starting with ``position`` if present, and then numbered.
    """
    lines = dataset.join(
        tables["mapping_details"].select("map_id"), "map_id", "left_semi"
    )
    position_columns = (
        [col("position").alias("_given")] if "position" in lines.columns else []
    )
    projected = lines.select("map_id", *position_columns, *_get_payload_columns(lines))
    return add_row_numbers(projected, ["map_id"], "position").drop("_given")


def build_nested_reports(
    report_headers: DataFrame, named_sections: Mapping[str, DataFrame]
) -> DataFrame:
    """Build nested reports with columns ``map_id``, ``part``, ``parameters`` and ``sections``.

    Each section must have a 1-based ``position`` and becomes an array in the ``sections`` struct.
    Most reports fit in a single row, part 0, which holds the parameters. Long reports are split
    into additional parts to keep row and task sizes bounded.
    """
    part = floor((col("position") - 1) / PART_LINES).alias("part")
    section_dfs = [
        lines.select(
            "map_id",
            part,
            struct("position", *_get_payload_columns(lines)).alias(f"_{name}"),
        )
        for name, lines in named_sections.items()
    ]
    arrays = [
        sort_array(collect_list(f"_{name}")).alias(name) for name in named_sections
    ]
    parameters = any_value("parameters", True).alias("parameters")
    return (
        union_by_name(report_headers.withColumn("part", lit(0)), *section_dfs)
        .groupBy("map_id", "part")
        .agg(parameters, struct(*arrays).alias("sections"))
    )


def check_completeness(
    requested_ids: DataFrame, tables: Tables, type_ids: TypeIds
) -> DataFrame:
    """Return ``ok`` or the reason the report is incomplete, per distinct requested ``map_id``."""
    outcome = (
        when(isnull("known"), "unknown entity")
        .when(isnull("workflow_state"), "no workflow state")
        .otherwise("ok")
    )
    mappings = summarise_mapping_states(
        tables, type_ids, flag_keys(requested_ids, "map_id", "requested")
    )
    return mappings.filter("requested").select("map_id", outcome.alias("outcome"))


def diff_versions(mapping_details: DataFrame) -> DataFrame:
    """Return the name and user-defined field changes between consecutive mapping versions."""
    fields = ["map_name", *USER_FIELDS.values()]
    versions = mapping_details.filter(isnotnull("map_id"))
    versions = versions.select("map_id", "detail_seq", struct(*fields).alias("new"))
    versions = block_skewed_keys(
        versions, ["map_id"], shiftright("detail_seq", _BLOCK_BITS)
    )
    paired = add_running_columns(
        versions, ["map_id"], ["detail_seq"], old=previous(col("new"))
    )
    return field_differences(
        paired.filter(isnotnull("old")).drop("block"), "old", "new", fields
    )


def _to_section_lines(df: DataFrame, item_column: str, value_column: str) -> DataFrame:
    return df.select(
        "map_id",
        col("position").cast("bigint"),
        col(item_column).alias("item"),
        col(value_column).cast("string").alias("value"),
    )


def _get_payload_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name not in ("map_id", "position")]
