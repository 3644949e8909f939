"""Workflow queries. Those that look up a type by name fail if it maps to multiple ids."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.operators.sketches import rolling_distinct
from tidemark.plans.defaults import SINCE
from tidemark.plans.workflow import history, outlook, state, stays
from tidemark.plans.workflow.state import WORKFLOW_TABLES
from tidemark.sources.tables import read_table, read_tables


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mapping status change, with the target status parsed from its JSON payload."""
    return history.parse_status(_load_status_entries(spark, data_dir))


def status_slice_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag mismatches between fixed-offset extraction and JSON parsing of each status."""
    return history.compare_with_slicing(_load_status_entries(spark, data_dir))


def longest_waiting_mappings(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the unfinished mappings that have gone longest without a status change."""
    return history.find_longest_waiting(_load_status_entries(spark, data_dir), count)


def workflow_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every mapping whose node, stage and workflow all exist."""
    tables = read_tables(spark, data_dir, *WORKFLOW_TABLES)
    return state.get_current_states(
        tables, history.lookup_type_ids(tables["code_lists"])
    )


def workflow_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each mapping's audit entries to its workflow, stage and node."""
    tables = read_tables(spark, data_dir, *WORKFLOW_TABLES)
    return state.enrich_audit_entries(
        tables, history.lookup_mapping_type_id(tables["code_lists"])
    )


def workflow_broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node assignments that reference a missing mapping, node, stage or workflow."""
    tables = read_tables(
        spark, data_dir, "workflow_status", "mapping_details", "code_lists"
    )
    return state.find_orphaned_node_assignments(
        tables, history.lookup_mapping_type_id(tables["code_lists"])
    )


def workflow_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapping's status intervals and their durations."""
    return _load_status_intervals(spark, data_dir).drop("previous_status")


def workflow_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise status transitions with their shares and median wait times."""
    return stays.summarise_transitions(_load_status_intervals(spark, data_dir))


def workflow_daily_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the mapping count and earliest entry time per status at the start of each day."""
    return stays.compute_daily_backlog(
        _load_status_intervals(spark, data_dir), first_day, last_day
    )


def workflow_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publish counts, pre-publish rework counts and cycle times per monthly cohort."""
    return stays.compute_cycle_times(_load_status_entries(spark, data_dir))


def self_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapping reviews that were approved by the user who requested them."""
    return stays.find_self_approvals(_load_status_entries(spark, data_dir))


def workflow_publish_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each mapping's probability of eventually being published rather than withdrawn."""
    return outlook.compute_publish_probabilities(
        _load_status_intervals(spark, data_dir)
    )


def next_status_prediction(
    spark: SparkSession, data_dir: str, *, trained_before: datetime = SINCE
) -> DataFrame:
    """Predict the next status for open and recent intervals, training on earlier ones."""
    return outlook.predict_next_statuses(
        _load_status_intervals(spark, data_dir), trained_before
    )


def active_objects_estimate(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Count entries per object type and day, and estimate distinct objects in the last ``days``."""
    day = col("createdon").cast("date").alias("day")
    entries = read_table(spark, data_dir, "object_history").select(
        "objecttypeid", "objectid", day
    )
    daily_counts = rolling_distinct(
        entries.dropna(), ["objecttypeid"], "objectid", days
    )
    return daily_counts.withColumnsRenamed(
        {"rows": "entry_count", "distinct": "object_estimate"}
    )


def _load_status_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, "object_history", "code_lists")
    return history.get_status_entries(
        tables["object_history"], history.lookup_type_ids(tables["code_lists"])
    )


def _load_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.build_status_intervals(_load_status_entries(spark, data_dir))
