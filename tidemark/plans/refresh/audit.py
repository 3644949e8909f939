"""Audit a refresh for changed fields, missed updates, skipped persons and conflicting values."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tidemark.functions.times import local_time
from tidemark.operators.reshape import field_differences, flag_keys, union_by_name
from tidemark.operators.update import join_source, is_matched, build_updated_columns
from tidemark.operators.versions import is_active
from tidemark.plans.refresh.apply import MATCH_KEY, add_match_key, build_assignments
from tidemark.plans.refresh.changes import VALUE_FIELDS, build_profiles
from tidemark.plans.staging.codes import BUSINESS, MASTER_SYSTEM
from tidemark.plans.staging.keys import party_keys
from tidemark.sources.tables import Tables


def find_changed_fields(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the old and new value of each changed field, excluding audit columns."""
    assignments = build_assignments()
    comparison = (
        join_source(master, add_match_key(changes), MATCH_KEY)
        .filter(is_matched())
        .select(
            "fkpartyidentifier",
            struct(*master.columns).alias("old"),
            struct(*build_updated_columns(master.schema, assignments)).alias("new"),
        )
    )
    return field_differences(comparison, "old", "new", list(assignments))


def find_stale_fields(
    master: DataFrame, incremental_changes: DataFrame, full_changes: DataFrame
) -> DataFrame:
    """Find fields whose values differ between an incremental refresh and a full refresh."""
    master = master.select(*MATCH_KEY, *VALUE_FIELDS)
    assignments = {
        field: value
        for field, value in build_assignments().items()
        if field in VALUE_FIELDS
    }
    updated_row = struct(*build_updated_columns(master.schema, assignments))
    # Every party in the incremental change set is also in the full one, so no other rows can differ.
    reloaded = join_source(master, add_match_key(full_changes), MATCH_KEY).filter(
        is_matched()
    )
    reloaded = reloaded.select(*master.columns, updated_row.alias("full"))
    comparison = join_source(
        reloaded, add_match_key(incremental_changes), MATCH_KEY
    ).select(
        "fkpartyidentifier",
        "full",
        updated_row.alias("incremental"),
        is_matched().alias("was_refreshed"),
    )
    return field_differences(comparison, "incremental", "full", VALUE_FIELDS).select(
        "fkpartyidentifier", "field", "incremental_value", "full_value", "was_refreshed"
    )


def build_validity_periods(snapshots: Mapping[datetime, DataFrame]) -> DataFrame:
    """Build an SCD Type 2 history from dated master snapshots, ignoring audit columns.

    Each row is one state of an organisation across consecutive snapshots. It is valid from the
    first of them until the next snapshot without that state; ``valid_to`` is null if there is none.
    """
    dates = sorted(snapshots)
    versions = union_by_name(
        *[snapshots[date].withColumn("version", lit(i)) for i, date in enumerate(dates)]
    )
    tracked_cols = versions.drop(
        "modifiedby", "modifiedon", "createdby", "createdon", "version"
    ).columns
    states = versions.groupBy(*tracked_cols).agg(
        sort_array(collect_set("version")).alias("held")
    )
    starts = array_except("held", transform("held", lambda version: version + 1))
    ends = array_except(transform("held", lambda version: version + 1), "held")
    periods = states.select(
        *tracked_cols, inline(arrays_zip(starts, ends)).alias("start", "end")
    )
    date_array = array(*map(local_time, dates))
    return periods.select(
        *tracked_cols,
        get(date_array, "start").alias("valid_from"),
        get(date_array, "end").alias("valid_to"),
    )


def find_conflicts(resolved_changes: DataFrame) -> DataFrame:
    """Return each party and field with conflicting candidate values.

    Expects the output of ``resolve_changes_with_conflicts``.
    """
    id_cols = ["fkpartyidentifier", "candidates", "both_branches"]
    return (
        resolved_changes.select(*id_cols, "value_counts.*")
        .unpivot(id_cols, list(VALUE_FIELDS), "field", "value_count")
        .filter(col("value_count") > 1)
        .select(
            "fkpartyidentifier", "field", "value_count", "candidates", "both_branches"
        )
    )


def outcomes(tables: Tables, since: datetime | None) -> DataFrame:
    """Return the first reason the refresh skips each staged person, or ``updated`` if none applies."""
    is_business = col("per_or_bus_flg") == BUSINESS
    person_flags = tables["person"].select(
        "per_id",
        lit(True).alias("staged"),
        is_business.alias("business"),
        (is_business & is_active()).alias("live"),
    )
    targets = tables["organisation"].filter(
        col("sourcesystemidentifier") == MASTER_SYSTEM
    )
    targets = flag_keys(targets, "fkpartyidentifier", "target").distinct()
    party_flags = (
        party_keys(tables["party"], "per_id")
        .join(targets, "fkpartyidentifier", "left")
        .select("per_id", lit(True).alias("party"), "target")
    )
    skip_reasons = {
        "business": "not business",
        "live": "not live",
        "party": "no party",
        "changed": "unchanged",
        "target": "no target",
        "registered": "unregistered",
    }
    failures = [
        when(~col(flag).eqNullSafe(True), reason)
        for flag, reason in skip_reasons.items()
    ]
    outcome = coalesce(*failures, lit("updated")).alias("outcome")
    return (
        build_profiles(tables, since, person_flags, party_flags)
        .filter("staged")
        .select("per_id", outcome)
    )
