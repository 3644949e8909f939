"""Refresh queries. Those that write data default to the shared scratch directory for output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.operators.reshape import union_by_name
from tidemark.plans.defaults import RUN_TIME, SINCE, TASK
from tidemark.plans.refresh import apply, audit, changes, jobs
from tidemark.plans.refresh.changes import (
    BUSINESS_TABLES,
    CHANGE_COLUMNS,
    STAGING_TABLES,
)
from tidemark.plans.refresh.jobs import MASTER, REFRESH_TABLES
from tidemark.session import run_in_parallel
from tidemark.sources.scratch import new_scratch_location
from tidemark.sources.store import Store
from tidemark.sources.tables import read_table, read_tables

MONTHLY_RUNS = (datetime(2024, 11, 1), datetime(2024, 12, 1), RUN_TIME)


def business_changes(
    spark: SparkSession, data_dir: str, *, since: datetime = SINCE
) -> DataFrame:
    """Return all candidate changes for the active businesses modified since the last run."""
    tables = changes.filter_to_recent(
        read_tables(spark, data_dir, *BUSINESS_TABLES), since
    )
    return changes.get_business_candidates(tables, since)


def provider_changes(
    spark: SparkSession, data_dir: str, *, since: datetime = SINCE
) -> DataFrame:
    """Return the names of the service providers modified since the last run, per party."""
    return changes.get_provider_candidates(
        read_tables(spark, data_dir, "ref_data", "party"), since
    )


def refresh_candidates(
    spark: SparkSession, data_dir: str, *, since: datetime = SINCE
) -> DataFrame:
    """Return the distinct business and provider candidate changes before conflict resolution."""
    tables = changes.filter_to_recent(
        read_tables(spark, data_dir, *STAGING_TABLES), since
    )
    businesses = changes.get_business_candidates(tables, since)
    return union_by_name(
        businesses, changes.get_provider_candidates(tables, since)
    ).distinct()


def organisation_change_set(
    spark: SparkSession, data_dir: str, *, since: datetime = SINCE
) -> DataFrame:
    """Return the resolved change and the candidate count for each party."""
    resolved = _load_changes_with_conflicts(spark, data_dir, since)
    return resolved.select("fkpartyidentifier", *CHANGE_COLUMNS, "candidates")


def organisation_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = SINCE,
    task: str = TASK,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Refresh the master from the changed businesses and providers, and return the stored table."""
    output = output or new_scratch_location(spark, "master")
    return jobs.refresh_master(spark, data_dir, output, since, task, run_time).read(
        MASTER
    )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = SINCE,
    task: str = TASK,
    run_times: Sequence[datetime] = MONTHLY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Run the pending scheduled refreshes in order and return the latest stored master."""
    output = output or new_scratch_location(spark, "master")
    for run_time in run_times:
        jobs.refresh_on_schedule(spark, data_dir, output, since, task, run_time)
    return Store(spark, output).read(MASTER)


def late_change_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    task: str = "catch_up",
    run_time: datetime = RUN_TIME + timedelta(days=1),
    output: str | None = None,
) -> DataFrame:
    """Run the scheduled refreshes, then backfill the late-arriving changes they missed."""
    output = output or new_scratch_location(spark, "master")
    incremental_refresh(spark, data_dir, output=output)
    return jobs.catch_up_late_changes(spark, data_dir, output, task, run_time).read(
        MASTER
    )


def organisation_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the validity periods of each organisation's values across the scheduled refreshes."""
    output = output or new_scratch_location(spark, "master")
    incremental_refresh(spark, data_dir, output=output)
    first_since, runs = jobs.load_scheduled_runs(spark, output)
    masters = {run_time: snapshot.read(MASTER) for run_time, snapshot in runs.items()}
    return audit.build_validity_periods(
        {first_since: read_table(spark, data_dir, MASTER), **masters}
    )


def organisation_retirement(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Archive the organisations deleted in staging and return the union of master and archive."""
    store = jobs.retire_organisations(
        spark, data_dir, output or new_scratch_location(spark, "master")
    )
    retained = store.read(MASTER).withColumn("retired", lit(False))
    return union_by_name(
        retained, store.read(jobs.ARCHIVE).withColumn("retired", lit(True))
    )


def organisation_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = SINCE,
    task: str = TASK,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Upsert the changed organisations and return the full master."""
    output = output or new_scratch_location(spark, "master")
    return jobs.upsert_master(spark, data_dir, output, since, task, run_time).read(
        MASTER
    )


def registration_update(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update the master's registration numbers and return the outcome for each row."""
    store = jobs.update_registrations(
        spark, data_dir, output or new_scratch_location(spark, "master")
    )
    return store.read(MASTER).select(
        *apply.MATCH_KEY, "businessregistrationnumber", "outcome"
    )


def refresh_field_audit(
    spark: SparkSession, data_dir: str, *, since: datetime = SINCE
) -> DataFrame:
    """Return the old and new value of every field that the refresh changes."""
    tables = read_tables(spark, data_dir, *REFRESH_TABLES)
    return audit.find_changed_fields(
        tables[MASTER], jobs.materialize_changes(tables, since)
    )


def refresh_missed_changes(
    spark: SparkSession, data_dir: str, *, since: datetime = SINCE
) -> DataFrame:
    """Find the values an incremental refresh leaves stale by comparing it with a full reload."""
    tables = read_tables(spark, data_dir, *REFRESH_TABLES)
    incremental, full = run_in_parallel(
        spark, lambda cutoff: jobs.materialize_changes(tables, cutoff), [since, None]
    )
    return audit.find_stale_fields(tables[MASTER], incremental, full)


def refresh_conflicts(
    spark: SparkSession, data_dir: str, *, since: datetime = SINCE
) -> DataFrame:
    """Return the parties with conflicting candidate changes and the fields that conflict."""
    return audit.find_conflicts(_load_changes_with_conflicts(spark, data_dir, since))


def refresh_outcomes(
    spark: SparkSession, data_dir: str, *, since: datetime = SINCE
) -> DataFrame:
    """Report whether each staged person's organisation is refreshed, or why it is skipped."""
    tables = read_tables(
        spark, data_dir, "person", "party", "person_child", "person_attr", MASTER
    )
    return audit.outcomes(tables, since)


def _load_changes_with_conflicts(
    spark: SparkSession, data_dir: str, since: datetime
) -> DataFrame:
    tables = changes.filter_to_recent(
        read_tables(spark, data_dir, *STAGING_TABLES), since
    )
    return changes.resolve_changes_with_conflicts(tables, since)
