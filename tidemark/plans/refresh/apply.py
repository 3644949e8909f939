"""Apply a change set to the organisation master."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tidemark.operators import update
from tidemark.operators.update import (
    build_audit_columns,
    is_matched,
    patch_field,
    source,
)
from tidemark.plans.refresh.changes import STATE_COLUMN_BY_FIELD, VALUE_FIELDS
from tidemark.plans.staging.codes import MASTER_SYSTEM

MATCH_KEY = ["fkpartyidentifier", "sourcesystemidentifier"]

# These fields are not available in staging, so every refreshed organisation gets fixed values.
FIXED_VALUES = {
    "selfserviceindicator": "T",
    "foundeddate": None,
    "legalentitycode": None,
    "legalorganisationcode": None,
    "billformattypecode": None,
    "partyannualconsumptionvalue": None,
}


def build_assignments() -> dict[str, Column]:
    """Build the update expressions for an organisation's data columns."""
    return {
        **{field: source(field) for field in VALUE_FIELDS},
        **{
            f: patch_field(col(f), source(f), source(state))
            for f, state in STATE_COLUMN_BY_FIELD.items()
        },
        **{field: lit(value) for field, value in FIXED_VALUES.items()},
    }


def add_match_key(changes: DataFrame) -> DataFrame:
    """Complete the match key: whichever system issued a key, only one system's row changes."""
    return changes.withColumn("sourcesystemidentifier", lit(MASTER_SYSTEM))


def apply_changes(
    master: DataFrame, changes: DataFrame, task: str, run_time: datetime
) -> DataFrame:
    """Update matching master rows without inserting or deleting. Expects one change per party."""
    assignments = {
        **build_assignments(),
        **build_audit_columns("modified", task, run_time),
    }
    return update.update_from(
        master, add_match_key(changes), MATCH_KEY, assignments, known_unique=True
    )


def upsert_changes(
    master: DataFrame, changes: DataFrame, task: str, run_time: datetime
) -> DataFrame:
    """Update as in ``apply_changes``, insert new organisations and record each row's ``action``."""
    changes = add_match_key(changes)
    audit_columns = build_audit_columns("modified", task, run_time)
    existing = update.join_source(master, changes, MATCH_KEY).select(
        *update.build_updated_columns(
            master.schema, {**build_assignments(), **audit_columns}
        ),
        when(is_matched(), "updated").otherwise("untouched").alias("action"),
    )
    insert_values = {field: lit(value) for field, value in FIXED_VALUES.items()}
    insert_values |= audit_columns | build_audit_columns("created", task, run_time)
    inserted = update.get_rows_to_insert(master, changes, MATCH_KEY, insert_values)
    return existing.unionByName(inserted.withColumn("action", lit("inserted")))


def apply_registrations(master: DataFrame, candidates: DataFrame) -> DataFrame:
    """Update the registration number of parties with exactly one candidate, and add an ``outcome``.

    ``candidates`` has one row per party, with a ``businessregistrationnumber`` and the candidate
    count in ``numbers``.
    """
    field = "businessregistrationnumber"
    is_unambiguous = source("numbers") == 1
    registration_number = when(is_unambiguous, source(field)).otherwise(col(field))
    outcome = (
        when(is_unambiguous, "updated")
        .when(is_matched(), "ambiguous")
        .otherwise("unmatched")
    )
    return update.join_source(master, add_match_key(candidates), MATCH_KEY).select(
        *update.build_updated_columns(master.schema, {field: registration_number}),
        outcome.alias("outcome"),
    )
