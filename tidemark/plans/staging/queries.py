"""Staging queries. Those that write data default to the shared scratch directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.times import local_time
from tidemark.plans.defaults import SINCE
from tidemark.plans.staging import history, jobs, keys, persons, quality
from tidemark.plans.staging.codes import PERSON_ATTRIBUTES
from tidemark.sources.scratch import new_scratch_location
from tidemark.sources.tables import read_table, read_tables


def latest_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute rows at each person's latest active effective date.

    Ties and deleted rows are included.
    """
    person_attr = read_table(spark, data_dir, "person_attr").drop("loadedon")
    return PERSON_ATTRIBUTES.latest_rows(person_attr)


def attribute_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person with the keep/clear/set action for each attribute."""
    return persons.get_current_attributes(read_table(spark, data_dir, "person_attr"))


def name_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one trading name and one organisation name per person."""
    return persons.names(read_table(spark, data_dir, "person_child"))


def case_insolvency_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's current insolvency date as a raw string and a parsed timestamp."""
    return persons.get_insolvency_dates(read_table(spark, data_dir, "case_attr"))


def reference_code_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in active codes with their roles, latest description and party key count."""
    return keys.build_code_directory(
        **read_tables(spark, data_dir, "ref_data", "party")
    )


def attribute_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each person's attribute values."""
    versions = PERSON_ATTRIBUTES.versions(read_table(spark, data_dir, "person_attr"))
    return PERSON_ATTRIBUTES.timeline(versions)


def attributes_at_insolvency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insolvent customer's VAT number, employees and type as of the insolvency date."""
    tables = read_tables(spark, data_dir, "person_child", "case_attr", "person_attr")
    return history.get_attributes_as_of_insolvency(tables)


def monthly_type_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2021, 1, 1),
    months: int = 48,
) -> DataFrame:
    """Count active businesses and sum their employees by organisation type at each month end."""
    tables = read_tables(spark, data_dir, "person", "person_attr")
    return history.count_businesses_per_month(tables, first_month, months)


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the type and industry codes in use as mapped, unmapped or ambiguous."""
    return quality.compute_code_coverage(
        **read_tables(spark, data_dir, "person_attr", "code_lists")
    )


def staging_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys of attribute, child and master rows that have no parent row."""
    table_names = (
        "person",
        "person_attr",
        "person_child",
        "case_attr",
        "party",
        "organisation",
    )
    return quality.count_orphans(read_tables(spark, data_dir, *table_names))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of late-arriving staged rows that a nightly refresh would miss."""
    return quality.summarise_late_arrivals(
        read_tables(spark, data_dir, "person", "person_attr", "ref_data")
    )


def refresh_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine the current employee counts and insolvency dates that fail to parse."""
    output = output or new_scratch_location(spark, "rejects")
    return jobs.validate_staging(spark, data_dir, output).read("rejects")


def party_key_assignment(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Assign party keys to active businesses that lack one and return the new rows as stored."""
    output = output or new_scratch_location(spark, "party")
    return jobs.assign_party_keys(spark, data_dir, output).read("assigned")


def staging_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    split: datetime = SINCE,
    output: str | None = None,
) -> DataFrame:
    """Compact the attribute change records loaded before ``split``, then upsert the rest."""
    output = output or new_scratch_location(spark, "compact")
    person_attr = read_table(spark, data_dir, "person_attr")
    is_before_split = (col("loadedon") < local_time(split)).eqNullSafe(True)
    jobs.compact_attributes(person_attr.filter(is_before_split), output)
    return jobs.compact_attributes(person_attr.filter(~is_before_split), output).read(
        "person_attr"
    )
