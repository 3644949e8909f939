"""Queries for master data stewards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.sketches import profile_columns
from tidemark.plans.master import matching
from tidemark.plans.master.suggestions import predict_organisation_types
from tidemark.plans.master.survivors import build_golden_records
from tidemark.sources.tables import read_table, read_tables


def organisation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and approximate distinct counts for each master column, per source system."""
    return profile_columns(
        read_table(spark, data_dir, "organisation"), ["sourcesystemidentifier"]
    )


def similar_organisation_names(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Return all pairs of similar names in the master as duplicate candidates."""
    return matching.find_similar_names(
        read_table(spark, data_dir, "organisation"), threshold
    )


def duplicate_business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staged businesses by shared registration and VAT numbers."""
    tables = read_tables(spark, data_dir, "person", "person_child", "person_attr")
    return matching.cluster_businesses(tables)


def golden_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per duplicate cluster, with each field's survivorship rule."""
    return build_golden_records(
        read_tables(spark, data_dir, "person", "person_child", "person_attr")
    )


def ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's ultimate parent, or a flag if ownership is circular."""
    return matching.resolve_company_groups(read_table(spark, data_dir, "person_attr"))


def company_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member, employee and insolvency totals for each company group."""
    return matching.compute_group_totals(
        read_tables(spark, data_dir, "person_attr", "person_child")
    )


def organisation_type_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_before: datetime = datetime(2022, 1, 1),
) -> DataFrame:
    """Predict the type of unlabelled and newer organisations, training on older labelled ones."""
    return predict_organisation_types(
        read_table(spark, data_dir, "organisation"), trained_before
    )
