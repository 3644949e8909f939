"""Merge duplicate businesses into golden records using field-level survivorship rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    equal_null,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from tidemark.functions.parsing import parse_int
from tidemark.functions.text import blank_to_null
from tidemark.operators.reshape import max_per_key
from tidemark.operators.skew import salted_join
from tidemark.plans.master.matching import cluster_businesses
from tidemark.plans.staging.codes import PERSON_ATTRIBUTES
from tidemark.plans.staging.persons import get_identities, get_registrations
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import Tables

# Whether each field's values are compared as text or as numbers.
FIELDS = {
    "registration": "text",
    "name": "text",
    "trading": "text",
    "vat": "text",
    "employees": "number",
    "type": "text",
}


def build_golden_records(tables: Tables) -> DataFrame:
    """Return one row per cluster with each ``<field>_value`` and the ``<field>_rule`` that chose it.

    Rules apply in order until one value remains: the ``only`` candidate, the ``commonest`` among
    the members, the ``newest`` by those members' last modification time, and the ``greatest``.
    """
    members = materialize(_get_cluster_members(tables))
    candidates = (
        _get_candidate_values(members, tables["person_child"])
        .groupBy("cluster_id", "field", "value")
        .agg(count("*").alias("members"), F.max("changed").alias("changed"))
    )
    pivot_columns = [
        when(F.col("field") == field, F.col(column)).alias(f"{field}_{suffix}")
        for field, value_type in FIELDS.items()
        for suffix, column in (("value", f"value.{value_type}"), ("rule", "rule"))
    ]
    surviving_values = _apply_survivorship_rules(candidates).select(
        "cluster_id", *pivot_columns
    )
    return max_per_key(
        "cluster_id", members.select("cluster_id", "cluster_size"), surviving_values
    )


def _get_cluster_members(tables: Tables) -> DataFrame:
    """Return clustered businesses with their names, attributes and last ``changed`` timestamp."""
    profiles = max_per_key(
        "per_id",
        cluster_businesses(tables),
        tables["person"].select("per_id", F.col("modifiedon").alias("changed")),
        get_identities(tables["person_child"]).select(
            "per_id", "organisationname", "tradingname"
        ),
        PERSON_ATTRIBUTES.spread(PERSON_ATTRIBUTES.versions(tables["person_attr"])),
    )
    return PERSON_ATTRIBUTES.decide(profiles.filter(isnotnull("cluster_id")))


def _get_candidate_values(members: DataFrame, person_child: DataFrame) -> DataFrame:
    """Return one row per member, field and distinct non-null value."""

    def build_candidate(field: str, value: Column) -> Column:
        cols_by_type = {
            "number": lit(None).cast("int"),
            "text": lit(None).cast("string"),
        }
        cols_by_type[FIELDS[field]] = value
        value_struct = struct(
            *[col.alias(value_type) for value_type, col in cols_by_type.items()]
        )
        candidate_value = when(value.isNotNull(), value_struct)
        return struct(lit(field).alias("field"), candidate_value.alias("value"))

    profile_values = array(
        build_candidate("name", blank_to_null(F.col("organisationname"))),
        build_candidate("trading", blank_to_null(F.col("tradingname"))),
        build_candidate("vat", F.col("vat_value")),
        build_candidate("employees", parse_int(F.col("employees_value"))),
        build_candidate("type", F.col("type_value")),
    )
    registration = build_candidate(
        "registration", blank_to_null(F.col("businessregistrationnumber"))
    )
    registrations = (
        get_registrations(person_child)
        .select("per_id", inline(array(registration)))
        .distinct()
    )
    member_cols = ["per_id", "cluster_id", "changed"]
    member_registrations = salted_join(
        registrations, members.select(*member_cols), ["per_id"]
    )
    return member_registrations.unionByName(
        members.select(*member_cols, inline(profile_values))
    ).filter("value IS NOT NULL")


def _apply_survivorship_rules(candidates: DataFrame) -> DataFrame:
    """Select the surviving value and deciding rule for each cluster and field.

    The top two candidates determine the rule, so no task needs all values of a large cluster.
    """
    sort_key = struct("members", "changed", "value")
    rank = row_number().over(
        Window.partitionBy("cluster_id", "field").orderBy(sort_key.desc())
    )
    rule = (
        when(F.col("best") == F.col("second"), "only")
        .when(F.col("best.members") > F.col("second.members"), "commonest")
        .when(~equal_null("best.changed", "second.changed"), "newest")
        .otherwise("greatest")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter("rank <= 2")
        .groupBy("cluster_id", "field")
        .agg(F.max(sort_key).alias("best"), F.min(sort_key).alias("second"))
        .select("cluster_id", "field", "best.value", rule.alias("rule"))
    )
