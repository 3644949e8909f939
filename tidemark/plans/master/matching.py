"""Entity resolution for businesses and hierarchy resolution for company groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    trim,
)

from tidemark.functions.parsing import parse_int
from tidemark.functions.text import ascii_upper, normalise_name
from tidemark.operators.graphs import cluster_by_shared_tokens, resolve_roots
from tidemark.operators.reshape import flag_keys, max_per_key
from tidemark.operators.similarity import find_similar_pairs
from tidemark.operators.skew import salted_join
from tidemark.operators.versions import is_active, get_latest_per_key
from tidemark.plans.staging.codes import EMPLOYEES, PARENT, PERSON_ATTRIBUTES, VAT
from tidemark.plans.staging.persons import (
    get_insolvency_cases,
    live_businesses,
    get_registrations,
)
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import Tables


def find_similar_names(organisation: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of distinct normalised names with similarity of at least ``threshold``."""
    names = organisation.select(normalise_name(col("organisationname")).alias("text"))
    return find_similar_pairs(names, threshold).toDF("name_a", "name_b", "similarity")


def cluster_businesses(tables: Tables) -> DataFrame:
    """Cluster live businesses into connected components by shared registration or VAT number.

    Numbers with no digit from 1 to 9, such as ``000000000`` or ``N/A``, are ignored as placeholders.
    """
    businesses = materialize(live_businesses(tables["person"]).toDF("member"))
    vat_attr = PERSON_ATTRIBUTES.only(VAT)
    vat_numbers = vat_attr.pivot(vat_attr.versions(tables["person_attr"])).select(
        "per_id", "vat_value"
    )
    identifiers = (
        get_registrations(tables["person_child"])
        .withColumn("sort", lit("registration"))
        .union(vat_numbers.withColumn("sort", lit("vat")))
        .toDF("member", "number", "sort")
    )
    member_tokens = (
        identifiers.filter(col("number").rlike("[1-9]"))
        .select(
            "member", concat_ws(":", "sort", ascii_upper(trim("number"))).alias("token")
        )
        .join(businesses, "member", "left_semi")
    )
    duplicates = cluster_by_shared_tokens(member_tokens).filter(
        col("member") != col("cluster")
    )
    duplicates = materialize(duplicates)
    cluster_sizes = duplicates.groupBy("cluster").agg((count("*") + 1).alias("size"))
    members = businesses.join(duplicates, "member", "left").select(
        "member", coalesce("cluster", "member").alias("cluster")
    )
    return salted_join(members, cluster_sizes, ["cluster"], "left").select(
        col("member").alias("per_id"),
        col("cluster").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def resolve_company_groups(person_attr: DataFrame) -> DataFrame:
    """Resolve the ultimate parent of each person with a parent, or null if the chain has a cycle."""
    versions = (
        person_attr.filter((col("char_type_cd") == PARENT.code) & is_active())
        .dropna(subset=["per_id", "effdt"])
        .select(
            col("per_id").alias("node"), "effdt", trim(PARENT.column).alias("parent")
        )
    )
    edges = get_latest_per_key(versions, ["node"], ["effdt", "parent"]).filter(
        col("parent") != ""
    )
    return resolve_roots(edges).select(
        col("node").alias("per_id"),
        col("parent").alias("parent_id"),
        col("root").alias("ultimate_id"),
        "depth",
        isnull("root").alias("circular"),
    )


def compute_group_totals(tables: Tables) -> DataFrame:
    """Aggregate size, depth, employees and insolvencies per group, including its ultimate parent."""
    subsidiaries = resolve_company_groups(tables["person_attr"]).filter("not circular")
    ultimate_parents = subsidiaries.select(
        "ultimate_id", col("ultimate_id").alias("per_id")
    )
    employees_attr = PERSON_ATTRIBUTES.only(EMPLOYEES)
    members = max_per_key(
        "per_id",
        subsidiaries,
        ultimate_parents,
        employees_attr.spread(employees_attr.versions(tables["person_attr"])),
        flag_keys(get_insolvency_cases(tables["person_child"]), "per_id", "insolvent"),
    )
    return (
        employees_attr.decide(members.filter(isnotnull("ultimate_id")))
        .groupBy("ultimate_id")
        .agg(
            count("*").alias("member_count"),
            F.max("depth").alias("depth"),
            F.sum(parse_int(col("employees_value"))).alias("employee_sum"),
            count("insolvent").alias("insolvent_count"),
        )
    )
