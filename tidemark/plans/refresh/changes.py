"""Derive organisation changes from staging for the parties modified since the last run.

A business has one candidate change for each combination of its registration numbers, insolvency
dates and standard type codes; a service provider has one for each of its names. The three
multi-valued business fields are independent, so the winning candidate and the candidate count can
be computed per field. Only ``get_business_candidates`` builds the Cartesian product.

``since`` is inclusive, and ``None`` means a full reload.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tidemark.functions.parsing import parse_int
from tidemark.functions.times import local_time
from tidemark.operators.lookups import build_key_filter
from tidemark.operators.reshape import max_per_key, union_by_name
from tidemark.operators.skew import salted_join
from tidemark.operators.versions import changed_since, is_active
from tidemark.plans.staging import keys, persons
from tidemark.plans.staging.codes import BUSINESS, PERSON_ATTRIBUTES
from tidemark.session import run_in_parallel
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import Tables

BUSINESS_TABLES = (
    "person",
    "party",
    "person_child",
    "person_attr",
    "case_attr",
    "code_lists",
)
STAGING_TABLES = (*BUSINESS_TABLES, "ref_data")

VALUE_FIELDS = (
    "businessregistrationnumber",
    "organisationname",
    "tradingname",
    "liquidationdate",
    "companyvatregistrationnumber",
    "numberofemployees",
    "organisationtypecode",
)
STATE_COLUMN_BY_FIELD = {
    "companyvatregistrationnumber": "vat_state",
    "numberofemployees": "employees_state",
    "organisationtypecode": "type_state",
}
CHANGE_COLUMNS = (*VALUE_FIELDS, *STATE_COLUMN_BY_FIELD.values())
# Fields that can have multiple values for a single business.
MULTI_VALUED_FIELDS = (
    "businessregistrationnumber",
    "liquidationdate",
    "organisationtypecode",
)
# Conflict resolution order: the candidate that sorts highest on these columns wins.
PRECEDENCE = (
    "liquidationdate",
    *[name for name in CHANGE_COLUMNS if name != "liquidationdate"],
)


def filter_to_recent(tables: Tables, since: datetime | None) -> Tables:
    """Filter out parties that cannot have changed, ahead of any aggregation.

    The remaining parties keep their full history. With only the recent rows, a recently edited
    old version would be mistaken for the latest.
    """
    if since is None:
        return tables
    return filter_to_identifiers(tables, get_recent_identifiers(tables, since))


def get_recent_identifiers(tables: Tables, since: datetime) -> DataFrame:
    """Return each recent row's ``per_id``: a superset of the changed businesses and providers."""
    is_recent = changed_since(since, "modifiedon")
    recent_dfs = [tables[name].filter(is_recent) for name in ("person", "person_attr")]
    if "ref_data" in tables:
        recent_dfs.append(get_changed_providers(tables["ref_data"], since))
    return union_by_name(*[df.select("per_id") for df in recent_dfs])


def filter_to_identifiers(tables: Tables, ids: DataFrame) -> Tables:
    """Filter the staging tables to the given identifiers and their cases.

    Tables that a refresh reads more than once are materialized after filtering. Cases are filtered
    last, against the materialized ``person_child`` rows, to avoid rescanning the full table.
    """
    key_filter = build_key_filter(ids)
    reused = {
        "person_child": key_filter(
            tables["person_child"].filter(is_active()), "per_id"
        ),
        "party": key_filter(tables["party"], "partyidentifier"),
    }
    if "ref_data" in tables:
        reused["ref_data"] = key_filter(
            keys.unpack_codes(tables["ref_data"]), "code_id"
        )
    materialized = dict(
        zip(reused, run_in_parallel(ids.sparkSession, materialize, [*reused.values()]))
    )
    cases = tables["case_attr"].join(
        materialized["person_child"], "case_id", "left_semi"
    )
    read_once = {
        name: key_filter(tables[name], "per_id") for name in ("person", "person_attr")
    }
    return {**tables, **read_once, **materialized, "case_attr": materialize(cases)}


def build_profiles(
    tables: Tables,
    since: datetime | None,
    *extra_dfs: DataFrame,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Build one row per ``per_id``: max registration number and names, attributes and extras.

    ``changed`` is true for an active business whose own row or current attributes changed. Names
    and attributes require a registration: an unregistered business gets neither, and its attributes
    cannot mark it as changed. ``attributes`` is an optional precomputed pivot of ``person_attr``;
    without it, the latest versions are selected in the same shuffle that aggregates ``extra_dfs``.
    """
    is_pivoted = attributes is not None
    if not is_pivoted:
        attributes = PERSON_ATTRIBUTES.spread(
            PERSON_ATTRIBUTES.versions(tables["person_attr"])
        )
    is_edited = changed_since(since, "modifiedon").eqNullSafe(True).alias("edited")
    merged = max_per_key(
        "per_id",
        persons.get_active_businesses(tables["person"]).select("per_id", is_edited),
        persons.get_identities(tables["person_child"]),
        attributes,
        *extra_dfs,
    )
    dependent_columns = [
        "organisationname",
        "tradingname",
        *attributes.drop("per_id").columns,
    ]
    merged = merged.withColumns(
        {c: when(col("registered"), col(c)) for c in dependent_columns}
    )
    resolved = merged if is_pivoted else PERSON_ATTRIBUTES.decide(merged)
    is_business = isnotnull("edited")
    return resolved.withColumns(
        {
            "changed": is_business
            & (col("edited") | changed_since(since, "modifiedon")),
            "companyvatregistrationnumber": col("vat_value"),
            "numberofemployees": parse_int(col("employees_value")),
        }
    )


def get_changed_providers(ref_data: DataFrame, since: datetime | None) -> DataFrame:
    """Return the active provider rows that changed, as ``(per_id, provider_name)``.

    Providers and persons share one ID space, and an ID can belong to both.
    """
    codes = keys.unpack_codes(
        ref_data.filter(is_active() & changed_since(since, "modifiedon"))
    )
    providers = codes.filter(keys.is_provider()).select("code_id", "description")
    return providers.toDF("per_id", "provider_name")


def filter_to_late_arrivals(tables: Tables, cutoffs: Sequence[datetime]) -> Tables:
    """Filter the staging tables to the identifiers from ``get_late_identifiers`` and their cases.

    Only identifiers with a late-arriving row can qualify. Their full history is materialized once
    and used both to determine which ones qualify and to refresh them.
    """
    key_filter = build_key_filter(
        get_recent_identifiers(_mark_late_as_recent(tables, cutoffs), cutoffs[0])
    )
    prefiltered = {
        "person": key_filter(tables["person"], "per_id"),
        "person_attr": key_filter(tables["person_attr"], "per_id"),
        "person_child": key_filter(
            tables["person_child"].filter(is_active()), "per_id"
        ),
        "ref_data": key_filter(keys.unpack_codes(tables["ref_data"]), "code_id"),
    }
    materialized = run_in_parallel(
        tables["person"].sparkSession, materialize, [*prefiltered.values()]
    )
    tables = {**tables, **dict(zip(prefiltered, materialized))}
    return filter_to_identifiers(tables, get_late_identifiers(tables, cutoffs))


def get_late_identifiers(tables: Tables, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return the ``per_id`` of each business and provider with a late-arriving change.

    A row is late if it was modified before a cutoff but loaded at or after it. Late rows follow the
    same change detection rules as recent rows.
    """
    marked_tables = _mark_late_as_recent(tables, cutoffs)
    since = cutoffs[0]
    businesses = build_profiles(marked_tables, since).filter("changed")
    providers = get_changed_providers(marked_tables["ref_data"], since)
    return businesses.select("per_id").union(providers.select("per_id"))


def find_deleted_parties(tables: Tables) -> DataFrame:
    """Return parties whose business and provider rows are all soft-deleted, with ``deleted_on``."""
    businesses = tables["person"].filter(col("per_or_bus_flg") == BUSINESS)
    providers = keys.unpack_codes(tables["ref_data"]).filter(keys.is_provider())
    deleted_on = F.max(when(col("deleteflag"), col("modifiedon"))).alias("deleted_on")
    deleted = (
        union_by_name(businesses, providers.withColumnRenamed("code_id", "per_id"))
        .groupBy("per_id")
        .agg(bool_and("deleteflag").alias("gone"), deleted_on)
        .filter("gone")
    )
    return keys.resolve_keys(deleted.drop("gone"), tables["party"], "per_id")


def get_business_candidates(tables: Tables, since: datetime | None) -> DataFrame:
    """Return the distinct candidate changes of each changed business, by party key."""
    registrations, dates, type_codes = _get_multi_valued_pairs(tables)
    candidates = (
        build_profiles(tables, since)
        .filter("changed")
        .join(type_codes, "type_value", "left")
    )
    base_columns = [
        name
        for name in CHANGE_COLUMNS
        if name not in (*registrations.columns, *dates.columns)
    ]
    candidates = candidates.select("per_id", *base_columns)
    child_count = tables["person_child"].count()
    for pairs in (registrations, dates):
        candidates = salted_join(
            pairs, candidates, ["per_id"], "right", most_rows=child_count
        )
    return keys.resolve_keys(
        candidates.select("per_id", *CHANGE_COLUMNS), tables["party"], "per_id"
    )


def get_provider_candidates(tables: Tables, since: datetime | None) -> DataFrame:
    """Return the distinct candidate names of each changed service provider, by party key."""
    names = get_changed_providers(tables["ref_data"], since).toDF(
        "per_id", "organisationname"
    )
    return keys.resolve_keys(names.distinct(), tables["party"], "per_id")


def resolve_changes(
    tables: Tables, since: datetime | None, attributes: DataFrame | None = None
) -> DataFrame:
    """Select the winning candidate for each party, without mixing fields across candidates.

    ``attributes`` is an optional precomputed pivot of ``person_attr``.
    """
    names = get_changed_providers(tables["ref_data"], since)
    dates = persons.get_liquidations(tables["person_child"], tables["case_attr"]).drop(
        "case_id"
    )
    candidates = _get_top_candidates(tables, since, names, dates, attributes=attributes)
    return keys.resolve_keys(
        candidates.select("per_id", *_resolved_columns()), tables["party"], "per_id"
    )


def resolve_changes_with_conflicts(tables: Tables, since: datetime | None) -> DataFrame:
    """Return the same rows as ``resolve_changes``, with conflict statistics added.

    ``candidates`` is the distinct candidate count, the ``value_counts`` struct holds the distinct
    value count per field (including null), and ``both_branches`` is true if the party has both
    business and provider candidates.
    """
    registrations, dates, type_codes = _get_multi_valued_pairs(tables)
    dates = _tally(dates, F.max("liquidationdate").alias("liquidationdate"))
    names = get_changed_providers(tables["ref_data"], since).distinct()
    name_lookup = names.select(
        "per_id", array("provider_name").alias("name"), lit(True)
    )
    candidates = (
        _get_top_candidates(
            tables, since, names, dates, _tally(registrations), _tally(names)
        )
        .join(_tally(type_codes), "type_value", "left")
        # Wrap the name in an array to make the join null-safe.
        .withColumn("name", array("business.organisationname"))
        .join(
            name_lookup.toDF("per_id", "name", "namesake"), ["per_id", "name"], "left"
        )
    )
    with_counts = candidates.select(
        "per_id", *_resolved_columns(), *_build_conflict_counts()
    )
    return keys.resolve_keys(with_counts, tables["party"], "per_id")


def _mark_late_as_recent(tables: Tables, cutoffs: Sequence[datetime]) -> Tables:
    """Set ``modifiedon`` to the first cutoff for late-arriving rows and to null for the rest."""
    is_late = exists(
        array(*map(local_time, cutoffs)),
        lambda cutoff: (col("modifiedon") < cutoff) & (cutoff <= col("loadedon")),
    )
    marked_tables = {
        name: df.withColumn("modifiedon", when(is_late, local_time(cutoffs[0])))
        for name, df in tables.items()
        if "loadedon" in df.columns
    }
    return {**tables, **marked_tables}


def _get_top_candidates(
    tables: Tables,
    since: datetime | None,
    provider_names: DataFrame,
    dates: DataFrame,
    *extra_dfs: DataFrame,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Return the top-ranked ``business`` and ``provider`` candidates per changed identifier."""
    providers = provider_names.withColumn("provides", lit(True))
    provider_columns = [
        (col("provider_name") if field == "organisationname" else lit(None)).alias(
            field
        )
        for field in PRECEDENCE
    ]
    candidate_structs = {
        "business": when(col("changed"), struct(*PRECEDENCE)),
        "provider": when(col("provides"), struct(*provider_columns)),
    }
    return (
        build_profiles(
            tables, since, providers, dates, *extra_dfs, attributes=attributes
        )
        .filter("changed OR provides")
        .join(
            max_per_key("type_value", _get_type_crosswalk(tables)), "type_value", "left"
        )
        .withColumns(candidate_structs)
        .withColumn("winner", greatest(*candidate_structs))
    )


def _resolved_columns() -> list[str]:
    return [f"winner.{field}" for field in CHANGE_COLUMNS]


def _get_multi_valued_pairs(tables: Tables) -> list[DataFrame]:
    """Return the distinct (join key, value) pairs for each field in ``MULTI_VALUED_FIELDS``."""
    dates = persons.get_insolvency_dates(tables["case_attr"]).select(
        "case_id", "liquidationdate"
    )
    cases = persons.get_insolvency_cases(tables["person_child"]).join(
        dates, "case_id", "left"
    )
    return [
        persons.get_registrations(tables["person_child"]),
        cases.select("per_id", "liquidationdate").distinct(),
        _get_type_crosswalk(tables),
    ]


def _get_type_crosswalk(tables: Tables) -> DataFrame:
    return keys.get_crosswalk(tables["code_lists"]).toDF(
        "type_value", "organisationtypecode"
    )


def _tally(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate per key into ``<field>_tally``: the count of ``values`` and a ``null`` flag."""
    key, field = pairs.columns
    stats = struct(count("*").alias("values"), bool_or(isnull(field)).alias("null"))
    return pairs.groupBy(key).agg(stats.alias(f"{field}_tally"), *extra_aggs)


def _build_conflict_counts() -> list[Column]:
    """Build candidate and value counts from the tallies in ``resolve_changes_with_conflicts``."""
    is_business = isnotnull("business")
    is_provider = isnotnull("provider")
    provider_name_count = coalesce("provider_name_tally.values", lit(0))
    shares_name = is_business & isnotnull("namesake")

    combinations = is_business.cast("bigint")
    # A provider candidate is null except for its name, and a business candidate can duplicate it.
    is_duplicate = shares_name & isnull("business.vat_state")
    counts = {
        "organisationname": combinations
        + provider_name_count
        - shares_name.cast("bigint")
    }
    for field in (name for name in VALUE_FIELDS if name != "organisationname"):
        value_count = lit(1)
        has_null = isnull(f"business.{field}")
        if field in MULTI_VALUED_FIELDS:
            stats = when(is_business, col(f"{field}_tally"))
            value_count = coalesce(stats["values"], value_count)
            has_null = coalesce(stats["null"], has_null)
        combinations *= value_count
        is_duplicate &= has_null
        counts[field] = value_count + (is_provider & ~has_null).cast("bigint")
    return [
        (combinations + provider_name_count - is_duplicate.cast("bigint")).alias(
            "candidates"
        ),
        struct(*[counts[field].alias(field) for field in VALUE_FIELDS]).alias(
            "value_counts"
        ),
        (is_business & is_provider).alias("both_branches"),
    ]
