"""Map source system identifiers and codes to warehouse surrogate keys and standard codes."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    pmod,
    raise_error,
    row_number,
    shiftright,
    sort_array,
    struct,
    try_add,
    when,
    xxhash64,
)

from tidemark.functions.text import split_code
from tidemark.operators.skew import salted_join
from tidemark.operators.versions import is_active
from tidemark.plans.staging import codes
from tidemark.plans.staging.persons import live_businesses

# Number of interleaved sequences for new keys. Each is numbered in its own window partition.
KEY_SERIES = 4_096
# Used keys are aggregated into ranges of 2**48, so at most 65,536 rows are collected.
_KEY_RANGE_BITS = 48


def party_keys(party: DataFrame, id_column: str = "identifier") -> DataFrame:
    """Return the lookup from ``id_column`` to ``fkpartyidentifier`` for ``KEY_SYSTEMS``."""
    return party.filter(col("sourcesystemidentifier").isin(*codes.KEY_SYSTEMS)).select(
        col("partyidentifier").alias(id_column),
        col("skpartyidentifier").alias("fkpartyidentifier"),
    )


def resolve_keys(df: DataFrame, party: DataFrame, id_column: str) -> DataFrame:
    """Replace ``id_column`` with its party keys, one row per key. Unmatched rows are dropped."""
    key_lookup = party_keys(party, id_column)
    return salted_join(key_lookup, df, [id_column], most_rows=party.count()).drop(
        id_column
    )


def generate_new_parties(
    person: DataFrame, party: DataFrame, reserved: DataFrame | None = None
) -> DataFrame:
    """Generate party rows for active businesses that have no surrogate key.

    New keys are neither in use nor reserved. They are deterministic, so retries get the same keys.
    """
    existing_ids = party_keys(party, "per_id").select("per_id").distinct()
    new_ids = live_businesses(person).join(existing_ids, "per_id", "left_anti")
    ids_with_series = new_ids.withColumn(
        "series", pmod(xxhash64("per_id"), lit(KEY_SERIES))
    )
    row_num = (
        row_number().over(Window.partitionBy("series").orderBy("per_id")).cast("bigint")
    )
    used_keys = party.select("skpartyidentifier")
    min_key, max_key = _find_unused_range(
        used_keys if reserved is None else used_keys.union(reserved)
    )
    key = try_add(lit(min_key), (row_num - 1) * KEY_SERIES + col("series"))
    key = when(key <= max_key, key)
    return ids_with_series.select(
        col("per_id").alias("partyidentifier"),
        lit(codes.MASTER_SYSTEM).alias("sourcesystemidentifier"),
        coalesce(key, raise_error("no party keys are left")).alias("skpartyidentifier"),
    )


def get_crosswalk(
    code_lists: DataFrame,
    domain: str = codes.TYPE_DOMAIN,
    system: str = codes.TYPE_SOURCE_SYSTEM,
) -> DataFrame:
    """Return the distinct ``(sourcecode, standard_code)`` pairs for a domain and source system."""
    in_scope = (col("domainname") == domain) & (col("sourcesystemname") == system)
    crosswalk = code_lists.filter((col("list_name") == "code_xref") & in_scope)
    return crosswalk.select(
        "sourcecode", col("domainreferencecode").alias("standard_code")
    ).distinct()


def unpack_codes(ref_data: DataFrame) -> DataFrame:
    """Split ``field_code`` into ``role`` and ``code_id``, dropping rows where it is null."""
    role, code_id = split_code(col("field_code"), codes.CODE_SEPARATOR)
    return ref_data.filter(isnotnull("field_code")).withColumns(
        {"role": role, "code_id": code_id}
    )


def is_provider() -> Column:
    """Return a predicate that matches service providers in the output of ``unpack_codes``."""
    is_reserved = col("code_id").startswith(codes.RESERVED_PREFIX)
    return col("role").isin(*codes.PROVIDER_ROLES) & ~is_reserved


def build_code_directory(ref_data: DataFrame, party: DataFrame) -> DataFrame:
    """Return the roles, latest description and party key count for each active code id."""
    directory = (
        unpack_codes(ref_data.filter(is_active()))
        .groupBy("code_id")
        .agg(
            array_join(sort_array(collect_set("role")), codes.CODE_SEPARATOR).alias(
                "prefixes"
            ),
            F.max(struct("modifiedon", "description"))["description"].alias(
                "description"
            ),
            bool_or(is_provider()).alias("is_provider"),
        )
    )
    key_counts = (
        party_keys(party, "code_id")
        .groupBy("code_id")
        .agg(count("*").alias("party_keys"))
    )
    return directory.join(key_counts, "code_id", "left").fillna(0, ["party_keys"])


def _find_unused_range(used_keys: DataFrame) -> tuple[int, int]:
    """Return the inclusive bounds of an unused key range.

    Prefer the range above all used keys; fall back to the widest gap if it is nearly exhausted.
    """
    buckets = used_keys.toDF("key").dropna().groupBy(shiftright("key", _KEY_RANGE_BITS))
    used_ranges = sorted(
        row[1:] for row in buckets.agg(F.min("key"), F.max("key")).collect()
    )
    with_sentinels = [(None, -(2**63) - 1), *(used_ranges or [(0, 0)]), (2**63, None)]
    gaps = [
        (prev_max + 1, next_min - 1)
        for (_, prev_max), (next_min, _) in pairwise(with_sentinels)
    ]
    min_key, max_key = gaps[-1]
    return (
        gaps[-1]
        if max_key - min_key > 2**_KEY_RANGE_BITS
        else max(gaps, key=lambda g: g[1] - g[0])
    )
