"""Data quality checks for staged rows that a refresh would process incorrectly or miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from tidemark.functions.parsing import parse_int
from tidemark.operators.reshape import union_by_name
from tidemark.plans.staging.codes import EMPLOYEES, INDUSTRY, PERSON_ATTRIBUTES, TYPE
from tidemark.plans.staging.keys import get_crosswalk
from tidemark.plans.staging.persons import get_insolvency_dates
from tidemark.sources.tables import Tables


def find_unparseable_values(
    person_attr: DataFrame, case_attr: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """Return current employee counts and insolvency dates that are non-null but fail to parse.

    Pass ``attributes`` to reuse a precomputed pivot of ``person_attr``.
    """
    employees = PERSON_ATTRIBUTES.only(EMPLOYEES)
    if attributes is None:
        attributes = employees.pivot(employees.versions(person_attr))
    raw_count = col("employees_value")
    invalid_counts = attributes.filter(
        raw_count.isNotNull() & parse_int(raw_count).isNull()
    ).select(
        lit("numberofemployees").alias("field"), "per_id", raw_count.alias("raw_value")
    )
    raw_date = col("adhoc_char_val")
    invalid_dates = (
        get_insolvency_dates(case_attr)
        .filter(raw_date.isNotNull() & isnull("liquidationdate"))
        .select(
            lit("liquidationdate").alias("field"),
            "case_id",
            raw_date.alias("raw_value"),
        )
    )
    return union_by_name(invalid_counts, invalid_dates).select(
        "field", "per_id", "case_id", "raw_value"
    )


def compute_code_coverage(person_attr: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return the person count and crosswalk status for each type and industry code in use."""
    code_attrs = PERSON_ATTRIBUTES.only(TYPE, INDUSTRY)
    value_columns = [
        col(f"{a.name}_value").alias(a.name) for a in code_attrs.attributes
    ]
    code_counts = (
        code_attrs.pivot(code_attrs.versions(person_attr))
        .unpivot([], value_columns, "attribute", "sourcecode")
        .filter(isnotnull("sourcecode"))
        .groupBy("attribute", "sourcecode")
        .agg(count("*").alias("person_count"))
    )
    targets = (
        get_crosswalk(code_lists)
        .groupBy("sourcecode")
        .agg(
            count("standard_code").alias("target_count"),
            F.max("standard_code").alias("target"),
        )
    )
    target_count = col("target_count")
    status = (
        when(target_count == 0, "unmapped")
        .when(target_count == 1, "mapped")
        .otherwise("ambiguous")
    )
    return (
        code_counts.join(targets, "sourcecode", "left")
        .fillna(0, ["target_count"])
        .select(
            *code_counts.columns,
            target_count,
            status.alias("verdict"),
            when(target_count == 1, col("target")).alias("standard_code"),
        )
    )


def count_orphans(tables: Tables) -> DataFrame:
    """Count orphaned rows per child table and foreign key. Null keys always count as orphans."""
    persons = tables["person"].select("per_id")
    cases = tables["person_child"].filter(col("kind") == "case").select("case_id")
    parties = tables["party"].select(
        col("skpartyidentifier").alias("fkpartyidentifier")
    )
    relationships = {
        "person_attr": persons,
        "person_child": persons,
        "case_attr": cases,
        "organisation": parties,
    }

    def count_table_orphans(child_table: str, parent_keys: DataFrame) -> DataFrame:
        (join_key,) = parent_keys.columns
        counts = (
            tables[child_table].groupBy(join_key).agg(count("*").alias("row_count"))
        )
        return counts.join(parent_keys.distinct(), join_key, "left_anti").select(
            lit(child_table).alias("child_table"),
            col(join_key).cast("string").alias("missing_key"),
            "row_count",
        )

    return union_by_name(
        *[count_table_orphans(*relationship) for relationship in relationships.items()]
    )


def summarise_late_arrivals(tables: Tables) -> DataFrame:
    """Count rows missed by a nightly cutoff per table and load date, with the maximum delay."""
    arrivals = [
        df.select(
            lit(name).alias("source_table"),
            col("loadedon").cast("date").alias("load_date"),
            col("modifiedon").cast("date").alias("change_date"),
        ).dropna()
        for name, df in tables.items()
    ]
    days_late = datediff("load_date", "change_date").cast("bigint")
    return (
        union_by_name(*arrivals)
        .groupBy("source_table", "load_date")
        .agg(
            count("*").alias("row_count"),
            count_if(days_late > 0).alias("missed_count"),
            F.max(days_late).alias("max_days_late"),
        )
    )
