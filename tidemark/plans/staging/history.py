"""Point-in-time queries over person attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    isnotnull,
    last_day,
    lead,
    lit,
    month,
    year,
)

from tidemark.functions.parsing import parse_int
from tidemark.operators.lookups import build_key_filter
from tidemark.operators.periods import aggregate_per_step
from tidemark.plans.staging.codes import EMPLOYEES, PERSON_ATTRIBUTES, TYPE, VAT
from tidemark.plans.staging.persons import get_liquidations, live_businesses
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import Tables


def get_attributes_as_of_insolvency(tables: Tables) -> DataFrame:
    """Return the person's VAT number, employee count and type as of each case's insolvency date."""
    cases = materialize(
        get_liquidations(tables["person_child"], tables["case_attr"]).withColumn(
            "day", col("liquidationdate").cast("date")
        )
    )
    attributes = PERSON_ATTRIBUTES.only(VAT, EMPLOYEES, TYPE)
    history = build_key_filter(cases.select("per_id"))(tables["person_attr"], "per_id")
    as_of_values = attributes.as_of(attributes.versions(history), cases)
    return cases.join(as_of_values, ["per_id", "day"]).drop("day")


def count_businesses_per_month(
    tables: Tables, first_month: date, months: int
) -> DataFrame:
    """Count active businesses and sum their employees by type at each month end."""
    attributes = PERSON_ATTRIBUTES.only(TYPE, EMPLOYEES)
    values = attributes.dated_values(attributes.versions(tables["person_attr"]))
    values = values.join(live_businesses(tables["person"]), "per_id", "left_semi")

    # Both attributes share one window, so their validity periods are merged without a join.
    window = Window.partitionBy("per_id").orderBy("effdt", "char_type_cd")
    month_offset = (
        (year("effdt") - first_month.year) * 12 + month("effdt") - first_month.month
    )
    periods = values.select(
        month_offset.alias("month"),
        lead(month_offset).over(window).alias("next_month"),
        *attributes.carried_values(window),
    )
    periods_with_type = periods.filter(isnotnull("type_value")).withColumns(
        {
            "business_count": lit(1),
            "employee_sum": coalesce(parse_int(col("employees_value")), lit(0)),
        }
    )
    measures = {"business_count": F.sum, "employee_sum": F.sum}
    totals = aggregate_per_step(
        periods_with_type,
        ["type_value"],
        col("month"),
        col("next_month"),
        months,
        measures,
    )
    month_end = last_day(add_months(lit(first_month), "step")).alias("month_end")
    return totals.select(month_end, "type_value", *measures)
