"""The current state of each person in the staging tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tidemark.functions.parsing import parse_timestamp
from tidemark.operators.reshape import max_per_key
from tidemark.operators.skew import salted_join
from tidemark.operators.versions import (
    filter_latest_version,
    is_active,
    get_latest_per_key,
)
from tidemark.plans.staging import codes
from tidemark.plans.staging.codes import PERSON_ATTRIBUTES


def get_active_businesses(person: DataFrame) -> DataFrame:
    """Return the active business rows. A business may have multiple change records."""
    is_business = col("per_or_bus_flg") == codes.BUSINESS
    return person.filter(is_business & is_active() & isnotnull("per_id"))


def live_businesses(person: DataFrame) -> DataFrame:
    """Return the distinct ids of businesses that have an active row."""
    return get_active_businesses(person).select("per_id").distinct()


def get_current_attributes(person_attr: DataFrame) -> DataFrame:
    """Return each person's keep/clear/set action for VAT number, employees, type and industry."""
    return PERSON_ATTRIBUTES.pivot(PERSON_ATTRIBUTES.versions(person_attr))


def get_attributes_for_all_persons(person_attr: DataFrame) -> DataFrame:
    """Like ``get_current_attributes``, plus a row of nulls for every other person in the input."""
    versions = PERSON_ATTRIBUTES.versions(person_attr, every_entity=True)
    return PERSON_ATTRIBUTES.pivot(versions, every_entity=True)


def get_identities(person_child: DataFrame) -> DataFrame:
    """Map active registration and name rows to their master table columns.

    A null registration number still sets ``registered``; a name with a null type is ignored.
    """
    is_name = col("kind") == "name"
    is_trading = col("type_cd") == codes.TRADING_NAME
    return _filter_active(person_child, _is_registration() | is_name).select(
        "per_id",
        _is_registration().alias("registered"),
        when(_is_registration(), col("per_id_nbr")).alias("businessregistrationnumber"),
        when(is_name & is_trading, col("entity_name")).alias("tradingname"),
        when(is_name & ~is_trading, col("entity_name")).alias("organisationname"),
    )


def names(person_child: DataFrame) -> DataFrame:
    """Return each person's maximum trading name and maximum name of any other non-null type."""
    names_df = get_identities(person_child.filter(col("kind") == "name"))
    return max_per_key(
        "per_id", names_df.select("per_id", "tradingname", "organisationname")
    )


def get_registrations(person_child: DataFrame) -> DataFrame:
    """Return each person's distinct active registration numbers, including null."""
    registration_number = col("per_id_nbr").alias("businessregistrationnumber")
    return (
        _filter_active(person_child, _is_registration())
        .select("per_id", registration_number)
        .distinct()
    )


def get_insolvency_cases(person_child: DataFrame) -> DataFrame:
    """Return each person's distinct active insolvency cases."""
    is_insolvency = (col("kind") == "case") & (col("type_cd") == codes.INSOLVENCY_CASE)
    return (
        _filter_active(person_child, is_insolvency)
        .select("per_id", "case_id")
        .distinct()
    )


def get_insolvency_dates(case_attr: DataFrame) -> DataFrame:
    """Return the distinct dates, raw and parsed, at each case's highest active sequence number."""
    return filter_latest_version(
        _get_date_versions(case_attr), ["case_id"], "seq_num"
    ).distinct()


def get_liquidations(person_child: DataFrame, case_attr: DataFrame) -> DataFrame:
    """Return insolvency cases with a parseable current date, breaking ties by the latest date."""
    versions = _get_date_versions(case_attr).drop("adhoc_char_val")
    dates = get_latest_per_key(
        versions, ["case_id"], ["seq_num", "liquidationdate"]
    ).dropna()
    cases = salted_join(get_insolvency_cases(person_child), dates, ["case_id"])
    return cases.select("per_id", "case_id", "liquidationdate")


def _get_date_versions(case_attr: DataFrame) -> DataFrame:
    dates = case_attr.filter(
        (col("char_type_cd") == codes.INSOLVENCY_DATE) & is_active()
    )
    liquidation_date = parse_timestamp(col("adhoc_char_val")).alias("liquidationdate")
    return dates.select("case_id", "adhoc_char_val", "seq_num", liquidation_date)


def _is_registration() -> Column:
    return (col("kind") == "id") & (col("type_cd") == codes.REGISTRATION_ID)


def _filter_active(person_child: DataFrame, condition: Column) -> DataFrame:
    return person_child.filter(condition & is_active() & isnotnull("per_id"))
