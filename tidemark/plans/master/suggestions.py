"""Predict an organisation's type from its name and size."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    floor,
    isnotnull,
    lit,
    log2,
    substring_index,
    when,
)

from tidemark.functions.text import normalise_name
from tidemark.functions.times import local_time
from tidemark.operators.learning import predict_class


def predict_organisation_types(
    organisation: DataFrame, trained_before: datetime
) -> DataFrame:
    """Train on labelled organisations created before the cutoff and predict types for the rest."""
    dataset = organisation.select(
        "fkpartyidentifier",
        "sourcesystemidentifier",
        col("organisationtypecode").alias("actual_type"),
        "createdon",
        _build_features().alias("features"),
    )
    is_before_cutoff = (col("createdon") < local_time(trained_before)).eqNullSafe(True)
    is_training = is_before_cutoff & isnotnull("actual_type")
    predictions = predict_class(
        dataset.filter(is_training),
        dataset.filter(~is_training),
        "features",
        "actual_type",
    )
    return predictions.drop("createdon", "features").withColumnRenamed(
        "predicted", "predicted_type"
    )


def _build_features() -> Column:
    """Build categorical features for legal form, size and presence of a trading name.

    The last word of a name is usually its legal form; the other words have little predictive value.
    """
    name = normalise_name(coalesce("organisationname", "tradingname"))
    employees = col("numberofemployees")
    size_bucket = when(employees > 0, floor(log2(employees))).when(employees <= 0, -1)
    features = {
        "form": substring_index(name, " ", -1),
        "size": size_bucket,
        "trades": isnotnull("tradingname"),
    }
    return array(
        *[concat_ws("=", lit(k), v.cast("string")) for k, v in features.items()]
    )
