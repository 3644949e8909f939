"""Predict mapping outcomes from historical status transitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, floor, isnotnull, isnull, lit, log2

from tidemark.functions.times import local_time
from tidemark.operators.learning import predict_by_context
from tidemark.operators.markov import absorption_probabilities
from tidemark.plans.workflow.history import PUBLISHED, WITHDRAWN
from tidemark.plans.workflow.stays import TRANSITION_KEY, compute_transition_shares
from tidemark.sources.scratch import materialize


def compute_publish_probabilities(intervals: DataFrame) -> DataFrame:
    """Estimate each mapping's publish probability from its status and the observed transitions."""
    intervals = materialize(intervals.select("map_id", *TRANSITION_KEY))
    transitions = compute_transition_shares(intervals.filter(isnotnull("next_status")))
    transitions = transitions.withColumnsRenamed(
        {"status": "state", "next_status": "next_state"}
    )
    probabilities = absorption_probabilities(transitions, PUBLISHED, [WITHDRAWN]).toDF(
        "status", "publish_chance"
    )
    return (
        intervals.filter(isnull("next_status"))
        .join(probabilities, "status", "left")
        .select("map_id", "status", "publish_chance")
        .fillna(0.0, ["publish_chance"])
    )


def predict_next_statuses(intervals: DataFrame, trained_before: datetime) -> DataFrame:
    """Train on intervals that ended before the cutoff and predict the next status for the rest.

    The features are the status, the previous status and the log2 bucket of the interval number.
    """
    features = materialize(
        intervals.select(
            "map_id",
            "stay_no",
            "status",
            col("next_status").alias("actual_next"),
            concat_ws(":", lit("from"), "previous_status").alias("origin"),
            floor(log2("stay_no")).alias("progress"),
            (col("left_at") < local_time(trained_before))
            .eqNullSafe(True)
            .alias("known"),
        )
    )
    predictions = predict_by_context(
        features.filter("known"),
        features.filter("not known"),
        ["status", "origin", "progress"],
        "actual_next",
    )
    predictions = predictions.withColumnRenamed("predicted", "predicted_next")
    return predictions.drop("origin", "progress", "known")
