"""Crash prediction and anomaly detection for server runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tidemark.functions.times import local_time, millis_between
from tidemark.operators.learning import HASHED_FEATURES, predict_risk
from tidemark.operators.sequences import (
    block_by_ranges,
    running_sum,
    add_running_columns,
    trailing_values,
)
from tidemark.operators.skew import salted_join
from tidemark.plans.logs.runs import (
    RUN_KEY,
    add_cumulative_columns,
    extract_launch_options,
    extract_server_runs,
    summarise_runs,
)
from tidemark.plans.logs.server_log import ServerLog
from tidemark.plans.logs.templates import assign_templates
from tidemark.sources.scratch import materialize

RECENT_RUNS = 5
_MIN_SPREAD = 0.25


def predict_crash_risk(log: ServerLog, training_cutoff: datetime) -> DataFrame:
    """Train on runs that started before the cutoff and predict the crash risk of later runs.

    Features use only data available at launch: the options and the outcomes of previous runs.
    """
    runs = materialize(extract_server_runs(log).select(*RUN_KEY, "first_ts", "outcome"))
    runs = add_cumulative_columns(
        runs, recent=trailing_values(col("outcome"), RECENT_RUNS)
    )
    # Hash first to bound the set size, regardless of how many options a run reports.
    option_hash = pmod(xxhash64("name", "value"), lit(HASHED_FEATURES)).cast("string")
    options = (
        extract_launch_options(log)
        .groupBy(*RUN_KEY)
        .agg(collect_set(option_hash).alias("options"))
    )
    crash_count = size("recent") - size(array_remove("recent", "crashed"))
    history_features = array(
        concat_ws("=", lit("previous"), try_element_at("recent", lit(-1))),
        concat_ws("=", lit("crashes"), crash_count.cast("string")),
    )
    features_df = materialize(
        runs.filter((col("run_no") >= 1) & isnotnull("first_ts"))
        .join(options, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            (col("outcome") == "crashed").alias("crashed"),
            coalesce(
                concat(history_features, sort_array("options")), history_features
            ).alias("features"),
            (col("first_ts") < local_time(training_cutoff)).alias("known"),
        )
    )
    training_df = features_df.filter("known")
    scoring_df = features_df.filter("not known")
    return predict_risk(training_df, scoring_df, "features", "crashed").drop(
        "features", "known"
    )


def rank_anomalous_runs(log: ServerLog) -> DataFrame:
    """Rank all runs by anomaly score and report the top contributing metric for each.

    Metrics are message template rarity, share of severe records, record count, duration and
    startup time. Each is scored by its deviation from the median, scaled by its spread.
    """
    records = log.records("layout", "level", "logger", "message")
    records = materialize(records.drop("tail", "line_count"))
    severe_count = count_if(col("level") == "SEVERE").alias("severe_count")
    runs = materialize(summarise_runs(records, severe_count))
    # A file may begin mid-run or mid-record; this truncation should not count as an anomaly.
    has_run_start = col("run_no") > 0
    messages = records.filter(has_run_start | isnotnull("level")).select(
        *RUN_KEY, "logger", "message"
    )
    duration_ms = millis_between(col("first_ts"), col("last_ts"))
    metrics = {
        "rare message": F.log(runs.count() / col("rarest.runs")),
        "severe errors": log1p(100 * col("severe_count") / col("record_count")),
        "record count": when(has_run_start, F.log("record_count")),
        "duration": when(has_run_start, log1p(duration_ms)),
        "start-up time": log1p("startup_ms"),
    }
    rarest_templates = _compute_template_rarity(assign_templates(messages))
    run_metrics = materialize(
        runs.join(rarest_templates, RUN_KEY, "left").withColumns(metrics)
    )
    scored = _rank_by_score(_add_anomaly_score(run_metrics, list(metrics)))
    template = col("rarest.template").alias("rarest_template")
    return scored.select("rank", *RUN_KEY, "outcome", "score", "reason", template)


def _compute_template_rarity(messages: DataFrame) -> DataFrame:
    run_templates = materialize(messages.select(*RUN_KEY, "template").distinct())
    run_counts = materialize(
        run_templates.groupBy("template").agg(count("*").alias("runs"))
    )
    rarest = F.min(struct("runs", "template")).alias("rarest")
    return (
        salted_join(run_templates, run_counts, ["template"])
        .groupBy(*RUN_KEY)
        .agg(rarest)
    )


def _add_anomaly_score(runs: DataFrame, metrics: list[str]) -> DataFrame:
    deciles = runs.agg(
        *[percentile_approx(name, [0.1, 0.5, 0.9]) for name in metrics]
    ).first()

    def compute_abs_z_score(
        name: str, p10: float = 0, median: float = 0, p90: float = 0
    ) -> Column:
        # In a normal distribution, p10 and p90 are 2.56 standard deviations apart.
        robust_stddev = max((p90 - p10) / 2.56, _MIN_SPREAD)
        return coalesce(F.abs(col(name) - median) / robust_stddev, lit(0.0))

    z_scores = {
        name: compute_abs_z_score(name, *(quantiles or []))
        for name, quantiles in zip(metrics, deciles)
    }
    named_scores = [
        struct(z.alias("away"), lit(name).alias("name")) for name, z in z_scores.items()
    ]
    score = sqrt(sum(z * z for z in z_scores.values()))
    return runs.withColumns({"score": score, "reason": greatest(*named_scores)["name"]})


def _rank_by_score(runs: DataFrame) -> DataFrame:
    """Rank runs by descending score. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    scores = (
        runs.groupBy("score").count().selectExpr("*", "0 AS ranking", "-score AS place")
    )
    scores = block_by_ranges(scores, ["ranking"], ["place"])
    ranks = add_running_columns(
        scores, ["ranking"], ["place"], reached=running_sum(col("count"))
    )
    return salted_join(
        runs, ranks.selectExpr("score", "reached - count + 1 AS rank"), ["score"]
    )
