"""Application deployment extraction and duration metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    replace,
    size,
    struct,
    substring_index,
    when,
)

from tidemark.functions.text import regexp_extract_or_null, remove_suffix
from tidemark.operators.sequences import (
    next_value,
    add_running_columns,
    trailing_values,
)
from tidemark.plans.logs.records import assign_blocks
from tidemark.plans.logs.server_log import ServerLog
from tidemark.sources.scratch import materialize

# Log messages that mark the start and finish of a deployment.
START_PATTERN = r"^Installing application ([^ ]+)\z"
FINISH_PATTERN = r"^Application ([^ ]+) installed in ([0-9][0-9,]{0,14}) ms\z"
_FILTER_PHRASES = ("Installing application ", " installed in ")

QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def extract_deployments(log: ServerLog) -> DataFrame:
    """Return one row per start, marked finished if the run's next event on its path is a finish."""
    message = col("message")
    events = log.dated_messages(*_FILTER_PHRASES).withColumns(
        {
            "path": coalesce(
                regexp_extract_or_null(message, START_PATTERN),
                regexp_extract_or_null(message, FINISH_PATTERN),
            ),
            "duration_ms": replace(
                regexp_extract_or_null(message, FINISH_PATTERN, 2), lit(",")
            ).cast("bigint"),
        }
    )
    events = assign_blocks(
        materialize(events.drop("message")).filter(isnotnull("path"))
    )
    paired = add_running_columns(
        events,
        ["log_file", "path"],
        ["position"],
        next=next_value(struct("run_no", "ts", "duration_ms")),
    )
    is_finished = (col("next.run_no") == col("run_no")) & isnotnull("next.duration_ms")
    return paired.filter(isnull("duration_ms")).select(
        "log_file",
        col("position").alias("byte_pos"),
        "run_no",
        remove_suffix(substring_index("path", "/", -1), ".war").alias("app"),
        col("ts").alias("started_at"),
        when(is_finished, col("next.ts")).alias("finished_at"),
        when(is_finished, col("next.duration_ms")).alias("duration_ms"),
    )


def find_slow_deployments(
    deployments: DataFrame, window_size: int, factor: int
) -> DataFrame:
    """Find deployments that took over ``factor`` times the trailing mean for their app and file."""
    duration = col("duration_ms")
    finished = deployments.filter(duration.isNotNull())
    finished = materialize(finished.select("log_file", "byte_pos", "app", duration))
    with_baseline = add_running_columns(
        assign_blocks(finished),
        ["log_file", "app"],
        ["position"],
        baseline=trailing_values(duration, window_size),
    )
    baseline_count = size("baseline").cast("bigint")
    baseline_sum = aggregate("baseline", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return with_baseline.filter(
        duration * baseline_count > baseline_sum * factor
    ).select(
        "log_file",
        col("position").alias("byte_pos"),
        "app",
        duration,
        baseline_count.alias("baseline_count"),
        (baseline_sum / baseline_count).alias("baseline_ms"),
    )


def compute_duration_percentiles(deployments: DataFrame) -> DataFrame:
    """Compute exact counts and maximum duration per app, plus sketch-based percentile estimates."""
    estimates = percentile_approx(
        "duration_ms", list(QUANTILES.values()), accuracy=2_000
    )
    return deployments.groupBy("app").agg(
        count("duration_ms").alias("finished_count"),
        count_if(isnull("duration_ms")).alias("unfinished_count"),
        F.max("duration_ms").alias("max_ms"),
        *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
    )
