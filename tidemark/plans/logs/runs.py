"""Extract server runs (one boot to the next), their outcomes and their launch options."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    regexp_extract,
    shiftright,
    substr,
    when,
)

from tidemark.functions.text import split_code
from tidemark.functions.times import millis_between
from tidemark.operators.sequences import (
    RunningWindow,
    next_value,
    previous,
    running_sum,
    add_running_columns,
)
from tidemark.plans.logs.server_log import ServerLog
from tidemark.sources.scratch import materialize

# Prefixes of server lifecycle messages.
READY_MARKER = "Server ready after "
STOP_MARKER = "Stop request accepted"
OPTION_MARKER = "Launch option: "

RUN_KEY = ["log_file", "run_no"]
OUTCOMES = ("unknown", "started", "stopped", "crashed")
# A block holds at most 2**14 consecutive runs of a file.
BLOCK_RUN_BITS = 14


def extract_server_runs(log: ServerLog) -> DataFrame:
    """One row per run, with its extent, start-up time and the ``outcome`` of its last marker."""
    return summarise_runs(
        log.records("layout", "message", mentioning=(READY_MARKER, STOP_MARKER))
    )


def summarise_runs(records: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate assembled records as in ``extract_server_runs``, plus any extra aggregates."""
    message = col("message")
    is_dated = col("layout") == "dated"
    startup_ms = regexp_extract(
        message, rf"^{READY_MARKER}([0-9]{{1,15}}) ms\z", 1
    ).try_cast("bigint")
    marker = (
        when(col("layout") == "banner", OUTCOMES.index("crashed"))
        .when(is_dated & message.startswith(STOP_MARKER), OUTCOMES.index("stopped"))
        .when(isnotnull("startup_ms"), OUTCOMES.index("started"))
    )

    def position_if_not_null(col_name: str) -> Column:
        return when(isnotnull(col_name), col("position"))

    last_marker = coalesce(max_by("marker", position_if_not_null("marker")), lit(0))
    return (
        records.withColumn(
            "startup_ms", when(is_dated & message.startswith(READY_MARKER), startup_ms)
        )
        .withColumn("marker", marker)
        .groupBy(*RUN_KEY)
        .agg(
            F.min("position").alias("start_pos"),
            count("*").alias("record_count"),
            F.min(when(is_dated, col("ts"))).alias("first_ts"),
            F.max(when(is_dated, col("ts"))).alias("last_ts"),
            lit(list(OUTCOMES))[last_marker].alias("outcome"),
            min_by("startup_ms", position_if_not_null("startup_ms")).alias(
                "startup_ms"
            ),
            *extra_aggregates,
        )
    )


def add_cumulative_columns(runs: DataFrame, **columns: RunningWindow) -> DataFrame:
    """Add running columns over the runs of each file. Expects one row per run."""
    runs_with_block = runs.withColumn("block", shiftright("run_no", BLOCK_RUN_BITS))
    return add_running_columns(
        runs_with_block, ["log_file"], ["run_no"], **columns
    ).drop("block")


def find_crash_loops(runs: DataFrame) -> DataFrame:
    """Find streaks of crashed runs, with the outage from first crash to recovery run start."""
    is_crashed = col("outcome") == "crashed"
    non_crash_flag = (~is_crashed).cast("int")
    # Gaps and islands: counting earlier non-crashed runs groups a streak with the run that ends it.
    runs_with_counts = add_cumulative_columns(
        materialize(runs), survivors=running_sum(non_crash_flag)
    )
    return (
        runs_with_counts.groupBy(
            "log_file", (col("survivors") - non_crash_flag).alias("streak")
        )
        .agg(
            F.min("run_no").alias("first_run_no"),
            count_if(is_crashed).alias("crash_count"),
            min_by("last_ts", "run_no").alias("down_from"),
            F.max(when(~is_crashed, col("first_ts"))).alias("up_again"),
        )
        .filter(col("crash_count") > 0)
        .withColumn("outage_ms", millis_between(col("down_from"), col("up_again")))
        .drop("streak")
    )


def extract_launch_options(log: ServerLog) -> DataFrame:
    """Return the last logged ``value`` for each run and option ``name``."""
    setting = substr("message", lit(len(OPTION_MARKER) + 1))
    name, value = split_code(setting, "=")
    return (
        log.dated_messages(OPTION_MARKER)
        .filter(col("message").startswith(OPTION_MARKER) & setting.contains("="))
        .groupBy(*RUN_KEY, name.alias("name"))
        .agg(max_by(value, "byte_pos").alias("value"))
    )


def detect_option_changes(options: DataFrame) -> DataFrame:
    """Find options added, removed or changed since the file's previous run that logged any."""
    options = materialize(options)
    run_no = col("run_no")
    adjacent_runs = add_cumulative_columns(
        options.select(*RUN_KEY).distinct(),
        earlier=previous(run_no),
        later=next_value(run_no),
    )
    joined = options.join(adjacent_runs, RUN_KEY)
    join_keys = ["log_file", "run_no", "name", "previous_run_no"]
    new_values = joined.select("log_file", run_no, "name", "earlier", "value").toDF(
        *join_keys, "new_value"
    )
    old_values = joined.select("log_file", "later", "name", run_no, "value").toDF(
        *join_keys, "old_value"
    )
    comparison = old_values.dropna().join(new_values.dropna(), join_keys, "full")
    return comparison.filter(~col("old_value").eqNullSafe(col("new_value")))
