"""Queries over delivered log lines, which may be out of order or duplicated.

Record and run queries reuse the output of ``fold_logs`` if the source includes it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    isnotnull,
    when,
)

from tidemark.functions.times import hour_start
from tidemark.plans.logs import deployments, failures, outlook, records, runs
from tidemark.plans.logs.parsing import parse_lines
from tidemark.plans.logs.server_log import open_log
from tidemark.plans.logs.templates import assign_templates
from tidemark.sources.tables import read_table


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated lines, numbered within each file."""
    return records.add_line_numbers(_read_server_log(spark, data_dir))


def log_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each file's missing byte ranges, so they can be re-requested from the collector."""
    return records.find_missing_ranges(_read_server_log(spark, data_dir))


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and parse their layout, date, time, level, thread and logger."""
    return parse_lines(
        records.deduplicate_lines(_read_server_log(spark, data_dir))
    ).drop("line")


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble header lines and their stack traces into records, forward-filling the date."""
    assembled = open_log(spark, data_dir).records("layout", *records.RECORD_FIELDS)
    leading_cols = ["log_file", col("position").alias("byte_pos"), "layout", "ts"]
    detail = when(col("line_count") > 1, array_join("tail", "\n")).alias("detail")
    return assembled.select(*leading_cols, *records.RECORD_FIELDS, "line_count", detail)


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, lines and files per hour, level and logger."""
    return (
        open_log(spark, data_dir)
        .records("level", "logger")
        .filter(isnotnull("level"))
        .groupBy(hour_start(col("ts")).alias("hour_start"), "level", "logger")
        .agg(
            count("*").alias("record_count"),
            F.sum("line_count").alias("line_count"),
            count_distinct("log_file").alias("file_count"),
        )
    )


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server runs in each log, labelled started, stopped, crashed or unknown."""
    return runs.extract_server_runs(open_log(spark, data_dir))


def log_crash_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of consecutive crashed runs and the downtime each caused."""
    return runs.find_crash_loops(log_runs(spark, data_dir))


def log_option_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find launch options that changed between consecutive boots of a server."""
    return runs.detect_option_changes(
        runs.extract_launch_options(open_log(spark, data_dir))
    )


def log_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application deployments with finish time and duration, including unfinished ones."""
    return deployments.extract_deployments(open_log(spark, data_dir))


def slow_deployments(
    spark: SparkSession, data_dir: str, *, recent: int = 10, factor: int = 3
) -> DataFrame:
    """Find deployments that took over ``factor`` times the app's trailing mean on that server."""
    return deployments.find_slow_deployments(
        log_deployments(spark, data_dir), recent, factor
    )


def deployment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 deployment durations per application across all servers."""
    return deployments.compute_duration_percentiles(log_deployments(spark, data_dir))


def log_exception_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stack traces from all servers by exception, root cause and top frame."""
    return failures.group_exceptions(open_log(spark, data_dir))


def frequent_stack_frames(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the code locations that appear most often in stack traces."""
    return failures.find_frequent_frames(_read_server_log(spark, data_dir), share)


def log_thread_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise threads left running at shutdown by application and thread family."""
    return failures.summarise_thread_leaks(open_log(spark, data_dir))


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its mined message template."""
    assembled = open_log(spark, data_dir).records("logger", "message")
    messages = assembled.select(
        "log_file", col("position").alias("byte_pos"), "logger", "message"
    )
    return assign_templates(messages)


def crash_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_before: datetime = datetime(2024, 9, 1),
) -> DataFrame:
    """Predict crash risk for later runs, training on the options and history of earlier ones."""
    return outlook.predict_crash_risk(open_log(spark, data_dir), trained_before)


def unusual_server_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by an anomaly score based on their messages and timings."""
    return outlook.rank_anomalous_runs(open_log(spark, data_dir))


def _read_server_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "server_log")
