"""Failure analysis across all servers: exceptions, frequent stack frames and thread leaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    col,
    count,
    count_distinct,
    element_at,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)

from tidemark.functions.text import regexp_extract_or_null, contains_any
from tidemark.plans.logs.parsing import strip_trailing_cr
from tidemark.plans.logs.records import deduplicate_lines
from tidemark.plans.logs.server_log import ServerLog
from tidemark.sources.scratch import materialize

# Log patterns for exceptions, stack frames and thread leaks.
EXCEPTION_PATTERN = r"^(?: *|Caused by: )([A-Za-z0-9._$]*(?:Exception|Error))(?::|\z)"
EXCEPTION_SUFFIXES = ("Exception", "Error")
FRAME_PREFIX = "\tat "
THREAD_LEAK_PATTERN = r"^Application \[([^\]]+)\] left thread \[([^\]]+)\] running\z"


def group_exceptions(log: ServerLog) -> DataFrame:
    """Group records containing an exception by first exception, root cause and top frame."""
    messages = array_prepend("tail", col("message"))
    candidates = F.filter(
        messages, lambda text: contains_any(text, *EXCEPTION_SUFFIXES)
    )
    exception_chain = array_compact(
        transform(
            candidates, lambda text: regexp_extract_or_null(text, EXCEPTION_PATTERN)
        )
    )
    frames = F.filter(messages, lambda text: text.startswith(FRAME_PREFIX))
    return (
        log.records("message", mentioning=(*EXCEPTION_SUFFIXES, FRAME_PREFIX))
        .filter(size(exception_chain) > 0)
        .withColumns({"chain": exception_chain, "frame": get(frames, 0)})
        .select(
            "log_file",
            "ts",
            element_at("chain", 1).alias("exception"),
            element_at("chain", -1).alias("root_cause"),
            _extract_frame(col("frame")).alias("top_frame"),
        )
        .groupBy("exception", "root_cause", "top_frame")
        .agg(
            count("*").alias("record_count"),
            count_distinct("log_file").alias("file_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def find_frequent_frames(server_log: DataFrame, min_share: float) -> DataFrame:
    """Find stack frames making up at least ``min_share`` of all frame lines, using exact counts."""
    lines = deduplicate_lines(server_log.filter(col("line").startswith(FRAME_PREFIX)))
    counts = lines.groupBy(
        _extract_frame(strip_trailing_cr(col("line"))).alias("frame")
    ).count()
    counts = materialize(counts)
    total = counts.select(F.sum("count")).scalar()
    return counts.filter(col("count") / total >= min_share).select(
        "frame", col("count").alias("count_estimate"), total.alias("total_frames")
    )


def summarise_thread_leaks(log: ServerLog) -> DataFrame:
    """Count leak warnings and affected runs and files per application and thread family."""
    warnings = log.dated_messages("] left thread [").filter(
        col("message").rlike(THREAD_LEAK_PATTERN)
    )
    thread_family = regexp_replace(
        regexp_extract("message", THREAD_LEAK_PATTERN, 2), "[0-9]+", "#"
    )
    group_keys = ["app", "thread_family"]
    return (
        warnings.withColumns(
            {
                "app": regexp_extract("message", THREAD_LEAK_PATTERN, 1),
                "thread_family": thread_family,
            }
        )
        .groupBy(*group_keys, "log_file")
        .agg(count("*").alias("warnings"), count_distinct("run_no").alias("runs"))
        .groupBy(*group_keys)
        .agg(
            F.sum("warnings").alias("warning_count"),
            F.sum("runs").alias("run_count"),
            count("*").alias("file_count"),
        )
    )


def _extract_frame(text: Column) -> Column:
    return when(text.startswith(FRAME_PREFIX), substr(text, lit(len(FRAME_PREFIX) + 1)))
