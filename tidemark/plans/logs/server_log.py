"""Access server log records, either assembled on demand or read from a materialized table.

Both implementations return the same rows for the requested fields. Materializing pays off from the
second analysis onwards, because lines no longer need to be parsed or shuffled into records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tidemark.functions.text import contains_any
from tidemark.plans.logs.parsing import message_if_contains
from tidemark.plans.logs.records import (
    BOOT_MARKER,
    classify_lines,
    assemble_records,
    assign_blocks,
)
from tidemark.sources.tables import Source, read_table, read_saved_table

ASSEMBLED_LOG_TABLE = "folded_log"

_BASE_COLUMNS = ("log_file", "position", "run_no", "ts", "line_count")


@dataclass(frozen=True)
class RawLog:
    """Raw lines from the collector, possibly out of order or duplicated."""

    lines: DataFrame

    def records(self, *fields: str, mentioning: Sequence[str] = ()) -> DataFrame:
        """Return each record's file, position, ``run_no``, ``ts``, ``line_count`` and ``fields``.

        Requesting ``message`` also adds ``tail``, the messages of the remaining lines. If
        ``mentioning`` is given, messages that contain none of its phrases may be null.
        """
        lines = classify_lines(assign_blocks(self.lines))
        if mentioning:
            lines = lines.withColumn("message", message_if_contains(*mentioning))
        derived_columns = {"line_count": size("lines").cast("bigint")}
        if "message" in fields:
            derived_columns["tail"] = F.slice("lines.message", 2, size("lines"))
        return _select_fields(
            assemble_records(lines, fields).withColumns(derived_columns), fields
        )

    def dated_messages(self, *phrases: str) -> DataFrame:
        """Return dated records whose message contains any of the phrases, with their ``run_no``.

        Dated and boot lines always start a record, so other lines can be dropped before parsing.
        """
        is_relevant = col("line").startswith(BOOT_MARKER) | contains_any(
            col("line"), *phrases
        )
        relevant_lines = classify_lines(assign_blocks(self.lines.filter(is_relevant)))
        return _select_dated_messages(
            assemble_records(relevant_lines, ["layout", "message"]), phrases
        )


@dataclass(frozen=True)
class MaterializedLog:
    """Records saved by ``fold_logs``, exposed through the same interface as ``RawLog``."""

    saved: DataFrame

    def records(self, *fields: str, mentioning: Sequence[str] = ()) -> DataFrame:
        return _select_fields(self.saved, fields)

    def dated_messages(self, *phrases: str) -> DataFrame:
        return _select_dated_messages(self.saved, phrases)


ServerLog = RawLog | MaterializedLog


def open_log(spark: SparkSession, source: Source) -> ServerLog:
    """Open the materialized log if the source has one, falling back to the raw lines."""
    saved_records = read_saved_table(spark, source, ASSEMBLED_LOG_TABLE)
    if saved_records is None:
        return RawLog(read_table(spark, source, "server_log"))
    return MaterializedLog(saved_records)


def _select_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    return records.select(
        *_BASE_COLUMNS, *fields, *(["tail"] if "message" in fields else [])
    )


def _select_dated_messages(records: DataFrame, phrases: Sequence[str]) -> DataFrame:
    is_relevant = (col("layout") == "dated") & contains_any(col("message"), *phrases)
    return records.filter(is_relevant).select(
        "log_file", col("position").alias("byte_pos"), "run_no", "ts", "message"
    )
