"""Mapping status intervals and the workflow metrics derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    floor,
    isnotnull,
    lit,
    shiftright,
    struct,
    trunc,
    when,
)

from tidemark.functions.parsing import extract_json_string
from tidemark.functions.times import epoch_minutes, seconds_between
from tidemark.operators.periods import aggregate_per_step
from tidemark.operators.quantiles import values_at_ranks
from tidemark.operators.sequences import (
    block_skewed_keys,
    next_value,
    previous,
    row_number,
    add_running_columns,
)
from tidemark.plans.workflow.history import (
    APPROVED,
    IN_REVIEW,
    PUBLISHED,
    REWORK,
    USER_KEY,
    parse_status,
)
from tidemark.sources.scratch import materialize

EVENT_ORDER = ["createdon", "history_seq"]
TRANSITION_KEY = ["status", "next_status"]
# Changes for a skewed map_id are split into time blocks of this length. Changes from a bulk edit
# that share a timestamp are split further into ranges of 2**20 sequence numbers.
BLOCK_MINUTES = 30
BLOCK_NUMBER_BITS = 20


def get_valid_status_changes(entries: DataFrame) -> DataFrame:
    """Return status changes with a timestamp and a parseable status. Payloads are parsed once."""
    changes = materialize(parse_status(entries.filter(isnotnull("createdon"))))
    return changes.filter(isnotnull("status"))


def build_status_intervals(entries: DataFrame) -> DataFrame:
    """Collapse each mapping's consecutive equal statuses into intervals, numbered in time order."""
    changes = _assign_time_blocks(get_valid_status_changes(entries))
    with_previous = add_running_columns(
        changes, ["map_id"], EVENT_ORDER, previous_status=previous(col("status"))
    )
    intervals = add_running_columns(
        with_previous.filter(~col("previous_status").eqNullSafe(col("status"))),
        ["map_id"],
        EVENT_ORDER,
        stay_no=row_number(),
        next=next_value(struct("status", "createdon")),
    )
    return intervals.select(
        "map_id",
        "stay_no",
        "previous_status",
        "status",
        col("createdon").alias("entered_at"),
        col("next.status").alias("next_status"),
        col("next.createdon").alias("left_at"),
        seconds_between(col("createdon"), col("next.createdon")).alias("stay_seconds"),
    )


def find_self_approvals(entries: DataFrame) -> DataFrame:
    """Find approvals made by the user who requested the review in the preceding status change."""
    with_user = entries.withColumn(
        "user_id", extract_json_string(col("historydesc"), USER_KEY)
    )
    previous_change = previous(struct("status", "user_id", "createdon"))
    changes = add_running_columns(
        _assign_time_blocks(get_valid_status_changes(with_user)),
        ["map_id"],
        EVENT_ORDER,
        before=previous_change,
    )
    is_approval = (col("status") == APPROVED) & (col("before.status") == IN_REVIEW)
    return changes.filter(
        is_approval & (col("user_id") == col("before.user_id"))
    ).select(
        "map_id",
        "history_seq",
        "user_id",
        col("before.createdon").alias("submitted_at"),
        col("createdon").alias("approved_at"),
    )


def compute_transition_shares(transitions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``move_count``, any extra aggregates and the outgoing ``share`` per status pair."""
    counts = materialize(
        transitions.groupBy(*TRANSITION_KEY).agg(
            count("*").alias("move_count"), *extra_aggs
        )
    )
    totals = counts.groupBy("status").agg(F.sum("move_count").alias("moves_out"))
    share = col("move_count") / col("moves_out")
    return counts.join(totals, "status").select(*counts.columns, share.alias("share"))


def summarise_transitions(intervals: DataFrame) -> DataFrame:
    """Summarise status transitions with their counts, shares and exact median wait times."""
    transitions = intervals.filter(isnotnull("next_status")).select(
        *TRANSITION_KEY, "map_id", "stay_seconds"
    )
    transitions = materialize(transitions)
    median_bounds = values_at_ranks(
        transitions,
        TRANSITION_KEY,
        "stay_seconds",
        lower=lambda n: n / 2,
        upper=lambda n: (n + 1) / 2,
    )
    medians = median_bounds.select(
        *TRANSITION_KEY, ((col("lower") + col("upper")) / 2).alias("median_seconds")
    )
    return compute_transition_shares(
        transitions, count_distinct("map_id").alias("mapping_count")
    ).join(medians, TRANSITION_KEY)


def compute_daily_backlog(
    intervals: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the mapping count and earliest entry time per status as of 00:00 each day."""

    def ceil_day_offset(timestamp: Column) -> Column:
        day = timestamp.cast("date")
        return datediff(day, lit(first_day)) + (
            timestamp > day.cast("timestamp_ntz")
        ).cast("int")

    aggregations = {"mapping_count": F.sum, "oldest_entered_at": F.min}
    totals = aggregate_per_step(
        intervals.withColumns(
            {"mapping_count": lit(1), "oldest_entered_at": col("entered_at")}
        ),
        ["status"],
        ceil_day_offset(col("entered_at")),
        ceil_day_offset(col("left_at")),
        (last_day - first_day).days + 1,
        aggregations,
    )
    return totals.select(
        date_add(lit(first_day), "step").alias("day"), "status", *aggregations
    )


def compute_cycle_times(entries: DataFrame) -> DataFrame:
    """Compute publish counts, pre-publish rework counts and cycle times by mapping start month.

    Only a mapping's first change to each status matters, so there is no need to build intervals.
    """

    def first_change_to(status: str) -> Column:
        return F.min(when(col("status") == status, struct(*EVENT_ORDER)))

    started_at = F.min("createdon")
    mappings = materialize(
        get_valid_status_changes(entries)
        .groupBy("map_id")
        .agg(
            trunc(started_at.cast("date"), "month").alias("cohort_month"),
            seconds_between(started_at, first_change_to(PUBLISHED)["createdon"]).alias(
                "seconds"
            ),
            (first_change_to(REWORK) < first_change_to(PUBLISHED)).alias("reworked"),
        )
    )
    cohorts = mappings.groupBy("cohort_month").agg(
        count("*").alias("mapping_count"),
        count("seconds").alias("published_count"),
        count_if("reworked").alias("reworked_count"),
        avg("seconds").alias("mean_seconds"),
    )
    percentiles = values_at_ranks(
        mappings, ["cohort_month"], "seconds", p90_seconds=lambda n: n * 9 / 10
    )
    return cohorts.join(percentiles, "cohort_month", "left")


def _assign_time_blocks(changes: DataFrame) -> DataFrame:
    time_block = floor(epoch_minutes(col("createdon")) / BLOCK_MINUTES)
    tie_breaker = ("createdon", shiftright("history_seq", BLOCK_NUMBER_BITS))
    return block_skewed_keys(changes, ["map_id"], time_block, ties=tie_breaker)
