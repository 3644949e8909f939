"""Track the latest status of each mapping from a stream of audit entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.workflow.history import (
    parse_status,
    get_status_entries,
    lookup_type_ids,
)
from tidemark.sources.store import Upsert
from tidemark.streaming.runner import write_stream_to_store

STATUSES = "statuses"


def start_latest_statuses_stream(
    object_history: DataFrame,
    code_lists: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``statuses`` table with each mapping's latest status change and change count."""
    latest_change = F.max(struct("history_seq", "status", "createdon"))
    latest_statuses = (
        parse_status(get_status_entries(object_history, lookup_type_ids(code_lists)))
        .groupBy("map_id")
        .agg(latest_change.alias("last"), count("*").alias("change_count"))
        .select("map_id", "last.*", "change_count")
    )
    return write_stream_to_store(
        latest_statuses,
        output,
        lambda _, batch_df: {STATUSES: Upsert(batch_df, ["map_id"])},
        every,
    )
