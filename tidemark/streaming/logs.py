"""Incrementally update log tables from a stream of log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    make_dt_interval,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.times import epoch_millis, from_epoch_millis, epoch_minutes
from tidemark.operators.reshape import union_by_name
from tidemark.operators.sequences import next_value, previous, add_running_columns
from tidemark.plans.logs.parsing import parse_lines
from tidemark.plans.logs.records import (
    assemble_excerpt_records,
    assign_blocks,
    with_detail,
)
from tidemark.sources.scratch import materialize
from tidemark.sources.store import Change, Store, Upsert
from tidemark.streaming.runner import write_stream_to_store

RECORDS = "records"
COUNTS = "counts"
BURSTS = "bursts"
SEEN = "seen_lines"
# Records are upserted by zone: all records that start in the same 2**14-byte range of a file.
ZONE_BYTE_BITS = 14

_LINE_KEYS = ["log_file", "byte_pos"]
_ZONE_KEYS = ["log_file", "zone"]
_LINE_FIELDS = ["layout", "level", "message"]
_CONTINUATION_LINES_EXPR = (
    "transform(slice(lines, 2, size(lines)), l -> (l.position, l.layout, l.message))"
)


def keep_records(
    server_log: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``records`` table of header lines with their stack traces.

    A new line can only affect the record it belongs to and the next one. Records around new lines
    are therefore exploded back into lines, using their ``zone`` and ``tail`` columns, and
    reassembled. Only the buckets for the batch's log files are read.
    """

    def build_changes(store: Store, batch_df: DataFrame) -> dict[str, Change]:
        lines = parse_lines(batch_df).select(*_LINE_KEYS, *_LINE_FIELDS)
        affected_zones = None
        lines = lines.withColumn("settled", lit(False))
        if RECORDS in store:
            batch_zones = materialize(
                batch_df.select("log_file", _zone_column()).distinct(), store.spark
            )
            existing_records = store.read(RECORDS, near=batch_zones)
            affected_zones = materialize(
                _get_affected_zones(batch_zones, existing_records)
            )
            lines = _explode_records(
                existing_records.join(affected_zones, _ZONE_KEYS)
            ).unionByName(lines)
        assembled = assemble_excerpt_records(
            assign_blocks(lines), _LINE_FIELDS, opening=col("settled")
        )
        assembled = assembled.withColumnRenamed("position", "byte_pos").withColumn(
            "tail", expr(_CONTINUATION_LINES_EXPR)
        )
        records = with_detail(
            assembled.select(
                *_LINE_KEYS, *_LINE_FIELDS, "lines", _zone_column(), "tail"
            )
        )
        return {RECORDS: Upsert(records, _ZONE_KEYS, retired=affected_zones)}

    return write_stream_to_store(server_log, output, build_changes, every)


def read_saved_records(store: Store) -> DataFrame:
    """Read the records written by ``keep_records``, dropping its internal columns."""
    return store.read(RECORDS).drop("zone", "tail")


def keep_level_counts(
    server_log: DataFrame,
    output: str,
    length: str = "1 hour",
    slide: str = "15 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``counts`` table: timestamped lines per level and sliding event-time window."""
    keys = ["window_start", "level"]

    def build_changes(store: Store, batch_df: DataFrame) -> dict[str, Change]:
        new_lines, seen_upsert = _deduplicate_batch(store, batch_df)
        counts = materialize(
            new_lines.groupBy(window("ts", length, slide), "level")
            .agg(count("*").alias("line_count"))
            .select(col("window.start").alias("window_start"), "level", "line_count")
        )
        if COUNTS in store:
            existing_counts = store.read(COUNTS, near=counts).join(
                counts, keys, "left_semi"
            )
            counts = (
                union_by_name(counts, existing_counts)
                .groupBy(keys)
                .agg(expr("sum(line_count) line_count"))
            )
        return {COUNTS: Upsert(counts, keys), SEEN: seen_upsert}

    return write_stream_to_store(
        _select_timestamped_lines(server_log), output, build_changes, every
    )


def keep_error_bursts(
    server_log: DataFrame,
    output: str,
    level: str = "SEVERE",
    quiet_minutes: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``bursts`` table, grouping each file's errors at most ``quiet_minutes`` apart.

    Spark's session windows would require a watermark and process a whole file in one task. Instead,
    new errors are pre-aggregated into one interval per time slot, then merged with existing bursts.
    """

    def build_changes(store: Store, batch_df: DataFrame) -> dict[str, Change]:
        new_errors, seen_upsert = _deduplicate_batch(store, batch_df)
        slot = floor(epoch_minutes(col("ts")) / quiet_minutes).alias("slot")
        intervals = new_errors.groupBy("log_file", slot).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("error_count"),
        )
        intervals = materialize(intervals, store.spark)
        if BURSTS in store:
            log_files = intervals.select("log_file").distinct()
            existing_bursts = store.read(BURSTS, near=log_files).join(
                log_files, "log_file", "left_semi"
            )
            intervals = union_by_name(intervals, existing_bursts)
        affected_intervals = materialize(_get_affected_bursts(intervals, quiet_minutes))
        bursts = affected_intervals.groupBy(
            "log_file", col("burst").alias("first_ts")
        ).agg(
            F.max("last_ts").alias("last_ts"), F.sum("error_count").alias("error_count")
        )
        return {
            BURSTS: Upsert(
                bursts, ["log_file", "first_ts"], retired=affected_intervals
            ),
            SEEN: seen_upsert,
        }

    candidate_lines = server_log.filter(col("line").contains(f" {level} ["))
    return write_stream_to_store(
        _select_timestamped_lines(candidate_lines).filter(col("level") == level),
        output,
        build_changes,
        every,
    )


def _select_timestamped_lines(server_log: DataFrame) -> DataFrame:
    dated_lines = parse_lines(server_log).filter(isnotnull("log_date"))
    ts = from_epoch_millis(epoch_millis(col("log_date"), col("time_ms"))).alias("ts")
    return dated_lines.select(*_LINE_KEYS, ts, "level")


def _deduplicate_batch(store: Store, batch_df: DataFrame) -> tuple[DataFrame, Upsert]:
    """Return the timestamped lines not seen in earlier batches and an upsert marking them as seen.

    The deduplication state has one row per zone, listing the byte offsets of the lines seen in it.
    """
    offset = pmod("byte_pos", lit(1 << ZONE_BYTE_BITS)).cast("smallint").alias("offset")
    distinct_lines = collect_set(struct(offset, "ts", "level")).alias("lines")
    zones = materialize(
        batch_df.groupBy("log_file", _zone_column()).agg(distinct_lines), store.spark
    )
    seen_offsets = array()
    if SEEN in store:
        zones = materialize(
            zones.join(store.read(SEEN, near=zones), _ZONE_KEYS, "left")
        )
        seen_offsets = coalesce("offsets", seen_offsets)
    new_lines = F.filter(
        "lines", lambda line: ~array_contains(seen_offsets, line["offset"])
    )
    merged_offsets = sort_array(array_union(seen_offsets, "lines.offset")).alias(
        "offsets"
    )
    return zones.select("log_file", inline(new_lines)), Upsert(
        zones.select(*_ZONE_KEYS, merged_offsets), _ZONE_KEYS
    )


def _get_affected_bursts(intervals: DataFrame, quiet_minutes: int) -> DataFrame:
    """Return the intervals of bursts with new errors, with the burst's start time in ``burst``."""
    file_window = Window.partitionBy("log_file").orderBy("first_ts", "slot")
    max_previous_end = F.max("last_ts").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_burst = col("first_ts") <= max_previous_end + make_dt_interval(
        mins=lit(quiet_minutes)
    )
    return (
        intervals.withColumn(
            "opening", when(continues_burst, None).otherwise(col("first_ts"))
        )
        .withColumn("burst", F.max("opening").over(file_window))
        .withColumn(
            "new_pieces", count("slot").over(Window.partitionBy("log_file", "burst"))
        )
        .filter(col("new_pieces") > 0)
    )


def _zone_column() -> Column:
    return shiftright("byte_pos", ZONE_BYTE_BITS).alias("zone")


def _get_affected_zones(
    batch_zones: DataFrame, existing_records: DataFrame
) -> DataFrame:
    """Return the zones with new lines, plus the nearest zone with existing records on either side.

    A zone is ``settled`` if it is only affected by new lines after it, so the start positions of
    its records do not change.
    """
    existing_zones = (
        existing_records.select(*_ZONE_KEYS)
        .distinct()
        .join(batch_zones, "log_file", "left_semi")
    )
    zones = (
        union_by_name(
            existing_zones.withColumn("new", lit(False)),
            batch_zones.withColumn("new", lit(True)),
        )
        .groupBy(*_ZONE_KEYS)
        .agg(F.max("new").alias("new"))
        .withColumn("block", shiftright("zone", ZONE_BYTE_BITS))
    )
    has_new_lines = col("new")
    flagged_zones = add_running_columns(
        zones,
        ["log_file"],
        ["zone"],
        before=previous(has_new_lines),
        after=next_value(has_new_lines),
    )
    is_settled = ~(has_new_lines | col("before")).eqNullSafe(True)
    return flagged_zones.filter("new OR before OR after").select(
        *_ZONE_KEYS, is_settled.alias("settled")
    )


def _explode_records(records: DataFrame) -> DataFrame:
    """Explode records into lines. In a settled zone, each record's first line is ``settled``."""
    first_line = struct(col("byte_pos").alias("position"), "layout", "message")
    lines = posexplode(array_prepend("tail", first_line)).alias("index", "line")
    return records.select("log_file", "level", "settled", lines).selectExpr(
        "log_file",
        "line.position AS byte_pos",
        "line.layout",
        "if(index = 0, level, NULL) AS level",
        "line.message",
        "settled AND index = 0 AS settled",
    )
