"""Assemble log lines into records, shuffling the text once and never loading a file in one task.

Each file is split into blocks of consecutive lines, and each block is collected into a sorted
array. A block needs little context from the rest of its file: the preceding line and boot counts,
the last date, and the remainder of any stack trace that crosses its boundary. Only that context
passes through a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    last,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tidemark.functions.times import MILLIS_PER_DAY, epoch_millis, from_epoch_millis
from tidemark.operators.sequences import previous, add_running_columns
from tidemark.plans.logs.parsing import strip_trailing_cr, parse_lines

# A block contains the lines that start in the same 2**20-byte range of a file.
BLOCK_BYTE_BITS = 20
BOOT_MARKER = "VM launch:"
RECORD_FIELDS = ("level", "thread", "logger", "message")

_BLOCK_KEY = ["log_file", "block"]
_ASSEMBLY_FIELDS = ("opens", "banner", "boot", "dated_ms", "time_ms")
# A block's leading fragment (lead_in) is everything before the first line that is known to start
# a record regardless of the preceding blocks.
_RECORD_START_FLAGS = "transform(lines, (l, i) -> l.opens OR l.banner AND i > 0 AND NOT lines[i - 1].banner)"
_LEADING_FRAGMENT_SIZE = (
    f"int(array_position(array_append({_RECORD_START_FLAGS}, true), true) - 1)"
)


def assign_blocks(server_log: DataFrame) -> DataFrame:
    """Rename ``byte_pos`` to ``position`` and assign each raw line to a ``block``."""
    lines = server_log.withColumnRenamed("byte_pos", "position")
    return lines.withColumn("block", shiftright("position", BLOCK_BYTE_BITS))


def add_line_numbers(server_log: DataFrame) -> DataFrame:
    """Return each distinct line with its ``text`` and its ``line_no`` within the file."""
    blocks = _collect_block_lines(assign_blocks(server_log), ["line"])
    lines_before = _sum_preceding_blocks(size("lines")).alias("lines_before")
    return (
        _join_block_context(blocks, blocks.select(*_BLOCK_KEY, lines_before))
        .select("log_file", "lines_before", posexplode("lines").alias("index", "line"))
        .select(
            "log_file",
            col("line.position").alias("byte_pos"),
            (col("lines_before") + col("index") + 1).alias("line_no"),
            strip_trailing_cr(col("line.line")).alias("text"),
        )
    )


def deduplicate_lines(server_log: DataFrame) -> DataFrame:
    """Remove duplicate lines.

    Shuffling adjacent lines together compresses far better than hash partitioning by line.
    """
    lines = _collect_block_lines(assign_blocks(server_log), ["line"]).select(
        "log_file", inline("lines")
    )
    return lines.withColumnRenamed("position", "byte_pos")


def find_missing_ranges(server_log: DataFrame) -> DataFrame:
    """Find byte ranges not covered by any line or its LF, up to each file's last delivered line."""
    end = col("position") + octet_length("line") + 1
    spans = assign_blocks(server_log).select(*_BLOCK_KEY, "position", end.alias("end"))
    spans = _collect_block_lines(spans, ["end"]).select(*_BLOCK_KEY, inline("lines"))
    spans = add_running_columns(
        spans, ["log_file"], ["position"], reached=previous(col("end"))
    )
    gap_start = coalesce("reached", lit(0))
    return spans.filter(col("position") > gap_start).select(
        "log_file",
        gap_start.alias("byte_pos"),
        (col("position") - gap_start).alias("missing_bytes"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add the columns required by ``assemble_records``."""
    is_boot = col("line").startswith(BOOT_MARKER)
    dated_ms = epoch_millis(col("log_date"), col("time_ms"))
    return parse_lines(lines).withColumns(
        {**_build_line_flags(), "boot": is_boot, "dated_ms": dated_ms}
    )


def assemble_records(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Group the output of ``classify_lines`` into one row per record.

    A record is a line plus the continuation and blank lines that follow it; consecutive banner
    lines form one record. Each row has the first line's ``position``, ``line_no`` and ``fields``,
    the record's ``lines`` and ``ts``, and the cumulative boot count as ``run_no``.

    Only ``fields`` and the columns needed for assembly are shuffled.
    """
    block_lines = _collect_block_lines(lines, [*_ASSEMBLY_FIELDS, *fields])
    blocks = _join_block_context(
        block_lines, _build_block_context(block_lines)
    ).selectExpr(
        "log_file",
        "before",
        f"concat(orphaned, slice(lines, {_LEADING_FRAGMENT_SIZE} + 1, size(lines)), overflow) AS lines",
    )
    timestamp_ms = _infer_timestamp(
        coalesce("dated_ms", "before.dated_ms"), expr("lines[0].time_ms")
    )
    return _split_into_records(blocks).select(
        "log_file",
        expr("lines[0].position AS position"),
        expr("before.lines + start + 1 AS line_no"),
        expr("before.boots + boots AS run_no"),
        from_epoch_millis(timestamp_ms).alias("ts"),
        *[expr(f"lines[0].{name} AS {name}") for name in fields],
        "lines",
    )


def assemble_excerpt_records(
    lines: DataFrame, fields: Sequence[str], opening: Column
) -> DataFrame:
    """Assemble records from file excerpts, without timestamps, line numbers or run numbers.

    Lines need a ``layout`` but not full classification. A line matching ``opening`` always starts
    a record, regardless of what precedes it in the excerpt.
    """
    flags = _build_line_flags()
    null_bigint = lit(None).cast("bigint")
    flags["opens"] |= opening
    defaults = {"boot": lit(False), "dated_ms": null_bigint, "time_ms": null_bigint}
    return assemble_records(lines.withColumns(flags | defaults), fields).drop(
        "line_no", "run_no", "ts"
    )


def with_detail(records: DataFrame) -> DataFrame:
    """Replace ``lines`` with ``line_count`` and ``detail``, the joined messages after the first."""
    line_count = size("lines")
    detail = when(
        line_count > 1, array_join(F.slice("lines.message", 2, line_count), "\n")
    )
    return records.withColumns(
        {"line_count": line_count.cast("bigint"), "detail": detail}
    ).drop("lines")


def _build_line_flags() -> dict[str, Column]:
    """Build the record boundary flags.

    An ``opens`` line always starts a record; a ``banner`` does unless it follows another banner.
    """
    layout = col("layout")
    return {
        "opens": ~layout.isin("continuation", "blank", "banner"),
        "banner": layout == "banner",
    }


def _collect_block_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Collect each block's distinct ``lines`` into a sorted array, with map-side deduplication."""
    # The explode keeps parsing in codegen; inside collect_set it would be interpreted.
    line = explode(array(struct("position", *fields))).alias("line")
    keyed_lines = lines.filter(isnotnull("log_file") & isnotnull("block")).select(
        *_BLOCK_KEY, line
    )
    return keyed_lines.groupBy(*_BLOCK_KEY).agg(
        sort_array(collect_set("line")).alias("lines")
    )


def _join_block_context(blocks: DataFrame, context: DataFrame) -> DataFrame:
    """Join one small context row to each block without reshuffling or sorting the blocks."""
    return blocks.join(context.hint("shuffle_hash"), _BLOCK_KEY)


def _preceding_blocks_window() -> WindowSpec:
    window = Window.partitionBy("log_file").orderBy("block")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding_blocks(value: Column) -> Column:
    return coalesce(F.sum(value).over(_preceding_blocks_window()), lit(0))


def _build_block_context(blocks: DataFrame) -> DataFrame:
    """Build the cross-block context for each block in which a record starts.

    ``before`` summarises the preceding lines, and ``overflow`` holds the leading fragments of later
    blocks that continue this block's last record. A file's first block keeps its own leading
    fragment as ``orphaned``.
    """
    block_summaries = blocks.selectExpr(
        *_BLOCK_KEY,
        f"slice(lines, 1, {_LEADING_FRAGMENT_SIZE}) AS lead_in",
        "size(lines) AS size",
        "size(array_remove(lines.boot, false)) AS boots",
        "try_element_at(array_compact(lines.dated_ms), -1) AS dated_ms",
    )
    preceding_aggregates = {
        "lines_before": _sum_preceding_blocks(col("size")),
        "boots": _sum_preceding_blocks(col("boots")),
        "dated_ms": last("dated_ms", ignorenulls=True).over(_preceding_blocks_window()),
    }
    line_offset = expr("if(lines_before = 0, 0, lines_before + size(lead_in)) AS lines")
    return (
        block_summaries.withColumns(preceding_aggregates)
        .withColumn("before", struct(line_offset, "boots", "dated_ms"))
        .withColumn(
            "home", expr("if(lines_before = 0 OR size(lead_in) < size, block, NULL)")
        )
        .withColumn(
            "owner", last("home", ignorenulls=True).over(_preceding_blocks_window())
        )
        # Emit up to two rows per block: one for itself, and one for the earlier block that owns
        # its leading fragment.
        .withColumn("home", explode(array_compact(array("home", "owner"))))
        .groupBy("log_file", "home")
        .agg(
            expr("max(before) FILTER (WHERE home = block) AS before"),
            expr(
                "flatten(collect_list(lead_in) FILTER (WHERE lines_before = 0)) AS orphaned"
            ),
            expr(
                "collect_list(struct(block, lead_in)) FILTER (WHERE home <> block) AS later"
            ),
        )
        .withColumn("overflow", expr("flatten(sort_array(later).lead_in)"))
        .withColumnRenamed("home", "block")
    )


def _split_into_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into records, with block-local ``start``, ``boots`` and latest ``dated_ms``.

    Values are forward-filled along the array in linear time, avoiding the sort a window requires.
    """

    def find_boundaries(condition: str) -> Column:
        """Return both array bounds and every index ``i`` between them that meets the condition."""
        is_boundary = f"i IN (0, size(lines)) OR {condition}"
        return expr(f"filter(sequence(0, size(lines)), i -> {is_boundary})")

    def map_segments(bounds_col: str, value_sql: str) -> Column:
        """Evaluate ``value_sql`` for each segment ``n``, from boundary ``n`` up to ``stop``."""
        return expr(
            f"transform(slice({bounds_col}, 2, size({bounds_col})), (stop, n) -> {value_sql})"
        )

    def fill_segments(bounds_col: str, value_sql: str) -> Column:
        return flatten(
            map_segments(
                bounds_col, f"array_repeat({value_sql}, stop - {bounds_col}[n])"
            )
        )

    boundaries = {
        "records": find_boundaries(
            "lines[i].opens OR lines[i].banner AND NOT lines[i - 1].banner"
        ),
        "runs": find_boundaries("lines[i].boot"),
        "dates": find_boundaries("lines[i].dated_ms IS NOT NULL"),
    }
    filled_columns = {
        "boots": fill_segments("runs", "n + int(lines[0].boot)"),
        "dated_ms": fill_segments("dates", "lines[dates[n]].dated_ms"),
    }
    record_sql = """struct(
        records[n] AS start, boots[records[n]] AS boots, dated_ms[records[n]] AS dated_ms,
        slice(lines, records[n] + 1, stop - records[n]) AS lines)"""
    segmented = blocks.withColumns(boundaries).withColumns(filled_columns)
    return segmented.select(
        "log_file", "before", inline(map_segments("records", record_sql))
    )


def _infer_timestamp(dated_ms: Column, time_ms: Column) -> Column:
    """Resolve a time of day to epoch milliseconds within 12 hours of the last dated record."""
    delta_ms = time_ms - pmod(dated_ms, lit(MILLIS_PER_DAY))
    day_offset = (
        when(delta_ms < -MILLIS_PER_DAY // 2, 1)
        .when(delta_ms > MILLIS_PER_DAY // 2, -1)
        .otherwise(0)
    )
    return dated_ms + delta_ms + day_offset * MILLIS_PER_DAY
