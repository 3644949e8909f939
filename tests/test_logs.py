"""Tests for log queries and ingestion jobs on small synthetic logs."""

import gzip
import os
from datetime import datetime

import pytest

from tests.support import (
    assert_matches_sql,
    log_rows,
    physical_plan,
    session_settings,
    write_tables,
)
from tidemark.plans.logs import queries
from tidemark.plans.logs.jobs import RECORDS, fold_logs, ingest_logs
from tidemark.plans.statements import build_statement, prepend_ctes
from tidemark.sources.deliveries import HiddenFiles
from tidemark.sources.tables import prepend_output_stores

OVERNIGHT_LOG_LINES = [
    "\tat cut.Off(Here.java:1)",
    "23:00:00.000 [main] INFO early - no date yet",
    "VM launch: pid 1",
    "31-Dec-2023 23:59:59.000 SEVERE [main] boot failed",
    " x.OuterException: a",
    "",
    "Caused by: y.InnerError",
    "00:00:01,500 |-WARN in sink - past midnight",
    "11:59:59.000 [main] INFO late - twelve hours back",
    "#",
    "# halted",
    "",
    "# again",
]


def test_log_records_handle_multiline_entries_and_midnight_rollover(
    spark, tmp_path, tiny_limits
):
    rows = log_rows("f", [f"{line}\r" for line in OVERNIGHT_LOG_LINES])
    data_dir = write_tables(tmp_path, server_log=rows * 2)
    records = sorted(queries.log_records(spark, data_dir).collect())
    assert [(record.layout, record.ts, record.detail) for record in records] == [
        ("continuation", None, None),
        ("timed", None, None),
        ("bare", None, None),
        (
            "dated",
            datetime(2023, 12, 31, 23, 59, 59),
            "\n".join(OVERNIGHT_LOG_LINES[4:7]),
        ),
        ("status", datetime(2024, 1, 1, 0, 0, 1, 500_000), None),
        ("timed", datetime(2023, 12, 31, 11, 59, 59), None),
        ("banner", None, "# halted\n"),
        ("banner", None, None),
    ]


@pytest.fixture(scope="module")
def folded_alone(spark, tmp_path_factory, odd_dir, empty_dir):
    """Return a source with log records materialized from the edge-case data, but no raw lines."""
    output_dir = str(tmp_path_factory.mktemp("folded"))
    fold_logs(spark, odd_dir, output_dir)
    return prepend_output_stores(empty_dir, output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.log_records,
        queries.log_summary,
        queries.log_runs,
        queries.log_option_changes,
        queries.log_deployments,
        queries.log_exception_groups,
        queries.log_thread_leaks,
    ],
)
def test_query_on_materialized_records_matches_raw_lines(
    spark, odd_dir, folded_alone, query
):
    assert_matches_sql(
        query(spark, folded_alone), odd_dir, build_statement(query.__name__)
    )


def test_materialized_records_are_not_recomputed(spark, folded_alone):
    assert "Exchange" not in physical_plan(queries.log_records(spark, folded_alone))
    assert "message" not in physical_plan(queries.log_summary(spark, folded_alone))


def test_ingest_does_not_depend_on_file_splits(spark, tmp_path, odd_rows, tiny_limits):
    rows = sorted({row for row in odd_rows["server_log"] if row[0][:1].isalpha()})
    log_dir = tmp_path / "my logs"
    for name in {row[0] for row in rows}:
        (log_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (log_dir / name).write_bytes(
            "".join(f"{r[2]}\n" for r in rows if r[0] == name).encode()
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3001"}):
        store = ingest_logs(spark, str(log_dir), str(tmp_path / "out"))
    expected_sql = "SELECT * EXCLUDE (byte_pos, layout) FROM numbered_records"
    data_dir = write_tables(tmp_path / "tables", server_log=rows)
    assert_matches_sql(
        store.read(RECORDS), data_dir, prepend_ctes(expected_sql, "numbered_records")
    )


def test_ingest_skips_unchanged_files_and_reloads_appended_files(
    spark, tmp_path, stopped
):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "out")
    log_dir.mkdir()
    (log_dir / "old.gz").write_bytes(gzip.compress(b"packed\n"))
    (log_dir / "growing").write_bytes(b"one\r\n\tat a")
    with stopped():
        ingest_logs(spark, str(log_dir), output_dir)
    assert [ingest_logs(spark, str(log_dir), output_dir).version for _ in range(2)] == [
        1,
        1,
    ]
    (log_dir / "growing").write_bytes(b"one\r\n\tat a.B\r\ntwo\n")
    records_df = ingest_logs(spark, str(log_dir), output_dir).read(RECORDS)
    assert sorted(
        records_df.select("log_file", "line_no", "message", "detail").collect()
    ) == [
        ("growing", 1, "one", "\tat a.B"),
        ("growing", 3, "two", None),
        ("old.gz", 1, "packed", None),
    ]


def test_ingest_reloads_file_rewritten_with_same_size(spark, tmp_path):
    log_file = tmp_path / "logs" / "a.log"
    log_file.parent.mkdir()
    for mtime, text in enumerate(["first", "other"], 1):
        log_file.write_text(f"{text}\n")
        os.utime(log_file, (mtime, mtime))
        store = ingest_logs(spark, str(log_file.parent), str(tmp_path / "out"))
        assert [record.message for record in store.read(RECORDS).collect()] == [text]


def test_ingest_raises_on_log_file_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "logs" / "host").mkdir(parents=True)
    for name in ("_SUCCESS", "host/_srv.log"):
        (tmp_path / "logs" / name).write_text("line\n")
    with pytest.raises(HiddenFiles, match=": host/_srv.log$"):
        ingest_logs(spark, str(tmp_path / "logs"), str(tmp_path / "out"))
