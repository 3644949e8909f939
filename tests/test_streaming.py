"""Check that streaming jobs match batch results across out-of-order micro-batches and restarts."""

import re
from collections import Counter
from datetime import date, timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    to_multiset,
    log_rows,
    saved_plans,
    count_table_scans,
    fetch_sql_rows,
)
from tidemark.plans.defaults import RUN_TIME, SINCE, TASK
from tidemark.plans.refresh.jobs import CAPTURED_TABLES, MASTER, REJECTS
from tidemark.plans.statements import build_statement, prepend_ctes
from tidemark.sources.store import Store
from tidemark.streaming import logs, master, workflow
from tidemark.streaming.runner import read_stream

pytestmark = pytest.mark.usefixtures("tiny_limits")


@pytest.fixture
def stream_of(spark, odd_rows, tmp_path):
    """Return a factory that streams a table from the given micro-batches.

    By default, the table's shuffled rows are split into a large, a medium and a small batch.
    """

    def create_stream(table: str, *batches: list):
        rows, folder = odd_rows[table], tmp_path / table
        midpoint = len(rows) // 2
        tail_start = len(rows) * 19 // 20
        folder.mkdir(exist_ok=True)
        for batch in batches or (
            rows[:midpoint],
            rows[midpoint:tail_start],
            rows[tail_start:],
        ):
            file = folder / f"{len(list(folder.iterdir()))}.parquet"
            pq.write_table(build_arrow_table(table, batch), file)
        return read_stream(spark, str(folder), table, files_per_batch=1)

    return create_stream


@pytest.fixture
def finish(spark, tmp_path, stopped):
    """Interrupt a job once after a batch commit and once before, then run it to completion."""

    def run_with_restarts(start_query) -> Store:
        output = str(tmp_path / "out")
        for after_commit in (True, False):
            with stopped(after=after_commit):
                start_query(output).awaitTermination()
        start_query(output).awaitTermination()
        store = Store(spark, output)
        assert store.version == 3
        return store

    return run_with_restarts


@pytest.fixture(scope="module")
def dated_lines(odd_dir) -> list[tuple]:
    query = "SELECT log_file, ts, level FROM log_records WHERE layout = 'dated' ORDER BY ALL"
    return fetch_sql_rows(odd_dir, prepend_ctes(query, "log_records"))


def test_master_stream_matches_batch_refresh(odd_dir, stream_of, finish):
    streams = {table: stream_of(table) for table in CAPTURED_TABLES}
    settings = (SINCE, TASK, RUN_TIME)
    store = finish(
        lambda output: master.start_master_refresh_stream(
            streams, odd_dir, output, *settings
        )
    )
    assert_matches_sql(
        store.read(MASTER), odd_dir, build_statement("organisation_refresh")
    )
    rejects = to_multiset(store.read(REJECTS))
    assert rejects and rejects <= to_multiset(
        fetch_sql_rows(odd_dir, build_statement("refresh_rejects"))
    )


def test_small_batch_pushes_down_party_id_filter(odd_dir, stream_of, tmp_path):
    streams = {table: stream_of(table, [("p",)]) for table in CAPTURED_TABLES}
    with saved_plans() as plans:
        output = str(tmp_path / "out")
        master.start_master_refresh_stream(
            streams, odd_dir, output, SINCE, TASK
        ).awaitTermination()
    scans = re.findall(r"/(?:person\w*|party)\.parquet\].*", "\n".join(plans))
    assert scans and all(re.search(r"EqualTo\(\w+,p\)", scan) for scan in scans)


def test_each_batch_scans_attributes_once_to_detect_and_once_to_apply_changes(
    odd_dir, odd_rows, stream_of, tmp_path
):
    batches = {
        table: (odd_rows[table][:20], odd_rows[table][20:]) for table in CAPTURED_TABLES
    }
    streams = {table: stream_of(table, *rows) for table, rows in batches.items()}
    with saved_plans() as plans:
        output = str(tmp_path / "out")
        master.start_master_refresh_stream(
            streams, odd_dir, output, SINCE, TASK
        ).awaitTermination()
    assert count_table_scans(plans)["person_attr"] == 2 * 2


def test_attribute_stream_matches_batch_pivot(odd_dir, stream_of, finish):
    stream = stream_of("person_attr")
    store = finish(lambda output: master.keep_current_attributes(stream, output))
    assert_matches_sql(
        store.read(master.ATTRIBUTES_TABLE), odd_dir, build_statement("attribute_pivot")
    )


def test_single_person_batch_touches_only_one_bucket(
    spark, odd_rows, stream_of, tmp_path
):
    def list_data_files() -> set:
        return set((tmp_path / "out").glob("[a-z]*/*/_bucket=*/*.parquet"))

    def process_batch(rows: list) -> None:
        stream = stream_of("person_attr", rows)
        master.keep_current_attributes(stream, str(tmp_path / "out")).awaitTermination()

    versions = [
        ("p", "CM-VATRN", date(year, 1, 1), str(year), "", "", False) for year in (2, 1)
    ]
    process_batch([*odd_rows["person_attr"], versions[0]])
    person_df = spark.createDataFrame([("p",)], "per_id string")
    (person_file,) = (
        Store(spark, str(tmp_path / "out"))
        .read(master.ATTRIBUTES_TABLE, near=person_df)
        .inputFiles()
    )
    old_files = list_data_files()
    bucket = Path(person_file).parent.name
    for file in (file for file in old_files if file.parent.name != bucket):
        file.write_text("Deliberately corrupted for the test.")
    process_batch(versions[1:])
    assert {file.parent.name for file in list_data_files() - old_files} == {bucket}
    saved_df = Store(spark, str(tmp_path / "out")).read(
        master.ATTRIBUTES_TABLE, near=person_df
    )
    assert saved_df.join(person_df, "per_id").first().vat_value == "2"


def test_status_stream_matches_batch_latest_statuses(spark, odd_dir, stream_of, finish):
    stream = stream_of("object_history")
    code_lists = spark.read.parquet(f"{odd_dir}/code_lists.parquet")
    store = finish(
        lambda output: workflow.start_latest_statuses_stream(stream, code_lists, output)
    )
    assert_matches_sql(
        store.read(workflow.STATUSES), odd_dir, build_statement("latest_statuses")
    )


def test_log_record_stream_matches_batch_parsing(odd_dir, stream_of, finish):
    stream = stream_of("server_log")
    store = finish(lambda output: logs.keep_records(stream, output))
    expected_sql = "SELECT * EXCLUDE (ts, thread, logger) FROM log_records"
    assert_matches_sql(
        logs.read_saved_records(store),
        odd_dir,
        prepend_ctes(expected_sql, "log_records"),
    )


def test_late_arriving_lines_merge_and_split_saved_records(spark, stream_of, tmp_path):
    rows = log_rows("f", ["head", "\tat a", "#1", "", "#2", "late", "\tat b"])
    steps = [
        ([1, 2, 4, 6], [("\tat a", None), ("#1", "#2\n\tat b")]),
        (
            [0, 3, 5, 6],
            [("head", "\tat a"), ("#1", ""), ("#2", None), ("late", "\tat b")],
        ),
    ]
    for row_indices, expected in steps:
        stream = stream_of("server_log", [rows[i] for i in row_indices])
        logs.keep_records(stream, str(tmp_path / "out")).awaitTermination()
        records = sorted(
            Store(spark, str(tmp_path / "out")).read(logs.RECORDS).collect()
        )
        assert [(record.message, record.detail) for record in records] == expected


def test_each_line_is_counted_in_four_sliding_windows(stream_of, finish, dated_lines):
    stream = stream_of("server_log")
    store = finish(lambda output: logs.keep_level_counts(stream, output))
    counts = Counter(
        (
            ts.replace(second=0, microsecond=0)
            - timedelta(minutes=ts.minute % 15 + offset),
            level,
        )
        for _, ts, level in dated_lines
        for offset in (0, 15, 30, 45)
    )
    assert to_multiset(store.read(logs.COUNTS)) == to_multiset(
        (*key, count) for key, count in counts.items()
    )


def test_error_bursts_split_on_gaps_over_five_minutes(stream_of, finish, dated_lines):
    stream = stream_of("server_log")
    store = finish(lambda output: logs.keep_error_bursts(stream, output))
    bursts = []
    for log_file, lines in groupby(dated_lines, key=lambda line: line[0]):
        prev_ts = None
        for ts in (ts for _, ts, level in lines if level == "SEVERE"):
            if prev_ts is None or ts - prev_ts > timedelta(minutes=5):
                bursts.append([log_file, ts, ts, 0])
            bursts[-1][2:] = (prev_ts := ts), bursts[-1][3] + 1
    assert to_multiset(store.read(logs.BURSTS)) == to_multiset(bursts)
