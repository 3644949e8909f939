"""Test the log queries on a synthetic log against hand-computed expected rows."""

from datetime import datetime

import pytest

from tests.support import to_multiset, log_rows, write_tables
from tidemark.plans.logs import queries


def at(minute: int) -> datetime:
    return datetime(2024, 5, 1, 9, minute)


def dated(minute: int, message: str) -> str:
    return f"01-May-2024 09:{minute:02}:00.000 INFO [main] app.Server {message}"


LINES = [
    dated(0, "Application /srv/old.war installed in 5 ms"),
    "VM launch: pid 1",
    dated(1, "Launch option: heap=1g"),
    dated(1, "Launch option: mode=a=b"),
    dated(2, "Installing application /srv/shop.war"),
    dated(3, "Application /srv/shop.war installed in 1,000 ms"),
    dated(4, "Server ready after 1200 ms"),
    dated(5, "Stop request accepted, closing"),
    "VM launch: pid 2",
    dated(10, "Launch option: heap=1g"),
    dated(10, "Launch option: heap=8g"),
    dated(11, "Installing application /srv/shop.war"),
    "# Out of memory",
    "# Goodbye",
    "VM launch: pid 3",
    dated(20, "Request failed"),
    " app.ShopException: no stock",
    "\tat app.Shop.sell(Shop.java:1)",
    "Caused by: java.io.IOError",
    "\tat app.Disk.read(Disk.java:2)",
    "# Out of memory",
    "VM launch: pid 4",
    dated(30, "Launch option: heap=8g"),
    dated(30, "Launch option: gc="),
    dated(31, "Installing application /srv/shop.war"),
    dated(32, "Installing application /srv/shop.war"),
    dated(33, "Application /srv/shop.war installed in 3,001 ms"),
    dated(34, "Server ready after 3500 ms"),
]
ROWS = log_rows("f", LINES)
POSITIONS = [byte_offset for _, byte_offset, _ in ROWS]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("log"), server_log=ROWS[::-1] + ROWS[:9]
    )


def test_last_marker_determines_run_outcome(spark, data_dir):
    assert sorted(queries.log_runs(spark, data_dir).collect()) == [
        ("f", 0, 0, 1, at(0), at(0), "unknown", None),
        ("f", 1, POSITIONS[1], 7, at(1), at(5), "stopped", 1200),
        ("f", 2, POSITIONS[8], 5, at(10), at(11), "crashed", None),
        ("f", 3, POSITIONS[14], 3, at(20), at(20), "crashed", None),
        ("f", 4, POSITIONS[21], 7, at(30), at(34), "started", 3500),
    ]


def test_crash_or_retry_leaves_deployment_incomplete(spark, data_dir):
    assert sorted(queries.log_deployments(spark, data_dir).collect()) == [
        ("f", POSITIONS[4], 1, "shop", at(2), at(3), 1000),
        ("f", POSITIONS[11], 2, "shop", at(11), None, None),
        ("f", POSITIONS[24], 4, "shop", at(31), None, None),
        ("f", POSITIONS[25], 4, "shop", at(32), at(33), 3001),
    ]


def test_slow_deployments_exceed_three_times_baseline(spark, data_dir):
    expected = ("f", POSITIONS[25], "shop", 3001, 1, 1000.0)
    assert queries.slow_deployments(spark, data_dir).collect() == [expected]


def test_crash_loop_ends_at_next_healthy_run(spark, data_dir):
    expected = ("f", 2, 2, at(11), at(30), 19 * 60_000)
    assert queries.log_crash_loops(spark, data_dir).collect() == [expected]


def test_option_changes_compare_against_previous_run_with_options(spark, data_dir):
    assert to_multiset(queries.log_option_changes(spark, data_dir)) == to_multiset(
        [
            ("f", 2, "heap", 1, "1g", "8g"),
            ("f", 2, "mode", 1, "a=b", None),
            ("f", 4, "gc", 2, None, ""),
        ]
    )


def test_exception_root_cause_and_top_frame(spark, data_dir):
    group_key = ("app.ShopException", "java.io.IOError", "app.Shop.sell(Shop.java:1)")
    assert to_multiset(queries.log_exception_groups(spark, data_dir)) == {
        (*group_key, 1, 1, at(20), at(20)): 1
    }
