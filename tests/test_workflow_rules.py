"""Test the workflow queries on a synthetic history against hand-computed expected rows."""

import json
from datetime import date, datetime

import pytest

from tests.support import to_multiset, write_tables
from tidemark.plans.reports import queries as reports
from tidemark.plans.workflow import queries

MAPPING, OTHER, CHANGE, DAY = 7, 8, 12, 86_400


def day(day_of_month: int, hour: int = 0) -> datetime:
    return datetime(2024, 12, day_of_month, hour)


def status_change_row(
    seq: int, map_id: int, status: str, ts: datetime | None, user: str = "u1"
) -> tuple:
    return (
        seq,
        map_id,
        MAPPING,
        CHANGE,
        json.dumps({"toStatus": status, "user": user}),
        ts,
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("workflow"),
        code_lists=[
            {
                "list_name": "object_type",
                "object_type": "MM_MAPPING",
                "object_type_id": MAPPING,
            },
            {
                "list_name": "history_type",
                "historytypename": "STATUSCHANGE",
                "historytypeid": 12,
            },
            {"list_name": "workflow", "wf_id": 1},
            {"list_name": "workflow_stage", "wfs_id": 10},
            {"list_name": "workflow_node", "wfn_id": 100, "node_id": 10, "wf_id": 1},
            {"list_name": "workflow_node", "wfn_id": 101, "node_id": 11, "wf_id": 1},
        ],
        mapping_details=[
            (1, 1, "old", "T-1"),
            (2, 1, "new", "T-1"),
            (3, 2),
            (4, 3, "c"),
            (5, 4),
        ],
        workflow_status=[
            *[(1, MAPPING, 100)] * 2,
            (2, MAPPING, 100),
            (3, MAPPING, 101),
            (3, OTHER, 100),
            (9, MAPPING, 100),
        ],
        object_history=[
            status_change_row(1, 1, "In Review", day(26)),
            status_change_row(2, 1, "In Review", day(26, 12)),
            # Out of order: the next entry has a higher sequence number but an earlier event time.
            status_change_row(3, 1, "Published", day(30)),
            status_change_row(4, 1, "Rework", day(27)),
            status_change_row(5, 2, "In Review", day(27, 12)),
            status_change_row(6, 2, "Rework", day(29, 12)),
            (7, 2, MAPPING, CHANGE, '{"toStatus":"Publ', day(30)),
            status_change_row(8, 3, "In Review", day(28), "u2"),
            status_change_row(9, 3, "Approved", day(29), "u2"),
            status_change_row(10, 3, "Published", day(29), "u3"),
            status_change_row(11, 3, "Withdrawn", None),
            (12, 4, OTHER, CHANGE, '{"toStatus":"Draft"}', day(1)),
        ],
    )


def test_state_uses_last_recorded_change_for_mappings_with_valid_node(spark, data_dir):
    assert to_multiset(queries.workflow_state(spark, data_dir)) == to_multiset(
        [(1, 4, "Rework"), (2, 7, None)]
    )


def test_status_intervals_use_event_time_and_merge_consecutive_duplicates(
    spark, data_dir
):
    assert sorted(queries.workflow_stays(spark, data_dir).collect()) == [
        (1, 1, "In Review", day(26), "Rework", day(27), DAY),
        (1, 2, "Rework", day(27), "Published", day(30), 3 * DAY),
        (1, 3, "Published", day(30), None, None, None),
        (2, 1, "In Review", day(27, 12), "Rework", day(29, 12), 2 * DAY),
        (2, 2, "Rework", day(29, 12), None, None, None),
        (3, 1, "In Review", day(28), "Approved", day(29), DAY),
        (3, 2, "Approved", day(29), "Published", day(29), 0),
        (3, 3, "Published", day(29), None, None, None),
    ]


def test_transitions(spark, data_dir):
    assert to_multiset(queries.workflow_transitions(spark, data_dir)) == to_multiset(
        [
            ("In Review", "Rework", 2, 2, 2 / 3, 1.5 * DAY),
            ("In Review", "Approved", 1, 1, 1 / 3, DAY),
            ("Rework", "Published", 1, 1, 1.0, 3 * DAY),
            ("Approved", "Published", 1, 1, 1.0, 0),
        ]
    )


def test_backlog_counts_status_intervals_open_at_midnight(spark, data_dir):
    rows = sorted(queries.workflow_daily_backlog(spark, data_dir).collect())
    assert [(row.day.day, *row[1:]) for row in rows] == [
        (26, "In Review", 1, day(26)),
        (27, "Rework", 1, day(27)),
        (28, "In Review", 2, day(27, 12)),
        (28, "Rework", 1, day(27)),
        (29, "In Review", 1, day(27, 12)),
        (29, "Published", 1, day(29)),
        (29, "Rework", 1, day(27)),
        (30, "Published", 2, day(29)),
        (30, "Rework", 1, day(29, 12)),
        (31, "Published", 2, day(29)),
        (31, "Rework", 1, day(29, 12)),
    ]


def test_cycle_times(spark, data_dir):
    cohort = (date(2024, 12, 1), 3, 2, 1, 2.5 * DAY, 4 * DAY)
    assert queries.workflow_cycle_times(spark, data_dir).collect() == [cohort]


def test_detects_self_approval(spark, data_dir):
    assert queries.self_approvals(spark, data_dir).collect() == [
        (3, 9, "u2", day(28), day(29))
    ]


def test_mapping_edits_include_only_changed_fields(spark, data_dir):
    assert reports.mapping_edits(spark, data_dir).collect() == [
        (1, 2, "map_name", "old", "new")
    ]


def test_each_request_has_one_outcome_across_reruns(spark, data_dir, tmp_path):
    rerun_ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "map_id bigint")
    for ids in (None, rerun_ids):
        outcomes_df = reports.requested_report_run(
            spark, data_dir, ids=ids, output=str(tmp_path)
        )
        assert sorted(
            (*row[:-1], row.location is not None) for row in outcomes_df.collect()
        ) == [
            (1, "ok", "new", "Rework", 2, 4, 4, True),
            (2, "no workflow state", "2", None, 1, 7, 3, True),
            (3, "no workflow state", "c", "none", 1, 11, 4, True),
            (4, "no workflow state", "4", "none", 0, None, 0, True),
            (9, "unknown entity", None, None, None, None, None, False),
        ]
