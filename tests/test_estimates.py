"""Test approximate and numerically solved results against exact counts and brute force."""

import math

import pytest

from tests.support import fetch_sql_rows
from tidemark.plans.logs.queries import deployment_percentiles
from tidemark.plans.master.queries import organisation_profile
from tidemark.plans.statements import build_statement, prepend_ctes
from tidemark.plans.workflow.queries import (
    active_objects_estimate,
    workflow_publish_chance,
)


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_profile_is_close_to_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT sourcesystemidentifier, name, count(*), count(*) - count(value),
               count(DISTINCT value)
        FROM (SELECT sourcesystemidentifier, COLUMNS(* EXCLUDE (sourcesystemidentifier))::VARCHAR
              FROM organisation)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sourcesystemidentifier))))
        GROUP BY ALL"""
    actual = {
        row[:4]: row[4] for row in organisation_profile(spark, data_dir).collect()
    }
    assert actual == {
        row[:4]: approx_count(row[4]) for row in fetch_sql_rows(data_dir, exact_sql)
    }


def test_active_object_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_sql = """
        WITH entries AS (SELECT objecttypeid, objectid, createdon::DATE AS day
                         FROM object_history WHERE objectid IS NOT NULL)
        SELECT d.objecttypeid, d.day, count(*), count(DISTINCT objectid)
        FROM (SELECT DISTINCT objecttypeid, day FROM entries) d
        JOIN entries e ON e.objecttypeid = d.objecttypeid AND e.day BETWEEN d.day - 29 AND d.day
        GROUP BY ALL"""
    actual = {
        row[:3]: row[3] for row in active_objects_estimate(spark, data_dir).collect()
    }
    assert actual == {
        row[:3]: approx_count(row[3]) for row in fetch_sql_rows(data_dir, exact_sql)
    }


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    durations_sql = "SELECT app, list(duration_ms) FROM log_deployments GROUP BY app"
    durations_by_app = dict(
        fetch_sql_rows(data_dir, prepend_ctes(durations_sql, "log_deployments"))
    )
    rows = deployment_percentiles(spark, data_dir).collect()
    assert sorted(row.app for row in rows) == sorted(durations_by_app)
    for row in rows:
        durations = sorted(
            value for value in durations_by_app[row.app] if value is not None
        )
        assert row[1:4] == (
            len(durations),
            durations_by_app[row.app].count(None),
            max(durations, default=None),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = max(math.floor((quantile - 0.01) * len(durations)), 1)
            allowed = durations[
                min_rank - 1 : math.ceil((quantile + 0.01) * len(durations))
            ]
            assert estimate in (allowed or [None])


def test_publish_probabilities_match_markov_chain_iteration(spark, data_dir):
    transitions = fetch_sql_rows(data_dir, build_statement("workflow_transitions"))
    probs = {}
    for _ in range(5_000):
        prev_probs, probs = probs, {"Published": 1.0}
        for status, next_status, _, _, transition_prob, _ in transitions:
            if status not in ("Published", "Withdrawn"):
                probs[status] = probs.get(status, 0) + transition_prob * prev_probs.get(
                    next_status, 0
                )
    latest_status_sql = (
        "SELECT map_id, arg_max(status, stay_no) FROM workflow_stays GROUP BY map_id"
    )
    mappings = fetch_sql_rows(
        data_dir, prepend_ctes(latest_status_sql, "workflow_stays")
    )
    actual = {
        row[:2]: row[2] for row in workflow_publish_chance(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        {row: probs.get(row[1], 0) for row in mappings}, abs=1e-9
    )
