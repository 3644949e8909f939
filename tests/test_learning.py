"""Test the machine learning queries using held-out accuracy and injected patterns."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

from tests.support import to_multiset, log_rows, fetch_sql_rows, write_tables
from tidemark.plans.logs.queries import (
    crash_prediction,
    log_template_mining,
    unusual_server_runs,
)
from tidemark.plans.master.queries import organisation_type_prediction
from tidemark.plans.statements import prepend_ctes
from tidemark.plans.workflow.queries import next_status_prediction


def accuracy_gain_over_baseline(pairs) -> float:
    labelled = [
        (actual, predicted) for actual, predicted in pairs if actual is not None
    ]
    num_correct = sum(actual == predicted for actual, predicted in labelled)
    return (
        num_correct - max(Counter(actual for actual, _ in labelled).values())
    ) / len(labelled)


def test_type_prediction_beats_majority_class_baseline(spark, sample_dir):
    rows = organisation_type_prediction(spark, sample_dir).collect()
    assert (
        accuracy_gain_over_baseline(
            (row.actual_type, row.predicted_type) for row in rows
        )
        > 0.3
    )
    assert all(0 < row.confidence <= 1 for row in rows)


def test_type_prediction_uses_only_training_labels(spark, tmp_path):
    train_row = {"organisationtypecode": "SEEN", "createdon": datetime(2021, 12, 31)}
    test_row = {"organisationtypecode": "UNSEEN", "createdon": datetime(2022, 1, 1)}
    test_rows = [
        test_row,
        test_row,
        {"organisationtypecode": "UNSEEN"},
        {"numberofemployees": -3},
    ]
    for train_rows, expected in ([train_row], ("SEEN", 1.0)), ([], (None, None)):
        data_dir = write_tables(
            tmp_path / str(len(train_rows)), organisation=train_rows + test_rows
        )
        rows = organisation_type_prediction(spark, data_dir).collect()
        assert [row[3:] for row in rows] == [expected] * 4


def test_type_prediction_supports_many_classes(spark, tmp_path):
    rows = [
        {
            "organisationname": f"Acme form{n}",
            "organisationtypecode": f"T{n}",
            "createdon": created,
        }
        for n in range(400)
        for created in (datetime(2021, 1, 1), datetime(2023, 1, 1))
    ]
    predictions = organisation_type_prediction(
        spark, write_tables(tmp_path, organisation=rows)
    ).collect()
    assert sum(row.predicted_type == row.actual_type for row in predictions) == 400


def test_next_status_prediction_beats_majority_class_baseline(spark, sample_dir):
    rows = next_status_prediction(spark, sample_dir).collect()
    assert (
        accuracy_gain_over_baseline(
            (row.actual_next, row.predicted_next) for row in rows
        )
        > 0.3
    )


def test_predicts_training_label_for_every_open_or_recent_stay(spark, odd_dir):
    select_clause = (
        "SELECT map_id, stay_no, status, next_status, left_at < '2024-10-01'"
    )
    stays = fetch_sql_rows(
        odd_dir, prepend_ctes(f"{select_clause} FROM workflow_stays", "workflow_stays")
    )
    rows = next_status_prediction(spark, odd_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        stay[:4] for stay in stays if not stay[4]
    )
    assert {row.predicted_next for row in rows} <= {
        stay[3] for stay in stays if stay[4]
    }
    assert all(0 < row.confidence <= 1 for row in rows)


def test_crash_prediction_auc_exceeds_threshold(spark, sample_dir):
    rows = crash_prediction(spark, sample_dir).collect()
    pairs = [(a.risk, b.risk) for a in rows if a.crashed for b in rows if not b.crashed]
    assert sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs) > 0.8


def test_crash_prediction_scores_every_held_out_run(spark, odd_dir, tiny_limits):
    held_out_sql = """SELECT log_file, run_no, outcome = 'crashed' FROM log_runs
               WHERE run_no > 0 AND first_ts >= '2024-09-01'"""
    expected = fetch_sql_rows(odd_dir, prepend_ctes(held_out_sql, "log_runs"))
    rows = crash_prediction(spark, odd_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(0 <= row.risk <= 1 for row in rows)


def test_template_mining_recovers_injected_templates(spark, tmp_path):
    rng = Random(1)
    words = "ash birch cedar elm fir hazel lime oak pine yew größe".split()
    message_factories = {
        "User <*> logged in": lambda: f"User {rng.choice(words)} logged in",
        "User <*> logged out": lambda: f"User {rng.choice(words)}  logged\tout",
        "Took <*> ms in [<*>]": lambda: f"Took {rng.randrange(99)} ms in [a b]",
        "Body: <*>": lambda: "Body: "
        + " ".join(rng.choices(words, k=rng.choice([1, 900]))),
        "": lambda: "",
    }
    expected = rng.choices(list(message_factories), k=400)
    rows = log_rows(
        "f", [f"log4j:INFO {message_factories[template]()}" for template in expected]
    )
    data_dir = write_tables(tmp_path, server_log=rows * 2)
    actual = sorted(log_template_mining(spark, data_dir).collect())
    assert [row.template for row in actual] == expected
    assert len({row.template_id for row in actual}) == len(message_factories)


def test_rare_messages_do_not_affect_frequent_templates(spark, tmp_path):
    words = ["hit", "miss"] * 500 + ["ash", "birch", "cedar", "elm", "fir"]
    rows = log_rows("f", [f"log4j:INFO Cache {word}" for word in words])
    actual = log_template_mining(
        spark, write_tables(tmp_path, server_log=rows)
    ).collect()
    template_counts = Counter(row.template for row in actual)
    assert template_counts == {"Cache hit": 500, "Cache miss": 500, "Cache <*>": 5}


def test_assigns_one_template_per_edge_case_record(spark, odd_dir, tiny_limits):
    record_keys_sql = prepend_ctes(
        "SELECT log_file, byte_pos FROM log_records", "log_records"
    )
    result_df = (
        log_template_mining(spark, odd_dir).dropna().select("log_file", "byte_pos")
    )
    assert to_multiset(result_df) == to_multiset(
        fetch_sql_rows(odd_dir, record_keys_sql)
    )


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng = Random(1)
    lines = ["\tat the.end.of.a.Trace"]
    for run in range(1, 61):
        startup_ms = {7: 900_000, 8: 900_000_000}.get(run) or rng.randrange(900, 1100)
        messages = [f"Server ready after {startup_ms} ms"]
        messages += [f"Served page {page}" for page in range(rng.randrange(8, 12))]
        messages += ["Disk is on fire"] * (run == 33)
        timestamps = [
            datetime(2024, 1, 1) + timedelta(days=run, minutes=n) for n in range(20)
        ]
        lines += ["VM launch: pid 1"]
        lines += [
            f"{ts:%d-%b-%Y %H:%M:%S}.000 INFO [t] l {m}"
            for ts, m in zip(timestamps, messages)
        ]
    data_dir = write_tables(tmp_path, server_log=log_rows("f", lines))
    rows = sorted(unusual_server_runs(spark, data_dir).collect())
    assert [(row.rank, row.run_no, row.reason) for row in rows[:3]] == [
        (1, 8, "start-up time"),
        (2, 7, "start-up time"),
        (3, 33, "rare message"),
    ]
    assert rows[2].rarest_template == "Disk is on fire"
    assert sorted(row.run_no for row in rows) == list(range(61))
    assert all(
        row.rank == 1 + sum(other.score > row.score for other in rows) for row in rows
    )
