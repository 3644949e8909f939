"""Tests for physical plan properties that determine performance on large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    CollectedResult,
    to_multiset,
    log_rows,
    physical_plan,
    saved_plans,
    count_table_scans,
    session_settings,
    write_tables,
)
from tidemark.operators.skew import lookup_join, salted_join
from tidemark.plans.logs.queries import log_records
from tidemark.plans.refresh.changes import BUSINESS_TABLES
from tidemark.plans.refresh.queries import (
    MONTHLY_RUNS,
    business_changes,
    organisation_change_set,
    organisation_history,
)
from tidemark.plans.staging.queries import name_pivot
from tidemark.plans.workflow.queries import (
    status_changes,
    workflow_history_join,
    workflow_stays,
)

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(spark, query, data_dir) -> str:
    with session_settings(spark, LARGE_DATA_CONF):
        return CollectedResult(query(spark, data_dir)).plan.split("== Initial Plan ==")[
            0
        ]


def largest_task_share(spark, query, data_dir) -> float:
    with session_settings(spark, LARGE_DATA_CONF):
        df = query(spark, data_dir).withColumn("task", spark_partition_id())
        partition_sizes = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_id_filters_are_pushed_down(spark, odd_dir):
    plan = get_final_plan(spark, status_changes, odd_dir)
    assert "EqualTo(objecttypeid,7)" in plan and "EqualTo(historytypeid,12)" in plan
    assert "Exchange" not in plan


def test_pivot_prunes_columns_and_aggregates_before_shuffle(spark, odd_dir):
    plan = get_final_plan(spark, name_pivot, odd_dir)
    assert "partial_max" in plan and "EqualTo(kind,name)" in plan
    assert not re.search("per_id_nbr|case_id", plan)


def test_log_text_is_read_and_shuffled_once(spark, odd_dir):
    plan = get_final_plan(spark, log_records, odd_dir)
    assert (plan.count("FileScan"), plan.count("partial_collect_set")) == (1, 1)


@pytest.mark.parametrize("query", [business_changes, organisation_change_set])
def test_refresh_scans_each_input_at_most_twice(spark, odd_dir, query):
    with saved_plans() as plans:
        plans.append(physical_plan(query(spark, odd_dir)))
    scan_counts = Counter(re.findall(r"/(\w+)\.parquet\]", "".join(plans)))
    assert (
        set(scan_counts) >= set(BUSINESS_TABLES) and max(scan_counts.values()) <= 2
    ), scan_counts


def test_history_scans_child_and_case_tables_once_per_run(spark, odd_dir):
    with saved_plans() as plans:
        organisation_history(spark, odd_dir)
    scan_counts = count_table_scans(plans)
    assert (
        scan_counts["person_child"] == scan_counts["case_attr"] == len(MONTHLY_RUNS)
    ), scan_counts


@pytest.mark.parametrize("lines", [["head", "\tat a.B"], ["# banner", ""]])
def test_single_log_file_is_spread_across_partitions(
    spark, tmp_path, tiny_limits, lines
):
    data_dir = write_tables(tmp_path, server_log=log_rows("only", lines * 2_000))
    assert largest_task_share(spark, log_records, data_dir) < 0.25


def test_salted_join_spreads_duplicate_rows_of_skewed_key_across_partitions(
    spark, tiny_limits
):
    skewed_df = spark.range(6_400, numPartitions=64).selectExpr("id div 6400 AS id")
    assert (
        largest_task_share(
            spark, lambda *_: salted_join(skewed_df, spark.range(3), ["id"]), ""
        )
        < 0.3
    )


def test_lookup_join_salts_skewed_key_above_broadcast_threshold(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr("tidemark.operators.skew.BROADCAST_ROWS", 2)
    skewed_df = spark.range(6_400, numPartitions=64).selectExpr("id div 6400 AS id")
    joined_df = lookup_join(skewed_df, spark.range(3), ["id"])
    assert "_salt" in physical_plan(joined_df) and joined_df.count() == 6_400
    assert largest_task_share(spark, lambda *_: joined_df, "") < 0.3


@pytest.mark.parametrize("sizes", [(2_000, 1, 1), (1, 2_000, 1), (1, 1, 2_000)])
def test_single_mapping_is_spread_across_partitions(
    spark, tmp_path, odd_rows, tiny_limits, sizes
):
    versions, nodes, entries = map(range, sizes)
    workflow_rows = [
        {"list_name": "workflow_node", "wfn_id": -n, "node_id": 0, "wf_id": 0}
        for n in nodes
    ]
    workflow_rows += [
        {"list_name": "workflow_stage", "wfs_id": 0},
        {"list_name": "workflow", "wf_id": 0},
    ]
    data_dir = write_tables(
        tmp_path,
        code_lists=[*odd_rows["code_lists"], *workflow_rows],
        mapping_details=[(version, 5) for version in versions],
        workflow_status=[(5, 7, -node) for node in nodes],
        object_history=[(entry, 5, 7) for entry in entries],
    )
    assert largest_task_share(spark, workflow_history_join, data_dir) < 0.25


@pytest.mark.parametrize("query", [log_records, workflow_history_join, workflow_stays])
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, odd_dir, tiny_limits, query
):
    result_df = query(spark, odd_dir)
    expected = to_multiset(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(result_df) == expected
