import inspect
import json

import pyarrow.parquet as pq
import pytest

from tests.support import build_arrow_table, assert_matches_sql, log_rows
from tidemark import cli
from tidemark.plans.catalog import get_all_queries
from tidemark.plans.statements import build_statement
from tidemark.sources.store import Store


@pytest.mark.parametrize("name", cli.JOBS)
def test_cli_arguments_match_job_signature(name):
    job, arguments = cli.JOBS[name]
    param_names = [
        argument.removeprefix("--").replace("-", "_") for argument in arguments.split()
    ]
    inspect.signature(job).bind("session", **dict.fromkeys(param_names))


def test_lists_all_queries_with_descriptions(capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_all_queries())


def test_query_result_is_saved(spark, odd_dir, tmp_path):
    cli.main(["query", "name_pivot", odd_dir, "--save", str(tmp_path / "names")], spark)
    saved_df = spark.read.parquet(str(tmp_path / "names"))
    assert_matches_sql(saved_df, odd_dir, build_statement("name_pivot"))


def test_export_reads_constants_and_ids_from_files(spark, odd_dir, tmp_path):
    (tmp_path / "constants.json").write_text(json.dumps({"OWNER": "us"}))
    pq.write_table(
        build_arrow_table("mapping_details", [(1, 7)]), tmp_path / "ids.parquet"
    )
    options = [
        f"--constants={tmp_path}/constants.json",
        f"--ids={tmp_path}/ids.parquet",
    ]
    cli.main(["export-reports", odd_dir, str(tmp_path / "out"), *options], spark)
    (report,) = Store(spark, str(tmp_path / "out")).read("reports").collect()
    assert (report.map_id, report.parameters["OWNER"]) == (7, "us")


def test_query_reads_saved_job_output(spark, odd_dir, tmp_path):
    keys_dir = str(tmp_path / "keys")
    result_dir = str(tmp_path / "result")
    cli.main(["assign-keys", odd_dir, keys_dir], spark)
    cli.main(
        [
            "query",
            "party_key_assignment",
            odd_dir,
            "--saved",
            keys_dir,
            "--save",
            result_dir,
        ],
        spark,
    )
    assert (
        Store(spark, keys_dir).read("assigned").count()
        > spark.read.parquet(result_dir).count()
        == 0
    )


def test_stream_processes_available_input_and_stops(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    pq.write_table(
        build_arrow_table("server_log", log_rows("f", ["a"])),
        tmp_path / "in" / "0.parquet",
    )
    cli.main(["stream-log-records", str(tmp_path / "in"), str(tmp_path / "out")], spark)
    assert capsys.readouterr().out.endswith("is at version 1\n")
