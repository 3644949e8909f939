"""Command-line interface. Run with ``python -m tidemark <job> ...`` or via ``spark-submit``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.catalog import get_all_queries
from tidemark.plans.defaults import TASK
from tidemark.plans.logs import jobs as log_jobs
from tidemark.plans.refresh import jobs as refresh_jobs
from tidemark.plans.reports import jobs as report_jobs
from tidemark.plans.reports.layout import PAGE_TEMPLATE
from tidemark.plans.staging import jobs as staging_jobs
from tidemark.session import build_session
from tidemark.sources.store import Store
from tidemark.sources.tables import Source, read_table, prepend_output_stores
from tidemark.streaming import logs, master, workflow
from tidemark.streaming.runner import read_stream


def _read_text_file(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def _read_json_file(path: str) -> dict:
    return json.loads(_read_text_file(path))


_TIME_ARG_OPTIONS = {"type": datetime.fromisoformat, "metavar": "TIME"}
ARGUMENTS = {
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "name",
        "help": "see the job 'queries'",
    },
    "source": {"help": "folder of <table>.parquet, or catalog:<schema>"},
    "--saved": {
        "action": "append",
        "help": "another job's output, whose tables come first",
    },
    "folder": {"help": "folder in which the input files land"},
    "output": {"help": "location of the saved tables"},
    "--since": {
        **_TIME_ARG_OPTIONS,
        "help": "time of the last run; without it everything is reloaded",
    },
    "--first-since": {
        **_TIME_ARG_OPTIONS,
        "required": True,
        "help": "last-run time for the very first run",
    },
    "--run-time": {
        **_TIME_ARG_OPTIONS,
        "help": "time to stamp on changed rows; by default the present",
    },
    "--task": {"default": TASK, "help": "task name to stamp on changed rows"},
    "--cutoff": {**_TIME_ARG_OPTIONS, "help": "take only the history before this time"},
    "--constants": {
        "type": _read_json_file,
        "default": {},
        "help": "JSON file of report parameters",
    },
    "--catalogue": {
        "type": _read_json_file,
        "help": "JSON file of named queries for more sections",
    },
    "--template": {
        "type": _read_text_file,
        "help": "text file with the front page of a report",
    },
    "--ids": {"help": "Parquet table whose map_id column lists the wanted mappings"},
    "--every": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def run_query(spark: SparkSession, name: str, source: Source, save: str | None) -> None:
    """Run one query with its default arguments."""
    result_df = get_all_queries()[name](spark, source)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(truncate=40)


def compact_attributes(spark: SparkSession, source: Source, output: str) -> Store:
    """Merge person_attr into the output table, keeping the latest CDC record per version."""
    return staging_jobs.compact_attributes(
        read_table(spark, source, "person_attr"), output
    )


def stream_master(
    spark: SparkSession, folder: str, source: Source, output: str, **settings: object
) -> StreamingQuery:
    """Stream changes from <folder>/person, person_attr and ref_data into the master table."""
    streams = {
        n: read_stream(spark, f"{folder}/{n}", n) for n in refresh_jobs.CAPTURED_TABLES
    }
    return master.start_master_refresh_stream(streams, source, output, **settings)


def stream_statuses(
    spark: SparkSession, folder: str, source: Source, output: str, every: str | None
) -> StreamingQuery:
    """Maintain each mapping's latest status by streaming audit entries from the landing folder."""
    history_stream = read_stream(spark, folder, "object_history")
    code_lists = read_table(spark, source, "code_lists")
    return workflow.start_latest_statuses_stream(
        history_stream, code_lists, output, every
    )


def _make_landing_job(
    table_name: str, keep: Callable[..., StreamingQuery]
) -> tuple[Callable, str]:
    def job(
        spark: SparkSession, folder: str, output: str, every: str | None
    ) -> StreamingQuery:
        return keep(read_stream(spark, folder, table_name), output, every=every)

    job.__doc__ = keep.__doc__
    return job, "folder output --every"


_AUDIT_ARGS = "--task --run-time"
_REPORT_ARGS = "source output --constants --ids --catalogue"
JOBS = {
    "refresh": (refresh_jobs.refresh_master, f"source output --since {_AUDIT_ARGS}"),
    "scheduled-refresh": (
        refresh_jobs.refresh_on_schedule,
        f"source output --first-since {_AUDIT_ARGS}",
    ),
    "upsert": (refresh_jobs.upsert_master, f"source output --since {_AUDIT_ARGS}"),
    "catch-up": (refresh_jobs.catch_up_late_changes, f"source output {_AUDIT_ARGS}"),
    "merge-extracts": (
        refresh_jobs.merge_extracts,
        f"folder source output --since {_AUDIT_ARGS}",
    ),
    "retire": (refresh_jobs.retire_organisations, "source output"),
    "update-registrations": (refresh_jobs.update_registrations, "source output"),
    "assign-keys": (staging_jobs.assign_party_keys, "source output"),
    "validate-staging": (staging_jobs.validate_staging, "source output"),
    "load-extracts": (staging_jobs.load_attribute_extracts, "folder output"),
    "compact-attributes": (compact_attributes, "source output"),
    "export-reports": (report_jobs.export_reports, _REPORT_ARGS),
    "export-changed-reports": (
        report_jobs.export_changed_reports,
        "source output --constants --cutoff",
    ),
    "render-reports": (report_jobs.render_reports, f"{_REPORT_ARGS} --template"),
    "ingest-logs": (log_jobs.ingest_logs, "folder output"),
    "fold-logs": (log_jobs.fold_logs, "source output"),
    "stream-master": (stream_master, "folder source output --since --task --every"),
    "stream-attributes": _make_landing_job(
        "person_attr", master.keep_current_attributes
    ),
    "stream-statuses": (stream_statuses, "folder source output --every"),
    "stream-log-records": _make_landing_job("server_log", logs.keep_records),
    "stream-log-counts": _make_landing_job("server_log", logs.keep_level_counts),
    "stream-error-bursts": _make_landing_job("server_log", logs.keep_error_bursts),
    "query": (run_query, "name source --save"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, mirroring the job function's parameters."""
    parser = argparse.ArgumentParser(prog="tidemark")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job, arguments) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=job.__doc__
        )
        for argument in arguments.replace("source", "source --saved").split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments, run the selected job and block until it finishes."""
    args = vars(build_parser().parse_args(argv))
    name = args.pop("job")
    if name == "queries":
        for query_name, query_fn in get_all_queries().items():
            print(f"{query_name}: {_docstring_summary(query_fn)}")
        return

    spark = spark or build_session(f"tidemark {name}")
    for argument, default in {
        "run_time": datetime.now(),
        "template": PAGE_TEMPLATE,
    }.items():
        if argument in args:
            args[argument] = args[argument] or default
    if store_paths := args.pop("saved", None):
        args["source"] = prepend_output_stores(args["source"], *store_paths)
    if args.get("ids"):
        args["ids"] = spark.read.parquet(args["ids"])

    job, _ = JOBS[name]
    result = job(spark, **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    if "output" in args:
        print(f"{args['output']} is at version {Store(spark, args['output']).version}")


def _docstring_summary(
    function: Callable[..., DataFrame | Store | StreamingQuery | None],
) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")
