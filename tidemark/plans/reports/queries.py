"""Report queries. Those that write data default to the shared scratch directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count, desc, explode, isnotnull, lit, size

from tidemark.operators.reshape import union_by_name
from tidemark.plans.defaults import SINCE
from tidemark.plans.reports import content, jobs
from tidemark.plans.reports.catalogue import build_mapping_catalogue
from tidemark.plans.reports.jobs import Constants
from tidemark.plans.workflow.history import lookup_type_ids
from tidemark.plans.workflow.state import WORKFLOW_TABLES
from tidemark.sources.scratch import new_scratch_location
from tidemark.sources.sql import run_query_catalogue, run_query
from tidemark.sources.store import Store
from tidemark.sources.tables import Tables, read_table, read_tables

CONSTANTS = {
    "SUBREPORT_DIR": "sections/",
    "LICENSEDTO": "Example",
    "FOOTER": "Internal use",
    "USER_DEFINED_FIELD5": "none",
    "WORKFLOW_STATE": "none",
}

OBJECT_HISTORY_QUERY = """
    SELECT history_seq, CAST(:id AS BIGINT) AS map_id, :label AS label,
           contains(historydesc, '?') AS has_question
    FROM object_history
    WHERE objectid = :id"""

CATALOGUE = {
    "details": "SELECT map_id, map_name FROM mapping_details",
    "nodes": "SELECT object_id map_id, wfn_id FROM workflow_status",
    "recent": "SELECT objectid map_id, history_seq FROM object_history WHERE createdon >= :since",
    "earlier": "SELECT objectid map_id, createdon FROM object_history WHERE createdon < :since",
}


def report_parameters(
    spark: SparkSession,
    data_dir: str,
    *,
    constants: Constants = CONSTANTS,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Return each mapping's parameters: id, constants, user-defined fields and workflow state."""
    tables = content.filter_to_mappings(
        read_tables(spark, data_dir, *WORKFLOW_TABLES), ids
    )
    headers = content.build_headers(
        tables, lookup_type_ids(tables["code_lists"]), constants
    )
    return headers.select("map_id", explode("parameters").alias("name", "value"))


def report_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of the header, status and activity sections of all reports."""
    tables = read_tables(
        spark, data_dir, "mapping_details", "object_history", "code_lists"
    )
    return content.union_sections(
        content.sections(tables, lookup_type_ids(tables["code_lists"]))
    )


def report_status(
    spark: SparkSession, data_dir: str, *, ids: DataFrame | None = None
) -> DataFrame:
    """Check whether each requested report is complete. Defaults to all known ids."""
    tables = read_tables(spark, data_dir, *WORKFLOW_TABLES)
    ids = _get_known_ids(tables) if ids is None else ids
    return content.check_completeness(
        ids, tables, lookup_type_ids(tables["code_lists"])
    )


def report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    constants: Constants = CONSTANTS,
    ids: DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export each mapping's report data and return a summary of the stored reports."""
    output = output or new_scratch_location(spark, "reports")
    store = jobs.export_reports(spark, data_dir, output, constants, ids)
    return jobs.list_reports(store).drop("export_run")


def catalogue_report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    catalogue: Mapping[str, str] = CATALOGUE,
    since: datetime = SINCE,
    output: str | None = None,
) -> DataFrame:
    """Export reports with one section per named query and count each section's stored lines."""
    output = output or new_scratch_location(spark, "reports")
    constants = {**CONSTANTS, "since": str(since)}
    store = jobs.export_reports(spark, data_dir, output, constants, catalogue=catalogue)
    parts = store.read(jobs.REPORTS)
    line_counts = [
        F.sum(size(f"sections.{name}.position")).alias(name) for name in catalogue
    ]
    return (
        parts.groupBy("map_id")
        .agg(*line_counts)
        .unpivot("map_id", None, "section", "line_count")
    )


def requested_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    constants: Constants = CONSTANTS,
    ids: DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the requested reports with the standard catalogue; return outcomes and summaries."""
    tables = read_tables(
        spark, data_dir, "mapping_details", "workflow_status", "code_lists"
    )
    catalogue = {
        name: query.text
        for name, query in build_mapping_catalogue(tables["code_lists"]).items()
    }
    ids = _get_known_ids(tables) if ids is None else ids
    output = output or new_scratch_location(spark, "reports")
    store = jobs.export_reports(spark, data_dir, output, constants, ids, catalogue)
    aggs = {
        "node_lines": F.sum(size("sections.nodes.position")),
        "last_history_seq": F.max(array_max("sections.last_entry.history_seq")),
        "entry_count": F.max(array_max("sections.entries.entry_count")),
    }
    reports = jobs.list_reports(store, *[agg.alias(name) for name, agg in aggs.items()])
    outcomes = store.read(jobs.OUTCOMES).join(reports, "map_id", "left")
    return outcomes.select(
        "map_id", "outcome", "report_name", "workflow_state", *aggs, "location"
    )


def incremental_report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    constants: Constants = CONSTANTS,
    cutoffs: Sequence[datetime | None] = (SINCE, None),
    output: str | None = None,
) -> DataFrame:
    """Run an incremental export for each cutoff and list which run wrote each current report."""
    output = output or new_scratch_location(spark, "reports")
    for cutoff in cutoffs:
        jobs.export_changed_reports(spark, data_dir, output, constants, cutoff)
    return jobs.list_reports(Store(spark, output)).drop("parameter_count", "location")


def report_render(
    spark: SparkSession,
    data_dir: str,
    *,
    constants: Constants = CONSTANTS,
    output: str | None = None,
) -> DataFrame:
    """Render one PDF per mapping, named after the mapping, and list the files."""
    output = output or new_scratch_location(spark, "documents")
    return jobs.render_reports(spark, data_dir, output, constants).read(jobs.DOCUMENTS)


def mapping_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes each mapping version made to the fields shown in its report."""
    return content.diff_versions(read_table(spark, data_dir, "mapping_details"))


def parameter_query(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = OBJECT_HISTORY_QUERY,
    arguments: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterised SQL query against the audit history.

    By default, flag the entries containing a question mark for the object with the most entries.
    """
    tables = read_tables(spark, data_dir, "object_history")
    if arguments is None:
        counts = (
            tables["object_history"]
            .filter(isnotnull("objectid"))
            .groupBy("objectid")
            .count()
        )
        top_object = counts.orderBy(desc("count"), "objectid").first()
        arguments = {
            "id": top_object.objectid if top_object else None,
            "label": "it's ?",
        }
    return run_query(spark, text, tables, arguments)


def named_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    catalogue: Mapping[str, str] = CATALOGUE,
    arguments: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a catalogue of named queries and count each dataset's rows per mapping."""
    tables = read_tables(
        spark, data_dir, "mapping_details", "workflow_status", "object_history"
    )
    datasets = run_query_catalogue(
        spark, catalogue, tables, arguments or {"since": SINCE}
    )
    labelled_dfs = [
        df.select(lit(name).alias("dataset"), "map_id") for name, df in datasets.items()
    ]
    return (
        union_by_name(*labelled_dfs)
        .groupBy("dataset", "map_id")
        .agg(count("*").alias("row_count"))
    )


def _get_known_ids(tables: Tables) -> DataFrame:
    workflow_object_ids = tables["workflow_status"].select("object_id")
    return tables["mapping_details"].select("map_id").union(workflow_object_ids)
