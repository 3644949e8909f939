"""Report export jobs. A failed or interrupted run leaves the stored reports unchanged."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, when

from tidemark.operators.versions import changed_since, existed_before
from tidemark.plans.reports import content, layout
from tidemark.plans.workflow.history import (
    TypeIds,
    get_mapping_entries,
    lookup_type_ids,
)
from tidemark.plans.workflow.state import WORKFLOW_TABLES
from tidemark.session import run_in_parallel
from tidemark.sources.pdf import write_pdfs
from tidemark.sources.scratch import materialize, releasing_scratch
from tidemark.sources.sql import count_placeholders, run_query_for_entities, run_query
from tidemark.sources.store import Change, Replace, Store, Upsert
from tidemark.sources.tables import Source, Tables, read_tables

REPORTS = "reports"
DOCUMENTS = "documents"
OUTCOMES = "outcomes"
# Bucketing and sort key of the stored reports, with the report name as the leading column.
REPORT_KEY = ["report_name", "map_id"]

Constants = Mapping[str, str | None]


@releasing_scratch()
def export_reports(
    spark: SparkSession,
    source: Source,
    output: str,
    constants: Constants,
    ids: DataFrame | None = None,
    catalogue: Mapping[str, str] | None = None,
) -> Store:
    """Write all mapping reports to the ``reports`` table, or upsert only those for ``ids``.

    Each query in ``catalogue`` adds a section with the same name. It can reference constants as
    ``:NAME`` and must either use a ``?`` placeholder for the mapping id or return a ``map_id``
    column. The outcome for each of ``ids`` is written to the ``outcomes`` table in the same commit.
    """
    tables = read_tables(spark, source, *WORKFLOW_TABLES)
    store = Store(spark, output)
    type_ids = lookup_type_ids(tables["code_lists"])
    reports = _build_reports(tables, type_ids, constants, ids, catalogue)
    return _save_reports(
        store, reports, ids, _build_outcomes_upsert(tables, type_ids, ids)
    )


@releasing_scratch()
def export_changed_reports(
    spark: SparkSession,
    source: Source,
    output: str,
    constants: Constants,
    cutoff: datetime | None = None,
) -> Store:
    """Incrementally export reports up to ``cutoff``, rebuilding only those with new history.

    The first run exports every mapping. Without a cutoff, all available history is processed.
    History is new if it was recorded after the previous run or excluded by that run's cutoff.
    """
    tables = read_tables(spark, source, *WORKFLOW_TABLES)
    store = Store(spark, output)
    history = tables["object_history"]
    (max_seq,) = history.agg(F.max("history_seq")).first()
    type_ids = lookup_type_ids(tables["code_lists"])
    ids = None
    if cutoff:
        tables["object_history"] = history = history.filter(
            existed_before(cutoff, "createdon")
        )
    if "last_entry" in store.notes:
        prev_seq = store.notes["last_entry"]
        prev_cutoff = store.notes["cutoff"]
        prev_cutoff = prev_cutoff and datetime.fromisoformat(prev_cutoff)
        if prev_seq == max_seq and (cutoff or datetime.max) <= (
            prev_cutoff or datetime.max
        ):
            return store
        is_new = lit(True) if prev_seq is None else col("history_seq") > prev_seq
        if prev_cutoff:
            is_new |= changed_since(prev_cutoff, "createdon")
        ids = materialize(
            get_mapping_entries(history.filter(is_new), type_ids.mapping).select(
                "map_id"
            )
        )
    watermark = {"last_entry": max_seq, "cutoff": cutoff and cutoff.isoformat()}
    return _save_reports(
        store, _build_reports(tables, type_ids, constants, ids), ids, {}, **watermark
    )


def find_reports(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Return all parts of the stored reports called ``name``, reading only that name's bucket."""
    lookup_key = spark.range(1).select(lit(name).alias("report_name"))
    return (
        Store(spark, output)
        .read(REPORTS, near=lookup_key)
        .filter(col("report_name") == name)
    )


def list_reports(store: Store, *extra_aggs: Column) -> DataFrame:
    """Return one summary row per report, with ``extra_aggs`` and the location of its first part."""
    parts = store.read(REPORTS, file_column="location")
    section_by_alias = {"status_lines": "statuses", "activity_lines": "activity"}
    is_first_part = col("part") == 0
    return parts.groupBy("map_id").agg(
        F.max("export_run").alias("export_run"),
        F.max("report_name").alias("report_name"),
        F.max(col("parameters")["WORKFLOW_STATE"]).alias("workflow_state"),
        F.sum(when(is_first_part, size("parameters"))).alias("parameter_count"),
        *[
            F.sum(size(f"sections.{name}.position")).alias(alias)
            for alias, name in section_by_alias.items()
        ],
        *extra_aggs,
        F.max(when(is_first_part, col("location"))).alias("location"),
    )


@releasing_scratch()
def render_reports(
    spark: SparkSession,
    source: Source,
    output: str,
    constants: Constants,
    ids: DataFrame | None = None,
    catalogue: Mapping[str, str] | None = None,
    template: str = layout.PAGE_TEMPLATE,
) -> Store:
    """Render one PDF per mapping under ``output`` and record the files in the ``documents`` table.

    The outcome for each of ``ids`` is written to the ``outcomes`` table in the same commit.
    """
    tables = read_tables(spark, source, *WORKFLOW_TABLES)
    store = Store(spark, output)
    type_ids = lookup_type_ids(tables["code_lists"])
    reports = _build_reports(tables, type_ids, constants, ids, catalogue)
    pdf_dir = f"{store.location}/pdf/{store.version + 1:08d}-{uuid4().hex}"
    pdf_files = write_pdfs(layout.render_chapters(reports, template), pdf_dir)
    documents = pdf_files.withColumn(
        "location", concat(lit(f"{pdf_dir}/"), "file")
    ).drop("file")
    change = Replace(documents) if ids is None else Upsert(documents, ["map_id"])
    store.commit({DOCUMENTS: change, **_build_outcomes_upsert(tables, type_ids, ids)})
    return store


def _build_reports(
    tables: Tables,
    type_ids: TypeIds,
    constants: Constants,
    ids: DataFrame | None,
    catalogue: Mapping[str, str] | None = None,
) -> DataFrame:
    spark, catalogue = tables["code_lists"].sparkSession, catalogue or {}
    filtered_tables = content.filter_to_mappings(tables, ids)
    sections = content.sections(filtered_tables, type_ids)
    if conflicts := [name for name in catalogue if name.lower() in sections]:
        raise ValueError(f"a report has these sections already: {', '.join(conflicts)}")
    map_ids = filtered_tables["mapping_details"].select("map_id").dropna().distinct()

    def build_section(query: str) -> DataFrame:
        if count_placeholders(query):
            return content.build_dataset_section(
                run_query_for_entities(query, map_ids, tables, constants),
                filtered_tables,
            )
        return content.build_dataset_section(
            run_query(spark, query, tables, constants), filtered_tables
        )

    sections |= zip(
        catalogue, run_in_parallel(spark, build_section, [*catalogue.values()])
    )
    parts = content.build_nested_reports(
        content.build_headers(filtered_tables, type_ids, constants), sections
    )
    return content.get_report_names(filtered_tables["mapping_details"]).join(
        parts, "map_id"
    )


def _build_outcomes_upsert(
    tables: Tables, type_ids: TypeIds, ids: DataFrame | None
) -> dict[str, Change]:
    if ids is None:
        return {}
    return {
        OUTCOMES: Upsert(content.check_completeness(ids, tables, type_ids), ["map_id"])
    }


def _save_reports(
    store: Store,
    reports: DataFrame,
    ids: DataFrame | None,
    extra_changes: Mapping[str, Change],
    **notes: str | int | None,
) -> Store:
    export_run = store.notes.get("export_run", 0) + 1
    export_df = reports.withColumn("export_run", lit(export_run))
    if ids is None or REPORTS not in store:
        change = Replace(export_df, REPORT_KEY)
    else:
        # Match existing rows on map_id, since a mapping may be stored under a different name.
        change = Upsert(
            export_df, REPORT_KEY, store.read(REPORTS).join(ids, "map_id", "left_semi")
        )
    store.commit({REPORTS: change, **extra_changes}, export_run=export_run, **notes)
    return store
