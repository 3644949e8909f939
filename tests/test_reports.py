import re
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pytest

from tests.support import to_multiset, extract_pdf_pages, fetch_sql_rows, write_tables
from tidemark.operators.lookups import AmbiguousLookupError
from tidemark.plans.reports import content, jobs, queries
from tidemark.plans.reports.queries import CONSTANTS
from tidemark.plans.statements import build_statement
from tidemark.plans.workflow import queries as workflow
from tidemark.sources.store import Store
from tidemark.sources.tables import read_tables


def test_export_contains_all_parameters_and_lines(
    spark, odd_dir, tmp_path, tiny_limits
):
    reports = queries.report_export(spark, odd_dir, output=str(tmp_path)).collect()
    parts = Store(spark, str(tmp_path)).read(jobs.REPORTS).collect()
    parameters = [
        (p.map_id, *entry) for p in parts for entry in (p.parameters or {}).items()
    ]
    lines = [
        (part.map_id, name, *line)
        for part in parts
        for name, section in part.sections.asDict().items()
        for line in section
    ]
    assert to_multiset(parameters) == to_multiset(
        fetch_sql_rows(odd_dir, build_statement("report_parameters"))
    )
    assert to_multiset(lines) == to_multiset(
        fetch_sql_rows(odd_dir, build_statement("report_dataset"))
    )
    assert max(part.part for part in parts) > 1
    assert all(
        part.sections.statuses == sorted(part.sections.statuses) for part in parts
    )

    summaries = fetch_sql_rows(odd_dir, build_statement("incremental_report_export"))
    assert to_multiset(row[:6] for row in reports) == to_multiset(
        (s[0], *s[2:4], 10, *s[4:]) for s in summaries
    )
    assert all(
        Path(row.location.removeprefix("file:")).is_relative_to(tmp_path)
        for row in reports
    )


def test_partial_export_replaces_only_requested_ids(spark, odd_dir, tmp_path):
    output = str(tmp_path)
    before = jobs.list_reports(
        jobs.export_reports(spark, odd_dir, output, CONSTANTS)
    ).collect()
    ids = spark.createDataFrame([(7,), (7,), (12_345,), (None,)], "map_id int")
    after = jobs.list_reports(
        jobs.export_reports(spark, odd_dir, output, CONSTANTS, ids)
    ).collect()
    assert to_multiset((row.map_id, *row[2:-1]) for row in after) == to_multiset(
        (r[0], *r[2:-1]) for r in before
    )
    (reexported,) = [row for row in after if row.export_run == 2]
    same_name_ids = [
        (row.map_id,) for row in after if row.report_name == reexported.report_name
    ]
    found_df = jobs.find_reports(spark, output, reexported.report_name).select("map_id")
    assert reexported.map_id == 7 and to_multiset(found_df) == to_multiset(
        same_name_ids
    )


def test_parameters_and_outcomes_for_id_subset_match_full_run(spark, odd_dir):
    ids = spark.createDataFrame([(7,), (7,), (3,), (12_345,)], "map_id bigint")
    for name, unknown in ("report_parameters", []), (
        "report_status",
        [(12_345, "unknown entity")],
    ):
        expected = [
            row
            for row in fetch_sql_rows(odd_dir, build_statement(name))
            if row[0] in (3, 7)
        ]
        assert to_multiset(
            getattr(queries, name)(spark, odd_dir, ids=ids)
        ) == to_multiset(expected + unknown)


def test_catalogue_adds_sections_and_query_error_fails_export(spark, tmp_path):
    details = [(1, 5, "first"), (2, 5, "second"), (3, 6, "")]
    source = write_tables(tmp_path / "in", mapping_details=details)
    output = str(tmp_path / "out")
    versions_sql = "SELECT map_id, detail_seq AS position, {} FROM mapping_details WHERE map_id = 5"
    valid_catalogue = {"v": versions_sql.format("map_name || :X n")}
    jobs.export_reports(spark, source, output, {"X": "!"}, None, valid_catalogue)
    with pytest.raises(Exception, match="no luck"):
        failing_catalogue = {
            "v": versions_sql.format("string(raise_error('no luck')) n")
        }
        jobs.export_reports(spark, source, output, {}, None, failing_catalogue)
    reports = sorted(Store(spark, output).read(jobs.REPORTS).collect())
    assert [(report.report_name, report.sections.v) for report in reports] == [
        ("second", [(1, "first!"), (2, "second!")]),
        ("6", []),
    ]


def test_incremental_export_resumes_after_interruption(
    spark, odd_dir, tmp_path, stopped
):
    with stopped(2):
        queries.incremental_report_export(spark, odd_dir, output=str(tmp_path))
    assert (
        Store(spark, str(tmp_path)).notes["cutoff"] == datetime(2024, 10, 1).isoformat()
    )
    for _ in range(2):
        reports_df = queries.incremental_report_export(
            spark, odd_dir, output=str(tmp_path)
        )
        assert to_multiset(reports_df) == to_multiset(
            fetch_sql_rows(odd_dir, build_statement("incremental_report_export"))
        )


def test_renders_one_complete_pdf_per_mapping(spark, odd_dir, tmp_path, tiny_limits):
    output = tmp_path / "my reports"
    documents = queries.report_render(spark, odd_dir, output=str(output)).collect()
    files = {row.map_id: Path(row.location) for row in documents}
    assert sorted(files.values()) == sorted(
        p for p in output.glob("pdf/**/*") if p.is_file()
    )
    pages = {
        map_id: extract_pdf_pages(path.read_bytes()) for map_id, path in files.items()
    }
    assert {r.map_id: r.page_count for r in documents} == {
        k: len(v) for k, v in pages.items()
    }

    pdf_text = {
        map_id: "".join("".join(texts).split()) for map_id, texts in pages.items()
    }
    for map_id, name, value in fetch_sql_rows(
        odd_dir, build_statement("report_parameters")
    ):
        assert (
            name == "SUBREPORT_DIR"
            or "".join((value or "").split()) in pdf_text[map_id]
        )
    for map_id, _, *cells in fetch_sql_rows(odd_dir, build_statement("report_dataset")):
        line = "".join("-" if cell is None else str(cell) for cell in cells)
        assert "".join(line.split()) in pdf_text[map_id]


def test_multipart_report_renders_one_pdf_with_ordered_sections(
    spark, odd_rows, tmp_path
):
    line_count = 2 * content.PART_LINES + 1
    source = write_tables(
        tmp_path / "in",
        code_lists=odd_rows["code_lists"],
        mapping_details=[(1, 5, "long")],
        object_history=[
            (seq, 5, 7, 12, '{"toStatus":"Draft"}') for seq in range(line_count)
        ],
    )
    store = jobs.render_reports(
        spark, source, str(tmp_path / "out"), {}, template="No. {MAPID}"
    )
    (document,) = store.read(jobs.DOCUMENTS).collect()
    text = "\n".join(extract_pdf_pages(Path(document.location).read_bytes()))
    assert text.startswith("No. 5\n")
    assert re.findall("^[A-Z]+$", text, re.MULTILINE) == [
        "HEADER",
        "STATUSES",
        "ACTIVITY",
    ]
    rendered_seqs = re.findall(r"(\d+) +Draft", text.partition("ACTIVITY")[0])
    assert rendered_seqs == [str(seq) for seq in range(line_count)]


def test_pdf_paths_preserve_names_and_prevent_path_traversal(spark, tmp_path):
    names = [
        "顧客マッピング",
        "Отчёт",
        "Contrôle é",
        "😀" * 400,
        "../../up",
        "_a:b%2F\n",
        "." * 52,
    ]
    details = [(map_id, map_id, name) for map_id, name in enumerate(names)]
    source = write_tables(tmp_path / "in", mapping_details=details)
    ids = spark.range(len(names) + 1).toDF("map_id")
    store = jobs.render_reports(spark, source, str(tmp_path / "out"), {}, ids)
    for row, name in zip(
        sorted(store.read(jobs.DOCUMENTS).collect()), names, strict=True
    ):
        parts = (
            Path(row.location)
            .resolve(strict=True)
            .relative_to(tmp_path / "out/pdf")
            .parts
        )
        assert unquote("".join(parts[2:])) == f"{name}.{row.map_id}.pdf"
    assert max(store.read(jobs.OUTCOMES).collect()) == (len(names), "unknown entity")


def test_large_catalogue_section_is_sorted(spark, tmp_path):
    tables = read_tables(
        spark, write_tables(tmp_path, mapping_details=[(1, 5)]), "mapping_details"
    )
    dataset = spark.range(50_001).selectExpr(
        "5L map_id", "if(id % 2 = 0, -id, -7) block"
    )
    lines = (
        content.build_dataset_section(dataset, tables)
        .select("position", "block")
        .collect()
    )
    assert sorted(lines) == list(
        enumerate(sorted(row.block for row in dataset.collect()), 1)
    )


def test_catalogue_cannot_override_standard_section(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="Header"):
        jobs.export_reports(
            spark, empty_dir, str(tmp_path), {}, None, {"Header": "SELECT ?"}
        )


def test_incremental_export_handles_future_dated_entry_and_rename(
    spark, odd_rows, tmp_path
):
    history = [(1, 5, 7, 12, '{"toStatus":"Draft"}', datetime(2099, 1, 1))]
    details = [(n, n, f"name {n}") for n in range(30)]
    output = str(tmp_path / "out")
    for run in "ab":
        tables = {"mapping_details": details, "object_history": history}
        source = write_tables(
            tmp_path / run, code_lists=odd_rows["code_lists"], **tables
        )
        store = jobs.export_changed_reports(spark, source, output, {})
        history.append((2, 6, 7, 12, '{"toStatus":"Draft"}', datetime(2024, 1, 1)))
        details.append((99, 6, "renamed"))
    reports = (
        jobs.list_reports(store)
        .select("export_run", "report_name", "status_lines")
        .collect()
    )
    assert len(reports) == store.read(jobs.REPORTS).count() == 30
    assert [row for row in reports if row.export_run == 2] == [(2, "renamed", 1)]
    found_df = jobs.find_reports(spark, output, "renamed")
    assert (
        len({Path(file).parent.name for file in found_df.inputFiles()})
        == found_df.count()
        == 1
    )


def test_ambiguous_type_lookup_fails_only_dependent_queries(spark, tmp_path, odd_rows):
    duplicate = {
        "list_name": "history_type",
        "historytypename": "STATUSCHANGE",
        "historytypeid": 13,
    }
    data_dir = write_tables(
        tmp_path / "a", code_lists=[*odd_rows["code_lists"], duplicate]
    )
    assert workflow.workflow_history_join(spark, data_dir).collect() == []
    with pytest.raises(AmbiguousLookupError, match="STATUSCHANGE"):
        workflow.workflow_state(spark, data_dir)

    duplicate = {
        "list_name": "object_type",
        "object_type": "MM_MAPPING",
        "object_type_id": 8,
    }
    data_dir = write_tables(
        tmp_path / "b", code_lists=[*odd_rows["code_lists"], duplicate]
    )
    for query in workflow.status_changes, workflow.workflow_broken_references:
        with pytest.raises(AmbiguousLookupError, match="MM_MAPPING"):
            query(spark, data_dir)
