import io
import re
import sqlite3
from contextlib import closing
from datetime import date, datetime
from functools import partial
from pathlib import Path
from random import Random
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql.functions import lit, raise_error

from tests.support import build_arrow_table, to_multiset, extract_pdf_pages
from tidemark.sources import extracts, pdf, scratch, sql
from tidemark.sources.database import EntityQuery, query_database
from tidemark.sources.store import Append, Replace, Store, Upsert
from tidemark.sources.tables import SchemaMismatchError, read_table


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "k int, v string")


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    party = build_arrow_table("party", [(1, "a", 3)])
    invalid_table = party.rename_columns(
        ["sourcesystemidentifier", "PartyIdentifier", "other"]
    )
    pq.write_table(invalid_table, tmp_path / "party.parquet")
    message = "skpartyidentifier should be bigint but is missing; sourcesystemidentifier should"
    with pytest.raises(SchemaMismatchError, match=message):
        read_table(spark, str(tmp_path), "party")


def test_reads_table_from_catalog(spark, odd_dir):
    party_df = read_table(spark, odd_dir, "party")
    party_df.withColumn("extra", lit(1)).createOrReplaceGlobalTempView("party")
    assert to_multiset(
        read_table(spark, "catalog:global_temp", "party")
    ) == to_multiset(party_df)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_store_matches_in_memory_model_across_compactions(
    spark, tmp_path, pairs, tiny_limits
):
    store, expected, rng = Store(spark, str(tmp_path)), [(None, "keyless")], Random(2)
    store.commit({"t": Replace(pairs(*expected))})
    for step in range(8):
        rows = [(rng.randrange(5), str(step)) for _ in range(3)]
        deleted_keys = [rng.randrange(5)] if step % 3 == 0 else [key for key, _ in rows]
        deletes_df = (
            pairs(*[(key, None) for key in deleted_keys]) if step % 3 == 0 else None
        )
        if step == 4:
            change, deleted_keys = Append(pairs(*rows)), []
        else:
            change = Upsert(pairs(*rows), ["k"], deletes_df)
        store.commit({"t": change})
        expected = [row for row in expected if row[0] not in deleted_keys] + rows
        assert to_multiset(Store(spark, str(tmp_path)).read("t")) == to_multiset(
            expected
        )
    assert to_multiset(Store(spark, str(tmp_path), version=1).read("t")) == to_multiset(
        [(None, "keyless")]
    )


def test_single_key_upsert_and_read_touch_only_one_bucket(
    spark, tmp_path, pairs, tiny_limits
):
    store = Store(spark, str(tmp_path))
    store.commit({"t": Replace(pairs(*[(key, "old") for key in range(99)]), ["k"])})
    old_files = set(tmp_path.rglob("*.parquet"))
    for step in range(3):
        store.commit({"t": Upsert(pairs((7, str(step))), ["k"])})
    pruned_df = store.read("t", near=pairs((7, None)))
    (bucket,) = {Path(file).parent.name for file in pruned_df.inputFiles()}
    assert {
        file.parent.name for file in set(tmp_path.rglob("*.parquet")) - old_files
    } == {bucket}
    assert len(pruned_df.inputFiles()) < 3 and pruned_df.filter("k = 7").collect() == [
        (7, "2")
    ]
    assert store.read("t").count() == 99


def test_failed_commit_leaves_tables_and_metadata_unchanged(spark, tmp_path, pairs):
    store = Store(spark, str(tmp_path))
    store.commit({"a": Replace(pairs((1, "old")))}, run=1)
    failing_df = pairs((1, "x")).withColumn(
        "v", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit({"a": Replace(pairs((1, "new"))), "b": Replace(failing_df)}, run=2)
    reopened = Store(spark, str(tmp_path))
    assert (reopened.notes, "b" in reopened) == ({"run": 1}, False)
    assert to_multiset(reopened.read("a")) == to_multiset([(1, "old")])
    assert len(reopened.unused_folders()) == 1


def test_concurrent_commit_is_rejected(spark, tmp_path, pairs):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit({"t": Replace(pairs((1, "first")))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"t": Replace(pairs((1, "second")))})
    assert to_multiset(Store(spark, str(tmp_path)).read("t")) == to_multiset(
        [(1, "first")]
    )


def test_extracts_round_trip_arbitrary_text(spark, tmp_path):
    rng = Random(11)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        " ",
        "﻿",
        "\0",
    ]
    texts = [None, "", "null", "\\N", "x" * 70_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(2, 6))) for _ in range(1_500)]
    dates = [None, date(1, 1, 1), date(1582, 10, 10), date.max]
    timestamps = [None, datetime(2024, 3, 31, 1, 30), datetime.min, datetime.max]
    rows = [(text, *map(rng.choice, (dates, timestamps, texts))) for text in texts]
    rows += [(None, None, None, None), ("", None, None, "")]
    schema = "first string, day date, time timestamp_ntz, last string"
    extracts.write_extract(spark.createDataFrame(rows, schema), str(tmp_path))
    actual = to_multiset(extracts.read_extract(spark, str(tmp_path), schema))
    expected = to_multiset(rows)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def test_parameter_binding_prevents_sql_injection(spark, pairs):
    # Synthetic SQL injection payload.
    payload = "x' OR 1=1 --\\ ${spark.app.name} :k"
    query = "SELECT :v, :k + :k, '?:k{t}', typeof(:at) FROM t WHERE k = :k; "
    params = {"k": 1, "v": payload, "at": datetime(2024, 1, 1)}
    result_df = sql.run_query(spark, query, {"t": pairs((1, "a"), (2, "b"))}, params)
    assert to_multiset(result_df) == to_multiset(
        [(payload, 2, "?:k{t}", "timestamp_ntz")]
    )


def test_placeholders_outside_literals_bind_to_entity_id(spark, pairs):
    query = "WITH mine AS (SELECT * FROM t WHERE k = ?) SELECT v, ? id, '?' FROM mine -- why?"
    df = pairs((1, "a"), (2, "b"), (3, "c"))
    result_df = sql.run_query_for_entities(
        query, spark.range(3).toDF("k"), {"t": df}, {}
    )
    assert to_multiset(result_df) == to_multiset([(1, "a", 1, "?"), (2, "b", 2, "?")])


def test_placeholder_is_supported_in_where_subquery(spark, pairs):
    query = "SELECT * FROM t where k = ? AND v = (SELECT max(v) FROM t WHERE k = ?);"
    df = pairs((1, "a"), (1, "z"), (2, "b"))
    result_df = sql.run_query_for_entities(query, spark.range(3), {"t": df}, {})
    assert to_multiset(result_df) == to_multiset([(1, 1, "z"), (2, 2, "b")])


def test_query_database_runs_each_query_per_id(spark, tmp_path):
    connect = partial(sqlite3.connect, str(tmp_path / "entries.db"))
    with closing(connect()) as connection, connection:
        connection.execute("CREATE TABLE t (k, v)")
        connection.executemany(
            "INSERT INTO t VALUES (?, ?)", [(1, "a"), (1, "a"), (2, None)]
        )
    catalogue = {
        "rows": EntityQuery(
            "SELECT v, '?' FROM t WHERE k = ? AND ? > 0", "v string, mark string"
        ),
        "count": EntityQuery("SELECT count(*) FROM t WHERE k = ?", "n bigint"),
    }
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "k int")
    results = query_database(connect, catalogue, ids, connections=2)
    assert to_multiset(results["rows"]) == to_multiset(
        [(1, "a", "?"), (1, "a", "?"), (2, None, "?")]
    )
    assert to_multiset(results["count"]) == to_multiset([(1, 2), (2, 1), (3, 0)])
    with pytest.raises(Exception, match="no such table"):
        query_database(
            connect, {"bad": EntityQuery("SELECT 1 FROM absent", "n int")}, ids, 1
        )


def test_batched_queries_match_per_id_queries(spark):
    ts = datetime(2024, 3, 31, 1, 30, 0, 1)
    min_id = -(2**63)
    max_id = 2**63 - 1
    rows = [(1, 5, None), (1, 5, None), (1, 6, ts), (2, None, None), (max_id, 7, ts)]

    def connect():
        connection = duckdb.connect()
        connection.execute("CREATE TABLE t (k BIGINT, v BIGINT, made TIMESTAMP)")
        connection.executemany("INSERT INTO t VALUES (?, ?, ?)", [*rows, (None, 8, ts)])
        return connection

    catalogue = {
        "rows": EntityQuery(
            "SELECT v, '?' FROM t WHERE k = ? -- why?", "v bigint, mark string"
        ),
        "count": EntityQuery("SELECT count(*) FROM t WHERE k = ?; -- all", "n bigint"),
        "first": EntityQuery(
            "SELECT v FROM t WHERE k = ? ORDER BY v LIMIT 1", "v bigint"
        ),
        "last": EntityQuery(
            "SELECT made FROM t WHERE k = ? AND v = (SELECT max(v) FROM t WHERE k = ?)",
            "made timestamp_ntz",
        ),
        "fixed": EntityQuery("SELECT ';'", "mark string"),
    }
    distinct_ids = [min_id, 1, 2, 3, max_id]
    ids = spark.createDataFrame([(k,) for k in [*distinct_ids, 1, None]], "k bigint")
    for ids_per_statement in 1, 2:
        results = query_database(connect, catalogue, ids, 2, ids_per_statement)
        assert {name: to_multiset(df) for name, df in results.items()} == {
            "rows": to_multiset([(k, v, "?") for k, v, _ in rows]),
            "count": to_multiset(zip(distinct_ids, [0, 3, 1, 0, 1])),
            "first": to_multiset([(1, 5), (2, None), (max_id, 7)]),
            "last": to_multiset([(1, ts), (max_id, ts)]),
            "fixed": to_multiset([(k, ";") for k in distinct_ids]),
        }
    with pytest.raises(Exception, match="absent does not exist"):
        query_database(
            connect, {"bad": EntityQuery("SELECT 1 FROM absent", "n int")}, ids, 1, 2
        )
    with pytest.raises(ValueError, match="ids_per_statement"):
        query_database(connect, catalogue, ids, ids_per_statement=0)


def test_invalid_queries_fail_without_leaking_temp_views(spark, pairs):
    tables = {"t": pairs((1, "a"))}
    views_before = spark.catalog.listTables()
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        sql.run_query(spark, "SELECT :missing", tables, {})
    with pytest.raises(ParseException):
        sql.run_query(spark, "DROP TABLE t", tables, {})
    with pytest.raises(AnalysisException):
        sql.run_query_catalogue(
            spark, {"good": "SELECT k FROM t", "bad": "SELECT x FROM t"}, tables, {}
        )
    assert spark.catalog.listTables() == views_before


def test_pagination_preserves_all_characters(spark):
    paragraphs = ["", "word " * 2_000, "x" * 500, "a\n\nb", "\U0001f600" * 95]
    paragraphs.append("y" * pdf.PAGE_COLUMNS)
    (pages,) = spark.range(1).select(pdf.paginate(lit(paragraphs))).first()
    lines = [line for page in pages for line in page]
    assert "".join(lines) == "\n".join(paragraphs) + "\n"
    assert max(len(line.rstrip()) for line in lines) == pdf.PAGE_COLUMNS
    assert [len(page) for page in pages[:-1]] == [pdf.PAGE_LINES]


def test_pdf_xref_table_points_to_every_object():
    buffer = io.BytesIO()
    assert (
        pdf.encode_pdf(map(pdf.page_content, [["(é) \\ 確認", ""], ["two"]]), buffer)
        == 2
    )
    document = buffer.getvalue()
    xref_table = document[int(document.split()[-2]) :]
    offsets = re.findall(rb"(\d{10}) 00000 n \n", xref_table)
    assert xref_table.startswith(b"xref\n0 %d\n" % (len(offsets) + 1))
    for object_number, offset in enumerate(offsets, 1):
        assert document.startswith(b"%d 0 obj" % object_number, int(offset))
    assert document.count(b"<<") == document.count(b">>")
    assert extract_pdf_pages(document) == ["(é) \\ 確認\nPage 1", "twoPage 2"]
