"""Helpers for building small test tables and comparing query results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tidemark.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(18, 2),
}


def build_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an input table from mappings or sequences in column order. Omitted values are null."""
    columns = re.findall(r"(\w+) (\w+)", SCHEMAS[table_name])
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def log_rows(log_file: str, lines: Iterable[str]) -> list[tuple]:
    """Convert the lines of a log file to ``server_log`` rows with byte offsets."""
    rows, byte_offset = [], 0
    for line in lines:
        rows.append((log_file, byte_offset, line))
        byte_offset += len(line.encode()) + 1
    return rows


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


class CollectedResult(list):
    """The collected rows of a DataFrame, with its column names and physical plan."""

    def __init__(self, df: DataFrame):
        super().__init__(df.collect())
        self.columns = df.columns
        self.plan = physical_plan(df)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def saved_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def count_table_scans(plans: Iterable[str]) -> Counter:
    """Count the scans of each input table across the given plans."""
    return Counter(re.findall(r"/(\w+)\.parquet\]", "".join(plans)))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(
    result: DataFrame | CollectedResult, data_dir: str, sql: str
) -> int:
    """Assert that the columns and rows match a DuckDB query, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert result.columns == relation.columns
        rows = relation.fetchall()
    actual = to_multiset(result)
    expected = to_multiset(rows)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"
    return len(rows)


def extract_pdf_pages(pdf_bytes: bytes) -> list[str]:
    """Extract the text of each page of a PDF."""

    def decode_operator(match: re.Match) -> str:
        if not match["font"]:
            return "\n"
        encoding = "cp1252" if match["font"] == b"Western" else "utf-16-be"
        return bytes.fromhex(match["text"].decode()).decode(encoding)

    operator_re = re.compile(rb"/(?P<font>\w+) 9 Tf [^<]*<(?P<text>\w*)> Tj|T\*")
    streams = re.findall(rb"stream\n(.*?)\nendstream", pdf_bytes, re.DOTALL)
    return [
        "".join(map(decode_operator, operator_re.finditer(stream)))
        for stream in streams
    ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override configuration values on the shared Spark session."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
