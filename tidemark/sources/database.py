"""Run per-entity database queries for many ids in parallel Spark tasks.

JDBC reads cannot bind a value per row, so queries use any Python DB-API driver that supports
``?`` placeholders. Spark partitions the ids across tasks and combines the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.sources.scratch import materialize
from tidemark.sources.sql import as_subquery, count_placeholders

FETCH_SIZE = 10_000


@dataclass(frozen=True)
class EntityQuery:
    """A SQL query in which every ``?`` is bound to the entity id, and its result schema as DDL."""

    text: str
    columns: str


def query_database(
    connect: Callable[[], Any],
    queries: Mapping[str, EntityQuery],
    ids: DataFrame,
    connections: int = 8,
    ids_per_statement: int = 1,
) -> dict[str, DataFrame]:
    """Return one DataFrame per named query: its results for each distinct non-null id, plus the id.

    ``connect`` opens a DB-API connection on an executor, and at most ``connections`` are open at a
    time. Results are materialized eagerly, so query errors are raised by this call and reusing a
    DataFrame does not query the database again.

    Increase ``ids_per_statement`` if the database supports ``VALUES`` lists and ``LATERAL`` joins.
    The query is then planned once per batch, and each id returns the same rows as it would alone.
    Batches hold adjacent ids, so each statement scans only one range of an index or sorted table.
    """
    if ids_per_statement < 1:
        raise ValueError("ids_per_statement must be at least 1")
    ids = materialize(ids.dropna().distinct())
    ids = ids.repartitionByRange(connections, *ids.columns).sortWithinPartitions(
        *ids.columns
    )
    return {
        name: materialize(_fetch_results(connect, query, ids, ids_per_statement))
        for name, query in queries.items()
    }


def _build_batch_statement(sql: str, batch_size: int) -> str:
    """Build a statement that runs ``sql`` for ``batch_size`` ids, prepending the id to each row."""
    return (
        f"SELECT _entities._id, _answer.* FROM (VALUES {', '.join(['(?)'] * batch_size)}) "
        f"AS _entities (_id), LATERAL {as_subquery(sql, '_entities._id')} AS _answer"
    )


def _fetch_results(
    connect: Callable[[], Any],
    query: EntityQuery,
    ids: DataFrame,
    ids_per_statement: int,
) -> DataFrame:
    schema = StructType([*ids.schema, *StructType.fromDDL(query.columns)])
    arrow_schema = to_arrow_schema(schema)
    sql = query.text
    placeholder_count = count_placeholders(query.text)

    def fetch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        entity_ids = (
            entity_id for batch in batches for entity_id in batch[0].to_pylist()
        )
        with closing(connect()) as connection, closing(connection.cursor()) as cursor:
            while id_batch := list(islice(entity_ids, ids_per_statement)):
                if is_single_id := len(id_batch) == 1:
                    cursor.execute(sql, id_batch * placeholder_count)
                else:
                    cursor.execute(_build_batch_statement(sql, len(id_batch)), id_batch)
                while rows := cursor.fetchmany(FETCH_SIZE):
                    yield from (
                        ((*id_batch, *row) for row in rows) if is_single_id else rows
                    )

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = fetch_rows(batches)
        while row_batch := list(islice(results, FETCH_SIZE)):
            yield pa.record_batch(list(zip(*row_batch)), schema=arrow_schema)

    return ids.mapInArrow(query_partition, schema)
