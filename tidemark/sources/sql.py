"""Run user-supplied SQL with bound parameters instead of string interpolation."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import local_time
from tidemark.sources.tables import Tables

# Match quoted text and comments so that any tokens inside them are skipped.
_QUOTED_OR_COMMENT_PATTERN = (
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
)
_TOKEN_PATTERN = re.compile(
    rf"(?is){_QUOTED_OR_COMMENT_PATTERN}|[?()]|\b(?:SELECT|WHERE|GROUP|HAVING|ORDER)\b"
)


def run_query(
    spark: SparkSession, query: str, tables: Tables, params: Mapping[str, object]
) -> DataFrame:
    """Run a query against the named tables, binding ``params`` to its ``:name`` markers.

    Markers may repeat, and an unbound marker is an error. String literals are left unchanged.
    """
    return _run_sql(
        spark,
        query,
        tables,
        {name: _to_sql_argument(value) for name, value in params.items()},
    )


def count_placeholders(query: str) -> int:
    """Count the ``?`` placeholders outside quoted text and comments."""
    return _TOKEN_PATTERN.findall(query).count("?")


def as_subquery(query: str, column: str) -> str:
    """Wrap a query in parentheses, replacing each ``?`` with a column of the outer query."""
    replacements = {"?": column, ";": ""}
    subquery = re.sub(
        rf"(?s){_QUOTED_OR_COMMENT_PATTERN}|[?;]",
        lambda match: replacements.get(match[0], match[0]),
        query,
    )
    return f"({subquery}\n)"


def run_query_for_entities(
    query: str, entities: DataFrame, tables: Tables, params: Mapping[str, object]
) -> DataFrame:
    """Run a per-entity query for all entities in one plan, binding ``?`` to the entity ID.

    ``entities`` must have a single column of distinct IDs. It is added to the result, replacing any
    column of the same name. The query runs as a lateral subquery, which Spark decorrelates into
    joins. It fails if Spark cannot decorrelate it, for example when a ``?`` appears in a
    select-list subquery or a nested subquery.
    """
    query, tables = query.strip().removesuffix(";"), {
        **tables,
        "_entities": entities.toDF("_id"),
    }
    (id_column,) = entities.columns

    def run_lateral_query(bound_query: str) -> DataFrame:
        lateral_query = (
            f"SELECT _id, answer.* FROM _entities, LATERAL ({bound_query}\n) answer"
        )
        result_df = run_query(entities.sparkSession, lateral_query, tables, params)
        return result_df.drop(id_column, "_relayed").withColumnRenamed("_id", id_column)

    try:
        return run_lateral_query(_bind_entity_column(query, relay=False))
    except AnalysisException:
        return run_lateral_query(_bind_entity_column(query, relay=True))


def run_query_catalogue(
    spark: SparkSession,
    catalogue: Mapping[str, str],
    tables: Tables,
    params: Mapping[str, object],
) -> dict[str, DataFrame]:
    """Return a DataFrame for each named query. Invalid queries fail here, before any executes."""
    return {
        name: run_query(spark, query, tables, params)
        for name, query in catalogue.items()
    }


def _bind_entity_column(query: str, relay: bool) -> str:
    """Replace each ``?`` placeholder with the entity ID column.

    A predicate subquery can only reference columns of its immediate outer query. To support that
    case, ``relay`` adds the ID to the ``FROM`` clause that precedes the outermost ``WHERE``.
    """
    depth, use_relayed_id = 0, False

    def replace_token(token: re.Match) -> str:
        nonlocal depth, use_relayed_id
        depth += {"(": 1, ")": -1}.get(token[0], 0)
        if token[0] == "?":
            return "_relayed" if use_relayed_id else "_entities._id"
        if relay and depth == 0 and token[0].isalpha():
            if use_relayed_id := token[0].upper() == "WHERE":
                return ", (SELECT _entities._id AS _relayed) WHERE"
        return token[0]

    return _TOKEN_PATTERN.sub(replace_token, query)


def _run_sql(
    spark: SparkSession, query: str, tables: Tables, params: dict | list
) -> DataFrame:
    # CTEs scope the table names to this statement, so they cannot collide with session views.
    # Wrapping the SQL in a subquery also ensures that it is a query, never a command.
    views = {name: f"input_{uuid4().hex}" for name in tables}
    ctes = ", ".join(f"`{name}` AS (TABLE {view})" for name, view in views.items())
    wrapped_query = f"SELECT * FROM ({query.strip().removesuffix(';')}\n)"
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        return spark.sql(
            f"WITH {ctes} {wrapped_query}" if views else wrapped_query,
            args=params or None,
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def _to_sql_argument(value: object) -> object:
    return (
        local_time(value)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )
