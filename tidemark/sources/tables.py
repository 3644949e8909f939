"""Read input tables and validate them against their declared schemas before processing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.session import run_in_parallel, enable_skew_join_optimization
from tidemark.sources.schemas import SCHEMAS
from tidemark.sources.store import Store

Tables = Mapping[str, DataFrame]
Source = str | Sequence[str]

CATALOG_PREFIX = "catalog:"
STORE_PREFIX = "store:"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate a table's schema and select the declared columns in order, dropping any extras.

    Passing the schema to the Parquet reader is not enough: it reads a missing column as all null.
    """
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"table {name}: {'; '.join(mismatches)}")
    return df.selectExpr(*expected_schema.names)


def prepend_output_stores(source: Source, *outputs: str) -> list[str]:
    """Return a source in which the stores at ``outputs`` take precedence over ``source``."""
    return [*(STORE_PREFIX + output for output in outputs), *_get_locations(source)]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table from a location, or from a list of locations in priority order.

    A location is a folder containing ``<name>.parquet``, ``catalog:<schema>``, or
    ``store:<output>`` for job output. Only stores fall back to the next location when the table
    is missing.
    """
    enable_skew_join_optimization(spark)
    for location in _get_locations(source):
        if location.startswith(CATALOG_PREFIX):
            return conform_to_schema(
                spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}"), name
            )
        if not _is_store_location(location):
            return conform_to_schema(
                spark.read.parquet(f"{location}/{name}.parquet"), name
            )
        if name in (store := Store(spark, location.removeprefix(STORE_PREFIX))):
            return conform_to_schema(store.read(name), name)
    raise LookupError(f"no table {name!r} in {source}")


def read_saved_table(
    spark: SparkSession, source: Source, name: str
) -> DataFrame | None:
    """Read a job output table from the first store in ``source`` that has it, or return None."""
    outputs = [
        location.removeprefix(STORE_PREFIX)
        for location in _get_locations(source)
        if _is_store_location(location)
    ]
    stores = (Store(spark, output) for output in outputs)
    return next((store.read(name) for store in stores if name in store), None)


def read_tables(
    spark: SparkSession, source: Source, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables, listing their files and validating their schemas in parallel."""
    return dict(
        zip(
            names,
            run_in_parallel(spark, lambda name: read_table(spark, source, name), names),
        )
    )


def _is_store_location(location: str) -> bool:
    return location.startswith(STORE_PREFIX)


def _get_locations(source: Source) -> Sequence[str]:
    return [source] if isinstance(source, str) else source
