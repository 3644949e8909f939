"""Incrementally update master data from streams of staged changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.lookups import build_pushdown_predicate
from tidemark.operators.reshape import union_by_name
from tidemark.plans.refresh.changes import filter_to_identifiers, get_recent_identifiers
from tidemark.plans.refresh.jobs import REFRESH_TABLES, build_refresh_update
from tidemark.plans.staging.codes import PERSON_ATTRIBUTES
from tidemark.plans.staging.keys import unpack_codes
from tidemark.sources.scratch import materialize
from tidemark.sources.store import Change, Store, Upsert
from tidemark.sources.tables import Source, Tables, read_tables
from tidemark.streaming.runner import write_stream_to_store

ATTRIBUTES_TABLE = "attributes"
_OPEN_VERSIONS_TABLE = "open_versions"
_ID_COLUMN_BY_TABLE = {
    "person": "per_id",
    "person_attr": "per_id",
    "person_child": "per_id",
    "party": "partyidentifier",
}


def start_master_refresh_stream(
    streams: Tables,
    source: Source,
    output: str,
    since: datetime,
    task: str,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh the organisations whose IDs appear in the person, person_attr or ref_data streams.

    Streamed rows only supply IDs. The data is read from the full tables at ``source``, so ordering
    and duplicates do not matter. If ``run_time`` is omitted, each batch uses the current time.
    Unparseable values go to ``rejects``. Keep staging tables sorted by ID so that a small batch
    reads only the row groups containing its parties.
    """
    id_streams = [
        streams["person"].select("per_id"),
        streams["person_attr"].select("per_id"),
        unpack_codes(streams["ref_data"]).select(col("code_id").alias("per_id")),
    ]

    def build_changes(store: Store, batch_df: DataFrame) -> dict[str, Change]:
        changed_ids = materialize(batch_df.distinct(), store.spark)
        tables = read_tables(store.spark, source, *REFRESH_TABLES)
        id_predicate = build_pushdown_predicate(changed_ids)
        tables |= {
            name: tables[name].filter(id_predicate(id_column))
            for name, id_column in _ID_COLUMN_BY_TABLE.items()
        }
        ids_to_refresh = get_recent_identifiers(tables, since).join(
            changed_ids, "per_id", "left_semi"
        )
        tables = filter_to_identifiers(tables, ids_to_refresh)
        return build_refresh_update(
            store, tables, since, task, run_time or datetime.now()
        )

    identifiers = union_by_name(*id_streams).filter(isnotnull("per_id"))
    return write_stream_to_store(identifiers, output, build_changes, every)


def keep_current_attributes(
    person_attr: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``attributes`` table, one row per person, using only the attribute stream.

    A separate state table holds the versions that are or could still become current: the latest
    active version and any later ones that so far contain only deleted rows.
    """

    def build_changes(store: Store, batch_df: DataFrame) -> dict[str, Change]:
        versions = materialize(PERSON_ATTRIBUTES.versions(batch_df), store.spark)
        if _OPEN_VERSIONS_TABLE in store:
            person_ids = versions.select("per_id").distinct()
            existing_versions = store.read(_OPEN_VERSIONS_TABLE, near=person_ids).join(
                person_ids, "per_id", "left_semi"
            )
            versions = PERSON_ATTRIBUTES.merge_versions(
                versions.unionByName(existing_versions)
            )
        versions = materialize(PERSON_ATTRIBUTES.drop_superseded(versions))
        return {
            _OPEN_VERSIONS_TABLE: Upsert(versions, ["per_id"]),
            ATTRIBUTES_TABLE: Upsert(PERSON_ATTRIBUTES.pivot(versions), ["per_id"]),
        }

    return write_stream_to_store(person_attr, output, build_changes, every)
