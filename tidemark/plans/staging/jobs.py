"""Jobs that load and maintain the staging tables. Each is safe to interrupt and rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, when, xxhash64

from tidemark.operators.versions import get_latest_per_key
from tidemark.plans.staging.keys import generate_new_parties
from tidemark.plans.staging.quality import find_unparseable_values
from tidemark.sources.deliveries import LEDGER, find_pending_delivery
from tidemark.sources.extracts import read_extract
from tidemark.sources.schemas import SCHEMAS
from tidemark.sources.scratch import materialize, releasing_scratch
from tidemark.sources.store import Append, Replace, Store, Upsert
from tidemark.sources.tables import Source, read_tables

VERSION_KEY = ["per_id", "char_type_cd", "effdt"]
REQUIRED_COLUMNS = [*VERSION_KEY, "deleteflag"]
CAPTURE_ORDER = [
    "modifiedon",
    "loadedon",
    "deleteflag",
    "adhoc_char_val",
    "char_val",
    "char_val_fk1",
]


@releasing_scratch()
def load_attribute_extracts(spark: SparkSession, folder: str, output: str) -> Store:
    """Append new CSV files to the ``person_attr`` and ``quarantine`` tables.

    A row without a key, a date or a delete flag is quarantined with its first ``missing_column``.
    A file redelivered under the same name is appended in full, unless its rows are identical.
    """
    store = Store(spark, output)
    delivery = find_pending_delivery(store, folder)
    if delivery.count or LEDGER not in store:
        df = delivery.recent_rows(read_extract(spark, folder, SCHEMAS["person_attr"]))
        df = df.join(delivery.files, "file", "left_semi")
        missing_column = coalesce(
            *[when(isnull(name), name) for name in REQUIRED_COLUMNS]
        )
        df = materialize(df.withColumn("missing_column", missing_column))
        files = materialize(
            delivery.files.join(_compute_file_digests(df), "file", "left")
        )
        if LEDGER in store:
            duplicate_files = files.join(
                store.read(LEDGER), ["file", "digest"], "left_semi"
            )
            df = df.join(duplicate_files, "file", "left_anti")
        df = df.drop("file")
        is_valid = isnull("missing_column")
        store.commit(
            {
                "person_attr": Append(df.filter(is_valid).drop("missing_column")),
                "quarantine": Append(df.filter(~is_valid)),
                LEDGER: Append(files),
            }
        )
    return store


@releasing_scratch()
def compact_attributes(load: DataFrame, output: str) -> Store:
    """Upsert change records into ``person_attr``, keeping the latest record per version key.

    Only the versions present in ``load`` are written.
    """
    store = Store(load.sparkSession, output)
    latest_df = get_latest_per_key(
        load.dropna(subset=VERSION_KEY), VERSION_KEY, CAPTURE_ORDER
    )
    if "person_attr" in store:
        latest_df = materialize(latest_df)
        existing_df = store.read("person_attr", near=latest_df).join(
            latest_df, VERSION_KEY, "left_semi"
        )
        latest_df = get_latest_per_key(
            latest_df.unionByName(existing_df), VERSION_KEY, CAPTURE_ORDER
        )
    store.commit({"person_attr": Upsert(latest_df, VERSION_KEY)})
    return store


@releasing_scratch()
def assign_party_keys(
    spark: SparkSession, source: Source, output: str, reserved: DataFrame | None = None
) -> Store:
    """Write ``party`` with a key for every active business, and record new rows in ``assigned``.

    The first run seeds the party table from the source; later runs append to the stored table.
    ``reserved`` is a single-column DataFrame of keys that must not be assigned.
    """
    tables = read_tables(spark, source, "person", "party")
    store = Store(spark, output)
    party = store.read("party") if "party" in store else tables["party"]
    new_parties = materialize(generate_new_parties(tables["person"], party, reserved))
    if "party" not in store:
        store.commit(
            {
                "party": Append(party.unionByName(new_parties)),
                "assigned": Append(new_parties),
            }
        )
    elif not new_parties.isEmpty():
        store.commit({"party": Append(new_parties), "assigned": Append(new_parties)})
    return store


def validate_staging(spark: SparkSession, source: Source, output: str) -> Store:
    """Overwrite the ``rejects`` table with all current values that fail to parse."""
    store = Store(spark, output)
    rejects = find_unparseable_values(
        **read_tables(spark, source, "person_attr", "case_attr")
    )
    store.commit({"rejects": Replace(rejects)})
    return store


def _compute_file_digests(df: DataFrame) -> DataFrame:
    """Compute an order-independent digest of the rows in each ``file``."""
    row_hash = xxhash64(
        to_json(struct(*[col(c).cast("string").alias(c) for c in df.columns]))
    )
    return df.groupBy("file").agg(F.sum(row_hash.cast("decimal(28)")).alias("digest"))
