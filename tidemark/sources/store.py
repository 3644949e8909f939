"""A table store with atomic commits on plain Parquet.

Spark writes each change to a separate folder. A small commit file, written last, lists the folders
of every table along with metadata such as the run time. Readers use the latest commit, so they
never see uncommitted output, and data and progress are updated atomically. Nothing is overwritten
or deleted; ``Store.unused_folders`` lists the folders that a retention job can remove.

A keyed table is partitioned into buckets by a hash of its first key, so a change reads and writes
only the affected buckets.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tidemark.session import run_in_parallel
from tidemark.sources.files import SharedPath

# Session config key for the bucket count of new tables. Defaults to one bucket per core.
BUCKETS_SETTING = "spark.tidemark.buckets"
# Buckets are compacted after one to two times this many upserts, which staggers compactions.
MAX_UPSERTS = 12


@dataclass(frozen=True)
class Replace:
    """Replace the table's contents with ``rows``. Set ``keys`` if upserts will follow."""

    rows: DataFrame
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing all existing rows with the same keys. Only the delta is written.

    ``retired`` lists the keys to delete and defaults to the keys of ``rows``. Key comparison is
    null-safe. A table saved with different keys, or none, is rebucketed first.
    """

    rows: DataFrame
    keys: Sequence[str]
    retired: DataFrame | None = None


Change = Replace | Append | Upsert


class Store:
    """The tables stored at a location, as of the latest commit or a given version.

    Supports one writer at a time: a commit fails if another writer committed first.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.version = self._newest_version() if version is None else version
        commit = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes: dict = commit.get("notes", {})
        self._tables: dict = commit.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(
        self, name: str, near: DataFrame | None = None, file_column: str | None = None
    ) -> DataFrame:
        """Read a table's current rows, optionally adding each row's file path as ``file_column``.

        ``near`` prunes the scan to the buckets its rows hash to. It must contain the table's
        first key column.
        """
        if name not in self:
            raise LookupError(f"no finished table {name!r} under {self.location}")
        manifest = self._tables[name]
        if near is not None and manifest["keys"]:
            bucket_ids = {
                bucket
                for (bucket,) in near.select(_bucket(manifest)).distinct().collect()
            }
            manifest = _filter_buckets(manifest, bucket_ids.__contains__)
        return self._current(manifest, file_column)

    def commit(self, changes: Mapping[str, Change], **notes: str | int | None) -> None:
        """Atomically apply the table changes and merge ``notes`` into the commit metadata."""
        names = list(changes)
        staged_manifests = run_in_parallel(
            self.spark, lambda name: self._stage(name, changes[name]), names
        )
        manifests = {**self._tables, **dict(zip(names, staged_manifests))}
        notes = {**self.notes, **notes}
        self._commit_file(self.version + 1).create_text(
            json.dumps({"notes": notes, "tables": manifests})
        )
        self.version, self.notes, self._tables = self.version + 1, notes, manifests

    def unused_folders(self) -> list[str]:
        """List folders this version does not reference: older versions and uncommitted output."""
        manifests = self._tables.values()
        referenced = {
            f.partition("/_bucket=")[0]
            for m in manifests
            for f in m["rows"] + m["retired"]
        }
        return [
            f"{self.location}/{name}/{child}"
            for name in self._tables
            for child in SharedPath(self.spark, f"{self.location}/{name}").children()
            if f"{name}/{child}" not in referenced
        ]

    def _current(self, manifest: dict, file_column: str | None = None) -> DataFrame:
        metadata_columns = (
            [col("_metadata.file_path").alias(file_column)] if file_column else []
        )
        df = self._scan(manifest, "rows").select("*", *metadata_columns).alias("saved")
        if manifest["retired"]:
            tombstones = (
                self._scan(manifest, "retired")
                .select(*manifest["keys"], "_version")
                .distinct()
            )
            join_conditions = [
                expr(f"saved.{key} <=> retired.{key}") for key in manifest["keys"]
            ]
            join_conditions.append(expr("saved._version < retired._version"))
            df = df.join(tombstones.alias("retired"), join_conditions, "left_anti")
        return df.drop("_version")

    def _stage(self, name: str, change: Change) -> dict:
        """Write a change's data files and return the table manifest to commit."""
        if name not in self or isinstance(change, Replace):
            return self._create(name, change.rows, getattr(change, "keys", ()))
        manifest = self._tables[name]
        existing_fields = {
            field.simpleString() for field in StructType.fromJson(manifest["schema"])
        }
        if mismatched_fields := existing_fields ^ {
            field.simpleString() for field in change.rows.schema
        }:
            raise ValueError(
                f"the rows do not fit table {name!r}: {sorted(mismatched_fields)}"
            )
        if isinstance(change, Append):
            return _extend_table_manifest(
                manifest, self._write(name, manifest, change.rows)
            )
        if manifest["keys"] != list(change.keys):
            manifest = self._create(name, self._current(manifest), change.keys)
        data_folders = tombstone_folders = self._write(name, manifest, change.rows)
        if change.retired is not None:
            tombstone_folders = self._write(
                name, manifest, change.retired.select(*change.keys)
            )
        return self._compact(
            name, _extend_table_manifest(manifest, data_folders, tombstone_folders)
        )

    def _create(self, name: str, df: DataFrame, keys: Sequence[str]) -> dict:
        num_buckets = self.spark.conf.get(BUCKETS_SETTING, None)
        manifest = {
            "schema": df.schema.jsonValue(),
            "keys": list(keys),
            "buckets": int(num_buckets or self.spark.sparkContext.defaultParallelism),
        }
        return {**manifest, "rows": self._write(name, manifest, df), "retired": []}

    def _compact(self, name: str, manifest: dict) -> dict:
        upsert_counts = Counter(map(_parse_bucket_id, manifest["retired"]))
        buckets_to_compact = {
            bucket
            for bucket, n in upsert_counts.items()
            if n >= MAX_UPSERTS + bucket % MAX_UPSERTS
        }
        if not buckets_to_compact:
            return manifest
        data_folders = self._write(
            name,
            manifest,
            self._current(_filter_buckets(manifest, buckets_to_compact.__contains__)),
        )
        return _extend_table_manifest(
            _filter_buckets(manifest, lambda bucket: bucket not in buckets_to_compact),
            data_folders,
        )

    def _write(self, name: str, manifest: dict, df: DataFrame) -> list[str]:
        folder = f"{name}/{self.version + 1:08d}-{uuid4().hex}"
        location = f"{self.location}/{folder}"
        # A table's initial rows get version 0 so that they predate every tombstone.
        df = df.withColumn(
            "_version", lit(self.version + 1 if "rows" in manifest else 0)
        )
        if not manifest["keys"]:
            df.write.parquet(location)
            return [folder]
        df = df.withColumn("_bucket", _bucket(manifest))
        # The rebalance hint splits large buckets across tasks, but has no effect without AQE.
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        partitioned_df = (
            df.hint("rebalance", "_bucket")
            if aqe_enabled
            else df.repartition("_bucket")
        )
        sorted_df = partitioned_df.sortWithinPartitions("_bucket", *manifest["keys"])
        sorted_df.write.partitionBy("_bucket").parquet(location)
        children = SharedPath(self.spark, location).children()
        return [
            f"{folder}/{child}" for child in children if child.startswith("_bucket=")
        ]

    def _scan(self, manifest: dict, kind: str) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"]).add("_version", "integer")
        folders = [f"{self.location}/{folder}" for folder in manifest[kind]]
        return self.spark.read.schema(schema).parquet(*folders)

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/_commits/{version:08d}.json")

    def _newest_version(self) -> int:
        names = SharedPath(self.spark, f"{self.location}/_commits").children()
        return max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )


def _bucket(manifest: dict) -> Column:
    key_field = StructType.fromJson(manifest["schema"])[manifest["keys"][0]]
    return pmod(
        xxhash64(col(key_field.name).cast(key_field.dataType)), lit(manifest["buckets"])
    )


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _filter_buckets(manifest: dict, predicate: Callable[[int], bool]) -> dict:
    kinds = ("rows", "retired")
    return manifest | {
        kind: [f for f in manifest[kind] if predicate(_parse_bucket_id(f))]
        for kind in kinds
    }


def _extend_table_manifest(
    manifest: dict, data_folders: Sequence[str], tombstone_folders: Sequence[str] = ()
) -> dict:
    return manifest | {
        "rows": [*manifest["rows"], *data_folders],
        "retired": [*manifest["retired"], *tombstone_folders],
    }
