"""Discover files in a landing folder that have not been ingested yet."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis

from tidemark.sources.files import SharedPath
from tidemark.sources.scratch import materialize
from tidemark.sources.store import Store

# The table that tracks which files a store has ingested.
LEDGER = "loaded_files"

# Metadata and temporary paths that Hadoop writers create alongside data files.
_WRITER_METADATA_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_temporary|_spark_metadata|\..*\.crc)($|/)"
)


class HiddenFiles(ValueError):
    """A landing folder contains hidden data files that Spark would silently skip."""


@dataclass(frozen=True)
class Delivery:
    """Files pending ingestion. Add ``files`` to the ledger in the same commit to finish a load."""

    files: DataFrame
    count: int
    oldest_millis: int

    def recent_rows(self, scan: DataFrame) -> DataFrame:
        """Filter a full folder scan to recent files and add ``file``, the join key to ``files``.

        Spark pushes the modification time filter down to the file listing, so files older than
        the oldest pending file are not opened.
        """
        modified_at = col("_metadata.file_modification_time")
        recent = scan.filter(modified_at >= timestamp_millis(lit(self.oldest_millis)))
        return recent.withColumn("file", col("_metadata.file_path"))


def find_pending_delivery(store: Store, folder: str) -> Delivery:
    """Recursively find files with no ledger entry matching their path, size and modification time.

    No file is opened. Names starting with a dot or an underscore raise ``HiddenFiles``,
    except for writer metadata and empty files.
    """
    hidden_paths = [
        p
        for p in SharedPath(store.spark, folder).hidden()
        if not _WRITER_METADATA_PATTERN.search(p)
    ]
    if hidden_paths:
        raise HiddenFiles(
            f"rename or take out of {folder}: {', '.join(sorted(hidden_paths))}"
        )
    listing = store.spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True
    )
    files = listing.select(
        col("_metadata.file_path").alias("file"),
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modified_millis"),
    )
    if LEDGER in store:
        files = files.join(store.read(LEDGER), files.columns, "left_anti")
    files = materialize(files)
    file_count, oldest_millis = files.agg(
        F.count("*"), F.min("modified_millis")
    ).first()
    return Delivery(files, file_count, oldest_millis or 0)
