"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import TemporaryFolder

_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "scratch folders of the running job"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a temporary folder that lasts until it exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir()).location
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job with no configured output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, using ``spark`` if given.

    Downstream steps benefit from column pruning, and the planner sees the actual table size, so it
    broadcasts the table exactly when it is small enough.
    """
    spark = spark or rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _scratch_folders.get([]).append(folder)
    rows.write.mode("append").parquet(folder.location)
    return spark.read.schema(rows.schema).parquet(folder.location)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Save job or batch results first."""
    folders: list[TemporaryFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to truncate lineage. Cheaper than ``materialize`` if size stats are not needed."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
