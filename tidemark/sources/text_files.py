"""Read text files and track line order, regardless of how Spark splits them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftright,
    struct,
    substr,
    url_decode,
)

from tidemark.sources.files import SharedPath

# A block holds at most 2**13 consecutive lines.
BLOCK_LINE_BITS = 13


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's UTF-8 files into a ``line`` column, splitting on LF only."""
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).toDF("line")


def add_line_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` sort key and a ``block`` key that groups consecutive lines.

    ``lines`` must come directly from a file scan. Lines are ordered by input split, then by row
    order within the split.
    """
    split_start = col("_metadata.file_block_start").alias("split")
    return lines.withColumn("row", monotonically_increasing_id()).select(
        *lines.columns,
        struct(split_start, "row").alias("position"),
        struct(split_start, shiftright("row", BLOCK_LINE_BITS).alias("rows")).alias(
            "block"
        ),
    )


def get_relative_path(spark: SparkSession, file_uri: Column, folder: str) -> Column:
    """Convert a file URI to a URL-decoded path relative to ``folder``."""
    encoded_path = regexp_replace(file_uri, "^[^:/]+:(//[^/]*)?", "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(
        decoded_path,
        lit(len(SharedPath(spark, folder).absolute_path().rstrip("/")) + 2),
    )
