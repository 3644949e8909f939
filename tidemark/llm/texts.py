"""Helpers for passing whole texts to Python workers in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

MAX_BATCH_BYTES = 1 << 21
MAX_BATCH_ROWS = 2_048
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextsToValues = Callable[[list[str]], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at roughly ``MAX_BATCH_BYTES`` unless the session already sets a limit.

    By default, both the JVM and Python sides of every task buffer 64 MB batches off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES * 3 // 4)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array within the batch size limits.

    An oversized value gets its own slice.
    """
    offsets = np.r_[
        0, np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
    ]
    start = 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + MAX_BATCH_BYTES, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + MAX_BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column | str, make_mapper: Callable[[], TextsToValues], return_type: str
) -> Column:
    """Map each whole text to a ``return_type`` value, calling ``make_mapper`` once per task."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for texts in batches:
            mapper = mapper or make_mapper()
            for batch_slice in iter_batch_slices(texts):
                yield mapper(texts[batch_slice].to_pylist())
        # The worker is reused by other stages, so release the memory held by any vocabulary.
        del mapper
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer won't copy it into every filter on its result.
    return arrow_udf(map_batches, return_type).asNondeterministic()(sanitize_text(text))
