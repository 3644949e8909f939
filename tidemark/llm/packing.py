"""Pack tokenized documents into as few training sequences as possible.

Placement follows the sum-of-squares rule (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", 2006): given N(g) sequences with g free slots, each piece is placed to minimize the sum
of N(g)^2. This keeps gaps of all sizes available, so that later pieces can fill them exactly.
Since all pieces are known up front, they are placed longest first, and a new sequence is opened
only when a piece does not fit in any open one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tidemark.llm.texts import TextsToValues, map_texts
from tidemark.llm.vocabulary import (
    ID_TYPE,
    TextEncoder,
    load_tokenizer,
    pack_ids,
    read_vocabulary,
)
from tidemark.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1_024
EOS_TOKEN_ID = 2
# Number of pieces packed together in one task. Each batch wastes about one sequence.
PIECES_PER_BATCH = 25_000

_PLACEMENT_SCHEMA = "piece long, sequence_id long, offset long"
_PIECES_TYPE = pa.list_(
    pa.struct(
        {
            "piece": pa.int32(),
            "start": pa.int64(),
            "length": pa.int64(),
            "ids": pa.binary(),
        }
    )
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows into ``(doc_id, piece, start, length, ids)`` pieces.

    Each text is encoded with a ``tokenizers`` file and followed by ``eos_token_id``; a null or
    empty text produces only that token. Only documents longer than ``capacity`` are split: the
    first piece holds the remainder and the others are full. Every row is a separate document, even
    if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_spec = read_vocabulary(tokenizer_path)
    eos_bytes = pack_ids([eos_token_id])
    # A Python worker retains a broadcast until it runs a task that does not use it. Its copy of
    # this list therefore keeps the encoder's word cache warm for this stage only.
    encoder_cache = documents.sparkSession.sparkContext.broadcast([])

    def build_tokenize_fn() -> TextsToValues:
        if not encoder_cache.value:
            encoder_cache.value.append(TextEncoder(load_tokenizer(tokenizer_spec)))
        (encode,) = encoder_cache.value
        return lambda texts: pa.array(
            [_cut(ids + eos_bytes, capacity) for ids in encode(texts)], _PIECES_TYPE
        )

    pieces = map_texts(
        "text", build_tokenize_fn, from_arrow_type(_PIECES_TYPE).simpleString()
    )
    return documents.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    lot_pieces: int = PIECES_PER_BATCH,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    The pieces of a sequence are contiguous from offset 0. A full piece forms its own sequence and
    is not shuffled. The rest are distributed evenly into batches regardless of their values, so
    duplicate rows or a hot source cause no skew. Pieces of equal length are placed in input order.
    Existing ``sequence_id`` and ``offset`` columns are replaced. All other columns are preserved,
    but only the lengths are sent to Python.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = materialize(
        pieces.withColumn("sequence_id", monotonically_increasing_id())
    )
    length = col("length")
    num_short, num_invalid = numbered.agg(
        count_if(length < capacity), count("*") - count_if(length.between(1, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")
    batch_id = pmod(xxhash64("piece"), lit(max(1, math.ceil(num_short / lot_pieces))))
    short_pieces = numbered.where(length < capacity)
    full_pieces = numbered.where(length == capacity)
    placements = (
        short_pieces.select(col("sequence_id").alias("piece"), "length")
        .withColumn("lot", batch_id)
        .groupBy("lot")
        .applyInArrow(lambda batch: _pack_batch(batch, capacity), _PLACEMENT_SCHEMA)
    )
    packed_pieces = short_pieces.join(
        placements, short_pieces["sequence_id"] == placements["piece"]
    )
    packed_pieces = packed_pieces.drop(short_pieces["sequence_id"], placements["piece"])
    return packed_pieces.union(full_pieces.withColumn("offset", lit(0)))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into sequences with ``length``, packed ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("p")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("p.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("p.doc_id").alias("doc_ids"),
        col("p.offset").alias("offsets"),
    )


def pack_by_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Bin-pack pieces in the given order and return each piece's bin id and offset.

    A bin is one sequence, identified by the index of its first piece. Ties go to the smallest gap.
    """
    gap_counts = np.zeros(capacity, np.float64)
    open_bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    bin_ids, offsets = [], []
    for piece_index, length in enumerate(lengths):
        candidate_counts = gap_counts[length:]
        if candidate_counts.any():
            # Placing the piece shrinks a bin's gap from g to g - length; a gap of 0 closes the bin.
            cost_delta = 2 * (gap_counts[: capacity - length] - candidate_counts) + 2
            cost_delta[0] -= 1
            gap = length + int(
                np.where(candidate_counts > 0, cost_delta, np.inf).argmin()
            )
            bin_id = open_bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, bin_id = capacity, piece_index
        if gap > length:
            open_bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return bin_ids, offsets


def _cut(ids: bytes, capacity: int) -> list[tuple]:
    bytes_per_id = ID_TYPE.itemsize
    bounds = [0, *reversed(range(len(ids) // bytes_per_id, 0, -capacity))]
    return [
        (
            piece_index,
            start,
            stop - start,
            ids[start * bytes_per_id : stop * bytes_per_id],
        )
        for piece_index, (start, stop) in enumerate(pairwise(bounds))
    ]


def _pack_batch(batch: pa.Table, capacity: int) -> pa.Table:
    """Pack one batch. Each sequence takes its first piece's id, so ids are unique across batches."""
    batch = batch.sort_by([("length", "descending"), ("piece", "ascending")])
    bin_ids, offsets = pack_by_sum_of_squares(batch["length"].to_pylist(), capacity)
    piece_ids = batch["piece"]
    return pa.table(
        {"piece": piece_ids, "sequence_id": piece_ids.take(bin_ids), "offset": offsets}
    )
