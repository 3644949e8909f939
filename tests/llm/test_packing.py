import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_with_ids,
    read_sample_rows,
)
from tidemark.llm import packing, queries
from tidemark.llm.vocabulary import pack_ids, resolve_tokenizer_path, unpack_ids


def expected_pieces(rows, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start, length = 0, len(ids) % capacity or capacity
        for piece_index in range(math.ceil(len(ids) / capacity)):
            checksum = zlib.crc32(pack_ids(ids[start : start + length]))
            pieces[doc_id, piece_index, start, length, checksum] += 1
            start, length = start + length, capacity
    return pieces


def sequence_lengths(packed_rows, capacity: int) -> list[int]:
    """Return the sequence lengths, asserting each sequence is contiguous and within capacity."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] <= capacity - row.length
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_packs_all_sample_tokens_with_low_padding(spark, sample_dir):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(rows, 1024)
    lengths = sequence_lengths(packed_rows, 1024)
    assert len(lengths) < 1.02 * sum(lengths) / 1024


def test_packs_edge_case_rows_across_multiple_batches(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "again and again")] * 200,
    ]
    rows += [(100 + num_words, "a " * num_words) for num_words in range(70)]
    df = create_documents_with_ids(spark, rows).withColumns(
        {"pieces": lit(1), "length": lit(2)}
    )
    pieces = packing.tokenize_and_split(
        df, resolve_tokenizer_path(queries.TOKENIZER), capacity=32
    )
    packed_df = packing.pack_pieces(
        pieces.withColumn("offset", lit("x")), 32, lot_pieces=40
    )
    actual = packed_df.collect()
    assert Counter(
        (*row[:4], zlib.crc32(row.ids)) for row in actual
    ) == expected_pieces(rows, 32)

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(s.length for s in sequences.values()) == sorted(
        sequence_lengths(actual, 32)
    )
    for row in actual:
        sequence = sequences[row.sequence_id]
        assert unpack_ids(sequence.ids)[row.offset :][: row.length] == unpack_ids(
            row.ids
        )
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
    assert packing.pack_pieces(pieces.limit(0)).collect() == []


def test_every_placement_minimises_the_sum_of_squares():
    def sum_of_squares(gaps) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng, gaps = random.Random(3), {}
    lengths = [rng.randint(1, 16) for _ in range(600)]
    for length, chosen_id in zip(
        lengths, packing.pack_by_sum_of_squares(lengths, 20)[0]
    ):
        costs = {
            sequence_id: (
                sum_of_squares({**gaps, sequence_id: gap - length}.values()),
                gap,
            )
            for sequence_id, gap in gaps.items()
            if gap >= length
        }
        assert (
            costs[chosen_id] == min(costs.values()) if costs else chosen_id not in gaps
        )
        gaps[chosen_id] = gaps.get(chosen_id, 20) - length


def test_rejects_oversized_or_null_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            spark.createDataFrame([(9,), (None,), (8,)], "length long"), 8
        )
