"""Exact token counts for texts of any length, in bounded memory.

Tokenization uses about 100 times the text's size in memory, so long texts are encoded in
overlapping chunks. Tokens near a chunk's edges are unreliable because words may be truncated.
Adjacent chunks are spliced at a word boundary that both share, at a safe margin from both edges.

This splice point is provably stable. The left chunk is correct from its previous splice point on,
so its word boundary is also a boundary in the full text. The tokenizer splits words left to right
without lookbehind and encodes each independently, so the right chunk is also correct from that
boundary on. If the overlap has no such boundary, it is doubled until one is found or the text ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, coalesce, lit, octet_length, size
from sentencepiece import SentencePieceProcessor

from tidemark.llm.texts import TextsToValues, map_texts
from tidemark.llm.vocabulary import (
    ID_TYPE,
    TextEncoder,
    load_tokenizer,
    read_vocabulary,
)

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
# Maximum lookahead the pre-tokenizer needs to determine where a word ends.
_LOOKAHEAD_CHARS = 4


class Chunk(NamedTuple):
    """Token ids of ``text[start:stop]``, with each word's first token index and text offset."""

    start: int
    stop: int
    ids: list[int]
    first_tokens: np.ndarray
    word_offsets: np.ndarray


class JsonTokenizer:
    """Wraps a ``tokenizers`` file. A special token in a text gets one id (the library default)."""

    def __init__(self, definition: bytes):
        self._tokenizer = load_tokenizer(definition)
        self._encoder = TextEncoder(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = _LOOKAHEAD_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, texts: list[str]) -> list[int]:
        return [
            len(packed_ids) // ID_TYPE.itemsize for packed_ids in self._encoder(texts)
        ]

    def chunk(self, text: str, start: int, stop: int) -> Chunk:
        chunk_text = text[start:stop]
        ids, first_tokens, offsets = self._encoder.with_word_starts(
            chunk_text
        ) or self._uncached(chunk_text)
        return Chunk(start, stop, ids, first_tokens, start + offsets)

    def _uncached(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        first_tokens = np.flatnonzero(np.diff(encoded.word_ids, prepend=-1))
        offsets = np.array([begin for begin, _ in encoded.offsets], np.int64)
        return encoded.ids, first_tokens, offsets[first_tokens]


class SentencePieceTokenizer:
    """Wraps a ``sentencepiece`` model. Spaces are word boundaries unless any piece spans one."""

    margin = _LOOKAHEAD_CHARS

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        splits_on_spaces = not any(re.search("[^▁]▁", piece) for piece in pieces)
        self._opens = np.array(
            [splits_on_spaces and piece.startswith("▁") for piece in pieces]
        )
        self._closes = np.array([not piece.endswith("▁") for piece in pieces])

    def count(self, texts: list[str]) -> list[int]:
        return [len(self._model.encode(text)) for text in texts]

    def chunk(self, text: str, start: int, stop: int) -> Chunk:
        encoded = self._model.encode(text[start:stop], return_type="offset_mapping")
        ids = encoded["ids"]
        first_tokens = np.flatnonzero(self._opens[ids[1:]] & self._closes[ids[:-1]]) + 1
        offsets = np.array([begin for begin, _ in encoded["offsets"]], np.int64)
        return Chunk(start, stop, ids, first_tokens, start + offsets[first_tokens])


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add each text's ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of spliced chunks).

    The tokenizer is a sentencepiece ``.model`` file or a tokenizers ``.json`` file. BOS, EOS and
    padding tokens are not counted. Null text is treated as empty. Rows are processed independently,
    without a shuffle. Existing columns with the same names are replaced.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    tokenizer_cls = (
        SentencePieceTokenizer if tokenizer_path.endswith(".model") else JsonTokenizer
    )
    definition = read_vocabulary(tokenizer_path)
    single_chunk_limit = chunk_chars + overlap_chars

    def make_counter() -> TextsToValues:
        tokenizer = tokenizer_cls(definition)

        def count_tokens_per_chunk(texts: list[str]) -> pa.Array:
            # Single-chunk texts need no splicing, so encode them without offsets.
            single_chunk_counts = iter(
                tokenizer.count(
                    [text for text in texts if len(text) <= single_chunk_limit]
                )
            )
            counts = [
                (
                    [next(single_chunk_counts)]
                    if len(text) <= single_chunk_limit
                    else list(
                        map(
                            len,
                            encode_in_chunks(
                                tokenizer, text, chunk_chars, overlap_chars
                            ),
                        )
                    )
                )
                for text in texts
            ]
            return pa.array(counts, pa.list_(pa.int64()))

        return count_tokens_per_chunk

    with_counts = documents.withColumn(
        "n_tokens", map_texts("text", make_counter, "array<long>")
    )
    return with_counts.withColumns(
        {
            "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
            "n_tokens": aggregate(
                "n_tokens", lit(0).cast("long"), lambda acc, x: acc + x
            ),
            "n_chunks": size("n_tokens"),
        }
    )


def encode_in_chunks(
    tokenizer: JsonTokenizer | SentencePieceTokenizer,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> Iterator[list[int]]:
    """Yield the full text's token ids, one list per segment between splice points."""
    left = tokenizer.chunk(text, 0, chunk_chars + overlap_chars)
    splice_offset = 0
    first_token = 0
    overlap = overlap_chars
    while left.stop < len(text):
        right = tokenizer.chunk(text, left.stop - overlap, left.stop + chunk_chars)
        shared_offsets, left_indices, right_indices = np.intersect1d(
            left.word_offsets, right.word_offsets, return_indices=True
        )
        min_offset = max(splice_offset, right.start + tokenizer.margin)
        max_offset = left.stop - tokenizer.margin
        stable_indices = np.flatnonzero(
            (shared_offsets >= min_offset) & (shared_offsets <= max_offset)
        )
        if stable_indices.size:
            last = stable_indices[-1]
            yield left.ids[first_token : left.first_tokens[left_indices[last]]]
            splice_offset = shared_offsets[last]
            first_token = right.first_tokens[right_indices[last]]
            left, overlap = right, overlap_chars
        else:
            left = tokenizer.chunk(text, left.start, left.stop + overlap)
            overlap *= 2
    yield left.ids[first_token:]
