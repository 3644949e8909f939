"""Byte-level BPE encoding and decoding with tiktoken, using a local rank file."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tidemark.llm.texts import TextsToValues, map_texts, iter_batch_slices
from tidemark.llm.vocabulary import ID_TYPE, pack_ids, read_vocabulary

# Pre-tokenisation pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 32_768

# SPLIT_PATTERN always splits at the start of a whitespace run, and before the run's last character
# if text follows. It has no lookbehind, so segmenting at these positions does not change its matches.
_SAFE_BOUNDARY_PATTERN = (
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?=\p{White_Space}\P{White_Space})"
)
_IDS_PER_CALL = 1 << 16


def encode_texts(
    documents: DataFrame, ranks_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Tokenise each text in full, adding the packed token ``ids`` and their count, ``n_tokens``.

    No special tokens are used. Null text is treated as empty and produces no ids. Long texts are
    encoded in segments, which gives the same ids as a single pass. Rows are encoded independently,
    without a shuffle. Existing ``ids`` and ``n_tokens`` columns are replaced.
    """
    ranks = read_vocabulary(ranks_path)

    def create_encoder() -> TextsToValues:
        codec = ByteCodec(ranks, segment_chars)
        return lambda texts: pa.array(map(codec.encode, texts), pa.binary())

    encoded_df = documents.withColumn(
        "ids", map_texts("text", create_encoder, "binary")
    )
    return encoded_df.withColumn(
        "n_tokens", (length("ids") / ID_TYPE.itemsize).cast("long")
    )


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's packed ``ids`` to raw bytes, adding or replacing the ``decoded`` column.

    The bytes may not be valid UTF-8, since a token sequence can start or end mid-character. The
    result is null if ``ids`` is null, is truncated mid-integer, or has an out-of-vocabulary id.
    """
    ranks = read_vocabulary(ranks_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteCodec(ranks)
        for ids in batches:
            for batch_slice in iter_batch_slices(ids):
                yield pa.array(
                    map(codec.decode, ids[batch_slice].to_pylist()), pa.binary()
                )

    return encoded_df.withColumn("decoded", arrow_udf(decode, "binary")("ids"))


class ByteCodec:
    """Encoder and decoder for packed token ids, built from the contents of a rank file."""

    def __init__(self, rank_file: bytes, segment_chars: int = SEGMENT_CHARS):
        self._rank_file = rank_file
        self._segment_chars = segment_chars

    def encode(self, text: str) -> bytes:
        return b"".join(
            map(
                self._encode_segment,
                split_at_safe_boundaries(text, self._segment_chars),
            )
        )

    def decode(self, packed_ids: bytes | None) -> bytes | None:
        if packed_ids is None or len(packed_ids) % ID_TYPE.itemsize:
            return None
        ids = np.frombuffer(packed_ids, ID_TYPE)
        chunks = (
            ids[i : i + _IDS_PER_CALL].tolist()
            for i in range(0, len(ids), _IDS_PER_CALL)
        )
        try:
            return b"".join(map(self._text_encoding.decode_bytes, chunks))
        except KeyError:
            return None

    def _encode_segment(self, segment: str) -> bytes:
        # A whitespace-only segment is one match. A long one would overflow the pattern's lookahead.
        is_blank = segment.isspace() and regex.fullmatch(r"\p{White_Space}++", segment)
        encoding = self._blank_encoding if is_blank else self._text_encoding
        return pack_ids(encoding.encode_ordinary(segment))

    @cached_property
    def _text_encoding(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _blank_encoding(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        lines = (line.split() for line in self._rank_file.splitlines() if line.strip())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def split_at_safe_boundaries(text: str, max_chars: int) -> Iterator[str]:
    """Split text into segments of at most ``max_chars`` without changing its tokenisation.

    A span with no safe boundary is left intact, even if it exceeds the limit.
    """
    start = 0
    while len(text) - start > max_chars:
        boundary = regex.search(
            f"(?r){_SAFE_BOUNDARY_PATTERN}",
            text,
            pos=start,
            endpos=start + max_chars + 1,
        )
        if not boundary or boundary.start() == start:
            boundary = regex.search(_SAFE_BOUNDARY_PATTERN, text, pos=start + max_chars)
        if not boundary:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
