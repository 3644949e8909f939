"""Tokenizer loading, text encoding and token id serialization.

A tokenizer file is read once on the driver and shipped to executors in the task closure. Token ids
are stored in ``binary`` columns as little-endian uint32, which a trainer can memory-map directly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

ID_TYPE = np.dtype("<u4")
# About 80 MB per task. Frequent words are seen early, so the cache does not evict when full.
CACHED_WORDS = 500_000
SEGMENT_CHARS = 1 << 21
_WORDS_PER_CALL = 500
_MAX_WORD_LENGTH = 100
_WORD_END = re.compile(r"(?<=\S)[ \n]")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes."""
    return Path(path).read_bytes()


def pack_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, ID_TYPE).tolist()


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding, by default using only its task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes whole texts to packed token ids, without adding special tokens.

    A plain byte-level tokenizer never merges whitespace with the preceding visible character, or
    punctuation with a letter. For such tokenizers, texts are split at those boundaries and each
    distinct word is encoded only once, which yields the same ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._cache = tokenizer, {}
        self._token_bytes = _token_bytes(tokenizer)
        special = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = "".join(char for char in punctuation if char not in special)

    def __call__(self, texts: list[str]) -> list[bytes]:
        if self._token_bytes is None:
            return [pack_ids(ids) for ids in self._ids(texts)]
        if max(map(len, texts), default=0) > SEGMENT_CHARS:
            return [
                b"".join(self._by_words([s])[0] for s in _iter_segments(text))
                for text in texts
            ]
        return self._by_words(texts)

    def with_word_starts(
        self, text: str
    ) -> tuple[list[int], np.ndarray, np.ndarray] | None:
        """Return the token ids of a text, plus the token and character offsets of each word.

        Returns None if the tokenizer is not plain byte-level or a word exceeds the maximum length.
        """
        if self._token_bytes is None:
            return None
        words, _ = _split_words([text], self._marks)
        n_chars = pc.utf8_length(words).to_numpy()
        if n_chars.max(initial=0) > _MAX_WORD_LENGTH:
            return None
        encoded = self._look_up(words.to_numpy(zero_copy_only=False).tolist())
        n_ids = np.fromiter(map(len, encoded), np.int64) // ID_TYPE.itemsize
        return (
            unpack_ids(b"".join(encoded)),
            n_ids.cumsum() - n_ids,
            n_chars.cumsum() - n_chars,
        )

    def _by_words(self, texts: list[str]) -> list[bytes]:
        words, first_word_indices = _split_words(texts, self._marks)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(distinct_words), pa.large_binary())
        _, offsets, packed = ids.take(words.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64)[first_word_indices].tolist()
        return [packed[start:stop].to_pybytes() for start, stop in pairwise(bounds)]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encoded]

    def _look_up(self, words: list[str]) -> list[bytes]:
        cached = list(map(self._cache.get, words))
        misses = [word for word, ids in zip(words, cached) if ids is None]
        encoded = self._encode_words(misses)
        self._cache.update(zip(misses[: CACHED_WORDS - len(self._cache)], encoded))
        encoded_iter = iter(encoded)
        return [ids or next(encoded_iter) for ids in cached]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in batches, then map the token ids back to words by byte offset."""
        batches = _join_words(words, self._marks)
        ids = np.fromiter(
            chain.from_iterable(self._ids([batch])[0] for batch in batches), ID_TYPE
        )
        word_ends = np.cumsum([len(word.encode()) for word in words])
        token_ends = np.searchsorted(
            self._token_bytes[ids].cumsum(), word_ends, "right"
        )
        packed = ids.tobytes()
        bounds = [0, *(token_ends * ID_TYPE.itemsize).tolist()]
        return [packed[start:stop] for start, stop in pairwise(bounds)]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if the tokenizer is not plain byte-level."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(symbol in vocabulary for symbol in pre_tokenizer.alphabet())
        and all(
            not t.rstrip and t.content.split() == [t.content]
            for t in added_tokens.values()
        )
    )
    if not is_plain_byte_level:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes


def _iter_segments(text: str) -> Iterator[str]:
    start = 0
    while boundary := _WORD_END.search(text, start + SEGMENT_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _split_words(texts: list[str], punct: str) -> tuple[pa.Array, np.ndarray]:
    """Return the words, with leading whitespace or punctuation, and each text's start index."""
    utf8_texts = [text.encode() for text in texts]
    text_starts = np.cumsum([0, *map(len, utf8_texts)])
    joined = b"".join(utf8_texts)
    data = np.frombuffer(joined, np.uint8)
    splits = (
        np.flatnonzero(_character_mask(joined, " \n")[1:] & (data[:-1] > ord(" "))) + 1
    )
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1-E3.
    two_back, three_back = (
        data.take(splits - lookback, mode="clip") for lookback in (2, 3)
    )
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (
        _character_mask(joined, ascii_letters)[:-1] & _character_mask(joined, punct)[1:]
    )
    starts[splits[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]] = (
        True
    )
    starts[text_starts] = True
    offsets = np.flatnonzero(starts)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_starts)


def _character_mask(data: bytes, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(chr(n) in characters for n in range(256))), bool
    )


def _join_words(words: list[str], punct: str) -> Iterator[str]:
    """Concatenate consecutive words wherever the tokenizer is guaranteed to split them again."""
    unsafe_bounds = [
        index
        for index, (left, right) in enumerate(pairwise(words), 1)
        if (right[0] not in " \n" or left[-1].isspace())
        and (right[0] not in punct or left[-1] not in ascii_letters)
    ]
    bounds = sorted(
        {*unsafe_bounds, *range(0, len(words), _WORDS_PER_CALL), len(words)}
    )
    return ("".join(words[start:stop]) for start, stop in pairwise(bounds))
