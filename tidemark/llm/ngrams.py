"""Hashed character n-gram features used by both text classifiers."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

# Sentinel for positions where no n-gram starts. It occupies one bucket, which models must ignore.
NO_NGRAM = 0
WINDOW_CHARS = 1 << 16

_SPACE = ord(" ")
_STEP = np.uint32(0x01000193)
_SCATTER = np.uint32(0x9E3779B1)


class NgramHasher:
    """Hashes the character n-grams of lowercased, space-padded words into ``2**bits`` buckets.

    ``categories`` lists the Unicode categories that count as word characters, such as ``L`` for
    letters. Characters outside the Basic Multilingual Plane, including emoji, always count.
    """

    def __init__(self, orders: Sequence[int], bits: int, categories: str):
        self.orders, self.bits = orders, bits
        self._folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._folded[:0x10000] = [
            (
                ord(char.lower()[0])
                if unicodedata.category(char)[0] in categories
                else _SPACE
            )
            for char in map(chr, range(0x10000))
        ]

    def windows(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over all texts in fixed-size windows, regardless of text length.

        Yields two arrays per window: the text index of each position and, for each n-gram order,
        the bucket of the n-gram starting at that position.
        """
        lookahead = max(self.orders) - 1
        joined = "".join(f" {text} " for text in texts) + " " * lookahead
        bounds = np.cumsum([0, *(len(text) + 2 for text in texts)])
        for start in range(0, bounds[-1], WINDOW_CHARS):
            stop = min(start + WINDOW_CHARS, bounds[-1])
            text_indices = np.repeat(
                np.arange(len(texts)), np.diff(bounds.clip(start, stop))
            )
            code_points = np.frombuffer(
                joined[start : stop + lookahead].encode("utf-32-le"), "<u4"
            )
            yield text_indices, self._buckets(
                self._folded.take(code_points), stop - start
            )

    def _buckets(self, chars: np.ndarray, size: int) -> np.ndarray:
        in_word = chars != _SPACE
        hashes, buckets = np.zeros(size, np.uint32), []
        for order in range(1, max(self.orders) + 1):
            hashes = hashes * _STEP ^ chars[order - 1 :][:size]
            if order == 1:
                valid = in_word[:size]
            elif order == 2:
                valid = valid | in_word[1:][:size]
            else:
                valid = valid & in_word[order - 2 :][:size]
            if order in self.orders:
                bucket_ids = (hashes + np.uint32(order)) * _SCATTER >> np.uint32(
                    32 - self.bits
                )
                buckets.append(bucket_ids * valid)
        return np.stack(buckets)
