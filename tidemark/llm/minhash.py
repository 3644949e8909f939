"""Word shingles and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SKETCH_SCHEMA = (
    "struct<n_shingles:long,fingerprint:binary,signature:binary,buckets:array<long>>"
)
# Skip the exact check for pairs estimated over this many standard deviations below the threshold.
DEVIATIONS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_AT_ONCE = 1 << 20
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity settings and MinHash sketching for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. The signature keeps the low ``bits`` of each of ``permutations``
    min-hashes. With the default LSH bands of ``band_rows`` min-hashes, the probability that a pair
    shares no band is 3e-6 at exactly 80% similarity and 2e-9 at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    band_rows: int = 6
    bits: int = 2

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "signatures take 1, 2, 4 or 8 bits per minimum and whole 64-bit words"
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the
        shingle size produces one shingle, and a text with no words produces none.
        """
        word_hashes = np.fromiter(map(xxh3_64_intdigest, _iter_words(text)), np.uint64)
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes ^ hashes >> np.uint64(29)
            ) * _HASH_MULTIPLIER + word_hashes[offset:][: len(hashes)]
        hashes = np.sort(hashes)
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def sketch(self, texts: list[str]) -> pa.Array:
        """Return each text's shingle count, 128-bit fingerprint, signature and bucket per band."""
        multipliers = _mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        multipliers = (multipliers.astype(np.uint32) | np.uint32(1))[:, None]
        min_hashes = np.full((len(texts), self.permutations), 2**32 - 1, np.uint32)
        shingle_counts, fingerprints = [], []
        for text, text_min_hashes in zip(texts, min_hashes):
            shingles = self.shingles(text)
            shingle_counts.append(len(shingles))
            fingerprints.append(xxh3_128_digest(shingles) if len(shingles) else None)
            keys = shingles.astype(np.uint32) | np.uint32(1)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(text_min_hashes, permuted.min(axis=1), out=text_min_hashes)
        # A product's low bits depend only on the key's low bits, so mix the min-hashes first.
        salts = np.arange(self.permutations, dtype=np.uint64) << np.uint64(32)
        min_hashes = _mix64(min_hashes + salts)
        fields = {
            "n_shingles": pa.array(shingle_counts, pa.int64()),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "signature": self._signatures(min_hashes),
            "buckets": self._buckets(min_hashes),
        }
        return pa.record_batch(fields).to_struct_array()

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for chance collisions."""
        diff_bits = signature ^ other_signatures
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> np.uint64(shift)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
        return 1 - mismatches / (self.permutations * (1 - 2.0**-self.bits))

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity for a pair to remain a candidate."""
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.percent / 100) * no_collision_prob
        stddev = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.permutations)
            / no_collision_prob
        )
        return self.percent / 100 - DEVIATIONS * stddev

    def _signatures(self, min_hashes: np.ndarray) -> pa.Array:
        low_bits = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            len(min_hashes), -1, 64 // self.bits
        )
        packed = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)
        return pa.array([row.tobytes() for row in packed], pa.binary())

    def _buckets(self, min_hashes: np.ndarray) -> pa.Array:
        num_bands = self.permutations // self.band_rows
        banded = min_hashes[:, : num_bands * self.band_rows].reshape(
            len(min_hashes), num_bands, self.band_rows
        )
        buckets = banded.sum(axis=2).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(min_hashes) + 1) * num_bands, buckets.ravel()
        )


def _iter_words(text: str) -> Iterator[bytes]:
    lowered, start = text.encode().lower(), 0
    while len(lowered) - start > _BYTES_AT_ONCE:
        if not (
            whitespace := re.compile(rb"\s").search(lowered, start + _BYTES_AT_ONCE)
        ):
            break
        yield from lowered[start : whitespace.start()].split()
        start = whitespace.start()
    yield from lowered[start:].split()


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits."""
    for shift in (32, 29, 32):
        values = values * _HASH_MULTIPLIER
        values ^= values >> np.uint64(shift)
    return values
