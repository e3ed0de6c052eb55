"""Shingle sets and their b-bit MinHash sketches (Li and König, WWW 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from celeiro.llm.words import Words, mix64, window_hashes

SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters, including the Jaccard similarity threshold for near-duplicates.

    With the defaults, a pair exactly at the threshold has a false negative rate of 3 in a million from LSH banding
    and 9 in a million from the signature filter. Both rates drop quickly above the threshold.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 54
    rows_per_band: int = 7
    bits: int = 2
    margin_deviations: float = 4.5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")

    @property
    def signature_words(self) -> int:
        return math.ceil(self.bands * self.rows_per_band * self.bits / 64)

    @property
    def permutations(self) -> int:
        return self.signature_words * 64 // self.bits

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = Words(pc.ascii_lower(texts))
        shingles = window_hashes(words.hashes, self.shingle_words)
        return [
            (
                _sorted_distinct(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                if count >= self.shingle_words
                else window_hashes(words.hashes[start : start + count], max(count, 1))
            )
            for start, count in zip(words.first.tolist(), words.counts.tolist())
        ]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum hash under each permutation, rehashed so that the low bits are uniform."""
        multipliers = mix64(np.arange(self.permutations)).astype(np.uint32) | 1
        min_hashes = np.full(
            (len(sets), self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets, strict=True):
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), SHINGLES_PER_STEP):
                np.minimum(
                    row,
                    (values[start : start + SHINGLES_PER_STEP, None] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        return mix64(min_hashes)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows_per_band):
            keys = mix64(
                keys + min_hashes[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys.view(np.int64)

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low ``bits`` bits of each MinHash value into 64-bit words."""
        fields = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            len(min_hashes), self.signature_words, -1
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint64).reshape(
            -1, self.signature_words
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random b-bit collisions."""
        mismatches, shift = left ^ right, 1
        while shift < self.bits:
            mismatches |= mismatches >> shift
            shift *= 2
        mismatches &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=-1) / self.permutations
        return (match_rate - self._chance) / (1 - self._chance)

    def may_be_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the estimate is at least the threshold minus ``margin_deviations`` standard deviations."""
        threshold = self.threshold_percent / 100
        match_rate = self._chance + (1 - self._chance) * threshold
        std_dev = math.sqrt(match_rate * (1 - match_rate) / self.permutations) / (
            1 - self._chance
        )
        return (
            self.estimate(left, right) >= threshold - self.margin_deviations * std_dev
        )

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two full shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]))
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return n_shared > 0 and 100 * n_shared >= self.threshold_percent * (
            len(merged) - n_shared
        )

    @property
    def _chance(self) -> float:
        return 0.5**self.bits


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]
