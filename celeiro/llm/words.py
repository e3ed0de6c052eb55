"""Flat-array representation of the words in a batch of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash


class Words:
    """Words indexed across a whole batch; text ``i`` contains the words in ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        self.bytes = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.byte_bounds = offsets - offsets[0]

        self._inside = (self.bytes != 0x20) & (
            (self.bytes < 0x09) | (self.bytes > 0x0D)
        )
        is_boundary = np.ones(len(self.bytes) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(self._inside & is_boundary[:-1])
        self.ends = np.flatnonzero(self._inside & is_boundary[1:]) + 1
        self.first = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spellings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.bytes[self._inside]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    @cached_property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word ids, comparable only within this batch."""
        return self._dictionary.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """64-bit word hashes, stable across batches."""
        distinct_words = self._dictionary.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        n_windows = max(len(self) - width + 1, 0)
        return np.flatnonzero(self.owner[:n_windows] == self.owner[width - 1 :])

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall in any ``[start, end)`` index range."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner[selection], minlength=len(self.counts))

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        return self.spellings.dictionary_encode()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    result = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        result += hashes[offset : offset + n_windows]
        result *= np.uint64(0xBF58476D1CE4E5B9)
        result ^= result >> 32
    return result
