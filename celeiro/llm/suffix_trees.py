"""Word-level sparse suffix trees: suffix sampling and duplicate detection within a prefix group.

Of all suffixes that start in a window, only the one with the lowest prefix hash is indexed (minimizer sampling;
Grabowski and Raniszewski, SPIRE 2015). Identical windows select the same suffix at the same offset, so every repeated
window appears as two leaves that share an internal node and are preceded by the same words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from celeiro.llm.runtime import find_run_starts
from celeiro.llm.words import Words, window_hashes


class Suffixes(NamedTuple):
    """Sampled suffixes by word index. The range ``[begin, end)`` covers all windows that selected each suffix."""

    prefix: np.ndarray
    begin: np.ndarray
    start: np.ndarray
    end: np.ndarray


def choose_suffixes(words: Words, window: int, prefix_words: int) -> Suffixes:
    prefix_hashes = window_hashes(words.hashes, prefix_words)
    minimizers = prefix_hashes >> 32 << 32 | np.arange(
        len(prefix_hashes), dtype=np.uint64
    )
    width, n_candidates = 1, window - prefix_words + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    window_starts = words.window_starts(window)
    suffix_starts = minimizers[window_starts].astype(np.uint32).astype(np.int64)
    first_indices = find_run_starts(suffix_starts)
    last_indices = np.append(first_indices, len(window_starts))[1:] - 1
    return Suffixes(
        prefix_hashes[suffix_starts[first_indices]].view(np.int64),
        window_starts[first_indices],
        suffix_starts[first_indices],
        window_starts[last_indices] + window,
    )


class Subtrees:
    """Suffix trees truncated at ``depth``, stored as sorted leaves and a longest common prefix (LCP) array.

    This is the enhanced suffix array of Abouelhoda, Kurtz and Ohlebusch (2004): an internal node is a range of leaves.
    A ``direction`` of -1 reads the words backwards.
    """

    def __init__(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        depth: int,
        direction: int,
    ) -> None:
        offsets = np.arange(depth + 1)
        in_bounds = offsets < np.minimum(lengths, depth)[:, None]
        paths = np.where(
            in_bounds, ids.take(starts[:, None] + direction * offsets, mode="clip"), -1
        )
        self._leaves = np.argsort(
            paths.view(f"V{paths.itemsize * len(offsets)}").ravel()
        )
        paths = paths[self._leaves]
        self._branch_depths = np.append(
            -1, ((paths[1:] != paths[:-1]) | (paths[1:] < 0)).argmax(axis=1)
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's shallowest ancestor at ``depth`` or deeper, which may be the leaf itself."""
        nodes = np.empty(len(self._leaves), np.int64)
        nodes[self._leaves] = np.cumsum(self._branch_depths < depth)
        return nodes


def find_repeats_in_contexts(
    contexts: Words, suffix_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find repeated windows among the suffixes that start ``suffix_offsets`` words into each context.

    Returns the indices of contexts with a repeat and the word range that repeated windows cover in each. A window
    starting ``k`` words before its suffix is repeated if another leaf shares both the node at depth ``window - k``
    and the ``k`` preceding words.
    """
    starts = contexts.first[:-1] + suffix_offsets
    max_offset = int(suffix_offsets.max())
    forward_trees = Subtrees(
        contexts.ids, starts, contexts.counts - suffix_offsets, window, 1
    )
    backward_trees = Subtrees(contexts.ids, starts - 1, suffix_offsets, max_offset, -1)
    is_repeated = np.empty((max_offset + 1, len(starts)), bool)
    for lookback in range(max_offset + 1):
        nodes = forward_trees.nodes_at(
            window - lookback
        ) << 32 | backward_trees.nodes_at(lookback)
        _, node_indices, leaf_counts = np.unique(
            nodes, return_inverse=True, return_counts=True
        )
        is_repeated[lookback] = leaf_counts[node_indices] > 1
    row_indices = np.flatnonzero(is_repeated.any(axis=0))
    min_lookback = is_repeated[:, row_indices].argmax(axis=0)
    max_lookback = max_offset - is_repeated[::-1, row_indices].argmax(axis=0)
    return (
        row_indices,
        suffix_offsets[row_indices] - max_lookback,
        suffix_offsets[row_indices] - min_lookback + window,
    )
