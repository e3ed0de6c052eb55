"""Plan sequence packing from the histogram of chunk lengths alone (Krell, Kosec, Perez and Fitzgibbon, 2021).

Memory usage is bounded by the window size, regardless of the number of chunks.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from typing import NamedTuple

import numpy as np

# Below this gradient, adding a combination would change the fit by less than rounding does.
GRADIENT_TOLERANCE = 0.5
UPDATE_BATCH_SIZE = 64

# The chunk lengths packed into one sequence, and the number of sequences that use this pattern.
PackingPattern = tuple[tuple[int, ...], int]


class PlacementRun(NamedTuple):
    """Placement of ``count`` equal-length chunks, starting at rank ``first`` among the chunks of that length.

    Positions are global token offsets across all sequences. Chunks are placed contiguously from ``position``,
    advancing to the same offset in the next sequence after every ``per_sequence`` chunks.
    """

    length: int
    first: int
    count: int
    position: int
    per_sequence: int


def plan_packing(histogram: np.ndarray, max_padding: int) -> list[PlacementRun]:
    """Assign ``histogram[n]`` chunks of each length ``n`` to sequences of ``len(histogram)`` tokens.

    A combination is up to three lengths that fill a sequence exactly. Repeat counts for the combinations are solved
    with non-negative least squares and rounded. Remaining chunks are packed with best-fit decreasing. Patterns that
    still need more than ``max_padding`` padding tokens are discarded, and their chunks are concatenated across the
    final sequences.
    """
    window = len(histogram)
    remaining = histogram.copy()
    combinations = find_exact_fit_combinations(histogram)
    patterns = _round_repeat_counts(
        combinations, solve_repeat_counts(combinations, histogram), remaining
    ) + _best_fit_decreasing(remaining)

    runs = []
    assigned = np.zeros_like(histogram)
    position = 0
    for lengths, repeats in patterns:
        if window - sum(lengths) <= max_padding:
            offset = 0
            for length, group in itertools.groupby(lengths):
                per_sequence = len(list(group))
                runs.append(
                    PlacementRun(
                        length,
                        int(assigned[length]),
                        per_sequence * repeats,
                        position + offset,
                        per_sequence,
                    )
                )
                assigned[length] += per_sequence * repeats
                offset += per_sequence * length
            position += repeats * window
    for length, count in enumerate((histogram - assigned).tolist()):
        if count:
            runs.append(
                PlacementRun(length, int(assigned[length]), count, position, count)
            )
            position += count * length
    return runs


def find_exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that sum to the window size. Pairs are padded with a 0."""
    observed = histogram > 0
    observed[0] = True
    longest, middle = np.meshgrid(
        np.flatnonzero(observed), np.flatnonzero(observed), indexing="ij", sparse=True
    )
    shortest = len(histogram) - longest - middle
    fits = (
        (longest >= middle)
        & (middle >= shortest)
        & (shortest >= 0)
        & observed.take(shortest, mode="clip")
    )
    return np.column_stack(
        [
            np.broadcast_to(lengths, fits.shape)[fits]
            for lengths in (longest, middle, shortest)
        ]
    )


def solve_repeat_counts(
    combinations: np.ndarray,
    histogram: np.ndarray,
    tolerance: float = GRADIENT_TOLERANCE,
) -> np.ndarray:
    """Solve for the repeat counts that best match the histogram using non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method, which selects at most one combination per distinct length.
    """
    length_columns = np.ascontiguousarray(combinations.T)
    target = histogram.astype(float)
    # With very large counts, gradients this small are floating-point noise.
    tolerance = max(tolerance, 1e-7 * target.max())
    basis = _ActiveSet(target)
    counts = np.zeros(len(basis.used))
    combination_indices = np.zeros(len(basis.used), np.intp)
    for _ in range(10 * len(histogram) if len(combinations) else 0):
        residual = target - np.bincount(
            basis.lengths.ravel(), counts.repeat(3), len(histogram)
        )
        residual[0] = 0
        gradients = sum(residual.take(column) for column in length_columns)
        best_index = gradients.argmax()
        if (
            gradients[best_index] <= tolerance
            or (slot := basis.add(combinations[best_index])) is None
        ):
            break
        combination_indices[slot] = best_index
        while len(negative := np.flatnonzero(basis.solution < 0)):
            step_sizes = counts[negative] / (
                counts[negative] - basis.solution[negative]
            )
            counts = np.maximum(
                counts + step_sizes.min() * (basis.solution - counts), 0
            )
            basis.remove(negative[step_sizes.argmin()])
        counts = basis.solution
    return np.bincount(
        combination_indices[basis.used], counts[basis.used], len(combinations)
    )


class _ActiveSet:
    """The active combinations, one per slot, and their unconstrained least-squares ``solution``.

    The inverse Gram matrix is maintained with rank-one updates, which are buffered and applied in batches.
    """

    def __init__(self, target: np.ndarray) -> None:
        n_slots = np.count_nonzero(target)
        self.used = np.zeros(n_slots, bool)
        self.lengths = np.zeros((n_slots, 3), np.intp)
        self.solution = np.zeros(n_slots)
        self._wanted = target
        self._inverse = np.zeros((n_slots, n_slots))
        self._directions = np.zeros((UPDATE_BATCH_SIZE, n_slots))
        self._weights = np.zeros(UPDATE_BATCH_SIZE)

    def add(self, lengths: np.ndarray) -> int | None:
        """Add a combination and return its slot, or None if it is linearly dependent on the active set."""
        length_counts = np.bincount(
            lengths[lengths > 0], minlength=len(self._wanted)
        ).astype(float)
        gram_column = length_counts[self.lengths].sum(axis=1)
        projection = self._times_inverse(gram_column)
        schur_complement = length_counts @ length_counts - gram_column @ projection
        if schur_complement < 1e-9 or self.used.all():
            return None
        slot = int(self.used.argmin())
        self.used[slot], self.lengths[slot], projection[slot] = True, lengths, -1
        self._change(projection, 1 / schur_complement)
        return slot

    def remove(self, slot: int) -> None:
        column = self._times_inverse((np.arange(len(self.used)) == slot).astype(float))
        self._change(column, -1 / column[slot])
        self.used[slot], self.lengths[slot], self.solution[slot] = False, 0, 0

    def _times_inverse(self, vector: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(vector)
        pending_correction = (
            self._directions[:, nonzero] @ vector[nonzero] * self._weights
        ) @ self._directions
        return (
            vector[nonzero] @ self._inverse[nonzero] + pending_correction
        ) * self.used

    def _change(self, direction: np.ndarray, weight: float) -> None:
        self.solution = self.solution + weight * direction * (
            direction @ self._wanted[self.lengths].sum(axis=1)
        )
        if self._weights.all():
            self._inverse += self._directions.T * self._weights @ self._directions
            self._weights[:] = 0
        next_index = np.count_nonzero(self._weights)
        self._directions[next_index], self._weights[next_index] = direction, weight


def _round_repeat_counts(
    combinations: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> list[PackingPattern]:
    """Round all repeat counts down, then round up by descending fractional part while chunks remain.

    Allocated chunks are subtracted from ``remaining`` in place.
    """
    active = np.flatnonzero(repeats > 1e-6)
    active = active[np.argsort(-(repeats[active] % 1), kind="stable")]
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for requested_counts in (np.floor(repeats[active]), np.ones(len(active))):
        for combination, requested in zip(
            combinations[active].tolist(), requested_counts.tolist(), strict=True
        ):
            lengths = tuple(filter(None, combination))
            if allocated := int(
                min(
                    requested,
                    *(remaining[length] // lengths.count(length) for length in lengths),
                )
            ):
                np.subtract.at(remaining, list(lengths), allocated)
                patterns[lengths] += allocated
    return list(patterns.items())


def _best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing identical sequences as a group."""
    window = len(histogram)
    by_capacity: list[list[PackingPattern]] = [[] for _ in range(window)] + [
        [((), int(histogram.sum()))]
    ]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                capacity
                for capacity in range(length, window + 1)
                if by_capacity[capacity]
            )
            lengths, repeats = by_capacity[capacity].pop()
            per_sequence = min(capacity // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                (lengths + (length,) * per_sequence, n_sequences)
            )
            if n_sequences < repeats:
                by_capacity[capacity].append((lengths, repeats - n_sequences))
            remaining -= per_sequence * n_sequences
    return [pattern for patterns in by_capacity[:window] for pattern in patterns]
