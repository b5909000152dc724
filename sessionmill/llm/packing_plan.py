"""Bin packing of pieces into sequences, planned from a histogram of piece lengths.

Planning cost depends on the sequence capacity rather than the number of pieces, because each
pattern is reused for as many sequences as the counts allow.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_MAX_COMPLEMENTS = 3


@dataclass(frozen=True)
class PackingPattern:
    """A layout with `pieces[length]` pieces of each length, repeated `sequences` times."""

    pieces: Mapping[int, int]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack `counts[length]` pieces of each length into sequences of at most `capacity` tokens.

    Pieces are processed longest first, and each is combined with up to three available pieces that
    fill the remaining capacity exactly. Pieces with no exact fit fall back to best-fit decreasing.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    index = _SumIndex(capacity)
    for length, count in counts.items():
        index.change(length, count)
    patterns, residuals = [], {}
    for length in sorted(counts, reverse=True):
        while index.available[length]:
            index.change(length, -1)
            complement = index.smallest_combination(capacity - length)
            index.change(length, 1)
            if complement is None:
                residuals[length] = int(index.available[length])
                index.change(length, -residuals[length])
            else:
                patterns.append(index.consume(Counter([length, *complement])))
    return patterns + _best_fit_decreasing(residuals, capacity)


class _SumIndex:
    """Subset-sum index counting the combinations of up to three available pieces for each sum.

    Sums are small integers, so they are used directly as array indices.
    """

    def __init__(self, capacity: int) -> None:
        self.available = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1

    def change(self, length: int, delta: int) -> None:
        """Adjust the piece count for `length` by `delta` and recount the combinations using it."""
        sizes = range(1, _MAX_COMPLEMENTS + 1)
        for size in sizes:
            self._ways[size] -= self._ways_with(length, size)
        self.available[length] += delta
        for size in reversed(sizes):
            self._ways[size] += self._ways_with(length, size)

    def _ways_with(self, length: int, size: int) -> np.ndarray:
        ways = np.zeros_like(self.available)
        for uses in range(1, min(size, self.available[length]) + 1):
            ways[uses * length :] += self._ways[size - uses, : -uses * length]
        return ways

    def smallest_combination(self, total: int) -> list[int] | None:
        """Return the fewest available pieces (at most three) that sum to `total`, or None."""
        sizes = np.flatnonzero(self._ways[:, total])
        return self._combination(total, sizes[0]) if len(sizes) else None

    def _combination(self, total: int, size: int) -> list[int] | None:
        """Find `size` pieces that sum to `total`.

        Similar lengths are preferred, which saves short pieces for small gaps.
        """
        if not self._ways[size, total]:
            return None
        if size <= 1:
            return [total] * size
        candidates = np.arange(-(-total // size), total)
        feasible = (self.available[candidates] > 0) & (
            self._ways[size - 1, total - candidates] > 0
        )
        for length in candidates[feasible].tolist():
            self.change(length, -1)
            rest = self._combination(total - length, size - 1)
            self.change(length, 1)
            if rest is not None:
                return [length, *rest]
        return None

    def consume(self, pieces: Mapping[int, int]) -> PackingPattern:
        """Consume a combination as many times as the counts allow and return its pattern."""
        n_sequences = min(
            int(self.available[length]) // uses for length, uses in pieces.items()
        )
        for length, uses in pieces.items():
            self.change(length, -uses * n_sequences)
        return PackingPattern(dict(pieces), n_sequences)


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, into the fullest sequence that can hold it."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(length * uses for length, uses in pattern.pieces.items())

    patterns = [PackingPattern({}, sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, length, key=free_space))
            uses = min(free_space(best_fit) // length, remaining)
            n_filled = min(best_fit.sequences, remaining // uses)
            remaining -= n_filled * uses
            insort(
                patterns,
                PackingPattern({**best_fit.pieces, length: uses}, n_filled),
                key=free_space,
            )
            if n_filled < best_fit.sequences:
                insort(
                    patterns,
                    PackingPattern(best_fit.pieces, best_fit.sequences - n_filled),
                    key=free_space,
                )
    return [pattern for pattern in patterns if pattern.pieces]
