"""Central moments for each pair of columns, computed over the rows where both are non-null."""

from itertools import product

import numpy as np


class PairMoments:
    """Pairwise statistics. Entry ``[i, j]`` of each matrix describes column i over rows where i and j are non-null."""

    def __init__(self, n_columns: int):
        self.n, self.mean, self.squares, self.products = np.zeros(
            (4, n_columns, n_columns)
        )
        self.low, self.high = np.full_like(self.n, np.inf), np.full_like(
            self.n, -np.inf
        )

    @classmethod
    def of(cls, columns: np.ndarray) -> "PairMoments":
        """Compute the moments of ``columns``, treating NaN as null.

        Columns are grouped by null pattern so that each pair of groups needs only one matrix product.
        """
        moments = cls(len(columns))
        not_null = ~np.isnan(columns)
        columns_by_pattern = {}
        for i, pattern in enumerate(not_null):
            columns_by_pattern.setdefault(pattern.tobytes(), []).append(i)
        for left, right in product(columns_by_pattern.values(), repeat=2):
            if (row_mask := not_null[left[0]] & not_null[right[0]]).any():
                x = columns[np.ix_(left, row_mask)]
                y = columns[np.ix_(right, row_mask)]
                block = np.ix_(left, right)
                mean = x.mean(axis=1, keepdims=True)
                moments.n[block], moments.mean[block] = row_mask.sum(), mean
                moments.low[block], moments.high[block] = (
                    x.min(axis=1)[:, None],
                    x.max(axis=1)[:, None],
                )
                moments.squares[block] = np.square(x - mean).sum(axis=1, keepdims=True)
                moments.products[block] = (x - mean) @ (
                    y - y.mean(axis=1, keepdims=True)
                ).T
        return moments

    def absorb(self, other: "PairMoments") -> None:
        """Merge ``other`` in place, avoiding catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
        delta = other.mean - self.mean
        weight = other.n / np.maximum(self.n + other.n, 1)
        self.squares += other.squares + self.n * weight * delta * delta
        self.products += other.products + self.n * weight * delta * delta.T
        self.mean += weight * delta
        self.n += other.n
        self.low, self.high = np.minimum(self.low, other.low), np.maximum(
            self.high, other.high
        )
