"""Geometry kernels for a subspace pigeonhole join: rotation, blocks, grid cells and per-tile similarity joins."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from lendprint.kernels.graph import union_components
from lendprint.llm.kernels.arrays import expand_ranges

NO_CLIQUE = -1

# L2 norm of a rotated vector. Coordinates are quantized to integers small enough for float32 to represent every
# squared distance exactly, so all tasks agree on which task owns a pair.
_LENGTH = 2000
_ROTATION_ROUNDS = 2
_STRIP_ROWS, _STRIP_COLUMNS = 128, 2048
_PAIR_BATCH_SIZE = 16_384


def group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and vector matrix for each distinct dimensionality, skipping null vectors."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    for n_dims in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n_dims)
        yield rows, vectors.take(rows).flatten().to_numpy().reshape(-1, n_dims)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


@dataclass(frozen=True)
class Subspaces:
    """Splits rotated ``n_dims``-dimensional vectors into blocks, each bisected ``depth`` times into grid cells."""

    n_dims: int
    threshold: float
    max_block_dims: int
    depth: int

    @cached_property
    def width(self) -> int:
        return 1 << (self.n_dims - 1).bit_length()

    @cached_property
    def block_dims(self) -> int:
        return min(self.max_block_dims, self.width)

    @cached_property
    def budget(self) -> int:
        """Per-block share of the squared distance allowed by the threshold, with a margin for rounding error."""
        radius = _LENGTH * math.sqrt(2 - 2 * self.threshold) + math.sqrt(self.width) + 1
        return math.ceil(radius**2 * self.block_dims / self.width)

    @cached_property
    def cuts(self) -> list[np.ndarray]:
        """Quantile boundaries for each partitioned axis of a block, assuming uniformly distributed directions."""
        normal = NormalDist(0, _LENGTH / math.sqrt(self.width))
        depths = (
            len(range(axis, self.depth, self.block_dims))
            for axis in range(min(self.depth, self.block_dims))
        )
        return [
            np.rint([normal.inv_cdf(i / 2**n) for i in range(1, 2**n)]) for n in depths
        ]

    def blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Return a ``[block, vector, axis]`` array after a randomized Hadamard rotation to balance block variance."""
        rotated = np.zeros((self.width, len(vectors)))
        rotated[: self.n_dims] = normalize_vectors(vectors).T
        for signs in np.random.RandomState(0).choice(
            [-1.0, 1.0], (_ROTATION_ROUNDS, self.width, 1)
        ):
            rotated *= signs / math.sqrt(self.width)
            for level in range(self.width.bit_length() - 1):
                upper, lower = rotated.reshape(1 << level, 2, -1).swapaxes(0, 1)
                upper[:], lower[:] = upper + lower, upper - lower
        points = np.rint(rotated * _LENGTH).astype(np.float32)
        return np.ascontiguousarray(
            points.reshape(-1, self.block_dims, len(vectors)).swapaxes(1, 2)
        )

    def cell_of(self, block: int, points: np.ndarray) -> np.ndarray:
        cells = np.full(len(points), block)
        for axis, splits in enumerate(self.cuts):
            cells = cells * (len(splits) + 1) + np.searchsorted(
                splits, points[:, axis], "right"
            )
        return cells

    def cells_near(
        self, block: int, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(rows, cells)`` pairing each point with every cell within half the search radius.

        These are the cells that can contain the midpoint between the point and a match.
        """
        rows = np.arange(len(points))
        cells = np.full(len(points), block)
        remaining_budget = np.full(len(points), self.budget / 4)
        for axis, splits in enumerate(self.cuts):
            values = points[rows, axis]
            radius = np.sqrt(remaining_budget)
            first = np.searchsorted(splits, values - radius, "right")
            parents, bins = expand_ranges(
                first, np.searchsorted(splits, values + radius, "right") - first + 1
            )
            bin_edges = np.concatenate([[-np.inf], splits, [np.inf]])
            values = values[parents]
            deltas = values - np.clip(values, bin_edges[bins], bin_edges[bins + 1])
            rows = rows[parents]
            cells = cells[parents] * (len(splits) + 1) + bins
            remaining_budget = np.maximum(remaining_budget[parents] - deltas**2, 0)
        return rows, cells

    def link_tile(
        self,
        cell: int,
        vectors: np.ndarray,
        n_copies: np.ndarray,
        join_sides: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's neighbor count (weighted by ``n_copies``) and connected component root in this tile.

        The root is the component's first vector. Each item of ``join_sides`` holds two disjoint index arrays, or the
        same array twice for a self-join. A pair is assigned to the first block where it is within the distance budget
        and to the cell containing its midpoint in that block, so only one tile owns it.
        """
        block = cell >> self.depth
        vectors = _rescale_vectors(vectors)
        blocks = self.blocks(vectors)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        n_links = np.zeros(len(vectors), np.int64)
        roots = np.arange(len(vectors))
        candidates = chain.from_iterable(
            self._range_join(blocks[block], *sides) for sides in join_sides
        )
        for a, b in _rebatch_pairs(candidates):
            for prev_block in blocks[:block]:
                exceeds_budget = ((prev_block[a] - prev_block[b]) ** 2).sum(
                    axis=1
                ) > self.budget
                a, b = a[exceeds_budget], b[exceeds_budget]
            in_cell = (
                self.cell_of(block, (blocks[block][a] + blocks[block][b]) / 2) == cell
            )
            a, b = a[in_cell], b[in_cell]
            is_match = (
                np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
                >= self.threshold
            )
            a, b = a[is_match], b[is_match]
            np.add.at(n_links, a, n_copies[b])
            np.add.at(n_links, b, n_copies[a])
            roots = union_components(roots, a, b)
        return n_links, roots

    def _range_join(
        self, points: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield index pairs within the distance budget, sweeping the last axis with one matrix product per strip."""
        sort_keys = points[:, -1]
        is_self_join = rows is columns
        rows, columns = (
            side[np.argsort(sort_keys[side], kind="stable")] for side in (rows, columns)
        )
        squared_norms = (points * points).sum(axis=1)
        ones = np.ones(len(points), np.float32)
        row_terms = np.column_stack([points, squared_norms - self.budget, ones])[rows]
        column_terms = np.column_stack([-2 * points, ones, squared_norms])[columns]
        radius = math.isqrt(self.budget)
        column_keys = sort_keys[columns]
        for top in range(0, len(rows), _STRIP_ROWS):
            strip = rows[top : top + _STRIP_ROWS]
            first = (
                top
                if is_self_join
                else np.searchsorted(column_keys, sort_keys[strip[0]] - radius)
            )
            last = np.searchsorted(column_keys, sort_keys[strip[-1]] + radius, "right")
            for start in range(first, last, _STRIP_COLUMNS):
                excess = (
                    row_terms[top : top + _STRIP_ROWS]
                    @ column_terms[start : min(start + _STRIP_COLUMNS, last)].T
                )
                i, j = np.divmod(np.flatnonzero(excess <= 0), excess.shape[1])
                dedup_filter = top + i < start + j if is_self_join else slice(None)
                yield np.stack(
                    [strip[i[dedup_filter]], columns[start + j[dedup_filter]]]
                )


def iter_join_sides(
    cliques: np.ndarray, in_high: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right vector indices to join in a tile, excluding pairs within the same clique.

    If ``in_high`` is given, only pairs across the tile's two halves are covered; otherwise all pairs are.
    """
    for clique in np.unique(cliques):
        in_clique = cliques == clique
        if in_high is not None:
            yield np.flatnonzero(in_clique & ~in_high), np.flatnonzero(
                in_high & (~in_clique | (clique == NO_CLIQUE))
            )
            continue
        members = np.flatnonzero(in_clique)
        yield members, (
            members if clique == NO_CLIQUE else np.flatnonzero(cliques < clique)
        )


def _rebatch_pairs(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup pairs into batches of roughly ``_PAIR_BATCH_SIZE``."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += batch.shape[1]
        if size >= _PAIR_BATCH_SIZE:
            yield from np.array_split(
                np.hstack(pending), size // _PAIR_BATCH_SIZE, axis=1
            )
            pending, size = [], 0
    if size:
        yield np.hstack(pending)
