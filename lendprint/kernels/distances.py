"""Distance kernels for a bounded set of points, or for two neighboring tiles of a larger set.

A tile is a 2x2 block of grid cells. Its rows are ``(cell_x, cell_y, x, y, weight)``: the cell index (0 or 1 on each
axis) and a weighted position within that cell, measured in cell widths.
"""

from __future__ import annotations

import numpy as np

TILE_COLUMNS = 5
_ROW_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 16_384


def distance_stats(points: np.ndarray) -> tuple[float, float]:
    """Return the maximum and total distance over all unordered pairs of ``(x, y)`` rows."""
    x, y = points[np.lexsort(points.T)].T.astype(float)
    max_distance = total = 0.0
    for start in range(0, len(x), _ROW_BATCH_SIZE):
        stop = start + _ROW_BATCH_SIZE
        distances = np.sqrt(
            (x[start:stop, None] - x[start:]) ** 2
            + (y[start:stop, None] - y[start:]) ** 2
        )
        max_distance = max(max_distance, distances.max())
        total += (
            distances[:, :_ROW_BATCH_SIZE].sum() / 2
            + distances[:, _ROW_BATCH_SIZE:].sum()
        )
    return max_distance, total


def tile_distance_sum(
    tile: np.ndarray, other: np.ndarray, dx: int, dy: int, include_adjacent: bool
) -> float:
    """Sum the weighted pairwise distances, in cell widths, between two tiles that are ``(dx, dy)`` tiles apart.

    A zero offset sums the pairs within one tile. Pairs in the same or adjacent cells are counted only if
    ``include_adjacent`` is set; otherwise a finer grid level has already counted them.
    """
    other_cells = other[:, :2] + (2 * dx, 2 * dy)
    total = 0.0
    for cell in np.unique(tile[:, :2], axis=0):
        mask = include_adjacent | (np.abs(other_cells - cell).max(axis=1) > 1)
        other_x, other_y = (other_cells[mask] - cell + other[mask, 2:4]).T
        x, y, weights = tile[(tile[:, :2] == cell).all(axis=1), 2:].T
        total += (
            weights
            @ np.sqrt((x[:, None] - other_x) ** 2 + (y[:, None] - other_y) ** 2)
            @ other[mask, 4]
        )
    return total / 2 if dx == dy == 0 else total


def condense_tile(tile: np.ndarray, cell_x: int, cell_y: int, order: int) -> np.ndarray:
    """Compress a tile into one cell of the next coarser level, with at most ``order ** 2`` rows.

    Weights are transferred to a grid of Chebyshev nodes by polynomial interpolation. For any non-adjacent cell, the
    nodes give the same distance sum as the rows they replace (Fong and Darve, 2009).
    """
    positions = (tile[:, :2] + tile[:, 2:4]) / 2
    weights = tile[:, 4]
    if len(tile) > order**2:
        chebyshev = np.polynomial.chebyshev
        nodes = chebyshev.chebpts1(order)
        inv_vandermonde = np.linalg.inv(chebyshev.chebvander(nodes, order - 1))
        basis_x, basis_y = (
            chebyshev.chebvander(2 * positions.T - 1, order - 1) @ inv_vandermonde
        )
        weights = ((basis_x * weights[:, None]).T @ basis_y).ravel()
        positions = (
            np.column_stack([np.repeat(nodes, order), np.tile(nodes, order)]) + 1
        ) / 2
    return np.column_stack(
        [np.tile((cell_x, cell_y), (len(weights), 1)), positions, weights]
    )


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the convex hull vertices of distinct integer ``(x, y)`` rows, using monotone chain (Andrew, 1979)."""
    if len(points) <= 3:
        return points
    points = points[np.lexsort((points[:, 1], points[:, 0]))]
    x_changes = points[1:, 0] != points[:-1, 0]
    candidates = points[
        np.append(True, x_changes) | np.append(x_changes, True)
    ].tolist()
    vertices = []
    for sweep in (candidates, candidates[::-1]):
        chain = []
        for x, y in sweep:
            while len(chain) > 1:
                (x0, y0), (x1, y1) = chain[-2:]
                if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                    break
                chain.pop()
            chain.append((x, y))
        vertices += chain[:-1]
    return np.array(vertices)


def find_nearest_indices(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of the nearest target for each point, with ties going to the lowest index.

    The points are bisected repeatedly, pruning targets that cannot be nearest to any point in a half's bounding box.
    """
    nearest = np.empty(len(points), dtype=np.int64)
    stack = [(np.arange(len(points)), np.arange(len(targets)))] if len(points) else []
    while stack:
        query_idx, target_idx = stack.pop()
        queries = points[query_idx]
        candidates = targets[target_idx]
        low = queries.min(axis=0)
        high = queries.max(axis=0)
        lower_bounds = ((candidates - np.clip(candidates, low, high)) ** 2).sum(axis=1)
        upper_bounds = (np.maximum(candidates - low, high - candidates) ** 2).sum(
            axis=1
        )
        target_idx = target_idx[lower_bounds <= upper_bounds.min()]
        if len(query_idx) == 1 or len(query_idx) * len(target_idx) <= _PAIR_BATCH_SIZE:
            nearest[query_idx] = target_idx[
                ((queries[:, None] - targets[target_idx]) ** 2)
                .sum(axis=2)
                .argmin(axis=1)
            ]
        else:
            sorted_idx = query_idx[queries[:, (high - low).argmax()].argsort()]
            stack += [(half, target_idx) for half in np.array_split(sorted_idx, 2)]
    return nearest
