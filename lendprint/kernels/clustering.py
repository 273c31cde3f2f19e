"""K-means clustering (k=3) of a user's locations or times of day."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import batched

import numpy as np

# Gains within this ratio of the best may differ from it only by floating-point error.
_NEAR_TIE = 1 - 1e-12
# Up to this many split pairs, exhaustive scoring is cheaper than divide and conquer.
_SCORED_AT_ONCE = 8_192
_END_OF_DAY = 86_400
# Groups with up to this many rows are fitted in batches, because NumPy call overhead dominates their cost.
_FITTED_TOGETHER = 128
# Iteration limit for batched fitting. Unconverged groups may be cycling, which the per-group fallback detects.
_STEPS_TOGETHER = 40
_GAINS_AT_ONCE = 1 << 17


def three_means(rows: np.ndarray) -> tuple:
    """Run k-means to convergence on distinct ``(x, y, events)`` rows and return ``x, y, class`` for three centers.

    Points are unweighted and assigned to the nearest center, with ties going to the lowest index. All centers are
    initialized to the lexicographically smallest point, and an empty cluster is reseeded with the point farthest from
    its assigned center (Gonzalez, 1985). Classes are numbered by descending event count, with ties going to the
    cluster that contains the smallest point.
    """
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    x, y, events = rows.T.astype(float)
    n_clusters = min(3, len(rows))
    centers = np.array([[x[0]] * 3, [y[0]] * 3])
    seen_centers = set()
    while True:
        sq_distances = (x[:, None] - centers[0]) ** 2 + (y[:, None] - centers[1]) ** 2
        labels = sq_distances.argmin(axis=1)
        sizes = np.bincount(labels, minlength=3)
        if np.count_nonzero(sizes) < n_clusters:
            farthest = sq_distances.min(axis=1).argmax()
            centers[:, sizes.argmin()] = x[farthest], y[farthest]
            continue
        if len(rows) <= 3:
            break
        seen_centers.add(centers.tobytes())
        means = np.array([np.bincount(labels, x), np.bincount(labels, y)]) / sizes
        if means.tobytes() in seen_centers:
            break
        centers = means
    event_totals = np.bincount(labels, events, 3)
    padded_labels = [*labels.tolist(), 0, 1, 2]
    ranking = sorted(
        range(3),
        key=lambda center: (-event_totals[center], padded_labels.index(center)),
    )
    return tuple(
        value
        for center in range(3)
        for value in (*centers[:, center], ranking.index(center))
    )


def three_means_of_each(groups: Sequence[np.ndarray]) -> list[tuple]:
    """Compute ``three_means`` for each group, fitting small groups in one vectorized batch."""
    small_ids = [i for i, group in enumerate(groups) if len(group) <= _FITTED_TOGETHER]
    if not small_ids:
        return [three_means(group) for group in groups]
    lengths = np.array([len(groups[i]) for i in small_ids])
    rows = np.concatenate([groups[i] for i in small_ids])
    group_idx = np.repeat(np.arange(len(small_ids)), lengths)
    x, y, events = rows[np.lexsort((rows[:, 1], rows[:, 0], group_idx))].T.astype(float)
    points = np.array([x, y])
    centers = np.repeat(points[:, lengths.cumsum() - lengths, None], 3, axis=2)
    labels = np.zeros(len(rows), dtype=np.int64)
    is_active = np.ones(len(small_ids), dtype=bool)
    for _ in range(_STEPS_TOGETHER):
        if is_active.any():
            active_idx = np.flatnonzero(is_active)
            row_mask = is_active[group_idx]
            step = _batched_kmeans_step(
                points[:, row_mask], lengths[active_idx], centers[:, active_idx]
            )
            labels[row_mask], centers[:, active_idx], is_active[active_idx] = step
    cluster_idx = 3 * group_idx + labels
    first_member = np.full(3 * len(small_ids), len(rows))
    np.minimum.at(first_member, cluster_idx, np.arange(len(rows)))
    event_totals = np.bincount(cluster_idx, events, 3 * len(small_ids))
    classes = np.lexsort(
        (first_member.reshape(-1, 3), -event_totals.reshape(-1, 3))
    ).argsort()
    models = zip(
        *(
            values[:, center].tolist()
            for center in range(3)
            for values in (*centers, classes)
        )
    )
    converged = {
        i: model for i, model, active in zip(small_ids, models, is_active) if not active
    }
    return [converged.get(i) or three_means(group) for i, group in enumerate(groups)]


def split_day_of_each(groups: Sequence[np.ndarray]) -> list[tuple]:
    """Compute ``split_day`` for each group, batching small groups by length and resolving near ties individually."""
    ids_by_length, splits = {}, {}
    for i, group in enumerate(groups):
        if 3 <= len(group) <= _FITTED_TOGETHER:
            ids_by_length.setdefault(len(group), []).append(i)
    for length, group_ids in ids_by_length.items():
        for batch in batched(group_ids, _GAINS_AT_ONCE // length**2):
            splits.update(
                zip(
                    batch,
                    _find_unambiguous_splits(
                        np.array([groups[i] for i in batch], dtype=np.int64)
                    ),
                )
            )
    return [splits.get(i) or split_day(group) for i, group in enumerate(groups)]


def split_day(rows: np.ndarray) -> tuple[int, int, bool]:
    """Split ``(second, events)`` rows into up to three time-of-day segments.

    Returns the start times of segments 1 and 2, and whether segments 0 and 1 swap class labels. Three or more distinct
    minutes are split optimally into three segments. With two minutes, the one with more events is class 0.
    """
    seconds, inverse = np.unique(rows[:, 0], return_inverse=True)
    events = np.bincount(inverse, rows[:, 1]).astype(np.int64)
    minutes = seconds // 60
    in_first_minute = minutes == minutes[0]
    in_last_minute = minutes == minutes[-1]
    if in_first_minute.all():
        return _END_OF_DAY, _END_OF_DAY, False
    if (in_first_minute | in_last_minute).all():
        return (
            minutes[-1] * 60,
            _END_OF_DAY,
            events[in_last_minute].sum() > events[in_first_minute].sum(),
        )
    return *find_optimal_splits(seconds, events), False


def find_optimal_splits(values: np.ndarray, weights: np.ndarray) -> tuple[int, int]:
    """Split three or more distinct, sorted integers into three segments and return the start values of the last two.

    The split minimizes the weighted within-segment sum of squares (Wang and Song, 2011). The optimal first split point
    is non-decreasing in the second, so divide and conquer finds it in O(n log n). Near ties are resolved with exact
    rational arithmetic, and exact ties go to the earliest split points.
    """
    cum_weight, cum_sum = (
        np.concatenate([[0], np.cumsum(terms)])
        for terms in (weights, weights * (values - values[0]))
    )
    n = len(values)

    def compute_gain(first, second, cast):
        segments = ((0, first), (first, second), (second, n))
        return sum(
            cast(cum_sum[hi] - cum_sum[lo]) ** 2 / cast(cum_weight[hi] - cum_weight[lo])
            for lo, hi in segments
        )

    candidates, stack = [], [(1, n - 2, 2, n - 1)]
    while stack:
        first_min, first_max, second_min, second_max = stack.pop()
        first_range = np.arange(first_min, first_max + 1)
        second_range = np.arange(second_min, second_max + 1)
        should_divide = (
            len(second_range) > 2
            and len(first_range) * len(second_range) > _SCORED_AT_ONCE
        )
        if should_divide:
            second_range = second_range[[len(second_range) // 2]]
        valid_pairs = np.nonzero(first_range[:, None] < second_range)
        first, second = first_range[valid_pairs[0]], second_range[valid_pairs[1]]
        gains = compute_gain(first, second, lambda x: x.astype(float))
        near_best = gains >= gains.max() * _NEAR_TIE
        candidates.extend(zip(gains[near_best], first[near_best], second[near_best]))
        if should_divide:
            stack.append(
                (first_min, first[near_best].max(), second_min, second_range[0] - 1)
            )
            stack.append(
                (first[near_best].min(), first_max, second_range[0] + 1, second_max)
            )
    threshold = max(candidates)[0] * _NEAR_TIE
    best_splits = sorted(
        (first, second) for gain, first, second in candidates if gain >= threshold
    )
    if len(best_splits) > 1:
        best_splits.sort(
            key=lambda split: -compute_gain(*split, lambda x: Fraction(int(x)))
        )
    return values[best_splits[0][0]], values[best_splits[0][1]]


def _batched_kmeans_step(
    points: np.ndarray, lengths: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one ``three_means`` iteration per group. Return labels, updated centers and a mask of unconverged groups."""
    group_idx = np.repeat(np.arange(len(lengths)), lengths)
    starts = lengths.cumsum() - lengths
    sq_distances = ((points[:, :, None] - centers[:, group_idx]) ** 2).sum(axis=0)
    labels = sq_distances.argmin(axis=1)
    min_sq_dist = sq_distances.min(axis=1)
    cluster_idx = 3 * group_idx + labels
    sizes, *sums = (
        np.bincount(cluster_idx, values, 3 * len(lengths)).reshape(-1, 3)
        for values in (None, *points)
    )
    needs_reseed = np.count_nonzero(sizes, axis=1) < np.minimum(3, lengths)
    new_centers = np.where(
        (needs_reseed | (lengths <= 3))[:, None],
        centers,
        np.array(sums) / np.maximum(sizes, 1),
    )
    reseed_idx = np.flatnonzero(needs_reseed)
    farthest = np.flatnonzero(
        min_sq_dist == np.maximum.reduceat(min_sq_dist, starts)[group_idx]
    )
    new_centers[:, reseed_idx, sizes[reseed_idx].argmin(axis=1)] = points[
        :, farthest[farthest.searchsorted(starts[reseed_idx])]
    ]
    return labels, new_centers, needs_reseed | (new_centers != centers).any(axis=(0, 2))


def _find_unambiguous_splits(groups: np.ndarray) -> list[tuple | None]:
    """Compute ``split_day`` for equal-length groups. Return None for a near tie or under three distinct minutes."""
    order = groups[:, :, 0].argsort(axis=1)
    seconds, events = (
        np.take_along_axis(groups[:, :, column], order, axis=1) for column in (0, 1)
    )
    cum_weight, cum_sum = (
        terms.cumsum(axis=1).T
        for terms in (events, events * (seconds - seconds[:, :1]))
    )
    # Split i falls after row i and must not separate rows with the same second.
    penalty = np.where(np.diff(seconds).T == 0, -np.inf, 0)
    left_gain = penalty + cum_sum[:-1].astype(float) ** 2 / cum_weight[:-1]
    right_gain = penalty + (cum_sum[-1] - cum_sum[:-1]).astype(float) ** 2 / (
        cum_weight[-1] - cum_weight[:-1]
    )
    first, second = np.triu_indices(len(left_gain), 1)
    middle_gain = (cum_sum[second] - cum_sum[first]).astype(float) ** 2 / (
        cum_weight[second] - cum_weight[first]
    )
    gains = left_gain[first] + middle_gain + right_gain[second]
    best = gains.argmax(axis=0)
    group_idx = np.arange(len(groups))
    is_unambiguous = (gains >= gains[best, group_idx] * _NEAR_TIE).sum(axis=0) == 1
    is_unambiguous &= np.count_nonzero(np.diff(seconds // 60), axis=1) >= 2
    splits = zip(
        seconds[group_idx, first[best] + 1].tolist(),
        seconds[group_idx, second[best] + 1].tolist(),
    )
    return [
        (*split, False) if unambiguous else None
        for split, unambiguous in zip(splits, is_unambiguous)
    ]
