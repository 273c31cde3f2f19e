"""Test the single-task kernels against brute-force implementations."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendprint.kernels import clustering, distances, graph

examples = settings(deadline=None, database=None, derandomize=True, max_examples=150)
grid_points = st.lists(
    st.tuples(st.integers(-9, 9), st.integers(-9, 9)),
    min_size=1,
    max_size=90,
    unique=True,
)


def _cuts_by_brute_force(values, weights):
    def weighted_sse(start, stop):
        segment = list(zip(values[start:stop], weights[start:stop]))
        mean = Fraction(
            sum(value * weight for value, weight in segment), sum(weights[start:stop])
        )
        return sum(weight * (value - mean) ** 2 for value, weight in segment)

    splits = combinations(range(1, len(values)), 2)
    first, second = min(
        splits,
        key=lambda cuts: weighted_sse(0, cuts[0])
        + weighted_sse(*cuts)
        + weighted_sse(cuts[1], len(values)),
    )
    return values[first], values[second]


@examples
@given(
    st.dictionaries(
        st.integers(0, 15) | st.integers(0, 86399),
        st.sampled_from([1, 1, 2, 10**9]),
        min_size=3,
    )
)
@pytest.mark.parametrize("scored_at_once", [1, 8192])
def test_finds_earliest_optimal_splits(scored_at_once, counts):
    values, weights = zip(*sorted(counts.items()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(clustering, "_SCORED_AT_ONCE", scored_at_once)
        assert clustering.find_optimal_splits(
            np.array(values), np.array(weights)
        ) == _cuts_by_brute_force(values, weights)


def test_uniform_day_splits_into_thirds():
    assert clustering.split_day(
        np.column_stack([np.arange(86400), np.ones(86400, int)])
    ) == (28800, 57600, False)


def test_skips_clustering_with_fewer_than_three_distinct_minutes():
    assert clustering.split_day(np.array([[61, 1], [80, 1], [119, 1]])) == (
        86400,
        86400,
        False,
    )
    assert clustering.split_day(np.array([[0, 1], [59, 1], [130, 2]])) == (
        120,
        86400,
        False,
    )
    assert clustering.split_day(np.array([[0, 1], [130, 1], [130, 1]])) == (
        120,
        86400,
        True,
    )


@examples
@given(grid_points, st.randoms(use_true_random=False))
def test_three_means_converges_regardless_of_row_order(points, rng):
    rows = [(x, y, rng.randrange(3)) for x, y in points]
    model = clustering.three_means(np.array(rows))
    assert clustering.three_means(np.array(rng.sample(rows, len(rows)))) == model

    centers = [model[start : start + 3] for start in (0, 3, 6)]
    clusters = {}
    for x, y, n_events in rows:
        nearest = min(
            centers, key=lambda center: (x - center[0]) ** 2 + (y - center[1]) ** 2
        )
        clusters.setdefault(nearest[2], []).append((x, y, n_events))
    ranked = sorted(
        clusters,
        key=lambda label: (
            -sum(row[2] for row in clusters[label]),
            min(clusters[label]),
        ),
    )
    assert ranked == list(range(min(3, len(rows))))
    means = {label: np.mean(members, axis=0)[:2] for label, members in clusters.items()}
    for label, members in clusters.items():
        for row in members:
            assert (
                math.dist(row[:2], means[label])
                <= min(math.dist(row[:2], mean) for mean in means.values()) + 1e-9
            )


@pytest.mark.parametrize("spread", [3, 200, 86400])
def test_batched_fit_matches_per_group_fit(spread):
    rng = np.random.default_rng(spread)
    group_sizes = [*rng.integers(1, 30, 400), 128, 129, 300]
    places = [
        np.unique(rng.integers(-spread, spread, (n, 2)), axis=0) for n in group_sizes
    ]
    places = [
        rng.permutation(np.column_stack([group, rng.integers(0, 3, len(group))]))
        for group in places
    ]
    seconds = [
        rng.integers(0, spread, n) * (50 if spread == 3 else 1) for n in group_sizes
    ] + [np.arange(8) * 60]
    times = [
        np.column_stack([group, rng.choice([1, 1, 1, 2, 10**9], len(group))])
        for group in seconds
    ]
    times += [np.column_stack([group, np.ones_like(group)]) for group in seconds]
    assert clustering.three_means_of_each(places) == [
        clustering.three_means(group) for group in places
    ]
    assert clustering.split_day_of_each(times) == [
        clustering.split_day(group) for group in times
    ]
    assert clustering.three_means_of_each([]) == clustering.split_day_of_each([]) == []


def test_small_groups_without_ties_skip_per_group_fallback(monkeypatch):
    monkeypatch.delattr(clustering, "three_means")
    monkeypatch.delattr(clustering, "split_day")
    places = np.array([[0, 0, 1], [2, 0, 1], [50, 0, 5], [90, 0, 3]])
    assert (
        clustering.three_means_of_each([places] * 2)
        == [(1, 0, 2, 90, 0, 1, 50, 0, 0)] * 2
    )
    times = np.array([[9000, 1], [0, 1], [70, 1], [4000, 1], [4000, 1]])
    assert clustering.split_day_of_each([times] * 2) == [(4000, 9000, False)] * 2


@examples
@given(grid_points)
def test_distance_stats_and_hull_diameter_match_brute_force(points):
    pairwise_distances = [math.dist(*pair) for pair in combinations(points, 2)] or [0]
    assert distances.distance_stats(np.array(points)) == pytest.approx(
        (max(pairwise_distances), sum(pairwise_distances))
    )
    assert distances.distance_stats(distances.convex_hull(np.array(points)))[
        0
    ] == pytest.approx(max(pairwise_distances))


def test_nearest_neighbor_breaks_ties_by_lowest_index():
    rng = np.random.default_rng(0)
    points = rng.integers(-60, 60, (3000, 2)).astype(float)
    places = rng.integers(0, 40, (300, 2)).astype(float)
    expected = ((points[:, None] - places) ** 2).sum(axis=2).argmin(axis=1)
    assert (distances.find_nearest_indices(points, places) == expected).all()


def test_links_nodes_to_component_root_with_lowest_priority_value():
    left = np.array([1, 2, 3, 8])
    right = np.array([2, 3, 4, 9])
    priorities = np.array([0, 5, 6, -1, 7, 0, 0, 0, 3, 2])
    nodes, roots = graph.link_to_roots(left, right, priorities[left], priorities[right])
    assert dict(zip(nodes, roots)) == {1: 3, 2: 3, 4: 3, 8: 9}
