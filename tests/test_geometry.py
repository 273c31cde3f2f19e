"""Test single-task and distributed movement, nearest-place and clustering results against brute force or each other."""

import numpy as np
import pytest

from lendprint.operators.clustering import cluster_locations, location_class
from lendprint.operators.movement import approx_movement_stats, movement_stats
from lendprint.operators.nearest import find_nearest_place
from lendprint.operators.skew import HeavyKeys
from lendprint.session import MAX_BROADCAST_ROWS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    collect_rows,
    settings,
)

_rng = np.random.default_rng(2)
SHAPES = {
    name: np.unique(np.rint(points).astype(np.int64), axis=0)
    for name, points in {
        "dense_town": _rng.normal(0, 25, (4000, 2)),
        "two_towns_and_outlier": [
            *_rng.normal(900, 9, (900, 2)),
            *_rng.normal(700, 40, (900, 2)),
            (-1000, 3),
        ],
        "road": [(step, -2 * step) for step in range(-300, 300)],
        "three": [(0, 0), (3, 4), (6, 8)],
        "two": [(0, 0), (5, 1)],
        "one": [(5, 5)],
    }.items()
}


def _make_points_df(spark, shapes):
    rows = [
        (name, int(x), int(y), int(x * y) % 3)
        for name, points in shapes.items()
        for x, y in points
    ]
    return make_df(
        spark,
        rows,
        {
            "shape": "string",
            "lat_e3": "bigint",
            "lon_e3": "bigint",
            "n_events": "bigint",
        },
    )


def _assert_movement(result_df, tolerance, shapes=SHAPES):
    actual = collect_by_key(result_df, "shape")
    assert actual.keys() == shapes.keys()
    for name, points in shapes.items():
        pairwise_distances = np.hypot(*(points[:, None] - points).T) / 1000
        total = pairwise_distances.sum() / 2
        expected = {
            "n_points": len(points),
            "max_movement": pairwise_distances.max(),
            "average_movement": total / max(len(points) * (len(points) - 1) / 2, 1),
            "total_movement": total,
        }
        assert {column: actual[name][column] for column in expected} == pytest.approx(
            expected, rel=tolerance, abs=0
        )


@pytest.mark.parametrize("max_points", [10_000, 2], ids=["directly", "by_tiles"])
def test_movement_matches_brute_force(spark, max_points):
    points = _make_points_df(spark, SHAPES)
    _assert_movement(
        movement_stats(points, "shape", HeavyKeys.find(points, ["shape"], max_points)),
        1e-12,
    )


def test_tiled_movement_handles_dense_cluster_with_distant_outlier(spark):
    shapes = {
        "town_and_origin": np.vstack(
            [SHAPES["dense_town"][::3] + (25_000, 85_000), (0, 0)]
        )
    }
    points = _make_points_df(spark, shapes)
    _assert_movement(
        movement_stats(points, "shape", HeavyKeys.find(points, ["shape"], 2)),
        1e-12,
        shapes,
    )


@pytest.mark.parametrize("max_points", [10_000, 2], ids=["light", "heavy"])
def test_approx_movement_is_within_error_bound(spark, max_points):
    points = _make_points_df(spark, SHAPES)
    _assert_movement(
        approx_movement_stats(
            points, "shape", HeavyKeys.find(points, ["shape"], max_points)
        ),
        0.013,
    )


def test_distributed_clustering_matches_single_task(spark, new_scratch_tables):
    points = _make_points_df(
        spark,
        {name: points[:: len(points) // 40 + 1] for name, points in SHAPES.items()},
    )

    def classify_points(heavy_keys):
        labelled_df = points.join(
            cluster_locations(points, "shape", heavy_keys), "shape"
        )
        return collect_rows(
            labelled_df.selectExpr(
                *points.columns, f"{location_class()} AS location_class"
            )
        )

    assert_same_rows(
        classify_points(HeavyKeys.find(points, ["shape"], 1)),
        classify_points(HeavyKeys()),
    )
    assert "centers" not in new_scratch_tables()


@pytest.mark.parametrize("max_broadcast", [1000, 3], ids=["broadcast", "by_cells"])
def test_nearest_place_is_exact_at_any_distance(spark, max_broadcast):
    rng = np.random.default_rng(3)
    places = [
        (place_id, *map(int, rng.integers(-20, 20, 2) * 2))
        for place_id in range(200, 0, -1)
    ]
    points = {
        (-900, 1000),
        *(tuple(map(int, point)) for point in rng.integers(-60, 60, (500, 2))),
    }
    point_schema = {"lat_e4": "bigint", "lon_e4": "bigint"}
    with settings(spark, {MAX_BROADCAST_ROWS: max_broadcast}):
        places_df = make_df(spark, places, {"place_id": "bigint", **point_schema})
        result_df = find_nearest_place(make_df(spark, points, point_schema), places_df)
    expected = [
        {
            "lat_e4": x,
            "lon_e4": y,
            "place_id": min(
                places, key=lambda p: ((p[1] - x) ** 2 + (p[2] - y) ** 2, p[0])
            )[0],
        }
        for x, y in points
    ]
    assert_same_rows(collect_rows(result_df), expected)
