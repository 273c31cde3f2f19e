"""Maximum, mean and total pairwise distance between each key's distinct points.

Point pairs are never materialized as rows. Distances are Euclidean, in degrees, and independent of event order.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from lendprint.functions.geo import PLACE_UNITS_PER_DEGREE
from lendprint.kernels.distances import (
    TILE_COLUMNS,
    condense_tile,
    convex_hull,
    distance_stats,
    tile_distance_sum,
)
from lendprint.operators.frames import aggregate, project, union_all, with_columns
from lendprint.operators.ordered import group_sum, row_number, scan_groups
from lendprint.operators.per_group import reduce_groups
from lendprint.operators.skew import HeavyKeys
from lendprint.scratch import materialize

_POINT_COLUMNS = ["lat_e3", "lon_e3"]
_DISTANCE_SCHEMA = {"largest": "double", "total": "double"}
# The finest cells are 2 ** 4 grid units wide, so a tile at that level holds at most 1,024 distinct points.
_CELL_BITS = 4
# With this many nodes per axis, the interpolation error is within the rounding error of naively summing doubles.
_INTERPOLATION_ORDER = 16
# Offsets to the tile itself and half of its neighbors, so that each tile pair is counted once.
_NEIGHBOR_STEPS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
# Eight directions keep every estimate within 1.3% of the true value.
_NUM_DIRECTIONS = 8


def movement_stats(points: DataFrame, key: str, heavy_keys: HeavyKeys) -> DataFrame:
    """Compute ``n_points`` and the ``max_``, ``average_`` and ``total_movement`` of each key's distinct points.

    Each light key is computed directly in a single task. ``heavy_keys`` are partitioned into map tiles, which makes
    the cost linear rather than quadratic in the number of points.
    """
    if not heavy_keys:
        distances = reduce_groups(
            points,
            key,
            _POINT_COLUMNS,
            distance_stats,
            _DISTANCE_SCHEMA,
            {"n_points": "count(*)"},
        )
        return _convert_to_degrees(distances, key)
    light_df, heavy_df = heavy_keys.split(points)
    heavy_stats = _convert_to_degrees(
        _distances_by_tiles(heavy_df, key, heavy_keys.tasks), key
    )
    return movement_stats(light_df, key, HeavyKeys()).unionByName(heavy_stats)


def approx_movement_stats(
    points: DataFrame, key: str, heavy_keys: HeavyKeys
) -> DataFrame:
    """Approximate ``movement_stats`` to within 1.3% for any input by sorting projected points.

    A distance equals pi/2 times the mean length of its projections onto all directions. Along one direction, the
    pairwise sum can be computed from the points' ranks.
    """
    angles = [
        math.pi * direction / _NUM_DIRECTIONS for direction in range(_NUM_DIRECTIONS)
    ]
    projections = ", ".join(
        f"lat_e3 * {math.cos(angle)!r}D + lon_e3 * {math.sin(angle)!r}D"
        for angle in angles
    )
    ranked = scan_groups(
        points.selectExpr(
            key, f"posexplode(array({projections})) AS (direction, position)"
        ),
        [key, "direction"],
        ["position"],
        heavy_keys,
        {"place": row_number(), "n_points": group_sum("1")},
    )
    direction_stats = aggregate(
        ranked,
        [key, "direction", "n_points"],
        {
            "width": "max(position) - min(position)",
            "total": "sum((2 * place - n_points - 1) * position)",
        },
    )
    # The widest projection can be as low as cos(angle step / 2) times the true maximum; this factor centers the error.
    correction = 2 / (1 + math.cos(angles[1] / 2))
    estimates = {
        "largest": f"max(width) * {correction!r}D",
        "total": "avg(total) * pi() / 2",
    }
    return _convert_to_degrees(
        aggregate(direction_stats, [key, "n_points"], estimates), key
    )


def _convert_to_degrees(distances: DataFrame, key: str) -> DataFrame:
    return project(
        distances,
        [key, "n_points"],
        {
            "max_movement": f"largest / {PLACE_UNITS_PER_DEGREE}",
            "average_movement": f"total / {PLACE_UNITS_PER_DEGREE} / greatest(n_points / 2 * (n_points - 1), 1)",
            "total_movement": f"total / {PLACE_UNITS_PER_DEGREE}",
        },
    )


def _distances_by_tiles(points: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Compute distance statistics on a tile pyramid with the fast multipole method (Greengard and Rokhlin, 1987).

    Each point pair is counted exactly once, at the finest level where its tiles coincide or are adjacent. A tile has
    a bounded row count and is joined only to its neighbors. The two farthest points are convex hull vertices.
    """
    cell_width = 2**_CELL_BITS
    cell_exprs = ", ".join(
        f"shiftright({axis}, {_CELL_BITS}) & 1" for axis in _POINT_COLUMNS
    )
    offset_exprs = ", ".join(
        f"pmod({axis}, {cell_width}) / {cell_width}" for axis in _POINT_COLUMNS
    )
    tile_rows = project(
        points,
        [key],
        {
            "tile_x": f"shiftright(lat_e3, {_CELL_BITS + 1})",
            "tile_y": f"shiftright(lon_e3, {_CELL_BITS + 1})",
            "content": f"array({cell_exprs}, {offset_exprs}, 1D)",
            "hull": "array(lat_e3, lon_e3)",
        },
    )
    levels = [_aggregate_tiles(tile_rows, key, num_partitions)]
    extent_expr = "greatest(max(tile_x) - min(tile_x), max(tile_y) - min(tile_y))"
    max_extent = (
        aggregate(levels[0], [key], {"extent": extent_expr})
        .selectExpr("coalesce(max(extent), 0)")
        .first()[0]
    )
    for _ in range(max(max_extent - 1, 0).bit_length()):
        levels.append(
            _aggregate_tiles(_coarsen_tiles(levels[-1], key), key, num_partitions)
        )

    tiles = union_all(
        with_columns(level.drop("hull"), {"level": str(index)})
        for index, level in enumerate(levels)
    )
    pair_distances = _neighbor_distances(tiles, key, num_partitions)
    totals = aggregate(
        pair_distances, [key], {"total": f"sum(cells * {cell_width} * pow(2, level))"}
    )
    hull_vertices = _coarsen_tiles(levels[-1], key).selectExpr(
        key,
        "inline(transform(sequence(0, size(hull) - 2, 2), i -> struct(hull[i] AS lat_e3, hull[i + 1] AS lon_e3)))",
    )
    max_distances = reduce_groups(
        hull_vertices, key, _POINT_COLUMNS, distance_stats, _DISTANCE_SCHEMA
    ).drop("total")
    return (
        aggregate(points, [key], {"n_points": "count(*)"})
        .join(max_distances, key)
        .join(totals, key)
    )


def _aggregate_tiles(tile_rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    tile_keys = [key, "tile_x", "tile_y"]
    repartitioned = tile_rows.repartition(num_partitions, *tile_keys)
    agg_exprs = {
        "content": "flatten(collect_list(content))",
        "hull": "flatten(collect_list(hull))",
    }
    return materialize(aggregate(repartitioned, tile_keys, agg_exprs), "tiles")


def _coarsen_tiles(tiles: DataFrame, key: str) -> DataFrame:
    @pandas_udf("content array<double>, hull array<bigint>")
    def condense(
        content: pd.Series, hull: pd.Series, x: pd.Series, y: pd.Series
    ) -> pd.DataFrame:
        cells = zip(content, x % 2, y % 2)
        return pd.DataFrame(
            {
                "content": [
                    condense_tile(
                        rows.reshape(-1, TILE_COLUMNS), *cell, _INTERPOLATION_ORDER
                    ).ravel()
                    for rows, *cell in cells
                ],
                "hull": [
                    convex_hull(vertices.reshape(-1, 2)).ravel() for vertices in hull
                ],
            }
        )

    condensed = tiles.withColumn(
        "cell", condense("content", "hull", "tile_x", "tile_y")
    )
    return condensed.selectExpr(
        key,
        "shiftright(tile_x, 1) AS tile_x",
        "shiftright(tile_y, 1) AS tile_y",
        "cell.*",
    )


def _neighbor_distances(tiles: DataFrame, key: str, num_partitions: int) -> DataFrame:
    @pandas_udf("double")
    def sum_distances(pairs: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [
                tile_distance_sum(
                    tile.reshape(-1, TILE_COLUMNS),
                    neighbor.reshape(-1, TILE_COLUMNS),
                    x,
                    y,
                    level == 0,
                )
                for tile, neighbor, x, y, level in pairs.itertuples(index=False)
            ],
            dtype=float,
        )

    join_keys = [key, "level", "tile_x", "tile_y"]
    offsets = ", ".join(
        f"struct({x} AS step_x, {y} AS step_y)" for x, y in _NEIGHBOR_STEPS
    )
    shifted_tiles = with_columns(
        tiles.selectExpr("*", f"inline(array({offsets}))"),
        {"tile_x": "tile_x + step_x", "tile_y": "tile_y + step_y"},
    ).repartition(num_partitions, *join_keys)
    pairs = shifted_tiles.join(
        project(tiles, join_keys, {"other": "content"}).hint("merge"), join_keys
    )
    return pairs.withColumn(
        "cells", sum_distances(expr("struct(content, other, step_x, step_y, level)"))
    )
