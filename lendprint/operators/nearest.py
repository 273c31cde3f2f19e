"""Exact nearest-neighbor search from points to places, with no distance limit."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from lendprint.kernels.distances import find_nearest_indices
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.skew import HeavyKeys, skew_join, with_group_totals
from lendprint.scratch import materialize, materialize_result, release
from lendprint.session import MAX_BROADCAST_ROWS

_POINT_COLUMNS = ["lat_e4", "lon_e4"]
_CELL_COLUMNS = ["cell_x", "cell_y"]
# Each refinement step splits a cell into 2 ** _BITS_PER_STEP subcells per axis.
_BITS_PER_STEP = 2
_SUBCELLS_PER_AXIS = 2**_BITS_PER_STEP


def find_nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """Add the nearest ``place_id`` by grid distance to distinct ``(lat_e4, lon_e4)`` points.

    Ties go to the smallest id. A small places table is broadcast; a large one is joined on successively finer cells.
    """
    spark = points.sparkSession
    unique_places = aggregate(places, _POINT_COLUMNS, {"place_id": "min(place_id)"})
    max_broadcast_rows = MAX_BROADCAST_ROWS.of(spark)
    collected = (
        unique_places.limit(max_broadcast_rows + 1).toArrow().sort_by("place_id")
    )
    if collected.num_rows == 0:
        return with_columns(points, {"place_id": "bigint(NULL)"})
    if collected.num_rows > max_broadcast_rows:
        return _find_nearest_by_cells(materialize(points, "points"), unique_places)
    broadcast_places = spark.sparkContext.broadcast(
        (
            np.column_stack([collected[axis] for axis in _POINT_COLUMNS]).astype(float),
            collected["place_id"].to_numpy(),
        )
    )

    @pandas_udf("bigint")
    def nearest_id(lat: pd.Series, lon: pd.Series) -> pd.Series:
        coordinates, ids = broadcast_places.value
        return pd.Series(
            ids[
                find_nearest_indices(
                    np.column_stack([lat, lon]).astype(float), coordinates
                )
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for the null check of a later join on place_id.
    return points.withColumn(
        "place_id", nearest_id.asNondeterministic()(*_POINT_COLUMNS)
    )


def _find_nearest_by_cells(points: DataFrame, places: DataFrame) -> DataFrame:
    """Find each point's nearest place by pruning candidates over successively finer cells.

    A candidate is pruned when its minimum distance to the cell exceeds another candidate's maximum distance.
    """
    max_magnitude = points.selectExpr(
        "coalesce(max(greatest(lat_e4, ~lat_e4, lon_e4, ~lon_e4)), 0)"
    ).first()[0]
    max_bits = -(-max_magnitude.bit_length() // _BITS_PER_STEP) * _BITS_PER_STEP
    # At the coarsest level, the four cells around the origin contain every point.
    candidates = places
    subcell_exprs = dict.fromkeys(_CELL_COLUMNS, "array(-1L, 0L)")
    for bits in range(max_bits, -1, -_BITS_PER_STEP):
        refined = materialize_result(
            points.sparkSession,
            partial(_refine_candidates, points, candidates, subcell_exprs, bits),
            "candidates",
        )
        release(candidates)
        candidates = refined
        subcell_exprs = {
            cell: f"sequence({cell} * {_SUBCELLS_PER_AXIS}, {cell} * {_SUBCELLS_PER_AXIS} + {_SUBCELLS_PER_AXIS - 1})"
            for cell in _CELL_COLUMNS
        }
    return points.join(
        aggregate(candidates, _CELL_COLUMNS, {"place_id": "min(place_id)"}).toDF(
            *_POINT_COLUMNS, "place_id"
        ),
        _POINT_COLUMNS,
    )


def _refine_candidates(
    points: DataFrame, candidates: DataFrame, parts: Mapping[str, str], bits: int
) -> DataFrame:
    """Explode candidates into the ``2 ** bits`` wide subcells in ``parts``, drop empty cells and prune by distance."""
    cell_exprs = {
        cell: f"shiftright({axis}, {min(bits, 63)})"
        for cell, axis in zip(_CELL_COLUMNS, _POINT_COLUMNS)
    }
    for cell in _CELL_COLUMNS:
        candidates = with_columns(candidates, {cell: f"explode({parts[cell]})"})
    heavy_keys = HeavyKeys.find(candidates, _CELL_COLUMNS)
    occupied = skew_join(
        candidates,
        project(points, [], cell_exprs).distinct(),
        _CELL_COLUMNS,
        heavy_keys,
        "place_id",
        "left_semi",
    )
    with_bounds = with_columns(occupied, _distance_bounds(bits))
    with_bounds = with_group_totals(
        with_bounds, _CELL_COLUMNS, {"best": "min(at_most)"}, heavy_keys, "place_id"
    )
    return project(
        with_bounds.where("at_least <= best"),
        [*_POINT_COLUMNS, "place_id", *_CELL_COLUMNS],
    )


def _distance_bounds(bits: int) -> dict[str, str]:
    lower_terms, upper_terms = [], []
    for cell, axis in zip(_CELL_COLUMNS, _POINT_COLUMNS):
        low_edge_offset = f"({axis} - {cell} * {2**bits}D)"
        high_edge_offset = f"({2**bits - 1}D - {low_edge_offset})"
        lower_terms.append(f"pow(least({low_edge_offset}, {high_edge_offset}, 0), 2)")
        upper_terms.append(f"pow(greatest({low_edge_offset}, {high_edge_offset}), 2)")
    return {"at_least": " + ".join(lower_terms), "at_most": " + ".join(upper_terms)}
