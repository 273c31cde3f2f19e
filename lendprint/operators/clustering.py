"""Per-key clustering models and the SQL expressions that apply them.

Each model is stored as one row per key, so labelling any number of events takes a single join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.functions.geo import squared_distance
from lendprint.kernels.clustering import split_day_of_each, three_means_of_each
from lendprint.operators.frames import aggregate, project, union_all, with_columns
from lendprint.operators.per_group import reduce_group_batches
from lendprint.operators.skew import HeavyKeys, skew_join
from lendprint.scratch import materialize, release
from lendprint.vocabulary import CLASSES

_CENTER_COLUMNS = [f"center_{axis}{center}" for center in CLASSES for axis in "xy"]
_LOCATION_MODEL_SCHEMA = {
    f"center_{field}{center}": sql_type
    for center in CLASSES
    for field, sql_type in (("x", "double"), ("y", "double"), ("class", "int"))
}
_TIMING_MODEL_SCHEMA = {
    "first_cut": "int",
    "second_cut": "int",
    "swap_first_classes": "boolean",
}


def cluster_locations(points: DataFrame, key: str, heavy_keys: HeavyKeys) -> DataFrame:
    """Fit k-means (k=3) to convergence on each key's distinct ``(lat_e3, lon_e3, n_events)`` rows.

    Each key is fitted in a single task, except for ``heavy_keys``, which run the same steps as Spark aggregations.
    """
    if not heavy_keys:
        return reduce_group_batches(
            points,
            key,
            ["lat_e3", "lon_e3", "n_events"],
            three_means_of_each,
            _LOCATION_MODEL_SCHEMA,
        )
    light_df, heavy_df = heavy_keys.split(points)
    return cluster_locations(light_df, key, HeavyKeys()).unionByName(
        _fit_distributed_kmeans(materialize(heavy_df, "points"), key, heavy_keys)
    )


def location_class(lat_e3: str = "lat_e3", lon_e3: str = "lon_e3") -> str:
    """Return SQL for a point's class in a row joined to its location model; null if the point or model is missing."""
    return _nearest_center_expr(lat_e3, lon_e3, "center_class{}")


def cluster_timings(events: DataFrame, key: str, heavy_keys: HeavyKeys) -> DataFrame:
    """Fit a timing model to the ``second_of_day`` of each key's events.

    Heavy keys are pre-aggregated by second, which leaves at most 86,400 rows per key.
    """
    seconds = project(events, [key, "second_of_day"], {"n_events": "1L"})
    if heavy_keys:
        light_df, heavy_df = heavy_keys.split(seconds)
        seconds = light_df.union(
            aggregate(heavy_df, [key, "second_of_day"], {"n_events": "count(*)"})
        )
    return reduce_group_batches(
        seconds,
        key,
        ["second_of_day", "n_events"],
        split_day_of_each,
        _TIMING_MODEL_SCHEMA,
    )


def timing_class(second_of_day: str = "second_of_day") -> str:
    """Return SQL for the class of ``second_of_day`` in a row joined to its timing model."""
    return f"IF({second_of_day} >= second_cut, 2, int(({second_of_day} >= first_cut) != swap_first_classes))"


def _center_distances(x: str, y: str) -> list[str]:
    return [
        squared_distance(x, y, f"center_x{center}", f"center_y{center}")
        for center in CLASSES
    ]


def _nearest_center_expr(x: str, y: str, result_template: str) -> str:
    dist0, dist1, dist2 = _center_distances(x, y)
    return f"""CASE
        WHEN {dist0} <= least({dist1}, {dist2}) THEN {result_template.format(0)}
        WHEN {dist1} <= {dist2} THEN {result_template.format(1)}
        WHEN {dist2} IS NOT NULL THEN {result_template.format(2)}
    END"""


def _fit_distributed_kmeans(
    points: DataFrame, key: str, heavy_keys: HeavyKeys
) -> DataFrame:
    """Run Lloyd's algorithm until each key's centers repeat a ``visited`` state, normally the most recent one."""
    init_exprs = {
        name: f"double(min(struct(lat_e3 AS x, lon_e3 AS y)).{name[-2]})"
        for name in _CENTER_COLUMNS
    }
    init_exprs["visited"] = "CAST(array() AS array<bigint>)"
    checkpoint = active_centers = materialize(
        aggregate(points, [key], init_exprs), "centers"
    )
    models = []
    while not active_centers.isEmpty():
        state = materialize(
            _lloyd_step(points, active_centers, key, heavy_keys), "centers"
        )
        release(checkpoint)
        if not state.filter("converged").isEmpty():
            models.append(
                materialize(
                    project(state.filter("converged"), [key, *_LOCATION_MODEL_SCHEMA]),
                    "location_models",
                )
            )
        active_centers = project(
            state.filter("NOT converged"),
            [key, "visited"],
            {name: f"next_{name}" for name in _CENTER_COLUMNS},
        )
        checkpoint = state
    release(checkpoint)
    return union_all(models or [cluster_locations(points, key, HeavyKeys())])


def _lloyd_step(
    points: DataFrame, centers: DataFrame, key: str, heavy_keys: HeavyKeys
) -> DataFrame:
    """Run one Lloyd iteration and return each key's current model, ``next_`` centers and ``converged`` flag.

    If a cluster is empty (``vacant``), only its center moves, to the farthest point. Otherwise every center moves to
    the mean of its points.
    """
    assigned = with_columns(
        skew_join(
            points,
            centers.drop("visited"),
            [key],
            heavy_keys,
            "lat_e3, lon_e3",
            "inner",
        ),
        {
            "center": _nearest_center_expr("lat_e3", "lon_e3", "{}"),
            "distance": f"least({', '.join(_center_distances('lat_e3', 'lon_e3'))})",
        },
    )
    clusters = aggregate(
        assigned,
        [key, "center"],
        {
            # Decimal sums are exact, so the means do not depend on row order.
            "x": "double(sum(CAST(lat_e3 AS decimal(28, 0)))) / count(*)",
            "y": "double(sum(CAST(lon_e3 AS decimal(28, 0)))) / count(*)",
            "standing": "struct(-sum(n_events), min(struct(lat_e3, lon_e3)))",
            "farthest": "min(struct(-distance AS nearness, lat_e3 AS x, lon_e3 AS y))",
        },
    )
    ranked = aggregate(
        clusters,
        [key],
        {
            "ranked": "sort_array(collect_list(struct(standing, center, x, y)))",
            "vacant": f"array_min(array_except(array{CLASSES}, collect_list(center)))",
            "farthest": "min(farthest)",
        },
    )
    state = with_columns(
        ranked.join(centers, key),
        {
            **{
                f"center_class{center}": f"int(array_position(ranked.center, {center})) - 1"
                for center in CLASSES
            },
            "visited": f"array_append(visited, xxhash64({', '.join(_CENTER_COLUMNS)}))",
        },
    )
    next_centers = {f"next_center_{axis}{center}": f"""CASE
            WHEN vacant IS NULL THEN get(ranked, center_class{center}).{axis}
            WHEN vacant = {center} THEN farthest.{axis}
            ELSE center_{axis}{center}
        END""" for center in CLASSES for axis in "xy"}
    converged = f"vacant IS NULL AND array_contains(visited, xxhash64({', '.join(next_centers)}))"
    too_few_points = "vacant IS NOT NULL AND farthest.nearness = 0"
    return with_columns(
        with_columns(state, next_centers),
        {"converged": f"({converged}) OR ({too_few_points})"},
    )
