"""Cluster each user's events into three location classes and three timing classes, and compute per-class features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from lendprint import layout
from lendprint.features.places import PLACE_KEY, user_places
from lendprint.features.telemetry import EDGE_KEY, Telemetry
from lendprint.operators.clustering import (
    cluster_locations,
    cluster_timings,
    location_class,
    timing_class,
)
from lendprint.operators.frames import aggregate, project
from lendprint.operators.medians import group_medians
from lendprint.operators.sessions import sessionize
from lendprint.operators.skew import HeavyKeys, skew_join
from lendprint.vocabulary import CLASSES

SENSOR_COLUMNS = ("battery", "speed", "altitude")


@dataclass(frozen=True)
class MedianFeatureBlock:
    """Per-user ``features`` computed from ``medians`` and ``counts`` over the user's events."""

    medians: Mapping[str, str]
    counts: Mapping[str, str]
    features: Mapping[str, str]


def _build_class_block(kind: str) -> MedianFeatureBlock:
    """Define the event count and median battery, speed and altitude per class; 0 for a class without readings."""
    counts = {
        f"entries_{kind}_class_{class_id}": f"count_if({kind}_class = {class_id})"
        for class_id in CLASSES
    }
    medians = {
        f"{sensor}_{kind}_class_{class_id}": f"IF({kind}_class = {class_id}, {sensor}, NULL)"
        for sensor, class_id in product(SENSOR_COLUMNS, CLASSES)
    }
    return MedianFeatureBlock(
        medians, counts, {name: f"coalesce({name}, 0)" for name in (*counts, *medians)}
    )


def _build_battery_grid_block() -> MedianFeatureBlock:
    """Define the median battery per (location, timing) class pair; null if both classes occur but never together."""
    medians = {}
    counts = {**LOCATION_CLASS_BLOCK.counts, **TIMING_CLASS_BLOCK.counts}
    features = {}
    for name, (location, timing) in zip(layout.BATTERY_GRID, product(CLASSES, CLASSES)):
        in_cell = f"location_class = {location} AND timing_class = {timing}"
        disjoint = f"{name}_events = 0 AND entries_location_class_{location} > 0 AND entries_timing_class_{timing} > 0"
        medians[name] = f"IF({in_cell}, battery, NULL)"
        counts[f"{name}_events"] = f"count_if({in_cell})"
        features[name] = f"IF({disjoint}, NULL, coalesce({name}, 0))"
    return MedianFeatureBlock(medians, counts, features)


LOCATION_CLASS_BLOCK = _build_class_block("location")
TIMING_CLASS_BLOCK = _build_class_block("timing")
BATTERY_GRID_BLOCK = _build_battery_grid_block()


def compute_median_features(
    events: DataFrame, blocks: Iterable[MedianFeatureBlock], heavy_users: HeavyKeys
) -> DataFrame:
    """Compute the features of several blocks with a single shuffle of the events."""
    medians, counts, features = {}, {}, {}
    for block in blocks:
        medians |= block.medians
        counts |= block.counts
        features |= block.features
    return project(
        group_medians(events, ["user_id"], medians, heavy_users, counts),
        ["user_id"],
        features,
    )


def location_models(telemetry: Telemetry, places: DataFrame) -> DataFrame:
    """Fit each user's location classes. Only a heavy user can have too many places for a single task."""
    return cluster_locations(
        places, "user_id", telemetry.heavy_users and HeavyKeys.find(places, ["user_id"])
    )


def fit_timing_models(telemetry: Telemetry) -> DataFrame:
    """Fit each user's timing classes on their ``kept`` events."""
    return cluster_timings(
        _select_kept_event_seconds(telemetry), "user_id", telemetry.heavy_users
    )


def location_classes(telemetry: Telemetry) -> DataFrame:
    """Return each user's distinct places with their ``location_class``."""
    places = user_places(telemetry)
    joined = skew_join(
        places,
        location_models(telemetry, places),
        ["user_id"],
        telemetry.heavy_users,
        ", ".join(PLACE_KEY),
    )
    return project(joined, places.columns, {"location_class": location_class()})


def timing_classes(telemetry: Telemetry) -> DataFrame:
    """Return each user's distinct seconds of the day with their ``timing_class``."""
    seconds = aggregate(
        _select_kept_event_seconds(telemetry),
        ["user_id", "second_of_day"],
        {"n_events": "count(*)"},
    )
    return project(
        seconds.join(fit_timing_models(telemetry), "user_id"),
        seconds.columns,
        {"timing_class": timing_class()},
    )


def classify_events(
    telemetry: Telemetry,
    columns: Sequence[str],
    timing: DataFrame | None = None,
    location: DataFrame | None = None,
) -> DataFrame:
    """Return every ``kept`` event with its imputed ``columns`` and its classes under the given models, using one join.

    Events on a device that is not ``located`` get a null place and location class, even if they have coordinates.
    """
    models, input_cols, output_exprs = [], [], {}
    if location is not None:
        models.append(location)
        input_cols += PLACE_KEY
        output_exprs |= {col: f"IF(located, {col}, NULL)" for col in PLACE_KEY} | {
            "location_class": location_class()
        }
    if timing is not None:
        models.append(timing)
        input_cols.append("second_of_day")
        output_exprs |= {
            "second_of_day": "second_of_day",
            "timing_class": timing_class(),
        }
    with_models = telemetry.kept_with(models)
    return project(
        with_models.filled([*columns, *input_cols]),
        ["event_id", *EDGE_KEY, *columns],
        output_exprs,
    )


def sessionize_by_location(
    classified_events: DataFrame, heavy_users: HeavyKeys
) -> DataFrame:
    """Group each user's events into sessions within a single location class."""
    return sessionize(
        classified_events.filter("location_class IS NOT NULL"),
        ["location_class"],
        heavy_users,
    )


def compute_dwell_time_features(
    sessions: DataFrame, heavy_users: HeavyKeys
) -> DataFrame:
    """Compute the median of the distinct session durations per location class; 0 for a class with no sessions.

    Deduplicating durations prevents the many zero-length, single-request sessions from dominating the median.
    """
    duration_exprs = {
        name: f"IF(location_class = {class_id}, duration_minutes, NULL)"
        for name, class_id in zip(layout.DWELL_TIMES, CLASSES)
    }
    return group_medians(
        sessions, ["user_id"], duration_exprs, heavy_users, distinct=True
    ).fillna(0)


def _select_kept_event_seconds(telemetry: Telemetry) -> DataFrame:
    return telemetry.filled(["second_of_day"]).filter("kept")
