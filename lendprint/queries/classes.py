"""Queries for per-user location and timing classes and the features aggregated by class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendprint.features import classes
from lendprint.features.classes import SENSOR_COLUMNS
from lendprint.features.places import PLACE_KEY, user_places
from lendprint.features.telemetry import Telemetry
from lendprint.operators.frames import join_blocks, project
from lendprint.queries.inputs import load_telemetry
from lendprint.reports import features as reports


def location_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each user's distinct places into up to three location classes."""
    return classes.location_classes(load_telemetry(spark, data_dir, PLACE_KEY))


def timing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimally cluster each user's distinct second-of-day values into up to three timing classes."""
    return classes.timing_classes(load_telemetry(spark, data_dir, ["second_of_day"]))


def location_class_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid and radius per user and location class."""
    return reports.location_class_centers(location_classes(spark, data_dir))


def timing_class_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-of-day range per user and timing class."""
    return reports.timing_class_ranges(timing_classes(spark, data_dir))


def classified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained events with their timing class, plus place and location class for devices with coordinates."""
    telemetry = load_telemetry(spark, data_dir, ["second_of_day", *PLACE_KEY])
    events = classes.classify_events(
        telemetry, [], classes.fit_timing_models(telemetry), _location_models(telemetry)
    )
    return project(
        events,
        [
            "event_id",
            "user_id",
            *PLACE_KEY,
            "second_of_day",
            "timing_class",
            "location_class",
        ],
    )


def location_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events by location class and compute session durations."""
    return _location_sessions(
        load_telemetry(spark, data_dir, ["updated_at", *PLACE_KEY])
    )


def dwell_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time (the median of distinct session durations) per user and location class."""
    telemetry = load_telemetry(spark, data_dir, ["updated_at", *PLACE_KEY])
    dwell_times = classes.compute_dwell_time_features(
        _location_sessions(telemetry), telemetry.heavy_users
    )
    return join_blocks(telemetry.users, [dwell_times], "user_id").fillna(0)


def location_class_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count and median battery, speed and altitude per user and location class."""
    telemetry = load_telemetry(spark, data_dir, [*SENSOR_COLUMNS, *PLACE_KEY])
    events = classes.classify_events(
        telemetry, SENSOR_COLUMNS, location=_location_models(telemetry)
    )
    return classes.compute_median_features(
        events, [classes.LOCATION_CLASS_BLOCK], telemetry.heavy_users
    )


def timing_class_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count and median battery, speed and altitude per user and timing class."""
    telemetry = load_telemetry(spark, data_dir, [*SENSOR_COLUMNS, "second_of_day"])
    events = classes.classify_events(
        telemetry, SENSOR_COLUMNS, timing=classes.fit_timing_models(telemetry)
    )
    return classes.compute_median_features(
        events, [classes.TIMING_CLASS_BLOCK], telemetry.heavy_users
    )


def battery_grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's median battery level over the 3x3 grid of location and timing classes."""
    telemetry = load_telemetry(
        spark, data_dir, ["battery", "second_of_day", *PLACE_KEY]
    )
    models = classes.fit_timing_models(telemetry), _location_models(telemetry)
    events = classes.classify_events(telemetry, ["battery"], *models)
    return classes.compute_median_features(
        events, [classes.BATTERY_GRID_BLOCK], telemetry.heavy_users
    )


def _location_models(telemetry: Telemetry) -> DataFrame:
    return classes.location_models(telemetry, user_places(telemetry))


def _location_sessions(telemetry: Telemetry) -> DataFrame:
    events = classes.classify_events(
        telemetry, ["updated_at"], location=_location_models(telemetry)
    )
    return classes.sessionize_by_location(events, telemetry.heavy_users)
