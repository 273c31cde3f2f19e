"""Summary statistics for the feature table and for each user's location and timing classes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.functions.geo import PLACE_UNITS_PER_DEGREE
from lendprint.functions.sql import literal
from lendprint.layout import NUMERIC_FEATURES
from lendprint.operators.frames import aggregate


def feature_profile(features: DataFrame) -> DataFrame:
    """Return each numeric feature's null count, zero count and value range, and flag uninformative constants."""
    aggregations = {
        "n_users": "count(*)",
        "n_null": "count_if(value IS NULL)",
        "n_zero": "count_if(value = 0)",
        "min_value": "min(value)",
        "mean_value": "avg(value)",
        "max_value": "max(value)",
        "is_constant": "min(value) <=> max(value)",
    }
    unpivoted = features.selectExpr(
        f"posexplode(array({', '.join(NUMERIC_FEATURES)})) AS (position, value)"
    )
    name_expr = f"array({', '.join(map(literal, NUMERIC_FEATURES))})[position]"
    return aggregate(unpivoted, ["position"], aggregations).selectExpr(
        f"{name_expr} AS feature", *aggregations
    )


def location_class_centers(location_classes: DataFrame) -> DataFrame:
    """Return the centroid of each user's location classes and the RMS distance of their places from it, in degrees."""
    aggregations = {
        "n_places": "count(*)",
        "n_events": "sum(n_events)",
        "latitude": f"avg(lat_e3) / {PLACE_UNITS_PER_DEGREE}",
        "longitude": f"avg(lon_e3) / {PLACE_UNITS_PER_DEGREE}",
        "radius": f"sqrt(var_pop(lat_e3) + var_pop(lon_e3)) / {PLACE_UNITS_PER_DEGREE}",
    }
    return aggregate(location_classes, ["user_id", "location_class"], aggregations)


def timing_class_ranges(timing_classes: DataFrame) -> DataFrame:
    """Return the earliest, mean and latest event time, as second of day, per user and timing class."""
    aggregations = {
        "n_events": "sum(n_events)",
        "first_second": "min(second_of_day)",
        "mean_second": "sum(n_events * second_of_day) / sum(n_events)",
        "last_second": "max(second_of_day)",
    }
    return aggregate(timing_classes, ["user_id", "timing_class"], aggregations)
