"""Feature table schema: names, types and column order of the 153 features."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lendprint.functions.values import WIDE_COUNT_TYPE
from lendprint.operators.frames import project, with_columns
from lendprint.vocabulary import (
    ADDRESS_KEYS,
    BRAND_BUCKETS,
    CARRIER_BUCKETS,
    CLASSES,
    DAY_PERIODS,
    PAGES,
)


def _format_names(template: str, values: Iterable) -> tuple[str, ...]:
    return tuple(template.format(value) for value in values)


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def _double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def class_columns(kind: str, *measures: str) -> tuple[str, ...]:
    """Return the per-class feature column names. ``kind`` is 'location' or 'timing'."""
    return tuple(
        f"{measure}_{kind}_class_{class_id}"
        for measure in measures
        for class_id in CLASSES
    )


PERIOD_BATTERY = _format_names("{}_Battery", DAY_PERIODS)
USER_PERIODS = _format_names("Associated_User_{}_Count", DAY_PERIODS)
DEVICE_PERIODS = _format_names("Associated_Device_{}_Count", DAY_PERIODS)
USER_BRANDS = (
    *_format_names("user_associated_brand_{}_count", BRAND_BUCKETS),
    "user_total_brands",
)
DEVICE_BRANDS = (
    *_format_names("associated_device_brand_{}_count", BRAND_BUCKETS),
    "associated_device_total_brands",
)
USER_CARRIERS = (
    *_format_names("user_carriers_{}", CARRIER_BUCKETS),
    "total_user_carriers",
)
DEVICE_CARRIERS = (
    *_format_names("associated_device_carriers_{}", CARRIER_BUCKETS),
    "associated_device_total_carriers",
)
USER_PAGES = (*_format_names("user_page_visit_{}", PAGES), "user_total_page_visits")
DEVICE_PAGES = (
    *_format_names("associated_device_page_visit_{}", PAGES),
    "associated_device_total_page_visits",
)
ADDRESS_FLAGS = _format_names("address_{}_specific", ADDRESS_KEYS)
BATTERY_GRID = tuple(
    f"battery_location_{location}_timing_{timing}"
    for location in CLASSES
    for timing in CLASSES
)
DWELL_TIMES = class_columns("location", "time_spent")
LOCATION_CLASS_FEATURES = class_columns(
    "location", "entries", "battery", "speed", "altitude"
)
TIMING_CLASS_FEATURES = class_columns(
    "timing", "entries", "battery", "speed", "altitude"
)

# Device-level counts summed over a user's events. These grow quadratically with the device's event count.
WEIGHTED_SUMS = (
    "associated_device_different_locations_visited",
    "associated_users",
    *DEVICE_PAGES,
    *DEVICE_PERIODS,
)

# Output table schema, in the column order that trained models expect.
FEATURE_TABLE = {
    **_bigint_columns("user_id"),
    **_double_columns(*sorted(PERIOD_BATTERY), "Phone_Build_Median"),
    **_bigint_columns("user_different_locations_visited"),
    **_double_columns("User_Max_Movement", "User_Average_Movement"),
    **_bigint_columns(
        *sorted(USER_PERIODS),
        "associated_devices",
        *USER_BRANDS,
        *USER_CARRIERS,
        "different_os_versions",
    ),
    **_double_columns("latest_os_version"),
    **_bigint_columns(
        "different_locales",
        *USER_PAGES,
        "associated_device_different_locations_visited",
    ),
    **_bigint_columns(
        *DEVICE_BRANDS, *DEVICE_CARRIERS, *DEVICE_PAGES, "associated_users"
    ),
    **_double_columns(
        "Associated_Device_Max_Movement", "Associated_Device_Average_Movement"
    ),
    **_bigint_columns(*sorted(DEVICE_PERIODS)),
    **_double_columns("Associated_Device_Total_Movement"),
    **_bigint_columns("Total_Entries"),
    **_double_columns("User_Total_Movement", *BATTERY_GRID),
    **_double_columns(
        *class_columns("location", "battery"), *class_columns("timing", "battery")
    ),
    **_bigint_columns(
        *class_columns("location", "entries"), *class_columns("timing", "entries")
    ),
    **_double_columns(*DWELL_TIMES),
    **_bigint_columns("total_timings", *ADDRESS_FLAGS),
    **_double_columns("memory_pct", "disk_pct", "pin_or_fingerprint_ratio"),
    "battery_state": "string",
    **_double_columns("speed", "altitude"),
    **_double_columns(
        *class_columns("location", "speed", "altitude"),
        *class_columns("timing", "speed", "altitude"),
    ),
} | dict.fromkeys(WEIGHTED_SUMS, WIDE_COUNT_TYPE)
FEATURES = tuple(FEATURE_TABLE)[1:]
NUMERIC_FEATURES = tuple(name for name in FEATURES if FEATURE_TABLE[name] != "string")

# Features that were always 0 in the legacy output. Models trained on that output have never seen another value.
LEGACY_ZERO_FEATURES = (
    "memory_pct",
    "user_associated_brand_Other_count",
    "associated_device_brand_Other_count",
    "Associated_Device_Total_Movement",
    *class_columns("timing", "speed", "altitude"),
    *_format_names(
        "associated_device_page_visit_{}",
        (
            "contacts",
            "notifications",
            "onboarding",
            "references",
            "referrer",
            "repayments",
            "service",
        ),
    ),
)

# Feature groups, each stored as one array column in the compact layout.
FEATURE_ARRAYS = {
    "address_features": ADDRESS_FLAGS,
    "activity_features": ("Total_Entries", "total_timings", *USER_PERIODS),
    "device_activity_features": DEVICE_PERIODS,
    "brand_features": (*USER_BRANDS, *DEVICE_BRANDS),
    "carrier_features": (*USER_CARRIERS, *DEVICE_CARRIERS),
    "page_features": (*USER_PAGES, *DEVICE_PAGES),
    "location_values": (*DWELL_TIMES, *LOCATION_CLASS_FEATURES, *BATTERY_GRID),
}


def zero_legacy_features(features: DataFrame) -> DataFrame:
    """Set ``LEGACY_ZERO_FEATURES`` to 0 for compatibility with models trained on the legacy output."""
    return with_columns(
        features,
        {name: f"CAST(0 AS {FEATURE_TABLE[name]})" for name in LEGACY_ZERO_FEATURES},
    )


def cast_sums_to_bigint(features: DataFrame) -> DataFrame:
    """Cast the ``WEIGHTED_SUMS`` columns to bigint. Overflow raises an error identifying the user and feature."""
    error_message = "concat('{0} of user ', user_id, ' does not fit 64 bits: ', {0})"
    cast_expr = f"IF({{0}} > {2**63 - 1}L, raise_error({error_message}), bigint({{0}}))"
    return with_columns(
        features,
        {
            name: cast_expr.format(name)
            for name in features.columns
            if name in WEIGHTED_SUMS
        },
    )


def pack_features(features: DataFrame) -> DataFrame:
    """Convert a flat feature table to the compact layout: bigint counts, scalars first, then one array per group."""
    packed_cols = {name for columns in FEATURE_ARRAYS.values() for name in columns}
    array_exprs = {
        name: f"array({', '.join(columns)})" for name, columns in FEATURE_ARRAYS.items()
    }
    return project(
        cast_sums_to_bigint(features),
        [name for name in features.columns if name not in packed_cols],
        array_exprs,
    )
