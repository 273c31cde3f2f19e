"""Location and movement features for users and their devices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint import layout
from lendprint.features.telemetry import Telemetry
from lendprint.functions.sql import all_not_null, literal
from lendprint.functions.values import weighted_sum
from lendprint.operators.frames import aggregate, project
from lendprint.operators.medians import group_medians
from lendprint.operators.movement import movement_stats
from lendprint.operators.sessions import sessionize
from lendprint.operators.skew import HeavyKeys, skew_join
from lendprint.scratch import materialize
from lendprint.session import MAX_DIRECT_POINTS
from lendprint.sources.addresses import (
    POINT_COLUMNS,
    build_address_index,
    decode_addresses,
)
from lendprint.vocabulary import ADDRESS_KEYS

PLACE_KEY = ["lat_e3", "lon_e3"]
# A located device has a null place key only if all its coordinates overflow the grid.
_HAS_PLACE = f"located AND {all_not_null(*PLACE_KEY)}"

# 1 if the address contains the key, regardless of its value; 0 otherwise, including when there is no address.
ADDRESS_FLAG_EXPRS = {
    name: f"IF(array_contains(address_keys, {literal(key)}), 1L, 0L)"
    for name, key in zip(layout.ADDRESS_FLAGS, ADDRESS_KEYS)
}


def compute_modal_location(events: DataFrame) -> DataFrame:
    """Return each user's most frequent non-imputed point, their likely home. Ties go to the smallest coordinates."""
    counts = aggregate(
        events.filter(all_not_null("user_id", *POINT_COLUMNS)),
        ["user_id", *POINT_COLUMNS],
        {"n": "count(*)"},
    )
    modal = aggregate(
        counts,
        ["user_id"],
        {
            "modal": "min(struct(-n, lat_e4, lon_e4))",
            "n_at_point": "max(n)",
            "n_with_point": "sum(n)",
        },
    )
    return modal.selectExpr(
        "user_id", "modal.lat_e4", "modal.lon_e4", "n_at_point", "n_with_point"
    )


def lookup_address(df: DataFrame, address_index: DataFrame, salt_by: str) -> DataFrame:
    """Left join a materialized DataFrame to the address index on its coordinates. Unmatched rows get nulls.

    Devices without a GPS fix report (0, 0), so the join key can be heavily skewed.
    """
    return skew_join(
        df, address_index, POINT_COLUMNS, HeavyKeys.find(df, POINT_COLUMNS), salt_by
    )


def address_features(
    events: DataFrame, addresses: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Compute the seven address flags for ``users`` with a modal location, parsing only those locations' addresses."""
    homes = compute_modal_location(events)
    homes = materialize(
        homes if users is None else homes.join(users, "user_id", "left_semi"), "homes"
    )
    address_index = build_address_index(
        decode_addresses(addresses, project(homes, POINT_COLUMNS).distinct()),
        ["address_keys"],
    )
    return project(
        lookup_address(homes, address_index, "user_id"), ["user_id"], ADDRESS_FLAG_EXPRS
    )


def user_places(telemetry: Telemetry) -> DataFrame:
    """Materialize the distinct places of each user with a located device.

    Events with a null device contribute places but are excluded from ``n_events``.
    """
    place_counts = telemetry.counted(PLACE_KEY).filter(
        f"user_located AND {all_not_null(*PLACE_KEY)}"
    )
    aggregates = {"n_events": "sum(IF(device IS NULL, 0, n_events))"}
    return materialize(
        aggregate(place_counts, ["user_id", *PLACE_KEY], aggregates), "user_places"
    )


def compute_user_movement_features(places: DataFrame) -> DataFrame:
    """Compute each user's distinct place count and the maximum, average and total distance between places."""
    return _compute_movement(places, "user_id").toDF(
        "user_id",
        "user_different_locations_visited",
        "User_Max_Movement",
        "User_Average_Movement",
        "User_Total_Movement",
    )


def device_movement(telemetry: Telemetry) -> DataFrame:
    """Compute movement statistics for each located device over the events of all its users."""
    places = project(
        telemetry.counted(PLACE_KEY).filter(_HAS_PLACE), ["device", *PLACE_KEY]
    ).distinct()
    return _compute_movement(materialize(places, "device_places"), "device")


def compute_device_movement_features(telemetry: Telemetry) -> DataFrame:
    """Roll up device movement per user: the event-weighted sum of place counts and the maximum of each statistic."""
    edges = telemetry.edges.filter("wanted AND device IS NOT NULL")
    joined = skew_join(
        edges,
        device_movement(telemetry),
        ["device"],
        telemetry.edge_skew.devices,
        "user_id",
    )
    return aggregate(
        joined,
        ["user_id"],
        {
            "associated_device_different_locations_visited": weighted_sum(
                "n_events", "coalesce(n_points, 0)"
            ),
            "Associated_Device_Max_Movement": "coalesce(max(max_movement), 0)",
            "Associated_Device_Average_Movement": "coalesce(max(average_movement), 0)",
            "Associated_Device_Total_Movement": "coalesce(max(total_movement), 0)",
        },
    )


def compute_place_dwell_times(telemetry: Telemetry) -> DataFrame:
    """Compute the session count, total duration and median of distinct durations per user and place."""
    sessions = sessionize(
        telemetry.filled(["updated_at", *PLACE_KEY]).filter(_HAS_PLACE),
        PLACE_KEY,
        telemetry.heavy_users,
    )
    totals = {
        "n_events": "sum(n_events)",
        "n_sessions": "count(*)",
        "total_minutes": "sum(duration_minutes)",
    }
    median = {"median_minutes": "duration_minutes"}
    return group_medians(
        sessions,
        ["user_id", *PLACE_KEY],
        median,
        telemetry.heavy_users,
        totals,
        distinct=True,
    )


def _compute_movement(places: DataFrame, key: str) -> DataFrame:
    return movement_stats(
        places,
        key,
        HeavyKeys.find(places, [key], MAX_DIRECT_POINTS.of(places.sparkSession)),
    )
