"""Assemble the feature blocks into a table of 153 features per user."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

from pyspark.sql import DataFrame

from lendprint import layout
from lendprint.features import activity, battery, classes, handsets, places, rollups
from lendprint.features.neighborhoods import Neighborhoods
from lendprint.features.telemetry import SkewProfile, Telemetry
from lendprint.operators.frames import join_blocks, project
from lendprint.scratch import run_in_parallel, materialize
from lendprint.session import shuffle_partitions
from lendprint.sources.addresses import POINT_COLUMNS

_EVENT_COLUMNS = (
    "updated_at",
    "day_period",
    "minute_of_day",
    "second_of_day",
    "page_bucket",
    "brand_bucket",
    "carrier",
    "carrier_bucket",
    "os_text",
    "locale_text",
    "build",
    "battery_state",
    *classes.SENSOR_COLUMNS,
    *POINT_COLUMNS,
    *places.PLACE_KEY,
    *handsets.HEALTH_COLUMNS,
)
_CATEGORIES = (rollups.DAY_PERIODS, rollups.PAGES, rollups.BRANDS, rollups.CARRIERS)
# These features default to 0, because their blocks omit users with no place.
_ZERO_FILLED_PLACE_FEATURES = (
    "user_different_locations_visited",
    "User_Max_Movement",
    "User_Average_Movement",
    "User_Total_Movement",
    *layout.DWELL_TIMES,
    *layout.ADDRESS_FLAGS,
)

_Step = Callable[[], DataFrame]


def user_features(
    requests: DataFrame, users: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build the feature table for the ``users`` who have a request with a device. ``users`` must be distinct.

    Before the shuffle, ``requests`` is filtered to the users' own requests and all requests on their devices.
    """
    return next(
        iter_user_feature_batches(
            *Neighborhoods(requests).needed_for(users), users, addresses
        )
    )


def iter_user_feature_batches(
    requests: DataFrame,
    skew: SkewProfile,
    users: DataFrame,
    addresses: DataFrame,
    n_batches: int = 1,
) -> Iterator[DataFrame]:
    """Lazily yield the rows of ``user_features`` in disjoint batches, from pre-filtered requests.

    Event preparation and all steps that depend on other users of a device run once and are shared across batches.
    """
    telemetry = Telemetry.prepare(
        requests,
        _EVENT_COLUMNS,
        users,
        rollups.build_count_conditions(*_CATEGORIES),
        skew,
    )
    # Memoized, so they run in parallel with the first batch's user steps and later batches reuse the results.
    shared_steps = [
        cache(_with_materialization(step)) for step in _build_device_steps(telemetry)
    ]
    for batch in range(n_batches):
        batch_telemetry = telemetry.of_wanted(
            f"pmod(xxhash64(user_id), {n_batches}) = {batch}"
            if n_batches > 1
            else "true"
        )
        user_steps = map(
            _with_materialization, _build_user_steps(batch_telemetry, addresses)
        )
        yield _assemble_feature_table(
            run_in_parallel(requests.sparkSession, *user_steps, *shared_steps)
        )


def _build_device_steps(telemetry: Telemetry) -> list[_Step]:
    """Return the steps that read all events on a user's devices, regardless of who generated them."""
    return [
        lambda: rollups.compute_edge_features(
            telemetry.tallied_edges.filter("wanted"), _CATEGORIES, with_sharing=True
        ),
        lambda: places.compute_device_movement_features(telemetry),
        lambda: handsets.compute_median_build_feature(telemetry),
        lambda: battery.compute_peer_battery_medians(telemetry),
    ]


def _build_user_steps(telemetry: Telemetry, addresses: DataFrame) -> list[_Step]:
    """Return the steps that read only a user's own events. The first produces exactly the feature table's users."""
    return [
        lambda: _compute_basic_features(telemetry),
        lambda: _compute_place_and_class_features(telemetry),
        lambda: places.address_features(telemetry.events, addresses, telemetry.users),
    ]


def _compute_basic_features(telemetry: Telemetry) -> DataFrame:
    blocks = [
        handsets.compute_health_features(telemetry.events),
        activity.activity_features(telemetry),
        handsets.compute_os_locale_features(telemetry),
    ]
    return join_blocks(activity.first_event_features(telemetry), blocks, "user_id")


def _compute_place_and_class_features(telemetry: Telemetry) -> DataFrame:
    visited_places = places.user_places(telemetry)
    columns = ["updated_at", "day_period", *classes.SENSOR_COLUMNS]
    events = classes.classify_events(
        telemetry,
        columns,
        classes.fit_timing_models(telemetry),
        classes.location_models(telemetry, visited_places),
    )
    events = materialize(events.drop("second_of_day", *places.PLACE_KEY), "classified")
    blocks = (
        classes.TIMING_CLASS_BLOCK,
        classes.LOCATION_CLASS_BLOCK,
        classes.BATTERY_GRID_BLOCK,
        battery.USER_BATTERY_BLOCK,
    )
    dwell_times = classes.compute_dwell_time_features(
        classes.sessionize_by_location(events, telemetry.heavy_users),
        telemetry.heavy_users,
    )
    medians = classes.compute_median_features(events, blocks, telemetry.heavy_users)
    return join_blocks(
        medians,
        [dwell_times, places.compute_user_movement_features(visited_places)],
        "user_id",
    )


def _with_materialization(step: _Step) -> _Step:
    return lambda: materialize(step(), "block")


def _assemble_feature_table(blocks: list[DataFrame]) -> DataFrame:
    # Sort-merge joins keep the work distributed across all tasks; broadcast joins would concentrate it in a few.
    base = blocks[0].repartition(shuffle_partitions(blocks[0].sparkSession), "user_id")
    joined = join_blocks(base, [block.hint("merge") for block in blocks[1:]], "user_id")
    feature_exprs = {
        name: f"coalesce({name}, 0)" for name in _ZERO_FILLED_PLACE_FEATURES
    } | battery.PERIOD_BATTERY_EXPRS
    return project(
        joined,
        [],
        {name: feature_exprs.get(name, name) for name in layout.FEATURE_TABLE},
    )
