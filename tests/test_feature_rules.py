"""Test edge cases of individual feature blocks, each with a synthetic user and hand-computed results."""

import pytest

from lendprint.features import activity, battery, classes, handsets, places, rollups
from lendprint.features.telemetry import Telemetry
from lendprint.layout import PERIOD_BATTERY
from lendprint.operators.impute import fill_row_median
from tests.support import collect_by_key, make_request, make_requests_df

HERE = {"latitude": 1.0, "longitude": 1.0}
THERE = {"latitude": 1.003, "longitude": 1.004}
_STAY_TIMES = ["01:00", "02:00", "03:00", "04:00", "04:10", "05:00", "05:20"]
REQUESTS = [
    make_request("mean-x1", 2, "X", speed=2),
    make_request("mean-x2", 2, "X"),
    make_request("mean-x3", 2, "X"),
    make_request("mean-y", 2, "Y", speed=8),
    make_request("mean-z", 2, "Z"),
    make_request("mean-none", 2, None, speed=99),
    make_request("mode-9", 3, "M", os_version="9"),
    make_request("mode-10", 3, "M", os_version="10"),
    make_request("mode-nan", 3, "M", os_version="nan"),
    make_request("mode-userless", None, "M", os_version="9"),
    make_request("placed", 4, "P", **HERE),
    make_request("placed-none", 4, None, **THERE),
    make_request("unplaced", 5, "U"),
    make_request("unplaced-none", 5, ""),
    *(
        make_request(f"stay-{time}", 6, "S", f"{time}:00", **HERE)
        for time in _STAY_TIMES
    ),
    make_request("half-lat", None, "H", latitude=1.0),
    make_request("half-lon", 7, "H", longitude=2.0),
    make_request("half-other", 7, "I"),
    make_request("battery-morning", 8, "B", "08:00:00", battery=80),
    make_request("battery-night", 8, "B", "23:00:00", battery=21),
]


@pytest.fixture(scope="module")
def telemetry(spark):
    columns = [
        "updated_at",
        "day_period",
        "minute_of_day",
        "page_bucket",
        "os_text",
        "locale_text",
        "speed",
        "battery",
    ]
    return Telemetry.prepare(
        make_requests_df(spark, REQUESTS), [*columns, *places.PLACE_KEY]
    )


def test_user_mean_includes_values_imputed_from_device(telemetry):
    speeds = {
        event_id: row["speed"]
        for event_id, row in collect_by_key(
            telemetry.filled(["speed"]), "event_id"
        ).items()
    }
    assert [
        speeds[event_id] for event_id in ("mean-x2", "mean-z", "mean-none", "placed")
    ] == [2, 3.5, 3.5, 0]


def test_mode_ignores_null_users_and_breaks_ties_lexicographically(telemetry):
    assert (
        collect_by_key(telemetry.filled(["os_text"]), "event_id")["mode-nan"]["os_text"]
        == "10"
    )
    assert list(
        collect_by_key(handsets.compute_os_locale_features(telemetry), "user_id")[
            3
        ].values()
    ) == [3, 2, 10.0, 1]


def test_device_location_combines_coordinates_from_different_events(telemetry):
    events = collect_by_key(telemetry.filled(places.PLACE_KEY), "event_id")
    assert [events["half-lon"][name] for name in ("lat_e3", "lon_e3", "kept")] == [
        1000,
        2000,
        True,
    ]
    assert not events["half-other"]["kept"]


def test_missing_device_handling_per_feature_block(telemetry):
    movement = collect_by_key(
        places.compute_user_movement_features(places.user_places(telemetry)), "user_id"
    )
    entries = collect_by_key(activity.activity_features(telemetry), "user_id")
    pages = collect_by_key(
        rollups.compute_rollup_features(
            telemetry.events, telemetry.skew, [rollups.PAGES]
        ),
        "user_id",
    )
    assert (
        movement[4]["user_different_locations_visited"],
        entries[4]["Total_Entries"],
    ) == (2, 1)
    assert (entries[5]["Total_Entries"], pages[5]["user_total_page_visits"]) == (2, 1)


def test_equal_dwell_times_are_deduplicated(telemetry):
    models = classes.location_models(telemetry, places.user_places(telemetry))
    events = classes.classify_events(telemetry, ["updated_at"], location=models)
    sessions = classes.sessionize_by_location(events, telemetry.heavy_users)
    dwell_times = collect_by_key(
        classes.compute_dwell_time_features(sessions, telemetry.heavy_users), "user_id"
    )
    assert list(dwell_times[6].values()) == [6, 10, 0, 0]


def test_missing_periods_are_imputed_with_row_median(telemetry):
    filled = collect_by_key(
        fill_row_median(
            battery.compute_user_battery_medians(telemetry), PERIOD_BATTERY
        ),
        "user_id",
    )
    assert list(filled[8].values()) == [8, 80, 50.5, 50.5, 21, 2]
    assert list(filled[5].values()) == [5, None, None, None, None, 0]
