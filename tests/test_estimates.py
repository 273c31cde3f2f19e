"""Test that sketch estimates stay within their error bounds."""

import pytest

from lendprint.queries import audits, audits_sql, places, places_sql
from lendprint.reports import sketches
from tests.support import collect_by_key, run_sql


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_device_cardinalities(spark, data_dir):
    estimates = collect_by_key(
        audits.approx_device_cardinalities(spark, data_dir), "device"
    )
    exact = run_sql(data_dir, audits_sql.EXACT_DEVICE_CARDINALITIES)
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["device"]]
        assert estimate["last_at"] == row["last_at"]
        for name in ("users", "points", "minutes"):
            assert estimate[f"approx_{name}"] == pytest.approx(row[name], rel=0.05)


def test_period_battery_medians(spark, data_dir):
    estimates = collect_by_key(
        audits.approx_period_battery_medians(spark, data_dir), "user_id", "day_period"
    )
    exact = run_sql(data_dir, audits_sql.PERIOD_BATTERY_READINGS)
    assert len(estimates) == len(exact)
    for row in exact:
        estimate, readings = (
            estimates[row["user_id"], row["day_period"]],
            row["readings"],
        )
        assert estimate["n_readings"] == len(readings)
        assert sum(
            reading < estimate["approx_median"] for reading in readings
        ) <= 0.51 * len(readings)
        assert sum(
            reading > estimate["approx_median"] for reading in readings
        ) <= 0.51 * len(readings)


def test_user_movement(spark, data_dir):
    estimates = collect_by_key(places.approx_user_movement(spark, data_dir), "user_id")
    exact = [
        tuple(row.values())
        for row in run_sql(data_dir, places_sql.USER_MOVEMENT_FEATURES)
    ]
    users_with_points = {user_id: values for user_id, *values in exact if values[0]}
    assert estimates.keys() == users_with_points.keys()
    for user_id, (n_points, *movement) in users_with_points.items():
        assert estimates[user_id]["n_points"] == n_points
        assert list(estimates[user_id].values())[2:] == pytest.approx(
            movement, rel=0.013, abs=0
        )


def test_sketches_handle_high_cardinality(spark):
    requests = spark.range(200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'emulator' WHEN id >= 199400 THEN 'late' ELSE string(id) END AS device",
        "id AS user_id",
        "id / 1e4 AS latitude",
        "0D AS longitude",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS updated_at",
    )
    heavy_hitters = collect_by_key(
        sketches.find_heavy_hitter_devices(requests),
        "device",
        "approx_rows",
        "total_rows",
    )
    assert heavy_hitters.keys() == {
        ("emulator", 66_667, 200_000),
        ("late", 400, 200_000),
    }
    estimate = (
        sketches.device_cardinalities(requests).filter("device = 'emulator'").first()
    )
    assert estimate[1:4] == pytest.approx((66_667, 66_667, 1440), rel=0.05)
