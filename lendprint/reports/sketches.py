"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lendprint.functions.sql import all_not_null
from lendprint.operators.frames import aggregate, project
from lendprint.sources.addresses import POINT_COLUMNS
from lendprint.sources.requests import distinct_events, select_event_columns

# 2 ** 13 registers give a standard error of about 1%. Small sets are stored as short lists and counted almost exactly.
_HLL_BITS = 13
# The median's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def device_cardinalities(requests: DataFrame) -> DataFrame:
    """Estimate the number of distinct users, points and minutes of the day for each device.

    HyperLogLog sketches ignore duplicates, so no deduplication is needed and the query requires only one shuffle.
    """
    events = select_event_columns(
        requests.filter("device != ''"),
        ["device", "user_id", *POINT_COLUMNS, "minute_of_day", "updated_at"],
    )
    sketch_inputs = {
        "approx_users": "user_id",
        "approx_points": f"IF({all_not_null(*POINT_COLUMNS)}, xxhash64({', '.join(POINT_COLUMNS)}), NULL)",
        "approx_minutes": "minute_of_day",
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_sketch_agg({expr}, {_HLL_BITS}))"
        for name, expr in sketch_inputs.items()
    }
    return aggregate(events, ["device"], {**estimates, "last_at": "max(updated_at)"})


def period_battery_medians(requests: DataFrame) -> DataFrame:
    """Return the approximate median battery level and exact reading count per user and day period."""
    readings = distinct_events(requests, ["user_id", "day_period", "battery"]).filter(
        all_not_null("user_id", "battery")
    )
    aggregations = {
        "n_readings": "count(*)",
        "approx_median": f"percentile_approx(battery, 0.5, {_RANK_ACCURACY})",
    }
    return aggregate(readings, ["user_id", "day_period"], aggregations)


def find_heavy_hitter_devices(
    requests: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the devices that account for at least ``min_share`` of the rows with a device, including duplicates.

    A frequent-items sketch finds a bounded set of candidates without a shuffle, and a second scan counts only those.
    """
    device_rows = project(requests.filter("device != ''"), ["device"])
    # The sketch holds at most 2 / min_share devices, regardless of table size.
    candidates = device_rows.freqItems(["device"], min_share / 2).selectExpr(
        "explode(device_freqItems) AS device"
    )
    counts = aggregate(
        device_rows.join(broadcast(candidates), "device"),
        ["device"],
        {"approx_rows": "count(*)"},
    )
    counts_with_total = counts.withColumn(
        "total_rows", device_rows.selectExpr("count(*)").scalar()
    )
    return counts_with_total.filter(f"approx_rows >= total_rows * {min_share!r}BD")
