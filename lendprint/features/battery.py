"""Median battery level per user and day period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint import layout
from lendprint.features.classes import MedianFeatureBlock, compute_median_features
from lendprint.features.telemetry import Telemetry
from lendprint.functions.sql import literal
from lendprint.operators.co_users import peer_median
from lendprint.operators.frames import aggregate, project
from lendprint.operators.skew import with_group_totals
from lendprint.scratch import materialize
from lendprint.vocabulary import DAY_PERIODS

_PERIOD_LITERALS = dict(zip(layout.PERIOD_BATTERY, map(literal, DAY_PERIODS)))

# Medians of the user's own readings, computed over their `kept` events.
USER_BATTERY_BLOCK = MedianFeatureBlock(
    medians={
        name: f"IF(device IS NOT NULL AND day_period = {period}, battery, NULL)"
        for name, period in _PERIOD_LITERALS.items()
    },
    counts={},
    features={name: name for name in _PERIOD_LITERALS},
)

# Feature expressions over a row with the user's medians, the peer medians and the device event counts per day period.
# A period with no readings is null if the devices were active in that period, and 0 otherwise.
PERIOD_BATTERY_EXPRS = {
    name: f"coalesce({name}, peer_{name}, IF({event_count_col} = 0, 0, NULL))"
    for name, event_count_col in zip(layout.PERIOD_BATTERY, layout.DEVICE_PERIODS)
}


def compute_user_battery_medians(telemetry: Telemetry) -> DataFrame:
    """Compute the median of each user's own readings per day period; null for a period with no readings."""
    kept_events = telemetry.filled(["day_period", "battery"]).filter(
        "kept AND device IS NOT NULL"
    )
    return compute_median_features(
        kept_events, [USER_BATTERY_BLOCK], telemetry.heavy_users
    )


def compute_peer_battery_medians(telemetry: Telemetry) -> DataFrame:
    """Compute ``peer_<Period>_Battery`` for periods in which a ``wanted`` user has no reading but a co-user does.

    Co-users are weighted equally: each contributes their median for that period on the user's ``kept`` devices.
    """
    count_exprs = {
        name: f"count({reading_expr})"
        for name, reading_expr in USER_BATTERY_BLOCK.medians.items()
    }
    total_exprs = {f"all_{name}": f"sum({name})" for name in count_exprs}
    user_edges = telemetry.kept_edges(count_exprs).filter("wanted")
    user_edges = with_group_totals(
        user_edges, ["user_id"], total_exprs, telemetry.edge_skew.users, "device"
    )
    missing_periods_sql = ", ".join(
        f"IF(all_{name} = 0, {period}, NULL)"
        for name, period in _PERIOD_LITERALS.items()
    )
    lookups = project(
        user_edges.filter("device_users > 1"),
        ["user_id", "device", "device_users"],
        {"day_period": f"explode(array_compact(array({missing_periods_sql})))"},
    )
    peer_counts = telemetry.counted(["day_period", "battery"]).filter(
        "device_users > 1 AND battery IS NOT NULL"
    )
    readings = project(
        peer_counts,
        ["device", "day_period"],
        {"peer": "user_id", "value": "battery", "n": "n_events"},
    )
    may_be_skewed = bool(telemetry.heavy_users or telemetry.skew.devices)
    lookups = materialize(lookups, "battery_gaps")
    medians = peer_median(
        lookups, readings, ["day_period"], telemetry.edge_skew.users, may_be_skewed
    )
    return aggregate(
        medians,
        ["user_id"],
        {
            f"peer_{name}": f"max(IF(day_period = {period}, value, NULL))"
            for name, period in _PERIOD_LITERALS.items()
        },
    )
