"""App activity features: event volume and time-of-day usage per user."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lendprint import layout
from lendprint.features.telemetry import Telemetry
from lendprint.functions.clock import seconds_between
from lendprint.functions.sql import literal
from lendprint.operators.frames import aggregate, project
from lendprint.operators.ordered import lag, row_number, scan_groups
from lendprint.operators.sessions import EVENT_ORDER
from lendprint.operators.skew import HeavyKeys
from lendprint.sources.requests import EVENT_COLUMNS
from lendprint.vocabulary import DAY_PERIODS

PERIOD_COUNT_NAMES = tuple(f"n_{period.lower()}" for period in DAY_PERIODS)


def day_period_count_exprs(names: Iterable[str] = PERIOD_COUNT_NAMES) -> dict[str, str]:
    """Return aggregate expressions that count the events in each day period."""
    return {
        name: f"count_if(day_period = {literal(period)})"
        for name, period in zip(names, DAY_PERIODS)
    }


def activity_features(telemetry: Telemetry) -> DataFrame:
    """Count each user's ``kept`` events, in total and per day period, and their distinct minutes of the day."""
    count_exprs = {
        "Total_Entries": "count(*)",
        **day_period_count_exprs(layout.USER_PERIODS),
    }
    # collect_set is bounded here: a day has only 1,440 distinct minutes.
    edges = telemetry.kept_edges(
        {**count_exprs, "minutes": "collect_set(minute_of_day)"}
    )
    totals = aggregate(
        edges.selectExpr(
            "user_id", *count_exprs, "posexplode(minutes) AS (position, minute_of_day)"
        ),
        ["user_id"],
        {"total_timings": "bigint(size(collect_set(minute_of_day)))"}
        | {name: f"sum(IF(position = 0, {name}, 0))" for name in count_exprs},
    )
    return project(totals, ["user_id", *layout.FEATURE_ARRAYS["activity_features"]])


def first_event_features(telemetry: Telemetry) -> DataFrame:
    """Return the battery state, speed and altitude of each user's earliest ``kept`` event with a device."""
    value_cols = ["battery_state", "speed", "altitude"]
    earliest_expr = f"min(struct({', '.join([*EVENT_ORDER, *value_cols])}))"
    per_device = telemetry.kept_edges(
        {name: f"{earliest_expr}.{name}" for name in (*EVENT_ORDER, *value_cols)}
    )
    first_value_exprs = {name: f"{earliest_expr}.{name}" for name in value_cols}
    return aggregate(
        per_device.filter("device IS NOT NULL"), ["user_id"], first_value_exprs
    )


def build_user_timeline(events: DataFrame, heavy_users: HeavyKeys) -> DataFrame:
    """Number each user's events in time order, adding the time of day and the gap since the previous event."""
    window_exprs = {"seq": row_number(), "previous_at": lag("updated_at")}
    numbered = scan_groups(
        events.filter("user_id IS NOT NULL"),
        ["user_id"],
        EVENT_ORDER,
        heavy_users,
        window_exprs,
    )
    time_exprs = {
        name: EVENT_COLUMNS[name]
        for name in ("second_of_day", "minute_of_day", "day_period")
    }
    return project(
        numbered,
        ["event_id", "user_id", "device", "updated_at", "seq"],
        {"gap_seconds": seconds_between("previous_at", "updated_at"), **time_exprs},
    )
