"""Point-in-time features as of each credit decision, for training without data leakage.

Decisions and event deltas are unioned into one timeline per user, and running totals give the features for every
decision in a single pass. This avoids joining decisions to events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.features.handsets import paired_sums
from lendprint.features.telemetry import SkewProfile
from lendprint.functions.sql import literal
from lendprint.functions.values import percentage
from lendprint.operators.frames import aggregate, project, union_all
from lendprint.operators.ordered import (
    row_number,
    running_max,
    running_sum,
    scan_groups,
)
from lendprint.operators.skew import HeavyKeys, skew_join, with_group_totals
from lendprint.scratch import materialize
from lendprint.sources.requests import distinct_events
from lendprint.vocabulary import INTERNAL_USER_ID, NIGHT

# Earliest time at which a decision may use an event: strictly after the event time, and not before it was archived.
_AVAILABLE_AT = "greatest(updated_at + INTERVAL 1 MICROSECOND, archived_at)"
# On timestamp ties, deltas sort before decisions so that the decisions include them.
_TIMELINE_ORDER = ["moment", "is_decision"]


def compute_point_in_time_features(
    target_list: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per user and decision time, using only the events available at that time."""
    valid_targets = target_list.filter(
        f"user_id != {INTERNAL_USER_ID} AND decided_at IS NOT NULL"
    )
    decisions = project(
        valid_targets, ["user_id"], {"moment": "decided_at", "is_decision": "true"}
    ).distinct()
    columns = [
        "user_id",
        "device",
        "updated_at",
        "archived_at",
        "day_period",
        "disk_available",
        "disk_total",
    ]
    user_requests = requests.filter("user_id IS NOT NULL")

    disk_available, disk_total = paired_sums("disk_available", "disk_total")
    agg_exprs = {
        "n_events": "count(*)",
        "n_night_events": f"count_if(day_period = {literal(NIGHT)})",
        "disk_available": disk_available,
        "disk_total": disk_total,
    }
    deltas = aggregate(
        distinct_events(user_requests, columns),
        ["user_id", f"{_AVAILABLE_AT} AS moment"],
        agg_exprs,
    )
    first_seen = aggregate(
        user_requests.filter("device != ''"),
        ["user_id", "device"],
        {"moment": f"min({_AVAILABLE_AT})"},
    )
    first_seen, skew = SkewProfile(requests).recount(first_seen)
    arrivals = _compute_device_arrivals(first_seen, decisions, skew)
    new_devices = project(arrivals, ["user_id", "moment"], {"n_devices": "1L"})
    timeline = materialize(
        union_all(
            [
                decisions,
                deltas,
                new_devices,
                _compute_device_user_counts(arrivals, decisions, skew),
            ]
        ).filter(f"user_id != {INTERNAL_USER_ID}"),
        "timeline",
    )
    total_exprs = {
        f"total_{name}": running_sum(name) for name in (*agg_exprs, "n_devices")
    }
    running_totals = scan_groups(
        timeline,
        ["user_id"],
        _TIMELINE_ORDER,
        HeavyKeys.find(timeline, ["user_id"]),
        {**total_exprs, "most_users": running_max("users_so_far")},
    )
    return project(
        running_totals.filter("is_decision"),
        ["user_id"],
        {
            "decided_at": "moment",
            **{
                name: f"total_{name}"
                for name in ("n_events", "n_night_events", "n_devices")
            },
            "disk_pct": percentage("total_disk_available", "total_disk_total"),
            "max_device_users": "coalesce(most_users, 0)",
        },
    )


def _compute_device_arrivals(
    first_seen: DataFrame, decisions: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Return when each user was first seen on each device, with the device's cumulative user count at that time."""
    edges = with_group_totals(
        first_seen, ["device"], {"device_users": "count(*)"}, skew.devices, "user_id"
    )
    edges = scan_groups(
        edges,
        ["device"],
        ["moment", "user_id"],
        skew.devices,
        {"users_so_far": row_number()},
    )
    decision_counts = aggregate(decisions, ["user_id"], {"n_decisions": "count(*)"})
    return materialize(
        skew_join(edges, decision_counts, ["user_id"], skew.users, "device"), "arrivals"
    )


def _compute_device_user_counts(
    arrivals: DataFrame, decisions: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Build timeline rows with the cumulative user count of each of a user's devices.

    Each edge uses the cheaper of two strategies. A device with few users pushes every count update to the user's
    timeline. If the device has more users than the user has decisions, the count is pulled once per decision instead,
    which avoids a quadratic self-join on heavily shared devices.
    """
    push_edges = project(
        arrivals.filter("device_users <= n_decisions"),
        ["device", "user_id"],
        {"since": "moment"},
    )
    count_updates = project(arrivals, ["device", "moment", "users_so_far"])
    pushed_counts = project(
        skew_join(
            count_updates, push_edges, ["device"], skew.devices, "users_so_far", "inner"
        ),
        ["user_id", "users_so_far"],
        {"moment": "greatest(moment, since)"},
    )
    pull_edges = project(
        arrivals.filter("device_users > n_decisions"),
        ["user_id", "device"],
        {"since": "moment"},
    )
    timeline = union_all(
        [
            count_updates,
            _build_device_lookups(pull_edges, decisions, skew).filter(
                "since <= moment"
            ),
        ]
    )
    scanned = scan_groups(
        timeline,
        ["device"],
        _TIMELINE_ORDER,
        skew.devices,
        {"answer": running_max("users_so_far")},
    )
    pulled_counts = project(
        scanned.filter("is_decision"), ["user_id", "moment"], {"users_so_far": "answer"}
    )
    return union_all([pushed_counts, pulled_counts])


def _build_device_lookups(
    edges: DataFrame, decisions: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Join each user's decisions to their devices in ``edges``, salting whichever side is skewed for that user."""
    heavy_decision_users = HeavyKeys.find(decisions, ["user_id"])
    if not heavy_decision_users:
        return skew_join(edges, decisions, ["user_id"], skew.users, "device", "inner")
    regular_decisions, heavy_decisions = heavy_decision_users.split(decisions)
    lookups = skew_join(
        edges, regular_decisions, ["user_id"], skew.users, "device", "inner"
    )
    return lookups.unionByName(
        skew_join(
            heavy_decisions, edges, ["user_id"], heavy_decision_users, "moment", "inner"
        )
    )
