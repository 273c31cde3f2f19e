"""Device-sharing features derived from the user-device graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.features.activity import day_period_count_exprs
from lendprint.features.handsets import compute_device_median_builds
from lendprint.features.targets import (
    compute_target_labels,
    get_target_users,
    get_user_device_pairs,
)
from lendprint.features.telemetry import EDGE_KEY, SkewProfile
from lendprint.operators.co_users import co_user_totals
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.graph import hops_from_sources, label_rings
from lendprint.operators.skew import HeavyKeys, skew_join, with_group_totals
from lendprint.scratch import materialize
from lendprint.sources.requests import distinct_events

_USAGE_AGGREGATES = {
    "n_events": "count(*)",
    "first_at": "min(updated_at)",
    "last_at": "max(updated_at)",
}


def build_user_device_edges(requests: DataFrame) -> DataFrame:
    """Build one row per user-device pair with its event count, first and last timestamps, and both vertex degrees."""
    events = distinct_events(
        requests.filter("user_id IS NOT NULL AND device != ''"),
        [*EDGE_KEY, "updated_at"],
    )
    edges, skew = SkewProfile(requests).recount(
        aggregate(events, EDGE_KEY, _USAGE_AGGREGATES)
    )
    edges = with_group_totals(
        edges, ["user_id"], {"user_devices": "count(*)"}, skew.users, "device"
    )
    return with_group_totals(
        edges, ["device"], {"device_users": "count(*)"}, skew.devices, "user_id"
    )


def build_device_profiles(requests: DataFrame) -> DataFrame:
    """Build one row per device with a user: user count, activity by day period, brands and median app build."""
    device_requests = requests.filter("device != ''")
    usage = aggregate(
        distinct_events(
            device_requests.filter("user_id IS NOT NULL"),
            ["user_id", "device", "day_period", "brand_bucket"],
        ),
        ["device"],
        {
            "n_events": "count(*)",
            "n_users": "count(DISTINCT user_id)",
            **day_period_count_exprs(),
            # The collected set stays small: there are only nine brand buckets.
            "brands": "sort_array(collect_set(brand_bucket))",
        },
    )
    return usage.join(
        compute_device_median_builds(
            distinct_events(device_requests, ["device", "build"]), SkewProfile(requests)
        ),
        "device",
        "left",
    )


def summarize_neighborhoods(target_list: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the size and time span of each target's neighborhood: their own events and all events on their devices.

    Events are pre-aggregated per device and then rolled up per target, so neighborhoods are never enumerated.
    """
    edges, skew = SkewProfile(requests).recount(
        aggregate(
            distinct_events(requests, [*EDGE_KEY, "updated_at"]),
            EDGE_KEY,
            _USAGE_AGGREGATES,
        )
    )
    device_aggregates = {
        "device_users": "count(user_id)",
        "device_events": "sum(n_events)",
        "device_userless": "sum(IF(user_id IS NULL, n_events, 0))",
        "device_first_at": "min(first_at)",
        "device_last_at": "max(last_at)",
    }
    edges = with_group_totals(
        edges, ["device"], device_aggregates, skew.devices, "user_id"
    ).filter("user_id IS NOT NULL")
    targets = with_columns(get_target_users(target_list), {"is_target": "true"})
    edges = materialize(
        skew_join(edges, targets, ["user_id"], skew.users, "device"), "edges"
    )
    summary = aggregate(
        edges.filter("is_target"),
        ["user_id"],
        {
            "devices": "sort_array(collect_list(device))",
            "n_events": "sum(coalesce(device_events, n_events))",
            "n_own_events": "sum(n_events)",
            "n_userless_events": "coalesce(sum(device_userless), 0)",
            "first_at": "min(coalesce(device_first_at, first_at))",
            "last_at": "max(coalesce(device_last_at, last_at))",
        },
    )
    co_users = co_user_totals(
        edges, "is_target", {"n_co_users": "1L"}, skew.users, skew.devices
    )
    return project(
        summary.join(co_users, "user_id", "left"),
        ["user_id", "devices", "n_events", "n_own_events", "n_userless_events"],
        {
            "n_co_users": "coalesce(n_co_users, 0)",
            "first_at": "first_at",
            "last_at": "last_at",
        },
    )


def compute_label_exposure(target_list: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the labelled and the unprofitable co-users of each target with a device."""
    edges, skew = SkewProfile(requests).recount(get_user_device_pairs(requests))
    edges = with_group_totals(
        edges, ["device"], {"device_users": "count(*)"}, skew.devices, "user_id"
    )
    labelled = skew_join(
        edges,
        compute_target_labels(target_list),
        ["user_id"],
        skew.users,
        "device",
        "inner",
    )
    edges = materialize(labelled, "edges")
    weights = {
        "n_labelled": "IF(label IS NULL, 0L, 1L)",
        "n_unprofitable": "IF(label = 0, 1L, 0L)",
    }
    totals = co_user_totals(edges, "true", weights, skew.users, skew.devices)
    exposure = (
        project(edges, ["user_id"]).distinct().join(totals, "user_id", "left").fillna(0)
    )
    return with_columns(
        exposure, {"unprofitable_share": "try_divide(n_unprofitable, n_labelled)"}
    )


def find_sharing_rings(requests: DataFrame) -> DataFrame:
    """Assign each user with a device to a ring, a connected component of the user-device graph."""
    edges = materialize(get_user_device_pairs(requests), "edges")
    skew = SkewProfile(edges)
    ring_edges = label_rings(edges, skew.users, skew.devices)
    rings = aggregate(
        ring_edges,
        ["ring"],
        {
            "ring_id": "min(user_id)",
            "ring_users": "count(DISTINCT user_id)",
            "ring_devices": "count(DISTINCT device)",
        },
    )
    members = project(ring_edges, ["user_id", "ring"]).distinct()
    return skew_join(
        members, rings, ["ring"], HeavyKeys.find(ring_edges, ["ring"]), "user_id"
    ).drop("ring")


def compute_hops_to_unprofitable(
    target_list: DataFrame, requests: DataFrame
) -> DataFrame:
    """For each user with a device, find the nearest unprofitable user and the distance in shared-device hops."""
    pairs, skew = SkewProfile(requests).recount(get_user_device_pairs(requests))
    sources = project(
        compute_target_labels(target_list).filter("label = 0"),
        ["user_id"],
        {"source": "user_id"},
    )
    edges = materialize(
        skew_join(pairs, sources, ["user_id"], skew.users, "device"), "edges"
    )
    distances = hops_from_sources(edges, skew.users, skew.devices)
    reachable_users = project(
        distances, ["user_id", "hops"], {"nearest_user_id": "source"}
    )
    return (
        project(edges, ["user_id"]).distinct().join(reachable_users, "user_id", "left")
    )
