"""Target users for underwriting, their outcomes, and the telemetry that their features depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.functions.values import finite
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.skew import SALT_BY_PARTITION_ID, HeavyKeys, skew_join
from lendprint.sources.requests import distinct_events
from lendprint.vocabulary import INTERNAL_USER_ID

_IS_TARGET = f"user_id != {INTERNAL_USER_ID}"


def get_target_users(target_list: DataFrame) -> DataFrame:
    """Return the distinct users in the target list, excluding the internal account."""
    return project(target_list.filter(_IS_TARGET), ["user_id"]).distinct()


def compute_target_labels(target_list: DataFrame) -> DataFrame:
    """Compute each target's ``label``: 0 if any row is unprofitable, else 1 if any is profitable, else null."""
    label_expr = "min(IF(profitable IN (0, 1), int(profitable), NULL))"
    return aggregate(target_list.filter(_IS_TARGET), ["user_id"], {"label": label_expr})


def compute_target_profits(target_list: DataFrame) -> DataFrame:
    """Compute each target's ``profit`` as the mean of their distinct finite profits, so duplicate rows count once."""
    return aggregate(
        target_list.filter(_IS_TARGET),
        ["user_id"],
        {"profit": f"avg(DISTINCT {finite('profit')})"},
    )


def filter_targets_with_features(
    target_list: DataFrame, features: DataFrame
) -> DataFrame:
    """Filter the target list to users present in the feature table, preserving duplicate rows."""
    feature_users = project(features, ["user_id"]).distinct()
    heavy_users = HeavyKeys.find(target_list, ["user_id"])
    matched = skew_join(
        target_list,
        feature_users,
        ["user_id"],
        heavy_users,
        f"*, {SALT_BY_PARTITION_ID}",
        "left_semi",
    )
    return project(matched, target_list.columns)


def get_pending_targets(
    target_list: DataFrame, processed_users: DataFrame
) -> DataFrame:
    """Return the targets not in ``processed_users``, with their row count and latest decision time."""
    aggregates = {"n_listed": "count(*)", "last_decided_at": "max(decided_at)"}
    listed_users = aggregate(target_list.filter(_IS_TARGET), ["user_id"], aggregates)
    return listed_users.join(
        project(processed_users, ["user_id"]).distinct(), "user_id", "left_anti"
    )


def compute_target_status(target_list: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each listed user's ``status``: 'ok' if they get a feature row, otherwise the reason they do not."""
    listed_users = aggregate(
        target_list.filter("user_id IS NOT NULL"), ["user_id"], {"n_listed": "count(*)"}
    )
    usage = aggregate(
        distinct_events(requests, ["user_id", "device"]),
        ["user_id"],
        {"n_events": "count(*)", "n_devices": "count(DISTINCT device)"},
    )
    status_expr = f"""CASE
        WHEN NOT {_IS_TARGET} THEN 'excluded'
        WHEN n_events = 0 THEN 'no_events'
        WHEN n_devices = 0 THEN 'no_devices'
        ELSE 'ok'
    END"""
    return with_columns(
        listed_users.join(usage, "user_id", "left").fillna(0), {"status": status_expr}
    )


def get_user_device_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct user-device pairs. Duplicate requests have no effect, so they are not deduplicated first."""
    return project(
        requests.filter("user_id IS NOT NULL AND device != ''"), ["user_id", "device"]
    ).distinct()
