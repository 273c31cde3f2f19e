"""Categorical count and flag features, computed per user and rolled up from their devices.

Device-level values cover all users of a device. Rollups weight them by the user's number of kept events on that device,
so the most used devices contribute most. Events are counted in the same pass that builds the user-device edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendprint import layout, vocabulary
from lendprint.features.telemetry import SkewProfile, build_usage_edges
from lendprint.functions.labels import carrier_bucket
from lendprint.functions.sql import literal
from lendprint.functions.values import row_total, weighted_sum
from lendprint.operators.frames import aggregate, with_columns


@dataclass(frozen=True)
class CategorySpec:
    """A categorical event column and its output features: one per value, followed by an optional total."""

    column: str
    values: Sequence[str]
    user_features: Sequence[str]
    device_features: Sequence[str]
    # Whether a value counts once per user or device, regardless of how many events have it.
    as_flags: bool = False
    # SQL expression over the edge's columns, used to impute the value when the column is null.
    fill: str | None = None

    def counts(self, prefix: str) -> list[str]:
        """Return an event count expression for each value, at edge level or, with prefix 'device_', at device level."""
        counts = [f"{prefix}{self.column}_{value}" for value in self.values]
        if self.fill is None:
            return counts
        return [
            f"({count} + IF({self.column}_fill = {literal(value)}, {prefix}{self.column}_missing, 0))"
            for count, value in zip(counts, self.values)
        ]


DAY_PERIODS = CategorySpec(
    "day_period", vocabulary.DAY_PERIODS, (), layout.DEVICE_PERIODS
)
PAGES = CategorySpec(
    "page_bucket", vocabulary.PAGES, layout.USER_PAGES, layout.DEVICE_PAGES
)
BRANDS = CategorySpec(
    "brand_bucket",
    vocabulary.BRAND_BUCKETS,
    layout.USER_BRANDS,
    layout.DEVICE_BRANDS,
    as_flags=True,
)
# Telemetry must also be prepared with ``carrier``, because nulls are imputed from its per-device mode.
CARRIERS = CategorySpec(
    "carrier_bucket",
    vocabulary.CARRIER_BUCKETS,
    layout.USER_CARRIERS,
    layout.DEVICE_CARRIERS,
    as_flags=True,
    fill=carrier_bucket("usual_carrier"),
)

_SHARING_AGGREGATES = {
    "associated_devices": "count(*)",
    "associated_users": weighted_sum("n_events", "device_users"),
}


def build_count_conditions(*categories: CategorySpec) -> dict[str, str]:
    """Build the named conditions that must be counted per edge to compute these categories' features."""
    conditions = {}
    for category in categories:
        for value in category.values:
            conditions[f"{category.column}_{value}"] = (
                f"{category.column} = {literal(value)}"
            )
        if category.fill is not None:
            conditions[f"{category.column}_missing"] = f"{category.column} IS NULL"
    return conditions


def compute_edge_features(
    edges: DataFrame, categories: Iterable[CategorySpec], with_sharing: bool = False
) -> DataFrame:
    """Compute category features for each user with a device, from edges with the ``build_count_conditions`` counts.

    ``with_sharing`` adds the user's device count and the event-weighted number of users on those devices.
    """
    features = dict(_SHARING_AGGREGATES) if with_sharing else {}
    fill_exprs = {}
    for category in categories:
        user_exprs, device_exprs = (
            _flag_feature_exprs(category)
            if category.as_flags
            else _count_feature_exprs(category)
        )
        features |= dict(zip(category.user_features, user_exprs)) | dict(
            zip(category.device_features, device_exprs)
        )
        if category.fill is not None:
            fill_exprs[f"{category.column}_fill"] = category.fill
    return aggregate(
        with_columns(edges.filter("kept AND device IS NOT NULL"), fill_exprs),
        ["user_id"],
        features,
    )


def compute_rollup_features(
    events: DataFrame,
    skew: SkewProfile,
    categories: Sequence[CategorySpec] = (),
    with_sharing: bool = False,
) -> DataFrame:
    """Compute edge features in a single pass over the events, for categories that need no imputation."""
    edges, _ = build_usage_edges(
        events, skew, tallies=build_count_conditions(*categories)
    )
    return compute_edge_features(edges, categories, with_sharing)


def _count_feature_exprs(category: CategorySpec) -> tuple[list[str], list[str]]:
    """Return the user and device count expressions. Totals include events whose value has no feature."""
    user_exprs = [f"sum({count})" for count in (*category.counts(""), "n_events")]
    return user_exprs, [
        weighted_sum("n_events", count)
        for count in (*category.counts("device_"), "device_events")
    ]


def _flag_feature_exprs(category: CategorySpec) -> tuple[list[str], list[str]]:
    user_exprs = [f"max(least({count}, 1))" for count in category.counts("")]
    device_exprs = [
        f"sum(IF({count} > 0, n_events, 0))" for count in category.counts("device_")
    ]
    return [*user_exprs, row_total(user_exprs)], [
        *device_exprs,
        row_total(device_exprs),
    ]
