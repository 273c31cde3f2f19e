"""Standalone queries for the activity and device feature blocks, computed for all users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendprint import layout
from lendprint.features import activity, battery, handsets, rollups
from lendprint.features.telemetry import EDGE_COLUMNS, SkewProfile
from lendprint.operators.frames import join_blocks, project
from lendprint.operators.impute import fill_row_median
from lendprint.queries.inputs import load_telemetry
from lendprint.sources.requests import distinct_events
from lendprint.sources.tables import read_table


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's requests, in total and per day period, and their distinct active minutes of the day."""
    return activity.activity_features(
        load_telemetry(spark, data_dir, ["day_period", "minute_of_day"])
    )


def first_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the battery state, speed and altitude of each user's earliest valid request."""
    columns = ["updated_at", "battery_state", "speed", "altitude"]
    return activity.first_event_features(load_telemetry(spark, data_dir, columns))


def handset_health_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's used memory and free disk percentages, and the fraction of requests with a screen lock."""
    requests = read_table(spark, data_dir, "app_requests")
    return handsets.compute_health_features(
        distinct_events(requests, ["user_id", *handsets.HEALTH_COLUMNS])
    )


def build_median_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median app build of each user's devices."""
    telemetry = load_telemetry(spark, data_dir, ["build"])
    return join_blocks(
        telemetry.users, [handsets.compute_median_build_feature(telemetry)], "user_id"
    )


def os_locale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's distinct OS versions and languages, and find their highest OS version."""
    return handsets.compute_os_locale_features(
        load_telemetry(spark, data_dir, ["os_text", "locale_text"])
    )


def sharing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's devices and aggregate the user counts of those devices."""
    requests = read_table(spark, data_dir, "app_requests")
    events = distinct_events(requests, EDGE_COLUMNS)
    return layout.cast_sums_to_bigint(
        rollups.compute_rollup_features(
            events, SkewProfile(requests), with_sharing=True
        )
    )


def device_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts per day period over each user's devices, including other users' events on them."""
    return _build_rollup_features(
        read_table(spark, data_dir, "app_requests"), rollups.DAY_PERIODS
    )


def brand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand features from each user's own events and from the events on their devices."""
    return _build_rollup_features(
        read_table(spark, data_dir, "app_requests"), rollups.BRANDS
    )


def page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute app page visit counts from each user's own events and from the events on their devices."""
    return _build_rollup_features(
        read_table(spark, data_dir, "app_requests"), rollups.PAGES
    )


def carrier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mobile carrier features from each user's own events and from the events on their devices."""
    telemetry = load_telemetry(
        spark,
        data_dir,
        ["carrier", "carrier_bucket"],
        rollups.build_count_conditions(rollups.CARRIERS),
    )
    return rollups.compute_edge_features(telemetry.tallied_edges, [rollups.CARRIERS])


def period_battery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median battery level per day period, imputing nulls from peers who share the user's devices."""
    telemetry = load_telemetry(
        spark,
        data_dir,
        ["day_period", "battery"],
        rollups.build_count_conditions(rollups.DAY_PERIODS),
    )
    period_counts = rollups.compute_edge_features(
        telemetry.tallied_edges, [rollups.DAY_PERIODS]
    )
    joined = join_blocks(
        period_counts,
        [
            battery.compute_user_battery_medians(telemetry),
            battery.compute_peer_battery_medians(telemetry),
        ],
        "user_id",
    )
    return project(joined, ["user_id"], battery.PERIOD_BATTERY_EXPRS)


def period_battery_row_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median battery level per day period, imputing nulls with the median of the user's other periods."""
    telemetry = load_telemetry(spark, data_dir, ["day_period", "battery"])
    return fill_row_median(
        battery.compute_user_battery_medians(telemetry), layout.PERIOD_BATTERY
    )


def _build_rollup_features(
    requests: DataFrame, category: rollups.CategorySpec
) -> DataFrame:
    events = distinct_events(requests, [*EDGE_COLUMNS, category.column])
    return layout.cast_sums_to_bigint(
        rollups.compute_rollup_features(events, SkewProfile(requests), [category])
    )
