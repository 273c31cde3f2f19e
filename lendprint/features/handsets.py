"""Device health and software features per user."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.features.telemetry import SkewProfile, Telemetry
from lendprint.functions.labels import extract_locale_language, parse_version
from lendprint.functions.values import percentage
from lendprint.operators.frames import aggregate, with_columns
from lendprint.operators.medians import group_medians, weighted_median
from lendprint.operators.skew import skew_join

HEALTH_COLUMNS = (
    "memory_used",
    "memory_total",
    "disk_available",
    "disk_total",
    "pin_or_fingerprint_set",
)


def paired_sums(numerator: str, denominator: str) -> tuple[str, str]:
    """Return SQL expressions that sum two columns over the rows where both are non-null."""
    return (
        f"sum(IF({denominator} IS NULL, NULL, {numerator}))",
        f"sum(IF({numerator} IS NULL, NULL, {denominator}))",
    )


# Percentage of memory used, percentage of disk free, and fraction of requests made with a screen lock set.
HEALTH_FEATURES = {
    "memory_pct": percentage(*paired_sums("memory_used", "memory_total")),
    "disk_pct": percentage(*paired_sums("disk_available", "disk_total")),
    "pin_or_fingerprint_ratio": "count_if(pin_or_fingerprint_set = 'yes') / greatest(count(pin_or_fingerprint_set), 1)",
}


def compute_health_features(events: DataFrame) -> DataFrame:
    """Compute ``HEALTH_FEATURES`` over all of each user's events."""
    return aggregate(events.filter("user_id IS NOT NULL"), ["user_id"], HEALTH_FEATURES)


def compute_device_median_builds(events: DataFrame, skew: SkewProfile) -> DataFrame:
    """Compute each device's ``median_build`` over all its events. Devices that never report a build are omitted."""
    events_with_build = events.filter("device IS NOT NULL AND build IS NOT NULL")
    return group_medians(
        events_with_build, ["device"], {"median_build": "build"}, skew.devices
    )


def compute_median_build_feature(telemetry: Telemetry) -> DataFrame:
    """Compute the median of each user's per-device median builds, weighted by their event count on each device."""
    builds = compute_device_median_builds(telemetry.events, telemetry.skew)
    edge_skew = telemetry.edge_skew
    user_builds = skew_join(
        telemetry.edges.filter("wanted"),
        builds,
        ["device"],
        edge_skew.devices,
        "user_id",
        "inner",
    )
    medians = weighted_median(
        user_builds, ["user_id"], "median_build", "n_events", edge_skew.users
    )
    return medians.withColumnRenamed("median_build", "Phone_Build_Median")


def compute_os_locale_features(telemetry: Telemetry) -> DataFrame:
    """Compute each user's distinct OS version count, highest OS version and distinct language count (at least 1)."""
    raw = telemetry.counted(["os_text", "locale_text"]).filter(
        "kept AND device IS NOT NULL"
    )
    parsed = with_columns(
        raw,
        {
            "version": parse_version("os_text"),
            "language": extract_locale_language("locale_text"),
        },
    )
    return aggregate(
        parsed,
        ["user_id"],
        {
            "different_os_versions": "count(DISTINCT version)",
            "latest_os_version": "max(version)",
            "different_locales": "greatest(count(DISTINCT language), 1)",
        },
    )
