"""Data quality audits and sketch-based estimates over the archived telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendprint.reports import sketches, telemetry
from lendprint.sources.tables import read_table


def telemetry_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and not-a-number values per column and month."""
    return telemetry.completeness(read_table(spark, data_dir, "app_requests"))


def row_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining per user after each preprocessing step."""
    return telemetry.row_loss_report(read_table(spark, data_dir, "app_requests"))


def page_vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic per page and whether the page is in the feature vocabulary."""
    return telemetry.page_traffic(read_table(spark, data_dir, "app_requests"))


def carrier_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaned value, canonical name and bucket for each raw carrier label."""
    return telemetry.carrier_labels(read_table(spark, data_dir, "app_requests"))


def user_most_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent device, brand, carrier, OS version and locale."""
    return telemetry.most_frequent_values(read_table(spark, data_dir, "app_requests"))


def approx_device_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users, coordinates and active minutes per device."""
    return sketches.device_cardinalities(read_table(spark, data_dir, "app_requests"))


def approx_period_battery_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median battery level per user and day period."""
    return sketches.period_battery_medians(read_table(spark, data_dir, "app_requests"))


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter device IDs by share of traffic, such as emulator defaults."""
    return sketches.find_heavy_hitter_devices(
        read_table(spark, data_dir, "app_requests")
    )
