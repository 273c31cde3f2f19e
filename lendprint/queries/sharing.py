"""Queries on the graph of users and their shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendprint.features import sharing
from lendprint.sources.tables import read_table


def user_device_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one weighted edge per user-device pair, with the degree of both vertices."""
    return sharing.build_user_device_edges(read_table(spark, data_dir, "app_requests"))


def device_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's user count, activity, brands and median app build."""
    return sharing.build_device_profiles(read_table(spark, data_dir, "app_requests"))


def device_neighborhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the union of each target's own events and all events on their devices."""
    requests = read_table(spark, data_dir, "app_requests")
    return sharing.summarize_neighborhoods(
        read_table(spark, data_dir, "target_list"), requests
    )


def shared_device_label_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the known profitability labels of the users who share a device with each target."""
    requests = read_table(spark, data_dir, "app_requests")
    return sharing.compute_label_exposure(
        read_table(spark, data_dir, "target_list"), requests
    )


def device_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sharing rings: the connected components of users linked by shared devices."""
    return sharing.find_sharing_rings(read_table(spark, data_dir, "app_requests"))


def hops_to_unprofitable_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's shortest path length to an unprofitable user, in shared-device hops."""
    requests = read_table(spark, data_dir, "app_requests")
    return sharing.compute_hops_to_unprofitable(
        read_table(spark, data_dir, "target_list"), requests
    )
