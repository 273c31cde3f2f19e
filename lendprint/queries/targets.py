"""Queries on the target list of users to underwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendprint import schemas
from lendprint.features import decision_time, targets
from lendprint.features.neighborhoods import Neighborhoods
from lendprint.plans import lookups, target_lists
from lendprint.queries.inputs import export_csv
from lendprint.scratch import scratch_path
from lendprint.sources.lookup_store import LookupStore
from lendprint.sources.requests import select_event_columns
from lendprint.sources.tables import read_table

# Selects the requests for the lookup store's second (incremental) load.
_IS_LATEST_LOAD = "archived_at >= TIMESTAMP_NTZ '2024-06-01 00:00:00'"


def narrow_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the target list to users in an earlier feature table, write it to CSV and read it back."""
    target_list_path = export_csv(spark, data_dir, "target_list")
    earlier_features_path = export_csv(spark, data_dir, "earlier_features")
    return target_lists.filter_target_list(
        spark, target_list_path, earlier_features_path, scratch_path(spark, "targets")
    )


def target_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data row of the uploaded target lists into typed values and a validation status."""
    uploads = read_table(spark, data_dir, "target_uploads")
    return target_lists.load_uploads(
        uploads, scratch_path(spark, "targets"), scratch_path(spark, "quarantine")
    )


def target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user in the target list gets a feature row, and the reason if not."""
    requests = read_table(spark, data_dir, "app_requests")
    return targets.compute_target_status(
        read_table(spark, data_dir, "target_list"), requests
    )


def pending_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets that no earlier run has processed."""
    earlier_features = read_table(spark, data_dir, "earlier_features")
    return targets.get_pending_targets(
        read_table(spark, data_dir, "target_list"), earlier_features
    )


def target_telemetry_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the input for a feature run: the targets' own events and all events on their devices."""
    requests = select_event_columns(
        read_table(spark, data_dir, "app_requests"), schemas.EVENT
    )
    users = targets.get_target_users(read_table(spark, data_dir, "target_list"))
    return Neighborhoods(requests).extract(users).distinct()


def features_at_decision_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key point-in-time features as of each credit decision."""
    requests = read_table(spark, data_dir, "app_requests")
    return decision_time.compute_point_in_time_features(
        read_table(spark, data_dir, "target_list"), requests
    )


def telemetry_lookup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lookup store fetches for each day's applicants and list the applicants with no device."""
    store = LookupStore(spark, scratch_path(spark, "lookup_store"))
    store.add(read_table(spark, data_dir, "app_requests"))
    return lookups.summarize_daily_fetches(
        store,
        read_table(spark, data_dir, "target_list"),
        scratch_path(spark, "skipped"),
    )


def open_applicant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch unlabeled targets' own events from a lookup store built incrementally in two loads."""
    target_list = read_table(spark, data_dir, "target_list")
    labeled_targets = target_list.filter("profitable IN (0, 1)")
    return _build_incremental_store(spark, data_dir).fetch_own(
        targets.get_target_users(target_list).join(
            labeled_targets, "user_id", "left_anti"
        )
    )


def loss_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all events on unprofitable targets' devices from an incrementally built lookup store, for fraud review."""
    store = _build_incremental_store(spark, data_dir)
    unprofitable_users = targets.get_target_users(
        read_table(spark, data_dir, "target_list").filter("profitable = 0")
    )
    return store.fetch_devices(store.shelves_of(unprofitable_users))


def _build_incremental_store(spark: SparkSession, data_dir: str) -> LookupStore:
    store = LookupStore(spark, scratch_path(spark, "lookup_store"))
    for load_filter in (f"NOT {_IS_LATEST_LOAD}", _IS_LATEST_LOAD):
        store.add(read_table(spark, data_dir, "app_requests").filter(load_filter))
    return store
