"""Queries for the 153-feature table. Jobs write 154 flat columns; the queries return them in packed form."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendprint.features.targets import (
    compute_target_labels,
    get_target_users,
    get_user_device_pairs,
)
from lendprint.layout import FEATURE_TABLE, pack_features
from lendprint.operators.frames import aggregate, empty_frame
from lendprint.plans import feature_run, feature_upkeep
from lendprint.queries.inputs import export_csv, export_json_lines, flat_features
from lendprint.reports import correlations, screening
from lendprint.reports import features as reports
from lendprint.scratch import scratch_path
from lendprint.sources.csv_tables import write_features
from lendprint.sources.lookup_store import LookupStore
from lendprint.sources.tables import read_table, table_path

# Incremental refresh watermark: requests archived at or after this time are new to the stored feature table.
LAST_REFRESH = datetime(2024, 6, 28)
# Applicants with a decision before this month form the baseline for drift monitoring.
FIRST_MONITORED_MONTH = date(2024, 4, 1)


def user_feature_table(
    spark: SparkSession, data_dir: str, legacy_zeros: bool = False
) -> DataFrame:
    """Compute underwriting features for each target user with at least one device."""
    result = feature_run.run_feature_job(
        spark,
        targets=export_csv(spark, data_dir, "target_list"),
        telemetry=table_path(data_dir, "app_requests"),
        addresses=table_path(data_dir, "address_cache"),
        output=scratch_path(spark, "features"),
        legacy_zeros=legacy_zeros,
    )
    return pack_features(result.features)


def user_feature_table_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature table for models trained on legacy output, in which 17 features were always 0."""
    return user_feature_table(spark, data_dir, legacy_zeros=True)


def user_feature_table_from_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature table from the raw request documents instead of the archive."""
    result = feature_run.run_document_feature_job(
        spark,
        documents=export_json_lines(spark, data_dir),
        targets=export_csv(spark, data_dir, "target_list"),
        addresses=table_path(data_dir, "address_cache"),
        output=scratch_path(spark, "features"),
        quarantine=scratch_path(spark, "quarantine"),
    )
    return pack_features(result.features)


def user_feature_table_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature table from a lookup store, reading only requests for the target users and their devices."""
    store_path = scratch_path(spark, "lookup_store")
    LookupStore(spark, store_path).add(read_table(spark, data_dir, "app_requests"))
    result = feature_run.run_stored_feature_job(
        spark,
        targets=export_csv(spark, data_dir, "target_list"),
        store=store_path,
        addresses=table_path(data_dir, "address_cache"),
        output=scratch_path(spark, "features"),
    )
    return pack_features(result.features)


def applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-demand features for one applicant, using the target with the most devices as the worst case."""
    user_devices = get_user_device_pairs(read_table(spark, data_dir, "app_requests"))
    targets = get_target_users(read_table(spark, data_dir, "target_list"))
    device_counts = aggregate(
        user_devices, ["user_id"], {"n_devices": "count(*)"}
    ).join(targets, "user_id")
    user_id = device_counts.selectExpr(
        "min_by(user_id, struct(-n_devices, user_id))"
    ).first()[0]
    if user_id is None:
        return pack_features(empty_frame(spark, FEATURE_TABLE))
    telemetry_path = table_path(data_dir, "app_requests")
    addresses_path = table_path(data_dir, "address_cache")
    return pack_features(
        feature_run.applicant_features(
            spark, user_id, telemetry_path, addresses_path
        ).features
    )


def feature_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the feature job, combining the output of previous runs with features for the unprocessed targets."""
    combined = feature_upkeep.resume_feature_job(
        spark,
        targets=export_csv(spark, data_dir, "target_list"),
        telemetry=table_path(data_dir, "app_requests"),
        addresses=table_path(data_dir, "address_cache"),
        earlier=export_csv(spark, data_dir, "earlier_features"),
        progress=scratch_path(spark, "progress"),
        output=scratch_path(spark, "features"),
    )
    return pack_features(combined)


def feature_table_refresh(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Build a feature store as of ``last_refresh``, then upsert the users that newly archived requests may affect."""
    inputs = [
        read_table(spark, data_dir, table)
        for table in ("target_list", "app_requests", "address_cache")
    ]
    store = feature_upkeep.feature_store(spark, scratch_path(spark, "feature_store"))
    feature_upkeep.start_feature_store(store, *inputs, before=last_refresh)
    return pack_features(
        feature_upkeep.refresh_feature_store(store, *inputs, since=last_refresh)
    )


def conform_earlier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate each user's latest row from the narrow legacy schema to the current schema."""
    conformed = feature_upkeep.conform_features(
        read_table(spark, data_dir, "earlier_features")
    )
    return pack_features(write_features(conformed, scratch_path(spark, "features")))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, zero count and range of each numeric feature to detect uninformative features."""
    return reports.feature_profile(flat_features(spark, data_dir))


def feature_outcome_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate AUC for separating profitable from unprofitable users."""
    labels = compute_target_labels(read_table(spark, data_dir, "target_list"))
    return screening.univariate_auc_report(flat_features(spark, data_dir), labels)


def feature_drift_report(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_MONITORED_MONTH
) -> DataFrame:
    """Compute each numeric feature's monthly population stability index (PSI) against the baseline applicants."""
    target_list = read_table(spark, data_dir, "target_list")
    return screening.drift_report(
        flat_features(spark, data_dir), target_list, first_month
    )


def feature_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric features."""
    return correlations.correlation_report(flat_features(spark, data_dir))


def feature_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the users added or dropped since previous runs and the features that changed for each user."""
    old_path = export_csv(spark, data_dir, "earlier_features")
    new_path = scratch_path(spark, "features")
    write_features(flat_features(spark, data_dir), new_path)
    return feature_upkeep.run_diff_job(
        spark, old_path, new_path, scratch_path(spark, "diff")
    ).users
