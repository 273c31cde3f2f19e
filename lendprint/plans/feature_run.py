"""Main job: build the underwriting feature CSV from a target list, telemetry and cached addresses."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendprint import schemas
from lendprint.features.neighborhoods import Neighborhoods, get_applicant_requests
from lendprint.features.table import iter_user_feature_batches
from lendprint.features.targets import get_target_users
from lendprint.features.telemetry import SkewProfile
from lendprint.layout import FEATURE_TABLE, zero_legacy_features
from lendprint.operators.frames import empty_frame, project
from lendprint.plans.ingest import events_from_documents
from lendprint.scratch import (
    run_in_parallel,
    materialize,
    materialize_result,
    release,
    scratch_scope,
)
from lendprint.session import MAX_GROUP_ROWS, lookup_session
from lendprint.sources.addresses import read_addresses
from lendprint.sources.csv_tables import read_targets, write_csv_table, write_features
from lendprint.sources.files import generate_run_name
from lendprint.sources.lookup_store import LookupStore
from lendprint.sources.requests import IS_OFF_GRID, off_grid_events, read_requests

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureRun:
    """The written feature table and its reports, which are stored under ``<output>.reports``.

    The reports list targets skipped for having no device and events whose coordinates do not map to a grid point.
    """

    features: DataFrame
    skipped_targets: DataFrame
    off_grid_events: DataFrame


@dataclass(frozen=True)
class ApplicantResult:
    """One applicant's feature row, or an empty DataFrame and a message explaining why."""

    features: DataFrame
    message: str | None = None


def run_feature_job(
    spark: SparkSession,
    targets: str,
    telemetry: str,
    addresses: str,
    output: str,
    legacy_zeros: bool = False,
) -> FeatureRun:
    """Compute features for all targets from the flat archive, overwriting any existing output.

    ``legacy_zeros`` zeroes the 17 features that were always 0 in legacy output.
    """
    return _execute_feature_run(
        spark, targets, read_requests(spark, telemetry), addresses, output, legacy_zeros
    )


def run_document_feature_job(
    spark: SparkSession,
    documents: str,
    targets: str,
    addresses: str,
    output: str,
    quarantine: str,
    legacy_zeros: bool = False,
) -> FeatureRun:
    """Compute features for all targets directly from JSON Lines documents, quarantining invalid lines."""
    with scratch_scope(spark):
        events = materialize(
            project(events_from_documents(spark, documents, quarantine), schemas.EVENT),
            "events",
        )
        return _execute_feature_run(
            spark, targets, events, addresses, output, legacy_zeros
        )


def run_stored_feature_job(
    spark: SparkSession,
    targets: str,
    store: str,
    addresses: str,
    output: str,
    legacy_zeros: bool = False,
) -> FeatureRun:
    """Like ``run_feature_job``, but read only the targets' neighborhoods from a ``LookupStore``.

    The features are identical. The off-grid report covers only events in those neighborhoods.
    """
    with scratch_scope(spark):
        requests = LookupStore(spark, store).fetch_users(
            get_target_users(read_targets(spark, targets))
        )
        return _execute_feature_run(
            spark,
            targets,
            materialize(requests, "fetched"),
            addresses,
            output,
            legacy_zeros,
        )


def applicant_features(
    spark: SparkSession, user_id: int, telemetry: str, addresses: str
) -> ApplicantResult:
    """Compute one applicant's features from their own requests and all requests on their devices."""
    return _compute_applicant_result(
        spark,
        user_id,
        get_applicant_requests(read_requests(spark, telemetry), user_id),
        addresses,
    )


def stored_applicant_features(
    spark: SparkSession, user_id: int, store: str, addresses: str
) -> ApplicantResult:
    """Like ``applicant_features``, but read only the rows under the applicant's storage keys in a ``LookupStore``."""
    lookup_store = LookupStore(spark, store)
    storage_keys = lookup_store.shelves_of(
        spark.sql(f"SELECT {int(user_id)}L AS user_id")
    )
    requests = (
        None
        if storage_keys.filter("device IS NOT NULL").isEmpty()
        else lookup_store.fetch_shelves(storage_keys)
    )
    result = _compute_applicant_result(spark, user_id, requests, addresses)
    release(storage_keys)
    return result


def _compute_applicant_result(
    spark: SparkSession, user_id: int, requests: DataFrame | None, addresses: str
) -> ApplicantResult:
    if requests is None:
        return ApplicantResult(
            empty_frame(spark, FEATURE_TABLE), f"User {user_id} has no devices."
        )

    def compute_features() -> DataFrame:
        input_df = materialize(requests, "needed")
        skew = SkewProfile(input_df)
        if skew.n_rows <= MAX_GROUP_ROWS.of(spark):
            input_df = (
                lookup_session(spark)
                .read.schema(input_df.schema)
                .parquet(*input_df.inputFiles())
            )
        applicant = input_df.sparkSession.sql(f"SELECT {int(user_id)}L AS user_id")
        return next(
            iter_user_feature_batches(
                input_df,
                skew,
                applicant,
                read_addresses(input_df.sparkSession, addresses),
            )
        )

    return ApplicantResult(materialize_result(spark, compute_features, "applicant"))


def _execute_feature_run(
    spark: SparkSession,
    targets: str,
    requests: DataFrame,
    addresses: str,
    output: str,
    legacy_zeros: bool,
) -> FeatureRun:
    users = get_target_users(read_targets(spark, targets))
    reports_dir = f"{output.rstrip('/')}.reports/{generate_run_name()}"
    with scratch_scope(spark):
        neighborhoods = Neighborhoods(requests, {"off_grid": f"bool_or({IS_OFF_GRID})"})

        def write_feature_table() -> DataFrame:
            features = next(
                iter_user_feature_batches(
                    *neighborhoods.needed_for(users),
                    users,
                    read_addresses(spark, addresses),
                )
            )
            return write_features(
                zero_legacy_features(features) if legacy_zeros else features, output
            )

        def write_off_grid_report() -> DataFrame:
            candidates = (
                requests.filter("false")
                if neighborhoods.edges.filter("off_grid").isEmpty()
                else requests
            )
            return write_csv_table(
                off_grid_events(candidates), f"{reports_dir}/off_grid_events"
            )

        feature_table, off_grid = run_in_parallel(
            spark, write_feature_table, write_off_grid_report
        )
    skipped = write_csv_table(
        users.join(feature_table, "user_id", "left_anti"),
        f"{reports_dir}/skipped_targets",
    )
    _log.info(
        "Wrote the features to %s. The targets who have no device are listed under %s.",
        output,
        reports_dir,
    )
    return FeatureRun(feature_table, skipped, off_grid)
