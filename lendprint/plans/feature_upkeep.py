"""Feature table maintenance jobs: schema migration, resuming interrupted runs and incremental refresh."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendprint.features.neighborhoods import Neighborhoods
from lendprint.features.table import iter_user_feature_batches, user_features
from lendprint.features.targets import get_target_users
from lendprint.functions.values import blank_to_null
from lendprint.layout import FEATURE_TABLE
from lendprint.operators.frames import (
    conform_schema,
    join_blocks,
    latest_per_key,
    project,
    with_columns,
)
from lendprint.reports.run_diff import RunDiff, compare_runs
from lendprint.scratch import materialize_result, scratch_scope
from lendprint.sources.addresses import read_addresses
from lendprint.sources.csv_tables import (
    read_features,
    read_targets,
    write_csv_table,
    write_features,
)
from lendprint.sources.keyed_table import KeyedTable
from lendprint.sources.requests import read_requests
from lendprint.sources.tables import write_table

_log = logging.getLogger(__name__)


def conform_features(earlier: DataFrame) -> DataFrame:
    """Deduplicate feature rows by user and conform them to the current schema, filling missing features with 0.

    Keeps each user's row with the highest ``row_id``. Without that column, the choice is arbitrary but deterministic.
    """
    latest = latest_per_key(
        earlier,
        ["user_id"],
        ["row_id" if "row_id" in earlier.columns else "xxhash64(*)"],
    )
    conformed = conform_schema(
        latest.filter("user_id IS NOT NULL"), FEATURE_TABLE, default="0"
    )
    return with_columns(conformed, {"battery_state": blank_to_null("battery_state")})


def run_conform_job(spark: SparkSession, earlier: str, output: str) -> DataFrame:
    """Migrate a feature CSV from an older schema to the current one."""
    return write_features(conform_features(read_features(spark, earlier)), output)


def run_diff_job(spark: SparkSession, old: str, new: str, output: str) -> RunDiff:
    """Compare two feature CSVs, which may have different schemas.

    Writes two tables under ``output``: ``users`` (Parquet) with the per-user changes, and ``unmatched_features`` (CSV)
    with the features present in only one schema.
    """
    diff = compare_runs(read_features(spark, old), read_features(spark, new))
    sides = dict.fromkeys(diff.only_in_old, "old") | dict.fromkeys(
        diff.only_in_new, "new"
    )
    unmatched = pa.table(
        [list(sides), list(sides.values())],
        schema=pa.schema({"feature": "str", "only_in": "str"}),
    )
    write_csv_table(
        spark.createDataFrame(unmatched).coalesce(1), f"{output}/unmatched_features"
    )
    _log.info(
        "%d features are only in %s, and %d only in %s.",
        len(diff.only_in_old),
        old,
        len(diff.only_in_new),
        new,
    )
    return replace(diff, users=write_table(diff.users, f"{output}/users"))


def resume_feature_job(
    spark: SparkSession,
    targets: str,
    telemetry: str,
    addresses: str,
    earlier: str,
    progress: str,
    output: str,
    num_batches: int = 2,
) -> DataFrame:
    """Compute features for the targets missing from the ``earlier`` CSV and write the combined table.

    Each completed batch is checkpointed under ``progress``, so a restart computes only the remaining users. The
    ``origin`` column of the result is either 'earlier' or 'computed'.
    """
    checkpoint = KeyedTable(
        spark, progress, {**FEATURE_TABLE, "origin": "string"}, ["user_id"]
    )
    if checkpoint.version() < 0:
        checkpoint.upsert(
            with_columns(
                conform_features(read_features(spark, earlier)), {"origin": "'earlier'"}
            )
        )
    requests = read_requests(spark, telemetry)
    pending = get_target_users(read_targets(spark, targets)).join(
        checkpoint.read(), "user_id", "left_anti"
    )
    with scratch_scope(spark):
        neighborhoods = Neighborhoods(requests)
        pending = neighborhoods.with_a_device(pending)
        if not pending.isEmpty():
            input_df, skew = neighborhoods.needed_for(pending)
            for batch in iter_user_feature_batches(
                input_df, skew, pending, read_addresses(spark, addresses), num_batches
            ):
                checkpoint.upsert(with_columns(batch, {"origin": "'computed'"}))
    combined = checkpoint.read()
    write_features(combined, output)
    return combined


def feature_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the feature store at ``path``."""
    return KeyedTable(spark, path, FEATURE_TABLE, ["user_id"])


def start_feature_store(
    store: KeyedTable,
    target_list: DataFrame,
    requests: DataFrame,
    addresses: DataFrame,
    before: datetime,
) -> None:
    """Initialize the store with features for all targets, using the requests archived ``before`` the given time."""
    historical_requests = requests.filter(f"NOT {_archived_since_predicate(before)}")
    with scratch_scope(store.spark):
        store.upsert(
            user_features(historical_requests, get_target_users(target_list), addresses)
        )


def refresh_feature_store(
    store: KeyedTable,
    target_list: DataFrame,
    requests: DataFrame,
    addresses: DataFrame,
    since: datetime,
) -> DataFrame:
    """Upsert features for targets that have no row or are affected by requests archived ``since`` the given time.

    A user is affected by their own new requests and by any new request on one of their devices. Returns the refreshed
    table with a ``change`` column: 'inserted', 'updated' or 'untouched'.
    """

    def upsert_pending_users() -> DataFrame:
        neighborhoods = Neighborhoods(
            requests, {"has_new": f"bool_or({_archived_since_predicate(since)})"}
        )
        existing = project(store.read(), ["user_id"], {"was_stored": "true"})
        affected = with_columns(
            neighborhoods.users_near("has_new"), {"is_affected": "true"}
        )
        targets = join_blocks(
            get_target_users(target_list), [existing, affected], "user_id"
        )
        pending = neighborhoods.with_a_device(
            targets.filter("is_affected OR was_stored IS NULL")
        )
        if not pending.isEmpty():
            store.upsert(
                next(
                    iter_user_feature_batches(
                        *neighborhoods.needed_for(pending), pending, addresses
                    )
                )
            )
        return project(
            pending, ["user_id"], {"change": "IF(was_stored, 'updated', 'inserted')"}
        )

    changes = materialize_result(store.spark, upsert_pending_users, "changes")
    return store.read().join(changes, "user_id", "left").fillna("untouched", ["change"])


def _archived_since_predicate(cutoff: datetime) -> str:
    """Return a SQL predicate for requests archived at or after ``cutoff``.

    A null ``archived_at`` counts as new, because an unnecessary recomputation is safer than a missed change.
    """
    return (
        f"(archived_at >= TIMESTAMP_NTZ '{cutoff.isoformat()}' OR archived_at IS NULL)"
    )
