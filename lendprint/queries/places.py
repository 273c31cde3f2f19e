"""Location, movement and geocoding queries for users and devices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendprint.features import geocoding, places
from lendprint.features.places import PLACE_KEY
from lendprint.layout import cast_sums_to_bigint
from lendprint.operators.frames import join_blocks, project, with_columns
from lendprint.operators.movement import approx_movement_stats
from lendprint.plans.address_cache import run_backfill_job, upsert_address_cache
from lendprint.queries.inputs import load_telemetry
from lendprint.reports.addresses import build_address_flags, count_address_keys
from lendprint.scratch import scratch_path
from lendprint.sources.addresses import (
    POINT_COLUMNS,
    build_address_index,
    decode_addresses,
    read_addresses,
)
from lendprint.sources.geocoder import recorded_answers
from lendprint.sources.requests import distinct_events
from lendprint.sources.tables import read_table, table_path

# Replaying a chunk of recorded geocoder calls costs only a join, so chunks can be large.
_RECORDED_CHUNK_POINTS = 100_000_000


def modal_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent exact coordinates, their likely home location."""
    return places.compute_modal_location(
        distinct_events(
            read_table(spark, data_dir, "app_requests"), ["user_id", *POINT_COLUMNS]
        )
    )


def user_movement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct location count and pairwise distance statistics for each user."""
    telemetry = load_telemetry(spark, data_dir, PLACE_KEY)
    movement = places.compute_user_movement_features(places.user_places(telemetry))
    return join_blocks(telemetry.users, [movement], "user_id").fillna(0)


def approx_user_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate movement to within 1.3% for each user with a location, without computing pairwise distances."""
    telemetry = load_telemetry(spark, data_dir, PLACE_KEY)
    estimates = approx_movement_stats(
        places.user_places(telemetry), "user_id", telemetry.heavy_users
    )
    return estimates.toDF(
        "user_id", "n_points", "approx_max", "approx_average", "approx_total"
    )


def device_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct location count and pairwise distance statistics for each device."""
    telemetry = load_telemetry(spark, data_dir, PLACE_KEY)
    devices = project(
        telemetry.edges.filter("device IS NOT NULL"), ["device"]
    ).distinct()
    return join_blocks(devices, [places.device_movement(telemetry)], "device").fillna(0)


def device_movement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate location counts and movement over each user's devices, including other users' events on them."""
    return cast_sums_to_bigint(
        places.compute_device_movement_features(
            load_telemetry(spark, data_dir, PLACE_KEY)
        )
    )


def place_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and dwell time per user and location."""
    return places.compute_place_dwell_times(
        load_telemetry(spark, data_dir, ["updated_at", *PLACE_KEY])
    )


def address_flag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each cached address and return its keys and the seven address flags."""
    return build_address_flags(_load_address_cache(spark, data_dir))


def address_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key frequencies in the cached addresses to help decide which keys to use as flags."""
    return count_address_keys(_load_address_cache(spark, data_dir))


def address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven address flags for each user's modal location, defaulting to 0 if the address is unknown."""
    requests = read_table(spark, data_dir, "app_requests")
    flags = places.address_features(
        distinct_events(requests, ["user_id", *POINT_COLUMNS]),
        _load_address_cache(spark, data_dir),
    )
    users = project(requests.filter("user_id IS NOT NULL"), ["user_id"]).distinct()
    return join_blocks(users, [flags], "user_id").fillna(0)


def address_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each visited point from the cache, falling back to the nearest gazetteer entry."""
    requests = read_table(spark, data_dir, "app_requests")
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return geocoding.resolve_addresses(
        requests, _load_address_cache(spark, data_dir), gazetteer
    )


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that still need geocoding before every target has address flags."""
    target_list = read_table(spark, data_dir, "target_list")
    requests = read_table(spark, data_dir, "app_requests")
    address_index = build_address_index(
        decode_addresses(_load_address_cache(spark, data_dir))
    )
    return geocoding.build_geocode_backlog(target_list, requests, address_index)


def address_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the address cache by point and insert addresses for the targets' uncached points."""
    cache = upsert_address_cache(
        read_table(spark, data_dir, "target_list"),
        read_table(spark, data_dir, "app_requests"),
        _load_address_cache(spark, data_dir),
        read_table(spark, data_dir, "gazetteer"),
        output=scratch_path(spark, "addresses"),
        quarantine=scratch_path(spark, "quarantine"),
    )
    return cache.selectExpr(
        *POINT_COLUMNS, "lat_long", "string(address) AS address", "action", "source_id"
    )


def remote_geocode_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the targets' uncached home locations by replaying recorded geocoder calls, including retries."""
    responses = run_backfill_job(
        read_table(spark, data_dir, "target_list"),
        read_table(spark, data_dir, "app_requests"),
        _load_address_cache(spark, data_dir),
        ask=partial(
            recorded_answers, replies=read_table(spark, data_dir, "geocoder_replies")
        ),
        progress=scratch_path(spark, "answers"),
        output=scratch_path(spark, "addresses"),
        chunk_points=_RECORDED_CHUNK_POINTS,
    )
    return with_columns(responses, {"address": "string(address)"})


def _load_address_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_addresses(spark, table_path(data_dir, "address_cache"))
