"""Event-level queries over the archive: user timelines, page mapping and missing-value imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendprint.features.places import PLACE_KEY
from lendprint.features.telemetry import SkewProfile, materialize_events
from lendprint.functions.labels import parse_version
from lendprint.operators.frames import project, with_columns
from lendprint.operators.impute import fill_group_mode, fill_recent_mode
from lendprint.plans.ingest import export_timelines
from lendprint.queries.inputs import load_telemetry
from lendprint.scratch import scratch_path
from lendprint.sources.requests import distinct_events
from lendprint.sources.tables import read_table, table_path


def user_timeline_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's events in chronological order, with the time since the previous event."""
    return export_timelines(
        spark, table_path(data_dir, "app_requests"), scratch_path(spark, "timelines")
    )


def event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's URL token and the app page it maps to."""
    return distinct_events(
        read_table(spark, data_dir, "app_requests"), ["token", "page"]
    )


def fill_speed_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing speed and altitude with the device mean, falling back to the user mean, then 0."""
    sensor_columns = ["speed", "altitude"]
    return project(
        load_telemetry(spark, data_dir, sensor_columns).filled(sensor_columns),
        ["event_id", "user_id", *sensor_columns],
    )


def fill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing grid coordinates with the device mode, treating latitude and longitude independently."""
    requests = read_table(spark, data_dir, "app_requests")
    skew = SkewProfile(requests)
    events = project(
        materialize_events(requests, PLACE_KEY, skew),
        ["event_id", "user_id", "device", *PLACE_KEY],
    )
    return fill_group_mode(events, "device", PLACE_KEY, skew.devices, "event_id")


def fill_handset_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute carrier and OS version with the device mode, and locale with the user mode, for retained events."""
    label_columns = ["carrier", "os_text", "locale_text"]
    telemetry = load_telemetry(spark, data_dir, label_columns)
    retained_events = telemetry.filled(label_columns).filter(
        "kept AND device IS NOT NULL"
    )
    imputed_events = fill_group_mode(
        retained_events, "user_id", ["locale_text"], telemetry.heavy_users, "event_id"
    )
    column_aliases = {"os_version": "os_text", "locale": "locale_text"}
    return project(
        imputed_events, ["event_id", "user_id", "device", "carrier"], column_aliases
    )


def fill_os_recent_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse OS versions as numbers and impute nulls with the mode of the device's last five non-null values."""
    requests = read_table(spark, data_dir, "app_requests")
    events = distinct_events(
        requests.filter("user_id IS NOT NULL AND device != ''"),
        ["user_id", "device", "updated_at", "os_version"],
    )
    parsed_events = with_columns(events, {"os_version": parse_version("os_version")})
    order_by = ["user_id", "updated_at", "event_id"]
    imputed_events = fill_recent_mode(
        parsed_events, "device", "os_version", order_by, SkewProfile(requests).devices
    )
    return project(imputed_events, ["event_id", "device", "os_version", "was_filled"])
