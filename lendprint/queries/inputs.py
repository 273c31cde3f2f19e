"""Load and export the tables in a data directory in the formats that jobs and feature blocks expect."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lendprint.features.table import user_features
from lendprint.features.targets import get_target_users
from lendprint.features.telemetry import Telemetry
from lendprint.scratch import materialize_result, scratch_path
from lendprint.sources.csv_tables import write_csv_table
from lendprint.sources.documents import write_documents
from lendprint.sources.tables import read_table


def export_csv(spark: SparkSession, data_dir: str, table_name: str) -> str:
    path = scratch_path(spark, table_name)
    write_csv_table(read_table(spark, data_dir, table_name), path)
    return path


def export_json_lines(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "request_docs")
    write_documents(read_table(spark, data_dir, "request_docs"), path)
    return path


def load_telemetry(
    spark: SparkSession,
    data_dir: str,
    columns: Iterable[str],
    count_conditions: Mapping[str, str] | None = None,
) -> Telemetry:
    return Telemetry.prepare(
        read_table(spark, data_dir, "app_requests"), columns, tallies=count_conditions
    )


def flat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    users = get_target_users(read_table(spark, data_dir, "target_list"))
    requests = read_table(spark, data_dir, "app_requests")
    addresses = read_table(spark, data_dir, "address_cache")
    return materialize_result(
        spark, lambda: user_features(requests, users, addresses), "features"
    )
