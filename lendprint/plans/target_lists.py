"""Jobs that prepare the list of users to underwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendprint.features.targets import filter_targets_with_features
from lendprint.operators.frames import project
from lendprint.plans.ingest import write_quarantine
from lendprint.scratch import materialize
from lendprint.sources.csv_tables import read_features, read_targets, write_csv_table
from lendprint.sources.tables import write_table
from lendprint.sources.uploads import parse_uploads


def filter_target_list(
    spark: SparkSession, targets_path: str, features_path: str, output_path: str
) -> DataFrame:
    """Filter a target CSV to the users present in a feature CSV and write the result, keeping all columns."""
    return write_csv_table(
        filter_targets_with_features(
            read_targets(spark, targets_path), read_features(spark, features_path)
        ),
        output_path,
    )


def load_uploads(
    uploads: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Parse uploaded target lists, write valid lines to a typed table and quarantine invalid ones.

    Returns all lines with their validation status.
    """
    parsed_lines = materialize(parse_uploads(uploads), "upload_lines")
    write_table(
        parsed_lines.filter("status = 'ok'").drop("status", "line_text"), output_path
    )
    rejected_lines = project(
        parsed_lines.filter("status != 'ok'"),
        ["file_name", "line_no", "status", "line_text"],
    )
    write_quarantine(rejected_lines, quarantine_path)
    return parsed_lines.drop("line_text")
