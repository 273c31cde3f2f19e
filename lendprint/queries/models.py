"""Queries that train models on the features and return per-user predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendprint.features.targets import compute_target_labels, compute_target_profits
from lendprint.models import segments, underwriting
from lendprint.queries.inputs import flat_features
from lendprint.scratch import scratch_path
from lendprint.sources.requests import distinct_events
from lendprint.sources.tables import read_table


def profitability_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each applicant is profitable."""
    labels = compute_target_labels(read_table(spark, data_dir, "target_list"))
    model_path = scratch_path(spark, "model")
    training_result = underwriting.train_profitability_classifier(
        flat_features(spark, data_dir), labels, model_path
    )
    return training_result.predictions.withColumnRenamed("prediction", "score")


def profit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each applicant's expected profit."""
    profits = compute_target_profits(read_table(spark, data_dir, "target_list"))
    model_path = scratch_path(spark, "model")
    training_result = underwriting.train_profit_regression(
        flat_features(spark, data_dir), profits, model_path
    )
    return training_result.predictions.withColumnRenamed(
        "prediction", "predicted_profit"
    )


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their app usage per day period."""
    requests = read_table(spark, data_dir, "app_requests")
    return segments.usage_segments(distinct_events(requests, ["user_id", "day_period"]))
