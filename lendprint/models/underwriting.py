"""Spark ML models that predict an applicant's outcome from the feature table.

Both are sparse linear models: many of the 153 features are highly correlated, and a credit decision has to be
explainable. A saved model includes its preprocessing stages, so it can score a feature table directly.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from lendprint.functions.sql import literal, alias_exprs
from lendprint.functions.values import finite
from lendprint.layout import FEATURE_TABLE, FEATURES
from lendprint.operators.frames import project, with_columns
from lendprint.scratch import materialize

_log = logging.getLogger(__name__)

# Every fifth user id is held out for evaluation. Those users are scored like all others, but excluded from training.
_IS_HELD_OUT = "user_id % 5 = 0"
# Regularization strength, relative to the standard deviation of the features and target. Chosen by cross-validation.
_REG_PARAM = 0.04
_BATTERY_STATES = ("unplugged", "charging", "full")

# Counts grow quadratically with a handset's traffic, so a signed log transform keeps outliers from dominating the fit.
_INPUT_EXPRS = {
    **{
        name: finite(f"signum({name}) * log1p(abs({name}))")
        for name in FEATURES
        if FEATURE_TABLE[name] != "string"
    },
    **{
        f"battery_{state}": f"double(battery_state = {literal(state)})"
        for state in _BATTERY_STATES
    },
}


@dataclass(frozen=True)
class TrainingResult:
    """Each user's ``split``, target and ``prediction`` from the saved model, along with its test set metrics."""

    predictions: DataFrame
    metrics: Mapping[str, float | None]


def train_profitability_classifier(
    features: DataFrame, labels: DataFrame, model_path: str
) -> TrainingResult:
    """Train a classifier for the probability that a user's ``label`` is 1, and report its test ROC AUC."""

    def build_classifier(_target_stddev: float) -> Estimator:
        return LogisticRegression(
            labelCol="label", regParam=_REG_PARAM, elasticNetParam=0.5, maxIter=30
        )

    predictions = _train(
        features, labels, "label", build_classifier, model_path, uninformed=0.5
    )
    test_df = predictions.filter("split = 'test'")
    has_both_labels = test_df.selectExpr("min(label) < max(label)").first()[0]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
    metrics = {"test_auc": evaluator.evaluate(test_df) if has_both_labels else None}
    _log.info("Saved the profitability classifier to %s: %s", model_path, metrics)
    return TrainingResult(predictions, metrics)


def train_profit_regression(
    features: DataFrame, profits: DataFrame, model_path: str
) -> TrainingResult:
    """Train a regression for a user's ``profit``, and report its test RMSE alongside a training-mean baseline."""

    def build_regressor(target_stddev: float) -> Estimator:
        return LinearRegression(
            labelCol="profit",
            regParam=_REG_PARAM * target_stddev,
            elasticNetParam=0.9,
            solver="normal",
        )

    predictions = _train(
        features, profits, "profit", build_regressor, model_path, uninformed=0.0
    )
    test_profit, train_profit = (
        f"IF(split = '{split}', profit, NULL)" for split in ("test", "train")
    )
    rmse_exprs = {
        "test_rmse": f"sqrt(avg(pow({test_profit} - prediction, 2)))",
        "train_mean_rmse": f"sqrt(var_pop({test_profit}) + pow(avg({test_profit}) - avg({train_profit}), 2))",
    }
    metrics = project(predictions, [], rmse_exprs).first().asDict()
    _log.info("Saved the profit regression to %s: %s", model_path, metrics)
    return TrainingResult(predictions, metrics)


def predict(features: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's ``prediction`` to a feature table. For a classifier it is the probability of class 1."""
    scored = PipelineModel.load(model_path).transform(features)
    if "probability" in scored.columns:
        scored = scored.withColumn("prediction", vector_to_array("probability")[1])
    return project(scored, [*features.columns, "prediction"])


def _train(
    features: DataFrame,
    targets: DataFrame,
    target_col: str,
    build_estimator: Callable[[float], Estimator],
    model_path: str,
    uninformed: float,
) -> DataFrame:
    """Fit a model on the training split, save it, and score all users with the reloaded model.

    If the training target is constant, the model predicts that value. With no training rows it predicts ``uninformed``.
    """
    split_expr = f"CASE WHEN {target_col} IS NULL THEN 'unlabelled' WHEN {_IS_HELD_OUT} THEN 'test' ELSE 'train' END"
    users = materialize(
        with_columns(features.join(targets, "user_id", "left"), {"split": split_expr}),
        "labelled",
    )
    train_df = users.filter("split = 'train'")
    means_expr = f"array({', '.join(f'coalesce(avg({expr}), 0)' for expr in _INPUT_EXPRS.values())})"
    mean, stddev, input_means = train_df.selectExpr(
        f"avg({target_col})", f"stddev_pop({target_col})", means_expr
    ).first()
    if stddev:
        inputs = {
            f"input_{name}": f"coalesce({_INPUT_EXPRS[name]}, {fill!r}D)"
            for name, fill in zip(_INPUT_EXPRS, input_means)
        }
        stages = [
            _build_sql_transformer(inputs),
            VectorAssembler(inputCols=list(inputs), outputCol="features"),
        ]
        examples = materialize(
            project(
                PipelineModel(stages).transform(train_df), ["features", target_col]
            ),
            "examples",
        )
        stages.append(build_estimator(stddev).fit(examples))
    else:
        stages = [
            _build_sql_transformer(
                {"prediction": f"{uninformed if mean is None else mean!r}D"}
            )
        ]
    PipelineModel(stages).save(model_path)
    return materialize(
        project(
            predict(users, model_path), ["user_id", "split", target_col, "prediction"]
        ),
        "predictions",
    )


def _build_sql_transformer(columns: Mapping[str, str]) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(alias_exprs(columns))} FROM __THIS__"
    )
