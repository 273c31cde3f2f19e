"""Test that models learn a synthetic signal and are evaluated on held-out users without data leakage."""

import math
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from lendprint.layout import FEATURE_TABLE
from lendprint.models import segments, underwriting
from lendprint.operators.frames import conform_schema
from lendprint.queries import models
from tests.support import collect_by_key, make_df, collect_rows


def _uniform(seed):
    return f"(pmod(xxhash64(id, {seed}), 1000) / 1000)"


@pytest.fixture(scope="module")
def applicants(spark):
    """Generate applicants whose profit increases with free disk space and decreases with night usage.

    Most features are null, and one has an extreme outlier.
    """
    return spark.range(1500).selectExpr(
        "id AS user_id",
        f"IF(id % 11 = 0, NULL, 100 * {_uniform(1)}) AS disk_pct",
        f"bigint(30 * {_uniform(2)}) AS Associated_User_Night_Count",
        f"IF(id = 5, 1e15, {_uniform(3)}) AS User_Total_Movement",
        f"IF(id % 7 = 0, NULL, 900 * ({_uniform(1)} - {_uniform(2)} + {_uniform(4)} - 0.5)) AS profit",
        "int(profit > 0) AS label",
    )


def _predictions(result):
    return {
        user_id: row["prediction"]
        for user_id, row in collect_by_key(result.predictions, "user_id").items()
    }


def test_classifier(applicants, tmp_path):
    features = conform_schema(applicants, FEATURE_TABLE)
    train = underwriting.train_profitability_classifier
    result = train(
        features, applicants.select("user_id", "label"), str(tmp_path / "model")
    )
    scores = _predictions(result)
    assert len(scores) == 1500 and all(0 <= score <= 1 for score in scores.values())

    test_rows = collect_rows(result.predictions.where("split = 'test'"))
    positive_scores, negative_scores = (
        np.array([row["prediction"] for row in test_rows if row["label"] == label])
        for label in (1, 0)
    )
    assert result.metrics["test_auc"] == pytest.approx(
        (positive_scores[:, None] > negative_scores).mean(), abs=0.01
    )
    assert result.metrics["test_auc"] > 0.8

    flipped_labels = applicants.selectExpr(
        "user_id", "IF(user_id % 5 = 0, 1 - label, label) AS label"
    )
    assert _predictions(
        train(features, flipped_labels, str(tmp_path / "flipped"))
    ) == pytest.approx(scores)


def test_regression(applicants, tmp_path):
    features = conform_schema(applicants, FEATURE_TABLE)
    train = underwriting.train_profit_regression
    result = train(
        features, applicants.select("user_id", "profit"), str(tmp_path / "model")
    )
    rows = result.predictions.toPandas()
    test_rows = rows[rows.split == "test"]
    train_mean = rows[rows.split == "train"].profit.mean()
    rmses = [
        math.sqrt(((test_rows.profit - prediction) ** 2).mean())
        for prediction in (test_rows.prediction, train_mean)
    ]
    assert list(result.metrics.values()) == pytest.approx(rmses)
    assert rmses[0] < 0.8 * rmses[1] and np.isfinite(rows.prediction).all()

    perturbed_targets = applicants.selectExpr(
        "user_id", "IF(user_id % 5 = 0, -9 * profit, profit) AS profit"
    )
    assert _predictions(
        train(features, perturbed_targets, str(tmp_path / "changed"))
    ) == pytest.approx(_predictions(result))


@pytest.mark.parametrize(("label", "score"), [("0", 0.0), ("int(NULL)", 0.5)])
def test_classifier_predicts_constant_score_with_fewer_than_two_classes(
    applicants, tmp_path, label, score
):
    features = conform_schema(applicants, FEATURE_TABLE)
    labels = applicants.selectExpr("user_id", f"{label} AS label")
    result = underwriting.train_profitability_classifier(
        features, labels, str(tmp_path / "model")
    )
    assert set(_predictions(result).values()) == {score} and result.metrics == {
        "test_auc": None
    }


@pytest.fixture(scope="module")
def sample_dir(spark, data_root):
    """Yield the largest sample directory, caching its feature table so both models reuse it."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "flat_features", cache(models.flat_features))
        yield f"{data_root}/sf0.1"


def test_classifier_quality_on_held_out_users(spark, sample_dir):
    scored = models.profitability_classifier(spark, sample_dir).toPandas()
    test_rows = scored[scored.split == "test"]
    positive_scores, negative_scores = (
        test_rows.score[test_rows.label == label].to_numpy() for label in (1, 0)
    )
    assert len(test_rows) >= 400 and scored.score.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.65


def test_regression_quality_on_held_out_users(spark, sample_dir):
    scored = models.profit_regression(spark, sample_dir).toPandas()
    test_rows = scored[scored.split == "test"]
    train_mean = scored.profit[scored.split == "train"].mean()
    assert len(test_rows) >= 400 and np.isfinite(scored.predicted_profit).all()
    assert np.linalg.norm(
        test_rows.profit - test_rows.predicted_profit
    ) <= 0.95 * np.linalg.norm(test_rows.profit - train_mean)


def test_segments_are_converged_kmeans_clusters_ordered_by_size(spark, small_dir):
    members = defaultdict(list)
    for row in collect_by_key(
        models.usage_segments(spark, small_dir), "user_id"
    ).values():
        members[row["segment"]].append(
            (row["user_id"], [row[column] for column in segments.SHARE_COLUMNS])
        )
    assert sorted(
        members, key=lambda segment: (-len(members[segment]), min(members[segment]))
    ) == [0, 1, 2, 3, 4]
    means = {
        segment: np.mean([shares for _, shares in users], axis=0)
        for segment, users in members.items()
    }
    for segment, users in members.items():
        for _, shares in users:
            assert sum(shares) == pytest.approx(1)
            assert (
                math.dist(shares, means[segment])
                <= min(math.dist(shares, mean) for mean in means.values()) + 1e-9
            )


def test_assigns_one_segment_per_distinct_profile_when_fewer_than_k(spark):
    rows = [
        (9, "Night"),
        (8, "Night"),
        (8, "Night"),
        (5, "Morning"),
        (3, "Evening"),
        (None, "Evening"),
    ]
    result = segments.usage_segments(
        make_df(spark, rows, {"user_id": "bigint", "day_period": "string"})
    )
    assert collect_by_key(result, "user_id", "segment").keys() == {
        (9, 0),
        (8, 0),
        (3, 1),
        (5, 2),
    }
