"""Feature screening: how well each feature separates good and bad applicants, and its drift since model training.

Both reports aggregate the table to counts per feature and value and compute exact ranks, splitting high-cardinality
features across tasks. Values are rounded to six decimals for comparison. Results for features that depend on per-user
location clustering are reported in a separate column, because a different clustering would give different results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lendprint.functions.sql import is_one_of, literal
from lendprint.functions.values import round_to_six_decimals
from lendprint.layout import FEATURE_ARRAYS, NUMERIC_FEATURES
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.ordered import group_sum, running_sum, scan_groups
from lendprint.operators.skew import HeavyKeys
from lendprint.scratch import materialize

_NUM_BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_BIN_SHARE = "1e-4"

_UNPIVOT_EXPR = f"posexplode(array({', '.join(f'double({name})' for name in NUMERIC_FEATURES)})) AS (position, raw)"
_ROUNDED_VALUE_EXPR = f"{round_to_six_decimals('raw')} AS value"
_FEATURE_NAMES_EXPR = f"array({', '.join(map(literal, NUMERIC_FEATURES))})"
_IS_CLUSTERED = is_one_of("feature", FEATURE_ARRAYS["location_values"])


def univariate_auc_report(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each numeric feature's ``auc``, and its non-null count and mean for profitable and unprofitable users.

    AUC is the probability that a profitable user has a larger value than an unprofitable one, with ties counting half.
    """
    labelled = features.join(labels.filter("label IS NOT NULL"), "user_id").selectExpr(
        "label", _UNPIVOT_EXPR
    )
    label_aggregations = {
        "good": "count_if(label = 1)",
        "bad": "count_if(label = 0)",
        "good_sum": "sum(IF(label = 1, raw, NULL))",
        "bad_sum": "sum(IF(label = 0, raw, NULL))",
    }
    value_counts = materialize(
        aggregate(labelled, ["position", _ROUNDED_VALUE_EXPR], label_aggregations),
        "value_counts",
    )
    window_columns = {"bad_so_far": running_sum("IF(value IS NULL, 0, bad)")}
    ranked = scan_groups(
        value_counts,
        ["position"],
        ["value"],
        HeavyKeys.find(value_counts, ["position"]),
        window_columns,
    )
    n_good, n_bad = (
        f"sum(IF(value IS NULL, 0, {count_column}))" for count_column in ("good", "bad")
    )
    statistics = {
        "n_profitable": n_good,
        "n_unprofitable": n_bad,
        "mean_profitable": f"try_divide(sum(good_sum), {n_good})",
        "mean_unprofitable": f"try_divide(sum(bad_sum), {n_bad})",
        "auc": f"try_divide(sum(IF(value IS NULL, 0, good * (bad_so_far - bad / 2))), double({n_good}) * {n_bad})",
    }
    feature_stats = aggregate(
        ranked, ["position"], {"n_labelled": "sum(good + bad)", **statistics}
    )
    feature_names = features.sparkSession.sql(
        f"SELECT posexplode({_FEATURE_NAMES_EXPR}) AS (position, feature)"
    )
    report = feature_names.join(feature_stats, "position", "left").fillna(
        0, ["n_labelled", "n_profitable", "n_unprofitable"]
    )
    columns = {name: f"IF({_IS_CLUSTERED}, NULL, {name})" for name in statistics}
    location_stats = f"IF({_IS_CLUSTERED}, array({', '.join(statistics)}), array())"
    return project(
        report, ["feature", "n_labelled"], {**columns, "location_stats": location_stats}
    )


def drift_report(
    features: DataFrame, target_list: DataFrame, first_month: date
) -> DataFrame:
    """Return the population stability index (PSI) per numeric feature and month, starting at ``first_month``.

    The baseline is all months before ``first_month``. Users are assigned to the month of their first decision. The
    bins are the baseline's deciles, plus one for nulls.
    """
    month_expr = "trunc(date(min(decided_at)), 'month')"
    cohort_columns = {
        "month_start": f"IF({month_expr} < DATE'{first_month}', NULL, {month_expr})"
    }
    cohorts = aggregate(
        target_list.filter("decided_at IS NOT NULL"), ["user_id"], cohort_columns
    )
    unpivoted = features.join(cohorts, "user_id").selectExpr(
        "month_start", _UNPIVOT_EXPR
    )
    value_counts = materialize(
        aggregate(
            unpivoted,
            ["position", "month_start", _ROUNDED_VALUE_EXPR],
            {"n": "count(*)"},
        ),
        "value_counts",
    )

    baseline_counts = value_counts.filter("month_start IS NULL AND value IS NOT NULL")
    window_columns = {"so_far": running_sum("n"), "total": group_sum("n")}
    ranked = scan_groups(
        baseline_counts,
        ["position"],
        ["value"],
        HeavyKeys.find(baseline_counts, ["position"]),
        window_columns,
    )
    deciles = {
        f"cut_{k}": f"min(IF({_NUM_BINS} * so_far >= {k} * total, value, NULL))"
        for k in range(1, _NUM_BINS)
    }
    bin_expr = f"IF(value IS NULL, {_NUM_BINS}, {' + '.join(f'IF({edge} < value, 1, 0)' for edge in deciles)})"
    # One row per feature, so it is small enough to broadcast.
    bin_edges = broadcast(aggregate(ranked, ["position"], deciles))
    binned = with_columns(
        value_counts.join(bin_edges, "position", "left"), {"bin": bin_expr}
    )

    bin_shares = ", ".join(
        f"greatest(sum(IF(bin = {k}, n, 0)) / sum(n), {_MIN_BIN_SHARE})"
        for k in range(_NUM_BINS + 1)
    )
    histograms = aggregate(
        binned,
        ["position", "month_start"],
        {"n_users": "sum(n)", "shares": f"array({bin_shares})"},
    )
    baseline_expr = "max(IF(month_start IS NULL, struct(n_users, shares), NULL)) OVER (PARTITION BY position)"
    with_baseline = with_columns(
        histograms,
        {"feature": f"{_FEATURE_NAMES_EXPR}[position]", "baseline": baseline_expr},
    )
    psi_terms = "zip_with(shares, baseline.shares, (p, q) -> (p - q) * ln(p / q))"
    psi_expr = f"aggregate({psi_terms}, 0D, (total, term) -> total + term)"
    columns = {
        "n_baseline": "coalesce(baseline.n_users, 0)",
        "psi": f"IF({_IS_CLUSTERED}, NULL, {psi_expr})",
        "location_psi": f"IF({_IS_CLUSTERED}, {psi_expr}, NULL)",
    }
    return project(
        with_baseline.filter("month_start IS NOT NULL"),
        ["feature", "month_start", "n_users"],
        columns,
    )
