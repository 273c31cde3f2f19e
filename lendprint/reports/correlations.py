"""Pairwise correlations between numeric features, used to identify redundant features.

The table is scanned once. Each task aggregates its users into moments for every feature pair. Only those moments are
shuffled, so user rows are never exploded into pairs.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendprint.functions.sql import to_ddl, is_one_of, literal, quoted
from lendprint.functions.values import finite, round_to_six_decimals
from lendprint.kernels.moments import PairMoments
from lendprint.layout import FEATURE_ARRAYS, NUMERIC_FEATURES
from lendprint.operators.frames import aggregate, project, with_columns

# Correlations below this magnitude are treated as floating-point noise.
_EPSILON = "1e-9"
_PER_COLUMN_STATS = ("mean", "squares", "low", "high")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature_a, feature_b, n_users, correlation)`` for each column pair, with names in code-point order.

    The Pearson correlation is computed over the ``n_users`` rows where both columns are finite. It is null unless both
    columns vary across those rows after rounding to six decimals.
    """
    names = sorted(columns)
    partition_moments = _compute_partition_moments(df, names)
    pair_window = "OVER (PARTITION BY a, b)"
    mean_shifts = {
        f"shift_{side}": f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window}"
        for side in "ab"
    }
    denominator = " * ".join(
        f"sqrt(sum(squares_{side} + n * shift_{side} * shift_{side}))" for side in "ab"
    )
    has_variance = " AND ".join(
        f"{round_to_six_decimals(f'min(low_{side})')} < {round_to_six_decimals(f'max(high_{side})')}"
        for side in "ab"
    )
    pearson_expr = finite(
        f"try_divide(sum(products + n * shift_a * shift_b), {denominator})"
    )
    correlations = aggregate(
        with_columns(partition_moments, mean_shifts),
        ["a", "b"],
        {"n": "sum(n)", "r": f"IF({has_variance}, {pearson_expr}, NULL)"},
    )

    names_expr = f"array({', '.join(map(literal, names))})"
    b_indices = df.sparkSession.range(1, len(names), numPartitions=1)
    pairs = b_indices.selectExpr(
        "int(id) AS b", "explode(sequence(0, int(id) - 1)) AS a"
    )
    output_columns = {
        "feature_a": f"{names_expr}[a]",
        "feature_b": f"{names_expr}[b]",
        "n_users": "bigint(nvl(n, 0))",
        "correlation": f"CASE WHEN abs(r) < {_EPSILON} THEN 0D WHEN abs(r) > 1 THEN sign(r) ELSE r END",
    }
    return project(pairs.join(correlations, ["a", "b"], "left"), [], output_columns)


def correlation_report(features: DataFrame) -> DataFrame:
    """Return the pairwise correlations of all numeric features.

    If either feature depends on per-user location clustering, the count and correlation are reported in
    ``location_stats`` instead, because a different clustering would give different results.
    """
    is_clustered = " OR ".join(
        is_one_of(f"feature_{side}", FEATURE_ARRAYS["location_values"]) for side in "ab"
    )
    columns = {
        name: f"IF({is_clustered}, NULL, {name})" for name in ("n_users", "correlation")
    }
    location_stats = {
        "location_stats": f"IF({is_clustered}, array({', '.join(columns)}), array())"
    }
    return project(
        pairwise_correlations(features, NUMERIC_FEATURES),
        ["feature_a", "feature_b"],
        columns | location_stats,
    )


def _compute_partition_moments(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute per-partition moments for each column index pair ``a < b`` that has a row where both are finite."""
    n_columns = len(names)
    # Pack into one array, because Spark recomputes the size of every Arrow column after each row it sends to Python.
    packed_values = project(
        df,
        [],
        {"_values": f"array({', '.join(f'double({quoted(name)})' for name in names)})"},
    )

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = PairMoments(n_columns)
        for batch in batches:
            columns = np.ascontiguousarray(
                batch[0]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, n_columns)
                .T
            )
            moments.absorb(
                PairMoments.of(np.where(np.isfinite(columns), columns, np.nan))
            )
        a, b = np.nonzero(np.triu(moments.n, 1))
        fields = {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": moments.n[a, b],
        }
        for name in _PER_COLUMN_STATS:
            fields |= {
                f"{name}_a": getattr(moments, name)[a, b],
                f"{name}_b": getattr(moments, name)[b, a],
            }
        yield pa.record_batch({**fields, "products": moments.products[a, b]})

    moment_columns = [
        "n",
        *(f"{name}_{side}" for name in _PER_COLUMN_STATS for side in "ab"),
        "products",
    ]
    return packed_values.mapInArrow(
        accumulate_moments,
        f"a int, b int, {to_ddl(dict.fromkeys(moment_columns, 'double'))}",
    )
