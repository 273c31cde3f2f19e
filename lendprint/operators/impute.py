"""Group modes, and mode and median imputation of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendprint.functions.values import sorted_median
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.ordered import last_n_per_group
from lendprint.operators.skew import HeavyKeys, skew_join


def group_modes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode per non-null key as ``usual_<column>``, ignoring nulls. Ties go to the smallest value.

    All columns are counted in one pass, and only counts per value are shuffled.
    """
    key_col = expr(key)
    value_cols = [expr(column) for column in columns]
    counts = (
        df.filter(f"{key} IS NOT NULL")
        .groupingSets(
            [[key_col, value_col] for value_col in value_cols], key_col, *value_cols
        )
        .agg(expr("count(*) AS _rows"))
    )
    return aggregate(
        counts,
        [key],
        {
            f"usual_{name}": f"min(IF({name} IS NULL, NULL, struct(-_rows, {name}))).{name}"
            for name in columns
        },
    )


def fill_group_mode(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    heavy_keys: HeavyKeys,
    salt_by: str,
    voters: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in each column with the group's mode, and add ``was_filled``.

    Modes are computed from ``voters``, which defaults to ``df``.
    """
    joined = skew_join(
        df,
        group_modes(df if voters is None else voters, key, columns),
        [key],
        heavy_keys,
        salt_by,
    )
    fill_exprs = {column: f"coalesce({column}, usual_{column})" for column in columns}
    was_filled = " OR ".join(
        f"({column} IS NULL AND usual_{column} IS NOT NULL)" for column in columns
    )
    return project(
        with_columns(joined, {**fill_exprs, "was_filled": was_filled}),
        [*df.columns, "was_filled"],
    )


def fill_recent_mode(
    df: DataFrame,
    key: str,
    column: str,
    order_by: Sequence[str],
    heavy_keys: HeavyKeys,
    n: int = 5,
) -> DataFrame:
    """Fill nulls in a column with the mode of the group's last ``n`` non-null values, and add ``was_filled``."""
    recent = last_n_per_group(df.filter(f"{column} IS NOT NULL"), [key], order_by, n)
    return fill_group_mode(
        df, key, [column], heavy_keys, ", ".join(order_by), voters=recent
    )


def fill_row_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in ``columns`` with the row-wise median of those columns, and add ``n_filled``."""
    with_values = with_columns(
        df, {"_known": f"sort_array(array_compact(array({', '.join(columns)})))"}
    )
    fill_exprs = {
        column: f"coalesce({column}, {sorted_median('_known')})" for column in columns
    }
    n_filled = f"IF(size(_known) = 0, 0, {len(columns)} - size(_known))"
    return with_columns(with_values, {**fill_exprs, "n_filled": n_filled}).drop(
        "_known"
    )
