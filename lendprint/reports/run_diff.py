"""Compare the output of two feature job runs, even if their schemas differ."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from lendprint.functions.sql import literal, quoted
from lendprint.functions.values import blank_to_null, finite
from lendprint.operators.frames import latest_per_key, project, require_columns

# Columns that identify a row's user and the run that wrote it.
_METADATA_COLUMNS = ("user_id", "row_id", "run_date")


@dataclass(frozen=True)
class RunDiff:
    """The change status of each user in ``users``, and the features not compared because one schema lacks them."""

    users: DataFrame
    only_in_old: tuple[str, ...]
    only_in_new: tuple[str, ...]


def compare_runs(
    old_df: DataFrame, new_df: DataFrame, tolerance: float = 1e-6
) -> RunDiff:
    """Compare each user's features across two tables keyed by ``user_id``, matching column names case-insensitively.

    ``change`` is 'added', 'dropped', 'changed' or 'same', and ``changed_features`` lists the differing features as
    named in the new table. Numbers may differ by ``tolerance`` times the larger magnitude; strings must match exactly.
    Empty strings and non-finite numbers are treated as null, and comparisons are null-safe. Each table is deduplicated
    to the row with the highest ``row_id`` per user; without that column the choice is arbitrary but deterministic.
    Rows with a null ``user_id`` are ignored.
    """
    old_names = _get_feature_names(old_df, "The old table")
    new_names = _get_feature_names(new_df, "The new table")
    common_names = sorted(old_names.keys() & new_names.keys(), key=new_names.get)
    numeric_flags = [
        _is_numeric(old_df, old_names[name]) and _is_numeric(new_df, new_names[name])
        for name in common_names
    ]

    def get_latest_records(
        df: DataFrame, names: dict[str, str], side: str
    ) -> DataFrame:
        value_exprs = [
            (
                finite(f"double({quoted(names[name])})")
                if is_numeric
                else blank_to_null(f"string({quoted(names[name])})")
            )
            for name, is_numeric in zip(common_names, numeric_flags)
        ]
        order_expr = "row_id" if "row_id" in map(str.lower, df.columns) else "0"
        struct_expr = f"struct({', '.join(['true', *(f'{expr} AS value_{i}' for i, expr in enumerate(value_exprs))])})"
        records = project(
            df.filter("user_id IS NOT NULL"),
            [],
            {"user_id": "user_id", "age": order_expr, side: struct_expr},
        )
        return latest_per_key(records, ["user_id"], ["age", side])

    comparisons = []
    for position, (name, is_numeric) in enumerate(zip(common_names, numeric_flags)):
        old_value = f"old.value_{position}"
        new_value = f"new.value_{position}"
        is_close = (
            f"abs({old_value} - {new_value}) <= {float(tolerance)!r}D * greatest(abs({old_value}), abs({new_value}))"
            if is_numeric
            else "false"
        )
        comparisons.append(
            f"IF({old_value} <=> {new_value} OR {is_close}, NULL, {literal(new_names[name])})"
        )
    changed_names_expr = (
        f"array_compact(array({', '.join(['string(NULL)', *comparisons])}))"
    )
    joined = get_latest_records(old_df, old_names, "old").join(
        get_latest_records(new_df, new_names, "new"), "user_id", "full"
    )
    diff_columns = {
        "changed_features": f"IF(old IS NULL OR new IS NULL, array(), {changed_names_expr})"
    }
    change_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped'
        WHEN size(changed_features) > 0 THEN 'changed' ELSE 'same' END AS change"""
    return RunDiff(
        project(joined, ["user_id", "old", "new"], diff_columns).selectExpr(
            "user_id", change_expr, "changed_features"
        ),
        tuple(sorted(old_names[name] for name in old_names.keys() - common_names)),
        tuple(sorted(new_names[name] for name in new_names.keys() - common_names)),
    )


def _get_feature_names(df: DataFrame, source: str) -> dict[str, str]:
    """Return the feature column names, keyed by their lowercase form."""
    require_columns(df, ["user_id"], source)
    return {
        name.lower(): name
        for name in df.columns
        if name.lower() not in _METADATA_COLUMNS
    }


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)
