"""Ordered window functions for groups of any size.

A standard window sorts an entire group in one task. To handle skew, rows of heavy keys are range-partitioned into
slices that are contiguous in sort order. Each slice is scanned independently, and one summary row per slice propagates
the result across partition boundaries. Light keys use a standard window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.skew import HeavyKeys
from lendprint.scratch import materialize

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Scan:
    """A window function over ``value`` and the expressions that combine its results across slices."""

    value: str
    function: str
    row_frame: str
    slice_frame: str
    combine: str
    summary: str = "{function}({value})"


def running_sum(value: str) -> Scan:
    """Return a scan for the sum up to and including the current row, treating nulls as 0."""
    return Scan(
        f"coalesce({value}, 0)",
        "sum",
        _RUNNING_FRAME,
        _PRECEDING_FRAME,
        "{within} + coalesce({carried}, 0)",
    )


def row_number() -> Scan:
    return running_sum("1L")


def running_max(value: str) -> Scan:
    """Return a scan for the maximum up to and including the current row."""
    return Scan(
        value, "max", _RUNNING_FRAME, _PRECEDING_FRAME, "greatest({within}, {carried})"
    )


def preceding_max(value: str) -> Scan:
    """Return a scan for the maximum over all rows before the current row."""
    return Scan(
        value,
        "max",
        _PRECEDING_FRAME,
        _PRECEDING_FRAME,
        "greatest({within}, {carried})",
    )


def group_sum(value: str) -> Scan:
    """Return a scan for the sum over the entire group."""
    return Scan(value, "sum", _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, "{carried}")


def group_min(value: str) -> Scan:
    """Return a scan for the minimum over the entire group."""
    return Scan(value, "min", _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, "{carried}")


def lag(value: str) -> Scan:
    """Return a scan for the previous row's value, or null in a group's first row. Wrap nullable values in a struct."""
    return Scan(
        value,
        "lag",
        "",
        "",
        "coalesce({within}, {carried})",
        "max_by({value}, struct({order}))",
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    heavy_keys: HeavyKeys,
    *steps: Mapping[str, Scan],
) -> DataFrame:
    """Add each step's window columns, partitioned by ``keys`` and sorted ascending by ``order_by``.

    A step may reference columns from earlier steps. Keys must not be null.
    """
    if not heavy_keys:
        for step in steps:
            df = _scan_with_window(df, keys, order_by, step)
        return df
    light_df, heavy_df = heavy_keys.split(df)
    range_partitioned = heavy_df.repartitionByRange(heavy_keys.tasks, *keys, *order_by)
    # Range boundaries are nondeterministic, so materialize the slice ids before anything depends on them.
    sliced = materialize(
        with_columns(range_partitioned, {"_slice": "spark_partition_id()"}), "slices"
    )
    for step in steps:
        sliced = _scan_slices(sliced, keys, order_by, step)
    return scan_groups(light_df, keys, order_by, HeavyKeys(), *steps).unionByName(
        sliced.drop("_slice")
    )


def last_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows per key. For small ``n``, Spark applies the limit in each task before the shuffle."""
    descending = ", ".join(f"{column} DESC" for column in order_by)
    ranked = with_columns(
        df,
        {
            "_rank": f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {descending})"
        },
    )
    return ranked.filter(f"_rank <= {n}").drop("_rank")


def _over_clause(keys: Sequence[str], order_by: Sequence[str], frame: str) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} {frame})"
    )


def _scan_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: Mapping[str, Scan],
) -> DataFrame:
    return with_columns(
        df,
        {
            name: f"{scan.function}({scan.value}) {_over_clause(keys, order_by, scan.row_frame)}"
            for name, scan in step.items()
        },
    )


def _scan_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: Mapping[str, Scan],
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    summary_exprs = {}
    carry_exprs = {}
    combine_exprs = {}
    for name, scan in step.items():
        carry_col = f"_carried_{name}"
        summary_exprs[carry_col] = scan.summary.format(
            function=scan.function, value=scan.value, order=", ".join(order_by)
        )
        carry_exprs[carry_col] = (
            f"{scan.function}({carry_col}) {_over_clause(keys, ['_slice'], scan.slice_frame)}"
        )
        combine_exprs[name] = scan.combine.format(within=name, carried=carry_col)
    carry_df = project(
        aggregate(sliced, slice_keys, summary_exprs), slice_keys, carry_exprs
    )
    return project(
        _scan_with_window(sliced, slice_keys, order_by, step).join(
            carry_df, slice_keys
        ),
        sliced.columns,
        combine_exprs,
    )
