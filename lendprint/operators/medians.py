"""Exact medians for groups of any size. Nulls are ignored, and even-sized groups average the two middle values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lendprint.functions.values import sorted_median
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.ordered import group_sum, running_sum, scan_groups
from lendprint.operators.skew import HeavyKeys


def weighted_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str,
    heavy_keys: HeavyKeys,
) -> DataFrame:
    """Return the median of ``value_col`` per key, counting each row ``weight`` times.

    The result keeps the column's name. Keys without a value are omitted.
    """
    ranked = scan_groups(
        project(df, [*keys, value_col], {"_weight": weight}).filter(
            f"{value_col} IS NOT NULL AND _weight > 0"
        ),
        keys,
        [value_col],
        heavy_keys,
        {"_through": running_sum("_weight"), "_total": group_sum("_weight")},
    )
    middle_rows = ranked.filter(
        "2 * _through >= _total AND 2 * (_through - _weight) <= _total"
    )
    return aggregate(
        middle_rows, keys, {value_col: f"min({value_col}) / 2 + max({value_col}) / 2"}
    )


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    heavy_keys: HeavyKeys,
    extra_aggs: Mapping[str, str] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Return one row per key with the median of every measure and the regular aggregates in ``extra_aggs``.

    Light keys are known to fit in memory, so all their measures share one shuffle. Heavy keys are reduced to counts
    per value, which are then ranked across tasks. With ``distinct``, duplicate values count once.
    """
    extra_aggs = extra_aggs or {}
    if not heavy_keys:
        collect_fn = "collect_set" if distinct else "collect_list"
        values = {
            name: f"sort_array({collect_fn}({measure}))"
            for name, measure in measures.items()
        }
        return with_columns(
            aggregate(df, keys, {**extra_aggs, **values}),
            {name: sorted_median(name) for name in measures},
        )
    light_df, heavy_df = heavy_keys.split(df)
    unpivoted = heavy_df.selectExpr(
        *keys,
        f"posexplode(array({', '.join(measures.values())})) AS (_measure, _value)",
    )
    counts = aggregate(
        unpivoted.filter("_value IS NOT NULL"),
        [*keys, "_measure", "_value"],
        {"_rows": "count(*)"},
    )
    medians = aggregate(
        weighted_median(
            counts,
            [*keys, "_measure"],
            "_value",
            "1" if distinct else "_rows",
            heavy_keys,
        ),
        keys,
        {
            name: f"max(IF(_measure = {position}, _value, NULL))"
            for position, name in enumerate(measures)
        },
    )
    groups = (
        aggregate(heavy_df, keys, extra_aggs)
        if extra_aggs
        else project(heavy_df, keys).distinct()
    )
    return group_medians(
        light_df, keys, measures, HeavyKeys(), extra_aggs, distinct
    ).unionByName(groups.join(medians, list(keys), "left"))
