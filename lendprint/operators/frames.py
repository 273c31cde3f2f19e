"""Projections, aggregations and unions over mappings of column names to SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendprint.functions.sql import alias_exprs, quoted


def project(
    df: DataFrame, columns: Iterable[str], exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns``, followed by the computed columns in ``exprs``."""
    return df.selectExpr(*map(quoted, columns), *alias_exprs(exprs or {}))


def with_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, preserving the position of existing ones."""
    if exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *alias_exprs(exprs))
    return df.selectExpr(
        *alias_exprs({**{name: quoted(name) for name in df.columns}, **exprs})
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, returning one row per key."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, alias_exprs(aggregates)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_blocks(base: DataFrame, blocks: Iterable[DataFrame], key: str) -> DataFrame:
    """Left join each block to ``base`` on ``key``. Each block must have at most one row per key."""
    return reduce(lambda joined, block: joined.join(block, key, "left"), blocks, base)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Rows are deduplicated map-side before the shuffle."""
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest = aggregate(
        df,
        keys,
        {"_row": f"max_by(struct({value_cols}), struct({', '.join(order_by)}))"},
    )
    return latest.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def coalesce_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Coalesce each field's alias columns into one with its canonical name, taking the first non-null value."""
    present = {
        name: [
            alias
            for alias in dict.fromkeys([*field_aliases, name])
            if alias in df.columns
        ]
        for name, field_aliases in aliases.items()
    }
    to_merge = {
        name: cols for name, cols in present.items() if cols not in ([], [name])
    }
    other_cols = [
        column
        for column in df.columns
        if not any(column in cols for cols in to_merge.values())
    ]
    return project(
        df,
        other_cols,
        {
            name: f"coalesce({', '.join(map(quoted, cols))})"
            for name, cols in to_merge.items()
        },
    )


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise a ValueError listing any required columns that are missing from ``source``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(f"{source} lacks the required column(s): {', '.join(missing)}")


def conform_schema(
    df: DataFrame, schema: Mapping[str, str], default: str = "NULL"
) -> DataFrame:
    """Select and cast the columns in ``schema``, matching names case-insensitively.

    Missing columns are filled with ``default`` and extra ones are dropped. Nulls in existing columns stay null.
    """
    present = {name.lower(): quoted(name) for name in df.columns}
    return project(
        df,
        [],
        {
            name: f"CAST({present.get(name.lower(), default)} AS {t})"
            for name, t in schema.items()
        },
    )


def empty_frame(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    return conform_schema(spark.sql("SELECT 1 WHERE false"), schema)
