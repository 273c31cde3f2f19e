"""Data skew handling: heavy key detection, salted joins and skew-aware group aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from lendprint.functions.sql import all_not_null
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.scratch import is_materialized, materialize
from lendprint.session import MAX_GROUP_ROWS, MAX_LISTED_KEYS, shuffle_partitions

# Distributes even exact duplicate rows. The partition id of a file scan is stable across task retries.
SALT_BY_PARTITION_ID = "spark_partition_id()"
# Salt buckets are sized below the row limit because several of them can hash to the same task.
_PARTS_PER_LIMIT = 8


@dataclass(frozen=True)
class HeavyKeys:
    """The skewed values of ``columns``, which have too many rows for one task. Falsy if there are none.

    A table's heavy keys also cover anything filtered or aggregated from it, and any finer grouping, so they only need
    to be computed once per job. Operators return the same result for a key whether or not it is treated as heavy.

    ``listed`` maps the hashes of the heaviest keys to their salt bucket counts. These keys can be inlined in a filter,
    which Spark pushes down to the scan. If there are too many to inline, ``stored`` is a table of all heavy key
    hashes. ``tasks`` is the parallelism to use for the rows of all heavy keys combined.
    """

    columns: tuple[str, ...] = ()
    listed: Mapping[int, int] = field(default_factory=dict)
    stored: DataFrame | None = None
    tasks: int = 0

    @classmethod
    def find(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_rows: int | None = None,
        weight: str = "1",
    ) -> HeavyKeys:
        """Detect heavy keys by counting rows per key, including null. Use ``weight`` for pre-aggregated rows."""
        return cls.find_each(df, [columns], max_rows, weight)[0]

    @classmethod
    def find_each(
        cls,
        df: DataFrame,
        groupings: Sequence[Sequence[str]],
        max_rows: int | None = None,
        weight: str = "1",
    ) -> list[HeavyKeys]:
        """Detect heavy keys for several groupings in a single pass that shuffles only per-hash counts."""
        spark = df.sparkSession
        max_rows = max_rows or MAX_GROUP_ROWS.of(spark)
        max_listed = MAX_LISTED_KEYS.of(spark)
        max_tasks = shuffle_partitions(spark)
        hash_expr = f"posexplode(array({', '.join(map(_key_hash, groupings))})) AS (_grouping, _hash)"
        counts = aggregate(
            df.selectExpr(f"{weight} AS _n", hash_expr),
            ["_grouping", "_hash"],
            {"_rows": "sum(_n)"},
        )
        heavy_counts = counts.filter(f"_rows > {max_rows}")
        heaviest = heavy_counts.orderBy("_rows", ascending=False).take(max_listed + 1)
        if exceeds_limit := len(heaviest) > max_listed:
            heavy_counts = materialize(heavy_counts, "heavy_keys")

        def build_heavy_keys(grouping_id: int) -> HeavyKeys:
            top_keys = [row for row in heaviest if row["_grouping"] == grouping_id]
            if exceeds_limit:
                stored = heavy_counts.filter(f"_grouping = {grouping_id}")
                top_keys = stored.orderBy("_rows", ascending=False).take(max_listed + 1)
            listed = {
                key: min(_PARTS_PER_LIMIT * count // max_rows, max_tasks)
                for _, key, count in top_keys[:max_listed]
            }
            if len(top_keys) > max_listed:
                return cls(tuple(groupings[grouping_id]), listed, stored, max_tasks)
            return cls(
                tuple(groupings[grouping_id]),
                listed,
                None,
                min(sum(listed.values()), max_tasks),
            )

        return [build_heavy_keys(grouping_id) for grouping_id in range(len(groupings))]

    def __bool__(self) -> bool:
        return bool(self.listed)

    @property
    def is_listed(self) -> str:
        """SQL predicate matching the heaviest keys. No other key has a large enough share of rows to skew a join."""
        return f"({_key_hash(self.columns)} IN ({', '.join(f'{key}L' for key in self.listed)}))"

    @property
    def parts(self) -> str:
        """SQL expression for the salt bucket count of a row's key; 1 for keys not in ``listed``."""
        map_entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self.listed.items()
        )
        return f"IF({self.is_listed}, map({map_entries})[{_key_hash(self.columns)}], 1)"

    def renamed(self, *columns: str) -> HeavyKeys:
        """Return a copy for a table that has the same keys under different column names."""
        return replace(self, columns=columns)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with light keys and rows with heavy keys."""
        if self.stored is None:
            return df.filter(f"NOT {self.is_listed}"), df.filter(self.is_listed)
        unlisted = with_columns(
            df.filter(f"NOT {self.is_listed}"), {"_hash": _key_hash(self.columns)}
        )
        light_df, heavy_df = (
            unlisted.join(self.stored, "_hash", how).drop("_hash")
            for how in ("left_anti", "left_semi")
        )
        return light_df, heavy_df.union(df.filter(self.is_listed))


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    heavy_keys: HeavyKeys,
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting heavy keys to distribute them across tasks.

    Heavy rows are salted by the hash of ``salt_by``, and their lookup rows are replicated for every salt. A salt that
    depends only on the row keeps partitioning deterministic across stage retries. ``heavy_keys`` must be computed on
    all of ``keys``: a coarser key can match a large number of lookup rows, and each would be replicated.
    """
    if not heavy_keys:
        return df.join(lookup, list(keys), how)
    salted = with_columns(
        df,
        {"_salt": f"coalesce(int(pmod(xxhash64({salt_by}), {heavy_keys.parts})), 0)"},
    )
    replicated = with_columns(
        lookup, {"_salt": f"explode(sequence(0, {heavy_keys.parts} - 1))"}
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, str],
    heavy_keys: HeavyKeys,
    salt_by: str,
) -> DataFrame:
    """Add group-level aggregates to each row, or null if any of its keys is null.

    Uses a single window when every group fits in one task. Otherwise, aggregates the groups and joins them back.
    """
    has_key = all_not_null(*keys)
    if not heavy_keys:
        window = f"OVER (PARTITION BY {', '.join(keys)})"
        return with_columns(
            df,
            {
                name: f"IF({has_key}, {expr} {window}, NULL)"
                for name, expr in agg_exprs.items()
            },
        )
    materialized = df if is_materialized(df) else materialize(df, "group_rows")
    joined = skew_join(
        materialized,
        aggregate(materialized.filter(has_key), keys, agg_exprs),
        keys,
        heavy_keys,
        salt_by,
    )
    return project(joined, [*df.columns, *agg_exprs])


def _key_hash(columns: Sequence[str]) -> str:
    # Cast to string so that a key has the same hash in every table, regardless of its integer type.
    return f"xxhash64({', '.join(f'string({column})' for column in columns)})"
