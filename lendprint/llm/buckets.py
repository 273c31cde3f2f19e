"""Skew-resistant helpers for pairwise comparison within buckets and for labeling the resulting connected components."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lendprint.operators.components import connected_components
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.scratch import materialize
from lendprint.session import MAX_BROADCAST_ROWS, shuffle_partitions

_PART_COLUMNS = ("low_part", "high_part")


def partition_into_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    row_key: str,
    rows_per_part: int,
    clique: str | None = None,
) -> DataFrame:
    """Repartition rows into bounded tiles so each pair in a bucket shares a tile, unless both are in one ``clique``.

    A bucket with up to ``rows_per_part`` rows is a single tile. Larger buckets are split into parts of about that size
    by hashing ``row_key``, which must be unique within the bucket. Each part forms a tile, as does each pair of parts.
    The bucket's largest clique (the most frequent non-null value of the ``clique`` expression) gets dedicated parts,
    which are paired only with parts outside that clique. Adds ``low_part`` and ``high_part``, which identify the tile,
    and ``in_high``, which flags rows from the second of its two parts.
    """
    spark = df.sparkSession
    if clique is None:
        sizes = aggregate(
            df, bucket_cols, {"n": "count(1)", "largest": "struct(0L AS n)"}
        )
    else:
        clique_sizes = aggregate(
            df, [*bucket_cols, f"{clique} AS id"], {"n": "count(1)"}
        )
        sizes = aggregate(
            clique_sizes,
            bucket_cols,
            {"n": "sum(n)", "largest": "max(struct(IF(id IS NULL, 0, n) AS n, id))"},
        )
    part_exprs = {
        "open_parts": f"ceil((n - largest.n) / {rows_per_part})",
        "clique_parts": f"ceil(largest.n / {rows_per_part})",
    }
    skewed_buckets = materialize(
        project(
            sizes.filter(f"n > {rows_per_part}"), [*bucket_cols, "largest"], part_exprs
        ),
        "crowded_buckets",
    )
    if n_skewed := skewed_buckets.count():
        lookup_df = (
            broadcast(skewed_buckets)
            if n_skewed <= MAX_BROADCAST_ROWS.of(spark)
            else skewed_buckets
        )
        joined_df = df.join(lookup_df, list(bucket_cols), "left").fillna(
            {"open_parts": 1, "clique_parts": 0}
        )
        in_clique = f"{clique} = largest.id" if clique else "false"
        row_hash = f"xxhash64({row_key})"
        pair_exprs = {
            "own": f"IF({in_clique}, open_parts + pmod({row_hash}, clique_parts), pmod({row_hash}, open_parts))",
            "partner": f"explode(sequence(0, open_parts + IF({in_clique}, 0, clique_parts) - 1))",
        }
        tile_exprs = {
            "low_part": "least(own, partner)",
            "high_part": "greatest(own, partner)",
            "in_high": "own > partner",
        }
        tiled_df = project(
            with_columns(joined_df.filter("open_parts > 0"), pair_exprs),
            df.columns,
            tile_exprs,
        )
    else:
        tiled_df = with_columns(
            df, {"low_part": "0", "high_part": "0", "in_high": "false"}
        )
    partitioned_df = tiled_df.repartition(
        shuffle_partitions(spark), *bucket_cols, *_PART_COLUMNS
    )
    return partitioned_df.sortWithinPartitions(*bucket_cols, *_PART_COLUMNS, "in_high")


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], bucket_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch the output of ``partition_into_tiles`` on tile boundaries and yield each batch with its tile offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = [rows[name].to_numpy() for name in (*bucket_cols, *_PART_COLUMNS)]
        tile_starts = (
            np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
        )
        last_tile_start = tile_starts[-1] if len(tile_starts) else 0
        if last_tile_start:
            yield rows[:last_tile_start], np.concatenate([[0], tile_starts])
        remainder = rows[last_tile_start:]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``keeper`` (minimum ``first``) and ``group_size`` (sum of ``copies``) for each node's connected component.

    The aggregation and join are salted to avoid skew, so a component's window contains only one row per salt value.
    """
    salt = f"pmod(xxhash64(node), {shuffle_partitions(nodes.sparkSession)})"
    roots = with_columns(connected_components(edges), {"salt": salt})
    partial_aggs = aggregate(
        nodes.join(roots, "node"),
        ["root", "salt"],
        {"first": "min(first)", "copies": "sum(copies)"},
    )
    window_exprs = {
        "keeper": "min(first) OVER (PARTITION BY root)",
        "group_size": "sum(copies) OVER (PARTITION BY root)",
    }
    labeled_df = roots.join(
        project(partial_aggs, ["root", "salt"], window_exprs).hint("merge"),
        ["root", "salt"],
    )
    fallback_exprs = {
        "keeper": "coalesce(keeper, first)",
        "group_size": "coalesce(group_size, copies)",
    }
    return project(
        nodes.join(labeled_df, "node", "left"), nodes.columns, fallback_exprs
    )
