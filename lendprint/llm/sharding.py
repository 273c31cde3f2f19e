"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014), implemented in pure Spark SQL.

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table to store. Scaling
from n to m shards moves only a fraction (m - n) / m of the keys, all of them to the new shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lendprint.llm.tasks import column, pack_row, unpack_row
from lendprint.operators.frames import aggregate, project
from lendprint.operators.ordered import row_number, scan_groups
from lendprint.operators.skew import SALT_BY_PARTITION_ID, HeavyKeys, skew_join
from lendprint.scratch import materialize
from lendprint.session import MAX_BROADCAST_ROWS, shuffle_partitions

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_HALF = 2**32 - 1
# A key jumps about ln(num_shards) times, so this many iterations is almost always enough.
_USUAL_STEPS = 48
_RANGES_PER_TASK = 16


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a non-null 64-bit key to a shard from 0 to ``num_shards`` - 1."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit integer")

    def step(state: Column, _: Column) -> Column:
        high, low = _lcg_step(state["high"], state["low"])
        target = (
            (state["target"] + 1) * (lit(2.0**31) / (shiftright(high, 1) + 1))
        ).cast("bigint")
        return when(
            state["target"] < num_shards,
            _state_struct(high, low, state["target"], target),
        ).otherwise(state)

    def finish(state: Column) -> Column:
        final_state = F.aggregate(
            sequence(state["target"], lit(num_shards)), state, step
        )
        return (
            when(state["target"] < num_shards, final_state)
            .otherwise(state)["shard"]
            .cast("int")
        )

    initial_state = _state_struct(
        shiftrightunsigned(key, 32), key.bitwiseAND(_HALF), lit(0), lit(0)
    )
    return F.aggregate(
        sequence(lit(1), lit(min(num_shards, _USUAL_STEPS))),
        initial_state,
        step,
        finish,
    )


def shard_for_key(key_col: str, num_shards: int) -> Column:
    """Map a key of any type to a shard. Keys are hashed as strings, so 7 and '7' match; null is a valid key."""
    return jump_hash(xxhash64(column(key_col).cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key_col: str = "doc_id", id_col: str | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in deterministic pseudo-random order.

    The order is derived from ``id_col``, which defaults to the key. Any number of rows may share an ID, including
    null; they get adjacent slots in arbitrary order. All rows are kept, and existing ``shard`` and ``slot`` columns
    are replaced.

    To avoid sorting a whole shard in one task, each shard is split into sort key ranges whose offsets are computed
    from their row counts. This reads ``df`` more than once, so it must be deterministic.
    """
    spark = df.sparkSession
    range_keys = ["shard", "part"]
    range_bits = max(
        1, (_RANGES_PER_TASK * shuffle_partitions(spark) // num_shards).bit_length()
    )
    row_id = column(id_col or key_col).cast("string")
    sort_hash = xxhash64(lit("slot"), row_id)
    sort_cols = {
        "part": shiftright(sort_hash, 64 - range_bits),
        "draw": sort_hash,
        "id": row_id,
    }
    sharded = pack_row(
        df,
        {
            "shard": shard_for_key(key_col, num_shards),
            **sort_cols,
            "split": expr(SALT_BY_PARTITION_ID),
        },
    )

    counts = materialize(
        aggregate(sharded, range_keys, {"n": "count(1)"}), "range_counts"
    )
    offsets = project(
        counts,
        range_keys,
        {"earlier": "sum(n) OVER (PARTITION BY shard ORDER BY part) - n"},
    )
    if num_shards << range_bits <= MAX_BROADCAST_ROWS.of(spark):
        offsets = broadcast(offsets)
    heavy_keys = HeavyKeys.find(counts, range_keys, weight="n")
    numbered = scan_groups(
        sharded,
        range_keys,
        ["draw", "id", "split"],
        heavy_keys,
        {"place": row_number()},
    )
    joined = skew_join(numbered, offsets, range_keys, heavy_keys, "place")
    return unpack_row(joined, {"shard": "shard", "slot": "earlier + place - 1"})


def shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with ``shard`` and ``new_shard`` added or replaced."""
    sharded = df.withColumns(
        {
            "shard": shard_for_key(key_col, num_shards),
            "new_shard": shard_for_key(key_col, new_num_shards),
        }
    )
    return sharded.filter("shard != new_shard")


def _state_struct(high: Column, low: Column, shard: Column, target: Column) -> Column:
    fields = {"high": high, "low": low, "shard": shard, "target": target}
    return struct(*(value.cast("bigint").alias(name) for name, value in fields.items()))


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``key * _MULTIPLIER + 1`` modulo 2**64, using 32-bit halves to avoid SQL arithmetic overflow."""
    multiplier_high = (_MULTIPLIER + 2**31) >> 32
    multiplier_low = _MULTIPLIER - (multiplier_high << 32)
    product_low = low * multiplier_low + 1
    product_high = (
        shiftright(product_low, 32)
        + (high * multiplier_low).bitwiseAND(_HALF)
        + low * multiplier_high
    )
    return product_high.bitwiseAND(_HALF), product_low.bitwiseAND(_HALF)
