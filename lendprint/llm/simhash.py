"""Near-duplicate document detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

Document text is never shuffled. Fingerprints are deduplicated before the search, and each bucket emits only enough
links to connect its similar fingerprints, so the cost of a duplicate group is linear in its size, not quadratic.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from lendprint.llm.buckets import (
    partition_into_tiles,
    label_components,
    rebatch_by_tile,
)
from lendprint.llm.kernels.simhash import fingerprints, find_spanning_links
from lendprint.llm.positions import PositionedRows
from lendprint.llm.tasks import column, map_slices, clean_text_column
from lendprint.operators.frames import aggregate, project
from lendprint.operators.skew import SALT_BY_PARTITION_ID, HeavyKeys, skew_join
from lendprint.scratch import materialize, materialize_result

HASH_SEED = 42
# The number of hash tables doubles with each bit of Hamming distance; this distance needs 511.
MAX_DISTANCE = 8


def covering_masks(max_distance: int) -> list[int]:
    """Return bit masks such that any set of ``max_distance`` bit positions is cleared by at least one mask.

    Each position is labeled with a non-zero vector of ``max_distance + 1`` bits. The mask for a non-zero vector keeps
    the positions whose label has an odd inner product with it. ``max_distance`` labels cannot span the space, so some
    vector is orthogonal to all of them. Each mask still retains about half of the 64 bits, which keeps buckets small.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    n_vectors = 2 ** (max_distance + 1) - 1
    return [
        sum(
            ((position % n_vectors + 1) & vector).bit_count() % 2 << position
            for position in range(64)
        )
        for vector in range(1, n_vectors + 1)
    ]


def simhash(text_col: str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint: each bit is a strict majority vote over its word shingles' XXH64 hashes.

    A-Z is lowercased and words are split on ASCII whitespace. Text with fewer than ``shingle_words`` words forms a
    single shingle. Text that is null or has no words gets the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    compute_fingerprints = partial(
        fingerprints, shingle_words=shingle_words, seed=HASH_SEED
    )
    return map_slices(
        clean_text_column(text_col).cast("binary"), compute_fingerprints, "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    part_rows: int = 1024,
) -> DataFrame:
    """Return each row's ID, hex ``fingerprint``, ``component_id`` and ``group_size``. Other columns are ignored.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``, with no false negatives.
    ``component_id`` is the smallest ID in the connected component, and is null only if all of its IDs are null. Null
    and empty texts count as duplicates of each other. Duplicate rows are preserved, and empty input gives empty output.
    ``part_rows`` limits how many fingerprints are compared at once; it does not affect the result.
    """
    members = _assign_groups(
        docs,
        _identity(id_col),
        simhash(text_col, shingle_words),
        max_distance,
        part_rows,
    )
    return members.select(
        col("identity.id").alias(id_col),
        expr("lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"),
        col("keeper.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    part_rows: int = 1024,
) -> DataFrame:
    """Keep only the row with the smallest ID in each ``near_duplicate_groups`` group, preserving all columns.

    Null IDs sort last. Ties are broken by a hash of the text, then arbitrarily. Duplicates are dropped by their row
    position in the stored table, so no text is shuffled regardless of how many there are.
    """
    positioned = PositionedRows(docs)
    identity = _identity(
        id_col,
        xxhash64(column(text_col)).alias("content"),
        positioned.position.alias("position"),
    )
    members = _assign_groups(
        positioned.rows,
        identity,
        simhash(text_col, shingle_words),
        max_distance,
        part_rows,
    )
    return positioned.without(
        members.filter("identity.position != keeper.position").select(
            "identity.position.*"
        )
    )


def find_near_duplicate_links(
    fingerprint_df: DataFrame, max_distance: int = 4, part_rows: int = 1024
) -> DataFrame:
    """Return ``(node, other)`` links between distinct ``fingerprint`` values.

    The links form the same connected components as the full set of pairs within ``max_distance``.
    """
    masks = [mask - (mask >> 63 << 64) for mask in covering_masks(max_distance)]
    # Hash collisions only add candidates, since every link is verified against the full fingerprints.
    bucket_keys = ", ".join(
        f"xxhash64({table_index}, fingerprint & {mask}L)"
        for table_index, mask in enumerate(masks)
    )
    entries = project(
        fingerprint_df, ["fingerprint"], {"bucket": f"explode(array({bucket_keys}))"}
    )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_tile(batches, ["bucket"]):
            nodes, neighbors = find_spanning_links(
                rows["fingerprint"].to_numpy(), offsets, max_distance
            )
            yield pa.record_batch({"node": nodes, "other": neighbors})

    return partition_into_tiles(
        entries, ["bucket"], "fingerprint", part_rows
    ).mapInArrow(find_links, "node bigint, other bigint")


def _identity(id_col: str, *tie_breakers: Column) -> Column:
    """Build a struct that identifies a row and sorts by ID (nulls last), then by ``tie_breakers``."""
    return struct(
        column(id_col).isNull().alias("unnamed"),
        column(id_col).alias("id"),
        *tie_breakers,
    )


def _assign_groups(
    docs: DataFrame,
    identity: Column,
    fingerprint: Column,
    max_distance: int,
    part_rows: int,
) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, its group's canonical row (``keeper``) and ``group_size``."""
    rows = materialize(
        docs.select(identity, fingerprint).toDF("identity", "fingerprint"),
        "fingerprints",
    )

    def group_fingerprints() -> DataFrame:
        distinct = aggregate(
            rows, ["fingerprint"], {"first": "min(identity)", "copies": "count(1)"}
        )
        nodes = materialize(distinct, "distinct_fingerprints").selectExpr(
            "*", "fingerprint AS node"
        )
        return label_components(
            nodes, find_near_duplicate_links(nodes, max_distance, part_rows)
        ).drop("node", "first")

    grouped = materialize_result(
        docs.sparkSession, group_fingerprints, "fingerprint_groups"
    )
    heavy_keys = HeavyKeys.find(
        grouped.filter("copies > 1"), ["fingerprint"], weight="copies"
    )
    return skew_join(
        rows, grouped.drop("copies"), ["fingerprint"], heavy_keys, SALT_BY_PARTITION_ID
    )
