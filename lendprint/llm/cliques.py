"""Detection of large, dense clusters of embeddings (cliques) whose members can skip pairwise comparison.

Two vectors within half the threshold angle of the same center are within the threshold angle of each other. All
vectors near a center are therefore linked, and can be counted instead of compared pairwise. The choice of centers
affects only performance.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from lendprint.llm.kernels.subspaces import (
    NO_CLIQUE,
    group_by_dimension,
    normalize_vectors,
)
from lendprint.llm.tasks import map_slices

# Limit on the total number of components across all centers, since they are collected and broadcast.
_MAX_CENTER_VALUES = 1 << 16
_MAX_CENTERS = 256
# Groups with fewer vectors sharing a sign pattern are just as cheap to compare pairwise.
_MIN_GROUP_SIZE = 32
_SIGN_BITS = 32
_ROUNDING_MARGIN = 1e-9


def find_centers(vectors: DataFrame) -> list[np.ndarray]:
    """Group valid ``vector`` values by their leading sign bits and return the mean directions of the largest groups."""
    sign_hash = (
        f"xxhash64(transform(slice(vector, 1, {_SIGN_BITS}), x -> x > 0), size(vector))"
    )
    hashed_df = vectors.selectExpr(
        "vector", f"{sign_hash} AS signs", "size(vector) AS n_dims"
    )
    group_sizes = (
        hashed_df.groupBy("signs", "n_dims")
        .count()
        .where(col("count") >= _MIN_GROUP_SIZE)
    )
    top_groups = group_sizes.orderBy(desc("count"), "signs").take(_MAX_CENTERS)
    within_limit = (
        np.cumsum([group.n_dims for group in top_groups]) <= _MAX_CENTER_VALUES
    )
    top_hashes = [group.signs for group, fits in zip(top_groups, within_limit) if fits]
    if not top_hashes:
        return []
    members = hashed_df.where(col("signs").isin(top_hashes)).selectExpr(
        "signs", "greatest(array_max(vector), -array_min(vector)) AS scale", "vector"
    )
    components = members.selectExpr(
        "signs", "scale", "posexplode(vector) AS (axis, value)"
    )
    means = (
        components.groupBy("signs", "axis")
        .agg(expr("avg(value / scale) AS mean"))
        .toPandas()
        .sort_values("axis")
    )
    return [
        normalize_vectors(means["mean"][means["signs"] == sign_hash].to_numpy()[None])[
            0
        ]
        for sign_hash in top_hashes
    ]


def assign_clique(
    vector: Column, centers: list[np.ndarray], threshold: float
) -> Column:
    """Return the index of the first center within half the threshold angle of a valid vector, or ``NO_CLIQUE``."""
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    def assign_batch(vectors: pa.ListArray) -> pa.Array:
        clique_ids = np.full(len(vectors), NO_CLIQUE, np.int32)
        for row_idx, matrix in group_by_dimension(vectors):
            center_idx = np.flatnonzero(
                [len(center) == matrix.shape[1] for center in centers]
            )
            if len(center_idx):
                is_near = (
                    normalize_vectors(matrix)
                    @ np.array([centers[i] for i in center_idx]).T
                    >= min_cosine
                )
                clique_ids[row_idx] = np.where(
                    is_near.any(axis=1), center_idx[is_near.argmax(axis=1)], NO_CLIQUE
                )
        return pa.array(clique_ids)

    return map_slices(vector, assign_batch, "int") if centers else lit(NO_CLIQUE)
