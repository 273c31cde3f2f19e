"""Find near-duplicate embeddings with an exact similarity join based on subspace pigeonhole filtering.

Unit vectors with high cosine similarity have a small squared distance. After they are rotated and split into blocks, at
least one block contributes no more than its proportional share of that distance. Each block is range-joined on a grid
using that bound, and candidates are verified on the full vectors in double precision. There are no false negatives.

Identical vectors are deduplicated first, and members of large, dense clusters are counted instead of compared. Pairs
stay local to the task that finds them: each tile emits one row per linked vector. This bounds memory and output size
regardless of skew. Runtime is quadratic in the number of remaining vectors per cell. Larger tables use a finer grid,
which is more effective at higher thresholds; at 0.95, runtime stays nearly quadratic for uniformly distributed vectors.
"""

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from lendprint.llm.buckets import (
    partition_into_tiles,
    label_components,
    rebatch_by_tile,
)
from lendprint.llm.cliques import assign_clique, find_centers
from lendprint.llm.kernels.arrays import lengths_to_offsets
from lendprint.llm.kernels.subspaces import (
    NO_CLIQUE,
    Subspaces,
    group_by_dimension,
    iter_join_sides,
)
from lendprint.llm.tasks import column, map_slices
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.skew import SALT_BY_PARTITION_ID, HeavyKeys, skew_join
from lendprint.scratch import materialize, materialize_result

_IS_VALID_VECTOR = f"forall(vector, x -> coalesce(abs(x) <= {sys.float_info.max}D, false)) AND exists(vector, x -> x != 0)"
# A 128-bit hash replaces the vector wherever only equality matters.
_DIGEST = "struct(xxhash64(1, vector) AS high, xxhash64(2, vector) AS low)"
_MAX_BLOCKS = 8
# Smaller blocks would put too many unrelated vectors within the per-block distance bound.
_MIN_BLOCK_DIMS = 8


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_dims: int | None = None,
    part_rows: int = 32_768,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id``, ``kept`` and ``group_size``. Other columns are ignored.

    Two rows are linked if their vectors have the same dimension and a cosine similarity of at least ``threshold``,
    which always holds for identical vectors. ``n_links`` counts directly linked rows, ``component_id`` is the smallest
    non-null id in the connected component, and ``kept`` is true if that is the row's own id. Vectors that are null,
    empty, all zero, or contain a null or non-finite element are never linked. Duplicate rows are preserved, and empty
    input produces empty output.

    ``block_dims`` (a power of two) and ``part_rows`` (half the maximum number of vectors a task holds at once) affect
    only performance. Every vector is shuffled at least once per block, so the default splits vectors of the mean
    dimension into at most eight blocks.
    """
    if (
        not 0 < threshold <= 1
        or block_dims is not None
        and (block_dims < 1 or block_dims & (block_dims - 1))
    ):
        raise ValueError(
            "threshold must be above 0 and at most 1, and block_dims a power of two"
        )
    vector = column(vector_col)
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    input_df = embeddings.select(column(id_col), vector).toDF("id", "vector")
    rows = with_columns(input_df, {"vector": f"IF({_IS_VALID_VECTOR}, vector, NULL)"})

    build_clusters = partial(_cluster_vectors, rows, threshold, block_dims, part_rows)
    clusters = materialize_result(
        embeddings.sparkSession, build_clusters, "vector_groups"
    )
    heavy_keys = HeavyKeys.find(
        clusters.filter("copies > 1"), ["digest"], weight="copies"
    )
    members = skew_join(
        project(rows, ["id"], {"digest": _DIGEST}),
        clusters,
        ["digest"],
        heavy_keys,
        SALT_BY_PARTITION_ID,
    )
    output_exprs = {
        id_col: "id",
        "n_links": "IF(usable, copies - 1 + coalesce(n_links, 0), 0)",
        "component_id": "IF(usable, keeper, id)",
        "kept": "NOT usable OR keeper <=> id",
        "group_size": "IF(usable, group_size, 1)",
    }
    return project(members, [], output_exprs)


def _cluster_vectors(
    rows: DataFrame, threshold: float, block_dims: int | None, part_rows: int
) -> DataFrame:
    """Cluster the distinct vectors into connected components.

    Each row has ``digest``, ``usable``, ``copies``, ``n_links`` (to other vectors), ``keeper`` and ``group_size``.
    """
    distinct_vectors = aggregate(
        rows, ["vector"], {"first": "min(id)", "copies": "count(1)"}
    )
    # Node ids are nondeterministic, so materialize them before any downstream use.
    node_exprs = {
        "digest": _DIGEST,
        "usable": "vector IS NOT NULL",
        "node": "monotonically_increasing_id()",
    }
    nodes = materialize(with_columns(distinct_vectors, node_exprs), "vectors")
    n_vectors, mean_dims = nodes.selectExpr(
        "count(1)", "nvl(int(avg(array_size(vector))), 1)"
    ).first()
    block_dims = block_dims or _choose_block_dims(mean_dims)
    depth = _choose_grid_depth(n_vectors, threshold, block_dims, part_rows)
    subspaces = partial(
        Subspaces, threshold=threshold, max_block_dims=block_dims, depth=depth
    )

    valid_nodes = nodes.filter("usable").select("node", "copies", "vector")
    vector = col("vector")
    assignment_exprs = {
        "clique": assign_clique(vector, find_centers(valid_nodes), threshold),
        "cells": map_slices(vector, partial(_assign_cells, subspaces), "array<bigint>"),
    }
    assigned_nodes = materialize(
        valid_nodes.withColumns(assignment_exprs), "placed_vectors"
    )
    links = materialize(
        _find_tile_links(assigned_nodes, subspaces, part_rows).union(
            _find_clique_links(assigned_nodes)
        ),
        "vector_links",
    )
    degrees = aggregate(links, ["node"], {"n_links": "sum(n_links)"})
    return label_components(nodes.drop("vector"), links).join(degrees, "node", "left")


def _find_tile_links(
    assigned_nodes: DataFrame, subspaces: Callable[[int], Subspaces], part_rows: int
) -> DataFrame:
    """Return one row per tile and linked ``node``, with a connected node ``other`` and the ``n_links`` in that tile."""
    bucket_exprs = {"n_dims": "size(vector)", "cell": "explode(cells)"}
    entries = project(
        assigned_nodes, ["node", "copies", "clique", "vector"], bucket_exprs
    )
    tiles = partition_into_tiles(
        entries, list(bucket_exprs), "node", part_rows, f"nullif(clique, {NO_CLIQUE})"
    )
    return tiles.mapInArrow(
        partial(_link_tiles, subspaces), "node bigint, other bigint, n_links bigint"
    )


def _find_clique_links(assigned_nodes: DataFrame) -> DataFrame:
    """Return ``(node, other, n_links)`` for links within cliques. There is at most one clique per center."""
    members = assigned_nodes.filter(f"clique != {NO_CLIQUE}")
    totals = broadcast(
        aggregate(members, ["clique"], {"other": "min(node)", "total": "sum(copies)"})
    )
    return project(
        members.join(totals, "clique"), ["node", "other"], {"n_links": "total - copies"}
    )


def _choose_block_dims(n_dims: int) -> int:
    return max((1 << (n_dims - 1).bit_length()) // _MAX_BLOCKS, _MIN_BLOCK_DIMS)


def _choose_grid_depth(
    n_vectors: int, threshold: float, block_dims: int, part_rows: int
) -> int:
    """Return the number of bisections per block, targeting 75% of ``part_rows`` per cell for uniform data."""
    # Half the range join radius, in standard deviations of a coordinate. Narrower cells only increase replication.
    half_radius = math.sqrt((2 - 2 * threshold) * block_dims) / 2
    max_depth = block_dims * int(math.log2(max(2 / max(half_radius, 0.01), 1)))
    reduction_factor = 2 / (1 + min(math.erf(half_radius / math.sqrt(2)), 0.9))
    return min(
        math.ceil(math.log(max(n_vectors / (0.75 * part_rows), 1), reduction_factor)),
        max_depth,
        40,
    )


def _assign_cells(
    subspaces: Callable[[int], Subspaces], vectors: pa.ListArray
) -> pa.ListArray:
    assignments = []
    for row_indices, matrix in group_by_dimension(vectors):
        space = subspaces(matrix.shape[1])
        for block, points in enumerate(space.blocks(matrix)):
            point_indices, cells = space.cells_near(block, points)
            assignments.append([row_indices[point_indices], cells])
    row_indices, cells = np.hstack(assignments)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices)),
        cells[np.argsort(row_indices, kind="stable")],
    )


def _link_tiles(
    subspaces: Callable[[int], Subspaces], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in rebatch_by_tile(batches, ["n_dims", "cell"]):
        for tile in (
            rows[start:end] for start, end in pairwise(offsets) if end - start > 1
        ):
            n_dims, cell, low_part, high_part = (
                tile[name][0].as_py()
                for name in ("n_dims", "cell", "low_part", "high_part")
            )
            vectors = tile["vector"].flatten().to_numpy().reshape(-1, n_dims)
            nodes = tile["node"].to_numpy()
            join_sides = iter_join_sides(
                tile["clique"].to_numpy(),
                None if low_part == high_part else tile["in_high"].to_numpy(False),
            )
            n_links, roots = subspaces(n_dims).link_tile(
                cell, vectors, tile["copies"].to_numpy(), join_sides
            )
            is_linked = n_links > 0
            yield pa.record_batch(
                {
                    "node": nodes[is_linked],
                    "other": nodes[roots[is_linked]],
                    "n_links": n_links[is_linked],
                }
            )
