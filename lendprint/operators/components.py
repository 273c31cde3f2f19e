"""Connected components of an edge list.

Uses randomized contraction (Boegeholz, Brand and Todor, 2020). Every node merges into its lowest-hash neighbor,
which shrinks each component by a constant factor per step, regardless of its diameter. Each step is materialized to
shared storage, which truncates lineage and survives executor loss, and is deleted once it has been used.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from lendprint.kernels.graph import link_to_roots
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.operators.skew import HeavyKeys, skew_join, with_group_totals
from lendprint.scratch import materialize, materialize_result, release
from lendprint.session import MAX_GROUP_ROWS


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-isolated node, where ``root`` is the smallest node in its component.

    ``edges`` has integer columns ``(node, other)``. Direction, duplicates, self-loops and edges with a null endpoint
    are ignored.
    """
    return materialize_result(
        edges.sparkSession, lambda: _label_components(edges), "components"
    )


def _label_components(edges: DataFrame) -> DataFrame:
    edges = materialize(
        edges.selectExpr("bigint(node)", "bigint(other)")
        .filter("node != other")
        .distinct(),
        "links",
    )
    root_mappings = []
    for step in count():
        if edges.count() <= MAX_GROUP_ROWS.of(edges.sparkSession):
            break
        mapping, edges = _contract_graph(edges, step)
        root_mappings.append(mapping)

    labels = _label_in_single_task(edges)
    for mapping in reversed(root_mappings):
        root_labels = labels
        joined = skew_join(
            mapping,
            root_labels.toDF("root", "later"),
            ["root"],
            HeavyKeys.find(mapping, ["root"]),
            "node",
        )
        labels = materialize(
            project(joined, ["node"], {"root": "coalesce(later, root)"}), "labels"
        )
        release(mapping, root_labels)
    if not root_mappings:
        return labels
    with_min_node = with_group_totals(
        labels,
        ["root"],
        {"smallest": "min(node)"},
        HeavyKeys.find(labels, ["root"]),
        "node",
    )
    return project(with_min_node, ["node"], {"root": "smallest"})


def _contract_graph(edges: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step and return the node-to-``root`` mapping and the remaining edges between roots."""
    stars = materialize(_combine_into_stars(edges, step), "stars")
    release(edges)
    symmetric_edges = stars.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    heavy_nodes = HeavyKeys.find(symmetric_edges, ["node"])
    root_expr = f"min(least({_priority('node', step)}, {_priority('other', step)})).id"
    mapping = materialize(
        aggregate(symmetric_edges, ["node"], {"root": root_expr}), "merged"
    )
    edges = stars
    for endpoint, opposite in (("node", "other"), ("other", "node")):
        joined = skew_join(
            edges,
            mapping.toDF(endpoint, "root"),
            [endpoint],
            heavy_nodes.renamed(endpoint),
            opposite,
        )
        edges = project(joined, [opposite], {endpoint: "root"})
    edges = materialize(
        edges.select("node", "other").filter("node != other").distinct(), "links"
    )
    release(stars)
    return mapping, edges


def _combine_into_stars(edges: DataFrame, step: int) -> DataFrame:
    """Replace each batch of edges with stars centered on this step's lowest-hash nodes, like a map-side combiner."""

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = link_to_roots(
                *(column.to_numpy() for column in batch.columns)
            )
            yield pa.record_batch({"node": nodes, "other": roots})

    hash_exprs = {
        f"{endpoint}_draw": f"{_priority(endpoint, step)}.draw"
        for endpoint in ("node", "other")
    }
    return with_columns(edges, hash_exprs).mapInArrow(
        combine_batches, "node bigint, other bigint"
    )


def _priority(node: str, step: int) -> str:
    return f"struct(xxhash64({node}, {step}) AS draw, {node} AS id)"


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Label the components of an edge list already known to fit in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            left, right = (
                column.to_numpy()
                for column in pa.Table.from_batches(all_batches).columns
            )
            nodes, roots = map(pa.array, link_to_roots(left, right, left, right))
            yield pa.record_batch({"node": nodes, "root": roots})
            yield pa.record_batch({"node": roots.unique(), "root": roots.unique()})

    return edges.coalesce(1).mapInArrow(label_partition, "node bigint, root bigint")
