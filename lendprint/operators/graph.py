"""Connected components (rings) and shortest paths in the bipartite user-device graph.

Users are connected only through devices, so a device with a million users costs a million edges, not one per pair.
Each step is materialized to shared storage, which truncates lineage and survives executor loss.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer

from lendprint.kernels.graph import breadth_first_search
from lendprint.operators.components import connected_components
from lendprint.operators.frames import aggregate, project, union_all, with_columns
from lendprint.operators.skew import HeavyKeys, skew_join, with_group_totals
from lendprint.scratch import materialize, materialize_result, release

# Number of distributed BFS steps between checks of whether the unvisited subgraph has split into small components.
_SPLIT_INTERVAL_STEPS = 8


def label_rings(
    edges: DataFrame, heavy_users: HeavyKeys, heavy_devices: HeavyKeys
) -> DataFrame:
    """Add ``ring`` to ``(user_id, device)`` edges: the smallest user id in the edge's connected component."""

    def compute_rings() -> DataFrame:
        star_edges = with_group_totals(
            edges, ["device"], {"other": "min(user_id)"}, heavy_devices, "user_id"
        )
        roots = connected_components(
            project(star_edges, ["other"], {"node": "user_id"})
        ).toDF("user_id", "ring")
        joined = skew_join(edges, roots, ["user_id"], heavy_users, "device")
        return project(joined, edges.columns, {"ring": "coalesce(ring, user_id)"})

    return materialize_result(edges.sparkSession, compute_rings, "rings")


def hops_from_sources(
    edges: DataFrame, heavy_users: HeavyKeys, heavy_devices: HeavyKeys
) -> DataFrame:
    """Return each reachable user's nearest ``source`` and distance in shared-device ``hops``, using multi-source BFS.

    ``edges`` holds ``(user_id, device, source)``, where ``source`` is the user's id for sources and null otherwise.
    Ties go to the smallest source. Small rings are each searched in one task; large ones advance one hop per step.
    """
    results = []
    unvisited = edges.select("user_id", "device", "source")
    for start_hop in count(0, _SPLIT_INTERVAL_STEPS):
        labelled_edges = label_rings(unvisited, heavy_users, heavy_devices)
        release(unvisited)
        large_rings = HeavyKeys.find(labelled_edges, ["ring"])
        if not large_rings:
            return union_all([*results, _bfs_small_rings(labelled_edges, start_hop)])
        small_ring_edges, unvisited = large_rings.split(labelled_edges)
        results.append(
            materialize(_bfs_small_rings(small_ring_edges, start_hop), "small_rings")
        )
        for hops in range(start_hop, start_hop + _SPLIT_INTERVAL_STEPS):
            frontier = project(
                unvisited.filter("source IS NOT NULL"),
                ["user_id", "source"],
                {"hops": str(hops)},
            )
            if frontier.isEmpty():
                release(labelled_edges, unvisited)
                return union_all(results)
            results.append(materialize(frontier.distinct(), "frontier"))
            previous_edges = unvisited
            unvisited = _advance_frontier(unvisited, heavy_users, heavy_devices)
            release(labelled_edges, previous_edges)


def _bfs_small_rings(labelled_edges: DataFrame, hop_offset: int) -> DataFrame:
    result_type = pa.list_(
        pa.struct({"user_id": pa.int64(), "hops": pa.int32(), "source": pa.int64()})
    )

    @arrow_udf("array<struct<user_id: bigint, hops: int, source: bigint>>")
    def search(rings: pa.Array) -> pa.Array:
        return pa.array(
            [breadth_first_search(ring.as_py()) for ring in rings], result_type
        )

    ring_aggs = {
        "edges": "collect_list(struct(user_id, device, source))",
        "n_sources": "count(source)",
    }
    rings = aggregate(labelled_edges, ["ring"], ring_aggs).filter("n_sources > 0")
    # inline_outer keeps Spark from evaluating the UDF a second time to check for an empty result.
    return with_columns(
        rings.select(inline_outer(search("edges"))), {"hops": f"hops + {hop_offset}"}
    )


def _advance_frontier(
    edges: DataFrame, heavy_users: HeavyKeys, heavy_devices: HeavyKeys
) -> DataFrame:
    """Drop the frontier's edges and make the unvisited users on its devices the next frontier."""

    def propagate_sources() -> DataFrame:
        with_min_source = with_group_totals(
            edges, ["device"], {"offer": "min(source)"}, heavy_devices, "user_id"
        )
        unvisited = project(
            with_min_source.filter("source IS NULL"), ["user_id", "device", "offer"]
        )
        return with_group_totals(
            unvisited, ["user_id"], {"source": "min(offer)"}, heavy_users, "device"
        ).drop("offer")

    return materialize_result(edges.sparkSession, propagate_sources, "unreached")
