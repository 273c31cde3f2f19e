"""Union-find and breadth-first search on a bounded subgraph of the user-device graph."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return the new ``roots``, the lowest index in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def link_to_roots(
    left: np.ndarray, right: np.ndarray, left_rank: np.ndarray, right_rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its component's root, the node with the lowest rank value."""
    nodes, first_idx, endpoints = np.unique(
        np.concatenate([left, right]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(
        np.concatenate([left_rank, right_rank])[first_idx], kind="stable"
    )
    nodes = nodes[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
    roots = union_components(np.arange(len(nodes)), *endpoints)
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def breadth_first_search(edges: Iterable[Mapping]) -> list[dict]:
    """Run a multi-source BFS over ``(user_id, device, source)`` edges, starting from users with a non-null source."""
    devices_by_user, users_by_device, frontier = (
        defaultdict(list),
        defaultdict(list),
        {},
    )
    for edge in edges:
        devices_by_user[edge["user_id"]].append(edge["device"])
        users_by_device[edge["device"]].append(edge["user_id"])
        if edge["source"] is not None:
            frontier[edge["user_id"]] = edge["source"]
    visited, hops = {}, 0
    while frontier:
        visited.update(
            {
                user: {"user_id": user, "hops": hops, "source": source}
                for user, source in frontier.items()
            }
        )
        next_frontier = {}
        for user in sorted(frontier, key=frontier.get):
            for device in devices_by_user[user]:
                for neighbor in users_by_device.pop(device, ()):
                    if neighbor not in visited:
                        next_frontier.setdefault(neighbor, frontier[user])
        frontier, hops = next_frontier, hops + 1
    return list(visited.values())
