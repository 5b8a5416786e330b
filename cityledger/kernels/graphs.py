"""Connectivity and reachability for the subgraph within a single task. Node IDs start at 0."""

from __future__ import annotations

import numpy as np

from cityledger.kernels.arrays import concat_ranges


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node ID in its component, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return parent


def expand_temporal_reachability(
    src: np.ndarray, dst: np.ndarray, time: np.ndarray, visited: np.ndarray
) -> np.ndarray:
    """Extend the ``visited`` mask to every edge that leaves a node at or after the time a visited edge reaches it."""
    unique_times, time_rank = np.unique(time, return_inverse=True)
    num_nodes = max(src.max(), dst.max()) + 1
    num_times = len(unique_times)
    order = np.lexsort((time_rank, src))
    departure_keys = src[order] * num_times + time_rank[order]
    arrival, visited, frontier = (
        np.full(num_nodes, num_times),
        visited.copy(),
        np.flatnonzero(visited),
    )
    while len(frontier):
        reached = np.unique(dst[frontier])
        ends = np.searchsorted(departure_keys, reached * num_times + arrival[reached])
        np.minimum.at(arrival, dst[frontier], time_rank[frontier])
        starts = np.searchsorted(departure_keys, reached * num_times + arrival[reached])
        frontier = order[concat_ranges(starts, ends - starts)]
        visited[frontier] = True
    return visited
