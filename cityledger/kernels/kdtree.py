"""Vectorized radius searches on points with integer coordinates (Bentley, CACM 1975).

All queries traverse a balanced k-d tree together, one level at a time, so the cost per query scales with the depth of
the tree rather than the number of neighbouring points.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_QUERY_BATCH_SIZE = 16_384


class TemporalIndex(NamedTuple):
    """Sorted ``node * length + time`` keys and cumulative weights of the points, for each level of a tree."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    length: int


class KdTree:
    """A k-d tree over a non-empty array of (x, y) rows. Distances up to ``radius`` are exact."""

    def __init__(self, points: np.ndarray, radius: int):
        self._sites, self._radius = points, radius
        depth = (len(points) - 1).bit_length()
        # Pad the leaves to a power of two with duplicate points, indexed after the real ones.
        leaves = np.arange(1 << depth)
        self._boxes = []
        for level in range(depth + 1):
            leaves = leaves.reshape(1 << level, -1)
            node_points = points[leaves % len(points)]
            low = node_points.min(axis=1)
            high = node_points.max(axis=1)
            split_coords = node_points[
                np.arange(len(node_points)), :, (high - low).argmax(axis=1)
            ]
            leaves = np.take_along_axis(leaves, split_coords.argsort(axis=1), axis=1)
            self._boxes.append((low, high))
        self._leaves = leaves.ravel()

    def _squared(self, deltas: np.ndarray) -> np.ndarray:
        deltas = np.clip(deltas, 0, self._radius + 1)
        return deltas[:, 0] ** 2 + deltas[:, 1] ** 2

    @staticmethod
    def _steps(count: int) -> Iterator[slice]:
        return (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, count, _QUERY_BATCH_SIZE)
        )

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each query's nearest neighbour within the radius.

        Ties resolve to the lowest index. The index is -1 if no point is in range.
        """
        nearest_idx = np.full(len(queries), len(self._sites))
        best_sq_dist = np.full(len(queries), self._radius**2)
        leaf_points = self._sites[self._leaves % len(self._sites)]
        for batch in self._steps(len(queries)):
            query_idx = np.arange(len(queries))[batch]
            node = np.zeros_like(query_idx)
            for level, (low, high) in enumerate(self._boxes):
                if level:
                    query_idx = np.repeat(query_idx, 2)
                    node = (2 * node[:, None] + (0, 1)).ravel()
                coords = queries[query_idx]
                size = len(leaf_points) >> level
                np.minimum.at(
                    best_sq_dist,
                    query_idx,
                    self._squared(
                        np.abs(leaf_points[node * size + size // 2] - coords)
                    ),
                )
                keep = (
                    self._squared(np.maximum(low[node] - coords, coords - high[node]))
                    <= best_sq_dist[query_idx]
                )
                query_idx, node = query_idx[keep], node[keep]
            np.minimum.at(nearest_idx, query_idx, self._leaves[node] % len(self._sites))
        return np.where(nearest_idx < len(self._sites), nearest_idx, -1), best_sq_dist

    def weight_within(
        self,
        queries: np.ndarray,
        weights: np.ndarray,
        stop_weight: int,
        min_weights: np.ndarray,
    ) -> np.ndarray:
        """Sum the weights of the points within the radius of each query.

        A query stops early with a partial sum once it reaches ``stop_weight`` or can no longer reach its entry in
        ``min_weights``.
        """
        leaf_weights = np.append(weights, 0)[np.minimum(self._leaves, len(weights))]
        node_weights = [
            leaf_weights.reshape(1 << level, -1).sum(axis=1)
            for level in range(len(self._boxes))
        ]
        total = np.zeros(len(queries), np.int64)
        for batch in self._steps(len(queries)):
            coords, lower_bound = queries[batch], total[batch]
            query_idx = np.arange(len(coords))
            node = np.zeros_like(query_idx)
            for level, (low, high) in enumerate(self._boxes):
                if level:
                    query_idx = np.repeat(query_idx, 2)
                    node = (2 * node[:, None] + (0, 1)).ravel()
                low_delta = low[node] - coords[query_idx]
                high_delta = coords[query_idx] - high[node]
                weight = node_weights[level][node]
                inside = (
                    self._squared(-np.minimum(low_delta, high_delta)) <= self._radius**2
                )
                partial_overlap = ~inside & (
                    self._squared(np.maximum(low_delta, high_delta)) <= self._radius**2
                )
                np.add.at(lower_bound, query_idx[inside], weight[inside])
                upper_bound = lower_bound.copy()
                np.add.at(
                    upper_bound, query_idx[partial_overlap], weight[partial_overlap]
                )
                keep = (
                    partial_overlap
                    & (
                        (lower_bound < stop_weight)
                        & (upper_bound >= min_weights[batch])
                    )[query_idx]
                )
                query_idx, node = query_idx[keep], node[keep]
        return total

    def weight_around(
        self,
        queries: np.ndarray,
        query_times: np.ndarray,
        temporal_index: TemporalIndex,
        window: int,
        radius: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's neighbour weight within ``radius`` in the preceding and following ``window``.

        The third array is the time since the latest preceding neighbour, or ``window + 1`` if there is none.
        Points at exactly the query time are excluded.
        """
        weight_before, weight_after = np.zeros((2, len(queries)), np.int64)
        time_since_last = np.full(len(queries), window + 1)
        for batch in self._steps(len(queries)):
            query_idx = np.arange(len(queries))[batch]
            node = np.zeros_like(query_idx)
            for level, ((low, high), (keys, cum_weights)) in enumerate(
                zip(self._boxes, temporal_index.levels)
            ):
                if level:
                    query_idx, node = (
                        np.repeat(query_idx, 2),
                        (2 * node[:, None] + (0, 1)).ravel(),
                    )
                low_delta = low[node] - queries[query_idx]
                high_delta = queries[query_idx] - high[node]
                overlaps = self._squared(np.maximum(low_delta, high_delta)) <= radius**2
                inside = (
                    self._squared(-np.minimum(low_delta, high_delta)[overlaps])
                    <= radius**2
                )
                query_idx, node = query_idx[overlaps], node[overlaps]
                query_keys = node * temporal_index.length + query_times[query_idx]
                start, end = np.searchsorted(
                    keys, query_keys - window
                ), np.searchsorted(keys, query_keys + window, "right")
                before_end, after_start = (
                    np.searchsorted(keys, query_keys[inside], side)
                    for side in ("left", "right")
                )
                np.add.at(
                    weight_before,
                    query_idx[inside],
                    cum_weights[before_end] - cum_weights[start[inside]],
                )
                np.add.at(
                    weight_after,
                    query_idx[inside],
                    cum_weights[end[inside]] - cum_weights[after_start],
                )
                elapsed = np.where(
                    before_end > start[inside],
                    query_keys[inside] - keys[before_end - 1],
                    window + 1,
                )
                np.minimum.at(time_since_last, query_idx[inside], elapsed)
                query_idx, node = (
                    values[~inside & (end > start)] for values in (query_idx, node)
                )
        return weight_before, weight_after, time_since_last

    def timelines(self, times: np.ndarray, weights: np.ndarray) -> TemporalIndex:
        """Index each node's points by time. ``times`` and all query windows must lie within 2**31 of zero."""
        point_idx = np.minimum(self._leaves, len(weights))
        node_stride = 2**34
        leaf_times = np.append(times, 0)[point_idx]
        leaf_weights = np.append(weights, 0)[point_idx]
        valid_leaves = np.flatnonzero(point_idx < len(weights))
        levels = []
        for shift in reversed(range(len(self._boxes))):
            keys = (valid_leaves >> shift) * node_stride + leaf_times[valid_leaves]
            order = keys.argsort()
            levels.append(
                (keys[order], np.append(0, leaf_weights[valid_leaves[order]].cumsum()))
            )
        return TemporalIndex(levels, node_stride)
