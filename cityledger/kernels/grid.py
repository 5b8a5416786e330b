"""Spatiotemporal neighbour counts for events with integer coordinates, within a single task.

Events are sorted by grid cell (one radius wide) and then by time. An event's candidate neighbours therefore lie in
nine contiguous runs of earlier events and nine of later events.
"""

from __future__ import annotations

import numpy as np

from cityledger.kernels.kdtree import KdTree

# Events with a longer run than this fall back to a k-d tree, which avoids scanning every neighbour.
_MAX_RUN_LENGTH = 512
_QUERY_BATCH_SIZE = 8192


def _scan_runs(
    events: np.ndarray,
    query_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return each run's total weight and latest time (or -1) within the radius, with one column of runs per query."""
    x, y, time, weight = events
    lengths = (end - start).ravel()
    runs = np.flatnonzero(lengths)
    runs = runs[np.argsort(-lengths[runs].astype(np.int16), kind="stable")]
    (query_x, query_y), run_starts = (
        events[:2, query_idx[runs % len(query_idx)]],
        start.ravel()[runs],
    )
    total, last_offset = np.zeros((2, len(runs)), np.int64)
    # Runs are sorted by descending length, so the active runs always form a prefix.
    for offset, num_active in enumerate(
        len(runs) - np.bincount(lengths[runs]).cumsum()[:-1]
    ):
        idx = run_starts[:num_active]
        in_radius = (x[offset:][idx] - query_x[:num_active]) ** 2 + (
            y[offset:][idx] - query_y[:num_active]
        ) ** 2 <= radius**2
        total[:num_active] += weight[offset:][idx] * in_radius
        np.maximum(
            last_offset[:num_active], in_radius * offset, out=last_offset[:num_active]
        )
    result = np.stack([np.zeros_like(lengths), np.full_like(lengths, -1)])
    result[:, runs] = total, np.where(total > 0, time[run_starts + last_offset], -1)
    return result.reshape(2, *start.shape)


def query_repeats_in_tree(
    tree: KdTree,
    times: np.ndarray,
    weights: np.ndarray,
    queries: np.ndarray,
    query_times: np.ndarray,
    window: int,
    radius: int,
) -> np.ndarray:
    """Compute the ``repeats`` statistics for arbitrary query points and times against the points in a k-d tree."""
    query_args = queries, query_times, tree.timelines(times, weights), window
    weight_before, weight_after, time_since_last = tree.weight_around(
        *query_args, radius
    )
    return np.stack(
        [
            weight_before,
            weight_after,
            tree.weight_around(*query_args, 0)[0],
            time_since_last,
        ]
    )


def repeats(
    points: np.ndarray,
    times: np.ndarray,
    weights: np.ndarray,
    query_mask: np.ndarray,
    window: int,
    radius: int,
) -> np.ndarray:
    """Return four rows of statistics for the events selected by ``query_mask``. Weights must be positive.

    The rows are the weight within ``radius`` in the preceding ``window``, the same for the following ``window``, the
    preceding weight at identical coordinates, and the time since the latest preceding neighbour (``window + 1`` if
    there is none). Events at exactly the query time are excluded from all four.
    """
    cell_x, cell_y = ((points - points.min(axis=0)) // radius + 1).T
    times = times.astype(np.int64) - times.min() + window
    grid_height = cell_y.max() + 2
    cell_stride = times.max() + window + 1
    keys = (cell_x * grid_height + cell_y) * cell_stride + times
    order = keys.argsort()
    keys, events = keys[order], np.stack([*points.T, times, weights]).take(
        order, axis=1
    )
    cell_offsets = np.array(
        [
            [(dx * grid_height + dy) * cell_stride]
            for dx in (0, -1, 1)
            for dy in (0, -1, 1)
        ]
    )

    result = np.empty((4, len(order)), np.int64)
    needs_tree = np.zeros(len(order), bool)
    query_idx = np.flatnonzero(query_mask[order])
    for batch_start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
        batch = query_idx[batch_start : batch_start + _QUERY_BATCH_SIZE]
        bounds = np.stack(
            [
                np.searchsorted(keys, keys[batch] + cell_offsets + dt)
                for dt in (-window, 0, 1, window + 1)
            ]
        )
        can_scan = (bounds[1::2] - bounds[::2]).max(axis=(0, 1)) <= _MAX_RUN_LENGTH
        needs_tree[order[batch[~can_scan]]] = True
        batch, (before_start, before_end, after_start, after_end) = batch[
            can_scan
        ], bounds.compress(can_scan, axis=2)
        weight_before, latest_time = _scan_runs(
            events, batch, before_start, before_end, radius
        )
        weight_after = _scan_runs(events, batch, after_start, after_end, radius)[0]
        same_point_weight = _scan_runs(
            events, batch, before_start[:1], before_end[:1], 0
        )[0]
        time_since_last = np.minimum(
            times[order[batch]] - latest_time.max(axis=0), window + 1
        )
        result[:, order[batch]] = (
            weight_before.sum(axis=0),
            weight_after.sum(axis=0),
            same_point_weight[0],
            time_since_last,
        )
    if needs_tree.any():
        tree = KdTree(points, radius)
        result[:, needs_tree] = query_repeats_in_tree(
            tree, times, weights, points[needs_tree], times[needs_tree], window, radius
        )
    return result.compress(query_mask, axis=1)
