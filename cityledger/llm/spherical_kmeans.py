"""Spherical k-means (Dhillon and Modha, 2001): cluster an in-memory sample into Voronoi cells by cosine similarity."""

from __future__ import annotations

import numpy as np

_SCORES_PER_BATCH = 1 << 22
_TOLERANCE = 1e-7


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow. Zero rows stay zero."""
    vectors = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(vectors.dtype).tiny
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _nearest(
    vectors: np.ndarray, centres: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each vector's ``count`` nearest centres, nearest first."""
    count = min(count, len(centres))
    batch_size = max(_SCORES_PER_BATCH // len(centres), 1)
    cells = np.empty((len(vectors), count), np.int64)
    cosines = np.empty((len(vectors), count))
    for start in range(0, len(vectors), batch_size):
        rows = slice(start, start + batch_size)
        scores = vectors[start : start + batch_size] @ centres.T
        for rank in range(count):
            best = np.arange(len(scores)), scores.argmax(axis=1)
            cells[rows, rank], cosines[rows, rank] = best[1], scores[best]
            scores[best] = -np.inf
    return cells, cosines


def cells_to_join(
    vectors: np.ndarray, centres: np.ndarray, probes: int, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each vector to its nearest cell and to any of the next ``probes - 1`` within distance ``reach``.

    Returns parallel arrays of vector and cell indices. Pruning by distance does not reduce recall: two vectors at
    most ``reach`` apart that share a pruned cell also share a nearer one.
    """
    cells, cosines = _nearest(vectors, centres, probes)
    distances = np.stack(
        [
            np.linalg.norm(centres[cells[:, 0]] - centres[ids], axis=1)
            for ids in cells.T
        ],
        axis=1,
    )
    rows, ranks = np.nonzero(cosines[:, :1] - cosines <= reach * distances)
    return rows, cells[rows, ranks]


def cells_in_reach(
    vectors: np.ndarray, centres: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign vectors to cells like ``cells_to_join``, but without a probe limit.

    A vector's cells include the nearest cell of every vector within distance ``reach``.
    """
    assignments = []
    batch_size = max(_SCORES_PER_BATCH // len(centres), 1)
    centres = centres.astype(np.float64)
    sq_norms = (centres**2).sum(axis=1)
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ centres.T
        nearest = cosines.argmax(axis=1)
        distances = np.sqrt(
            np.maximum(
                sq_norms[nearest, None] + sq_norms - 2 * centres[nearest] @ centres.T, 0
            )
        )
        assignments.append(
            np.argwhere(
                cosines.max(axis=1, keepdims=True) - cosines
                <= reach * distances + _TOLERANCE
            )
            + (start, 0)
        )
    return tuple(np.concatenate(assignments).T.copy())


def _drop_close_centres(centres: np.ndarray, most_cosine: float) -> np.ndarray:
    keep_mask = np.ones(len(centres), bool)
    for i in range(len(centres)):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centres[i + 1 :] @ centres[i] <= most_cosine
    return centres[keep_mask]


def fit_centres(
    sample: np.ndarray, max_cells: int, most_cosine: float, iterations: int = 8
) -> np.ndarray:
    """Fit up to ``max_cells`` unit centres, initialized from the first rows of a shuffled sample of unit vectors.

    Centres with cosine similarity above ``most_cosine`` are deduplicated. Otherwise a dense cluster would attract
    many centres, splitting near neighbours across cells.
    """
    centres = sample[:max_cells]
    for _ in range(iterations):
        sums = np.zeros_like(centres)
        np.add.at(sums, _nearest(sample, centres, 1)[0][:, 0], sample)
        centres = _drop_close_centres(
            np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), centres),
            most_cosine,
        )
    return centres
