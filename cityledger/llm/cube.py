"""The cube method of balanced sampling (Deville and Tillé, 2004), balanced on unit count and total size."""

from __future__ import annotations

import numpy as np

LANDING_UNITS = 12

_ROUNDING_TOLERANCE = 1e-9
# Weight of the relative count error in the landing phase cost. The relative size error has weight 1.
_COUNT_WEIGHT = 0.01


def _compute_flight_direction(
    probabilities: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a direction that preserves both totals, with other units offsetting the pivot weighted by their slack.

    ``sizes`` must be in descending order. The pivot is the first unit, unless all other units share a different size.
    In that case the constraints fix the first unit's probability, so the last unit is the pivot instead.
    """
    pivot = -1 if sizes[0] != sizes[1] == sizes[-1] else 0
    slack = np.minimum(probabilities, 1 - probabilities)
    slack[pivot] = 0
    direction = -slack / slack.sum()
    if sizes[0] != sizes[-1]:
        centred = sizes - slack @ sizes / slack.sum()
        direction -= slack * centred * centred[pivot] / (slack @ centred**2)
    direction[pivot] = 1
    return direction


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most ``LANDING_UNITS`` probabilities to 0 or 1, preserving their sum and size-weighted sum.

    Each step moves forward or backward along a direction until a probability reaches 0 or 1, with odds that preserve
    every expected value. Large units are processed first, while many others remain to offset them.
    """
    result = probabilities.astype(np.float64)
    indices = np.argsort(-sizes, kind="stable")
    indices = indices[(result[indices] > 0) & (result[indices] < 1)]
    current = result[indices]
    sizes = sizes[indices].astype(np.float64)
    while len(indices) > LANDING_UNITS:
        direction = _compute_flight_direction(current, sizes)
        rate_to_one = direction / (1 - current)
        rate_to_zero = direction / current
        forward = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        backward = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        current = current + direction * (
            forward if rng.random() * (forward + backward) < backward else -backward
        )
        is_fractional = np.abs(current - 0.5) < 0.5 - _ROUNDING_TOLERANCE
        result[indices[~is_fractional]] = current[~is_fractional] > 0.5
        indices = indices[is_fractional]
        current = current[is_fractional]
        sizes = sizes[is_fractional]
    result[indices] = current
    return result


def run_landing_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining fractional probabilities to minimise the error in both totals, breaking ties at random."""
    indices = np.flatnonzero((probabilities > 0) & (probabilities < 1))
    result = probabilities.copy()
    if len(indices):
        roundings = (
            np.arange(2 ** len(indices))[:, None] >> np.arange(len(indices))
        ) & 1
        errors = roundings - probabilities[indices]
        size_error = np.abs(errors @ sizes[indices]) / max(sizes[indices].sum(), 1)
        cost = size_error + _COUNT_WEIGHT * np.abs(errors.sum(axis=1)) / len(indices)
        result[indices] = roundings[
            rng.choice(np.flatnonzero(cost <= cost.min() + _ROUNDING_TOLERANCE))
        ]
    return result
