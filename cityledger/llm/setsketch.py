"""SetSketch (Ertl, VLDB 2021): registers that store a set's minimum hash values on a logarithmic scale.

Each element generates an exponentially distributed value for each register. A register stores only the minimum,
quantized to the integer ``floor(1 - log(value, BASE))``. The probability that two sets match in a register is
approximately their Jaccard similarity, and the sketch of a union is the element-wise maximum of the sketches.
"""

from __future__ import annotations

import math

import numpy as np

from cityledger.llm.texts import owners

# The paper's parameters for 2-byte registers. They support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20
MAX_REGISTER_VALUE = 2**16 - 1

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_REGISTER_BITS = 24
_POINTS_PER_ROUND = 50_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def build_sketches(
    hashes: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers for each set of 64-bit hashes ``hashes[offsets[i]:offsets[i + 1]]``.

    Each element samples ascending points with exponential spacings and assigns each to a random register. Sampling
    stops once a point exceeds all register minima of the set, so a large set needs about one point per element.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    upper_bounds = np.full(len(minima), np.inf)
    states = hashes
    set_ids = owners(offsets)
    last_points = np.zeros(len(hashes))
    while len(states):
        draws = np.arange(
            1,
            min(1 + _POINTS_PER_ROUND // len(states), num_registers) + 1,
            dtype=np.uint64,
        )
        bits = mix64(states[:, None] + draws * _INCREMENT).view(np.int64)
        points = -np.log(((bits >> _REGISTER_BITS) + (2**39 + 0.5)) / 2**40) / (
            RATE * num_registers
        )
        points[:, 0] += last_points
        points = points.cumsum(axis=1) if len(draws) > 1 else points
        register_ids = (
            bits & (2**_REGISTER_BITS - 1)
        ) * num_registers >> _REGISTER_BITS
        np.minimum.at(
            minima.ravel(),
            (set_ids[:, None] * num_registers + register_ids).ravel(),
            points.ravel(),
        )

        active_sets = set_ids[np.flatnonzero(np.diff(set_ids, prepend=-1))]
        upper_bounds[active_sets] = minima[active_sets].max(axis=1)
        active = np.flatnonzero(points[:, -1] < upper_bounds[set_ids])
        states = states[active] + draws[-1:] * _INCREMENT
        set_ids = set_ids[active]
        last_points = points[active, -1]
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(BASE)), 0, MAX_REGISTER_VALUE
    ).astype("<u2")


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity between a non-empty set and each of the other sets by maximum likelihood.

    Let ``u`` and ``v`` be the two set sizes as fractions of their sum. A register of the first set is greater with
    probability ``u - vJ``, less with probability ``v - uJ``, and equal otherwise. For a base this close to 1, the
    ``J`` that maximizes the likelihood of the three counts is the smaller root of a quadratic.
    """
    num_registers = len(sketch)
    num_greater = (sketch > other_sketches).sum(axis=1)
    num_less = (sketch < other_sketches).sum(axis=1)
    u = size / (size + other_sizes)
    v = 1 - u
    linear = u * u * (num_registers - num_greater) + v * v * (num_registers - num_less)
    discriminant = (
        linear * linear
        - 4 * num_registers * (num_registers - num_greater - num_less) * (u * v) ** 2
    )
    return (linear - np.sqrt(np.maximum(discriminant, 0))) / (2 * num_registers * u * v)


def compute_num_bands(
    similarity: float, band_width: int, false_negative_rate: float
) -> int:
    """Return the number of LSH bands needed to miss a pair of this similarity at most at ``false_negative_rate``."""
    return (
        1
        if similarity == 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-(similarity**band_width))
        )
    )


def compute_estimate_lower_bound(
    similarity: float, num_registers: int, false_negative_rate: float
) -> float:
    """Return a Chernoff lower bound on the Jaccard estimate for a pair of this similarity.

    The estimate falls below the bound with probability at most ``false_negative_rate``.
    """
    similarity = min(similarity, 0.999)
    bounds = np.linspace(0, similarity, 1000)[1:]
    divergence = bounds * np.log(bounds / similarity) + (1 - bounds) * np.log(
        (1 - bounds) / (1 - similarity)
    )
    return float(
        bounds[num_registers * divergence >= -math.log(false_negative_rate)].max(
            initial=0
        )
    )
