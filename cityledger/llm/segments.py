"""Find maximal scoring segments in score sequences and estimate their statistical significance."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_DECAY_GRID = np.geomspace(0.05, 5, 200)
# Clip maxima to this far above the floor, so that a few mislabelled sequences cannot flatten the tail.
_MAX_EXCESS = 10.0


class Segments(NamedTuple):
    """Segment ``i`` spans ``starts[i]:ends[i]``, lies in sequence ``owners[i]`` and sums to ``totals[i]``."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    totals: np.ndarray


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Find all maximal scoring segments of concatenated integer sequences in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those on either side of it; none has a zero-sum prefix or
    suffix. A segment merges with the nearest earlier one that starts at a lower cumulative score, if that one also ends
    at a lower cumulative score. Only positive scores can start or end a segment, so the loop visits only those.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores, dtype=np.int64)])
    positive_indices = np.flatnonzero(scores > 0)
    sequence_starts = offsets[np.searchsorted(offsets, positive_indices, "right") - 1]
    # Each entry holds start, end, the prefix sums at both, and the index of the nearest earlier segment that starts lower.
    segments: list[tuple[int, int, int, int, int]] = []
    columns = (
        values.tolist()
        for values in (
            positive_indices,
            prefix_sums[positive_indices],
            prefix_sums[positive_indices + 1],
            sequence_starts,
        )
    )
    for start, start_sum, end_sum, sequence_start in zip(*columns):
        end, prev_index = start + 1, len(segments) - 1
        while prev_index >= 0 and segments[prev_index][0] >= sequence_start:
            prev_start, _, prev_start_sum, prev_end_sum, back_pointer = segments[
                prev_index
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                start, start_sum = prev_start, prev_start_sum
                del segments[prev_index:]
            prev_index = back_pointer
        segments.append((start, end, start_sum, end_sum, prev_index))
    starts, ends, start_sums, end_sums, _ = (
        np.array(segments, np.int64).reshape(-1, 5).T
    )
    return Segments(
        np.searchsorted(offsets, starts, "right") - 1,
        starts,
        ends,
        end_sums - start_sums,
    )


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model in which ``n`` scores are expected to have ``rate * n * exp(-decay * x)`` segments scoring at least ``x``.

    The maximum segment score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float = 1.0
    decay: float = 1.0

    @classmethod
    def fit(
        cls, maxima: np.ndarray, lengths: np.ndarray, floor: float
    ) -> ExtremeValueModel:
        """Fit by maximum likelihood to per-sequence ``maxima`` and ``lengths``. Maxima below ``floor`` are censored.

        A pseudo-observation of mean length and score ``floor + 1`` keeps the fit defined if no maximum reaches the floor.
        """
        lengths = np.append(lengths, max(lengths.mean(), 1))
        maxima = np.minimum(np.append(maxima, floor + 1), floor + _MAX_EXCESS)
        observed = maxima[maxima >= floor]
        exposures = np.array(
            [
                lengths @ np.exp(-decay * np.maximum(maxima, floor))
                for decay in _DECAY_GRID
            ]
        )
        best_index = np.argmax(
            len(observed) * np.log(_DECAY_GRID / exposures)
            - _DECAY_GRID * observed.sum()
        )
        return cls(
            len(observed) / float(exposures[best_index]), float(_DECAY_GRID[best_index])
        )

    def surprise(self, totals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of segments scoring ``totals`` in sequences of the given ``lengths``."""
        return self.decay * totals - np.log(self.rate * lengths)
