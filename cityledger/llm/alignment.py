"""Longest common subsequence (LCS) of two integer sequences.

Each row of the dynamic programming (DP) table is an integer with one bit per cell (Crochemore et al., 2001). Long
sequences are split in half until their rows fit in memory (Hirschberg, 1975).
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_MOST_CELLS = 1 << 26
_MASK_CACHE_SIZE = 256


def _rows(one: Sequence[int], other: Sequence[int]) -> Iterator[int]:
    """Yield a DP row per prefix of ``one``, empty first. A 0 bit marks an index of ``other`` where the LCS grows."""
    indices_by_value = defaultdict(list)
    for index, value in enumerate(other):
        indices_by_value[value].append(index)

    @lru_cache(_MASK_CACHE_SIZE)
    def build_match_mask(value: int) -> int:
        bits = bytearray(len(other) // 8 + 1)
        for index in indices_by_value[value]:
            bits[index // 8] |= 1 << index % 8
        return int.from_bytes(bits, "little")

    row = full_mask = (1 << len(other)) - 1
    yield row
    for value in one:
        matched = row & build_match_mask(value)
        yield (row := (row + matched | row - matched) & full_mask)


def _compute_lcs_lengths(one: Sequence[int], other: Sequence[int]) -> np.ndarray:
    """Return the LCS length between ``one`` and each prefix of ``other``."""
    last_row = deque(_rows(one, other), 1)[0].to_bytes(len(other) // 8 + 1, "little")
    increments = (
        np.unpackbits(
            np.frombuffer(last_row, np.uint8), count=len(other), bitorder="little"
        )
        == 0
    )
    return np.append(0, increments.cumsum())


def _backtrack_lcs(one: Sequence[int], other: Sequence[int]) -> Iterator[int]:
    """Yield the indices of ``one`` that form an LCS, in descending order."""
    rows = list(_rows(one, other))
    row = len(one)
    column = len(other)
    while row and column:
        if one[row - 1] == other[column - 1]:
            row, column = row - 1, column - 1
            yield row
        elif rows[row] >> column - 1 & 1:
            column -= 1
        else:
            row -= 1


def find_lcs_indices(one: Sequence[int], other: Sequence[int]) -> list[int]:
    """Return the indices of ``one`` that form an LCS with ``other``, in ascending order.

    Values that occur in only one sequence are filtered out first, which is enough to align most pages.
    """
    lcs_indices = []
    subproblems = [(range(len(one)), other)]
    while subproblems:
        indices, other = subproblems.pop()
        shared = set(other).intersection(map(one.__getitem__, indices))
        indices, other = [index for index in indices if one[index] in shared], list(
            filter(shared.__contains__, other)
        )
        values = [one[index] for index in indices]
        mid = len(indices) // 2
        if values == other:
            lcs_indices += indices
        elif mid * len(other) <= _MOST_CELLS:
            lcs_indices += map(indices.__getitem__, _backtrack_lcs(values, other))
        else:
            split = np.argmax(
                _compute_lcs_lengths(values[:mid], other)
                + _compute_lcs_lengths(values[mid:][::-1], other[::-1])[::-1]
            )
            subproblems += [
                (indices[:mid], other[:split]),
                (indices[mid:], other[split:]),
            ]
    return sorted(lcs_indices)
