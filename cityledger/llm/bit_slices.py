"""Exact dot products of count vectors with a signed integer vector, using bit planes (O'Neil and Quass, 1997).

Plane ``p`` of a vector holds bit ``p`` of every entry. The dot product is the sum, over all pairs of planes, of the
popcount of their bitwise AND multiplied by their two place values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cityledger.llm.counting import tally

_WORD_BITS = 64


def _iter_count_bit_planes(
    row_indices: np.ndarray, col_indices: np.ndarray, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the nonzero rows and their bitmaps of ``n_words`` words for each bit plane, least significant first."""
    flat_indices, counts = tally(row_indices * (n_words * _WORD_BITS) + col_indices)
    while len(flat_indices):
        bit_rows, bit_indices = np.divmod(
            flat_indices[counts & 1 == 1], n_words * _WORD_BITS
        )
        nonzero_rows, bit_counts = tally(bit_rows)
        planes = np.zeros(len(nonzero_rows) * n_words, np.uint64)
        masks = np.uint64(1) << (bit_indices % _WORD_BITS).astype(np.uint64)
        np.add.at(
            planes,
            np.repeat(np.arange(len(nonzero_rows)) * n_words, bit_counts)
            + bit_indices // _WORD_BITS,
            masks,
        )
        yield nonzero_rows, planes.reshape(-1, n_words)
        flat_indices = flat_indices[counts > 1]
        counts = counts[counts > 1] >> 1


@dataclass(frozen=True)
class SignedBitPlanes:
    """A vector in two's complement: the last of its ``planes`` has a negative place value."""

    planes: np.ndarray
    place_values: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> SignedBitPlanes:
        shifts = np.arange(int(np.abs(values).max()).bit_length() + 1)
        bits = np.pad(values, (0, -len(values) % _WORD_BITS)) >> shifts[:, None] & 1
        planes = np.packbits(bits.astype(np.uint8), axis=1, bitorder="little").view(
            "<u8"
        )
        return cls(planes, np.where(shifts == shifts[-1], -1, 1) << shifts)

    def dot_counts(
        self, row_indices: np.ndarray, col_indices: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Return the dot product with each row's count vector. Each (row, column) pair adds one to that count."""
        products = np.zeros(row_count, np.int64)
        for shift, (nonzero_rows, count_planes) in enumerate(
            _iter_count_bit_planes(row_indices, col_indices, self.planes.shape[1])
        ):
            for plane, place_value in zip(self.planes, self.place_values):
                products[nonzero_rows] += np.bitwise_count(count_planes & plane).sum(
                    axis=1, dtype=np.int64
                ) * (place_value << shift)
        return products
