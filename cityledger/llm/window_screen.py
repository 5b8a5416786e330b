"""Prefilter a corpus to the few candidate spans that may contain a window of a test item.

A *window* is a fixed-length word n-gram of an item, or the whole item if it is shorter. Its hash takes about ten bytes,
a fiftieth of the memory it needs in an automaton, so one scan can prefilter the corpus for many automata. The filter
has no false negatives. It may return false positives, which the automata then reject.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cityledger.llm.texts import WordBatch, owners

WINDOW_SCHEMA = "length long, hash long"

# An odd constant with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_BITS_PER_HASH = 16


def _iter_ngram_hashes(
    words: WordBatch, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``max_length`` with the hashes of the n-grams ending at each word."""
    word_hashes = words.hashes()
    ngram_hashes = np.zeros_like(word_hashes)
    for length in range(1, max_length + 1):
        ngram_hashes = np.roll(ngram_hashes, 1) * _HASH_MULTIPLIER + word_hashes
        yield length, ngram_hashes


def compute_window_hashes(
    items: WordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with the ``length`` and ``hash`` of every window in ``items``."""
    item_indices = owners(items.offsets)
    lengths = np.minimum(np.diff(items.offsets), window_size)[item_indices]
    is_window_end = (
        np.arange(len(item_indices)) - items.offsets[item_indices] + 1 >= lengths
    )
    for length, ngram_hashes in _iter_ngram_hashes(items, window_size):
        hashes = ngram_hashes[is_window_end & (lengths == length)].view(np.int64)
        yield pa.record_batch(
            [np.full(len(hashes), length), hashes], ["length", "hash"]
        )


class _HashSet:
    """A sorted hash array with a bitmap prefilter that skips the binary search for nearly all misses."""

    def __init__(self, hashes: np.ndarray):
        self._sorted = np.sort(hashes)
        index_bits = (len(hashes) * _MIN_BITS_PER_HASH).bit_length()
        self._shift = 64 - index_bits
        self._bits = np.zeros(2**index_bits // 8, np.uint8)
        np.bitwise_or.at(self._bits, *self._bytes_and_masks(hashes))

    def _bytes_and_masks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (hashes >> self._shift).view(np.int64)
        return bit_indices >> 3, np.uint8(1) << (bit_indices & 7).astype(np.uint8)

    def places_in(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, masks = self._bytes_and_masks(hashes)
        hits = np.flatnonzero(self._bits[byte_indices] & masks)
        return hits[
            self._sorted.take(np.searchsorted(self._sorted, hashes[hits]), mode="clip")
            == hashes[hits]
        ]


class WindowFilter:
    """An n-gram prefilter built from the output of ``compute_window_hashes``."""

    def __init__(self, windows: pa.Table, window_size: int):
        lengths = windows["length"].to_numpy()
        hashes = windows["hash"].to_numpy().view(np.uint64)
        self._sets = {
            length: _HashSet(hashes[lengths == length])
            for length in np.unique(lengths).tolist()
        }
        self._window = window_size

    def excerpts(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the first and last word indices of each candidate span.

        A span extends a full window back from each candidate end position, so it covers any match ending there.
        """
        is_candidate_end = np.zeros(len(words.values), bool)
        for length, ngram_hashes in _iter_ngram_hashes(
            words, max(self._sets, default=0)
        ):
            if length in self._sets:
                is_candidate_end[self._sets[length].places_in(ngram_hashes)] = True
        last_words = np.flatnonzero(is_candidate_end)
        text_indices = np.searchsorted(words.offsets, last_words, "right") - 1
        first_words = np.maximum(
            last_words - self._window + 1, words.offsets[text_indices]
        )
        is_span_start = (np.diff(text_indices, prepend=-1) > 0) | (
            first_words > np.roll(last_words, 1) + 1
        )
        return (
            text_indices[is_span_start],
            first_words[is_span_start],
            last_words[np.roll(is_span_start, -1)],
        )
