"""Language-independent line features for distinguishing prose from low-quality text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cityledger.llm.setsketch import mix64
from cityledger.llm.texts import (
    LETTER_OR_DIGIT,
    NON_SPACE,
    TextBatch,
    WordBatch,
    build_byte_table,
    lengths_to_offsets,
    owners,
)

_WORD_BYTES = build_byte_table(NON_SPACE)
_LETTER_BYTES = build_byte_table(LETTER_OR_DIGIT + r"|[A-Z]")
_SENTENCE_END_BYTES = build_byte_table(r"""[.!?"')]""")
# Byte classes used for ratio features: uppercase, digits, common punctuation, ! and ?, other symbols, non-ASCII.
_BYTE_CLASSES = [
    build_byte_table(pattern)
    for pattern in (
        "[A-Z]",
        "[0-9]",
        r"""[.,;:'"()-]""",
        "[!?]",
        r"[#$%&*+/<=>@\[\\\]^_`{|}~]",
        r"[\x80-\xff]",
    )
]
_NUM_WORD_FEATURES = 9
_LINES_AT_ONCE = 1 << 16

NUM_FEATURES = len(_BYTE_CLASSES) + _NUM_WORD_FEATURES


@dataclass(frozen=True)
class LineFeatures:
    """Features of non-blank lines. Text ``i`` has rows ``offsets[i]:offsets[i + 1]``; a blank text gets one row.

    ``lengths`` are in bytes and at least 1. All ``features`` are scaled to roughly [0, 1].
    """

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def _sum_nonempty_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments, all of which must be non-empty."""
    return np.add.reduceat(values, offsets[:-1], dtype=np.int32)


def _count_duplicate_hashes(
    hashes: np.ndarray, line: np.ndarray, lines: int
) -> np.ndarray:
    """Count the duplicate hashes within each line, excluding first occurrences."""
    keys = np.sort((line.astype(np.uint64) << 32) | (hashes >> 32))
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 32).astype(np.int64), minlength=lines
    )


def extract_line_features(texts: TextBatch) -> LineFeatures:
    words = WordBatch.of(texts, _WORD_BYTES)
    data = np.frombuffer(texts.data, np.uint8)
    line_breaks = np.concatenate(
        [
            words.offsets,
            np.searchsorted(words.starts, np.flatnonzero(data == ord("\n"))),
        ]
    )
    word_offsets = np.unique(line_breaks)
    first_lines = np.searchsorted(word_offsets, words.offsets)
    offsets = lengths_to_offsets(np.maximum(np.diff(first_lines), 1))
    features = np.zeros((offsets[-1], NUM_FEATURES), np.float32)
    lengths = np.ones(offsets[-1], np.int64)
    if len(word_offsets) < 2:
        return LineFeatures(features, lengths, offsets)

    n_words = np.diff(word_offsets)
    word_to_line = owners(word_offsets)
    hashes = words.hashes()
    starts = words.starts[word_offsets[:-1]]
    ends = words.ends[word_offsets[1:] - 1]
    byte_offsets = np.append(starts, len(data))
    is_alnum = texts.marked(_LETTER_BYTES)
    n_word_bytes = _sum_nonempty_segments(words.ends - words.starts, word_offsets)
    repeats_previous = np.append(
        False, (hashes[1:] == hashes[:-1]) & (word_to_line[1:] == word_to_line[:-1])
    )
    trigram_hashes = mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    in_same_line = word_to_line[:-2] == word_to_line[2:]
    feature_columns = [
        *(
            _sum_nonempty_segments(texts.marked(byte_class), byte_offsets)
            / n_word_bytes
            for byte_class in _BYTE_CLASSES
        ),
        np.log1p(n_words) / 6,
        np.log1p(n_word_bytes / n_words) / 3,
        n_word_bytes / (ends - starts),
        _sum_nonempty_segments(~is_alnum[words.starts], word_offsets) / n_words,
        _sum_nonempty_segments(~is_alnum[words.ends - 1], word_offsets) / n_words,
        _sum_nonempty_segments(repeats_previous, word_offsets) / n_words,
        _count_duplicate_hashes(hashes, word_to_line, len(n_words)) / n_words,
        _count_duplicate_hashes(
            trigram_hashes[in_same_line], word_to_line[:-2][in_same_line], len(n_words)
        )
        / n_words,
        np.frombuffer(_SENTENCE_END_BYTES, bool)[data[ends - 1]],
    ]
    rows = np.arange(len(n_words)) + np.repeat(
        offsets[:-1] - first_lines[:-1], np.diff(first_lines)
    )
    features[rows], lengths[rows] = np.stack(feature_columns, axis=1), ends - starts
    return LineFeatures(features, lengths, offsets)


def reduce_line_features(
    texts: TextBatch, reduce_fn: Callable[[np.ndarray], np.ndarray]
) -> LineFeatures:
    """Apply ``reduce_fn`` to the features from ``extract_line_features``, in chunks of lines to limit memory use."""
    chunk_boundaries = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n"))[
        _LINES_AT_ONCE::_LINES_AT_ONCE
    ].tolist()
    n_lines = np.zeros(len(texts), np.int64)
    values = []
    lengths = []
    for start, end in pairwise([0, *chunk_boundaries, len(texts.data)]):
        lines = extract_line_features(
            TextBatch(texts.data[start:end], texts.offsets.clip(start, end) - start)
        )
        has_words = lines.features.any(axis=1)
        n_lines += np.add.reduceat(has_words, lines.offsets[:-1], dtype=np.int64)
        values.append(reduce_fn(lines.features[has_words]))
        lengths.append(lines.lengths[has_words])
    blank_offsets = lengths_to_offsets(n_lines)[:-1][n_lines == 0]
    blank_value = reduce_fn(np.zeros((1, NUM_FEATURES), np.float32))
    padded = np.insert(
        np.concatenate(values), blank_offsets, blank_value, axis=0
    ), np.insert(np.concatenate(lengths), blank_offsets, 1)
    return LineFeatures(*padded, lengths_to_offsets(np.maximum(n_lines, 1)))


def get_adjacent_indices(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's previous and next line index. At a sequence boundary, the line's own index is used."""
    prev_indices = np.arange(offsets[-1]) - 1
    next_indices = np.arange(offsets[-1]) + 1
    prev_indices[offsets[:-1]] += 1
    next_indices[offsets[1:] - 1] -= 1
    return prev_indices, next_indices


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate each line's features with those of the previous and next lines, plus a bias term."""
    return np.hstack(
        [
            features,
            *(features[indices] for indices in get_adjacent_indices(offsets)),
            np.ones((len(features), 1)),
        ]
    )
