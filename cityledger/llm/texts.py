"""Texts as flat bytes, and their words, for NumPy code inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# What a word is made of. Every byte outside ASCII is a part of a word.
NON_SPACE = r"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_CHUNK_BYTES = 1 << 21
_ROW_BYTES = 256


def build_byte_table(pattern: str) -> bytes:
    """A table for ``bytes.translate`` with 1 for the bytes that match a one-character pattern, and else 0."""
    return bytes(
        bool(re.fullmatch(pattern, chr(byte), re.DOTALL)) for byte in range(256)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For every element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def release_memory() -> None:
    """Give freed memory back to the system. A Python worker outlives its task, and would keep all it ever used."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def stretches(texts: pa.Array, stretch_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive rows of about so many bytes together, which bounds the working memory. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    _, firsts = np.unique(
        lengths_to_offsets(sizes)[:-1] // stretch_bytes, return_index=True
    )
    yield from (slice(*ends) for ends in pairwise([*firsts.tolist(), len(texts)]))
    release_memory()


@dataclass(frozen=True)
class TextBatch:
    """Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """Null is the empty text."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> bytes:
        return self.data[self.offsets[number] : self.offsets[number + 1]]

    def marked(self, table: bytes) -> np.ndarray:
        """For every byte, whether a ``byte_table`` holds it."""
        return np.frombuffer(self.data.translate(table), bool)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def _find_word_boundaries(
    texts: TextBatch, table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    inside = texts.marked(table)
    joined = np.zeros(len(inside) + 1, bool)
    np.logical_and(inside[:-1], inside[1:], out=joined[1:-1])
    joined[texts.offsets] = False
    return np.flatnonzero(inside > joined[:-1]), np.flatnonzero(inside > joined[1:]) + 1


def count_words(texts: TextBatch, table: bytes) -> np.ndarray:
    return np.diff(
        np.searchsorted(_find_word_boundaries(texts, table)[0], texts.offsets)
    )


@dataclass(frozen=True)
class WordBatch:
    """The words of some texts with A to Z in lower case. Those of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, table: bytes) -> WordBatch:
        """A word is a longest run of the bytes in a ``byte_table``, which is applied after lower-casing."""
        lowered = TextBatch(texts.data.lower(), texts.offsets)
        starts, ends = _find_word_boundaries(lowered, table)
        separators = bytes(byte for byte in range(256) if not table[byte])
        values = TextBatch(
            lowered.data.translate(None, separators), lengths_to_offsets(ends - starts)
        ).to_arrow()
        return cls(values, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            encoded.indices.to_numpy()
        ]
