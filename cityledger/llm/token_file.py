"""A file format for token ids, transposed into byte or bit planes and compressed with Zstandard.

The ids of a file's documents form one stream, split into chunks of a fixed number of ids. A chunk is stored as planes:
the least significant byte (or bit) of every id, then the next, and so on. The high-order planes have low entropy, which
a compressor can only exploit when they are stored separately. Each plane is one Zstandard frame with a checksum.

    MAGIC | planes of chunk 0 | planes of chunk 1 | ... | index | length of the index (8 bytes, little-endian) | MAGIC

The index is Zstandard-compressed JSON: the layout, each chunk's offset and plane sizes, and each document's id and
length. It lets a reader fetch any range of ids by reading only the chunks that contain it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"TOKPLN01"

_LENGTH_BYTES = 8


@dataclass(frozen=True)
class TokenFileLayout:
    """Storage layout: ``id_bytes`` (2 or 4) per id, ``chunk_ids`` per chunk, and ``plane_bits`` (8 or 1) per plane."""

    id_bytes: int = 4
    chunk_ids: int = 1 << 18
    plane_bits: int = 8

    def __post_init__(self):
        if (
            self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
            or self.chunk_ids < 1
        ):
            raise ValueError(f"no such layout: {self}")

    def to_planes(self, ids: np.ndarray) -> list[bytes]:
        planes = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes).T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return [plane.tobytes() for plane in planes]

    def from_planes(self, buffers: list[bytes], count: int) -> np.ndarray:
        planes = np.stack([np.frombuffer(plane, np.uint8) for plane in buffers])
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
            )
        ids = np.zeros(count, "<u4")
        for byte_index, plane in enumerate(planes):
            ids.view(np.uint8)[byte_index::4] = plane
        return ids


class TokenFileWriter:
    """Appends documents to an open file. Call ``finish`` to flush buffered ids and write the footer."""

    def __init__(self, file: BinaryIO, layout: TokenFileLayout):
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, np.uint32)
        self._index: dict[str, list] = {"chunks": [], "documents": [], "lengths": []}
        self.tokens = 0
        file.write(MAGIC)

    @property
    def documents(self) -> int:
        return len(self._index["documents"])

    def _write_chunk(self, ids: np.ndarray) -> None:
        frames = [
            self._compressor.compress(plane) for plane in self._layout.to_planes(ids)
        ]
        self._index["chunks"].append(
            {
                "offset": self._file.tell(),
                "ids": len(ids),
                "planes": list(map(len, frames)),
            }
        )
        self._file.write(b"".join(frames))

    def append(
        self, doc_ids: list[int | None], lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._index["documents"] += doc_ids
        self._index["lengths"] += lengths.tolist()
        self.tokens += len(token_ids)
        self._waiting, chunk_size = (
            np.concatenate([self._waiting, token_ids]),
            self._layout.chunk_ids,
        )
        while len(self._waiting) >= chunk_size:
            self._write_chunk(self._waiting[:chunk_size])
            self._waiting = self._waiting[chunk_size:]

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk(self._waiting)
        index = self._compressor.compress(
            json.dumps({"layout": asdict(self._layout), **self._index}).encode()
        )
        self._file.write(index + len(index).to_bytes(_LENGTH_BYTES, "little") + MAGIC)


class TokenFileReader:
    """Random-access reader for an open token file. Corrupt data raises an error rather than returning wrong ids."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        index_end = file.seek(max(file.seek(0, 2) - _LENGTH_BYTES - len(MAGIC), 0))
        index_length = int.from_bytes(file.read(_LENGTH_BYTES), "little")
        if file.read() != MAGIC or index_length > index_end:
            raise ValueError("not a complete token file")
        file.seek(index_end - index_length)
        index = json.loads(self._decompressor.decompress(file.read(index_length)))
        self.layout = TokenFileLayout(**index["layout"])
        self._chunks = index["chunks"]
        self.documents: list[int | None] = index["documents"]
        self.offsets = np.concatenate(
            [[0], np.cumsum(index["lengths"], dtype=np.int64)]
        )
        self._last_read: tuple[int, np.ndarray] | None = None

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if not self._last_read or self._last_read[0] != chunk_index:
            chunk = self._chunks[chunk_index]
            self._file.seek(chunk["offset"])
            planes = [
                self._decompressor.decompress(self._file.read(size))
                for size in chunk["planes"]
            ]
            self._last_read = chunk_index, self.layout.from_planes(planes, chunk["ids"])
        return self._last_read[1]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)`` of the file's stream, as unsigned 32-bit integers."""
        chunk_size = self.layout.chunk_ids
        chunk_indices = range(start // chunk_size, -(-end // chunk_size))
        parts = [
            self._chunk(i)[max(start - i * chunk_size, 0) : end - i * chunk_size]
            for i in chunk_indices
        ]
        return np.concatenate([np.empty(0, "<u4"), *parts])

    def stretches(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(document slice, token ids)`` for all documents in order, in batches of about one chunk."""
        start_docs = np.unique(
            self.offsets[:-1] // self.layout.chunk_ids, return_index=True
        )[1].tolist()
        for start, end in zip(start_docs, [*start_docs[1:], len(self.documents)]):
            yield slice(start, end), self.ids(
                int(self.offsets[start]), int(self.offsets[end])
            )
