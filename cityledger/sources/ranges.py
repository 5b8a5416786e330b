"""Parallel reads of files whose record boundaries cannot be found from an arbitrary offset.

Whether a byte ends a CSV record or a GeoJSON feature, and which line it is on, depends on all preceding bytes. The
first pass therefore summarizes how each byte range changes the parser state, for every possible initial state. A window
over these summaries, one row per range, gives the actual state at each start offset. The second pass then reads, in
full, the records that start in each range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cityledger.sources import binary_files
from cityledger.sources.manifest import Manifest

RANGE_SCHEMA = (
    "path STRING, start BIGINT, stop BIGINT, is_first BOOLEAN, is_last BOOLEAN"
)
PRECEDING_RANGES_WINDOW = "OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

_CHUNK_BYTES = 4 * 1024 * 1024
_OVERRUN_BYTES = 64 * 1024
_CONTEXT_BYTES = 4096
_MAX_RECORD_BYTES = 512 * 1024 * 1024
_NO_LIMIT = 2**62


class Chunk(NamedTuple):
    """A chunk of a file. ``before`` holds the preceding bytes; ``is_own`` is false past the end of the range."""

    data: bytes
    before: bytes
    is_own: bool


def byte_ranges(manifest: Manifest, offset: str = "0L") -> DataFrame:
    """Each file's ranges from the offset ``first`` (SQL), with its other columns. A compressed file is one range."""
    step = f"if(path RLIKE r'{binary_files.COMPRESSED_SUFFIX_PATTERN}', {_NO_LIMIT}L, {manifest.task_bytes}L)"
    starts_df = manifest.frame.selectExpr(
        "*",
        f"explode(sequence({offset}, greatest(size - 1, {offset}), {step})) AS start",
    )
    return starts_df.selectExpr(
        "*",
        f"start + {step} AS stop",
        f"start = {offset} AS is_first",
        "stop >= size AS is_last",
    )


def _read(file: BinaryIO, count: int, continuation_byte: bytes) -> bytes:
    parts = [file.read(count)]
    while parts[-1].endswith(continuation_byte):
        parts.append(file.read(1))
    return b"".join(parts)


def chunks(byte_range: dict, continuation_byte: bytes) -> Iterator[Chunk]:
    """Yield chunks from the start of a byte range to the end of the file.

    A chunk or range that would end with ``continuation_byte`` is extended, so a run of these bytes stays in one chunk
    together with the byte that follows it.
    """
    context_size = (
        0 if byte_range["is_first"] else min(byte_range["start"], _CONTEXT_BYTES)
    )
    with binary_files.open_at(
        byte_range["path"], byte_range["start"] - context_size
    ) as file:
        context = _read(file, context_size, continuation_byte)
        remaining = (
            byte_range["stop"] - byte_range["start"] + context_size - len(context)
        )
        while data := _read(
            file,
            min(remaining, _CHUNK_BYTES) if remaining > 0 else _OVERRUN_BYTES,
            continuation_byte,
        ):
            yield Chunk(data, context, remaining > 0)
            context, remaining = (context + data[-_CONTEXT_BYTES:])[
                -_CONTEXT_BYTES:
            ], remaining - len(data)


def read_chunks_in_range(byte_range: dict, continuation_byte: bytes) -> Iterator[Chunk]:
    return takewhile(lambda chunk: chunk.is_own, chunks(byte_range, continuation_byte))


def _slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.append(np.column_stack([starts, ends]), len(data)).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return segments.take(2 * np.flatnonzero(ends > starts))


def records(
    byte_range: dict,
    continuation_byte: bytes,
    find_boundaries: Callable[[Chunk], tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.Array]:
    """Yield arrays of the non-empty records that start in a byte range.

    ``find_boundaries`` returns the start and end offsets of the records in a chunk.
    """
    partial_record: bytearray | None = None
    for chunk in chunks(byte_range, continuation_byte):
        if partial_record is None and not chunk.is_own:
            return
        starts, ends = find_boundaries(chunk)
        if len(ends) and not (len(starts) and starts[0] < ends[0]):
            if partial_record is not None and (
                record := partial_record + chunk.data[: ends[0]]
            ):
                yield pa.array([record], pa.binary())
            partial_record, ends = None, ends[1:]
        elif partial_record is not None:
            partial_record += chunk.data
            if len(partial_record) > _MAX_RECORD_BYTES:
                raise ValueError(
                    f"a record of {byte_range['path']} does not end within {_MAX_RECORD_BYTES} bytes"
                )
        if chunk.is_own and len(ends):
            yield _slices(chunk.data, starts[: len(ends)], ends)
        if chunk.is_own and len(starts) > len(ends):
            partial_record = bytearray(chunk.data[starts[-1] :])
    if partial_record:
        yield pa.array([partial_record], pa.binary())
