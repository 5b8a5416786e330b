"""Array helpers shared by the kernels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize rows of integer columns, returning one index per distinct row and the group code of every row."""
    order = np.lexsort(columns)
    is_group_start = np.append(
        True, np.any([np.diff(column[order]) for column in columns], axis=0)
    )
    codes = np.empty_like(order)
    codes[order] = is_group_start.cumsum() - 1
    return order[is_group_start], codes


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], rows_per_table: int
) -> Iterator[pa.Table]:
    """Regroup record batches of any size into tables of ``rows_per_table`` rows. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        while buffered_rows >= rows_per_table:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, rows_per_table)
            buffer = table.slice(rows_per_table).to_batches()
            buffered_rows = buffered_rows - rows_per_table
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def dictionary_encode_columns(*columns: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode equal-length columns, returning the shared dictionary and each column's indices."""
    values = pa.chunked_array(
        [chunk for column in columns for chunk in column.chunks]
    ).combine_chunks()
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64).reshape(
        len(columns), -1
    )
