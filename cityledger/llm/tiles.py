"""Run NumPy code on many small groups of rows, without a round trip to Python for each.

A *tile* is a bounded-size group of rows that must be processed together. Its id is in the ``tile`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cityledger.llm.texts import release_memory

Kernel = Callable[[pa.RecordBatch, list[slice]], Iterator[pa.RecordBatch]]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (
            pending and pending[-1]["tile"][-1].as_py() != tile_ids[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)


def map_tiles(
    df: DataFrame, kernel: Kernel, schema: str, *sort_columns: str
) -> DataFrame:
    """Call ``kernel`` with batches of complete tiles, each sorted by ``sort_columns``, and each tile's row slice."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tile_ids = batch["tile"].to_numpy()
            offsets = [
                0,
                *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist(),
                len(tile_ids),
            ]
            yield from kernel(batch, [slice(*bounds) for bounds in pairwise(offsets)])
            release_memory()

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", *sort_columns)
        .mapInArrow(apply_kernel, schema)
    )


def block_pairs_sql(block: str, num_blocks: str) -> str:
    """Build SQL for all ``(low, high)`` block pairs that include ``block``, in a group of ``num_blocks`` blocks."""
    pair_expr = (
        f"named_struct('low', least({block}, other), 'high', greatest({block}, other))"
    )
    return f"transform(sequence(0L, {num_blocks} - 1), other -> {pair_expr})"
