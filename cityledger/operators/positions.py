"""Attach join results to a Parquet scan by row position, so that wide rows are never shuffled.

A row's *position* is its file and its row index in that file. Only join keys and positions take part in the join. The
matches are written to one small file per chunk of positions and looked up during a second scan. Nothing is
broadcast, so both tables may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from cityledger import storage
from cityledger.kernels.arrays import concat_ranges
from cityledger.sources import binary_files

CHUNK_ROWS_SETTING = "spark.cityledger.positionStretchRows"
DEFAULT_CHUNK_ROWS = 131_072
COLUMNS = ("_stretch", "_place")

# Logical plan nodes that produce the same result for each input row on every run.
_ROW_WISE_PLAN_NODES = ("Project", "Filter", "SubqueryAlias", "View", "ResolvedHint")


def has_positions(frame: DataFrame) -> bool:
    """Return whether each row of ``frame`` maps deterministically to one row of a Parquet file."""
    plan = frame._jdf.queryExecution().analyzed()
    if frame.isStreaming or not plan.deterministic() or plan.metadataOutput().isEmpty():
        return False
    while plan.nodeName() in _ROW_WISE_PLAN_NODES:
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and "row_index" in plan.metadataOutput().head().dataType().fieldNames()
    )


def with_positions(frame: DataFrame) -> DataFrame:
    """Add ``_stretch``, the ID of a chunk of consecutive rows in a file, and ``_place``, the row index in that file."""
    chunk_rows = int(
        frame.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS))
    )
    metadata = frame.metadataColumn("_metadata")
    chunk_id = F.concat_ws(
        "-", F.md5(metadata["file_path"]), F.floor(metadata["row_index"] / chunk_rows)
    )
    return frame.select(
        "*", chunk_id.alias("_stretch"), metadata["row_index"].alias("_place")
    )


def build_matches_column(matches: DataFrame) -> Column:
    """Write ``matches`` to scratch storage and return a column with the array of matches for each row position.

    ``matches`` has ``_stretch``, ``_place`` and ``_partner``, a struct identified by its ``_number`` field. Matches
    are deduplicated, so each appears once even if a file is scanned twice.
    """
    spark = matches.sparkSession
    return_type = ArrayType(matches.schema["_partner"].dataType).toNullable()
    scratch_dir = storage.qualified_path(spark, storage.scratch_path(spark))
    match_type = to_arrow_type(return_type).value_type

    def write_chunk(chunk: pa.Table) -> pa.Table:
        dedup_keys = np.column_stack(
            [chunk["_place"], pc.struct_field(chunk["_partner"], "_number")]
        )
        sorted_matches = chunk.select(["_place", "_partner"]).take(
            np.unique(dedup_keys, axis=0, return_index=True)[1]
        )
        with binary_files.created(f"{scratch_dir}/{chunk['_stretch'][0]}") as file:
            with pa.ipc.new_stream(
                file,
                sorted_matches.schema,
                options=pa.ipc.IpcWriteOptions(compression="zstd"),
            ) as stream:
                stream.write_table(sorted_matches)
        return chunk.select(["_stretch"]).slice(0, 1)

    def read_chunk(chunk_id: str) -> tuple[np.ndarray, pa.Array]:
        if not binary_files.describe(f"{scratch_dir}/{chunk_id}").is_file:
            return np.empty(0, np.int64), pa.array([], match_type)
        with binary_files.open_for_reading(f"{scratch_dir}/{chunk_id}") as file:
            chunk = pa.ipc.open_stream(file).read_all()
        return chunk["_place"].to_numpy(), chunk["_partner"].combine_chunks().cast(
            match_type
        )

    @F.arrow_udf(return_type)
    def lookup_matches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        read_chunk_cached = lru_cache(maxsize=1)(read_chunk)
        for chunk_ids, row_indices in batches:
            runs = pc.run_end_encode(chunk_ids)
            match_arrays = []
            for chunk_id, bounds in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                match_arrays.append(
                    _collect_values_by_position(
                        *read_chunk_cached(chunk_id),
                        row_indices[slice(*bounds)].to_numpy(),
                    )
                )
            yield pa.concat_arrays(match_arrays)

    matches.groupBy("_stretch").applyInArrow(write_chunk, "_stretch STRING").write.save(
        format="noop", mode="append"
    )
    # Mark the UDF nondeterministic so Catalyst does not duplicate it in filters that use its result.
    return lookup_matches.asNondeterministic()("_stretch", "_place")


def _collect_values_by_position(
    positions: np.ndarray, values: pa.Array, query_positions: np.ndarray
) -> pa.Array:
    """Return the list of values at each query position. ``positions`` must be sorted in ascending order."""
    starts = np.searchsorted(positions, query_positions, "left")
    lengths = np.searchsorted(positions, query_positions, "right") - starts
    offsets = np.append(0, lengths.cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.take(concat_ranges(starts, lengths))
    )
