"""Helpers for computing counts within Spark tasks and aggregating them across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cityledger.functions.sql import aggregate
from cityledger.llm.texts import lengths_to_offsets


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each segment delimited by ``offsets``. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def sum_vectors(vectors_df: DataFrame, length: int) -> np.ndarray:
    """Sum the ``counts`` arrays element-wise in Spark, collecting only the totals to the driver."""
    entries_df = vectors_df.selectExpr("posexplode(counts) AS (place, entry)").filter(
        "entry != 0"
    )
    totals = aggregate(entries_df, ["place"], total="sum(entry)").toArrow()
    dense_totals = np.zeros(length, np.int64)
    dense_totals[totals["place"].to_numpy()] = totals["total"].to_numpy()
    return dense_totals
