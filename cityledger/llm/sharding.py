"""Deterministically shuffle a table into shards using only SQL functions.

Rows are numbered in key order, and a seeded permutation maps each row number to its shuffled position. Shard and slot
are computed from that position, so shard sizes differ by at most one row regardless of data skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.functions.sql import struct
from cityledger.llm.frames import column, packed, unpack_rows
from cityledger.operators.ordering import with_row_number

_DOUBLE_ROUNDS = 4


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``0 .. size - 1`` (Black and Rogaway, CT-RSA 2002).

    Each index maps to a cell in a grid just large enough to cover the range. Feistel rounds alternately shift the row
    by a hash of the column and the column by a hash of the row. An out-of-range result is encrypted again (cycle
    walking), which is rare because the grid has less than one row of out-of-range cells.
    """

    size: int
    seed: int = 0

    @property
    def _sides(self) -> tuple[int, int]:
        width = math.isqrt(max(self.size - 1, 0)) + 1
        return max(-(-self.size // width), 1), width

    def _enciphered(self, index_expr: str) -> str:
        height, width = self._sides
        new_y = f"(cell.y + pmod(xxhash64({self.seed}L, turn, cell.x), {height}L)) % {height}L"
        new_x = f"(cell.x + pmod(xxhash64({self.seed}L, turn, cell.y), {width}L)) % {width}L"
        initial_cell = struct(
            y=f"{index_expr} div {width}L", x=f"{index_expr} % {width}L"
        )
        round_expr = f"if(turn % 2 = 0, {struct(y=new_y, x='cell.x')}, {struct(y='cell.y', x=new_x)})"
        rounds = f"sequence(1, {2 * _DOUBLE_ROUNDS})"
        return f"aggregate({rounds}, {initial_cell}, (cell, turn) -> {round_expr}, cell -> cell.y * {width}L + cell.x)"

    def _walked(self, index_expr: str, max_steps: int) -> str:
        """Build SQL that encrypts the index until the result is below ``size``, at most ``max_steps`` times."""
        step_expr = f"if(step = 1 OR walker >= {self.size}L, {self._enciphered('walker')}, walker)"
        return f"aggregate(sequence(1, {max_steps}), bigint({index_expr}), (walker, step) -> {step_expr})"

    def _longest_walk(self, spark: SparkSession) -> int:
        """Bound the cycle-walk length by checking every out-of-range cell (at most about ``sqrt(size)`` cells)."""
        out_of_range_df, steps = spark.range(self.size, math.prod(self._sides)), 2
        # A walk never revisits an out-of-range cell. Cycles made up only of such cells are unreachable.
        while steps < math.prod(self._sides) - self.size:
            before, after = (
                self._walked("id", max_steps) for max_steps in (steps, 2 * steps)
            )
            if out_of_range_df.filter(
                f"{before} >= {self.size}L AND {after} < {self.size}L"
            ).isEmpty():
                break
            steps *= 2
        return steps + 1

    def of(self, spark: SparkSession, index_expr: str) -> str:
        """Return a SQL expression for the permuted value of ``index_expr``."""
        return self._walked(index_expr, self._longest_walk(spark))


def assign_shards(
    df: DataFrame, num_shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    The result depends on the seed and the sort order of the ``order`` columns (nulls first), not on partitioning.
    Ties are broken by a content hash, and duplicate rows get distinct positions. Existing ``shard`` and ``slot``
    columns are overwritten. Long texts are not truncated, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keys = {f"key_{i}": column(name) for i, name in enumerate(order)}
    keyed_df = packed(df, **keys).selectExpr(
        "*", "xxhash64(string(row)) AS content", "spark_partition_id() AS origin"
    )
    numbered_df, row_count = with_row_number(
        keyed_df, "number", [*keys, "content", "origin"]
    )
    position_expr = FeistelPermutation(row_count, seed).of(
        df.sparkSession, "number - 1"
    )
    permuted_df = numbered_df.selectExpr("row", f"{position_expr} AS position")
    return unpack_rows(
        permuted_df,
        shard=F.expr(f"int(position % {num_shards})"),
        slot=F.expr(f"position div {num_shards}"),
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    order: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows in slot order when files are read in name order."""
    sharded_df = assign_shards(df, num_shards, order, seed).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
