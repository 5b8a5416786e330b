"""Range-partition a table by its key so that it can be written in globally sorted order.

Spark's built-in range partitioning would compute the input twice and read every column for its sample. It also leaves a
hot key in one task, and can assign all subsequent keys to another. This module derives the bounds from a bounded sample
of the key column only. Half is sampled by row and half by distinct key, so ranges are roughly balanced on both counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger import storage
from cityledger.functions.sql import aggregate, bind, literals, quote
from cityledger.operators.lookup import get_shuffle_partitions

RANGE_BYTES_SETTING = "spark.cityledger.tableFileBytes"
DEFAULT_RANGE_BYTES = 32 * 1024 * 1024

_SAMPLES_PER_RANGE = 128
_SAMPLE_HASH_SQL = "xxhash64(_metadata.file_path, _metadata.row_index)"


def _bounds(staged: storage.ManagedTable, key: str, num_partitions: int) -> DataFrame:
    """Return one row with an array of boundary keys, each with its first partition ``part`` and partition count ``parts``."""

    def build_sample_predicate(hash_sql: str, count_metric: str) -> str:
        return f"pmod({hash_sql}, {max(staged.figures[count_metric], 1)}L) < {num_partitions * _SAMPLES_PER_RANGE}"

    flagged_df = staged.frame.selectExpr(
        f"{key} AS key",
        f"{build_sample_predicate(_SAMPLE_HASH_SQL, 'rows')} AS by_row",
        f"{build_sample_predicate(f'xxhash64({key})', 'keys')} AS by_key",
    )
    counts_df = aggregate(
        flagged_df.filter("by_row OR by_key"),
        ["key"],
        rows="count_if(by_row)",
        keys="int(max(by_key))",
    )
    weighted_df = counts_df.coalesce(1).selectExpr(
        "key", "rows * sum(keys) OVER () + keys * sum(rows) OVER () AS weight"
    )
    cumsum_df = weighted_df.selectExpr(
        "*",
        "sum(weight) OVER (ORDER BY key) AS so_far",
        "sum(weight) OVER () + 1 AS total",
    )
    start_sql, end_sql = (
        f"int({weight} * {num_partitions} div total)"
        for weight in ("(so_far - weight)", "so_far")
    )
    bounds_df = cumsum_df.selectExpr(
        "key", f"{start_sql} AS part", f"{end_sql} - {start_sql} AS parts"
    ).filter("parts > 0")
    return aggregate(
        bounds_df, [], bounds="sort_array(collect_list(struct(key, part, parts)))"
    )


def _repartition_staged(
    staged: storage.ManagedTable, num_partitions: int, whole_keys: bool
) -> DataFrame:
    df = staged.frame
    # Wrap the key in a struct so that null compares below all other keys.
    key = f"struct({quote(df.columns[0])} AS value)"
    steps = literals(
        1 << power for power in reversed(range(num_partitions.bit_length()))
    )
    index_sql = f"aggregate(array({steps}), 0, (_at, _step) -> _at + if(get(_all, _at + _step - 1).key < {key}, _step, 0))"
    bound = "get(_all, _below)"
    prev_bound = "get(_all, _below - 1)"
    salt_sql = (
        "0" if whole_keys else f"if({bound}.key = {key}, pmod(_draw, {bound}.parts), 0)"
    )
    partition_id_sql = f"int(coalesce({bound}.part + {salt_sql}, {prev_bound}.part + {prev_bound}.parts, 0))"
    # Reference the bounds only once, so they become a constant in the binary search and are not copied into every row.
    search_sql = bind("_all", "_bounds", bind("_below", index_sql, partition_id_sql))
    with_bounds_df = df.select(
        "*",
        _bounds(staged, key, num_partitions).scalar().alias("_bounds"),
        F.expr(f"{_SAMPLE_HASH_SQL} AS _draw"),
    )
    assigned_df = with_bounds_df.selectExpr(
        "* EXCEPT (_bounds, _draw)", f"{search_sql} AS _part"
    )
    return assigned_df.repartitionById(num_partitions, "_part").drop("_part")


@contextmanager
def in_key_ranges(
    rows: DataFrame, whole_keys: bool = False, fewest: int = 1
) -> Iterator[DataFrame]:
    """Materialize ``rows`` once and yield them range-partitioned and sorted by the first column, ascending, nulls first.

    The result is valid only inside the ``with`` block. The partition count scales with the data size, up to the
    session's shuffle partitions, but is at least ``fewest``. Only a hot key large enough to fill several partitions is
    split across them. With ``whole_keys``, no key is split.
    """
    staged = storage.ManagedTable(
        rows, rows="count(*)", keys=f"approx_count_distinct({quote(rows.columns[0])})"
    )
    try:
        range_bytes = int(
            rows.sparkSession.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
        )
        target_partitions = math.ceil(
            storage.size_in_bytes(rows.sparkSession, staged.path) / range_bytes
        )
        num_partitions = max(
            min(target_partitions, get_shuffle_partitions(rows)), fewest
        )
        partitioned_df = (
            _repartition_staged(staged, num_partitions, whole_keys)
            if num_partitions > 1
            else staged.frame.coalesce(1)
        )
        yield partitioned_df.sortWithinPartitions(quote(rows.columns[0]))
    finally:
        staged.discard()
