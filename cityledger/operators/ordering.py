"""Order-dependent columns (forward fills, ranks, quantiles) without sending a whole group to one task.

Each group is split into consecutive slices that are processed in parallel. Each slice also yields a one-row summary;
a window over the summaries gives every slice the cumulative state of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate, literal, literals, quote, with_columns
from cityledger.operators.lookup import Lookup
from cityledger.storage import materialize

FILL_SLICE_SETTING = "spark.cityledger.fillSliceRows"
DEFAULT_FILL_SLICE = 32_768

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _over_clause(
    partition_by: Sequence[str], order_by: Sequence[str], window_frame: str = ""
) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {window_frame})"


def with_preceding_value(
    df: DataFrame,
    output_column: str,
    value_expr: str,
    group_key: str,
    position_column: str,
) -> DataFrame:
    """Add the last non-null ``value_expr`` (SQL) among the preceding rows with the same ``group_key``.

    ``position_column`` must be an integer that is unique within the group, such as a line number.
    """
    slice_size = int(
        df.sparkSession.conf.get(FILL_SLICE_SETTING, str(DEFAULT_FILL_SLICE))
    )
    sliced_df = df.selectExpr(
        "*", f"{value_expr} AS _value", f"{position_column} div {slice_size} AS _slice"
    )
    slice_keys = [group_key, "_slice"]
    last_values = aggregate(
        sliced_df,
        slice_keys,
        ending=f"max_by(_value, if(_value IS NULL, NULL, {position_column}))",
    )
    carry_values = last_values.selectExpr(
        *slice_keys,
        f"last(ending, true) {_over_clause([group_key], ['_slice'], _PRECEDING_ROWS_FRAME)} AS _carry",
    )
    filled_df = sliced_df.selectExpr(
        "*",
        f"last(_value, true) {_over_clause(slice_keys, [position_column], _PRECEDING_ROWS_FRAME)} AS _within",
    )
    return filled_df.join(carry_values, slice_keys).selectExpr(
        *map(quote, df.columns), f"coalesce(_within, _carry) AS {quote(output_column)}"
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by``, adding the partition ID ``_slice`` and each row's ``_offset`` within it.

    The result is materialized because the range boundaries are sampled and would differ on recomputation.
    """
    sort_columns = [F.expr(expression) for expression in order_by]
    partitioned_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return materialize(
        partitioned_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() % {2**33} AS _offset",
        )
    )


def with_row_number(
    df: DataFrame, output_column: str, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number by ascending ``order_by`` (SQL expressions). Also return the row count."""
    sliced_df = _partition_by_range(df, order_by)
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    slice_starts = [1]
    for slice_id in range(max(slice_sizes, default=0) + 1):
        slice_starts.append(slice_starts[-1] + slice_sizes.get(slice_id, 0))
    numbered_df = sliced_df.selectExpr(
        "* EXCEPT (_slice, _offset)",
        f"array({literals(slice_starts)})[_slice] + _offset AS {quote(output_column)}",
    )
    return numbered_df, slice_starts[-1] - 1


def with_ntile(
    df: DataFrame, output_column: str, order_by: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add a 1-based NTILE bucket number by ``order_by``. Any remainder is spread over the first buckets."""
    numbered_df, row_count = with_row_number(df, "_number", order_by)
    bucket_size, remainder = divmod(row_count, num_buckets)
    rows_in_larger_buckets = remainder * (bucket_size + 1)
    bucket_expr = (
        f"if(_number <= {rows_in_larger_buckets}, (_number - 1) div {bucket_size + 1}, "
        f"{remainder} + (_number - 1 - {rows_in_larger_buckets}) div {max(bucket_size, 1)})"
    )
    return numbered_df.selectExpr(
        "* EXCEPT (_number)", f"int({bucket_expr} + 1) AS {quote(output_column)}"
    )


def exact_quantiles(
    df: DataFrame, group_keys: Sequence[str], value_expr: str, /, **probabilities: float
) -> DataFrame:
    """Compute named quantiles of each group's non-null ``value_expr``, interpolated at sorted position q(n - 1).

    Values are aggregated into counts before sorting, and only slices containing a quantile position are searched.
    """
    counts = aggregate(
        df.filter(f"{value_expr} IS NOT NULL"),
        [*group_keys, f"{value_expr} AS _value"],
        _size="count(*)",
    )
    sliced_df = _partition_by_range(counts, [*group_keys, "_value"])
    slice_keys = [*group_keys, "_slice"]
    slice_ranges = aggregate(sliced_df, slice_keys, size="sum(_size)").selectExpr(
        "*",
        f"coalesce(sum(size) {_over_clause(group_keys, ['_slice'], _PRECEDING_ROWS_FRAME)}, 0) AS _start",
        f"sum(size) OVER (PARTITION BY {', '.join(group_keys)}) - 1 AS _last",
    )
    positions = {
        name: f"({literal(float(probability))} * _last)"
        for name, probability in probabilities.items()
    }
    contains_quantile = " OR ".join(
        f"ceil({position}) >= _start AND floor({position}) < _start + size"
        for position in positions.values()
    )
    candidates_df = Lookup(slice_ranges.filter(contains_quantile).drop("size")).join(
        sliced_df, slice_keys, null_safe=True
    )
    ranked_df = candidates_df.selectExpr(
        "*", f"_start + sum(_size) {_over_clause(slice_keys, ['_offset'])} AS _end"
    )

    def build_interpolation_sql(position: str) -> str:
        lower, upper = (
            f"min(if(_end > {round_fn}({position}), _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * min({position} - floor({position}))"

    return aggregate(
        ranked_df,
        group_keys,
        **{
            name: build_interpolation_sql(position)
            for name, position in positions.items()
        },
    )


def with_ranks(
    df: DataFrame,
    group_keys: Sequence[str],
    value_expr: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Add ``row_num``, ``rank`` and ``dense_rank`` by ascending ``value_expr`` (SQL, nulls first) within each group.

    ``tie_breakers`` must make rows unique. They order ``row_num`` and let a large group of ties span several slices.
    """
    sliced_df = _partition_by_range(
        df.selectExpr("*", f"struct({value_expr} AS v) AS _value"),
        [*group_keys, "_value", *tie_breakers],
    )
    slice_keys = [*group_keys, "_slice"]
    preceding_window = _over_clause(group_keys, ["_slice"], _PRECEDING_ROWS_FRAME)

    value_counts = aggregate(sliced_df, [*slice_keys, "_value"], size="count(*)")
    summary = aggregate(
        value_counts,
        slice_keys,
        row_count="sum(size)",
        tie_count="count(*)",
        head="min(_value)",
        tail="max(struct(_value, size))",
    )
    summary = with_columns(
        summary,
        _rows_before=f"coalesce(sum(row_count) {preceding_window}, 0)",
        continues=f"head <=> lag(tail._value) {_over_clause(group_keys, ['_slice'])}",
    )
    tail_start = (
        "if(continues AND tie_count = 1, NULL, _rows_before + row_count - tail.size)"
    )
    offsets = summary.selectExpr(
        *slice_keys,
        "_rows_before",
        f"coalesce(sum(tie_count - int(continues)) {preceding_window}, 0) - int(continues) AS _ties_before",
        f"if(continues, last({tail_start}, true) {preceding_window}, _rows_before) AS _head_start",
    )

    rank_window = _over_clause(slice_keys, ["_value"])
    return (
        Lookup(offsets)
        .join(sliced_df, slice_keys, null_safe=True)
        .selectExpr(
            *map(quote, df.columns),
            f"_rows_before + row_number() {_over_clause(slice_keys, ['_value', '_offset'])} AS row_num",
            f"if(rank() {rank_window} = 1, _head_start + 1, _rows_before + rank() {rank_window}) AS rank",
            f"_ties_before + dense_rank() {rank_window} AS dense_rank",
        )
    )


def get_top_rows(
    df: DataFrame, count: int, position_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the top ``count`` rows by ``order_by`` (SQL), numbered from 1. Each task keeps only its local top rows."""
    order_by_sql = ", ".join(order_by)
    return df.sparkSession.sql(
        f"SELECT row_number() OVER (ORDER BY {order_by_sql}) AS {quote(position_column)}, * "
        f"FROM (SELECT * FROM {{frame}} ORDER BY {order_by_sql} LIMIT {int(count)})",
        frame=df,
    )
