"""Column profiling for any table. Each profile scans the table once or twice, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cityledger import storage
from cityledger.functions import numbers, text
from cityledger.functions.sql import (
    aggregate,
    literal,
    literals,
    named,
    quote,
    unpivot_expressions,
    struct,
)
from cityledger.operators.ordering import exact_quantiles

_FLOAT_TYPES = ("float", "double")
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", *_FLOAT_TYPES)
_SKETCH_BITS = 14
# Larger values are scaled down by this factor so that their sum of squares does not overflow.
_LARGE_MAGNITUDE = "1e150"


def _normalize_value(name: str, dtype: str) -> str:
    """Return SQL for the column with NaN converted to null and -0.0 to 0.0."""
    return (
        numbers.nan_to_null(f"({quote(name)} + 0D)")
        if dtype in _FLOAT_TYPES
        else quote(name)
    )


def _aggregate_per_column(
    frame: DataFrame, metrics: dict[str, dict[str, str]]
) -> DataFrame:
    """Compute each column's named SQL aggregates in a single pass, returning one row per ``column_name``."""
    structs_sql = ", ".join(
        struct(column_name=literal(name), **column_metrics)
        for name, column_metrics in metrics.items()
    )
    return aggregate(frame, [], _columns=f"array({structs_sql})").selectExpr(
        "inline(_columns)"
    )


def _unpivot_columns(
    frame: DataFrame, value_exprs: dict[str, str], value_type: str
) -> DataFrame:
    """Unpivot to ``column_name`` and ``value``, adding a null row per column so it appears even for an empty table."""
    null_exprs = dict.fromkeys(value_exprs, f"CAST(NULL AS {value_type})")
    placeholders = frame.sparkSession.range(1, numPartitions=1).selectExpr(
        unpivot_expressions("column_name", "value", null_exprs)
    )
    return frame.selectExpr(
        unpivot_expressions("column_name", "value", value_exprs)
    ).union(placeholders)


def _data_type_sql(columns: dict[str, str]) -> str:
    return f"map({literals(item for pair in columns.items() for item in pair)})[column_name] AS data_type"


def sample_stddev(value_expr: str) -> str:
    """Return SQL for the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    return f"if(count({value_expr}) > 1 AND min({value_expr}) = max({value_expr}), 0D, stddev_samp({value_expr}))"


def _null_count_aggregates(frame: DataFrame) -> dict[str, str]:
    counts_sql = ", ".join(
        f"count_if({_normalize_value(name, dtype)} IS NULL)"
        for name, dtype in frame.dtypes
    )
    return {"rows": "count(*)", "nulls": f"array({counts_sql})"}


def _build_null_summary(
    columns: Sequence[str], rows: int, nulls: Sequence[int]
) -> dict:
    return {
        "row_count": rows,
        "total_nulls": sum(nulls),
        "null_counts": dict(zip(columns, nulls)),
    }


def count_nulls(frame: DataFrame) -> dict:
    """Return ``row_count``, ``total_nulls`` and per-column ``null_counts``, treating NaN as null."""
    return _build_null_summary(
        frame.columns,
        *aggregate(frame, [], **_null_count_aggregates(frame)).collect()[0],
    )


class NullCountObserver:
    """Counts nulls while ``frame`` is being written, without an extra scan."""

    def __init__(self, frame: DataFrame):
        self.frame, self._observation = storage.attach_observation(
            frame, _null_count_aggregates(frame)
        )

    def figures(self) -> dict:
        """Return the same metrics as ``count_nulls``. Blocks until the first action on ``frame`` completes."""
        return _build_null_summary(self.frame.columns, **self._observation.get)


def count_missing_values(frame: DataFrame) -> DataFrame:
    """Return each column's ``null_count`` (including NaN), ``blank_count``, their sum and the table's ``row_count``."""
    metrics = {
        name: {
            "null_count": f"count_if({_normalize_value(name, dtype)} IS NULL)",
            "blank_count": (
                f"count_if({text.is_blank(quote(name))})" if dtype == "string" else "0L"
            ),
            "row_count": "count(*)",
        }
        for name, dtype in frame.dtypes
    }
    return _aggregate_per_column(frame, metrics).selectExpr(
        "column_name",
        "null_count",
        "blank_count",
        "null_count + blank_count AS missing_count",
        "row_count",
    )


def compute_cardinalities(frame: DataFrame) -> DataFrame:
    """Return each column's exact ``distinct_count``, excluding null and NaN."""
    value_exprs = {
        name: f"string({_normalize_value(name, dtype)})" for name, dtype in frame.dtypes
    }
    return aggregate(
        _unpivot_columns(frame, value_exprs, "STRING"),
        ["column_name"],
        distinct_count="count(DISTINCT value)",
    )


def estimate_cardinalities(frame: DataFrame) -> DataFrame:
    """Return each column's exact ``filled_count`` and a HyperLogLog ``distinct_estimate`` (1% standard error)."""
    value_exprs = {name: _normalize_value(name, dtype) for name, dtype in frame.dtypes}
    # Hash in a separate projection to benefit from codegen, which the sketch aggregates do not support.
    hash_exprs = {
        name: f"if({expr} IS NULL, NULL, xxhash64({expr}))"
        for name, expr in value_exprs.items()
    }
    metrics = {
        name: {
            "filled_count": f"count({quote(name)})",
            "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({quote(name)}, {_SKETCH_BITS}))",
        }
        for name in frame.columns
    }
    return _aggregate_per_column(frame.selectExpr(*named(hash_exprs)), metrics)


def _get_columns_by_type(frame: DataFrame, dtypes: Sequence[str]) -> dict[str, str]:
    columns = {name: dtype for name, dtype in frame.dtypes if dtype in dtypes}
    if not columns:
        raise ValueError(f"the table has no column of type {', '.join(dtypes)}")
    return columns


def describe_numbers(frame: DataFrame) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles of each numeric column's finite values."""
    columns = _get_columns_by_type(frame, _NUMERIC_TYPES)
    unpivoted = _unpivot_columns(
        frame,
        {name: numbers.finite_or_null(f"double({quote(name)})") for name in columns},
        "DOUBLE",
    )
    scaled_stddev = sample_stddev(f"value / {_LARGE_MAGNITUDE}")
    moments = aggregate(
        unpivoted,
        ["column_name"],
        value_count="count(value)",
        mean_value="avg(value)",
        std_value=f"if(max(abs(value)) < {_LARGE_MAGNITUDE}, {sample_stddev('value')}, {scaled_stddev} * {_LARGE_MAGNITUDE})",
        min_value="min(value)",
        max_value="max(value)",
    )
    quartiles = exact_quantiles(
        unpivoted, ["column_name"], "value", q25=0.25, q50=0.5, q75=0.75
    )
    return moments.join(quartiles, "column_name", "left").selectExpr(
        "column_name",
        _data_type_sql(columns),
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    )


def describe_texts(frame: DataFrame) -> DataFrame:
    """Return the count, distinct count and mode of each string or boolean column. Ties go to the smallest value."""
    columns = _get_columns_by_type(frame, ("string", "boolean"))
    unpivoted = _unpivot_columns(
        frame, {name: f"string({quote(name)})" for name in columns}, "STRING"
    )
    frequencies = aggregate(unpivoted, ["column_name", "value"], size="count(value)")
    summary = aggregate(
        frequencies,
        ["column_name"],
        value_count="sum(size)",
        unique_count="count(value)",
        top_value="min(struct(-size, value)).value",
        top_count="nullif(max(size), 0)",
    )
    return summary.selectExpr(
        "column_name", _data_type_sql(columns), "* EXCEPT (column_name)"
    )


def value_counts(
    frame: DataFrame,
    columns: dict[str, str],
    count_column: str,
    drop_null: bool = False,
) -> DataFrame:
    """Count each ``column_value`` of each named SQL expression in one pass, including nulls unless ``drop_null``."""
    unpivoted = frame.selectExpr(
        unpivot_expressions(
            "column_name",
            "column_value",
            {name: f"string({expr})" for name, expr in columns.items()},
        )
    )
    filtered = unpivoted.dropna() if drop_null else unpivoted
    return aggregate(
        filtered, ["column_name", "column_value"], **{count_column: "count(*)"}
    )
