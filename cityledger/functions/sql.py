"""Helpers for building SQL expressions safely."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL literal. ``$`` is escaped to prevent Spark variable substitution."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"{value!r}D" if isinstance(value, float) else str(value)


def literals(values: Iterable[str | int | float]) -> str:
    return ", ".join(map(literal, values))


def struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def bind(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def named(expressions: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` strings for ``selectExpr``."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def with_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return frame.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_column_no_inline(
    frame: DataFrame, name: str, expression: str, keep_null: bool = True
) -> DataFrame:
    """Add an expensive column through a generator, so Catalyst cannot inline it into downstream filters."""
    result_df = frame.selectExpr("*", f"explode(array({expression})) AS {name}")
    return result_df if keep_null else result_df.filter(f"{name} IS NOT NULL")


def unpivot_expressions(key_col: str, name: str, expressions: Mapping[str, str]) -> str:
    """Build a generator that emits one row per expression, with its key in ``key_col`` and its value in ``name``."""
    rows = ", ".join(
        struct(**{key_col: literal(key), name: value})
        for key, value in expressions.items()
    )
    return f"inline(array({rows}))"


def aggregate(frame: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates."""
    columns: list[Column] = [F.expr(measure) for measure in named(measures)]
    return frame.groupBy(*map(F.expr, keys)).agg(*columns)


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make column names unique by appending _2, _3 and so on to case-insensitive duplicates."""
    seen = {name.upper().casefold() for name in taken}
    unique_names = []
    for base_name in names:
        name, suffix = base_name, 1
        while name.upper().casefold() in seen:
            suffix += 1
            name = f"{base_name}_{suffix}"
        seen.add(name.upper().casefold())
        unique_names.append(name)
    return unique_names
