"""Compare a job's result with the result of its DuckDB reference query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cityledger import expected
from cityledger.sources.schemas import SCHEMAS


class Oracle:
    """Runs DuckDB reference queries against one data directory. Shared relations are materialised once."""

    def __init__(self, data_dir: str | Path):
        self.folder = str(data_dir)
        self._connection = duckdb.connect()
        self._ready: set[str] = set()
        for name in SCHEMAS:
            self.add_view(name)

    def add_view(self, name: str) -> None:
        self._connection.execute(
            f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
        )

    def query(self, sql: str) -> pa.Table:
        for name, relation_sql in expected.resolve_shared_relations(sql).items():
            if name not in self._ready:
                self._connection.execute(f"CREATE TABLE {name} AS {relation_sql}")
                self._ready.add(name)
        return self.unshared_query(sql)

    def unshared_query(self, sql: str) -> pa.Table:
        return pa.table(self._connection.sql(sql))

    def rows(self, sql: str) -> list[tuple]:
        return table_to_rows(self.query(sql))

    def result_of(self, job: str) -> pa.Table:
        return self.query(expected.load_job_statements()[job])


def table_to_rows(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that rounding errors cannot change the order."""
    floats = [value for value in row if isinstance(value, float)]
    return [("" if isinstance(value, float) else repr(value)) for value in row], [
        f"{value + 0.0:.7e}" for value in floats
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: list[tuple] | DataFrame, expected_rows: list[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual = table_to_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected_rows, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual)}, {len(expected_rows)} rows)"
    assert len(actual) == len(
        expected_rows
    ), f"{len(actual)} rows instead of {len(expected_rows)}"


def assert_same_table(result: DataFrame | pa.Table, expected_table: pa.Table) -> None:
    """Assert that the column names, column types and rows match."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (
                f.name,
                (
                    f"list of {f.type.value_type}"
                    if pa.types.is_list(f.type)
                    else str(f.type)
                ),
            )
            for f in table.schema
        ]

    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert get_column_types(actual) == get_column_types(expected_table), set(
        get_column_types(actual)
    ) ^ set(get_column_types(expected_table))
    assert_same_rows(table_to_rows(actual), table_to_rows(expected_table))
