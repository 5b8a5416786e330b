"""DataFrame helpers for writing operators that support arbitrary schemas and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import quote
from cityledger.operators.lookup import Lookup

_MAX_COPIES_PER_EXPLODE = 65_536


def column(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as field access."""
    return F.col(quote(name))


def text_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def packed(frame: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``extra_columns`` alongside it."""
    return frame.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def unpack_rows(frame: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, overwriting any columns of the same name."""
    row_columns = {
        name: F.col("row")[name] for name in frame.schema["row"].dataType.names
    }
    original_names = {name.lower(): name for name in row_columns}
    columns = row_columns | {
        original_names.get(name.lower(), name): value
        for name, value in result_columns.items()
    }
    return frame.select(*(value.alias(name) for name, value in columns.items()))


def deduplicate_by_key(frame: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` (a SQL expression) per key. All rows with a null key are kept.

    Only the key columns and the rows with duplicate keys are shuffled.
    """
    duplicate_keys = Lookup(
        frame.select(*keys).dropna().groupBy(*keys).count().filter("count > 1"),
        keys="count(*)",
    )
    if not duplicate_keys.figures["keys"]:
        duplicate_keys.discard()
        return frame
    unique_rows, duplicate_rows = (
        duplicate_keys.join(frame, keys, how, columns=keys) for how in ("anti", "semi")
    )
    deduplicated = duplicate_rows.groupBy(*keys).agg(
        F.min_by(F.struct("*"), F.struct(F.expr(order_by))).alias("least")
    )
    return unique_rows.unionByName(deduplicated.select("least.*"))


def replicate_rows(frame: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times with a zero-based ``index_column``, exploding in chunks to bound array size."""
    chunk_starts_sql = f"explode(sequence(0L, {count_column} - 1, {_MAX_COPIES_PER_EXPLODE})) AS first_copy"
    indices_sql = f"explode(sequence(first_copy, least(first_copy + {_MAX_COPIES_PER_EXPLODE}, {count_column}) - 1)) AS {index_column}"
    return (
        frame.filter(f"{count_column} > 0")
        .selectExpr("*", chunk_starts_sql)
        .selectExpr(f"* EXCEPT (first_copy, {count_column})", indices_sql)
    )
