"""Operators that rename, reorder, align and flatten columns. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from cityledger.functions import tags
from cityledger.functions.sql import with_column_no_inline, literal, named, quote


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase every column name."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def move_columns_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, ignoring missing ones and preserving the order of the rest."""
    leading_columns = [name for name in columns if name in df.columns]
    return df.select(
        *map(
            quote,
            [
                *leading_columns,
                *(name for name in df.columns if name not in leading_columns),
            ],
        )
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with typed nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_tag_columns(
    df: DataFrame, tag_list: str, keys: Sequence[str], loose: bool = False
) -> DataFrame:
    """Add a column per tag key, holding the first non-null value; ``addr:street`` becomes ``addr_street``.

    With ``loose``, tag keys already in column-name form, such as ``addr_street``, also match.
    """
    tagged_df = with_column_no_inline(df, "_tags", tags.drop_incomplete_tags(tag_list))
    keys_sql = (
        "transform(_tags.k, _key -> replace(_key, ':', '_'))" if loose else "_tags.k"
    )
    tagged_df = with_column_no_inline(tagged_df, "_keys", keys_sql)
    lookup_keys = {
        tags.column_name(key): literal(tags.column_name(key) if loose else key)
        for key in keys
    }
    value_exprs = {
        name: f"get(_tags, int(array_position(_keys, {key})) - 1).v"
        for name, key in lookup_keys.items()
    }
    return tagged_df.selectExpr("* EXCEPT (_tags, _keys)", *named(value_exprs))
