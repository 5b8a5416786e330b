"""Catalog tables that are sorted by their first column and can be refreshed without risk of data loss."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions.numbers import parse_decimal
from cityledger.functions.sql import aggregate, literal, quote
from cityledger.operators.clustering import in_key_ranges
from cityledger.operators.lookup import Lookup
from cityledger.sources.schemas import empty_frame

DATABASE_SETTING = "spark.cityledger.database"


def _cast_to_schema(rows: DataFrame, template_df: DataFrame) -> DataFrame:
    """Cast ``rows`` to the schema of ``template_df``, matching columns by name. Failed casts become null."""
    source_types = {name.lower(): dtype for name, dtype in rows.dtypes}
    cast_exprs = [
        (
            f"{parse_decimal(quote(name))} AS {quote(name)}"
            if (source_types.get(name.lower()), dtype) == ("string", "double")
            else f"try_cast({quote(name)} AS {dtype}) AS {quote(name)}"
        )
        for name, dtype in template_df.dtypes
    ]
    return rows.selectExpr(*cast_exprs)


def _create_table(name: str, template_df: DataFrame, folder: str | None = None) -> None:
    columns = ", ".join(
        f"{quote(column)} {dtype}" for column, dtype in template_df.dtypes
    )
    storage_clause = f"USING parquet LOCATION {literal(folder)}" if folder else ""
    properties_clause = (
        f"TBLPROPERTIES ('order_by' = {literal(template_df.columns[0])})"
    )
    template_df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) {storage_clause} {properties_clause}"
    )


class _FolderTable:
    """A table that alternates between two Parquet directories. Each file in ``switches`` is the commit marker of a swap.

    A refresh overwrites the inactive directory and commits by publishing its marker. The markers, not the catalog, are
    the source of truth, so the active directory can be recovered in a new session or after an interrupted refresh.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self._spark = spark
        self._name = name
        self._folder = folder

    def _switches(self) -> int:
        return sum(
            map(
                str.isdigit, storage.list_names(self._spark, f"{self._folder}/switches")
            )
        )

    def _point_to(self, version: int, template_df: DataFrame | None = None) -> None:
        folder = f"{self._folder}/rows-{version % 2}"
        template_df = (
            self._spark.read.parquet(folder) if template_df is None else template_df
        )
        if (
            self._spark.catalog.tableExists(self._name)
            and self._spark.table(self._name).dtypes == template_df.dtypes
        ):
            self._spark.sql(f"ALTER TABLE {self._name} SET LOCATION {literal(folder)}")
        else:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
            _create_table(self._name, template_df, folder)

    def recover(self) -> bool:
        if version := self._switches():
            self._point_to(version)
        return version > 0

    def replace(self, rows: DataFrame) -> None:
        version = self._switches() + 1
        rows.write.parquet(f"{self._folder}/rows-{version % 2}", mode="overwrite")
        storage.publish_json(
            self._spark,
            f"{self._folder}/switches/{version}",
            {"order_by": rows.columns[0]},
        )
        self._point_to(version, rows)


class _ManagedTable:
    """A catalog-managed table. A refresh loads a staging table and swaps it in by renaming."""

    def __init__(self, spark: SparkSession, name: str, loading: str, replaced: str):
        self._spark = spark
        self._name = name
        self._loading = loading
        self._replaced = replaced

    def _rename(self, old: str, new: str) -> None:
        if self._spark.catalog.tableExists(old):
            self._spark.sql(
                f"ALTER TABLE {old} RENAME TO {'.'.join(new.split('.')[-2:])}"
            )

    def recover(self) -> bool:
        """Restore the previous table if a run was interrupted between the two renames."""
        if not self._spark.catalog.tableExists(self._name):
            self._rename(self._replaced, self._name)
        return self._spark.catalog.tableExists(self._name)

    def replace(self, rows: DataFrame) -> None:
        self.recover()
        for stale_table in (self._loading, self._replaced):
            self._spark.sql(f"DROP TABLE IF EXISTS {stale_table}")
        _create_table(self._loading, rows)
        rows.write.insertInto(self._loading, overwrite=True)
        self._rename(self._name, self._replaced)
        self._rename(self._loading, self._name)
        self._spark.sql(f"DROP TABLE IF EXISTS {self._replaced}")


class Database:
    """The target database for job output, created if it does not exist. Each table supports one writer at a time.

    Set ``spark.cityledger.database`` to use a database in any of the session's catalogs, such as ``warehouse.city``;
    that catalog then manages table storage. Otherwise tables are Parquet directories under ``location``, in a database
    whose name is derived from that path, so runs with different output directories never share a table.

    A table's first column is its sort key. The files of each load are range-partitioned and sorted by that key, so a
    filter on it can skip most files.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        if name := spark.conf.get(DATABASE_SETTING, None):
            self.name = ".".join(map(quote, name.split(".")))
            self._location = None
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name}")
        else:
            self._location = storage.qualified_path(spark, location)
            self.name = (
                f"cityledger_{hashlib.sha256(self._location.encode()).hexdigest()[:12]}"
            )
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {literal(self._location)}"
            )

    def qualified(self, table: str) -> str:
        return f"{self.name}.{quote(table)}"

    def _table(self, table: str) -> _FolderTable | _ManagedTable:
        if self._location:
            return _FolderTable(
                self._spark, self.qualified(table), f"{self._location}/{table}"
            )
        return _ManagedTable(
            self._spark,
            *map(self.qualified, (table, f"{table}__loading", f"{table}__replaced")),
        )

    def read(self, table: str) -> DataFrame:
        return self._spark.table(self.qualified(table))

    def has(self, table: str) -> bool:
        """Return whether the table exists, registering it in the catalog if an earlier session wrote it."""
        return self._table(table).recover()

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows, cast by column name, and return the full table. A missing table is created from their schema."""
        if not self.has(table):
            return self.replace(table, rows)
        with in_key_ranges(_cast_to_schema(rows, self.read(table))) as sorted_df:
            sorted_df.write.insertInto(self.qualified(table))
        return self.read(table)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        schema: str | None = None,
        whole_keys: bool = False,
        fewest_files: int = 1,
        widen: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, cast to ``schema`` (DDL) if provided, and return it.

        The previous data stays readable until the write completes and is preserved if it fails. A skewed key with too
        many rows for one file is split across several, unless ``whole_keys`` is set.

        ``rows`` may use a narrower schema to make the sort cheaper. ``widen`` then derives the table's columns from the
        sorted rows. It must be a row-wise transformation that leaves the sort key first and unchanged.
        """
        typed_df = (
            _cast_to_schema(rows, empty_frame(self._spark, schema)) if schema else rows
        )
        with in_key_ranges(typed_df, whole_keys, fewest_files) as sorted_df:
            self._table(table).replace(widen(sorted_df) if widen else sorted_df)
        return self.read(table)

    def reorder(self, table: str) -> DataFrame:
        """Compact appended loads into one global sort order, so key lookups need not search each load separately.

        This rewrites the entire table, with the same safety guarantees as a refresh.
        """
        if not self.has(table):
            raise ValueError(f"there is no table {self.qualified(table)}")
        return self.replace(table, self.read(table))

    def declare(self, table: str, schema: str) -> None:
        """Replace the table with an empty one of the given schema (DDL)."""
        self._table(table).replace(empty_frame(self._spark, schema))


def with_file_positions(table: DataFrame) -> DataFrame:
    """Add 1-based ``file_no`` (files ordered by minimum key) and ``file_row`` columns to a Parquet table."""
    metadata = table.metadataColumn("_metadata")
    df = table.select(
        "*",
        metadata["file_path"].alias("_file"),
        (metadata["row_index"] + 1).alias("file_row"),
    )
    file_min_keys = aggregate(
        df, ["_file"], least=f"min(struct({quote(table.columns[0])}))"
    )
    file_numbers = Lookup(
        file_min_keys.selectExpr(
            "_file", "row_number() OVER (ORDER BY least, _file) AS file_no"
        )
    )
    return file_numbers.join(df, ["_file"]).select(
        *map(quote, table.columns), "file_no", "file_row"
    )
