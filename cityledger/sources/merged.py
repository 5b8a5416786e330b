"""A Parquet table with atomic, exactly-once batch merges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.sources.schemas import empty_frame
from cityledger.storage import ManagedTable

# A layer is compacted with the newer layers once its row count is at most this multiple of their total.
_LAYER_RATIO = 4
_LEDGER_SCHEMA = "name STRING, size BIGINT, modified BIGINT, digest STRING"
_INITIAL_VERSION = {"number": 0, "layers": [], "last_batch": -1, "ledger": 0}


class MergedTable:
    """An incrementally updated table of merged rows, such as sums or the latest record per key.

    ``merge_fn`` reduces any mix of existing and new rows to the rows to keep. By default every merge rewrites the
    table, which suits small tables. A ``layered`` table stores each batch as its own layer and compacts layers of
    similar size. Merge cost is then roughly proportional to the batch, and the few remaining layers are merged on read.

    New files are written to a new directory and become visible only when a small version file commits them with the
    batch ID. An interrupted run therefore leaves the previous version intact. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        layered: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = merge_fn
        self._is_layered = layered
        self._written: list[ManagedTable] = []
        version_files = [
            name
            for name in storage.list_names(spark, f"{path}/versions")
            if name[0].isdigit()
        ]
        self._version = (
            storage.read_json(spark, f"{path}/versions/{version_files[-1]}")
            if version_files
            else _INITIAL_VERSION
        )

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a streaming batch has already been merged. Batch IDs must increase monotonically."""
        return batch_id <= self._version["last_batch"]

    def _ledger_path(self, ledger_version: int) -> str:
        """Return the ledger path, alternating between two directories so the current ledger is never overwritten."""
        return f"{self._path}/ledger-{ledger_version % 2}"

    def ledger(self) -> DataFrame:
        """Return the ``name``, ``size``, ``modified`` and ``digest`` of every file recorded as processed."""
        if not self._version["ledger"]:
            return empty_frame(self._spark, _LEDGER_SCHEMA)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            self._ledger_path(self._version["ledger"])
        )

    def _rows(self, layers: list[dict]) -> DataFrame:
        if not layers:
            return empty_frame(self._spark, self._schema)
        paths = (f"{self._path}/data/{layer['folder']}" for layer in layers)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current version. ``key_filter`` can select a subset of keys before the layers are merged."""
        df = key_filter(self._rows(self._version["layers"]))
        return self._combine(df) if len(self._version["layers"]) > 1 else df

    def _write_layer(self, df: DataFrame) -> dict:
        self._written.append(
            table := ManagedTable(
                self._combine(df), parent=f"{self._path}/data", rows="count(*)"
            )
        )
        return {"folder": _folder_name(table), "rows": table.figures["rows"]}

    def _with_layer(self, df: DataFrame) -> list[dict]:
        older_layers = list(self._version["layers"])
        to_compact = [self._write_layer(df)]
        while older_layers and older_layers[-1]["rows"] <= _LAYER_RATIO * sum(
            layer["rows"] for layer in to_compact
        ):
            to_compact.append(older_layers.pop())
        return [
            *older_layers,
            (
                to_compact[0]
                if len(to_compact) == 1
                else self._write_layer(self._rows(to_compact))
            ),
        ]

    def merge(
        self, df: DataFrame, batch_id: int | None = None, files: DataFrame | None = None
    ) -> None:
        """Merge ``df`` into the table and add ``files`` to the ledger. No-op if ``batch_id`` was already applied."""
        if batch_id is not None and self.has_applied(batch_id):
            return
        layers = (
            self._with_layer(df)
            if self._is_layered
            else [self._write_layer(self.read().unionByName(df))]
        )
        self._commit(layers, batch_id, files)

    def record(self, files: DataFrame) -> None:
        """Add ``files`` to the ledger without merging any rows."""
        self._commit(self._version["layers"], None, files)

    def _commit(
        self, layers: list[dict], batch_id: int | None, files: DataFrame | None
    ) -> None:
        previous = self._version
        version = {
            "number": previous["number"] + 1,
            "layers": layers,
            "last_batch": previous["last_batch"] if batch_id is None else batch_id,
            "ledger": previous["ledger"] + (files is not None),
        }
        if files is not None:
            ledger_df = self.ledger().union(files.select(self.ledger().columns))
            storage.store(
                ledger_df.hint("rebalance"), self._ledger_path(version["ledger"])
            )
        storage.publish_json(
            self._spark, f"{self._path}/versions/{version['number']:012d}.json", version
        )
        self._version = version
        # Retain the previous version's layers, since readers may still be using them.
        in_use = {
            layer["folder"] for layer in (*previous["layers"], *version["layers"])
        }
        for table in [
            table for table in self._written if _folder_name(table) not in in_use
        ]:
            table.discard()
            self._written.remove(table)

    def superseded_folders(self) -> list[str]:
        """Return the data directories not referenced by the current version. Safe to delete when no job is running.

        A run only deletes directories it wrote itself, so each run may leave some behind for later cleanup.
        """
        in_use = {layer["folder"] for layer in self._version["layers"]}
        names = storage.list_names(self._spark, f"{self._path}/data")
        return [f"{self._path}/data/{name}" for name in names if name not in in_use]


def _folder_name(table: ManagedTable) -> str:
    return table.path.rpartition("/")[2]
