"""Discover files in a landing directory that have not yet been ingested into a merged table.

Files are identified by content hash, so they can safely be renamed, moved, redelivered or deleted. To avoid rereading
ingested files, any file whose name, size and modification time match an entry in the table's ledger is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cityledger.sources.datasets import DataDir, locate, read_files
from cityledger.sources.manifest import Manifest
from cityledger.sources.merged import MergedTable
from cityledger.storage import ManagedTable

FILES_PER_MERGE_SETTING = "spark.cityledger.filesPerMerge"
DEFAULT_FILES_PER_MERGE = 20_000

_PART_NUMBER = r"regexp_extract(name, r'(?:\A|/)part-(\d+)[^/]*\z', 1)"


class PendingFiles:
    """The files of a dataset that are not yet recorded in the table's ingestion ledger.

    Files are deduplicated by content. The exception is differently numbered part files (``part-00007``) that arrive
    together, since a writer may have written identical rows to two partitions.
    """

    def __init__(
        self, spark: SparkSession, data_dir: DataDir, dataset: str, table: MergedTable
    ):
        self._spark = spark
        self._dataset = dataset
        self._table = table
        self._root = locate(spark, data_dir, dataset)
        ledger = table.ledger()
        source_files = Manifest.of_tree(spark, self._root).frame
        candidates = Manifest.stored(
            source_files.join(ledger, ["name", "size", "modified"], "anti")
        )
        # Ledger rows have a null path after the union.
        classified = (
            candidates.with_digests()
            .unionByName(ledger, allowMissingColumns=True)
            .selectExpr(
                "*",
                "bool_and(path IS NOT NULL) OVER (PARTITION BY digest) "
                f"AND path = min(path) OVER (PARTITION BY digest, {_PART_NUMBER}) AS is_new",
                "bool_or(path IS NULL) OVER (PARTITION BY name) AS has_known_name",
            )
        )
        self._files = ManagedTable(
            classified.filter("path IS NOT NULL"),
            files="count(*)",
            new="count_if(is_new)",
            rewritten="coalesce(min(if(is_new AND has_known_name, name, NULL)), '')",
        )

    @property
    def new_files(self) -> int:
        return self._files.figures["new"]

    @property
    def rewritten(self) -> str:
        """The first file name previously ingested with different content, or an empty string if there is none."""
        return self._files.figures["rewritten"]

    def merge(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the new rows and merge the result. Each commit records a bounded number of files."""
        batch_size = int(
            self._spark.conf.get(FILES_PER_MERGE_SETTING, str(DEFAULT_FILES_PER_MERGE))
        )
        num_batches = math.ceil(self._files.figures["files"] / batch_size)
        for batch_id in range(num_batches):
            files = self._files.frame.filter(
                f"pmod(xxhash64(digest), {num_batches}) = {batch_id}"
            )
            manifest = Manifest.stored(files.filter("is_new"))
            if manifest.files:
                self._table.merge(
                    transform(
                        read_files(self._dataset, manifest, self._root.endswith(".csv"))
                    ),
                    files=files,
                )
            else:
                self._table.record(files)
