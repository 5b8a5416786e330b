"""List the files in a directory tree as a DataFrame. Executors list and open them; the driver only collects totals.

Unlike Spark's readers, a manifest includes names that start with ``_`` or ``.``. It excludes only marker files,
checksums and uncommitted output.

Tasks cannot open storage that is only accessible through Hadoop. In that case, Spark's reader first copies the files
to the shared directory.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cityledger import storage
from cityledger.functions.sql import aggregate
from cityledger.operators.lookup import get_shuffle_partitions
from cityledger.sources import binary_files

TASK_BYTES_SETTING = "spark.cityledger.taskBytes"
DEFAULT_TASK_BYTES = 128 * 1024 * 1024

# Paths that Spark's readers skip. Names with a leading underscore are still read if they look like a partition.
HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))"

# Metadata and temporary files that Spark, Hadoop and desktop operating systems write alongside data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|(_spark|_common)?_metadata|\.spark-staging.*|\..*\.crc|\.DS_Store"
)
_SCHEMA = "path STRING, name STRING, size BIGINT, modified BIGINT"
_MAX_FOLDERS_PER_LISTING = 64
_MIN_TASK_BYTES = 1024 * 1024
_FILES_PER_TASK = 64
# Do not change: digests are compared with those from earlier runs.
_DIGEST_BLOCK_BYTES = 32 * 1024 * 1024

Reader = Callable[[dict], Iterable[dict]]


def map_rows(df: DataFrame, reader: Reader, schema: str, num_tasks: int) -> DataFrame:
    """Distribute rows that each describe an expensive work item across ``num_tasks`` partitions and apply ``reader``.

    ``reader`` maps one row to batches, each a dict of column name to values.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for columns in reader(row):
                yield pa.record_batch(columns, schema=arrow_schema)

    return (df.repartition(num_tasks) if num_tasks > 1 else df.coalesce(1)).mapInArrow(
        process_partition, schema
    )


def _list_folder_tree(start: dict) -> Iterator[dict]:
    """List files breadth-first up to the directory limit, then yield unvisited directories for a later pass."""
    queue = deque([(start["path"], start["name"])])
    for _ in range(_MAX_FOLDERS_PER_LISTING):
        directory, prefix = queue.popleft()
        if not prefix and (root_info := binary_files.describe(directory)).is_file:
            directory, entries = directory.rpartition("/")[0], [root_info]
        else:
            listing = binary_files.list_folder(directory)
            entries = [
                entry
                for entry in listing
                if not _METADATA_FILE_PATTERN.fullmatch(entry.base_name)
            ]
        files = [entry for entry in entries if entry.is_file]
        queue += [
            (f"{directory}/{e.base_name}", f"{prefix}{e.base_name}/")
            for e in entries
            if not e.is_file
        ]
        yield {
            "path": [f"{directory}/{file.base_name}" for file in files],
            "name": [prefix + file.base_name for file in files],
            "size": [file.size for file in files],
            "modified": [file.mtime_ns for file in files],
        }
        if not queue:
            return
    paths, names = zip(*queue)
    yield {
        "path": paths,
        "name": names,
        "size": [None] * len(paths),
        "modified": [None] * len(paths),
    }


def relative_name(spark: SparkSession, uri_expr: str, root: str) -> str:
    """Return SQL for a file's path relative to ``root``, or for its base name if ``root`` is the file itself."""
    path_expr = f"url_decode(replace({uri_expr}, '+', '%2B'))"
    if not storage.is_folder(spark, root):
        return f"substring_index({path_expr}, '/', -1)"
    prefix = storage.absolute_path(spark, root).rstrip("/")
    return f"substr(regexp_replace({path_expr}, r'\\A[^/]*:(//[^/]*)?', ''), {len(prefix) + 2})"


def tasks_can_open(spark: SparkSession, root: str) -> bool:
    return binary_files.is_reachable(storage.mounted_path(spark, root))


def _load_binary_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.load(
        storage.literal_pattern(root), format="binaryFile", recursiveFileLookup=True
    )


def check_no_skipped_files(spark: SparkSession, root: str) -> None:
    """Raise if a tree that only Spark's readers can access has data they skip: hidden files or files behind symlinks."""
    total_bytes = 0
    for name, size in storage.walk(spark, root):
        if size and not any(map(_METADATA_FILE_PATTERN.fullmatch, name.split("/"))):
            if re.search(HIDDEN_PATH_PATTERN, name):
                raise ValueError(
                    f"only Spark's readers reach {root}, and they skip a name like {name}"
                )
            total_bytes += size
    if (
        visible_bytes := _load_binary_files(spark, root)
        .selectExpr("coalesce(sum(length), 0)")
        .first()[0]
    ) < total_bytes:
        raise ValueError(
            f"only Spark's readers reach {root}, and they see only {visible_bytes} of its {total_bytes} bytes"
        )


def _copy_files(spark: SparkSession, root: str) -> DataFrame:
    """Copy the files under ``root`` to a staging directory. Each file is loaded fully into one task's memory.

    In the result, ``path`` points to the copy, while ``name`` and ``modified`` come from the original.
    """
    check_no_skipped_files(spark, root)
    shared_dir, _, subdir = storage.scratch_path(spark, "copies").rpartition("/")
    if not tasks_can_open(spark, shared_dir):
        raise RuntimeError(
            f"tasks can open neither {root} nor the shared folder to copy it to"
        )
    staging_dir = f"{storage.mounted_path(spark, shared_dir)}/{subdir}"

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [f"{staging_dir}/{name}" for name in batch["name"].to_pylist()]
            for path, content in zip(paths, batch["content"]):
                with binary_files.created(path) as file:
                    file.write(content.as_buffer())
            yield batch.drop_columns("content").add_column(
                0, "path", pa.array(paths, pa.string())
            )

    files_df = _load_binary_files(spark, root).selectExpr(
        f"{relative_name(spark, '_metadata.file_path', root)} AS name",
        "length AS size",
        "unix_micros(modificationTime) * 1000 AS modified",
        "content",
    )
    return files_df.mapInArrow(copy_partition, _SCHEMA)


class Manifest:
    """A file listing with its file count (``files``) and total ``size`` in bytes.

    ``frame`` has one row per file: full ``path``, ``name`` relative to the root, ``size`` and ``modified`` time.
    """

    def __init__(self, frame: DataFrame, files: int, size: int):
        self.frame = frame
        self.files = files
        self.size = size

    @classmethod
    def of_tree(cls, spark: SparkSession, root: str) -> Manifest:
        """List a file or directory tree. Wide trees are listed in parallel, but each directory by a single task."""
        if not storage.exists(spark, root):
            raise FileNotFoundError(root)
        if not tasks_can_open(spark, root):
            return cls.stored(_copy_files(spark, root))
        dirs_df = spark.createDataFrame(
            pa.table({"path": [storage.mounted_path(spark, root)], "name": [""]})
        )
        num_pending = 1
        listings = []
        max_tasks = get_shuffle_partitions(dirs_df)
        while num_pending:
            metrics = {
                "files": "count(size)",
                "size": "coalesce(sum(size), 0)",
                "folders": "count_if(size IS NULL)",
            }
            listings.append(
                storage.ManagedTable(
                    map_rows(
                        dirs_df, _list_folder_tree, _SCHEMA, min(num_pending, max_tasks)
                    ),
                    **metrics,
                )
            )
            dirs_df = listings[-1].frame.where("size IS NULL")
            num_pending = listings[-1].figures["folders"]
        files_df = reduce(
            DataFrame.union, (listing.frame for listing in listings)
        ).where("size IS NOT NULL")
        return cls(
            files_df,
            *(
                sum(listing.figures[metric] for listing in listings)
                for metric in ("files", "size")
            ),
        )

    @classmethod
    def stored(cls, files: DataFrame) -> Manifest:
        """Materialize a file listing, possibly filtered or with extra columns, and compute its count and total size."""
        table = storage.ManagedTable(
            files, files="count(*)", size="coalesce(sum(size), 0)"
        )
        return cls(table.frame, **table.figures)

    @property
    def task_bytes(self) -> int:
        """Bytes to read per task: the configured maximum, or less if that would leave cores idle."""
        spark = self.frame.sparkSession
        max_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
        return min(
            max_bytes,
            max(
                math.ceil(self.size / spark.sparkContext.defaultParallelism),
                _MIN_TASK_BYTES,
            ),
        )

    @property
    def tasks_to_open(self) -> int:
        return math.ceil(self.files / _FILES_PER_TASK)

    @property
    def tasks_to_read(self) -> int:
        return max(math.ceil(self.size / self.task_bytes), self.tasks_to_open)

    def with_digests(self) -> DataFrame:
        """Return the listing with a content ``digest`` per file. Large files are hashed in blocks, in parallel."""
        blocks_df = self.frame.selectExpr(
            "path", f"explode(sequence(0L, size, {_DIGEST_BLOCK_BYTES})) AS start"
        )
        digests_df = map_rows(
            blocks_df,
            _hash_block,
            "path STRING, start BIGINT, digest STRING",
            self.tasks_to_read,
        )
        ordered_digests = "sort_array(collect_list(struct(start, digest))).digest"
        return self.frame.join(
            aggregate(
                digests_df,
                ["path"],
                digest=f"sha2(array_join({ordered_digests}, ''), 256)",
            ),
            "path",
        )


def _hash_block(block: dict) -> Iterator[dict]:
    with binary_files.open_at(block["path"], block["start"], unpack=False) as file:
        digest = hashlib.sha256(file.read_buffer(_DIGEST_BLOCK_BYTES)).hexdigest()
    yield {"path": [block["path"]], "start": [block["start"]], "digest": [digest]}
