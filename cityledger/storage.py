"""Shared storage utilities: scratch tables, output directories and basic file operations.

All I/O uses the Hadoop FileSystem API, so paths can point to any storage system that Spark can access.
Lineage is truncated by writing Parquet to the shared directory, which survives executor loss.
"""

from __future__ import annotations

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cityledger.functions.sql import named

log = logging.getLogger("cityledger")

_application_folders: dict[tuple[str, str | None], str] = {}


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path within its file system, without the scheme or host."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str:
    """Fully qualify an existing path, resolving ``viewfs`` mount points to the underlying file system."""
    fs, hadoop_path = _locate(spark, path)
    qualified = fs.makeQualified(hadoop_path)
    return (
        fs.resolvePath(qualified)
        if qualified.toUri().getScheme() == "viewfs"
        else qualified
    ).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or directory is replaced, or its size or file count changes."""
    fs, hadoop_path = _locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    # Object stores have no directory modification time, so use that of the _SUCCESS marker if there is one.
    marker = _locate(spark, f"{path}/_SUCCESS")[1]
    modified_at = fs.getFileStatus(
        marker if fs.exists(marker) else hadoop_path
    ).getModificationTime()
    return f"{qualified_path(spark, path)}@{modified_at}:{summary.getFileCount()}:{summary.getLength()}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, root: str) -> Iterator[tuple[str, int]]:
    """Yield the relative path and size of each file under ``root``. If ``root`` is a file, its name is used."""
    fs, hadoop_path = _locate(spark, root)
    files = fs.listFiles(hadoop_path, True)
    prefix = absolute_path(spark, root).rstrip("/")
    while files.hasNext():
        status = files.next()
        path = status.getPath()
        yield path.toUri().getPath()[
            len(prefix) + 1 :
        ] or path.getName(), status.getLen()


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_json(spark, temp_path, value)
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _locate(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has published {path}")


def _application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage. It is deleted when the application exits."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        if checkpoint_dir:
            folder = f"{checkpoint_dir.rstrip('/')}/cityledger-{uuid.uuid4().hex}"
        elif sc.master.startswith("local"):
            folder = "file:" + tempfile.mkdtemp(prefix="cityledger-")
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        fs, hadoop_path = _locate(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str = "scratch") -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a new scratch path."""
    return str(out_dir).rstrip("/") if out_dir else scratch_path(spark, "output")


def report(
    spark: SparkSession, folder: str, name: str, figures: dict[str, Any]
) -> None:
    """Log a job's metrics and write them to a JSON report in its output directory."""
    log.info("%s: %s", name, figures)
    write_json(spark, f"{folder}/{name}.report.json", figures)


def attach_observation(
    frame: DataFrame, figures: dict[str, str]
) -> tuple[DataFrame, Observation | None]:
    """Attach named SQL aggregates as observed metrics, computed by the next action without an extra pass."""
    if not figures:
        return frame, None
    observation = Observation()
    return frame.observe(observation, *map(F.expr, named(figures))), observation


@dataclass(frozen=True)
class WriteResult:
    """A newly written Parquet dataset and the metrics observed during the write."""

    frame: DataFrame
    figures: dict[str, Any]
    path: str


def store(
    frame: DataFrame, path: str, /, partition_by: str | None = None, **figures: str
) -> WriteResult:
    """Overwrite a Parquet dataset and read it back. ``figures`` are SQL aggregates to observe during the write."""
    observed_df, observation = attach_observation(frame, figures)
    observed_df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return WriteResult(stored_df, observation.get if observation else {}, path)


class ManagedTable:
    """A Parquet dataset at a generated path that this object owns and can therefore safely delete."""

    def __init__(
        self,
        frame: DataFrame,
        /,
        parent: str | None = None,
        partition_by: str | None = None,
        **figures: str,
    ):
        path = (
            f"{parent}/{uuid.uuid4().hex}"
            if parent
            else scratch_path(frame.sparkSession)
        )
        self._stored = store(frame, path, partition_by, **figures)
        self.frame, self.figures = self._stored.frame, self._stored.figures

    @property
    def path(self) -> str:
        return self._stored.path

    def discard(self) -> None:
        """Delete the table's files. DataFrames that read this table must not be used afterwards."""
        fs, hadoop_path = _locate(self.frame.sparkSession, self.path)
        fs.delete(hadoop_path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so downstream steps do not recompute it."""
    return ManagedTable(frame).frame


def _stage_fingerprints(
    spark: SparkSession, path: str, sources: Sequence[str]
) -> list[str]:
    return [fingerprint(spark, location) for location in (path, *sources)]


def mark_finished(spark: SparkSession, path: str, sources: Sequence[str]) -> None:
    """Write a completion marker with the fingerprints of a stage's output and sources."""
    write_json(spark, f"{path}.receipt.json", _stage_fingerprints(spark, path, sources))


def is_finished(spark: SparkSession, path: str, sources: Sequence[str]) -> bool:
    """Return whether a stage has a completion marker that still matches its output and sources."""
    if not (exists(spark, f"{path}.receipt.json") and exists(spark, path)):
        return False
    try:
        return read_json(spark, f"{path}.receipt.json") == _stage_fingerprints(
            spark, path, sources
        )
    except json.JSONDecodeError:
        return False
