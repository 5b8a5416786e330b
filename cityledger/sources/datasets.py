"""Locate and read input datasets by name, in any supported format.

A data directory stores each dataset as ``<name>.parquet`` or ``<name>.csv`` (a file or a directory). Three datasets
also have a raw format: ``nyc_districts.geojson``, the text files under ``pattern_lines/`` and the images under
``map_images/``. If several directories are given, the first one containing the dataset is used.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.sources.csv import find_layouts, read_by_header
from cityledger.sources.files import (
    read_binary_files,
    read_parquet_files,
    read_text_lines,
)
from cityledger.sources.geojson import read_features
from cityledger.sources.manifest import Manifest
from cityledger.sources.schemas import SCHEMAS

FILES_PER_BATCH_SETTING = "spark.cityledger.streamFilesPerBatch"

_MIN_REPARTITION_BYTES = 128 * 1024
_SMALL_SPLIT_BYTES = 16 * 1024 * 1024

DataDir = str | os.PathLike | Sequence[str]


def _read_district_collection(spark: SparkSession, path: str) -> DataFrame:
    features_df = read_features(spark, path, "BoroCD BIGINT, OBJECTID BIGINT")
    return features_df.toDF("boro_cd", "objectid", "geom_json")


_RAW_FORMATS = {
    "nyc_districts": (".geojson", _read_district_collection),
    "pattern_lines": ("", read_text_lines),
    "map_images": ("", read_binary_files),
}


def locate(
    spark: SparkSession,
    data_dir: DataDir,
    name: str,
    suffixes: Sequence[str] | None = None,
) -> str:
    """Return the path of a dataset. ``suffixes`` restricts the accepted formats."""
    search_dirs = [data_dir] if isinstance(data_dir, (str, os.PathLike)) else data_dir
    suffixes = suffixes or [".parquet", ".csv", *_RAW_FORMATS.get(name, ())[:1]]
    candidates = [
        f"{os.fspath(root).rstrip('/')}/{name}{suffix}"
        for root in search_dirs
        for suffix in suffixes
    ]
    for path in candidates:
        if storage.exists(spark, path):
            return path
    raise FileNotFoundError(f"dataset {name} is at none of: {', '.join(candidates)}")


def read_files(name: str, manifest: Manifest, is_csv: bool) -> DataFrame:
    """Read the dataset files listed in ``manifest``. CSV files may have reordered or extra columns."""
    if not is_csv:
        return read_parquet_files(manifest, SCHEMAS[name])
    layouts = find_layouts(manifest)
    for layout in layouts:
        if missing_columns := layout.match(SCHEMAS[name])[1]:
            raise ValueError(
                f"{layout.example} lacks the columns {', '.join(missing_columns)}"
            )
    return read_by_header(manifest.frame.sparkSession, layouts, SCHEMAS[name])


def load(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    path = locate(spark, data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path, recursiveFileLookup=True)
    if path.endswith(".csv"):
        return read_files(name, Manifest.of_tree(spark, path), is_csv=True)
    return _RAW_FORMATS[name][1](spark, path)


def load_repartitioned(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a dataset with compute-heavy rows, such as geometries, repartitioning small inputs to use all cores."""
    parallelism = spark.sparkContext.defaultParallelism
    size = storage.size_in_bytes(spark, locate(spark, data_dir, name))
    df = load(spark, data_dir, name)
    return (
        df.repartition(parallelism)
        if _MIN_REPARTITION_BYTES < size < parallelism * _SMALL_SPLIT_BYTES
        else df
    )


def load_stream(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a Parquet dataset as a file stream, oldest file first."""
    path = locate(spark, data_dir, name, [".parquet"])
    if not storage.is_folder(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
