"""Read directory trees as numbered text lines, whole binary files or Parquet rows.

Spark's readers skip names that start with ``_`` or ``.``, such as a camera's ``_DSC1.png``. To avoid losing data,
tasks open those files directly from the manifest. If tasks cannot access them, the read fails.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cityledger import storage
from cityledger.functions.sql import aggregate
from cityledger.operators.lookup import Lookup
from cityledger.sources import ranges
from cityledger.sources.binary_files import open_for_reading
from cityledger.sources.manifest import (
    HIDDEN_PATH_PATTERN,
    Manifest,
    map_rows,
    check_no_skipped_files,
    relative_name,
    tasks_can_open,
)
from cityledger.sources.schemas import empty_frame

# A subdirectory with this suffix is one logical text file, split into part files ordered by name.
PIECES_SUFFIX = ".pieces"

_IS_HIDDEN = f"name RLIKE r'{HIDDEN_PATH_PATTERN}'"
# Extensions of text files that only Hadoop codecs can decompress.
_NEEDS_HADOOP = r"name RLIKE r'\.(deflate|gzip|lz4|snappy|zstd)$'"
_FILE_NAME = rf"regexp_replace(name, r'\Q{PIECES_SUFFIX}\E/[^/]*\z', '') AS file_name"
_FILE_WINDOW = "OVER (PARTITION BY file_name ORDER BY length(name), name, start)"
_ROWS_PER_BATCH = 10_000


def _read_range_lines(span: dict) -> Iterator[pa.Array]:
    """Return batches of the lines that start in a byte range, including their line endings."""

    def find_boundaries(chunk: ranges.Chunk) -> tuple[np.ndarray, np.ndarray]:
        line_ends = np.flatnonzero(np.frombuffer(chunk.data, np.uint8) == ord("\n")) + 1
        return line_ends if chunk.before else np.append(0, line_ends), line_ends

    return ranges.records(span, b"\r", find_boundaries)


def _count_lines(span: dict) -> Iterator[dict]:
    line_count = sum(map(len, _read_range_lines(span))) if span["is_followed"] else 0
    yield {name: [value] for name, value in (span | {"lines": line_count}).items()}


def _number_lines(span: dict) -> Iterator[dict]:
    next_line_no = span["first_line"]
    for lines in _read_range_lines(span):
        if span["is_first"] and next_line_no == span["first_line"]:
            lines = pa.concat_arrays(
                [pa.array([lines[0].as_py().removeprefix(codecs.BOM_UTF8)]), lines[1:]]
            )
        line_numbers = np.arange(next_line_no, next_line_no + len(lines))
        next_line_no = next_line_no + len(lines)
        yield {
            "file_name": pa.repeat(span["file_name"], len(lines)),
            "line_no": line_numbers,
            "line": lines,
        }


def _read_lines_by_range(manifest: Manifest) -> DataFrame:
    """Read and number lines by byte range, in two passes.

    The first pass counts the lines in all but the last range of each file. Only those counts are materialized.
    """
    ranges_df = ranges.byte_ranges(manifest).selectExpr("*", _FILE_NAME)
    flagged_df = ranges_df.selectExpr(
        "*", f"lead(start) {_FILE_WINDOW} IS NOT NULL AS is_followed"
    )
    schema = f"{ranges.RANGE_SCHEMA}, name STRING, file_name STRING, lines BIGINT"
    counts_df = map_rows(flagged_df, _count_lines, schema, manifest.tasks_to_read)
    offsets_df = storage.materialize(
        counts_df.selectExpr(
            "*", f"sum(lines) {_FILE_WINDOW} - lines + 1 AS first_line"
        )
    )
    return map_rows(
        offsets_df,
        _number_lines,
        "file_name STRING, line_no BIGINT, line BINARY",
        manifest.tasks_to_read,
    )


def _read_lines_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Read and number lines using Spark's text reader.

    The reader does not expose a line's position in its split, so lines get IDs in read order and are materialized.
    """
    check_no_skipped_files(spark, root)
    lines_df = storage.materialize(
        spark.read.text(
            storage.literal_pattern(root), lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS sequence",
            "binary(value) AS line",
        )
    )
    splits_df = aggregate(
        lines_df, ["uri", "start"], first="min(sequence)", lines="count(*)"
    )
    named_df = splits_df.selectExpr(
        "*", f"{relative_name(spark, 'uri', root)} AS name"
    ).selectExpr("*", _FILE_NAME)
    offsets_df = named_df.selectExpr(
        "uri",
        "start",
        "file_name",
        f"sum(lines) {_FILE_WINDOW} - lines - first + 1 AS shift",
    )
    return (
        Lookup(offsets_df)
        .join(lines_df, ["uri", "start"])
        .selectExpr("file_name", "sequence + shift AS line_no", "line")
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory tree as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are split across tasks; a line's number is its position in its range plus the line count of the
    preceding ranges. Each file is numbered independently, unless it is in a ``*.pieces`` directory. Lines end in LF
    or CRLF, a file's byte order mark is dropped, and invalid UTF-8 is replaced with U+FFFD.
    """
    manifest = Manifest.of_tree(spark, path) if tasks_can_open(spark, path) else None
    use_range_reader = manifest and manifest.frame.where(_NEEDS_HADOOP).isEmpty()
    lines_df = (
        _read_lines_by_range(manifest)
        if use_range_reader
        else _read_lines_by_split(spark, path)
    )
    eol_length_expr = "if(endswith(line, X'0D0A'), 2, int(endswith(line, X'0A') OR endswith(line, X'0D')))"
    text_expr = (
        f"make_valid_utf8(string(substr(line, 1, length(line) - {eol_length_expr})))"
    )
    return lines_df.selectExpr("file_name", "line_no", f"{text_expr} AS line_text")


def _read_whole_file(listed: dict) -> Iterator[dict]:
    with open_for_reading(listed["path"]) as file:
        yield {"file_path": [listed["name"]], "file_bytes": [file.read()]}


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file in a directory tree as ``file_path`` (relative to ``path``) and ``file_bytes``."""
    files_df = spark.read.load(
        storage.literal_pattern(path), format="binaryFile", recursiveFileLookup=True
    )
    name_expr = relative_name(spark, "_metadata.file_path", path)
    visible_df = files_df.selectExpr(
        f"{name_expr} AS file_path", "content AS file_bytes"
    )
    if not tasks_can_open(spark, path):
        check_no_skipped_files(spark, path)
        return visible_df
    hidden = Manifest.stored(Manifest.of_tree(spark, path).frame.where(_IS_HIDDEN))
    schema = "file_path STRING, file_bytes BINARY"
    return (
        visible_df.union(
            map_rows(hidden.frame, _read_whole_file, schema, hidden.tasks_to_read)
        )
        if hidden.files
        else visible_df
    )


def read_parquet_files(manifest: Manifest, schema: str) -> DataFrame:
    """Read the ``schema`` columns from the Parquet files in ``manifest``.

    The number of files must be bounded, because Spark's reader needs their paths collected to the driver.
    """
    spark = manifest.frame.sparkSession
    visible_files_df = manifest.frame.where(f"NOT {_IS_HIDDEN}")
    paths = [
        storage.literal_pattern(path)
        for (path,) in visible_files_df.select("path").collect()
    ]
    visible_df = (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_frame(spark, schema)
    )
    arrow_schema = to_arrow_schema(visible_df.schema)

    def read_hidden_file(listed: dict) -> Iterator[dict]:
        with open_for_reading(listed["path"]) as file:
            for batch in pq.ParquetFile(file).iter_batches(_ROWS_PER_BATCH):
                columns, nulls = dict(
                    zip(map(str.lower, batch.column_names), batch.columns)
                ), pa.nulls(len(batch))
                yield {
                    field.name: columns.get(field.name.lower(), nulls).cast(field.type)
                    for field in arrow_schema
                }

    if len(paths) == manifest.files:
        return visible_df
    return visible_df.union(
        map_rows(
            manifest.frame.where(_IS_HIDDEN),
            read_hidden_file,
            schema,
            manifest.files - len(paths),
        )
    )
