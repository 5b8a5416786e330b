"""Read and write CSV with a header, preserving quotes, backslashes, line breaks and surrounding whitespace.

Large files are split across tasks even when values contain line breaks (see ``ranges``). The tasks only find record
boundaries; Spark parses the records. A compressed file (gz, bz2, lz4, zst) is read by a single task.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cityledger.functions.sql import (
    aggregate,
    with_column_no_inline,
    deduplicate_column_names,
    literal,
    literals,
    quote,
)
from cityledger.kernels.quoting import find_csv_line_ends
from cityledger.operators.columns import union_by_name
from cityledger.sources import binary_files, ranges
from cityledger.sources.manifest import Manifest, map_rows
from cityledger.sources.ranges import PRECEDING_RANGES_WINDOW
from cityledger.sources.schemas import empty_frame
from cityledger.storage import materialize

UNPARSED_COLUMN = "unparsed_text"

_HEADER_BYTES = 1 << 16
_TAIL_BYTES = 1 << 18
_QUOTE = b'"'
# Spark's single-record CSV parser treats U+FFFF as a line break unless it is quoted.
_NONCHARACTER = "\uffff".encode()
_INFERRED_TYPES = ("INT", "BIGINT", "DOUBLE", "BOOLEAN", "DATE", "TIMESTAMP_NTZ")

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Python and C spellings of non-finite numbers. Java's spellings are always accepted too.
_NON_FINITE = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}


def _read_header(file: dict) -> Iterator[dict]:
    """Yield a file's trimmed column names and the offset of the header's line break. Empty files yield nothing."""
    with binary_files.open_at(file["path"], 0) as stream:
        head = stream.read(_HEADER_BYTES)
    text = head.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
    header_end = min(find_csv_line_ends(text, b"", False)[0], default=len(text))
    if header_end == len(text) and len(head) == _HEADER_BYTES:
        raise ValueError(
            f"the header of {file['path']} does not end within {_HEADER_BYTES} bytes"
        )
    for names in csv.reader(
        io.StringIO(text[:header_end].decode(errors="replace"), newline="")
    ):
        header_info = {
            "header": [name.strip() for name in names],
            "body": len(head) - len(text) + header_end,
        }
        yield {name: [value] for name, value in (file | header_info).items()}


def _get_end_quote_states(span: dict) -> list[bool]:
    """Return whether a range ends inside quotes for each start state: unquoted, then quoted."""
    states = [False, True]
    for chunk in ranges.read_chunks_in_range(span, _QUOTE):
        transitions = {
            state: find_csv_line_ends(chunk.data, chunk.before, state)[1]
            for state in set(states)
        }
        states = [transitions[state] for state in states]
    return states


def _summarize_quote_state(span: dict) -> Iterator[dict]:
    """Yield the range with its final quote state for each possible start state.

    One quoted value near the end determines the final state, so most ranges do not need to be read twice.
    """
    tail_start = span["stop"] - _TAIL_BYTES
    tail = (
        span | {"start": tail_start, "is_first": False}
        if tail_start > span["start"]
        else span
    )
    states = [False, False] if span["is_last"] else _get_end_quote_states(tail)
    from_outside, from_within = (
        states if states[0] == states[1] else _get_end_quote_states(span)
    )
    yield {
        name: [value]
        for name, value in (
            span | {"from_outside": from_outside, "from_within": from_within}
        ).items()
    }


def _plan_byte_ranges(manifest: Manifest) -> DataFrame:
    """Return the byte ranges after the headers, with a ``quoted`` flag for those that start inside quotes.

    The flag is the final state of the last preceding range whose result is independent of its start state, toggled
    once for each range in between that inverts the state.
    """
    ranges_df = ranges.byte_ranges(manifest, "body")
    if manifest.size <= manifest.task_bytes:
        return ranges_df.selectExpr("*", "false AS quoted")
    summary_df = map_rows(
        ranges_df,
        _summarize_quote_state,
        f"{ranges.RANGE_SCHEMA}, from_outside BOOLEAN, from_within BOOLEAN",
        manifest.tasks_to_read,
    )
    toggles_df = summary_df.selectExpr(
        "*",
        f"count_if(from_outside AND NOT from_within) {PRECEDING_RANGES_WINDOW} AS turns",
    )
    known_state_expr = f"last(if(from_outside = from_within, int(from_outside) + turns, NULL), true) {PRECEDING_RANGES_WINDOW}"
    return materialize(
        toggles_df.selectExpr(
            "*", f"(coalesce({known_state_expr}, 0) + turns) % 2 = 1 AS quoted"
        )
    )


def _quote_noncharacters(record: bytes) -> bytes:
    def quote_if_needed(field: re.Match) -> bytes:
        is_safe = field[0].startswith(_QUOTE) or _NONCHARACTER not in field[0]
        return (
            field[0]
            if is_safe
            else _QUOTE + field[0].replace(_QUOTE, 2 * _QUOTE) + _QUOTE
        )

    return re.sub(rb'(?:"[^"]*")+[^,]*|[^,]+', quote_if_needed, record)


def _read_records(span: dict) -> Iterator[dict]:
    in_quotes = span["quoted"]

    def find_boundaries(chunk: ranges.Chunk) -> tuple[np.ndarray, np.ndarray]:
        nonlocal in_quotes
        line_ends, in_quotes = find_csv_line_ends(chunk.data, chunk.before, in_quotes)
        return line_ends + 1, line_ends

    for records in ranges.records(span, _QUOTE, find_boundaries):
        is_safe = not pc.any(pc.match_substring(records, _NONCHARACTER)).as_py()
        yield {
            "record": (
                records
                if is_safe
                else list(map(_quote_noncharacters, records.to_pylist()))
            )
        }


@dataclass(frozen=True)
class CsvLayout:
    """A group of ``files`` that share the same ``header``, with an ``example`` path."""

    header: list[str]
    files: Manifest
    example: str

    def read(
        self, fields: list[StructField], keep_malformed: bool = False
    ) -> DataFrame:
        """Read the files, mapping ``fields`` to the header columns by position."""
        records_df = map_rows(
            _plan_byte_ranges(self.files),
            _read_records,
            "record BINARY",
            self.files.tasks_to_read,
        )
        schema = StructType(
            [*fields, StructField(UNPARSED_COLUMN, StringType())]
            if keep_malformed
            else fields
        )
        mode_options = {
            "mode": "PERMISSIVE" if keep_malformed else "FAILFAST",
            "columnNameOfCorruptRecord": UNPARSED_COLUMN,
        }
        options = literals(
            text
            for option in (_DIALECT | _NON_FINITE | mode_options).items()
            for text in option
        )
        parse_expr = (
            f"from_csv(string(record), {literal(schema.toDDL())}, map({options}))"
        )
        return with_column_no_inline(records_df, "fields", parse_expr).select(
            "fields.*"
        )

    def match(self, schema: str) -> tuple[list[StructField | None], list[str]]:
        """Return the schema field (or None) for each header column, and the schema columns missing from the header.

        Matching is case-insensitive. If a header name is duplicated, only its first occurrence matches.
        """
        unmatched = {field.name.lower(): field for field in StructType.fromDDL(schema)}
        return [unmatched.pop(name.lower(), None) for name in self.header], [
            field.name for field in unmatched.values()
        ]


def find_layouts(manifest: Manifest) -> list[CsvLayout]:
    """Group files by header. Only the distinct headers are collected to the driver."""
    schema = "path STRING, name STRING, size BIGINT, header ARRAY<STRING>, body BIGINT"
    headers_df = materialize(
        map_rows(manifest.frame, _read_header, schema, manifest.tasks_to_open)
    )
    header_groups = aggregate(
        headers_df, ["header"], files="count(*)", size="sum(size)", example="min(path)"
    ).collect()
    return [
        CsvLayout(
            header,
            Manifest(
                headers_df.filter(f"header = array({literals(header)})"), count, size
            ),
            example,
        )
        for header, count, size, example in sorted(header_groups)
    ]


def read_by_header(
    spark: SparkSession, layouts: list[CsvLayout], schema: str
) -> DataFrame:
    """Read files with different layouts into ``schema``, matching columns by each file's header.

    Unknown columns are ignored and missing columns are null. A malformed row fails the read.
    """
    dfs = [empty_frame(spark, schema)]
    for layout in layouts:
        matched_fields, _ = layout.match(schema)
        fields = [
            field or StructField(f"_unknown_{index}", StringType())
            for index, field in enumerate(matched_fields)
        ]
        dfs.append(
            layout.read(fields).select(
                *(quote(field.name) for field in matched_fields if field)
            )
        )
    return union_by_name(*dfs)


def header_differences(
    spark: SparkSession, layouts: list[CsvLayout], schema: str
) -> DataFrame:
    """Compare headers with ``schema``, returning each file's ``name``, ``unknown_columns`` and ``absent_columns``."""
    diff_df = empty_frame(
        spark,
        "name STRING, unknown_columns ARRAY<STRING>, absent_columns ARRAY<STRING>",
    )
    for layout in layouts:
        matched_fields, missing_columns = layout.match(schema)
        unknown_columns = [
            name for name, field in zip(layout.header, matched_fields) if not field
        ]
        array_exprs = (
            f"array({literals(names)})" for names in (unknown_columns, missing_columns)
        )
        diff_df = diff_df.union(layout.files.frame.selectExpr("name", *array_exprs))
    return diff_df


def _with_inferred_types(texts: DataFrame) -> DataFrame:
    def build_type_check(name: str, dtype: str) -> str:
        format_check = {
            "BOOLEAN": f"lower({name}) IN ('true', 'false')",
            "DATE": f"length({name}) = 10",
        }.get(dtype, "true")
        return f"count({name}) > 0 AND count_if({format_check} AND try_cast({name} AS {dtype}) IS NOT NULL) = count({name})"

    names = list(map(quote, texts.columns))
    cases = (
        " ".join(
            f"WHEN {build_type_check(name, dtype)} THEN '{dtype}'"
            for dtype in _INFERRED_TYPES
        )
        for name in names
    )
    dtypes = texts.selectExpr(
        *(f"CASE {case} ELSE 'STRING' END" for case in cases)
    ).first()
    return texts.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in zip(names, dtypes))
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read a CSV file or directory tree, treating empty strings as null.

    Without a schema, types are inferred in an extra pass. A header that does not match the schema or the other files
    fails the read. So does a malformed row, unless ``keep_malformed`` is set to keep its text in ``unparsed_text``.
    """
    layouts = find_layouts(Manifest.of_tree(spark, path))
    if not (schema or layouts):
        raise ValueError(f"{path} has no header to infer columns from")
    read_schema = schema or ", ".join(
        f"{quote(name)} STRING" for name in deduplicate_column_names(layouts[0].header)
    )
    fields = StructType.fromDDL(read_schema).fields
    df = empty_frame(
        spark,
        f"{read_schema}, {UNPARSED_COLUMN} STRING" if keep_malformed else read_schema,
    )
    for layout in layouts:
        if layout.match(read_schema)[0] != fields:
            raise ValueError(
                f"the header does not conform to the schema in {layout.example}: {layout.header}"
            )
        df = df.union(layout.read(fields, keep_malformed))
    return df if schema else _with_inferred_types(df)


def quote_field(expr: str) -> str:
    """Return SQL that quotes and escapes a string expression as a CSV field."""
    return f"""concat('"', replace({expr}, '"', '""'), '"')"""


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite a directory with CSV files, each with a header."""
    writer = df.write.options(header=True, **_DIALECT).mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)
