"""Deduplicate spans of lines across a corpus using winnowing (Schleimer et al., 2003).

A *window* is a minimal span of lines that meets the length threshold. The minimum line hash in each window is its
fingerprint, so every qualifying duplicate span contains a duplicate fingerprint. Positions are joined on fingerprints.
Each match is then expanded in both directions to the windows that selected the fingerprint, and compared by the hash
of the whole window; overlapping windows cover the full span.

Each position is matched only against the first occurrence, found by aggregation. Even a line that appears in a third
of all documents therefore causes no pairwise blow-up or task skew. No text is shuffled during the search.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate
from cityledger.llm.frames import (
    column,
    deduplicate_by_key,
    packed,
    text_bytes,
    unpack_rows,
)
from cityledger.llm.texts import stretches
from cityledger.operators.lookup import Lookup
from cityledger.storage import ManagedTable

MIN_LINES = 3
MIN_WORDS = 50

_WINDOW_TYPE = pa.struct(
    [("run", pa.int64()), ("first_line", pa.int32()), ("end_line", pa.int32())]
)
_FINGERPRINT_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("fingerprint", pa.int64()),
        ("windows", pa.list_(_WINDOW_TYPE)),
    ]
)
_FINGERPRINT_DDL = "id long, fingerprint long, windows array<struct<run: long, first_line: int, end_line: int>>"


def _windows(
    word_counts: list[int], min_lines: int, min_words: int
) -> set[tuple[int, int]]:
    """Return the shortest qualifying spans that start or end at each line. Any longer span is a union of these."""
    word_offsets = [0, *accumulate(word_counts)]
    windows = set()
    for boundary, offset in enumerate(word_offsets):
        windows.add(
            (
                boundary,
                min(
                    boundary + min_lines, bisect_left(word_offsets, offset + min_words)
                ),
            )
        )
        windows.add(
            (
                max(
                    boundary - min_lines,
                    bisect_right(word_offsets, offset - min_words) - 1,
                ),
                boundary,
            )
        )
    return {
        (start, end) for start, end in windows if start >= 0 and end <= len(word_counts)
    }


def iter_fingerprints(
    text: bytes, min_lines: int, min_words: int
) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Yield each selected line's hash with the (hash, first line, end line) of every window that selected it."""
    lines = [line.strip() for line in text.split(b"\n")]
    line_numbers = [*(number for number, line in enumerate(lines) if line), len(lines)]
    digests = [xxhash.xxh3_128_digest(line) for line in lines if line]
    word_counts = [len(line.split(maxsplit=min_words)) for line in lines if line]
    windows_by_line = defaultdict(list)
    for start, end in _windows(word_counts, min_lines, min_words):
        window_hash = xxhash.xxh3_64_intdigest(b"".join(digests[start:end])) - 2**63
        windows_by_line[min(range(start, end), key=digests.__getitem__)].append(
            (window_hash, line_numbers[start], line_numbers[end])
        )
    return (
        (int.from_bytes(digests[line][:8], "little", signed=True), windows)
        for line, windows in windows_by_line.items()
    )


def _winnow(
    batches: Iterator[pa.RecordBatch], min_lines: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in stretches(batch["text"]):
            docs = zip(batch["id"][chunk].to_pylist(), batch["text"][chunk].to_pylist())
            records = [
                (doc_id, *entry)
                for doc_id, text in docs
                for entry in iter_fingerprints(text, min_lines, min_words)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(records, pa.struct(_FINGERPRINT_SCHEMA))
            )


def _find_duplicate_lines(docs: DataFrame, min_lines: int, min_words: int) -> Lookup:
    """Return ``id`` and ``removed`` (the sorted line numbers to drop) for each document with duplicate spans."""
    winnow = partial(_winnow, min_lines=min_lines, min_words=min_words)
    fingerprints = ManagedTable(
        docs.filter("id IS NOT NULL")
        .select("id", "text")
        .mapInArrow(winnow, _FINGERPRINT_DDL)
    )
    repeated_fingerprints = Lookup(
        fingerprints.frame.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    matches = repeated_fingerprints.join(fingerprints.frame, ["fingerprint"], "semi")
    windows = ManagedTable(matches.selectExpr("id", "fingerprint", "inline(windows)"))

    join_keys = ["fingerprint", "run"]
    position = "struct(id, first_line)"
    first_occurrences = aggregate(
        windows.frame, join_keys, origin=f"min({position})", places="count(*)"
    )
    first_occurrences = Lookup(first_occurrences.filter("places > 1").drop("places"))
    duplicates = first_occurrences.join(windows.frame, join_keys).filter(
        f"{position} != origin"
    )
    line_numbers_expr = "sort_array(array_distinct(flatten(collect_list(sequence(first_line, end_line - 1)))))"
    removals = Lookup(aggregate(duplicates, ["id"], removed=line_numbers_expr))
    for table in (fingerprints, repeated_fingerprints, windows, first_occurrences):
        table.discard()
    return removals


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate spans of lines and add ``removed_lines``, the zero-based numbers of the removed lines.

    A span of whole lines qualifies if it has at least ``min_lines`` lines or ``min_words`` words. It is removed if the
    same span starts earlier, in a document with a smaller integer id or in the same document, so every distinct line
    is kept at least once. Lines are compared with leading and trailing whitespace stripped. Blank lines are not
    compared, and are removed along with the preceding line.

    Null texts stay null, and a document with all its lines removed is kept with an empty text. Rows are deduplicated
    by id, keeping the text that sorts first. Rows with a null id cannot be ordered and are left unchanged. Long texts
    are never truncated, and empty input returns no rows.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("a run has at least one line and one word")
    rows = packed(docs, id=column(id_column).cast("long"), text=text_bytes(text_column))
    unique_docs = deduplicate_by_key(rows, ["id"], "text")
    annotated = _find_duplicate_lines(unique_docs, min_lines, min_words).attach(
        unique_docs.drop("text"), ["id"], "left"
    )

    text = F.col("row")[text_column]
    removed = F.col("removed")
    annotated = annotated.withColumn(
        "lines", F.when(removed.isNotNull(), F.split(text, "\n"))
    )
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
    )
    return unpack_rows(
        annotated,
        **{
            text_column: F.when(removed.isNull(), text).otherwise(
                F.array_join(remaining_lines, "\n")
            )
        },
        removed_lines=F.coalesce(removed, F.array().cast("array<int>")),
    )
