"""Detect and remove benchmark contamination in training documents.

Benchmark items are normalised, tokenized into words and indexed in a suffix automaton, through which each task streams
its documents. The corpus is never shuffled. Items are split into parts with a bounded word count to limit broadcast
size. Additional parts share one corpus scan per group of twenty: a ``WindowFilter`` selects candidate excerpts for
their automata, and only those excerpts and the matches are materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from hashlib import md5
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate, struct
from cityledger.llm.frames import column, packed, text_bytes, unpack_rows
from cityledger.llm.shared import SharedBroadcast
from cityledger.llm.suffix_automaton import SuffixAutomaton
from cityledger.llm.texts import (
    LETTER_OR_DIGIT,
    TextBatch,
    WordBatch,
    build_byte_table,
    stretches,
)
from cityledger.llm.window_screen import (
    WINDOW_SCHEMA,
    WindowFilter,
    compute_window_hashes,
)
from cityledger.operators.lookup import Lookup
from cityledger.storage import ManagedTable, materialize

WINDOW_WORDS = 10
# An automaton uses about 500 bytes of memory per word.
PART_WORDS = 200_000

_PARTS_PER_SCAN = 20
_PIECES_PER_PART = 4
_WORD_BYTES = build_byte_table(LETTER_OR_DIGIT)
_SPAN_TYPE = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])
_MATCH_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("longest_match", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("items", pa.list_(pa.string())),
    ]
)
_MATCH_DDL = "n_words long, longest_match long, spans array<struct<first_word: long, end_word: long>>, items array<string>"
_NULL_MATCH_SQL = f"CAST(NULL AS struct<{_MATCH_DDL}>)"


@dataclass
class _DocumentMatches:
    """Matches between one document and the benchmark items."""

    longest_match: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    windows: set[int] = field(default_factory=set)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


class _Matcher:
    """Suffix automaton and vocabulary for one part of the benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = WordBatch.of(TextBatch.of(items["text"].combine_chunks()), _WORD_BYTES)
        encoded = words.values.dictionary_encode()
        word_ids = encoded.indices.to_pylist()
        sequences = (
            word_ids[start:end] for start, end in pairwise(words.offsets.tolist())
        )
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            zip(items["item"].to_pylist(), sequences), window
        )

    def _runs(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return candidate ranges between text boundaries and out-of-vocabulary words, which no match can cross."""
        oov_indices = np.flatnonzero(word_ids < 0)
        starts = np.sort(np.concatenate([offsets[:-1], oov_indices + 1]), kind="stable")
        ends = np.sort(np.concatenate([oov_indices, offsets[1:]]), kind="stable")
        long_enough = ends - starts >= self._automaton.shortest_window
        return zip(starts[long_enough].tolist(), ends[long_enough].tolist())

    def _hits(self, words: WordBatch) -> dict[int, _DocumentMatches]:
        word_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        automaton = self._automaton
        word_id_view = memoryview(word_ids)
        matches_by_doc = {}
        for start, end in self._runs(word_ids, words.offsets):
            for position, match_length, state in automaton.long_matches(
                word_id_view[start:end]
            ):
                if windows := list(automaton.windows_ending(state, match_length)):
                    doc_index = int(words.offsets.searchsorted(start, "right")) - 1
                    matches = matches_by_doc.setdefault(doc_index, _DocumentMatches())
                    span_end = start + position + 1 - int(words.offsets[doc_index])
                    matches.spans.append(
                        (span_end - automaton.window(windows[0])[0], span_end)
                    )
                    matches.windows.update(windows)
                    matches.longest_match = max(matches.longest_match, match_length)
        return matches_by_doc

    def search(self, texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        """Match the texts against this part's items and merge the results with ``prior_matches`` from other parts."""
        words = WordBatch.of(TextBatch.of(texts), _WORD_BYTES)
        results = [
            (prior or {"longest_match": 0, "spans": [], "items": []})
            | {"n_words": count}
            for prior, count in zip(
                prior_matches.to_pylist(), np.diff(words.offsets).tolist()
            )
        ]
        previously_matched = dict.fromkeys(
            pc.indices_nonzero(prior_matches.is_valid()).to_pylist(), _DocumentMatches()
        )
        for doc_index, matches in (previously_matched | self._hits(words)).items():
            result = results[doc_index]
            item_ids = set(result["items"]).union(
                *(self._automaton.window(key)[1] for key in matches.windows)
            )
            result["items"] = sorted(item_ids - {None})
            spans = _merge_spans(
                matches.spans + [tuple(span.values()) for span in result["spans"]]
            )
            result["spans"] = [dict(zip(_SPAN_TYPE.names, span)) for span in spans]
            result["longest_match"] = max(
                result["longest_match"], matches.longest_match
            )
        return pa.array(results, _MATCH_TYPE)


def _search_text(
    matcher: SharedBroadcast, text: Column, prior_matches: Column
) -> Column:
    @F.arrow_udf(_MATCH_DDL)
    def search_items(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                matcher.value.search(texts[row_slice], matches[row_slice])
                for row_slice in stretches(texts)
            ]
        )

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in filters that use its result.
    return search_items.asNondeterministic()(text, prior_matches)


def _pieces(items: DataFrame, window: int, chunk_words: int) -> DataFrame:
    """Split long items into overlapping chunks so that every window is fully contained in a chunk."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in stretches(batch["text"])
        ):
            texts = TextBatch.of(sub_batch["text"])
            item_ids = []
            chunks = []
            words = WordBatch.of(texts, _WORD_BYTES)
            for item_id, (start, end) in zip(
                sub_batch["item"].to_pylist(), pairwise(words.offsets.tolist())
            ):
                for first_word in range(
                    start, min(max(end - window, start) + 1, end), chunk_words
                ):
                    last_word = min(first_word + chunk_words + window - 1, end) - 1
                    item_ids.append(item_id)
                    chunks.append(
                        texts.data[words.starts[first_word] : words.ends[last_word]]
                    )
            yield pa.record_batch(
                [pa.array(item_ids, pa.string()), pa.array(chunks, pa.binary())],
                ["item", "text"],
            )

    return items.mapInArrow(split_items, "item string, text binary").distinct()


def _find_candidate_excerpts(
    rows: DataFrame, items: DataFrame, window: int
) -> ManagedTable:
    """Return each ``excerpt`` that may contain an item window, with its ``first_word`` and source text ``digest``."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in stretches(batch["text"])
        ):
            yield from compute_window_hashes(
                WordBatch.of(TextBatch.of(texts), _WORD_BYTES), window
            )

    window_filter = SharedBroadcast(
        rows.sparkSession,
        WindowFilter(items.mapInArrow(hash_windows, WINDOW_SCHEMA).toArrow(), window),
    )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            TextBatch.of(batch["text"][row_slice])
            for batch in batches
            for row_slice in stretches(batch["text"])
        ):
            words = WordBatch.of(texts, _WORD_BYTES)
            doc_indices, first_words, last_words = window_filter.value.excerpts(words)
            digests = {
                index: md5(texts[index], usedforsecurity=False).hexdigest()
                for index in set(doc_indices)
            }
            excerpts = [
                texts.data[start:end]
                for start, end in zip(words.starts[first_words], words.ends[last_words])
            ]
            if excerpts:
                columns = [
                    [digests[index] for index in doc_indices],
                    first_words - words.offsets[doc_indices],
                    excerpts,
                ]
                yield pa.record_batch(columns, ["digest", "first_word", "excerpt"])

    excerpts_df = rows.select("text").mapInArrow(
        extract_excerpts, "digest string, first_word long, excerpt binary"
    )
    candidates = ManagedTable(excerpts_df.distinct())
    window_filter.release()
    return candidates


def _match_excerpts(
    excerpts_df: DataFrame, items: DataFrame, window: int
) -> ManagedTable:
    """Match the excerpts against the items, returning spans relative to the start of each source text."""
    matcher = SharedBroadcast(
        excerpts_df.sparkSession, _Matcher(items.toArrow(), window)
    )
    results_df = excerpts_df.withColumn(
        "found", _search_text(matcher, F.col("excerpt"), F.expr(_NULL_MATCH_SQL))
    )
    shifted_span = struct(
        **{name: f"span.{name} + first_word" for name in _SPAN_TYPE.names}
    )
    columns = [
        "digest",
        "found.longest_match",
        "found.items",
        f"transform(found.spans, span -> {shifted_span}) AS spans",
    ]
    matches = ManagedTable(
        results_df.filter("size(found.spans) > 0").selectExpr(*columns)
    )
    matcher.release()
    return matches


def _find_matches_by_text(
    rows: DataFrame, pieces: DataFrame, parts: range, window: int
) -> Lookup:
    """Return a lookup of matches against the given parts, keyed by the ``digest`` of each distinct matching text."""
    match_tables = []
    for start in range(0, len(parts), _PARTS_PER_SCAN):
        scan_parts = parts[start : start + _PARTS_PER_SCAN]
        excerpts = _find_candidate_excerpts(
            rows,
            pieces.filter(f"part BETWEEN {scan_parts[0]} AND {scan_parts[-1]}"),
            window,
        )
        match_tables += [
            _match_excerpts(excerpts.frame, pieces.filter(f"part = {part}"), window)
            for part in scan_parts
        ]
        excerpts.discard()
    array_exprs = {name: f"flatten(collect_set({name}))" for name in ("spans", "items")}
    match_expr = struct(n_words="0L", longest_match="max(longest_match)", **array_exprs)
    match_lookup = Lookup(
        aggregate(
            reduce(DataFrame.union, (table.frame for table in match_tables)),
            ["digest"],
            found=match_expr,
        )
    )
    for table in match_tables:
        table.discard()
    return match_lookup


def _add_matches(
    rows: DataFrame, items: DataFrame, window: int, part_words: int
) -> DataFrame:
    """Add ``found`` and ``n_hit`` to packed rows with ``text``. The final search merges in matches from other parts."""
    items = items.distinct()
    word_count = F.regexp_count(
        F.lower(F.col("text").cast("string")), F.lit(f"{LETTER_OR_DIGIT}+")
    )
    n_parts = max(
        -(-(items.agg(F.sum(word_count + 1)).first()[0] or 0) // part_words), 1
    )
    if n_parts > 1:
        chunks_df = _pieces(items, window, max(part_words // _PIECES_PER_PART, window))
        assigned_chunks_df = materialize(
            chunks_df.selectExpr("*", f"pmod(xxhash64(item, text), {n_parts}) AS part")
        )
        match_lookup = _find_matches_by_text(
            rows, assigned_chunks_df, range(1, n_parts), window
        )
        rows = match_lookup.attach(
            rows.withColumn("digest", F.md5("text")), ["digest"], "left"
        )
        items = assigned_chunks_df.filter("part = 0")
    prior_matches = F.col("found") if n_parts > 1 else F.expr(_NULL_MATCH_SQL)
    matcher = SharedBroadcast(rows.sparkSession, _Matcher(items.toArrow(), window))
    rows = rows.withColumn("found", _search_text(matcher, F.col("text"), prior_matches))
    matched_words_expr = "aggregate(found.spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    return rows.withColumn("n_hit", F.expr(matched_words_expr))


def _select_benchmark_items(
    benchmark: DataFrame, item_column: str, item_text_column: str
) -> DataFrame:
    return benchmark.select(
        column(item_column).cast("string"), text_bytes(item_text_column)
    ).toDF("item", "text")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    part_words: int = PART_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``longest_match``, ``spans`` and ``items`` to every row of ``docs``.

    Words are runs of letters and digits, with A to Z lowercased; all non-ASCII characters count as letters.
    A word matches if it is part of ``window`` consecutive words from an item, or of a complete shorter item.
    ``spans`` holds the zero-based ranges of matched words, ``items`` the sorted IDs of matched items as strings, and
    ``longest_match`` the word count of the longest passage from one item that ends in a match. When the benchmark
    needs multiple parts, items longer than a quarter of ``part_words`` are matched in chunks of that size, which
    caps ``longest_match`` but affects no other result.

    Null document and item texts have no words. Items with a null ID still match but are not listed in ``items``.
    Items are deduplicated, while duplicate documents are preserved. Result columns overwrite columns of the same
    name. Texts are never truncated. An empty benchmark produces no matches, and empty ``docs`` produces no rows.
    """
    items = _select_benchmark_items(benchmark, item_column, item_text_column)
    results_df = _add_matches(
        packed(docs, text=text_bytes(text_column)), items, window, part_words
    )
    match_columns = {
        name: F.col("found")[name] for name in ("longest_match", "spans", "items")
    }
    return unpack_rows(
        results_df,
        n_words=F.col("found.n_words"),
        n_hit=F.col("n_hit"),
        **match_columns,
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf("binary")
    def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results: list[bytes | None] = [None] * len(texts)
        for row in np.flatnonzero(pc.list_value_length(spans).to_numpy()).tolist():
            doc = TextBatch.of(texts[row : row + 1])
            words, bounds = WordBatch.of(doc, _WORD_BYTES), [0]
            for span in spans[row].as_py():
                bounds += (
                    words.starts[span["first_word"]],
                    words.ends[span["end_word"] - 1],
                )
            results[row] = b"".join(
                doc.data[start:end]
                for start, end in zip(bounds[::2], [*bounds[1::2], None])
            )
        return pa.array(results, pa.binary())

    return cut_spans(F.when(F.size(spans) > 0, text), spans).cast("string")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = 0.2,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    part_words: int = PART_WORDS,
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` from each document's text.

    A document is dropped if its fraction of matched words exceeds ``max_coverage``, so 0 drops every document with a
    match. Documents without matches are unchanged, including null texts and duplicate rows. Texts are searched in
    full regardless of length, and empty ``docs`` produces no rows.
    """
    items = _select_benchmark_items(benchmark, item_column, item_text_column)
    results_df = _add_matches(
        packed(docs, text=text_bytes(text_column)), items, window, part_words
    )
    results_df = results_df.filter(
        F.col("n_hit") <= F.col("found.n_words") * max_coverage
    )
    if not max_coverage:
        return unpack_rows(results_df)
    cleaned_text = F.coalesce(
        _remove_spans(F.col("text"), F.col("found.spans")), F.col("row")[text_column]
    )
    return unpack_rows(results_df, **{text_column: cleaned_text})
