"""Test decontamination against a brute-force n-gram search in plain Python."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cityledger import storage
from cityledger.llm import decontamination, expected, jobs
from cityledger.llm.decontamination import decontaminate, find_contamination
from cityledger.llm.shared import SharedBroadcast
from tests.comparing import assert_same_rows, assert_same_table, table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sample_folder,
    run_reference_query,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
QUESTION = "What is the capital of the small country to the north?"


def normalised_tokens(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def search(text: str | None, items: list[tuple], window: int) -> tuple:
    tokens = normalised_tokens(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, normalised_tokens(text)) for item_id, text in items
    ):
        width = min(window, len(item_tokens))
        ngrams = (
            {
                item_tokens[start : start + width]
                for start in range(len(item_tokens) - width + 1)
            }
            if item_tokens
            else set()
        )
        for start in (
            start
            for start in range(len(tokens))
            if tokens[start : start + width] in ngrams
        ):
            hit_positions |= set(range(start, start + width))
            matched_ids |= {str(item_id)} - {"None"}
    return len(tokens), len(hit_positions), sorted(matched_ids)


def test_job_matches_reference_query(spark):
    result = jobs.benchmark_contamination(spark, sample_folder()).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_same_table(
        result, run_reference_query(expected.BENCHMARK_CONTAMINATION, sample_folder())
    )


@pytest.mark.parametrize(
    ("vocabulary", "window", "part_words"), [(2, 6, 10**6), (4, 4, 10**6), (6, 3, 100)]
)
def test_finds_overlapping_and_short_items_with_one_or_more_shards(
    spark, vocabulary, window, part_words
):
    rng = random.Random(vocabulary)
    items = [
        (item_id, ", ".join(words(rng, rng.randint(2, 14), vocabulary)))
        for item_id in range(8, 36)
    ]
    items += [
        (40, None),
        (41, "?!"),
        (None, "É é ß İ"),
        items[0],
        (42, items[1][1].upper()),
    ]
    texts = [
        " ".join(words(rng, rng.randint(0, 40), vocabulary + 1)) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    docs_df = make_dataframe(spark, list(enumerate(texts)))
    benchmark_df = make_dataframe(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df, window, part_words=part_words)
    expected_rows = [
        (doc_id, *search(text, items, window)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "items"), expected_rows
    )


def test_shards_share_one_scan_limit_storage_and_release_broadcasts(
    large_spark, monkeypatch
):
    original_store = storage.store
    original_release = SharedBroadcast.release
    scanned_files = []
    stored_bytes = []
    release_calls = []

    def spy_store(df, path, *args, **kwargs):
        scanned_files.extend(file for file in df.inputFiles() if "documents" in file)
        stored = original_store(df, path, *args, **kwargs)
        stored_bytes.append(stored.frame.toArrow().nbytes)
        return stored

    monkeypatch.setattr(storage, "store", spy_store)
    monkeypatch.setattr(
        SharedBroadcast,
        "release",
        lambda broadcast: release_calls.append(1) or original_release(broadcast),
    )
    docs_df, benchmark_df = (
        jobs.read_table(large_spark, sample_folder(), name)
        for name in ("documents", "benchmark")
    )
    benchmark_word_count = sum(
        len(normalised_tokens(item.text)) + 1 for item in benchmark_df.collect()
    )
    sharded_rows = table_to_rows(
        find_contamination(
            docs_df, benchmark_df, part_words=int(benchmark_word_count / 3.5)
        ).drop("text")
    )
    # Three automata share one prefilter. The second scan comes from key sampling when the hits are joined.
    assert len(release_calls) == 4 and len(scanned_files) == 2
    assert 10 * sum(stored_bytes) < docs_df.select("text").toArrow().nbytes
    assert_same_rows(
        sharded_rows,
        table_to_rows(find_contamination(docs_df, benchmark_df).drop("text")),
    )


def test_splits_item_larger_than_shard_without_losing_ngrams(spark, monkeypatch):
    original_to_arrow = DataFrame.toArrow
    collected_tables = []
    monkeypatch.setattr(decontamination, "_PARTS_PER_SCAN", 2)
    monkeypatch.setattr(
        DataFrame,
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    long_item_words = words(random.Random(2), 2000, 10**6)
    items = [
        (1, " ".join(long_item_words)),
        (2, " ".join(long_item_words[700:703])),
        (3, ""),
    ]
    texts = [
        f"Before {' '.join(long_item_words[start : start + size])}, after"
        for start in range(2000)
        for size in (9, 10)
    ]
    result_df = find_contamination(
        make_dataframe(spark, list(enumerate(texts))),
        make_dataframe(spark, items, ITEM_SCHEMA),
        part_words=400,
    )
    assert (
        max(
            table["text"].nbytes
            for table in collected_tables
            if "text" in table.column_names
        )
        < len(items[0][1]) / 2
    )
    expected_rows = [
        (doc_id, *search(text, items, 10)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "items"), expected_rows
    )


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    filler = " ".join(words(random.Random(1), 300_000))
    rows = [
        (1, f"{filler}. Q: {QUESTION.upper()} End."),
        (2, f"{QUESTION} Oslo"),
        (3, QUESTION[:45]),
        (None, None),
    ] * 2
    docs_df = with_clashing_columns(make_dataframe(spark, rows))
    benchmark_df = make_dataframe(spark, [(7, QUESTION)], ITEM_SCHEMA)
    cleaned_df = decontaminate(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, f"{filler}. Q: ? End."), *rows[2:4]] * 2,
    )
    assert_same_rows(
        decontaminate(docs_df, benchmark_df, max_coverage=0).select("doc_id"),
        [(3,), (None,)] * 2,
    )
    result_row = find_contamination(docs_df, benchmark_df).filter("doc_id = 2").first()
    assert (
        result_row.longest_match,
        [tuple(span) for span in result_row.spans],
        result_row.found,
    ) == (11, [(0, 11)], "mine")


def test_handles_empty_tables(spark):
    docs_df = make_dataframe(spark, [(1, QUESTION)])
    benchmark_df = make_dataframe(spark, [(7, QUESTION)], ITEM_SCHEMA)
    assert table_to_rows(decontaminate(docs_df, benchmark_df.limit(0))) == [
        (1, QUESTION)
    ]
    assert table_to_rows(find_contamination(docs_df.limit(0), benchmark_df)) == []
