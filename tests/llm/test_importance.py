"""Tests for importance resampling against Python and DuckDB references, and for bit-plane dot products."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cityledger.llm import expected, jobs
from cityledger.llm.bit_slices import SignedBitPlanes
from cityledger.llm.importance import (
    HashedNgramFeatures,
    ResamplingConfig,
    rank_by_importance,
    resample,
)
from tests.comparing import assert_same_rows, assert_same_table, table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sample_folder,
    run_reference_query,
    with_clashing_columns,
    words,
)


def brute_force(
    rows: list[tuple], target_rows: list[tuple], config: ResamplingConfig
) -> list[tuple]:
    n_buckets = config.features.buckets

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        tokens = tokenize(text)
        widths = range(1, config.features.max_words + 1)
        ngrams = [
            tokens[start : start + width]
            for width in widths
            for start in range(len(tokens) - width + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    def compute_log_ratio(bucket: int) -> int:
        ratio = (
            (target_counts[bucket] + 1)
            * (corpus_counts.total() + n_buckets)
            / ((corpus_counts[bucket] + 1) * (target_counts.total() + n_buckets))
        )
        return math.floor(1000 * math.log(ratio))

    def compute_gumbel_noise(doc_id: int) -> int:
        hashed = int(
            hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        return math.floor(-1000 * math.log(-math.log((hashed + 0.5) / 2**32)))

    corpus_counts, target_counts = (
        Counter(bucket for _, text in table for bucket in hash_ngrams(text))
        for table in (rows, target_rows)
    )
    log_ratios = list(map(compute_log_ratio, range(n_buckets)))
    results = []
    for doc_id, text in rows:
        log_weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        score = None if doc_id is None else log_weight + compute_gumbel_noise(doc_id)
        results.append(
            [
                doc_id,
                len(tokenize(text)),
                len(hash_ngrams(text)),
                log_weight,
                score,
                None,
            ]
        )
    eligible = [
        row for row in results if row[0] is not None and row[1] >= config.min_words
    ]
    eligible.sort(key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * config.percent // 100], 1):
        row[5] = rank
    return list(map(tuple, results))


@pytest.fixture(scope="module")
def tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    texts = [
        " ".join(words(rng, rng.randint(1, 60), rng.choice([30, 3000])))
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "One word " * 70_000, " ".join(words(rng, 50_000))]
    rows = [*enumerate(texts, -5), (None, texts[0] * 9), *[(500, "w1 w2 w3 " * 30)] * 3]
    return rows, [
        (0, None),
        *((doc_id, " ".join(words(rng, 50, 30)).upper()) for doc_id in range(20)),
    ]


def test_job_matches_reference_query(spark):
    ranked_df = jobs.benchmark_importance(spark, sample_folder())
    assert_same_table(
        ranked_df, run_reference_query(expected.BENCHMARK_IMPORTANCE, sample_folder())
    )


@pytest.mark.parametrize(
    "resampling",
    [
        jobs.RESAMPLING,
        ResamplingConfig(HashedNgramFeatures(3, 70), 100, 0, 5),
        ResamplingConfig(HashedNgramFeatures(2, 64), 0),
        ResamplingConfig(percent=37),
    ],
)
def test_edge_case_rows_match_brute_force(spark, tables, resampling):
    docs_df, target_df = (
        with_clashing_columns(make_dataframe(spark, rows)) for rows in tables
    )
    assert_same_rows(
        rank_by_importance(docs_df, target_df, resampling),
        brute_force(*tables, resampling),
    )


def test_breaks_ties_by_smallest_id(spark):
    rows = [(doc_id, "the same text") for doc_id in range(6000)]
    config = ResamplingConfig(percent=50, min_words=1)
    expected_rows = brute_force(rows, [], config)
    assert len({row[4] for row in expected_rows if row[5]}) < 3000
    assert_same_rows(
        rank_by_importance(
            make_dataframe(spark, rows), make_dataframe(spark, []), config
        ),
        expected_rows,
    )


def test_resample_preserves_columns_and_selects_rows_similar_to_target(any_spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(words(rng, 40, 30 if doc_id < 20 else 3000)))
        for doc_id in range(200)
    ]
    target_df = make_dataframe(
        any_spark, [(doc_id, " ".join(words(rng, 500, 30))) for doc_id in range(40)]
    )
    docs_df = with_clashing_columns(make_dataframe(any_spark, [*rows, rows[0]]))
    sampled_df = resample(docs_df, target_df)
    assert sampled_df.columns == [*docs_df.columns, "rank"]
    assert_same_rows(
        sampled_df.select("doc_id", "text", "weight"),
        [(*row, "mine") for row in rows[:20]],
    )
    assert table_to_rows(resample(docs_df.limit(0), target_df)) == []


def test_bit_plane_dot_products_are_exact():
    rng = np.random.default_rng(1)
    for length, max_abs in ((1, 1), (64, 2), (65, 1 << 20), (10_000, 16_384)):
        values = np.append(rng.integers(-max_abs, max_abs + 1, length - 1), -max_abs)
        row_indices = rng.integers(0, 9, 50_000)
        col_indices = np.minimum(rng.zipf(1.3, 50_000), length) - 1
        expected_products = np.bincount(row_indices, values[col_indices], minlength=10)
        assert (
            SignedBitPlanes.of(values).dot_counts(row_indices, col_indices, 10)
            == expected_products
        ).all()
