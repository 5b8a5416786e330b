"""Tests for near-duplicate clustering against an all-pairs Python reference, and for SetSketch properties."""

import itertools
import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from cityledger.llm import expected, jobs, linking, setsketch
from cityledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cityledger.llm.prefix_filter import group_by_prefix
from tests import brute_force
from tests.comparing import assert_same_rows, assert_same_table, table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sample_folder,
    run_reference_query,
    with_clashing_columns,
    words,
)

TINY_BLOCK_SIMILARITY = SimilarityConfig(
    shingle_words=3, threshold=0.85, sketches_per_block=8, text_bytes_per_block=12_000
)


def shingles(text: str | None, width: int) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def expected_clusters(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    shingles_by_id = {
        doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(
            shingles_by_id.items(), 2
        )
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(similarity.threshold))
    ]
    cluster_ids = {
        doc_id: members[0] for doc_id, members in brute_force.components(edges).items()
    }
    return [
        (
            doc_id,
            len(doc_shingles),
            cluster_ids.get(doc_id, doc_id),
            cluster_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, doc_shingles in shingles_by_id.items()
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"x{rng.randrange(10**9)}"
    return edited


def test_job_matches_reference_query(spark):
    result_df = jobs.near_duplicate_documents(spark, sample_folder())
    assert_same_table(
        result_df,
        run_reference_query(expected.NEAR_DUPLICATE_DOCUMENTS, sample_folder()),
    )


def test_handles_large_clusters_chains_and_borderline_pairs_in_tiny_blocks(any_spark):
    rng = random.Random(1)
    base_doc = words(rng, 120)
    chain = [words(rng, 100)]
    distinct_words = [f"u{i}" for i in range(22)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *[base_doc] * 30,
        *(apply_random_edits(rng, base_doc, rng.randint(1, 6)) for _ in range(70)),
        *chain,
        *(base_doc[:70] + words(rng, 30) for _ in range(20)),
        # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
        distinct_words,
        distinct_words[:19],
        [word + "!" for word in distinct_words[:21]],
        [word + "!" for word in distinct_words[:18]],
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "Two WORDS",
        "two\twords",
        "two words more",
        "É",
        "é",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected_rows = expected_clusters(rows, TINY_BLOCK_SIMILARITY)
    assert 30 < sum(is_kept for *_, is_kept in expected_rows) < 150
    assert_same_rows(
        cluster_near_duplicates(make_dataframe(any_spark, rows), TINY_BLOCK_SIMILARITY),
        expected_rows,
    )


def test_separates_pages_sharing_a_template_without_missing_duplicates(any_spark):
    rng = random.Random(4)
    short_template = words(rng, 70)
    long_template = words(rng, 100)
    pages = [
        *(short_template + words(rng, 35) for _ in range(900)),
        *(long_template + words(rng, rng.randint(7, 24)) for _ in range(200)),
    ]
    texts = [
        *pages,
        *(
            apply_random_edits(rng, page, rng.randint(1, 4))
            for page in rng.sample(pages, 80)
        ),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    expected_rows = expected_clusters(rows, TINY_BLOCK_SIMILARITY)
    assert 900 < sum(is_kept for *_, is_kept in expected_rows) < 1150
    assert_same_rows(
        cluster_near_duplicates(make_dataframe(any_spark, rows), TINY_BLOCK_SIMILARITY),
        expected_rows,
    )


def pairs_in_prefix_groups(
    spark, sets: list[set[int]], threshold: Fraction
) -> set[tuple[int, int]]:
    rows = [
        (set_id, len(elements), list(elements)) for set_id, elements in enumerate(sets)
    ]
    sets_df = spark.createDataFrame(rows, "id long, size long, elements array<long>")
    groups = defaultdict(list)
    for group, set_id, _ in table_to_rows(group_by_prefix(sets_df, threshold).frame):
        groups[group].append(set_id)
    return {
        pair
        for set_ids in groups.values()
        for pair in itertools.combinations(sorted(set_ids), 2)
    }


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_always_share_a_prefix_group(spark, threshold):
    rng = random.Random(5)
    sets = [
        set(rng.sample(range(11), rng.randint(1, 10))) | {100 + i} - {100 + i - i % 2}
        for i in range(300)
    ]
    pairs = itertools.combinations(enumerate(sets), 2)
    similar_pairs = {
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if Fraction(len(a & b), len(a | b)) >= threshold
    }
    assert similar_pairs and similar_pairs <= pairs_in_prefix_groups(
        spark, sets, threshold
    )


@pytest.mark.parametrize("own_elements", [9, 50])
def test_sets_that_share_only_a_template_are_not_paired(spark, own_elements):
    sets = [
        {*range(100), *range(1000 * i, 1000 * i + own_elements)} for i in range(1, 201)
    ]
    assert pairs_in_prefix_groups(spark, [*sets, sets[0] - {0}], Fraction(17, 20)) == {
        (0, 200)
    }


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(2)
    prefix = words(rng, 200_000)
    suffixes = [words(rng, 200_000) for _ in range(2)]
    rows = [
        (1, " ".join(prefix + suffixes[0])),
        (2, " ".join(prefix + suffixes[1])),
        (3, " ".join(prefix[50:] + suffixes[1])),
    ]
    assert_same_rows(
        cluster_near_duplicates(make_dataframe(spark, rows)).select("doc_id", "kept"),
        [(1, 1), (2, 1), (3, 0)],
    )


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    rows = [
        (1, "same old"),
        (1, "same old"),
        (2, "Same old"),
        (None, "same old"),
        (3, "b"),
        (3, "a"),
        (4, None),
    ]
    docs_df = with_clashing_columns(make_dataframe(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns and deduped_df.first()["kept"] == "mine"
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "same old"), (None, "same old"), (3, "a"), (4, None)],
    )


def test_empty_input_produces_no_clusters(spark):
    assert table_to_rows(cluster_near_duplicates(make_dataframe(spark, []))) == []


def compute_sketches(*sets: np.ndarray) -> np.ndarray:
    return setsketch.build_sketches(
        np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 1024
    )


@pytest.mark.parametrize(
    ("only_one", "shared", "only_other"),
    [(0, 1, 0), (3, 4, 3), (50, 850, 100), (0, 500, 9500)],
)
def test_sketches_merge_and_estimate_jaccard(only_one, shared, only_other):
    elements = np.random.default_rng(3).integers(
        0, 2**64, only_one + shared + only_other, np.uint64
    )
    left = elements[: only_one + shared]
    right = elements[only_one:]
    left_sketch, right_sketch, union_sketch = compute_sketches(left, right, elements)
    assert np.array_equal(
        setsketch.merge_sketches(left_sketch, right_sketch), union_sketch
    ) and np.array_equal(compute_sketches(left[::-1])[0], left_sketch)
    estimate = setsketch.estimate_jaccard(
        left_sketch, len(left), right_sketch[None], np.array([len(right)])
    )[0]
    assert estimate == pytest.approx(shared / len(elements), abs=0.04)


def test_clique_yields_spanning_tree_with_one_predicate_call():
    calls = []
    edges = list(
        linking.find_spanning_edges(
            np.arange(500),
            lambda _, candidates: calls.append(candidates) or candidates >= 0,
        )
    )
    assert len(calls) == 1 and len(edges) == 499
