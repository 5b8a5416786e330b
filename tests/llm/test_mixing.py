"""Tests for source mixing against independently computed targets, and for the cube method's guarantees."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cityledger.llm import cube, jobs
from cityledger.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpus import (
    make_dataframe,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)

SOURCED_DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)


def expected_allocations(source_sizes: dict, budget_ratio: float) -> dict:
    """Allocate the budget by weights 3, 1, 2, capping each source at twice its size and redistributing the excess."""
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        budget_per_weight = (
            budget_ratio * sum(source_sizes.values()) - sum(capped.values())
        ) / (sum(weights.values()) or 1)
        if not (
            over_cap := [
                source
                for source, weight in weights.items()
                if weight * budget_per_weight > 2 * source_sizes[source]
            ]
        ):
            return capped | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        capped |= {
            source: 2.0 * source_sizes[source]
            for source in over_cap
            if weights.pop(source)
        }


def test_job_meets_source_targets_on_sample(spark):
    docs = {
        doc_id: (len(text.encode().split()), source)
        for doc_id, text, source in sample_rows(
            "documents", *SOURCED_DOCUMENT_SCHEMA.names
        )
    }
    source_sizes, sampled_words = Counter(), Counter()
    for size, source in docs.values():
        source_sizes[source] += size
    expected_targets = expected_allocations(source_sizes, 1.5)
    rows = jobs.source_mix(spark, sample_folder()).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        size, source = docs[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            source_sizes[source],
            pytest.approx(expected_targets[source]),
        )
        assert row.taken in (0, size, 2 * size)
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(expected_targets, rel=0.01)


# A 40-row block cannot balance the largest document (about 900 words), so it is deferred to the landing phase.
# That bounds the word count error by half the document's size and the row count error by the number of landing units.
@pytest.mark.parametrize(
    ("block_rows", "words_off", "rows_off"),
    [(128, 25, 4), (40, 450, cube.LANDING_UNITS)],
)
def test_skewed_source_is_balanced_across_blocks_deterministically(
    large_spark, block_rows, words_off, rows_off
):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "B", "é", None, ""]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for doc_id in range(4000)
    ]
    config = MixConfig((3, 1, 2), total=0.9, block_rows=block_rows)
    plan = table_to_rows(
        plan_mix(make_dataframe(large_spark, rows, SOURCED_DOCUMENT_SCHEMA), config)
    )
    assert_same_rows(
        plan_mix(
            make_dataframe(
                large_spark, rows[::-1], SOURCED_DOCUMENT_SCHEMA, partitions=5
            ),
            config,
        ),
        plan,
    )
    stats_by_source = defaultdict(list)
    for _, source, *stats in plan:
        stats_by_source[source].append(stats)
    expected_targets = expected_allocations(
        {source: stats[0][1] for source, stats in stats_by_source.items()}, 0.9
    )
    for source, stats in stats_by_source.items():
        sizes, (source_size, *_), (target, *_), copies = map(np.array, zip(*stats))
        assert target == pytest.approx(
            expected_targets[source]
        ) and sizes @ copies == pytest.approx(target, abs=words_off)
        assert copies.sum() == pytest.approx(
            len(copies) * target / source_size, abs=rows_off
        )


def test_sampling_is_unbiased_by_document_size_or_id(spark):
    """With one source, each document has 1.3 expected copies. Bounds are four standard errors of independent draws."""
    rng = random.Random(2)
    rows = [
        (doc_id, "w " * rng.choice([1, 5, 20, 90]), "only") for doc_id in range(6000)
    ]
    plan = table_to_rows(
        plan_mix(
            make_dataframe(spark, rows, SOURCED_DOCUMENT_SCHEMA),
            MixConfig((1,), total=1.3),
        ).select("doc_id", "size", "copies")
    )
    doc_ids, sizes, copies = np.array(sorted(plan)).T
    assert sizes.tolist() == [len(text.split()) for _, text, _ in rows] and set(
        copies
    ) == {1, 2}
    assert sizes @ copies == pytest.approx(1.3 * sizes.sum(), abs=45)
    for mask in (
        *(sizes == size for size in set(sizes)),
        *(doc_ids // 1500 == quartile for quartile in range(4)),
    ):
        assert copies[mask].mean() == pytest.approx(
            1.3, abs=4 * (0.21 / mask.sum()) ** 0.5
        )


def test_handles_edge_case_rows_and_named_weights(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, "w " * 500_000, None),
    ]
    rows += [(3, None, "y"), (4, "d", "z")]
    docs_df = with_clashing_columns(
        make_dataframe(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    )
    mixed_df = mix_sources(docs_df, MixConfig({"x": 1, None: 1, "y": 1}, total=5))
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(mixed_df.select(*SOURCED_DOCUMENT_SCHEMA.names), rows[:4] * 2)
    assert table_to_rows(mix_sources(docs_df.limit(0), jobs.SOURCE_MIX)) == []


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.append(rng.integers(0, 100, 39), 400)
    probabilities = rng.uniform(0.05, 0.95, 40)
    trials = np.array(
        [cube.run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert np.allclose(trials.sum(axis=1), probabilities.sum()) and np.allclose(
        trials @ sizes, probabilities @ sizes
    )
    assert (trials % 1 > 0).sum(axis=1).max() <= cube.LANDING_UNITS
    assert np.abs(trials.mean(axis=0) - probabilities).max() < 0.05


@pytest.mark.parametrize("sizes", [[7] * 40, [0] * 40, [900] + [7] * 39])
def test_landing_phase_handles_equal_sized_units(sizes):
    rng = np.random.default_rng(2)
    sizes = np.array(sizes)
    selected = cube.run_landing_phase(
        cube.run_flight_phase(np.full(40, 0.5), sizes, rng), sizes, rng
    )
    assert (
        set(selected) == {0, 1}
        and abs(selected @ sizes - sizes.sum() / 2) <= sizes.max() / 2
    )
