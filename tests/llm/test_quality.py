"""Test the quality classifier on held-out labels, and the CRF against brute-force enumeration."""

import itertools
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cityledger.llm import jobs, line_features
from cityledger.llm.crf import forward_backward
from cityledger.llm.quality import QualityModel
from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_prose,
    sample_folder,
    sample_rows,
    make_arrow_table,
    with_clashing_columns,
)

LABEL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])


def random_spam(rng: random.Random, num_lines: int = 4) -> str:
    """Generate synthetic spam text."""
    return random_prose(rng, num_lines).upper().replace(" ", "!!! $$$ ")


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rng = random.Random(1)
    rows = [
        (doc_id, random_prose(rng) if doc_id % 4 else random_spam(rng))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return QualityModel.fit(
        make_dataframe(spark, rows + rows[:9]),
        make_dataframe(spark, labels, LABEL_SCHEMA),
        max_lines=600,
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    scores = jobs.quality_scores(spark, sample_folder()).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97

    held_out_ids = {row.doc_id for row in scores if row.held_out}
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        make_arrow_table(flipped_labels, LABEL_SCHEMA), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder()}/documents.parquet")
    assert_same_rows(
        jobs.quality_scores(spark, str(tmp_path)), list(map(tuple, scores))
    )


def test_score_is_length_weighted_fraction_of_good_lines(spark, model):
    rng = random.Random(2)
    prose = random_prose(rng, 20_000)
    spam = random_spam(rng, 5_000)
    probabilities, _, offsets = model.line_scores(
        pa.array([f"{random_prose(rng)}\n\n{random_spam(rng)}"])
    )
    assert probabilities.round().tolist() == [1] * 4 + [0] * 4 and offsets.tolist() == [
        0,
        8,
    ]
    score = model.score(make_dataframe(spark, [(1, f"{prose}\n{spam}")])).first().score
    assert score == pytest.approx(
        len(prose.encode()) / len(f"{prose}{spam}".encode()), abs=0.03
    )


def plain_features(line: bytes) -> list[float]:
    words = line.lower().split()
    non_space_bytes = len(b"".join(line.split()))
    char_classes = [
        rb"[A-Z]",
        rb"[0-9]",
        rb"""[.,;:'"()-]""",
        rb"[!?]",
        rb"[#$%&*+/<=>@\[\\\]^_`{|}~]",
        rb"[\x80-\xff]",
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = [
        sum(word[index] < 128 and not chr(word[index]).isalnum() for word in words)
        for index in (0, -1)
    ]
    counts += [sum(left == right for left, right in itertools.pairwise(words))]
    counts += [len(values) - len(set(values)) for values in (words, trigrams)]
    return [
        *(len(re.findall(pattern, line)) / non_space_bytes for pattern in char_classes),
        *(
            math.log1p(len(words)) / 6,
            math.log1p(non_space_bytes / len(words)) / 3,
            non_space_bytes / len(line),
        ),
        *(count / len(words) for count in counts),
        line[-1] in b""".!?"')""",
    ]


def reference_score(model: QualityModel, text: str | None) -> float:
    """Compute the expected score from per-line features and a single unchunked forward-backward pass."""
    lines = [
        line.strip() for line in (text or "").encode().split(b"\n") if line.strip()
    ]
    scaled = (
        np.array([*map(plain_features, lines)] or [[0] * line_features.NUM_FEATURES])
        - model.mean
    ) / model.deviation
    last_index = len(scaled) - 1
    lengths = [*map(len, lines)] or [1]
    context = [
        [
            *features,
            *scaled[max(i - 1, 0)],
            *scaled[min(i + 1, last_index)],
            1,
            i == 0,
            i == last_index,
        ]
        for i, features in enumerate(scaled)
    ]
    marginals, *_ = forward_backward(
        context @ model.field.weights,
        model.field.transitions,
        np.array([0, last_index + 1]),
    )
    return marginals @ lengths / sum(lengths)


@pytest.mark.parametrize("lines_at_once", [7, 100_000])
def test_scores_match_reference_for_any_chunk_size(model, monkeypatch, lines_at_once):
    monkeypatch.setattr(line_features, "_LINES_AT_ONCE", lines_at_once)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for text, in sample_rows("documents", "text")[:150]),
    ]
    texts += ["\n".join(texts[10:]), None]
    expected = [reference_score(model, text) for text in texts]
    assert model._scores(pa.array(texts)) == pytest.approx(expected, abs=1e-5)


def test_scores_two_million_lines_in_bounded_memory(model):
    tracemalloc.start()
    probabilities, lengths, _ = model.line_scores(pa.array(["a\n" * 2_000_000]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        lengths.sum() == np.isfinite(probabilities).sum() == 2_000_000
        and peak_bytes < 250e6
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, random_spam(random.Random(3))]]
    docs = with_clashing_columns(make_dataframe(spark, rows * 2))
    scored_df = model.score(docs)
    expected = [
        (text, float(model._scores(pa.array([text], pa.string()))[0]))
        for _, text in rows
    ]
    assert scored_df.columns == docs.columns and all(
        0 <= score <= 1 for _, score in expected
    )
    assert_same_rows(scored_df.select("text", "score"), expected * 2)
    assert_same_rows(
        model.keep_good(docs, 0.3).select("text"),
        [(text,) for text, score in expected * 2 if score >= 0.3],
    )
    assert table_to_rows(model.score(docs.limit(0))) == []


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_dataframe(spark, [(1, "one\ntwo"), (2, None)])
    assert_same_rows(
        QualityModel.fit(docs, make_dataframe(spark, [], LABEL_SCHEMA))
        .score(docs)
        .select("score"),
        [(0.5,)] * 2,
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    emissions = rng.normal(0, 2, 12)
    transitions = rng.normal(size=(2, 2))
    offsets = np.array([0, 1, 7, 9, 12])
    marginals = np.zeros(12)
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for start, end in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product((0, 1), repeat=end - start)))
        weights = np.exp(
            paths @ emissions[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals[start:end], log_partition = (
            weights @ paths / weights.sum(),
            log_partition + np.log(weights.sum()),
        )
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
    assert all(
        map(
            np.allclose,
            forward_backward(emissions, transitions, offsets),
            (marginals, transition_counts, log_partition),
        )
    )
