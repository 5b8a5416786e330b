"""Test toxicity scoring on held-out labels and injected passages, and segment search against a recursive reference."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cityledger.llm import jobs
from cityledger.llm.lexicon import Lexicon, LexiconPrior
from cityledger.llm.segments import ExtremeValueModel, find_maximal_segments
from cityledger.llm.toxicity import ToxicityModel
from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sample_folder,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])
# Synthetic words used in place of real insults.
INSULTS = ["grobnik", "snarfle", "zut", "blörgish"]


def random_text(rng: random.Random, num_words: int, num_insults: int = 0) -> str:
    tokens = words(rng, num_words, 400)
    for index in rng.sample(range(num_words), num_insults):
        tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def training() -> tuple[list[tuple], list[tuple]]:
    """Return training documents and labels: 10% are toxic, and some clean documents contain a single insult."""
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, 150, 4 if doc_id % 10 == 0 else doc_id % 47 == 0))
        for doc_id in range(600)
    ]
    return rows, [(doc_id, int(doc_id % 10 == 0)) for doc_id, _ in rows]


@pytest.fixture(scope="module")
def model(spark, training) -> ToxicityModel:
    rows, labels = training
    return ToxicityModel.fit(
        make_dataframe(spark, rows), make_dataframe(spark, labels, LABEL_SCHEMA)
    )


def test_classifies_held_out_documents(spark):
    data_dir = sample_folder("sf0.1")
    scored_df = jobs.toxicity_scores(spark, data_dir)
    rows = table_to_rows(
        scored_df.join(
            jobs.read_table(spark, data_dir, "labels").select("doc_id", "toxic"),
            "doc_id",
            "left",
        )
    )
    assert len(rows) == jobs.read_table(spark, data_dir, "documents").count()
    for doc_id, held_out, score, predicted, *_ in rows:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    recall, false_positive_rate = (
        np.mean([row[3] for row in rows if row[1] and row[-1] == label])
        for label in (1, 0)
    )
    assert recall > 0.9 and false_positive_rate < 0.01


def test_finds_all_toxic_passages_in_long_text_and_ignores_isolated_insults(
    spark, model
):
    rng = random.Random(2)
    toxic_passages = [
        "Zut w1 GROBNIK, w2 snarfle zut",
        "blörgishness w3 zut zut snarfles",
    ]
    text = " é ".join(
        [
            random_text(rng, 60_000),
            toxic_passages[0],
            random_text(rng, 60_000, 1),
            toxic_passages[1],
            random_text(rng, 10),
        ]
    )
    toxic_text = " ".join([random_text(rng, 120_000), *toxic_passages, *toxic_passages])
    docs = make_dataframe(
        spark,
        [(1, text), (2, random_text(rng, 120_000, 3)), (3, toxic_text)],
        partitions=1,
    )
    mixed, clean, toxic = model.score(docs).orderBy("doc_id").collect()
    assert [
        text.encode()[passage.start : passage.end].decode()
        for passage in mixed.passages
    ] == toxic_passages
    assert (
        clean.passages == []
        and clean.score < mixed.score < toxic.score
        and clean.score < 0.1
        and toxic.score > 0.9
    )
    assert table_to_rows(
        model.keep_clean(docs.filter("doc_id > 1"), 0.5).select("doc_id")
    ) == [(2,)]


def test_detects_unseen_inflections_of_short_and_long_stems(spark):
    rng = random.Random(3)

    def make_inflected_text(stem: str) -> str:
        inflections = (
            stem + "".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(4)
        )
        return " ".join([random_text(rng, 80), *inflections])

    # Synthetic stems. The long toxic stem shares a prefix with a benign one, and inflections rarely repeat.
    stem_labels = {"zork": 1, "flibbero": 1, "flibbeta": 0}
    doc_stems = [list(stem_labels)[min(doc_id % 30, 2)] for doc_id in range(300)]
    docs = make_dataframe(
        spark,
        [(doc_id, make_inflected_text(stem)) for doc_id, stem in enumerate(doc_stems)],
    )
    fitted_model = ToxicityModel.fit(
        docs,
        make_dataframe(
            spark,
            [(doc_id, stem_labels[stem]) for doc_id, stem in enumerate(doc_stems)],
            LABEL_SCHEMA,
        ),
    )
    scores = (
        fitted_model.judge(pa.array(map(make_inflected_text, doc_stems)))
        .field("score")
        .to_pylist()
    )
    assert [score >= 0.5 for score in scores] == [
        stem_labels[stem] for stem in doc_stems
    ]


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "zut " * 50_000,
        "x" * 100_000,
        "zut snarfle",
        "zut snarfle",
    ]
    docs = with_clashing_columns(
        make_dataframe(spark, [(None, text) for text in texts])
    )
    expected = [
        (text, model.judge(pa.array([text], pa.string()))[0]["score"].as_py(), "mine")
        for text in texts
    ]
    assert_same_rows(model.score(docs).select("text", "score", "label"), expected)
    assert [score > 0.5 for _, score, _ in expected] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True, False, True, True]
    assert table_to_rows(model.score(docs.limit(0))) == []


def test_fit_ignores_duplicates_and_invalid_labels(large_spark, training, model):
    rows, labels = training
    rows = [
        *rows,
        *rows[:50],
        *((1000 + i, rows[0][1]) for i in range(300)),
        (None, "a"),
        (2000, "b"),
        (2001, "c"),
    ]
    labels = [
        *labels,
        *((1000 + i, 1) for i in range(300)),
        (None, 1),
        (2000, None),
        (2001, 0),
        (2001, 1),
    ]
    docs = with_clashing_columns(make_dataframe(large_spark, rows, partitions=7))
    refitted = ToxicityModel.fit(
        docs, make_dataframe(large_spark, labels, LABEL_SCHEMA)
    )
    assert (refitted.chance, refitted.slope, refitted.lexicon.terms) == (
        model.chance,
        model.slope,
        model.lexicon.terms,
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(0, 0), (1, 1)]])
def test_insufficient_labels_produce_constant_scores(spark, labels):
    docs = make_dataframe(spark, [(0, None), (1, "zut")])
    scores = table_to_rows(
        ToxicityModel.fit(docs, make_dataframe(spark, labels, LABEL_SCHEMA))
        .score(docs)
        .select("score")
    )
    assert_same_rows(scores, [(0.5 if len(labels) == 2 else 0.0,)] * 2)


def test_log_odds_are_smoothed_by_prior():
    terms = pa.array([b"telling", b"common", b"rare"], pa.large_binary())
    lexicon = Lexicon.fit(
        terms,
        np.array([[1, 900, 0], [20, 100, 1]]),
        np.array([9000, 1000]),
        LexiconPrior(weight=2),
    )
    assert lexicon.terms.to_pylist() == [b"telling"]
    assert lexicon.log_odds[0] == math.ceil(
        1000 * math.log((20.2 / 1000) / (2.8 / 9000))
    )
    assert lexicon.other == round(1000 * math.log((980.2 / 1000) / (9000.8 / 9000)))


def test_maximal_segments_match_recursive_reference():
    def find_reference_segments(scores: list[int], lo: int, hi: int) -> list[tuple]:
        spans = [
            (start, end) for start in range(lo, hi) for end in range(start + 1, hi + 1)
        ]
        start, end = max(
            spans,
            key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
            default=(0, 0),
        )
        if (total := sum(scores[start:end])) <= 0:
            return []
        return [
            *find_reference_segments(scores, lo, start),
            (start, end, total),
            *find_reference_segments(scores, end, hi),
        ]

    rng = np.random.default_rng(1)
    offsets = np.concatenate([[0], np.cumsum(rng.integers(0, 25, 400))])
    scores = rng.integers(-4, 4, offsets[-1])
    sequences = enumerate(zip(offsets, offsets[1:]))
    expected = [
        (sequence_id, *segment)
        for sequence_id, bounds in sequences
        for segment in find_reference_segments(scores.tolist(), *bounds)
    ]
    assert list(zip(*find_maximal_segments(scores, offsets))) == expected


def test_extreme_value_fit_recovers_gumbel_parameters():
    rng = np.random.default_rng(1)
    lengths = rng.integers(50, 5000, 20_000)
    maxima = (rng.gumbel(size=len(lengths)) + np.log(0.002 * lengths)) / 1.3
    fitted_model = ExtremeValueModel.fit(
        np.where(maxima < 2, 0, maxima), lengths, floor=2
    )
    assert fitted_model.decay == pytest.approx(
        1.3, rel=0.05
    ) and fitted_model.rate == pytest.approx(0.002, rel=0.15)
