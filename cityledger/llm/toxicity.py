"""Detect toxic passages and use them to score documents.

Each word is scored by its log-odds of appearing in a toxic rather than a clean document. Most words score slightly
negative, so a high-scoring passage is a dense cluster of toxic terms, regardless of the length of the surrounding text.
Clean texts contain such passages by chance, and longer texts reach higher scores. An extreme value distribution fitted
on clean documents determines which passages are significant for a given text length. Their excess surprisal is summed
into the document's evidence, which Platt scaling converts to a probability.

The distribution and the calibration are both fitted on out-of-fold scores. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate
from cityledger.llm.counting import to_list_array
from cityledger.llm.frames import packed, text_bytes, unpack_rows
from cityledger.llm.labelled import LabelledSample
from cityledger.llm.lexicon import (
    FIXED_POINT_SCALE,
    Lexicon,
    LexiconPrior,
    count_document_frequencies,
)
from cityledger.llm.segments import ExtremeValueModel, Segments, find_maximal_segments
from cityledger.llm.shared import SharedBroadcast
from cityledger.llm.texts import (
    LETTER_OR_DIGIT,
    TextBatch,
    WordBatch,
    build_byte_table,
    stretches,
)
from cityledger.storage import ManagedTable

TRAINING_DOCUMENTS = 20_000
LEXICON_TERMS = 50_000
SIGNIFICANCE = 0.1

_NUM_FOLDS = 5
# A document's cell encodes its fold and label as 2 * fold + label.
_CELLS = range(2 * _NUM_FOLDS)
_WORD_BYTES = build_byte_table(LETTER_OR_DIGIT)
_PASSAGES_TYPE = (
    "array<struct<start: long, end: long, log_odds: double, expected: double>>"
)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in stretches(batch["text"]):
            words = WordBatch.of(TextBatch.of(batch["text"][row_slice]), _WORD_BYTES)
            yield count_document_frequencies(
                words, batch["cell"][row_slice].to_numpy(), len(_CELLS)
            )


def _fit_lexicons(
    sample_df: DataFrame, prior: LexiconPrior, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit one lexicon on the full sample, and one per fold with that fold held out."""
    counts_sql = f"array({', '.join(f'coalesce(sum(if(cell = {cell}, documents, 0)), 0)' for cell in _CELLS)})"
    doc_freqs = ManagedTable(
        sample_df.mapInArrow(_count_terms, "term binary, cell long, documents long"),
        totals=counts_sql,
    )
    terms_df = aggregate(
        doc_freqs.frame,
        ["term"],
        counts=counts_sql,
        toxic="sum(documents * (cell % 2))",
        documents="sum(documents)",
    )
    ranked_df = terms_df.filter(f"toxic >= {prior.min_documents}").orderBy(
        F.expr("-toxic / (documents + 1)"), "term"
    )
    table = ranked_df.limit(max_terms).toArrow()
    doc_freqs.discard()
    terms = table["term"].combine_chunks().cast(pa.large_binary())
    totals = np.reshape(doc_freqs.figures["totals"], (_NUM_FOLDS, 2))
    counts = (
        table["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS, 2)
        .transpose(1, 2, 0)
    )
    all_counts = counts.sum(axis=0)
    all_totals = totals.sum(axis=0)
    per_fold = [
        Lexicon.fit(terms, all_counts - counts[fold], all_totals - totals[fold], prior)
        for fold in range(_NUM_FOLDS)
    ]
    return Lexicon.fit(terms, all_counts, all_totals, prior), per_fold


def _score_out_of_fold(
    sample_df: DataFrame, models: Sequence[ToxicityModel]
) -> dict[str, np.ndarray]:
    """Return each document's ``label``, ``words``, ``best`` segment score and ``evidence``, using its fold's model."""
    broadcast_models = SharedBroadcast(sample_df.sparkSession, models)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in stretches(batch["text"])
        ):
            for fold, model in enumerate(broadcast_models.value):
                held_out = chunk.filter(chunk["cell"].to_numpy() // 2 == fold)
                scan = _SegmentScan(model, held_out["text"])
                max_scores = np.zeros(len(held_out))
                np.maximum.at(max_scores, scan.segments.owners, scan.log_odds)
                columns = [
                    held_out["digest"],
                    held_out["cell"].to_numpy() % 2,
                    scan.lengths,
                    max_scores,
                    scan.evidence(),
                ]
                yield pa.record_batch(
                    columns, ["digest", "label", "words", "best", "evidence"]
                )

    table = sample_df.mapInArrow(
        score_partition,
        "digest string, label long, words long, best double, evidence double",
    ).toArrow()
    broadcast_models.release()
    return {
        name: values.to_numpy()
        for name, values in zip(table.column_names, table.sort_by("digest").columns)
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, iterations: int = 50
) -> tuple[float, float]:
    """Fit a logistic curve's non-negative slope and its intercept by Newton's method on smoothed labels (Platt, 1999)."""
    num_toxic = labels.sum()
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (len(labels) - num_toxic + 2)
    )
    baseline_params = np.array([0.0, math.log(targets.mean() / (1 - targets.mean()))])
    features = np.column_stack([scores, np.ones(len(scores))])
    params = baseline_params
    for _ in range(iterations):
        probs = _sigmoid(features @ params)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        params = params + step / max(np.abs(step).max(), 1)
    return tuple((params if params[0] > 0 else baseline_params).tolist())


class _SegmentScan:
    """Maximal-scoring segments of a batch of texts, with each one's surprisal above the significance threshold."""

    def __init__(self, model: ToxicityModel, texts: pa.Array):
        self._texts = TextBatch.of(texts)
        self._words = WordBatch.of(self._texts, _WORD_BYTES)
        self.segments: Segments = find_maximal_segments(
            model.lexicon.scores(self._words), self._words.offsets
        )
        self.lengths, self.log_odds = (
            np.diff(self._words.offsets),
            self.segments.totals / FIXED_POINT_SCALE,
        )
        self._surprise = model.chance.surprise(
            self.log_odds, self.lengths[self.segments.owners]
        )
        self._excess = np.maximum(self._surprise + math.log(model.significance), 0)

    def evidence(self) -> np.ndarray:
        return np.bincount(
            self.segments.owners, self._excess, len(self.lengths)
        ).astype(np.float64)

    def passages(self) -> pa.Array:
        is_significant = self._excess > 0
        text_indices, start_words, end_words, _ = (
            values[is_significant] for values in self.segments
        )
        fields = {
            "start": self._words.starts[start_words]
            - self._texts.offsets[text_indices],
            "end": self._words.ends[end_words - 1] - self._texts.offsets[text_indices],
            "log_odds": self.log_odds[is_significant],
            "expected": np.exp(-self._surprise[is_significant]),
        }
        offsets = np.searchsorted(text_indices, np.arange(len(self.lengths) + 1))
        return to_list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier. A passage is significant if its E-value is below ``significance``.

    The E-value, given by ``chance``, is the expected number of passages scoring at least as high in an equally long
    clean text. ``slope`` and ``intercept`` map ``log1p(evidence)`` to the log-odds that a document is toxic.
    """

    lexicon: Lexicon
    chance: ExtremeValueModel = ExtremeValueModel()
    significance: float = SIGNIFICANCE
    slope: float = 0.0
    intercept: float = -math.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        prior: LexiconPrior = LexiconPrior(),
        significance: float = SIGNIFICANCE,
        max_documents: int = TRAINING_DOCUMENTS,
        max_terms: int = LEXICON_TERMS,
    ) -> ToxicityModel:
        """Learn at most ``max_terms`` terms from a deterministic sample of at most ``max_documents`` labelled documents.

        Labels are 1 for toxic and 0 for clean. Null labels, null ids, and documents or texts with conflicting labels are
        dropped. Rows and texts are deduplicated. Unless both classes are present, every text scores 0.
        """
        raw_sample = LabelledSample(
            docs, labels, id_column, text_column, label_column, max_documents
        )
        deduped_df = aggregate(
            raw_sample.documents,
            ["md5(text) AS digest"],
            text="min(text)",
            labels="collect_set(label)",
        )
        cell_sql = f"2 * pmod(xxhash64(digest), {_NUM_FOLDS}) + labels[0] AS cell"
        sample = ManagedTable(
            deduped_df.filter("size(labels) = 1").selectExpr(
                "digest", "text", cell_sql
            ),
            kinds="size(collect_set(cell % 2))",
        )
        has_both_classes = sample.figures["kinds"] == 2
        model = (
            cls._fitted(sample.frame, prior, significance, max_terms)
            if has_both_classes
            else cls(Lexicon.empty())
        )
        raw_sample.discard()
        sample.discard()
        return model

    @classmethod
    def _fitted(
        cls,
        sample_df: DataFrame,
        prior: LexiconPrior,
        significance: float,
        max_terms: int,
    ) -> ToxicityModel:
        lexicon, fold_lexicons = _fit_lexicons(sample_df, prior, max_terms)
        raw_scores = _score_out_of_fold(sample_df, list(map(cls, fold_lexicons)))
        is_clean = raw_scores["label"] == 0
        null_model = ExtremeValueModel.fit(
            raw_scores["best"][is_clean],
            raw_scores["words"][is_clean],
            prior.min_log_odds,
        )
        model = cls(lexicon, null_model, significance)
        scores = _score_out_of_fold(
            sample_df,
            [replace(model, lexicon=fold_lexicon) for fold_lexicon in fold_lexicons],
        )
        slope, intercept = _fit_platt_scaling(
            np.log1p(scores["evidence"]), scores["label"]
        )
        return replace(model, slope=slope, intercept=intercept)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``score`` and ``passages`` for each text."""
        scan = _SegmentScan(self, texts)
        scores = _sigmoid(self.slope * np.log1p(scan.evidence()) + self.intercept)
        return pa.StructArray.from_arrays(
            [scores, scan.passages()], ["score", "passages"]
        )

    def _verdict_column(self, spark: SparkSession, text_column: str) -> Column:
        broadcast_model = SharedBroadcast(spark, self)

        @F.arrow_udf(f"score double, passages {_PASSAGES_TYPE}")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value.judge(texts[row_slice])
                    for row_slice in stretches(texts)
                ]
            )

        # Mark the UDF nondeterministic so Catalyst does not duplicate it into filters that use its result.
        return toxicity.asNondeterministic()(text_bytes(text_column))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1 and the significant ``passages``, replacing existing columns with those names.

        Each passage has ``start`` and ``end`` UTF-8 byte offsets, its ``log_odds``, and its E-value, ``expected``.
        Both columns depend only on the text, so duplicate rows get identical results. A null or blank text has no
        passages and the minimum score. Texts are never truncated, and empty input returns no rows.
        """
        scored_df = packed(
            docs, verdict=self._verdict_column(docs.sparkSession, text_column)
        )
        return unpack_rows(
            scored_df, score=F.col("verdict.score"), passages=F.col("verdict.passages")
        )

    def keep_clean(
        self, docs: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows that score below ``threshold``, leaving their columns unchanged."""
        return docs.filter(
            self._verdict_column(docs.sparkSession, text_column)["score"] < threshold
        )
