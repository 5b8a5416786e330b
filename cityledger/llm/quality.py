"""Score document quality with a conditional random field (CRF) over lines.

The CRF labels each line good or bad from its own features and its neighbours' features and labels. A document's score
is the expected fraction of its length that is good. Scoring requires no shuffle.

Labels are document-level, so each training line inherits its document's label. Some training documents are
concatenated into one chain, so that the CRF sees quality transitions between adjacent lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityledger.llm.crf import LinearChainCRF
from cityledger.llm.frames import packed, text_bytes, unpack_rows
from cityledger.llm.labelled import LabelledSample
from cityledger.llm.line_features import (
    NUM_FEATURES,
    get_adjacent_indices,
    add_context_features,
    extract_line_features,
    reduce_line_features,
)
from cityledger.llm.texts import TextBatch, lengths_to_offsets, stretches
from cityledger.storage import ManagedTable

TRAINING_DOCUMENTS = 8_000
TRAINING_LINES = 100_000

_CONCAT_MODULUS = 3
_CHAIN_LINES = 128


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in stretches(batch["text"]):
            lines = extract_line_features(TextBatch.of(batch["text"][chunk]))
            features = TextBatch(
                lines.features.tobytes(),
                lines.offsets * NUM_FEATURES * lines.features.itemsize,
            )
            with_line_counts = (
                batch[chunk]
                .drop_columns("text")
                .append_column("lines", pa.array(np.diff(lines.offsets)))
            )
            yield with_line_counts.append_column(
                "features", features.to_arrow().cast(pa.binary())
            )


def _collect_training_sample(
    labelled_sample: LabelledSample, max_lines: int
) -> pa.Table:
    """Collect ``label``, ``lines`` and ``features`` for whole documents in rank order, up to ``max_lines`` in total."""
    schema = "id long, rank long, label int, lines long, features binary"
    feature_table = ManagedTable(
        labelled_sample.documents.mapInArrow(_extract_batch_features, schema)
    )
    line_counts = (
        feature_table.frame.filter(f"lines <= {max_lines}")
        .select("rank", "lines")
        .toArrow()
        .sort_by("rank")
    )
    selected_ranks = line_counts["rank"].to_numpy()[
        np.cumsum(line_counts["lines"].to_numpy()) <= max_lines
    ]
    sample = feature_table.frame.filter(
        f"lines <= {max_lines} AND rank <= {selected_ranks[-1]}L"
        if len(selected_ranks)
        else "false"
    )
    table = sample.toArrow().sort_by("rank")
    labelled_sample.discard()
    feature_table.discard()
    return table


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean and standard deviation used to standardize line features."""

    field: LinearChainCRF
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        max_documents: int = TRAINING_DOCUMENTS,
        max_lines: int = TRAINING_LINES,
    ) -> QualityModel:
        """Fit on a deterministic sample of at most ``max_documents`` labelled documents and ``max_lines`` lines.

        A label is 1 for good and 0 for bad. Null labels, null ids and documents with conflicting labels are excluded,
        and duplicate rows count once. If there are no usable labels, every text scores 0.5.
        """
        labelled_sample = LabelledSample(
            docs, labels, id_column, text_column, label_column, max_documents
        )
        sample = _collect_training_sample(labelled_sample, max_lines)
        features = np.frombuffer(
            b"".join(sample["features"].to_pylist()), np.float32
        ).reshape(-1, NUM_FEATURES)
        return cls.from_lines(
            features, sample["label"].to_numpy(), sample["lines"].to_numpy()
        )

    @classmethod
    def from_lines(
        cls, features: np.ndarray, labels: np.ndarray, line_counts: np.ndarray
    ) -> QualityModel:
        """Fit on per-line ``features``, given per-document ``labels`` and ``line_counts``."""
        line_labels = np.repeat(labels.astype(np.int64), line_counts)
        offsets = lengths_to_offsets(line_counts)
        mean, std = (
            (features.mean(axis=0), features.std(axis=0) + 0.01)
            if len(line_labels)
            else (0.0, 1.0)
        )
        chain_starts = np.delete(offsets, np.s_[1::_CONCAT_MODULUS])
        chain_offsets = np.unique(
            np.concatenate(
                [
                    chain_starts,
                    np.arange(0, len(line_labels), _CHAIN_LINES),
                    offsets[-1:],
                ]
            )
        )
        return cls(
            LinearChainCRF.fit(
                add_context_features((features - mean) / std, offsets),
                line_labels,
                chain_offsets,
            ),
            mean,
            std,
        )

    def line_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's probability of being good, the line lengths, and the line offsets of each text."""
        weights = self.field.feature_weights
        # Immediately reduce each line's features to its score contributions to itself, the next line and the previous line.
        context_weights = weights[:-1].reshape(-1, NUM_FEATURES).T
        lines = reduce_line_features(
            TextBatch.of(texts),
            lambda features: ((features - self.mean) / self.deviation)
            @ context_weights,
        )
        (own_scores, prev_scores, next_scores), (prev_indices, next_indices) = (
            lines.features.T,
            get_adjacent_indices(lines.offsets),
        )
        scores = (
            own_scores
            + prev_scores[prev_indices]
            + next_scores[next_indices]
            + weights[-1]
        )
        return self.field.marginals(scores, lines.offsets), lines.lengths, lines.offsets

    def _scores(self, texts: pa.Array) -> np.ndarray:
        probabilities, lengths, offsets = self.line_scores(texts)
        return np.minimum(
            np.add.reduceat(probabilities * lengths, offsets[:-1])
            / np.add.reduceat(lengths, offsets[:-1]),
            1,
        )

    def _score_column(self, text_column: str) -> Column:
        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._scores(texts[chunk]) for chunk in stretches(texts)]
                )
            )

        # Mark the UDF nondeterministic so Catalyst does not duplicate it into filters that use its result.
        return quality_score.asNondeterministic()(text_bytes(text_column))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace a ``score`` column with a value from 0 to 1 that depends only on the text.

        A null or blank text is scored as one empty line. Texts are never truncated, and only a few numbers per line
        are held in memory. Duplicate rows get the same score, and empty input returns no rows.
        """
        return unpack_rows(
            packed(docs, score=self._score_column(text_column)), score=F.col("score")
        )

    def keep_good(
        self, docs: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._score_column(text_column) >= threshold)
