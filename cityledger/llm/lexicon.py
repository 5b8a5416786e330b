"""Log-odds of words between two document classes, with an informative Dirichlet prior (Monroe et al., 2008).

A *term* is a word or a prefix stem shared by the forms of a longer word. No single stem length suits all words and
languages, so several are used. Terms are counted once per document, so heavy repetition in a single text cannot make
a word look discriminative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cityledger.llm.counting import tally
from cityledger.llm.texts import WordBatch, owners

# Scores are fixed-point integers (thousandths), so a text's sum does not depend on the preceding texts.
FIXED_POINT_SCALE = 1000

_STEM_BYTE_LENGTHS = range(4, 9)
_TERMS_PER_WORD = 1 + len(_STEM_BYTE_LENGTHS)
_MAX_TERM_BYTES = 48


@dataclass(frozen=True)
class LexiconPrior:
    """Prior and term selection thresholds.

    Each term gets ``weight`` pseudo-documents, split between the classes in proportion to their total term counts.
    A term is selected if it occurs in at least ``min_documents`` class 1 documents, its log-odds reach
    ``min_log_odds``, and a likelihood ratio test gives a z-score of at least ``min_z``.
    """

    weight: float = 1.0
    min_documents: int = 3
    min_log_odds: float = 2.0
    min_z: float = 3.0


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return the words, followed by their stems suffixed with ``*``. Overlong words and missing stems are null."""
    lengths, (wildcard, separator, null) = pc.binary_length(words), pa.array(
        [b"*", b"", None], pa.large_binary()
    )
    terms = [pc.if_else(pc.less_equal(lengths, _MAX_TERM_BYTES), words, null)]
    for stem_length in _STEM_BYTE_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.binary_slice(words, 0, stem_length), wildcard, separator
        )
        terms.append(pc.if_else(pc.greater(lengths, stem_length), stems, null))
    return pa.concat_arrays(terms)


def count_document_frequencies(
    words: WordBatch, cells: np.ndarray, n_cells: int
) -> pa.RecordBatch:
    """Count the ``documents`` containing each ``term``, grouped by ``cell``. ``cells`` maps each text to its cell."""
    encoded = words.values.dictionary_encode()
    terms = _extract_terms(encoded.dictionary).dictionary_encode()
    vocab_term_ids = terms.indices.fill_null(-1).to_numpy().reshape(_TERMS_PER_WORD, -1)
    word_term_ids = vocab_term_ids[:, encoded.indices.to_numpy()].astype(np.int64)
    term_ids, text_indices = np.divmod(
        tally((word_term_ids * len(cells) + owners(words.offsets))[word_term_ids >= 0])[
            0
        ],
        len(cells),
    )
    keys, doc_counts = tally(term_ids * n_cells + cells[text_indices])
    columns = [
        terms.dictionary.take(keys // n_cells).cast(pa.binary()),
        keys % n_cells,
        doc_counts,
    ]
    return pa.record_batch(columns, ["term", "cell", "documents"])


@dataclass(frozen=True)
class Lexicon:
    """The ``terms`` that predict class 1 and their ``log_odds``. ``other`` is the negative score of all other words."""

    terms: pa.Array
    log_odds: np.ndarray
    other: int

    @classmethod
    def empty(cls) -> Lexicon:
        return cls(pa.array([], pa.large_binary()), np.empty(0, np.int64), -1)

    @classmethod
    def fit(
        cls,
        terms: pa.Array,
        counts: np.ndarray,
        totals: np.ndarray,
        prior: LexiconPrior,
    ) -> Lexicon:
        """Fit a lexicon from ``counts``, a class-by-term matrix, and ``totals``, the total term count per class."""
        if not totals.all():
            return cls.empty()
        proportions = (totals / totals.sum())[:, None]
        rates = (counts + prior.weight * proportions) / proportions
        log_odds = np.log(rates[1] / rates[0])
        expected = np.maximum(counts.sum(axis=0), 1) * proportions
        deviance = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
        selected = (
            (counts[1] >= prior.min_documents)
            & (log_odds >= prior.min_log_odds)
            & (deviance >= prior.min_z**2)
        )
        other_rates = (
            totals - counts[:, selected].sum(axis=1) + prior.weight * proportions[:, 0]
        ) / proportions[:, 0]
        other_score = min(
            round(FIXED_POINT_SCALE * np.log(other_rates[1] / other_rates[0])), -1
        )
        return cls(
            terms.filter(selected),
            np.ceil(FIXED_POINT_SCALE * log_odds[selected]).astype(np.int64),
            other_score,
        )

    def scores(self, words: WordBatch) -> np.ndarray:
        """Score each word as the maximum log-odds over the word and its stems."""
        encoded = words.values.dictionary_encode()
        term_ids = (
            pc.index_in(_extract_terms(encoded.dictionary), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        term_scores = np.append(self.log_odds, self.other)[term_ids].reshape(
            _TERMS_PER_WORD, -1
        )
        return term_scores.max(axis=0)[encoded.indices.to_numpy()]
