"""Select documents that resemble a target corpus using importance resampling (Xie et al., NeurIPS 2023).

Word n-grams are hashed into buckets. A bucket's *log ratio* compares its relative frequency in the target with that in
the corpus, and a document's *weight* is the sum of its features' log ratios. Adding Gumbel noise and taking the top
scores samples without replacement in proportion to importance.

Log ratios are fixed-point integers (thousandths), so weights are exact and independent of summation order. Tasks
accumulate dense bucket-count vectors and compute weights on bit planes. No text is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.llm.bit_slices import SignedBitPlanes
from cityledger.llm.counting import to_list_array, sum_vectors
from cityledger.llm.frames import (
    column,
    deduplicate_by_key,
    packed,
    text_bytes,
    unpack_rows,
)
from cityledger.llm.texts import (
    LETTER_OR_DIGIT,
    TextBatch,
    WordBatch,
    build_byte_table,
    owners,
    stretches,
)
from cityledger.operators.lookup import Lookup
from cityledger.operators.ordering import with_row_number
from cityledger.storage import ManagedTable

_FIXED_POINT_SCALE = 1000
_WORD_BYTES = build_byte_table(LETTER_OR_DIGIT)
# The quantile sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


def _compute_crc32(values: pa.Array) -> np.ndarray:
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))[
        encoded.indices.to_numpy()
    ]


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of 1 to ``max_words`` words, joined by spaces and hashed into buckets with CRC-32.

    Words are sequences of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and bucket of each n-gram, and the word count of each text."""
        words = WordBatch.of(TextBatch.of(texts), _WORD_BYTES)
        word_to_text = owners(words.offsets)
        ngrams = words.values
        space = pa.scalar(b" ", pa.large_binary())
        text_indices = [word_to_text]
        hashes = [_compute_crc32(ngrams)]
        for shift in range(1, min(self.max_words, len(word_to_text))):
            ngrams = pc.binary_join_element_wise(
                ngrams[:-1], words.values[shift:], space
            )
            in_same_text = word_to_text[shift:] == word_to_text[:-shift]
            text_indices.append(word_to_text[shift:][in_same_text])
            hashes.append(_compute_crc32(ngrams)[in_same_text])
        return (
            np.concatenate(text_indices),
            np.concatenate(hashes) % self.buckets,
            np.diff(words.offsets),
        )

    def counts(self, docs: DataFrame, text_column: str = "text") -> np.ndarray:
        """Count the n-grams in each bucket across all documents."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for chunk in stretches(batch["text"]):
                    counts += np.bincount(
                        self.of(batch["text"][chunk])[1], minlength=self.buckets
                    )
            yield pa.record_batch(
                [to_list_array(counts, [0, self.buckets])], ["counts"]
            )

        texts = docs.select(text_bytes(text_column).alias("text"))
        return sum_vectors(
            texts.mapInArrow(count_partition, "counts array<long>"), self.buckets
        )


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounding the count down."""

    features: HashedNgramFeatures = HashedNgramFeatures()
    percent: float = 10
    min_words: int = 20
    seed: int = 0


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log frequency ratio, add-one smoothed, in thousandths rounded down."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    return np.floor(
        _FIXED_POINT_SCALE
        * np.log(
            (target_counts + 1) * corpus_total / ((corpus_counts + 1) * target_total)
        )
    ).astype(np.int64)


def _compute_importance_weights(
    texts: DataFrame, log_ratios: SignedBitPlanes, features: HashedNgramFeatures
) -> DataFrame:
    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in stretches(batch["text"]):
                text_indices, buckets, n_words = features.of(batch["text"][chunk])
                sums = np.bincount(
                    text_indices, minlength=len(n_words)
                ), log_ratios.dot_counts(text_indices, buckets, len(n_words))
                yield pa.record_batch(
                    [batch["id"][chunk], n_words, *sums],
                    ["id", "n_words", "n_features", "weight"],
                )

    return texts.mapInArrow(
        compute_weights, "id long, n_words long, n_features long, weight long"
    )


def _gumbel_noise(seed: int) -> str:
    """Return a SQL expression for Gumbel noise in thousandths, determined only by the seed and the id."""
    uniform = f"(bigint(conv(left(sha2(concat('{int(seed)}:', id), 256), 8), 16, 10)) + 0.5D) / {2**32}D"
    return f"floor(-{_FIXED_POINT_SCALE} * ln(-ln({uniform})))"


def _rank_top_percent(df: DataFrame, is_eligible: str, percent: float) -> DataFrame:
    """Rank the top ``percent`` of eligible rows by score.

    An approximate quantile gives a safe lower bound on their scores, so rows below it are not sorted.
    """
    quantile = max(1 - percent / 100 - 2 / _SKETCH_ACCURACY, 0)
    scored = ManagedTable(df, eligible=f"count_if({is_eligible})")
    cutoff = scored.frame.filter(is_eligible).selectExpr(
        f"percentile_approx(score, {quantile}D, {_SKETCH_ACCURACY})"
    )
    is_candidate = (
        f"coalesce({is_eligible} AND score >= {cutoff.first()[0] or 0}L, false)"
    )
    numbered, _ = with_row_number(
        scored.frame.filter(is_candidate), "rank", ["-score", "id", "n_features"]
    )
    sample_size = scored.figures["eligible"] * Fraction(str(percent)) // 100
    ranked = numbered.withColumn(
        "rank", F.expr(f"if(rank <= {sample_size}L, rank, NULL)")
    )
    return ranked.unionByName(
        scored.frame.filter(f"NOT {is_candidate}"), allowMissingColumns=True
    )


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of each row.

    Sampled rows are ranked from 1 by descending score, with ties broken by ascending id; other rows have a null rank.
    The result depends on the data and the seed, not on row order or partitioning.

    A null text has no words and weight 0, and long texts are never truncated. Duplicate rows are counted and sampled
    separately. A row with a null id contributes to the corpus counts, but has no score and is never sampled. An empty
    target is treated as a uniform distribution over buckets, and an empty corpus returns no rows. Other columns are
    ignored.
    """
    if not 0 <= config.percent <= 100:
        raise ValueError("between 0 and 100 percent can be drawn")
    features = config.features
    log_ratios = compute_bucket_log_ratios(
        features.counts(docs, text_column), features.counts(target, target_column)
    )
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        text_bytes(text_column).alias("text"),
    )
    weighted = _compute_importance_weights(
        texts, SignedBitPlanes.of(log_ratios), features
    )
    scored = weighted.selectExpr("*", f"weight + {_gumbel_noise(config.seed)} AS score")
    ranked = _rank_top_percent(
        scored, f"n_words >= {config.min_words} AND id IS NOT NULL", config.percent
    )
    return ranked.withColumnRenamed("id", id_column)


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, with all their columns plus ``rank``.

    An existing ``rank`` column is overwritten. Rows are first deduplicated by id, keeping the text that sorts first.
    """
    rows = packed(docs, id=column(id_column).cast("long"), text=text_bytes(text_column))
    unique_docs = deduplicate_by_key(rows, ["id"], "text")
    ranks = rank_by_importance(unique_docs, target, config, "id", "text", target_column)
    sampled = Lookup(ranks.filter("rank IS NOT NULL").select("id", "rank"))
    return unpack_rows(
        sampled.attach(unique_docs.drop("text"), ["id"]), rank=F.col("rank")
    )
