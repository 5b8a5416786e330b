"""Align the tokens of two tokenizers over a corpus, for distillation between models with different vocabularies.

Most A tokens align with the B token that has the same bytes. An identity map detects these, and each task counts them
in a single vocabulary-sized vector. Only links in irregular groups are shuffled, pre-aggregated to counts per pair.

Counts are attached to documents in three ways: that vector and a bounded number of frequent pairs are broadcast, and
the remaining pairs are joined. Only rare pairs reach the join, so it has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate
from cityledger.llm.counting import to_list_array, sum_segments, sum_vectors, tally
from cityledger.llm.frames import column, text_bytes
from cityledger.llm.shared import SharedBroadcast
from cityledger.llm.texts import (
    TextBatch,
    lengths_to_offsets,
    release_memory,
    stretches,
)
from cityledger.llm.token_links import TokenLinks, VocabularyPair
from cityledger.llm.vocabularies import Vocabulary, load_vocabulary
from cityledger.storage import ManagedTable

MAX_FREQUENT_PAIRS = 1 << 21

_LINK_BATCH_BYTES = 1 << 19
_KEYS = ["number", "id"]
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

AlignedBatches = Iterator[tuple[pa.RecordBatch, TokenLinks]]


class _TokenizerPair:
    """Encodes texts with both tokenizers. A text's tokens are kept only if both encodings round-trip exactly."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        tokens = [vocabulary.token_bytes() for vocabulary in (a, b)]
        self._vocabularies = (a, b)
        self._token_bytes = [pa.array(values, pa.large_binary()) for values in tokens]
        self.pair = VocabularyPair.of(*tokens)

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the packed token ids for A, then for B."""
        batch, encoded = TextBatch.of(texts), []
        is_exact = np.diff(batch.offsets) > len(" ")
        for vocabulary, token_bytes in zip(self._vocabularies, self._token_bytes):
            ids, offsets = vocabulary.encode(batch)
            decoded_tokens = TextBatch.of(token_bytes.take(ids))
            decoded_texts = TextBatch(
                decoded_tokens.data, decoded_tokens.offsets[offsets]
            ).to_arrow()
            is_exact &= pc.equal(decoded_texts, batch.to_arrow()).to_numpy(
                zero_copy_only=False
            )
            encoded.append((ids.astype(self.pair.id_type), np.diff(offsets)))
        for ids, lengths in encoded:
            valid_ids = TextBatch(
                ids[np.repeat(is_exact, lengths)].tobytes(),
                lengths_to_offsets(lengths * is_exact) * ids.itemsize,
            )
            yield valid_ids.to_arrow().cast(pa.binary())


@dataclass(frozen=True)
class _KnownCounts:
    """Document counts to broadcast: the identity-pair count and maximum count per A id, plus the frequent pairs."""

    identical: np.ndarray
    highest: np.ndarray
    pairs: np.ndarray
    documents: np.ndarray

    def of_pairs(self, pairs: np.ndarray) -> np.ndarray:
        """Look up the document counts of irregular pairs, returning 0 for pairs that are not frequent."""
        if not len(self.pairs):
            return np.zeros_like(pairs)
        indices = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[indices] == pairs, self.documents[indices], 0)


def _count(aligned: AlignedBatches, pair: VocabularyPair) -> Iterator[pa.RecordBatch]:
    """Count documents per irregular pair, yielding one row per batch.

    A final row, with null ``pairs``, holds the task's vector of identity-pair counts.
    """
    a_size = len(pair.a_lengths)
    b_size = len(pair.b_lengths)
    identity_counts = np.zeros(a_size, np.int64)
    for _, links in aligned:
        identity_keys, irregular_keys = (tally(keys)[0] for keys in links.split())
        identity_counts += np.bincount(identity_keys % a_size, minlength=a_size)
        columns = [
            to_list_array(values, [0, len(values)])
            for values in tally(irregular_keys % (a_size * b_size))
        ]
        yield pa.record_batch(columns, ["pairs", "counts"])
    yield pa.record_batch(
        [
            pa.nulls(1, pa.list_(pa.int64())),
            to_list_array(identity_counts, [0, a_size]),
        ],
        ["pairs", "counts"],
    )


def _compute_alignment_metrics(
    aligned: AlignedBatches, pair: VocabularyPair, counts: SharedBroadcast[_KnownCounts]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's partial metrics from the broadcast counts, and list its rare pairs with their link counts."""
    a_size = len(pair.a_lengths)
    b_size = len(pair.b_lengths)
    known_counts = counts.value
    for keys, links in aligned:
        (identity_keys, identity_links), (irregular_keys, irregular_links) = map(
            tally, links.split()
        )
        text_indices = np.arange(len(keys) + 1)
        pairs = irregular_keys % (a_size * b_size)
        pair_doc_counts = known_counts.of_pairs(pairs)
        n_best = 0
        count_sum = 0
        for text_a_keys, doc_counts, link_counts in (
            (
                identity_keys,
                known_counts.identical[identity_keys % a_size],
                identity_links,
            ),
            (irregular_keys // b_size, pair_doc_counts, irregular_links),
        ):
            offsets = np.searchsorted(text_a_keys, text_indices * a_size)
            n_best += sum_segments(
                link_counts
                * (doc_counts == known_counts.highest[text_a_keys % a_size]),
                offsets,
            )
            count_sum += sum_segments(link_counts * doc_counts, offsets)
        is_rare = pair_doc_counts == 0
        rare_pairs = pa.StructArray.from_arrays(
            [pairs[is_rare], irregular_links[is_rare]], ["pair", "links"]
        )
        rare_pairs = to_list_array(
            rare_pairs,
            np.searchsorted(irregular_keys[is_rare], text_indices * a_size * b_size),
        )
        sizes = map(
            np.diff,
            (links.a.offsets, links.b.offsets, links.groups()[2], links.offsets),
        )
        yield pa.record_batch(
            [*keys.columns, *sizes, n_best, count_sum, rare_pairs],
            [*_KEYS, *_METRIC_COLUMNS, "rare"],
        )


def _list_groups(
    aligned: AlignedBatches, pair: VocabularyPair
) -> Iterator[pa.RecordBatch]:
    for keys, links in aligned:
        *sizes, offsets = links.groups()
        ids = [
            to_list_array(tokens.ids.astype(np.int32), tokens.offsets)
            for tokens in (links.a, links.b)
        ]
        columns = [
            *keys.columns,
            *ids,
            *(to_list_array(side.astype(np.int32), offsets) for side in sizes),
        ]
        yield pa.record_batch(columns, [*_KEYS, "a_ids", "b_ids", "a_sizes", "b_sizes"])


def _decode_groups(
    aligned: AlignedBatches, pair: VocabularyPair
) -> Iterator[pa.RecordBatch]:
    id_strings = pair.spellings()
    for keys, links in aligned:
        yield keys.append_column("groups", links.spelled(id_strings))


class TokenAlignment:
    """A corpus encoded once by two tokenizers loaded from local files, and stored as token ids.

    Each text is encoded with one leading space and no special tokens. Two tokens are *linked* if their byte ranges
    overlap, and token boundaries shared by both tokenizers split the tokens into *groups*. The *count* of an id pair
    is its document frequency: the number of documents in which the two ids are linked.

    Results have one row per row of ``docs``, with its id and a unique ``number`` to use as a join key; other columns
    are ignored. Duplicate rows and rows with a null id are treated as ordinary documents. A text has no tokens if it
    is null or empty, or if it does not round-trip exactly through both tokenizers. Texts are never truncated, and
    empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        a_file: str,
        b_file: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._spark = docs.sparkSession
        self._id_column = id_column
        tokenizers = _TokenizerPair(load_vocabulary(a_file), load_vocabulary(b_file))
        self._pair, broadcast = tokenizers.pair, SharedBroadcast(
            self._spark, tokenizers
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in stretches(batch["text"]):
                    packed_ids = list(broadcast.value.encode(batch["text"][rows]))
                    release_memory()
                    yield pa.record_batch(
                        [batch["id"][rows], *packed_ids], ["id", "a_ids", "b_ids"]
                    )

        prefixed_text = F.concat(F.lit(b" "), text_bytes(text_column))
        texts_df = docs.select(
            column(id_column).alias("id"), prefixed_text.alias("text")
        )
        self._id_type = texts_df.schema["id"].dataType.simpleString()
        encoded_df = texts_df.mapInArrow(
            encode, f"id {self._id_type}, a_ids binary, b_ids binary"
        )
        self._tokens = ManagedTable(
            encoded_df.selectExpr("monotonically_increasing_id() AS number", "*")
        ).frame
        broadcast.release()

    def _map(
        self,
        kernel: Callable[[AlignedBatches, VocabularyPair], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        pair = self._pair

        def align_batches(batches: Iterator[pa.RecordBatch]) -> AlignedBatches:
            for batch in batches:
                for rows in stretches(batch["a_ids"], _LINK_BATCH_BYTES):
                    a, b = (
                        pair.unpack(batch[side][rows]) for side in ("a_ids", "b_ids")
                    )
                    yield batch[rows].select(_KEYS), TokenLinks(a, b, pair)

        return self._tokens.mapInArrow(
            lambda batches: kernel(align_batches(batches), pair), schema
        )

    def _per_document(self, kernel: Callable, schema: str) -> DataFrame:
        return self._map(kernel, f"number long, id {self._id_type}, {schema}")

    def groups(self) -> DataFrame:
        """Return each document's token ids (``a_ids``, ``b_ids``) and tokens per group (``a_sizes``, ``b_sizes``)."""
        schema = (
            "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
        )
        return self._per_document(_list_groups, schema).withColumnRenamed(
            "id", self._id_column
        )

    def spelled_groups(self) -> DataFrame:
        """Format ``groups`` as strings: ``1,2|7;3|8,9`` aligns A ids 1 and 2 with B id 7, then 3 with 8 and 9."""
        return self._per_document(_decode_groups, "groups string").withColumnRenamed(
            "id", self._id_column
        )

    @cached_property
    def _counts(self) -> tuple[np.ndarray, DataFrame]:
        """The identity-pair count per A id, and a DataFrame with the ``documents`` count of every other ``pair``."""
        partial_counts = ManagedTable(
            self._map(_count, "pairs array<long>, counts array<long>")
        )
        identity_counts = sum_vectors(
            partial_counts.frame.filter("pairs IS NULL"), len(self._pair.a_lengths)
        )
        irregular_df = partial_counts.frame.selectExpr(
            "inline(arrays_zip(pairs, counts))"
        )
        totals_df = aggregate(irregular_df, ["pairs AS pair"], documents="sum(counts)")
        pairs_df = ManagedTable(
            totals_df.selectExpr(
                "*", f"int(pair div {len(self._pair.b_lengths)}) AS a_id"
            )
        ).frame
        partial_counts.discard()
        return identity_counts, pairs_df

    def pair_counts(self) -> DataFrame:
        """Return ``a_id``, ``b_id`` and the ``documents`` count for every linked id pair in the corpus."""
        identity_counts, pairs_df = self._counts
        a_ids = np.flatnonzero(identity_counts).astype(np.int32)
        identity_pairs = pa.table(
            {
                "a_id": a_ids,
                "b_id": self._pair.identity[a_ids],
                "documents": identity_counts[a_ids],
            }
        )
        irregular_df = pairs_df.selectExpr(
            "a_id", f"int(pair % {len(self._pair.b_lengths)}) AS b_id", "documents"
        )
        return irregular_df.union(self._spark.createDataFrame(identity_pairs))

    def _least_frequent(self, max_frequent_pairs: int) -> int:
        """Return the smallest power-of-two count threshold that at most ``max_frequent_pairs`` pairs meet."""
        histogram = aggregate(
            self._counts[1], ["length(bin(documents)) AS digits"], pairs="count(*)"
        ).collect()
        for bit_length, num_pairs in sorted(histogram, reverse=True):
            max_frequent_pairs -= num_pairs
            if max_frequent_pairs < 0:
                return 2**bit_length
        return 1

    def _known_counts(self, threshold: int) -> _KnownCounts:
        identity_counts, pairs_df = self._counts
        irregular_max = aggregate(
            pairs_df, ["a_id"], documents="max(documents)"
        ).toArrow()
        max_counts = identity_counts.copy()
        np.maximum.at(
            max_counts,
            irregular_max["a_id"].to_numpy(),
            irregular_max["documents"].to_numpy(),
        )
        frequent = (
            pairs_df.filter(f"documents >= {threshold}")
            .select("pair", "documents")
            .toArrow()
            .sort_by("pair")
        )
        return _KnownCounts(
            identity_counts,
            max_counts,
            frequent["pair"].to_numpy(),
            frequent["documents"].to_numpy(),
        )

    def link_statistics(
        self, max_frequent_pairs: int = MAX_FREQUENT_PAIRS
    ) -> DataFrame:
        """Compute alignment metrics for each document.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and links. ``n_best`` is the number of
        links whose count is the maximum for their A id, including ties. ``count_sum`` sums the counts of all links.

        ``max_frequent_pairs`` limits the broadcast size and does not affect the results.
        """
        threshold = self._least_frequent(max_frequent_pairs)
        known_counts = self._known_counts(threshold)
        schema = (
            ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
            + ", rare array<struct<pair: long, links: long>>"
        )
        metrics_df = self._per_document(
            partial(
                _compute_alignment_metrics,
                counts=SharedBroadcast(self._spark, known_counts),
            ),
            schema,
        )
        if threshold > 1:
            metrics_df = self._with_rare_pairs(
                ManagedTable(metrics_df).frame, known_counts.highest, threshold
            )
        return metrics_df.drop("rare").withColumnRenamed("id", self._id_column)

    def _with_rare_pairs(
        self, metrics_df: DataFrame, max_counts: np.ndarray, threshold: int
    ) -> DataFrame:
        max_counts_df = self._spark.createDataFrame(
            pa.table({"a_id": np.arange(len(max_counts)), "highest": max_counts})
        )
        rare_pairs_df = (
            self._counts[1]
            .filter(f"documents < {threshold}")
            .join(F.broadcast(max_counts_df), "a_id")
        )
        joined_df = metrics_df.selectExpr(*_KEYS, "inline(rare)").join(
            rare_pairs_df, "pair"
        )
        metric_exprs = [
            "if(documents = highest, links, 0) AS n_best",
            "links * documents AS count_sum",
        ]
        combined_df = metrics_df.drop("rare").unionByName(
            joined_df.selectExpr(*_KEYS, *metric_exprs), allowMissingColumns=True
        )
        return aggregate(
            combined_df, _KEYS, **{name: f"sum({name})" for name in _METRIC_COLUMNS}
        )
