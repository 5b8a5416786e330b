"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Sketch every document, and keep one representative of each distinct shingle set.
2. Assign documents to LSH buckets by hashing bands of sketch registers.
3. Within each bucket, select candidates using the joint likelihood estimate of their similarity.
4. Verify candidates on their full shingle sets, and cluster the matches into connected components.

Steps 3 and 4 never materialize all pairs in a group; see ``linking``. The texts for step 4 are read from the corpus
once. Documents that only share a template can fill a very large bucket without matching. Both steps split such a group
by its members' rarest shingles, which loses no matches; see ``prefix_filter``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate
from cityledger.kernels.arrays import concat_ranges
from cityledger.llm import setsketch
from cityledger.llm.frames import (
    column,
    deduplicate_by_key,
    packed,
    text_bytes,
    unpack_rows,
)
from cityledger.llm.linking import (
    RegroupFn,
    Test,
    deduplicate_groups,
    find_components_in_groups,
)
from cityledger.llm.prefix_filter import group_by_prefix
from cityledger.llm.texts import (
    NON_SPACE,
    TextBatch,
    WordBatch,
    build_byte_table,
    lengths_to_offsets,
    owners,
    stretches,
)
from cityledger.operators.lookup import Lookup
from cityledger.storage import ManagedTable

_WORD_BYTES = build_byte_table(NON_SPACE)
# Fixed overhead added to each document's byte length, so that tiles of tiny documents are also bounded.
_DOCUMENT_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and block sizes for near-duplicate detection.

    ``threshold`` is the minimum Jaccard similarity between sets of shingles of ``shingle_words`` consecutive words.
    For a pair exactly at the threshold, LSH banding and the sketch estimate each have a false negative probability of
    at most ``miss``. Block sizes bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_width: int = 6
    miss: float = 1e-6
    sketches_per_block: int = 2048
    text_bytes_per_block: int = 3_000_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def bands(self) -> int:
        return setsketch.compute_num_bands(self.threshold, self.band_width, self.miss)

    @property
    def registers(self) -> int:
        return self.bands * self.band_width


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, along with per-text offsets."""
    words = WordBatch.of(TextBatch.of(texts), _WORD_BYTES)
    word_hashes = words.hashes()
    text_indices = owners(words.offsets)
    positions = np.arange(len(word_hashes))
    words_left = words.offsets[text_indices + 1] - positions
    shingles = setsketch.mix64(word_hashes)
    for step in range(1, width):
        extended = setsketch.mix64(shingles[:-step] + word_hashes[step:])
        np.copyto(shingles[:-step], extended, where=words_left[:-step] > step)
    is_valid = (words_left >= width) | (positions == words.offsets[text_indices])
    shingles = shingles[is_valid]
    text_indices = text_indices[is_valid]

    text_range = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(text_indices, text_range).tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first], np.searchsorted(text_indices[is_first], text_range)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in stretches(batch["text"]):
            shingles, offsets = compute_shingle_sets(
                batch["text"][chunk], similarity.shingle_words
            )
            registers = setsketch.build_sketches(
                shingles, offsets, similarity.registers
            )
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            columns = [
                batch["id"][chunk],
                np.diff(offsets),
                digests,
                [row.tobytes() for row in registers],
            ]
            yield pa.record_batch(columns, ["id", "size", "digest", "registers"])


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in stretches(batch["text"]):
            shingles, offsets = compute_shingle_sets(batch["text"][chunk], width)
            shingle_sets = pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            )
            yield pa.record_batch(
                [batch["id"][chunk], np.diff(offsets), shingle_sets],
                ["id", "size", "elements"],
            )


def _make_sketch_predicates(
    batch: pa.RecordBatch, tiles: list[slice], similarity: SimilarityConfig
) -> Iterator[Test]:
    min_estimate = setsketch.compute_estimate_lower_bound(
        similarity.threshold, similarity.registers, similarity.miss
    )

    def is_likely_match(
        registers: np.ndarray, sizes: np.ndarray, member: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            setsketch.estimate_jaccard(
                registers[member],
                sizes[member],
                registers[candidates],
                sizes[candidates],
            )
            >= min_estimate
        )

    registers = np.frombuffer(TextBatch.of(batch["registers"]).data, "<u2").reshape(
        len(batch), -1
    )
    sizes = batch["size"].to_numpy()
    return (partial(is_likely_match, registers[tile], sizes[tile]) for tile in tiles)


def _make_jaccard_predicate(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Test:
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    offsets = lengths_to_offsets(sizes)
    in_member = np.zeros(len(vocabulary), bool)

    def is_match(member: int, candidates: np.ndarray) -> np.ndarray:
        member_shingle_ids = shingle_ids[offsets[member] : offsets[member + 1]]
        in_member[member_shingle_ids] = True
        is_shared = in_member[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_member[member_shingle_ids] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return (
            overlap * threshold.denominator
            >= (sizes[member] + sizes[candidates] - overlap) * threshold.numerator
        )

    return is_match


def _make_jaccard_predicates(
    batch: pa.RecordBatch, tiles: list[slice], similarity: SimilarityConfig
) -> Iterator[Test]:
    shingle_sets = [
        compute_shingle_sets(batch["text"][chunk], similarity.shingle_words)
        for chunk in stretches(batch["text"])
    ]
    shingles = np.concatenate([hashes for hashes, _ in shingle_sets])
    sizes = np.concatenate([np.diff(offsets) for _, offsets in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    threshold = similarity.ratio
    return (
        _make_jaccard_predicate(
            shingles[offsets[tile.start] : offsets[tile.stop]], sizes[tile], threshold
        )
        for tile in tiles
    )


def _assign_lsh_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> ManagedTable:
    band_bytes = 2 * similarity.band_width
    band_hashes = (
        f"xxhash64({band}, substring(registers, {1 + band * band_bytes}, {band_bytes}))"
        for band in range(similarity.bands)
    )
    return deduplicate_groups(
        sketches.selectExpr("id", f"explode(array({', '.join(band_hashes)})) AS group")
    )


def _find_candidate_groups(
    members: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    regroup: RegroupFn | None = None,
) -> Lookup:
    """Return ``id`` and ``group`` for the members connected to another member by estimated similarity."""
    make_predicates = partial(_make_sketch_predicates, similarity=similarity)
    components = find_components_in_groups(
        members, sketches, make_predicates, similarity.sketches_per_block, regroup
    )
    return Lookup(components.selectExpr("id", "component AS group"))


def _split_large_groups(
    members: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> ManagedTable:
    """Split large groups by prefix filtering, then by estimated similarity. Each member gets at most one group."""
    member_lookup = Lookup(members)
    shingle_fn = partial(_shingle_batches, width=similarity.shingle_words)
    shingle_sets = member_lookup.attach(texts, ["id"], "semi").mapInArrow(
        shingle_fn, "id long, size long, elements array<long>"
    )
    prefix_groups = group_by_prefix(shingle_sets, similarity.ratio)
    candidate_groups = _find_candidate_groups(prefix_groups.frame, sketches, similarity)
    regrouped = ManagedTable(candidate_groups.join(member_lookup.frame, ["id"]))
    for table in (member_lookup, prefix_groups, candidate_groups):
        table.discard()
    return regrouped


def _find_duplicate_components(
    documents: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    buckets = _assign_lsh_buckets(sketches, similarity)
    regroup = partial(_split_large_groups, sketches=sketches, similarity=similarity)
    candidate_groups = _find_candidate_groups(
        buckets.frame, sketches, similarity, partial(regroup, texts=documents)
    )
    weight_sql = f"octet_length(text) + {_DOCUMENT_WEIGHT}L AS weight"
    candidate_docs = ManagedTable(
        candidate_groups.attach(documents, ["id"]).selectExpr(
            "group", "id", weight_sql, "text"
        )
    )
    members = candidate_docs.frame.drop("text")
    texts = candidate_docs.frame.select("id", "text")
    make_predicates = partial(_make_jaccard_predicates, similarity=similarity)
    components = find_components_in_groups(
        members,
        texts,
        make_predicates,
        similarity.text_bytes_per_block,
        partial(regroup, texts=texts),
    )
    for table in (buckets, candidate_groups, candidate_docs):
        table.discard()
    return components


def _prepare_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    packed_docs = packed(
        docs, id=column(id_column).cast("long"), text=text_bytes(text_column)
    )
    return deduplicate_by_key(packed_docs, ["id"], "text")


def _assign_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    documents = documents.select("id", "text")
    schema = "id long, size long, digest binary, registers binary"
    sketches = ManagedTable(
        documents.mapInArrow(partial(_sketch_batches, similarity=similarity), schema)
    )
    masked_sketches = sketches.frame.withColumn(
        "digest", F.expr("if(size > 0 AND id IS NOT NULL, digest, NULL)")
    )
    digest_groups = aggregate(
        masked_sketches.filter("digest IS NOT NULL"),
        ["digest"],
        first="min(id)",
        copies="count(*)",
    )
    duplicate_digests = Lookup(digest_groups.filter("copies > 1").drop("copies"))
    with_representative = duplicate_digests.attach(
        masked_sketches, ["digest"], "left"
    ).withColumn("first", F.coalesce("first", "id"))

    representatives = with_representative.filter(
        "digest IS NOT NULL AND id = first"
    ).select("id", "size", "registers")
    components = Lookup(
        _find_duplicate_components(
            documents, representatives, similarity
        ).withColumnRenamed("id", "first")
    )
    clusters = ManagedTable(
        components.join(with_representative, ["first"], "left").selectExpr(
            "id", "size AS n_shingles", "coalesce(component, first) AS component_id"
        )
    )
    for table in (sketches, duplicate_digests, components):
        table.discard()
    return clusters.frame.selectExpr("*", "id <=> component_id AS kept")


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle width forms one
    shingle. ``component_id`` is the minimum id in the cluster, and the document with that id is marked ``kept``.

    Null or blank texts match nothing. Rows with a null id also match nothing and are kept with a null ``component_id``.
    Rows that share an id are deduplicated, keeping the text that sorts first. Other columns are ignored. Texts are
    never truncated, and empty input returns no rows.
    """
    return _assign_clusters(
        _prepare_documents(docs, id_column, text_column), similarity
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` marks as ``kept``, with all their columns."""
    documents = _prepare_documents(docs, id_column, text_column)
    duplicate_ids = Lookup(
        _assign_clusters(documents, similarity).filter("NOT kept").select("id")
    )
    return unpack_rows(duplicate_ids.attach(documents.drop("text"), ["id"], "anti"))
