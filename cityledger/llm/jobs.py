"""Jobs that run each operator on a data directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger import storage
from cityledger.llm.decontamination import find_contamination
from cityledger.llm.embedding_dedup import cluster_embeddings
from cityledger.llm.extraction import extract_main_text
from cityledger.llm.fixity import (
    BASELINE_FILE,
    audit_against_baseline,
    audit_replicas,
    write_baseline,
)
from cityledger.llm.importance import (
    HashedNgramFeatures,
    ResamplingConfig,
    rank_by_importance,
)
from cityledger.llm.line_dedup import remove_repeated_lines
from cityledger.llm.mixing import MixConfig, plan_mix
from cityledger.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from cityledger.llm.quality import QualityModel
from cityledger.llm.sharding import assign_shards
from cityledger.llm.token_alignment import TokenAlignment
from cityledger.llm.token_output import read_token_store, write_token_store
from cityledger.llm.toxicity import ToxicityModel
from cityledger.sources.datasets import DataDir, locate

QUALITY_THRESHOLD = 0.3
SOURCE_MIX = MixConfig(weights=(3, 1, 2), total=1.5, max_repeats=2)
SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
OTHER_TOKENIZER_FILE = "piece_bpe_32k.model"
END_ID = 0
RESAMPLING = ResamplingConfig(
    HashedNgramFeatures(max_words=1, buckets=10_000),
    percent=10,
    min_words=20,
    seed=2024,
)
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    return spark.read.parquet(locate(spark, data_dir, name, [".parquet"]))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: DataDir
) -> QualityModel:
    return QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def write_tokens_and_digest(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to ``out_dir``/tokens, read them back, and return each document's offset, length and checksum."""
    tokens_dir = f"{storage.output_folder(docs.sparkSession, out_dir)}/tokens"
    write_token_store(
        docs, tokens_dir, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_ID
    )
    stored = read_token_store(docs.sparkSession, tokens_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster documents that share at least 85% of their three-word shingles, and pick one to keep per cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def benchmark_contamination(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_main_text(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_lines"
    )


def replica_audit(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Report corrupt, missing or inconsistent data across the replicas of a WARC archive, one replica per folder."""
    return audit_replicas(spark, {folder: folder for folder in folders})


def archive_changes(
    spark: SparkSession, folders: Sequence[str], out_dir: str | None = None
) -> DataFrame:
    """Report corrupt, missing or new data in a single WARC archive relative to a baseline.

    The first run writes the baseline to ``out_dir``.
    """
    (archive_dir,), baseline_dir = folders, storage.output_folder(spark, out_dir)
    if not storage.exists(spark, f"{baseline_dir}/{BASELINE_FILE}"):
        write_baseline(spark, archive_dir, baseline_dir)
    return audit_against_baseline(spark, archive_dir, baseline_dir)


def deduplicated_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Remove spans of at least three lines or fifty words that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr("*", "bigint(size(removed_lines)) AS n_removed_lines")


def near_duplicate_embeddings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95, and pick one to keep per cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def source_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_quality_model(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def document_shards(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle.

    Shards are balanced by row count, as recorded in the ``law`` column.
    """
    doc_stats = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    return assign_shards(doc_stats, SHARDS).selectExpr(
        *doc_stats.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def token_files(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, and return each document's offset, length and checksum in the token files."""
    return write_tokens_and_digest(read_table(spark, data_dir, "documents"), out_dir)


def tokenizer_alignment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Align two tokenizations of each document, and report how frequent its alignment links are in the corpus."""
    tokenizer_paths = map(tokenizer_path, (TOKENIZER_FILE, OTHER_TOKENIZER_FILE))
    alignment = TokenAlignment(
        read_table(spark, data_dir, "documents"), *tokenizer_paths
    )
    digests = alignment.spelled_groups().selectExpr(
        "number", "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )
    return (
        alignment.link_statistics().join(digests.hint("merge"), "number").drop("number")
    )


def benchmark_importance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each document's importance weight with the benchmark as the target, and its rank in a 10% sample."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_by_importance(docs, benchmark, RESAMPLING).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def toxicity_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    ).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    n_passages = F.size("passages").alias("n_passages")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        n_passages,
    )


JOBS = (
    near_duplicate_documents,
    benchmark_contamination,
    page_main_text,
    replica_audit,
    archive_changes,
    deduplicated_lines,
    near_duplicate_embeddings,
    source_mix,
    quality_scores,
    document_shards,
    token_files,
    tokenizer_alignment,
    benchmark_importance,
    toxicity_scores,
)
