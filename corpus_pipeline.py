"""Pipeline from raw documents to token files: filter by quality, deduplicate, decontaminate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory with the labels and benchmark items. All stages except the last preserve the columns of ``docs``, including
extra columns of any name. No stage truncates text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityledger import cli, storage
from cityledger.llm import jobs
from cityledger.llm.decontamination import decontaminate
from cityledger.llm.mixing import mix_sources
from cityledger.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from cityledger.llm.sharding import write_shards


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents accepted by the quality classifier.

    Null, blank and very long texts are scored like any other, and duplicate rows are kept or dropped together. Extra
    columns pass through, and empty input produces empty output.
    """
    return jobs.fit_quality_model(spark, docs, sf_dir).keep_good(
        docs, jobs.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity over the full text).

    Texts without words and rows without an id are always kept. Among rows that share an id, the one with the minimum
    text is kept. Extra columns pass through, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share any ten-word n-gram with a benchmark item.

    The entire document is dropped regardless of length, because the text around a leaked question often contains its
    answer. Null texts are kept, and duplicate rows are kept or dropped together. Extra columns pass through, and empty
    input produces empty output.
    """
    return decontaminate(
        docs, jobs.read_table(spark, sf_dir, "benchmark"), max_coverage=0
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the target source mix. Each appears zero, one or two times.

    Null is treated as its own source, and duplicate rows are sampled independently. Extra columns pass through, and
    empty input produces empty output.
    """
    return mix_sources(docs, jobs.SOURCE_MIX)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token files and return the offset, length and checksum of every row, including duplicates.

    The files are sorted by id, so copies of an upsampled document are adjacent. A trainer should therefore read the
    documents in the shuffled, sharded order given by ``tokens/reading_order``.

    A null text is encoded as just the end token, and long texts are not truncated. Extra columns are ignored, and empty
    input produces no files.
    """
    output_dir = storage.output_folder(spark, out_dir)
    token_index_df = storage.materialize(jobs.write_tokens_and_digest(docs, output_dir))
    write_shards(
        token_index_df.drop("ids_crc32"),
        f"{output_dir}/tokens/reading_order",
        jobs.SHARDS,
        order=["start"],
    )
    return token_index_df


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage.

    Token files are written to ``out_dir``/tokens or, by default, to a scratch directory deleted on application exit.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_kwargs = {"out_dir": out_dir} if stage is encode_tokens else {}
        stage_table = storage.ManagedTable(stage(spark, docs, sf_dir, **stage_kwargs))
        if previous_table:
            previous_table.discard()
        docs = stage_table.frame
        previous_table = stage_table
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
