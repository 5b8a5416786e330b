"""Write a corpus as token ids for training, and read it back.

A token store is a directory of files in the ``token_file`` format, plus a Parquet ``manifest`` table that lists them in
order. The manifest is written last and readers use only the files it lists, so failed or retried tasks cannot add data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cityledger import storage
from cityledger.llm.encoding import Encoder
from cityledger.llm.frames import column, text_bytes
from cityledger.llm.shared import SharedBroadcast
from cityledger.llm.texts import TextBatch, release_memory, stretches
from cityledger.llm.token_file import TokenFileLayout, TokenFileReader, TokenFileWriter
from cityledger.sources.binary_files import created, open_for_reading

TOKENS_PER_FILE = 1 << 27

_DOCUMENTS_PER_FILE = 1 << 20
_ENCODE_BATCH_BYTES = 1 << 22
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"


def write_token_store(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_ids: int = TokenFileLayout.chunk_ids,
    plane_bits: int = TokenFileLayout.plane_bits,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and write to a new ``output_dir`` in ascending integer document id order.

    Returns the manifest: ``file``, ``start`` (the token count of all preceding files), ``n_tokens`` and ``n_documents``.
    ``tokenizer_file`` is a local file in the ``tokenizers`` format and is only needed on the driver.

    A null text is treated as empty and encodes to just ``eos_id``. Null ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored. Texts are shuffled once, before tokenization.
    Texts are never truncated or split across files. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if storage.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir, tokenizer_json = storage.qualified_path(spark, output_dir), Path(
        tokenizer_file
    ).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = TokenFileLayout(2 if max_token_id < 2**16 else 4, chunk_ids, plane_bits)
    encoder = SharedBroadcast(spark, Encoder(tokenizer_json))

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row_slice in stretches(batch["text"], _ENCODE_BATCH_BYTES):
                ids, offsets = encoder.value.encode(batch["text"][row_slice])
                release_memory()
                yield batch["id"][row_slice].to_pylist(), np.diff(
                    offsets
                ) + 1, np.insert(ids, offsets[1:], eos_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode_batches(batches)
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}.tokens"
            with created(f"{output_dir}/{file_name}") as file:
                writer = TokenFileWriter(file, layout)
                for encoded_batch in chain([first_batch], encoded_batches):
                    writer.append(*encoded_batch)
                    if (
                        writer.tokens >= file_tokens
                        or writer.documents >= _DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_tokens": [writer.tokens],
                    "n_documents": [writer.documents],
                }
            )

    texts_df = docs.select(
        column(id_column).cast("long").alias("id"),
        text_bytes(text_column).alias("text"),
    )
    # Salt with the source partition id so that even a huge group of identical rows can span several range partitions.
    keyed_df = texts_df.selectExpr(
        "*", "xxhash64(text) AS content", "spark_partition_id() AS origin"
    )
    sorted_df = keyed_df.repartitionByRange(
        "id", "content", "origin"
    ).sortWithinPartitions("id", "content")
    files_df = sorted_df.select("id", "text").mapInArrow(
        write_partition, "file string, n_tokens long, n_documents long"
    )
    # This unpartitioned window processes only one row per file.
    start_sql = "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    manifest_df = files_df.selectExpr("file", start_sql, "n_tokens", "n_documents")
    return storage.store(manifest_df, f"{output_dir}/manifest").frame


def read_token_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, including EOS.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, regardless of the id width on disk.
    """
    input_dir = storage.qualified_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_for_reading(f"{input_dir}/{entry['file']}") as file:
                reader = TokenFileReader(file)
                for doc_slice, ids in reader.stretches():
                    offsets = reader.offsets[doc_slice.start : doc_slice.stop + 1]
                    columns = {
                        "doc_id": pa.array(reader.documents[doc_slice], pa.int64()),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": TextBatch(
                            ids.tobytes(), (offsets - offsets[0]) * ids.itemsize
                        )
                        .to_arrow()
                        .cast(pa.binary()),
                    }
                    yield pa.record_batch(columns)

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return files_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
