"""Test that token files round-trip the exact IDs the tokenizer library produces for whole texts."""

import io
import itertools
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from cityledger.llm import jobs
from cityledger.llm.encoding import Encoder
from cityledger.llm.token_file import TokenFileLayout, TokenFileReader, TokenFileWriter
from cityledger.llm.token_output import read_token_store, write_token_store
from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_prose,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)


def tokenizer_file(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    texts: list[str | None], tokenizer_name: str = jobs.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def stored(rows: list[tuple]) -> list[tuple]:
    """Return the expected (doc_id, offset, token count, token bytes) per document. Rows must already be sorted."""
    token_arrays = [
        np.array([*ids, 0], "<u4") for ids in encode_texts([text for _, text in rows])
    ]
    offsets = itertools.accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, token_arrays)
    ]


def test_job_matches_reference_on_sample(spark):
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in stored(sorted(sample_rows("documents", "doc_id", "text")))
    ]
    assert_same_rows(jobs.token_files(spark, sample_folder()), expected)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_across_small_chunks_and_files(
    large_spark, tmp_path, plane_bits
):
    rows = [
        (None, "first"),
        (-5, random_prose(random.Random(1), 12_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(77, "again")] * 40,
    ]
    docs = with_clashing_columns(make_dataframe(large_spark, rows[::-1]))
    store_dir = f"{tmp_path}/tokens"
    manifest = write_token_store(
        docs,
        store_dir,
        tokenizer_file(),
        0,
        chunk_ids=999,
        plane_bits=plane_bits,
        file_tokens=9,
    )
    assert manifest.count() > 3
    assert_same_rows(read_token_store(large_spark, store_dir), stored(rows))
    with pytest.raises(FileExistsError):
        write_token_store(docs, store_dir, tokenizer_file(), 0)


def test_empty_input_produces_empty_store(spark):
    assert table_to_rows(jobs.write_tokens_and_digest(make_dataframe(spark, []))) == []


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(2)
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u0085",
        "\x1f",
        "\x00",
        "a",
        "The",
        "é",
        "à",
    ]
    fragments += ["1", "中", "😀", "'s", "'", ".", ",", "|", "!", "…", "<|endoftext|>"]
    batches = (
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(800)]
        for _ in range(3)
    )
    for texts in [[None, ""], *batches]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == encode_texts(texts, name)


@pytest.mark.parametrize(
    "layout",
    [
        TokenFileLayout(4, 100, 8),
        TokenFileLayout(4, 37, 1),
        TokenFileLayout(2, 1000, 1),
    ],
    ids=str,
)
def test_reader_supports_range_reads_and_detects_corruption(layout):
    ids = (
        np.random.default_rng(1)
        .integers(0, 256**layout.id_bytes, 1000)
        .astype(np.uint32)
    )
    buffer = io.BytesIO()
    writer = TokenFileWriter(buffer, layout)
    writer.append([7, None], np.array([400, 600]), ids)
    writer.finish()
    reader = TokenFileReader(buffer)
    assert reader.documents == [7, None]
    for start, end in ((0, 1000), (99, 101), (500, 500), (999, 1000), (3, 700)):
        assert np.array_equal(reader.ids(start, end), ids[start:end])

    data = buffer.getvalue()
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(io.BytesIO(data[:-1]))
    with pytest.raises(zstandard.ZstdError):
        TokenFileReader(io.BytesIO(data[:18] + bytes([data[18] ^ 1]) + data[19:])).ids(
            0, 1
        )
