"""Test that sharding is a reproducible pseudorandom permutation computed without Python UDFs."""

import math
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from cityledger.llm import jobs
from cityledger.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)


def test_job_produces_balanced_shards_without_python_udfs(spark, capsys):
    result = jobs.document_shards(spark, sample_folder())
    texts = {
        doc_id: text.encode()
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    assert_same_rows(
        result.select("slot", "shard"),
        [divmod(position, 8) for position in range(len(texts))],
    )
    result.explain()
    plan = capsys.readouterr().out
    assert not [
        keyword for keyword in ("Python", "Arrow", "SinglePartition") if keyword in plan
    ]


def feistel_position(index: int, size: int) -> int:
    """Apply the Feistel permutation with seed 0 in pure Python. Spark seeds each argument's hash with the previous hash."""

    def round_hash(round_number: int, value: int) -> int:
        digest = 42
        for packed in (
            struct.pack("<q", 0),
            struct.pack("<i", round_number),
            struct.pack("<q", value),
        ):
            digest = xxhash.xxh64_intdigest(packed, digest)
        return digest - 2**64 * (digest >> 63)

    width = math.ceil(math.sqrt(size))
    y, x = divmod(index, width)
    for round_number in range(1, 9, 2):
        x = (x + round_hash(round_number, y)) % width
        y = (y + round_hash(round_number + 1, x)) % math.ceil(size / width)
    return (
        y * width + x if y * width + x < size else feistel_position(y * width + x, size)
    )


def test_shards_and_slots_match_python_reference(spark):
    doc_ids = sorted(doc_id for doc_id, in sample_rows("documents", "doc_id"))
    expected = [
        (doc_id, *divmod(feistel_position(index, len(doc_ids)), jobs.SHARDS))
        for index, doc_id in enumerate(doc_ids)
    ]
    assert_same_rows(
        jobs.document_shards(spark, sample_folder()).select("doc_id", "slot", "shard"),
        expected,
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 7, 10, 17, 26, 101, 1024, 9901])
def test_permutation_is_bijective(spark, size):
    permutation_exprs = [
        FeistelPermutation(size, seed).of(spark, "id") for seed in range(3)
    ]
    for column in spark.range(size).selectExpr(*permutation_exprs).toArrow().columns:
        assert sorted(column.to_pylist()) == list(range(size))


def test_permutation_decorrelates_neighbours_and_depends_on_seed(spark):
    permutation_exprs = (
        FeistelPermutation(20_000, seed).of(spark, "id") for seed in (0, 1)
    )
    permuted_df = spark.range(20_000).selectExpr("id", *permutation_exprs)
    ids, first, second = (column.to_numpy() for column in permuted_df.toArrow().columns)
    baselines = (ids, second, np.roll(first, 1))
    assert all(abs(np.corrcoef(first, baseline)[0, 1]) < 0.03 for baseline in baselines)


def test_edge_case_shard_assignment_is_independent_of_partitioning(any_spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "same")] * 30,
        (3, "tie"),
        (4, "long " * 300_000),
    ]
    input_dfs = (
        make_dataframe(any_spark, rows, partitions=partitions) for partitions in (1, 5)
    )
    sharded_dfs = [assign_shards(with_clashing_columns(df), 4) for df in input_dfs]
    first, second = (
        table_to_rows(df.select("doc_id", "text", "number", "slot", "shard"))
        for df in sharded_dfs
    )
    assert_same_rows(first, second)
    assert_same_rows([row[:3] for row in first], [(*row, "mine") for row in rows])
    assert sorted(row[3:] for row in first) == [
        divmod(position, 4) for position in range(len(rows))
    ]
    assert table_to_rows(assign_shards(make_dataframe(any_spark, []), 4)) == []


def test_shard_files_are_sorted_by_slot(large_spark, tmp_path):
    write_shards(
        make_dataframe(large_spark, [(doc_id, "text") for doc_id in range(100)]),
        f"{tmp_path}/shards",
        3,
    )
    for shard, size in enumerate((34, 33, 33)):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
