"""Stage-by-stage tests of the corpus pipeline on synthetic clean, low-quality, duplicate and contaminated documents."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cityledger import storage
from tests.comparing import table_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_prose,
    make_arrow_table,
    with_clashing_columns,
)

SOURCED_DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
CLEAN = range(100)
JUNK = range(100, 130)
COPIES = range(130, 140)
LEAKS = range(140, 145)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    texts, benchmark_items = [random_prose(rng, 8) for _ in CLEAN], [
        random_prose(rng, 2) for _ in LEAKS
    ]
    texts += [random_prose(rng).upper().replace(" ", "!!! $$$ ") for _ in JUNK]
    texts += [texts[doc_id % 2] + " More." * (doc_id % 3) for doc_id in COPIES]
    texts += [f"{random_prose(rng)} {item}" for item in benchmark_items]
    tables = {
        "documents": make_arrow_table(
            [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)],
            SOURCED_DOCUMENT_SCHEMA,
        ),
        "labels": pa.table(
            {"doc_id": [*CLEAN, *JUNK], "quality": [1] * len(CLEAN) + [0] * len(JUNK)}
        ),
        "benchmark": pa.table(
            {"item_id": range(len(benchmark_items)), "text": benchmark_items}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def stage_results(spark, docs_df, input_dir: str) -> list[list]:
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = storage.materialize(stage(spark, docs_df, input_dir))
        ids_by_stage.append(
            [doc_id for doc_id, in table_to_rows(docs_df.select("doc_id"))]
        )
    return ids_by_stage


def test_each_stage_removes_exactly_the_expected_documents(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    filtered_ids, deduped_ids, decontaminated_ids, mixed_ids, encoded_ids = (
        stage_results(spark, docs_df, folder)
    )
    assert (sorted(filtered_ids), sorted(deduped_ids), sorted(decontaminated_ids)) == (
        [*CLEAN, *COPIES, *LEAKS],
        [*CLEAN, *LEAKS],
        [*CLEAN],
    )
    assert set(Counter(mixed_ids).values()) == {1, 2} and len(
        mixed_ids
    ) == pytest.approx(150, abs=4)
    assert sorted(encoded_ids) == sorted(mixed_ids)
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    ) == sorted(mixed_ids)
    assert (tmp_path / "tokens/manifest").exists()
    reading_order = pq.read_table(tmp_path / "tokens/reading_order")[
        "doc_id"
    ].to_pylist()
    assert (
        sorted(reading_order) == sorted(mixed_ids)
        and sum(
            doc_id == next_id
            for doc_id, next_id in zip(reading_order, reading_order[1:])
        )
        < 5
    )


def test_all_stages_handle_edge_case_rows_and_clashing_columns(spark, folder):
    rng = random.Random(2)
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, random_prose(rng), "a"),
        *[(500, random_prose(rng), "a")] * 2,
        (501, random_prose(rng, 10_000), "b"),
    ]
    _, deduped_ids, *_, encoded_ids = stage_results(
        spark,
        with_clashing_columns(make_dataframe(spark, rows, SOURCED_DOCUMENT_SCHEMA)),
        folder,
    )
    assert deduped_ids.count(500) == 1 and {None, 500, 501} <= set(encoded_ids)


def test_all_stages_handle_empty_input(spark, folder):
    assert (
        stage_results(spark, make_dataframe(spark, [], SOURCED_DOCUMENT_SCHEMA), folder)
        == [[]] * 5
    )
