"""Test embedding clustering against the full cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cityledger.llm import embedding_dedup, expected, jobs
from cityledger.llm.embedding_dedup import CellIndex, cluster_embeddings
from tests import brute_force
from tests.comparing import assert_same_rows, assert_same_table, table_to_rows
from tests.llm.corpus import (
    make_dataframe,
    run_reference_query,
    make_arrow_table,
    with_clashing_columns,
)

VECTOR_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
)
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 64,
    [None] * 64,
    [float("nan")] * 64,
    [float("inf")] + [1.0] * 63,
]


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def turned(rng: np.random.Generator, vectors: np.ndarray, cosine: float) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_job_matches_reference_query_on_edge_case_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    base = l2_normalise(rng.normal(size=(30, 64)))
    similar_vectors = [
        base,
        base[:5],
        base[:5] * 1e30,
        turned(rng, base, 0.9501),
        turned(rng, base, 0.9499),
    ]
    vectors = [
        *np.concatenate(similar_vectors).tolist(),
        *INVALID_EMBEDDINGS * 2,
        [1.0, 2.0],
        [2.0, 4.1],
        [1.0, 2.0, 0.0],
    ]
    pq.write_table(
        make_arrow_table(list(enumerate(vectors)), VECTOR_SCHEMA),
        tmp_path / "embeddings.parquet",
    )
    result_df = jobs.near_duplicate_embeddings(spark, str(tmp_path))
    assert_same_table(
        result_df,
        run_reference_query(expected.NEAR_DUPLICATE_EMBEDDINGS, str(tmp_path)),
    )


def test_keeps_dense_cluster_connected_and_counts_each_edge_once(any_spark):
    rng = np.random.default_rng(2)
    base = l2_normalise(rng.normal(size=(300, 16)))
    dense_cluster = turned(rng, np.repeat(base[:1], 150, axis=0), 0.975)
    vectors = np.concatenate(
        [base, dense_cluster, dense_cluster[:20], turned(rng, base[:50], 0.999)]
    ).astype(np.float32)
    adjacency = (
        l2_normalise(vectors.astype(float)) @ l2_normalise(vectors.astype(float)).T
        >= 0.95
    )
    component_ids = {
        vec_id: members[0]
        for vec_id, members in brute_force.components(
            np.argwhere(adjacency).tolist()
        ).items()
    }
    expected_rows = [
        (
            vec_id,
            int(row.sum()) - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id, row in enumerate(adjacency)
    ]
    embeddings_df = make_dataframe(
        any_spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    assert_same_rows(
        cluster_embeddings(
            embeddings_df, index=CellIndex(sample_per_cell=8, block_rows=32)
        ),
        expected_rows,
    )


@pytest.mark.parametrize(
    ("index", "recall"),
    [(CellIndex(), 0.99), (CellIndex(sample_values=1 << 17, split_rows=500), 0.98)],
)
def test_recall_at_threshold_with_one_or_two_partitioning_levels(spark, index, recall):
    rng = np.random.default_rng(3)
    base = l2_normalise(rng.normal(size=(10_000, 64)))
    vectors = np.concatenate([base, turned(rng, base, 0.9501)])
    clusters_df = cluster_embeddings(
        make_dataframe(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA),
        index=index,
    )
    assert clusters_df.filter(
        "n_links > 1 OR component_id != vec_id % 10000 AND NOT kept"
    ).isEmpty()
    assert clusters_df.filter("NOT kept").count() >= recall * len(base)


def test_handles_duplicate_rows_null_ids_column_collisions_and_no_valid_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0]), (None, [1.0, 0.0])]
    embeddings_df = with_clashing_columns(make_dataframe(spark, rows, VECTOR_SCHEMA))
    assert_same_rows(
        cluster_embeddings(embeddings_df),
        [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)],
    )
    assert table_to_rows(
        cluster_embeddings(make_dataframe(spark, [(1, None)], VECTOR_SCHEMA))
    ) == [(1, 0, 1, True)]
    assert table_to_rows(cluster_embeddings(embeddings_df.limit(0))) == []


@pytest.mark.parametrize(("dimensions", "least_cuts"), [(4, 2), (64, 1)])
def test_exact_index_matches_full_similarity_matrix(
    spark, monkeypatch, dimensions, least_cuts
):
    rng = np.random.default_rng(5)
    original_cut = embedding_dedup._cut
    cut_calls = []
    monkeypatch.setattr(
        embedding_dedup,
        "_cut",
        lambda *args: cut_calls.append(1) or original_cut(*args),
    )
    base = l2_normalise(rng.normal(size=(1000, dimensions)))
    vectors = np.concatenate([base, turned(rng, base, 0.9901)]).astype(np.float32)
    adjacency = (
        l2_normalise(vectors.astype(float)) @ l2_normalise(vectors.astype(float)).T
        >= 0.99
    )
    index = CellIndex(sample_per_cell=64, split_rows=150, exact=True)
    clusters_df = cluster_embeddings(
        make_dataframe(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA),
        0.99,
        index,
    )
    assert_same_rows(
        clusters_df.select("vec_id", "n_links"),
        list(enumerate((adjacency.sum(axis=1) - 1).tolist())),
    )
    assert len(cut_calls) >= least_cuts
