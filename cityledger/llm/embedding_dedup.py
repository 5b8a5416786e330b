"""Cluster near-duplicate embeddings by cosine similarity.

Spherical k-means partitions the vectors into cells. Each vector is assigned to its few nearest cells, so similar
vectors on opposite sides of a cell boundary are still compared. Oversized cells are split recursively, so the number
of cells grows with the data while each k-means fit uses only a bounded sample.

Within a cell, similarities are computed by block matrix multiplication; a cell too dense to split just produces more
blocks, spread over more tasks. Each block product emits per-vector edge counts and a spanning forest instead of all
matching pairs. Identical vectors are deduplicated before comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate
from cityledger.kernels.graphs import label_connected_components
from cityledger.llm.frames import column, deduplicate_by_key
from cityledger.llm.spherical_kmeans import (
    cells_in_reach,
    cells_to_join,
    fit_centres,
    normalize_rows,
)
from cityledger.llm.tiles import block_pairs_sql, map_tiles
from cityledger.operators.graph import connected_components
from cityledger.operators.lookup import Lookup
from cityledger.storage import ManagedTable

_BLOCKS_PER_ASSIGNMENT = 8


@dataclass(frozen=True)
class CellIndex:
    """Configuration for partitioning vectors into cells.

    A cell of ``n`` vectors is split into about ``probes * sqrt(n / 2)`` subcells, which balances assignment cost against
    comparison cost, and each vector is assigned to up to ``probes`` of them. Centroids are fitted on ``sample_per_cell``
    vectors each, capped at about ``sample_values`` scalars in total. Cells larger than ``split_rows`` are split again.
    ``block_rows`` bounds per-task memory and does not affect the results.

    With ``exact``, a vector is assigned to every cell that could contain a match, not just ``probes`` of them, so no
    edge is missed. Splits that would then save too little work are skipped. Clustered data therefore stays cheap, but
    uniformly distributed high-dimensional data requires comparing all block pairs.
    """

    probes: int = 4
    sample_per_cell: int = 32
    sample_values: int = 1 << 23
    split_rows: int = 16_384
    block_rows: int = 1024
    exact: bool = False


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with L2-normalized rows."""
    return normalize_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _cosine_to_euclidean(threshold: float) -> float:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return math.sqrt(2 - 2 * threshold)


def _fit_cells(
    batch: pa.RecordBatch, tiles: list[slice], threshold: float, exact: bool
) -> Iterator[pa.RecordBatch]:
    for tile in tiles:
        sample = _to_normalized_matrix(batch["vector"][tile]).astype(np.float32)
        first_row = batch.slice(tile.start, 1)
        centroids = fit_centres(
            sample, first_row["parts"][0].as_py(), most_cosine=2 * threshold - 1
        )
        if (
            exact
            and (
                np.bincount(
                    cells_in_reach(sample, centroids, _cosine_to_euclidean(threshold))[
                        1
                    ]
                )
                ** 2
            ).sum()
            > len(sample) ** 2
        ):
            centroids = centroids[:1]
        yield first_row.select(["cell", "size"]).append_column(
            "centres", pa.array([centroids.tobytes()])
        )


def _assign_cells(
    batch: pa.RecordBatch, tiles: list[slice], threshold: float, index: CellIndex
) -> Iterator[pa.RecordBatch]:
    """Assign vectors to subcells. A tile's first row holds the cell's centroids; the rest are a subset of its members."""
    for tile in (tile for tile in tiles if tile.stop - tile.start > 1):
        members = batch[tile.start + 1 : tile.stop]
        vectors = _to_normalized_matrix(members["vector"])
        centroids = np.frombuffer(
            batch["centres"][tile.start].as_py(), np.float32
        ).reshape(-1, vectors.shape[1])
        select_cells = (
            cells_in_reach
            if index.exact
            else partial(cells_to_join, probes=index.probes)
        )
        row_indices, subcells = select_cells(
            vectors, centroids, reach=_cosine_to_euclidean(threshold)
        )
        yield members.select(["id", "cell", "size"]).take(row_indices).append_column(
            "part", pa.array(subcells)
        )


def _cut(members: DataFrame, threshold: float, index: CellIndex) -> DataFrame:
    """Split cells into subcells. Each member row must include its ``cell`` and that cell's ``size`` and ``least`` id."""
    max_subcells_sql = f"least(size, {index.sample_values} div size(vector)) div {index.sample_per_cell}"
    num_subcells_sql = f"greatest(least(bigint({index.probes} * sqrt(size / 2)), {max_subcells_sql}), 1) AS parts"
    ranked = members.selectExpr(
        "*", num_subcells_sql, "cell AS tile", "xxhash64(cell, id) AS rank"
    )
    sample = ranked.filter(
        f"pmod(rank, size) < parts * {index.sample_per_cell} OR id = least"
    )
    fit = partial(_fit_cells, threshold=threshold, exact=index.exact)
    centroids = map_tiles(
        sample, fit, "cell long, size long, centres binary", "rank", "id"
    )

    num_blocks_sql = f"ceil(size / {_BLOCKS_PER_ASSIGNMENT * index.block_rows})"
    blocked_members = members.selectExpr(
        "id", "vector", "cell", "size", f"pmod(xxhash64(id), {num_blocks_sql}) AS block"
    )
    replicated_centroids = centroids.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks_sql} - 1)) AS block"
    )
    tile_rows = blocked_members.unionByName(
        replicated_centroids, allowMissingColumns=True
    )
    tile_rows = tile_rows.selectExpr(
        "* EXCEPT (block)", "xxhash64(cell, block) AS tile"
    )
    assign = partial(_assign_cells, threshold=threshold, index=index)
    assignments = map_tiles(
        tile_rows, assign, "id long, cell long, size long, part long", "id"
    )
    return assignments.selectExpr(
        "id", "xxhash64(cell, part) AS cell", "size AS parent_size"
    )


def _build_cell_members(
    vectors: DataFrame, threshold: float, index: CellIndex
) -> tuple[ManagedTable, Lookup]:
    """Return the (``id``, ``cell``) assignments and the cell sizes, starting from one cell per vector dimensionality."""
    members = vectors.selectExpr(
        "id", "vector", "bigint(size(vector)) AS cell", "bigint(NULL) AS parent_size"
    )
    members_table = None
    for level in count():
        # A cell that retains more than half of its parent's vectors is too dense to split further.
        is_large_sql = (
            f"count(*) > {index.split_rows} AND count(*) * 2 <= max(parent_size)"
            if level
            else "true"
        )
        cell_sizes = aggregate(
            members, ["cell"], size="count(*)", least="min(id)", is_large=is_large_sql
        )
        cell_sizes = Lookup(cell_sizes, large="count_if(is_large)")
        if not cell_sizes.figures["large"]:
            return members_table, cell_sizes
        with_sizes = cell_sizes.join(members, ["cell"])
        finished = with_sizes.filter("NOT is_large").select("id", "cell", "parent_size")
        oversized = with_sizes.filter("is_large")
        reassigned = _cut(
            (
                oversized.join(vectors.select("id", "vector"), "id")
                if level
                else oversized
            ),
            threshold,
            index,
        )
        stale_tables = [cell_sizes, members_table]
        members_table = ManagedTable(finished.union(reassigned))
        members = members_table.frame
        for table in filter(None, stale_tables):
            table.discard()


def _shares_earlier_cell(left_cells: pa.Array, right_cells: pa.Array) -> np.ndarray:
    """Return a mask of pairs that share an earlier cell, so each pair is counted only in its first shared cell."""
    shared_cells = np.intersect1d(left_cells.flatten(), right_cells.flatten())

    def build_membership_matrix(cells: pa.Array) -> np.ndarray:
        cell_ids = cells.flatten().to_numpy()
        matrix = np.zeros((len(cells), len(shared_cells)), np.float32)
        is_shared = np.isin(cell_ids, shared_cells)
        matrix[
            cells.value_parent_indices().to_numpy()[is_shared],
            shared_cells.searchsorted(cell_ids[is_shared]),
        ] = 1
        return matrix

    return (
        build_membership_matrix(left_cells) @ build_membership_matrix(right_cells).T > 0
    )


def _compare_blocks(
    batch: pa.RecordBatch, tiles: list[slice], threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each vector with an edge in a tile, yield its degree and the minimum id of its component within that tile."""
    ids, copies, block, low, high = (
        batch[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
    )
    results = []
    for tile in tiles:
        start, rows = tile.start, np.arange(tile.start, tile.stop)
        vectors = _to_normalized_matrix(batch["vector"][tile])
        left, right = (
            np.flatnonzero(block[tile] == side[start]) for side in (low, high)
        )
        adjacency = vectors[left] @ vectors[right].T >= threshold
        if low[start] == high[start]:
            adjacency = np.triu(adjacency, 1)
        left_has_edge = adjacency.any(axis=1)
        right_has_edge = adjacency.any(axis=0)
        if not left_has_edge.any():
            continue
        left = left[left_has_edge]
        right = right[right_has_edge]
        adjacency = adjacency[np.ix_(left_has_edge, right_has_edge)]
        adjacency &= ~_shares_earlier_cell(
            batch["earlier"].take(rows[left]), batch["earlier"].take(rows[right])
        )
        degrees = np.zeros(len(rows), np.int64)
        degrees[left] += adjacency @ copies[tile][right]
        degrees[right] += copies[tile][left] @ adjacency
        left_indices, right_indices = np.nonzero(adjacency)
        roots = label_connected_components(
            left[left_indices], right[right_indices], len(rows)
        )
        results.append(np.stack([ids[rows], ids[rows[roots]], degrees])[:, degrees > 0])
    if results:
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), ["source", "target", "links"]
        )


def _find_similarity_edges(
    vectors: DataFrame, threshold: float, index: CellIndex
) -> ManagedTable:
    members, cell_sizes = _build_cell_members(vectors, threshold, index)
    with_cells = aggregate(
        members.frame, ["id"], cells="sort_array(collect_list(cell))"
    ).join(vectors, "id")
    exploded = with_cells.selectExpr("*", "posexplode(cells) AS (place, cell)")
    blocked = cell_sizes.join(
        exploded,
        ["cell"],
        columns=["cell", f"ceil(size / {index.block_rows}) AS blocks"],
    ).selectExpr(
        "* EXCEPT (digest, cells, place)",
        "slice(cells, 1, place) AS earlier",
        "pmod(xxhash64(id), blocks) AS block",
    )
    block_pairs = blocked.selectExpr(
        "*", f"inline({block_pairs_sql('block', 'blocks')})"
    )
    tile_rows = block_pairs.selectExpr(
        "* EXCEPT (cell, blocks)", "xxhash64(cell, low, high) AS tile"
    )
    compare = partial(_compare_blocks, threshold=threshold)
    edges = ManagedTable(
        map_tiles(tile_rows, compare, "source long, target long, links long", "id")
    )
    members.discard()
    cell_sizes.discard()
    return edges


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    index: CellIndex = CellIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return one row per vector: its integer id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors in the same cell are connected if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` is the vector's degree, ``component_id`` is the minimum id in its connected component, and ``kept``
    marks the vector with that id. At 0.95, each split misses fewer than 1% of the pairs right at the threshold;
    with ``CellIndex(exact=True)`` it misses none.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no edges, and vectors of different
    dimensions never match. Rows with a null id are kept with a null ``component_id``. Rows with the same id are
    deduplicated to the vector that sorts first. Other columns are ignored, and empty input returns no rows.
    """
    rows = embeddings.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite_sql = (
        "forall(vector, value -> coalesce(abs(value) < double('inf'), false))"
    )
    is_valid_sql = (
        f"id IS NOT NULL AND {is_finite_sql} AND exists(vector, value -> value != 0)"
    )
    rows = deduplicate_by_key(rows, ["id"], "vector").selectExpr(
        "*", f"if({is_valid_sql}, unhex(md5(binary(string(vector)))), NULL) AS digest"
    )
    distinct_vectors = ManagedTable(
        aggregate(
            rows.dropna(subset="digest"),
            ["digest"],
            id="min(id)",
            copies="count(*)",
            vector="first(vector)",
        ),
        vectors="count(*)",
    )
    clusters = distinct_vectors.frame.selectExpr(
        "digest", "id AS node", "copies - 1 AS n_links", "id AS component"
    )
    if distinct_vectors.figures["vectors"]:
        edges = _find_similarity_edges(distinct_vectors.frame, threshold, index).frame
        degrees = aggregate(edges, ["source AS node"], links="sum(links)")
        components = connected_components(edges.filter("source != target")).selectExpr(
            "node", "component AS least"
        )
        clusters = Lookup(degrees.join(components, "node")).join(
            clusters, ["node"], "left"
        )
        clusters = clusters.selectExpr(
            "digest",
            "n_links + coalesce(links, 0) AS n_links",
            "coalesce(least, component) AS component",
        )
    duplicates = Lookup(
        clusters.filter("n_links > 0").select("digest", "n_links", "component")
    )
    distinct_vectors.discard()
    return duplicates.join(rows.drop("vector"), ["digest"], "left").select(
        F.col("id").alias(id_column),
        F.expr("coalesce(n_links, 0) AS n_links"),
        F.expr("coalesce(component, id) AS component_id"),
        F.expr("coalesce(component = id, true) AS kept"),
    )
