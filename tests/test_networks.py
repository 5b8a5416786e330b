"""Test graph algorithms against pure-Python references, using the transfer tables and adversarial graphs."""

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cityledger import storage
from cityledger.operators import graph
from tests import brute_force
from tests.building import frame
from tests.comparing import assert_same_rows, table_to_rows
from tests.sessions import parametrize_job_runs, session_with_settings

LINK_SCHEMA = "source BIGINT, target BIGINT"


def component_rows(edges):
    return [
        (node, members[0], len(members))
        for node, members in brute_force.components(edges).items()
    ]


def random_links_with_hub(num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    """Generate random edges, allowing duplicates and self-loops, plus a hub connected to most nodes."""
    rng = random.Random(num_nodes)
    hub_edges = [
        edge
        for node in range(num_nodes)
        for edge in ((7, node), (node, 7))
        if rng.random() < 0.7
    ]
    return hub_edges + [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


@parametrize_job_runs("account_components")
def test_account_components(run):
    assert_same_rows(
        table_to_rows(run.result),
        component_rows(run.tables.rows("SELECT sender, receiver FROM transfers")),
    )


@parametrize_job_runs("account_pagerank")
def test_account_pagerank(run):
    expected = brute_force.pagerank(
        run.tables.rows("SELECT sender, receiver FROM transfers")
    )
    assert_same_rows(table_to_rows(run.result), list(expected.items()))


def test_components_of_long_path_with_random_node_ids(large_spark):
    nodes = random.Random(1).sample(range(100_000), 3000)
    edges = [
        *zip(nodes[:2000], nodes[1:2000]),
        *zip(nodes[2000::2], nodes[2001::2]),
        (-1, -1),
    ]
    assert_same_rows(
        graph.connected_components(frame(large_spark, edges, LINK_SCHEMA)),
        component_rows(edges),
    )


def test_components_resolved_in_one_task_skip_later_iterations(spark, monkeypatch):
    row_counts, original_store = [], storage.store

    def store_spy(*args, **kwargs):
        table = original_store(*args, **kwargs)
        row_counts.append(table.frame.count())
        return table

    monkeypatch.setattr(storage, "store", store_spy)
    edges = [(node, node + 1) for node in range(4000) if node % 4 != 3]
    session = session_with_settings(spark, {graph.TASK_LINKS_SETTING: "200"})
    sorted_edges_df = (
        session.range(4000)
        .filter("id % 4 != 3")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    assert_same_rows(graph.connected_components(sorted_edges_df), component_rows(edges))
    assert sum(row_counts) < len(edges) + 2.1 * 4000


@pytest.mark.parametrize(
    "links",
    [
        [(0, node) for node in range(1, 700)],
        [(node, 700) for node in range(700)],
        [(1, 2), (3, 3)] * 350,
        [(node, -node) for node in range(700)],
    ],
    ids=["smallest hub", "largest hub", "repeats", "nothing shared"],
)
def test_components_count_node_in_multiple_partitions_once(spark, links):
    session = session_with_settings(spark, {graph.TASK_LINKS_SETTING: "200"})
    assert_same_rows(
        graph.connected_components(frame(session, links, LINK_SCHEMA)),
        component_rows(links),
    )


def test_pagerank_with_hub_node(spark):
    edges = random_links_with_hub(60, 80)
    assert_same_rows(
        graph.pagerank(frame(spark, edges, LINK_SCHEMA), 6),
        list(brute_force.pagerank(edges, 6).items()),
    )


def test_short_cycles_with_hub_node(spark):
    edges = random_links_with_hub(25, 120)
    cycles = [
        (*nodes, None)[:3]
        for length in (2, 3)
        for nodes in itertools.permutations(range(25), length)
        if nodes[0] == min(nodes)
        and set(zip(nodes, (*nodes[1:], nodes[0]))) <= set(edges)
    ]
    assert_same_rows(graph.find_short_cycles(frame(spark, edges, LINK_SCHEMA)), cycles)


def test_earliest_arrivals_follow_long_paths_in_time_order(large_spark):
    rng = random.Random(2)
    path_edges = [(node, node + 1, node // 7, node == 0) for node in range(300)]
    edges = path_edges + [
        (rng.randrange(300), rng.randrange(300, 500), rng.randrange(50), False)
        for _ in range(300)
    ]
    expected = {}
    for source, target, time, is_seed in sorted(
        edges, key=lambda edge: (edge[2], edge[1])
    ):
        if is_seed or source in expected:
            expected.setdefault(target, time)
    arrivals_df = graph.find_earliest_arrivals(
        frame(large_spark, edges, f"{LINK_SCHEMA}, time BIGINT, taken BOOLEAN")
    )
    assert_same_rows(arrivals_df, list(expected.items()))


def timed_links(
    source: np.ndarray, target: np.ndarray, time: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of timestamped edges with string node IDs. Edges leaving node 0 seed the traversal."""
    endpoints = {
        "source": pa.array(source).cast(pa.string()),
        "target": pa.array(target).cast(pa.string()),
    }
    return pa.record_batch({**endpoints, "time": time, "taken": source == 0})


def test_task_traverses_million_edges_with_bounded_memory():
    arrow_bytes = [pa.total_allocated_bytes()]

    def generate_batches():
        for start in range(0, 1_000_000, 10_000):
            nodes = np.arange(start, start + 10_000)
            arrow_bytes.append(pa.total_allocated_bytes())
            yield timed_links(nodes, nodes + 100_000, nodes // 30)

    tracemalloc.start()
    try:
        actual = pa.Table.from_batches(
            graph._find_local_arrivals(generate_batches(), graph.DEFAULT_TASK_LINKS)
        )
        numpy_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert_same_rows(
        table_to_rows(actual),
        [(str(node + 100_000), node // 30) for node in range(0, 1_000_000, 100_000)],
    )
    assert numpy_bytes + max(arrow_bytes) - arrow_bytes[0] < 25_000_000


def test_path_with_equal_timestamps_is_not_split_across_windows():
    reversed_nodes = np.arange(150)[::-1].copy()
    edges = timed_links(reversed_nodes, reversed_nodes + 1, np.full(150, 7))
    actual = pa.Table.from_batches(graph._find_local_arrivals(iter([edges]), 200))
    assert_same_rows(table_to_rows(actual), [(str(node), 7) for node in range(1, 151)])


def test_arrivals_exceeding_task_capacity_propagate_in_next_iteration(spark):
    edges = [(0, node, node // 10, True) for node in range(1, 40)] + [
        (node, -node, 5, False) for node in range(1, 50)
    ]
    session = session_with_settings(spark, {graph.TASK_LINKS_SETTING: "4"})
    arrivals_df = graph.find_earliest_arrivals(
        frame(session, edges, f"{LINK_SCHEMA}, time BIGINT, taken BOOLEAN")
    )
    assert_same_rows(
        arrivals_df,
        [row for node in range(1, 40) for row in ((node, node // 10), (-node, 5))],
    )
