"""Algorithms on a directed graph, represented as an edge list with ``source`` and ``target`` columns.

Iterations are checkpointed to shared storage to truncate lineage, so losing an executor recomputes only a few of them.
The edges of a high-degree node (a hub) never have to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate, literal, struct
from cityledger.kernels import graphs
from cityledger.kernels.arrays import rebatch_to_tables, dictionary_encode_columns
from cityledger.operators.columns import union_by_name
from cityledger.operators.lookup import Lookup, get_shuffle_partitions
from cityledger.storage import ManagedTable, materialize

TASK_LINKS_SETTING = "spark.cityledger.graphTaskLinks"
DEFAULT_TASK_LINKS = 1_000_000

_STEPS_PER_TABLE = 5
_WINDOWS_PER_CHUNK = 16
_NEVER = np.iinfo(np.int64).max


def _get_max_task_links(edges: DataFrame) -> int:
    """Return the maximum number of edges a task may hold in memory at once."""
    return int(edges.sparkSession.conf.get(TASK_LINKS_SETTING, str(DEFAULT_TASK_LINKS)))


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], most_links: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, map every node to the node with the lowest priority value in its local component."""
    for edges in rebatch_to_tables(batches, most_links):
        nodes, endpoints = dictionary_encode_columns(edges["source"], edges["target"])
        priority = np.empty(len(nodes), np.int64)
        priority[endpoints] = [
            edges["source_priority"].to_numpy(),
            edges["target_priority"].to_numpy(),
        ]
        order = priority.argsort()
        roots = graphs.label_connected_components(
            *order.argsort()[endpoints], len(nodes)
        )
        yield pa.record_batch(
            {"node": nodes.take(order), "root": nodes.take(order[roots])}
        )


def _find_local_components(
    batches: Iterator[pa.RecordBatch], most_links: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, yield every node with its local component's root (smallest node) and size."""
    for edges in rebatch_to_tables(batches, most_links):
        nodes, endpoints = dictionary_encode_columns(edges["source"], edges["target"])
        order = pc.sort_indices(nodes).to_numpy()
        roots = graphs.label_connected_components(
            *order.argsort()[endpoints], len(nodes)
        )
        sizes = np.bincount(roots)[roots]
        yield pa.record_batch(
            [nodes.take(order), nodes.take(order[roots]), sizes],
            ["node", "root", "size"],
        )


def _find_components_per_chunk(edges: DataFrame) -> DataFrame:
    node_type = dict(edges.dtypes)["source"]
    find_components = partial(
        _find_local_components, most_links=_get_max_task_links(edges)
    )
    return edges.mapInArrow(
        find_components, f"node {node_type}, root {node_type}, size bigint"
    )


def _group_roots_by_node(local_roots: DataFrame, **aggregations: str) -> DataFrame:
    """Collect each node's ``roots``. Nodes are unique within a chunk, so map-side aggregation would not help."""
    return aggregate(
        local_roots.repartition("node"),
        ["node"],
        roots="collect_set(root)",
        **aggregations,
    )


def _build_root_links(
    shared_nodes: DataFrame, kept: str = "source != target"
) -> DataFrame:
    star_edges = shared_nodes.selectExpr(
        "node", "array_min(roots) AS source", "explode(roots) AS target"
    )
    return star_edges.filter(kept).drop("node")


def _label_components(edges: DataFrame, count: int) -> Lookup:
    """Map each node, in column ``root``, to a ``label`` unique to its component.

    ``edges`` must be materialized and have at most ``count`` rows.
    """
    node_type = dict(edges.dtypes)["source"]
    max_edges = _get_max_task_links(edges)
    passes = []
    while count > max_edges:
        priorities = (
            f"xxhash64({len(passes)}, {end}) AS {end}_priority"
            for end in ("source", "target")
        )
        find_roots = partial(_find_local_roots, most_links=max_edges)
        local_roots = edges.selectExpr("*", *priorities).mapInArrow(
            find_roots, f"node {node_type}, root {node_type}"
        )
        passes.append(
            current_pass := ManagedTable(
                _group_roots_by_node(local_roots), links="sum(size(roots) - 1)"
            )
        )
        edges = _build_root_links(current_pass.frame.filter("size(roots) > 1"))
        count = current_pass.figures["links"]

    labels = Lookup(
        _find_components_per_chunk(edges.repartition(1)).selectExpr(
            "node AS root", "root AS label"
        )
    )
    for earlier_pass in reversed(passes):
        joined = labels.join(
            earlier_pass.frame.selectExpr("node", "array_min(roots) AS root"),
            ["root"],
            "left",
        )
        old_labels = labels
        labels = Lookup(
            joined.selectExpr("node AS root", "coalesce(label, root) AS label")
        )
        for table in (old_labels, earlier_pass):
            table.discard()
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute and materialize the weakly connected components.

    The result has columns ``node``, ``component`` (the component's smallest node) and ``component_size``.

    Each task first finds the local components of its edge chunks. Those that share no node with another chunk are
    final. The rest are contracted to their roots, which are connected wherever their components share a node. In each
    later pass, a task contracts its local components into randomly ranked roots, and one shuffle finds shared nodes.
    Random ranks shrink even the longest path by a constant factor per pass (Bögeholz, Brand and Todor, ICDE 2020).
    Passes repeat until the remaining graph fits in a single task.
    """
    # Materialize the edges so that a retried task splits them into the same chunks.
    temp_tables = [
        edge_table := ManagedTable(edges.select("source", "target"), links="count(*)")
    ]
    if edge_table.figures["links"] <= _get_max_task_links(edges):
        assignments = _find_components_per_chunk(edge_table.frame.coalesce(1))
    else:
        local_components = ManagedTable(
            _group_roots_by_node(
                _find_components_per_chunk(edge_table.frame),
                size="max(size)",
                is_shared="count(*) > 1",
            ),
            links="sum(size(roots) - 1) + count_if(is_shared AND node = array_min(roots))",
        )
        # Local components with the same root also need merging, so a self-loop keeps that root in the graph.
        root_edges = _build_root_links(
            local_components.frame.filter("is_shared"),
            kept="source != target OR source = node",
        )
        labels = _label_components(root_edges, local_components.figures["links"])
        nodes = local_components.frame.selectExpr(
            "node", "array_min(roots) AS root", "size"
        )
        labelled = labels.join(nodes.select("root"), ["root"])
        component_stats = Lookup(
            aggregate(labelled, ["label"], smallest="min(root)", total="count(*)")
        )
        stats_by_root = Lookup(
            component_stats.join(labels.frame, ["label"]).drop("label")
        )
        assignments = stats_by_root.join(nodes, ["root"], "left").selectExpr(
            "node", "coalesce(smallest, root)", "coalesce(total, size)"
        )
        temp_tables += [local_components, labels, component_stats, stats_by_root]
    components = materialize(assignments.toDF("node", "component", "component_size"))
    for table in temp_tables:
        table.discard()
    return components


def _compute_walk_weights(
    edges: DataFrame, degrees: Lookup, steps: int
) -> list[ManagedTable]:
    """Propagate a weight of 1 from every node, returning ``weight_1``, ``weight_2``, ... in tables of a few steps each.

    Each node splits its weight evenly across its outgoing edges, and the weight of dangling nodes is dropped. Edges
    are partitioned once per table, with hubs salted across several partitions, so each step shuffles only weights.
    """
    partition_size = max(degrees.figures["links"] // get_shuffle_partitions(edges), 1)
    num_salts = f"ceil(degree / {partition_size})"
    # A hub has more edges than an average partition, so there are fewer hubs than partitions.
    hubs = F.broadcast(
        degrees.frame.filter(f"degree > {partition_size}").selectExpr(
            "source", f"{num_salts} AS salts"
        )
    )
    join_keys = (
        ["source", "salt"] if degrees.figures["most"] > partition_size else ["source"]
    )
    out_edges = degrees.join(edges, ["source"]).selectExpr(
        "source", "target", "degree", f"pmod(xxhash64(target), {num_salts}) AS salt"
    )
    # A self-loop with a null degree carries a node's earlier weights forward unchanged.
    self_loops = degrees.frame.filter("is_target").selectExpr(
        "source", "source AS target", "0L AS salt"
    )
    # Apply the null filters of all joins up front so that every step reuses the same shuffle of the edges.
    salted_edges = materialize(union_by_name(out_edges, self_loops)).filter(
        "source IS NOT NULL AND target IS NOT NULL"
    )

    def propagate_weights(weights: DataFrame, step: int, kept: range) -> DataFrame:
        if "salt" in join_keys:
            salt_expr = "explode(sequence(0L, coalesce(salts, 1) - 1)) AS salt"
            weights = weights.join(hubs, "source", "left").selectExpr(
                "* EXCEPT (salts)", salt_expr
            )
        sums = {
            f"weight_{prev_step}": f"sum(if(degree IS NULL, weight_{prev_step}, NULL))"
            for prev_step in kept
        }
        sums[f"weight_{step}"] = f"sum(weight_{step - 1} / degree)"
        return aggregate(
            salted_edges.join(weights.hint("shuffle_hash"), join_keys),
            ["target AS source"],
            **sums,
        )

    tables, weights = [], degrees.frame.selectExpr("source", "1D AS weight_0")
    for first_step in range(1, steps + 1, _STEPS_PER_TABLE):
        for step in range(first_step, min(first_step + _STEPS_PER_TABLE, steps + 1)):
            weights = propagate_weights(weights, step, kept=range(first_step, step))
        tables.append(
            ManagedTable(
                weights,
                **{name: f"coalesce(sum({name}), 0)" for name in weights.columns[1:]},
            )
        )
        weights = tables[-1].frame.select("source", f"weight_{step}").dropna()
    return tables


def pagerank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` and its PageRank ``score`` after a fixed number of steps.

    Edges are deduplicated and self-loops are ignored.

    Each step gives all nodes the same base score, taken from the rank mass not propagated along edges. The final
    score is therefore the sum of each step's base score, propagated for the remaining steps. The walk weights do not
    depend on the base scores, so Spark can chain steps without waiting for a global sum in between.
    """
    unique_edges = materialize(edges.select("source", "target").distinct())
    endpoints = unique_edges.selectExpr(
        "stack(2, source, int(source != target), target, NULL) AS (source, outgoing)"
    )
    degrees = Lookup(
        aggregate(
            endpoints,
            ["source"],
            degree="count_if(outgoing = 1)",
            is_target="max(outgoing IS NULL)",
        ),
        nodes="greatest(count(*), 1)",
        links="coalesce(sum(degree), 0)",
        most="coalesce(max(degree), 0)",
    )
    weight_tables = _compute_walk_weights(
        unique_edges.filter("source != target"), degrees, steps
    )

    totals = {
        name: total for table in weight_tables for name, total in table.figures.items()
    }
    bases: list[float] = []
    for _ in range(steps + 1):
        propagated = sum(
            base * damping**step * totals[f"weight_{step}"]
            for step, base in enumerate(bases[::-1], 1)
        )
        bases.append((1 - propagated) / degrees.figures["nodes"])
    coefficients = {
        f"weight_{step}": literal(base * damping**step)
        for step, base in enumerate(bases[::-1])
    }

    def compute_partial_scores(walk: DataFrame) -> DataFrame:
        score_expr = " + ".join(
            f"{coefficients[name]} * coalesce({name}, 0)" for name in walk.columns[1:]
        )
        return walk.selectExpr("source AS node", f"{score_expr} AS score")

    walks = [
        degrees.frame.selectExpr("source", "1D AS weight_0"),
        *(table.frame for table in weight_tables),
    ]
    return aggregate(
        union_by_name(*map(compute_partial_scores, walks)), ["node"], score="sum(score)"
    )


def find_short_cycles(edges: DataFrame) -> DataFrame:
    """Return each directed cycle of length two or three once, as ``node_1`` (the smallest), ``node_2`` and ``node_3``.

    Adjacency lists hold only higher-degree neighbours, which limits them to about the square root of the edge count,
    even for a hub (Suri and Vassilvitskii, WWW 2011). Triangles are found by intersecting these lists.
    """
    pairs = aggregate(
        edges.filter("source != target"),
        ["least(source, target) AS low", "greatest(source, target) AS high"],
        upward="max(source < target)",
        downward="max(source > target)",
    )
    pairs = materialize(pairs)
    endpoints = pairs.selectExpr(
        "stack(2, low, upward, downward, high, downward, upward) AS (node, sends, receives)"
    )
    degrees = aggregate(
        endpoints, ["node"], degree="count(*)", relays="max(sends) AND max(receives)"
    )
    candidate_nodes = Lookup(degrees.filter("relays AND degree > 1").drop("relays"))
    with_degrees = pairs
    for end in ("low", "high"):
        with_degrees = candidate_nodes.join(
            with_degrees, [end], columns=[f"node AS {end}", f"degree AS {end}_degree"]
        )
    low_to_high = struct(node="low", other="high", sends="upward", receives="downward")
    high_to_low = struct(node="high", other="low", sends="downward", receives="upward")
    adjacency = Lookup(
        aggregate(
            with_degrees.selectExpr(
                f"inline(array(if(low_degree <= high_degree, {low_to_high}, {high_to_low})))"
            ),
            ["node"],
            sends_to="collect_list(if(sends, other, NULL))",
            receives_from="collect_list(if(receives, other, NULL))",
        )
    )
    neighbours = adjacency.frame.filter(
        "size(sends_to) > 0 AND size(receives_from) > 0"
    ).selectExpr(
        "node AS lowest",
        "sends_to AS lowest_sends_to",
        "receives_from AS lowest_receives_from",
        "explode(array_union(sends_to, receives_from)) AS node",
    )

    def build_triangles_sql(direction: str, opposite: str, cycle: str) -> str:
        """Build SQL for the cycles that go from ``lowest`` to ``node`` in one direction and return via ``top``."""
        common = f"array_intersect({direction}, lowest_{opposite})"
        return f"transform(if(array_contains(lowest_{direction}, node), {common}, array()), top -> array({cycle}))"

    forward = build_triangles_sql("sends_to", "receives_from", "lowest, node, top")
    backward = build_triangles_sql("receives_from", "sends_to", "lowest, top, node")
    triangles = adjacency.join(neighbours, ["node"]).selectExpr(
        f"explode(concat({forward}, {backward})) AS cycle"
    )
    min_index = "int(array_position(cycle, array_min(cycle))) - 1"
    rotated = triangles.selectExpr(
        *(f"cycle[({min_index} + {i}) % 3] AS node_{i + 1}" for i in range(3))
    )
    two_cycles = pairs.filter("upward AND downward").selectExpr(
        "low AS node_1", "high AS node_2"
    )
    return rotated.unionByName(two_cycles, allowMissingColumns=True)


def _iter_time_windows(
    batches: Iterator[pa.RecordBatch], most_links: int
) -> Iterator[pa.Table]:
    """Split time-ordered edges into small tables, keeping equal timestamps together up to ``most_links`` rows."""
    window_size = max(most_links // _WINDOWS_PER_CHUNK, 1)
    pending = []
    for table in rebatch_to_tables(batches, window_size):
        edges = pa.concat_tables([*pending, table])
        time_boundaries = np.flatnonzero(np.diff(edges["time"].to_numpy())) + 1
        split_index = int(time_boundaries.max(initial=0))
        if len(edges) - split_index + window_size > most_links:
            split_index = len(edges)
        if split_index:
            yield edges.slice(0, split_index)
        pending = [edges.slice(split_index)] if split_index < len(edges) else []
    yield from pending


def _find_local_arrivals(
    batches: Iterator[pa.RecordBatch], most_links: int
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes reachable through a task's edges, with their earliest arrival times.

    Paths never go back in time, so a task retains only the latest ``most_links`` arrivals from previous windows.
    Paths that continue from an evicted arrival are found in the next pass.
    """
    recent_arrivals: list[pa.RecordBatch] = []
    for edges in _iter_time_windows(batches, most_links):
        nodes, (source, target) = dictionary_encode_columns(
            edges["source"], edges["target"]
        )
        time = edges["time"].to_numpy()
        known_arrival = np.full(len(nodes), _NEVER)
        if recent_arrivals:
            history = pa.Table.from_batches(recent_arrivals)
            in_window = pa.table(
                {"place": pc.index_in(history["node"], nodes), "time": history["time"]}
            ).drop_null()
            np.minimum.at(
                known_arrival,
                in_window["place"].to_numpy(),
                in_window["time"].to_numpy(),
            )
        is_seed = edges["taken"].to_numpy(zero_copy_only=False) | (
            known_arrival[source] <= time
        )
        traversed = graphs.expand_temporal_reachability(source, target, time, is_seed)
        arrival = known_arrival.copy()
        np.minimum.at(arrival, target[traversed], time[traversed])
        if len(improved := np.flatnonzero(arrival < known_arrival)):
            recent_arrivals.append(
                pa.record_batch(
                    {"node": nodes.take(improved), "time": arrival[improved]}
                )
            )
            yield recent_arrivals[-1]
        while sum(map(len, recent_arrivals)) > most_links:
            del recent_arrivals[0]


def find_earliest_arrivals(edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its earliest arrival ``time`` over paths with non-decreasing edge times.

    Edges have an integer ``time``, and paths start from those flagged ``taken``. The edges are materialized once,
    sorted by time. Each task follows paths of any length within its own time range, so another pass is needed only
    when a path crosses tasks. A pass starts from the arrivals that the previous one improved and skips earlier edges.
    """
    sort_keys = ["time", "source", "target"]
    node_type = dict(edges.dtypes)["source"]
    traverse = partial(_find_local_arrivals, most_links=_get_max_task_links(edges))
    edge_table = ManagedTable(
        edges.select(*sort_keys, "taken")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    seeded, deltas = edge_table.frame, []
    while True:
        reached = seeded.mapInArrow(
            traverse, f"node {node_type}, time bigint"
        ).selectExpr("*", "bigint(NULL) AS known")
        known = (table.frame.selectExpr("node", "arrival AS known") for table in deltas)
        compared = aggregate(
            union_by_name(reached, *known),
            ["node"],
            arrival="min(time)",
            known="min(known)",
        )
        improved = compared.filter("arrival < known OR known IS NULL").selectExpr(
            "node", "arrival"
        )
        deltas.append(frontier := Lookup(improved, earliest="min(arrival)"))
        if frontier.figures["earliest"] is None:
            break
        remaining_edges = edge_table.frame.filter(
            f"time >= {frontier.figures['earliest']}L"
        )
        seeded = frontier.join(
            remaining_edges, ["source"], "left", columns=["node AS source", "arrival"]
        ).selectExpr(*sort_keys, "coalesce(arrival <= time, false) AS taken")
        if not frontier.is_small:
            seeded = seeded.repartitionByRange(*sort_keys).sortWithinPartitions(
                *sort_keys
            )
    all_arrivals = union_by_name(*(table.frame for table in deltas))
    earliest_arrivals = materialize(
        aggregate(all_arrivals, ["node"], time="min(arrival)")
    )
    for table in (edge_table, *deltas):
        table.discard()
    return earliest_arrivals
