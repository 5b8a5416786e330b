"""Find connected components of a similarity graph within candidate groups, without materializing all pairs.

Each group is partitioned into tiles of bounded weight. A tile is processed in memory and emits a spanning forest, so
it outputs fewer rows than it reads, regardless of how many of its pairs are similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cityledger.functions.sql import aggregate
from cityledger.llm.tiles import block_pairs_sql, map_tiles
from cityledger.operators.graph import connected_components
from cityledger.operators.lookup import Lookup
from cityledger.storage import ManagedTable

# Similarity predicate: takes the tile-local indices of a member and its candidates, and returns a mask of the matches.
Test = Callable[[int, np.ndarray], np.ndarray]
# Predicate factory: takes a batch of members and its tile slices, and yields one predicate per tile.
Tests = Callable[[pa.RecordBatch, list[slice]], Iterator[Test]]
# Takes members (``id``, ``weight``) and assigns a new ``group``, keeping every matching pair in the same group.
RegroupFn = Callable[[DataFrame], ManagedTable]

# Small blocks connect most of a group cheaply in the first pass. Large blocks minimize the tile count for the rest.
_INITIAL_BLOCK_DIVISOR = 8
# A group is regrouped if it has too many components, or if those other than the largest fill too many blocks.
# Comparing them all would take quadratic time.
_MAX_COMPONENTS = 256
_MAX_REMAINING_BLOCKS = 8


def deduplicate_groups(memberships: DataFrame) -> ManagedTable:
    """Drop singleton groups and keep one group per distinct id set. Return ``group``, ``id`` and a ``weight`` of 1."""
    group_stats = aggregate(
        memberships,
        ["group"],
        least="min(id)",
        members="bit_xor(xxhash64(id))",
        size="count(*)",
    )
    unique_groups = Lookup(
        aggregate(
            group_stats.filter("size > 1"), ["least", "members"], group="min(group)"
        ).select("group")
    )
    members = ManagedTable(
        unique_groups.join(memberships, ["group"], "semi").selectExpr(
            "group", "id", "1 AS weight"
        )
    )
    unique_groups.discard()
    return members


def find_spanning_edges(
    labels: np.ndarray, predicate: Test
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between the labels of matching members. Already connected pairs are not compared."""
    _, label_indices, label_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    visit_order, labels = (
        np.argsort(label_counts[label_indices], kind="stable"),
        labels.copy(),
    )
    for position, member in enumerate(visit_order):
        unvisited = visit_order[position + 1 :]
        candidates = unvisited[labels[unvisited] != labels[member]]
        if not len(candidates):
            return
        if matched_labels := set(
            labels[candidates[predicate(member, candidates)]].tolist()
        ):
            yield from ((labels[member], label) for label in matched_labels)
            labels[np.isin(labels, list(matched_labels))] = labels[member]


def _find_tile_edges(
    batch: pa.RecordBatch, tiles: list[slice], tests: Tests
) -> Iterator[pa.RecordBatch]:
    labels = batch["label"].to_numpy()
    edges = [
        edge
        for tile, predicate in zip(tiles, tests(batch, tiles))
        for edge in find_spanning_edges(labels[tile], predicate)
    ]
    yield pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
    )


def _find_edges(
    tile_assignments: Lookup, payloads: DataFrame, tests: Tests
) -> DataFrame:
    return map_tiles(
        tile_assignments.join(payloads, ["id"]),
        partial(_find_tile_edges, tests=tests),
        "source long, target long",
        "id",
    )


def _assign_initial_tiles(members: DataFrame, large_groups: Lookup) -> DataFrame:
    """Assign each small group to one tile. Hash-partition large groups with two salts so matches connect across blocks."""
    salted = large_groups.join(members, ["group"], "left").selectExpr(
        "*", "explode(if(blocks IS NULL, array(0), array(0, 1))) AS deal"
    )
    return salted.selectExpr(
        "xxhash64(group, deal, pmod(xxhash64(deal, id), blocks)) AS tile",
        "id",
        "id AS label",
    )


def _find_unresolved_groups(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Return each multi-component group's component count, largest component by weight, and block counts."""
    components = aggregate(labelled, ["group", "label"], weight="sum(weight)")
    remaining_weight_sql = "(sum(weight) - max(weight))"
    min_block_weight = block_weight / _INITIAL_BLOCK_DIVISOR
    group_stats = aggregate(
        components,
        ["group"],
        components="count(*)",
        main="max_by(label, struct(weight, label))",
        # A small remainder is cheap to replicate, so compare it with the largest component in many small tiles.
        main_blocks=f"ceil(max(weight) / least(greatest({remaining_weight_sql}, {min_block_weight}D), {block_weight}))",
        rest_blocks=f"ceil({remaining_weight_sql} / {block_weight})",
    )
    return group_stats.filter("rest_blocks > 0")


def _assign_remaining_tiles(members: DataFrame) -> DataFrame:
    """Create a tile for each block pair in an unresolved group, skipping pairs within its largest component."""
    block_sql = "if(label = main, rest_blocks + pmod(xxhash64(id), main_blocks), pmod(xxhash64(id), rest_blocks))"
    blocked = members.selectExpr("*", f"{block_sql} AS block")
    pairs_sql = block_pairs_sql(
        "block", "rest_blocks + if(label = main, 0, main_blocks)"
    )
    paired = blocked.selectExpr("group", "id", "label", f"inline({pairs_sql})").filter(
        "low != high"
    )
    return paired.selectExpr("xxhash64(group, low, high) AS tile", "id", "label")


def find_components_in_groups(
    members: DataFrame,
    payloads: DataFrame,
    tests: Tests,
    block_weight: int,
    regroup: RegroupFn | None = None,
) -> DataFrame:
    """Return ``id`` and ``component`` (its minimum id) for every member that matches another in one of its groups.

    ``members`` is a materialized table of ``group``, ``id`` and ``weight``. ``payloads`` has one row per ``id``, with
    the columns the predicates read. A tile's weight is at most about twice ``block_weight``.

    No edge that would merge two components is missed. A very large group takes linear time if it is densely connected,
    as duplicates are. Each member outside the largest component is compared with the whole group; if there are many
    such members, ``regroup`` splits the group first.
    """
    block_counts = aggregate(
        members,
        ["group"],
        blocks=f"ceil(sum(weight) * {_INITIAL_BLOCK_DIVISOR} / {block_weight})",
    )
    large_groups = Lookup(block_counts.filter("blocks > 1"), groups="count(*)")
    tile_assignments = Lookup(_assign_initial_tiles(members, large_groups))
    components = connected_components(
        _find_edges(tile_assignments, payloads, tests)
    ).selectExpr("node AS id", "component")
    temp_tables = [large_groups, tile_assignments]

    if large_groups.figures["groups"]:
        initial_components = Lookup(components)
        labelled = initial_components.join(
            large_groups.join(members, ["group"], "semi"), ["id"], "left"
        )
        labelled = labelled.selectExpr(
            "group", "id", "weight", "coalesce(component, id) AS label"
        )
        needs_regroup = (
            f"components > {_MAX_COMPONENTS} OR rest_blocks > {_MAX_REMAINING_BLOCKS}"
            if regroup
            else "false"
        )
        unresolved_groups = Lookup(
            _find_unresolved_groups(labelled, block_weight),
            loose=f"count_if({needs_regroup})",
            close=f"count_if(NOT ({needs_regroup}))",
        )
        unresolved_members = unresolved_groups.join(labelled, ["group"])
        edge_dfs = []
        temp_tables += [initial_components, unresolved_groups]
        if unresolved_groups.figures["close"]:
            temp_tables.append(
                tile_assignments := Lookup(
                    _assign_remaining_tiles(
                        unresolved_members.filter(f"NOT ({needs_regroup})")
                    )
                )
            )
            edge_dfs.append(_find_edges(tile_assignments, payloads, tests))
        if unresolved_groups.figures["loose"]:
            temp_tables.append(
                regrouped := regroup(
                    unresolved_members.filter(needs_regroup)
                    .select("id", "weight")
                    .distinct()
                )
            )
            edge_dfs.append(
                find_components_in_groups(
                    regrouped.frame, payloads, tests, block_weight
                )
            )
        if edge_dfs:
            merged = connected_components(
                reduce(DataFrame.union, edge_dfs, components).toDF("source", "target")
            )
            components = merged.selectExpr("node AS id", "component")
    for table in temp_tables:
        table.discard()
    return components
