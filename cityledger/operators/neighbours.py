"""Radius searches and density-based clustering on points with integer coordinates ``x`` and ``y``.

Query points are partitioned into square tiles, and sites (the candidate neighbours) are replicated to every tile
within the search radius. A dense tile is split into blocks of query points and blocks of sites, so task size stays
bounded under skew. Each task searches with a k-d tree or a grid; neighbour pairs are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate, named, struct, with_columns
from cityledger.kernels import arrays, grid
from cityledger.kernels.kdtree import KdTree
from cityledger.operators.graph import connected_components
from cityledger.operators.lookup import Lookup
from cityledger.storage import ManagedTable, materialize

BLOCK_SETTING = "spark.cityledger.searchBlockRows"
DEFAULT_BLOCK = 200_000

_TILE = ["tile_x", "tile_y"]
_CELL = ["cell_x", "cell_y"]
_COORDINATE_RANGE = 2**31

_EVENT = ["kind", "x", "y", "day"]
_REPEAT_COLUMNS = ["earlier", "later", "same_spot", "since"]
_REGION = ["kind", "region_x", "region_y", "region_day"]
_NUMERIC_REGION_KEY = ["kind_hash", *_REGION[1:]]
# Narrow region size as a multiple of the search range, so an event lands in fewer than two regions on average.
_REGION_SIZE_FACTORS = {"x": 8, "y": 8, "day": 16}
# Wide region size in narrow regions per axis, so only about one event in six is replicated across a boundary.
_WIDE_REGION_FACTOR = 4
# The list of kinds is sent to every task and searched for every event, so it has to stay short.
_MAX_ENCODED_KINDS = 255

Columns = dict[str, np.ndarray]
Search = Callable[[KdTree, Columns, Columns], Columns]


def _get_block_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK)))


def _intervals_in_range_sql(
    coordinate: str, search_range: int, interval_size: int
) -> str:
    """Return a SQL generator for the indices of the intervals within ``search_range`` of ``coordinate``."""
    return f"explode(sequence(floor(({coordinate} - {search_range}) / {interval_size}), floor(({coordinate} + {search_range}) / {interval_size})))"


def _rebatch_by_block(
    batches: Iterator[pa.RecordBatch],
    block_keys: Sequence[str],
    target_rows: int,
    as_arrow: Sequence[str] = (),
) -> Iterator[Columns]:
    """Rebatch rows sorted by ``block_keys`` into chunks of complete blocks, adding a ``block`` index column.

    Columns listed in ``as_arrow`` are not converted to NumPy arrays, which preserves their types and nulls.
    """

    def to_indexed_columns(table: pa.Table) -> Columns:
        columns = {
            name: table[name] if name in as_arrow else table[name].to_numpy()
            for name in table.column_names
        }
        keys = np.stack([columns[name] for name in block_keys])
        return {**columns, "block": np.append(0, np.diff(keys).any(axis=0).cumsum())}

    pending, flush_threshold = [], target_rows
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= flush_threshold:
            table = pa.Table.from_batches(pending)
            columns = to_indexed_columns(table)
            last_block_start = np.searchsorted(columns["block"], columns["block"][-1])
            if last_block_start:
                yield {
                    name: values[:last_block_start] for name, values in columns.items()
                }
            pending = table.slice(last_block_start).to_batches()
            flush_threshold = target_rows + len(table) - last_block_start
    if sum(map(len, pending)):
        yield to_indexed_columns(pa.Table.from_batches(pending))


def _search_tiles(
    points: DataFrame,
    sites: DataFrame,
    radius: int,
    search: Search,
    schema: str,
    worthwhile: str = "true",
    join_keys: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> tuple[DataFrame, bool]:
    """Run ``search`` on every pair of query block and site block in each tile.

    Returns the results and whether any tile's sites were split across blocks. Sites have an integer ``value``.
    ``worthwhile`` is a SQL aggregate predicate that selects the tiles to search. Both DataFrames may also have
    integer ``join_keys``, which must be equal for rows to match, and pass-through columns listed in ``carried``.
    """
    tile_size = 2 * radius
    tile_keys = [*join_keys, *_TILE]
    extra_columns = [*join_keys, *carried]
    block_keys = [*tile_keys, "spot_block", "site_block"]
    block_rows = _get_block_rows(points)
    tiled_points = points.selectExpr(
        *extra_columns,
        "x",
        "y",
        "0L AS value",
        "false AS is_site",
        *(f"floor({axis} / {tile_size}) AS tile_{axis}" for axis in "xy"),
    )
    tiled_sites = sites.selectExpr(*extra_columns, "x", "y", "value", "true AS is_site")
    for axis in "xy":
        tiled_sites = tiled_sites.selectExpr(
            "*", f"{_intervals_in_range_sql(axis, radius, tile_size)} AS tile_{axis}"
        )
    tiled_rows = tiled_points.unionByName(tiled_sites)

    block_counts = aggregate(
        tiled_rows,
        tile_keys,
        spot_blocks=f"ceil(count_if(NOT is_site) / {block_rows})",
        site_blocks=f"ceil(count_if(is_site) / {block_rows})",
        worthwhile=worthwhile,
    )
    tile_lookup = Lookup(
        block_counts.filter("spot_blocks > 0 AND site_blocks > 0 AND worthwhile"),
        most="max(site_blocks)",
    )
    blocks = tile_lookup.join(tiled_rows, tile_keys).selectExpr(
        "*",
        "pmod(xxhash64(x, y), if(is_site, site_blocks, spot_blocks)) AS own",
        "explode(sequence(0L, if(is_site, spot_blocks, site_blocks) - 1)) AS other",
    )
    blocks = blocks.selectExpr(
        *tile_keys,
        "if(is_site, other, own) AS spot_block",
        "if(is_site, own, other) AS site_block",
        *carried,
        "x",
        "y",
        "value",
        "is_site",
        "site_blocks",
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_block(batches, block_keys, block_rows):
            # Offset the blocks along x so they can share one tree without matching each other's points.
            shifted_x = (
                chunk["x"]
                - chunk["tile_x"] * tile_size
                + chunk["block"] * 3 * tile_size
            )
            chunk["point"] = np.stack(
                [shifted_x, chunk["y"] - chunk["tile_y"] * tile_size], axis=1
            )
            query_rows = {
                name: values[~chunk["is_site"]] for name, values in chunk.items()
            }
            site_rows = {
                name: values[chunk["is_site"]] for name, values in chunk.items()
            }
            if len(site_rows["x"]):
                yield pa.record_batch(
                    search(KdTree(site_rows["point"], radius), query_rows, site_rows)
                )

    result = (
        blocks.repartition(*block_keys)
        .sortWithinPartitions(*block_keys, "value")
        .mapInArrow(search_partition, schema)
    )
    return result, (tile_lookup.figures["most"] or 0) > 1


def _repeat_counts_schema(events: DataFrame) -> str:
    """Return the DDL schema of ``events`` with the repeat count columns appended."""
    return ", ".join(
        [events.schema.toDDL(), *(f"{name} BIGINT" for name in _REPEAT_COLUMNS)]
    )


def _encode_kinds(events: DataFrame) -> tuple[DataFrame, Column]:
    """Dictionary-encode ``kind`` in materialized events, returning the events and a decoding expression.

    The most frequent kind is 1, and null is 0. Encoding is skipped if there are too many distinct kinds.
    """
    counts = aggregate(
        events.filter("kind IS NOT NULL"), ["kind"], events="count(*)"
    ).limit(_MAX_ENCODED_KINDS + 1)
    kinds_by_frequency = "sort_array(collect_list(struct(events, kind)), false).kind"
    dictionary = ManagedTable(
        aggregate(counts, [], kinds=kinds_by_frequency), length="max(size(kinds))"
    )
    kinds = dictionary.frame.scalar()
    kind = F.col("kind")
    if dictionary.figures["length"] > _MAX_ENCODED_KINDS:
        return events, kind
    encoded_kind = F.coalesce(F.array_position(kinds, kind), F.lit(0))
    return events.withColumn("kind", encoded_kind), F.get(kinds, kind.cast("int") - 1)


def _replicate_to_regions(
    events: DataFrame, search_ranges: dict[str, int], region_sizes: dict[str, int]
) -> DataFrame:
    """Replicate each event to every region in range. Rows already in a wide region go only to its subregions."""
    for axis, size in region_sizes.items():
        region_column = f"region_{axis}"
        replicated = events.selectExpr(
            "*",
            f"{_intervals_in_range_sql(axis, search_ranges[axis], size)} AS _region",
        )
        if region_column in events.columns:
            replicated = replicated.filter(
                f"floor(_region / {_WIDE_REGION_FACTOR}) = {region_column}"
            ).drop(region_column)
        events = replicated.withColumnRenamed("_region", region_column)
    return events


def _is_inside_region(region_sizes: dict[str, int]) -> str:
    """Return a SQL predicate for events inside their assigned region rather than in its surrounding margin."""
    return " AND ".join(
        f"floor({axis} / {size}) = region_{axis}" for axis, size in region_sizes.items()
    )


def _count_repeats_in_regions(
    region_events: DataFrame,
    radius: int,
    days: int,
    region_sizes: dict[str, int],
    carried: Sequence[str],
) -> DataFrame:
    """Count near repeats for the events inside regions that each fit in one block."""
    block_rows = _get_block_rows(region_events)
    region_width = region_sizes["x"]
    region_days = region_sizes["day"]
    output_columns = [*_EVENT, *carried]

    def count_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_block(
            batches, _NUMERIC_REGION_KEY, block_rows, as_arrow=["kind", *carried]
        ):
            if (is_inside := chunk["is_own"]).any():
                # Offset the regions along x, margins included, so they can share one grid.
                shifted_x = (
                    chunk["x"]
                    - chunk["region_x"] * region_width
                    + chunk["block"] * (region_width + 2 * radius)
                )
                points = np.stack(
                    [shifted_x, chunk["y"] - chunk["region_y"] * region_width], axis=1
                )
                times = chunk["day"] - chunk["region_day"] * region_days
                unique_indices, event_codes = arrays.factorize_rows(times, *points.T)
                counts = np.zeros((len(_REPEAT_COLUMNS), len(unique_indices)), np.int64)
                query_mask = is_inside[unique_indices]
                counts[:, query_mask] = grid.repeats(
                    points[unique_indices],
                    times[unique_indices],
                    np.bincount(event_codes),
                    query_mask,
                    days,
                    radius,
                )
                output_indices = (
                    np.flatnonzero(is_inside) if carried else unique_indices[query_mask]
                )
                result = {
                    name: chunk[name].take(output_indices) for name in output_columns
                } | dict(zip(_REPEAT_COLUMNS, counts[:, event_codes[output_indices]]))
                yield from pa.table(result).to_batches()

    # Derived columns are added after the shuffle. The assigned region is shuffled only as an offset from the region
    # containing the event, which is usually 0 and so compresses well.
    offset_exprs = {
        f"step_{axis}": f"region_{axis} - floor({axis} / {size})"
        for axis, size in region_sizes.items()
    }
    region_exprs = {
        f"region_{axis}": f"floor({axis} / {size}) + step_{axis}"
        for axis, size in region_sizes.items()
    }
    projected = region_events.select(
        *carried, *region_sizes, *map(F.expr, named(offset_exprs)), "kind"
    )
    partitioned = projected.repartition("kind", *map(F.expr, region_exprs.values()))
    partitioned = with_columns(
        partitioned, **region_exprs, kind_hash="xxhash64(kind)"
    ).drop(*offset_exprs)
    # Spark compares the first sort key fastest, so lead with a hash that distinguishes regions.
    sorted_events = partitioned.sortWithinPartitions(
        F.xxhash64(*_NUMERIC_REGION_KEY), *_NUMERIC_REGION_KEY
    )
    return with_columns(
        sorted_events, is_own=_is_inside_region(region_sizes)
    ).mapInArrow(
        count_partition_repeats,
        _repeat_counts_schema(region_events.select(output_columns)),
    )


def _count_repeats_in_tiles(
    region_events: DataFrame, radius: int, days: int
) -> DataFrame:
    """Count near repeats for the distinct events inside dense regions, using small tiles and short periods.

    Each node of a tile's k-d tree keeps its events sorted by time, so a node entirely within the radius is counted
    in one step. The cost scales with the boundary of the search circle rather than the number of pairs.
    """
    period_days = 4 * days
    points = region_events.filter("is_own").selectExpr(
        "*", f"floor(day / {period_days}) AS period"
    )
    sites = region_events.selectExpr(
        "*", f"{_intervals_in_range_sql('day', days, period_days)} AS period"
    )

    def count_repeats(tree: KdTree, query_rows: Columns, site_rows: Columns) -> Columns:
        counts = grid.query_repeats_in_tree(
            tree,
            site_rows["day"],
            site_rows["value"],
            query_rows["point"],
            query_rows["day"],
            days,
            radius,
        )
        return {name: query_rows[name] for name in _EVENT} | dict(
            zip(_REPEAT_COLUMNS, counts)
        )

    schema = _repeat_counts_schema(region_events.select(_EVENT))
    join_keys = [*_NUMERIC_REGION_KEY, "period"]
    repeat_counts, has_split_sites = _search_tiles(
        points, sites, radius, count_repeats, schema, "true", join_keys, ["kind", "day"]
    )
    sum_exprs = {name: f"sum({name})" for name in ("earlier", "later", "same_spot")}
    return (
        aggregate(repeat_counts, _EVENT, **sum_exprs, since="min(since)")
        if has_split_sites
        else repeat_counts
    )


def _count_repeats_in_dense_regions(
    region_events: DataFrame,
    radius: int,
    days: int,
    region_sizes: dict[str, int],
    carried: Sequence[str],
) -> DataFrame:
    """Count near repeats for the materialized events inside dense regions, deduplicating them before the search."""
    distinct_events = materialize(
        aggregate(region_events, [*_REGION, "x", "y", "day"], value="count(*)")
    )
    repeat_counts = _count_repeats_in_tiles(
        with_columns(
            distinct_events,
            kind_hash="xxhash64(kind)",
            is_own=_is_inside_region(region_sizes),
        ),
        radius,
        days,
    )
    if not carried:
        return repeat_counts
    interior_events = region_events.filter(_is_inside_region(region_sizes)).select(
        *_EVENT, *carried
    )
    return Lookup(repeat_counts).join(
        interior_events, ["x", "y", "day", "kind"], null_safe=True
    )


def count_near_repeats(
    events: DataFrame, radius: int, days: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Count near repeats for events with columns ``kind``, ``x``, ``y`` and an integer ``day``.

    Near repeats are events of the same kind, at most ``radius`` away and 1 to ``days`` days apart. The result has
    one row per distinct event, with the counts ``earlier``, ``later`` and ``same_spot`` (earlier events at the same
    location), plus ``days_since`` the latest earlier event, or null. If ``carried`` lists pass-through columns, every
    row of ``events`` is returned with those columns instead, which avoids joining the counts back.

    Events are partitioned into wide spatiotemporal regions, so only those near a boundary are replicated. A region
    that fits in one block is searched directly. Denser regions are split into narrow regions, and any that still
    exceed one block are split into tiles.
    """
    search_ranges = {"x": radius, "y": radius, "day": days}
    region_events, decoded_kind = _encode_kinds(
        materialize(events.select(*_EVENT, *carried))
    )
    partial_results = []
    for scale in (_WIDE_REGION_FACTOR, 1):
        region_sizes = {
            axis: scale * _REGION_SIZE_FACTORS[axis] * search_range
            for axis, search_range in search_ranges.items()
        }
        region_events = _replicate_to_regions(
            region_events, search_ranges, region_sizes
        )
        dense_regions = Lookup(
            aggregate(region_events, _REGION, events="count(*)").filter(
                f"events > {_get_block_rows(events)}"
            )
        )
        sparse_events = dense_regions.join(
            region_events, _REGION, "anti", null_safe=True
        )
        partial_results.append(
            _count_repeats_in_regions(
                sparse_events, radius, days, region_sizes, carried
            )
        )
        if not dense_regions.figures["entries"]:
            break
        region_events = materialize(
            dense_regions.join(region_events, _REGION, "semi", null_safe=True)
        )
    else:
        partial_results.append(
            _count_repeats_in_dense_regions(
                region_events, radius, days, region_sizes, carried
            )
        )
    repeat_counts = reduce(DataFrame.unionByName, partial_results).withColumn(
        "kind", decoded_kind
    )
    return repeat_counts.selectExpr(
        "* EXCEPT (since)", f"int(nullif(since, {days + 1})) AS days_since"
    )


def find_nearest_site(points: DataFrame, sites: DataFrame, radius: int) -> DataFrame:
    """Return ``x``, ``y``, the nearest ``site`` and its ``squared_distance`` for each point with a site in range.

    ``points`` must be distinct. ``sites`` has ``x``, ``y`` and an integer ``site``; ties go to the smallest ``site``.
    Both DataFrames are read twice, so materialize expensive inputs first.
    """

    def find_nearest(tree: KdTree, query_rows: Columns, site_rows: Columns) -> Columns:
        nearest_indices, squared_distances = tree.nearest(query_rows["point"])
        has_match = nearest_indices >= 0
        site_ids = site_rows["value"][nearest_indices[has_match]]
        return {
            "x": query_rows["x"][has_match],
            "y": query_rows["y"][has_match],
            "site": site_ids,
            "squared_distance": squared_distances[has_match],
        }

    schema = "x BIGINT, y BIGINT, site BIGINT, squared_distance BIGINT"
    matches, has_split_sites = _search_tiles(
        points,
        sites.selectExpr("x", "y", "site AS value"),
        radius,
        find_nearest,
        schema,
    )
    if not has_split_sites:
        return matches
    nearest_matches = aggregate(
        matches, ["x", "y"], best="min(struct(squared_distance, site))"
    )
    return nearest_matches.selectExpr("x", "y", "best.site", "best.squared_distance")


def find_core_points(points: DataFrame, radius: int, min_weight: int) -> DataFrame:
    """Return ``x`` and ``y`` of the distinct points with a total ``weight`` of at least ``min_weight`` in range."""

    def sum_neighbour_weights(
        tree: KdTree, query_rows: Columns, site_rows: Columns
    ) -> Columns:
        thresholds = np.where(query_rows["site_blocks"] == 1, min_weight, 1)
        weights = tree.weight_within(
            query_rows["point"], site_rows["value"], min_weight, thresholds
        )
        meets_threshold = weights >= thresholds
        return {
            "x": query_rows["x"][meets_threshold],
            "y": query_rows["y"][meets_threshold],
            "weight": weights[meets_threshold],
        }

    sites = points.selectExpr("x", "y", "weight AS value")
    schema = "x BIGINT, y BIGINT, weight BIGINT"
    block_weights, has_split_sites = _search_tiles(
        points,
        sites,
        radius,
        sum_neighbour_weights,
        schema,
        worthwhile=f"sum(value) >= {min_weight}",
    )
    total_weights = (
        aggregate(block_weights, ["x", "y"], weight="sum(weight)")
        if has_split_sites
        else block_weights
    )
    return total_weights.filter(f"weight >= {min_weight}").select("x", "y")


def _pack_coordinates(x: str, y: str) -> str:
    """Return SQL that packs ``(x, y)`` into one order-preserving integer. Magnitudes must be below 2**30."""
    return f"({x} * {_COORDINATE_RANGE}L + {y} + {_COORDINATE_RANGE // 2})"


def _unpack_coordinates(packed: str) -> dict[str, str]:
    return {
        "x": f"shiftright({packed}, 31)",
        "y": f"pmod({packed}, {_COORDINATE_RANGE}L) - {_COORDINATE_RANGE // 2}",
    }


def _cluster_core_cells(
    core_points: DataFrame, radius: int, cell_size: int
) -> DataFrame:
    """Assign each cell containing core points to a ``cluster``, identified by the cluster's smallest packed point.

    All points in a cell are neighbours of each other (Gunawan, 2013), so only cells need to be linked. The closest
    pair between two cells is always among the outermost points of their rows, or of their columns if the cells are
    vertically aligned.
    """
    scanlines = core_points.selectExpr(
        *(f"floor({axis} / {cell_size}) AS cell_{axis}" for axis in "xy"),
        f"{_pack_coordinates('x', 'y')} AS spot",
        "stack(2, true, y, x, false, x, y) AS (sideways, line, place)",
    )
    extents = aggregate(
        scanlines,
        [*_CELL, "sideways", "line"],
        low="min(place)",
        high="max(place)",
        spot="min(spot)",
    )
    boundaries = materialize(
        aggregate(
            extents,
            [*_CELL, "sideways"],
            rim="collect_list(struct(line, low, high))",
            spot="min(spot)",
        )
    )

    max_offset = (radius - 1) // cell_size + 1
    east_offsets = ", ".join(
        struct(dx=str(dx), dy=str(dy))
        for dx in range(1, max_offset + 1)
        for dy in range(-max_offset, max_offset + 1)
    )
    north_offsets = ", ".join(
        struct(dx="0", dy=str(dy)) for dy in range(1, max_offset + 1)
    )
    probes = boundaries.selectExpr(
        "*", f"inline(if(sideways, array({east_offsets}), array({north_offsets})))"
    ).selectExpr(
        "cell_x + dx AS cell_x",
        "cell_y + dy AS cell_y",
        "sideways",
        "rim AS own_rim",
        "spot AS source",
    )
    squared_distance = (
        "(b.low - a.high) * (b.low - a.high) + (b.line - a.line) * (b.line - a.line)"
    )
    within_radius = (
        f"exists(own_rim, a -> exists(rim, b -> {squared_distance} <= {radius**2}))"
    )
    edges = probes.join(boundaries, [*_CELL, "sideways"]).filter(within_radius)
    self_loops = boundaries.filter("sideways").selectExpr(
        "spot AS source", "spot AS target"
    )
    components = connected_components(
        edges.selectExpr("source", "spot AS target").union(self_loops)
    )
    return components.selectExpr(
        *(
            f"floor(({coordinate}) / {cell_size}) AS cell_{axis}"
            for axis, coordinate in _unpack_coordinates("node").items()
        ),
        "component AS cluster",
    )


def run_dbscan(points: DataFrame, radius: int, min_weight: int) -> DataFrame:
    """Run exact DBSCAN on distinct, materialized points with a ``weight`` column.

    Adds ``role``, ``cluster_x`` and ``cluster_y``. A cluster is identified by its smallest core point. A border point
    joins the cluster of its nearest core point, with ties going to the smallest, so the result does not depend on
    traversal order.
    """
    cell_size = math.isqrt(radius**2 // 2) + 1
    core_points = materialize(find_core_points(points, radius, min_weight))
    clusters = Lookup(_cluster_core_cells(core_points, radius, cell_size))
    nearest_cores = find_nearest_site(
        points,
        core_points.selectExpr("x", "y", f"{_pack_coordinates('x', 'y')} AS site"),
        radius,
    )
    core_cell_exprs = {
        f"cell_{axis}": f"floor(({coordinate}) / {cell_size})"
        for axis, coordinate in _unpack_coordinates("site").items()
    }
    assignments = clusters.join(
        with_columns(nearest_cores, **core_cell_exprs), _CELL
    ).selectExpr(
        "x",
        "y",
        "if(squared_distance = 0, 'core', 'border') AS role",
        *(
            f"{coordinate} AS cluster_{axis}"
            for axis, coordinate in _unpack_coordinates("cluster").items()
        ),
    )
    return (
        Lookup(assignments)
        .join(points, ["x", "y"], "left")
        .withColumn("role", F.expr("coalesce(role, 'noise')"))
    )
