"""Spatial joins between two large tables, such as incidents and buildings.

Candidate pairs come from an equi-join on a hierarchical grid, each level four times coarser than the last. A pair is
joined at the finest level whose cell size fits the larger bounding box, so no shape spans more than four cells of a
level, regardless of its size. Only the larger shape is indexed at that level: smaller shapes probe it and are not
compared with each other there. Skewed cells are also split on the probe side. A pair is emitted only in the cell that
contains the south-west corner of the bounding boxes' intersection, so no deduplication is needed afterwards (the
reference point method; Dittrich and Seeger, ICDE 2000).

A cell that is dense on both sides is recursively subdivided 4x4, as in a quadtree, for as long as that separates its
rows. Rows in different subcells are never compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cityledger.functions import geometry, predicates
from cityledger.functions.sql import (
    aggregate,
    with_column_no_inline,
    literal,
    literals,
    struct,
    with_columns,
)
from cityledger.operators.lookup import Lookup
from cityledger.storage import materialize
from cityledger.threads import run_concurrently

DENSE_CELL_ROWS_SETTING = "spark.cityledger.crowdedCellRows"
DEFAULT_DENSE_CELL_ROWS = 128

_MIN_CELL_SIZE = 2.0**-15
_GRID_KEY = ["_grid", "_col", "_row"]
_MAX_SUBDIVISIONS = 6


def _grid_level_sql(bbox: str) -> str:
    extent = f"greatest({bbox}.xmax - {bbox}.xmin, {bbox}.ymax - {bbox}.ymin, {_MIN_CELL_SIZE}D)"
    return f"int(least(ceil(log(4, {extent} / {_MIN_CELL_SIZE}D)), 500))"


def _cell_index_sql(coordinate: str, depth: int | str = 0) -> str:
    return f"floor({coordinate} / ({_MIN_CELL_SIZE}D * pow(4, _grid - {depth})))"


def _cell_ranges(bbox: str, depth: int) -> dict[str, tuple[str, str]]:
    """Return SQL for the grid column and row ranges of a bounding box, clipped to the parent cell when subdividing."""
    ranges = {}
    for index_col, axis in (("_col", "x"), ("_row", "y")):
        first, last = (
            _cell_index_sql(f"{bbox}.{axis}{bound}", depth) for bound in ("min", "max")
        )
        ranges[index_col] = (
            (
                f"greatest({first}, 4 * {index_col})",
                f"least({last}, 4 * {index_col} + 3)",
            )
            if depth
            else (first, last)
        )
    return ranges


def _replicate_to_cells(df: DataFrame, bbox: str, depth: int = 0) -> DataFrame:
    """Replicate each row to every cell that its bounding box overlaps at its ``_grid`` level."""
    for index_col, (first, last) in _cell_ranges(bbox, depth).items():
        df = with_columns(df, **{index_col: f"explode(sequence({first}, {last}))"})
    return df


def _build_grid_index(df: DataFrame, bbox: str) -> Lookup:
    """Index each row by cell, at the grid level that fits its bounding box."""
    return Lookup(
        _replicate_to_cells(
            df.selectExpr("*", f"{_grid_level_sql(bbox)} AS _grid"), bbox
        ),
        levels="collect_set(_grid)",
    )


def _deduplicate_indexed_rows(index: Lookup, bbox: str) -> DataFrame:
    is_first_cell = f"_col = {_cell_index_sql(bbox + '.xmin')} AND _row = {_cell_index_sql(bbox + '.ymin')}"
    return index.frame.filter(is_first_cell).drop(*_GRID_KEY)


def _find_cells_to_subdivide(
    indexed: DataFrame, index_bbox: str, probes: DataFrame, probe_bbox: str, depth: int
) -> Lookup | None:
    """Find cells that are dense on both sides and where subdividing would at least halve the comparisons."""
    threshold = int(
        indexed.sparkSession.conf.get(
            DENSE_CELL_ROWS_SETTING, str(DEFAULT_DENSE_CELL_ROWS)
        )
    )
    if (
        aggregate(indexed, _GRID_KEY, rows="count(*)")
        .filter(f"rows > {threshold}")
        .isEmpty()
    ):
        return None

    def find_dense_cells(df: DataFrame, bbox: str) -> DataFrame:
        """Return dense cells with the mean subcell count per row and the intersection of their rows' bounding boxes."""
        subcell_count = " * ".join(
            f"({last} - {first} + 1)"
            for first, last in _cell_ranges(bbox, depth + 1).values()
        )
        intersection = {
            side: f"{'max' if side.endswith('min') else 'min'}({bbox}.{side})"
            for side in geometry.BBOX_FIELDS
        }
        in_range_rows = df.filter(
            f"greatest(abs(double(_col)), abs(double(_row))) < {2**48}"
        )
        cells = aggregate(
            in_range_rows,
            _GRID_KEY,
            rows="count(*)",
            **{bbox: struct(pieces=f"avg({subcell_count})", **intersection)},
        )
        return cells.filter(f"rows > {threshold}").drop("rows")

    dense_cells = find_dense_cells(indexed, index_bbox).join(
        find_dense_cells(probes, probe_bbox), _GRID_KEY
    )
    should_subdivide = f"_left.pieces * _right.pieces <= 8 AND NOT {predicates.boxes_overlap('_left', '_right')}"
    cells = Lookup(dense_cells.filter(should_subdivide).select(*_GRID_KEY))
    return cells if cells.figures["entries"] else None


def _probe_grid_index(
    index: Lookup, probes: DataFrame, probe_bbox: str, level_op: str
) -> DataFrame:
    """Join probes to the index by cell, at each level where ``index level <level_op> probe level`` holds."""
    probe_levels = probes.selectExpr(
        "*",
        f"explode(array({literals(sorted(index.figures['levels']) or [0])})) AS _grid",
    )
    probes = _replicate_to_cells(
        probe_levels.filter(f"_grid {level_op} {_grid_level_sql(probe_bbox)}"),
        probe_bbox,
    )
    index_bbox = "_left" if probe_bbox == "_right" else "_right"
    candidate_dfs = []
    for depth in range(_MAX_SUBDIVISIONS + 1):
        dense_cells = (
            _find_cells_to_subdivide(index.frame, index_bbox, probes, probe_bbox, depth)
            if depth < _MAX_SUBDIVISIONS
            else None
        )
        leaf_probes = (
            dense_cells.join(probes, _GRID_KEY, "anti") if dense_cells else probes
        )
        candidate_dfs.append(
            index.join(leaf_probes, _GRID_KEY).selectExpr("*", f"{depth} AS _cuts")
        )
        if not dense_cells:
            break
        index = Lookup(
            _replicate_to_cells(
                dense_cells.join(index.frame, _GRID_KEY, "semi"), index_bbox, depth + 1
            )
        )
        probes = materialize(
            _replicate_to_cells(
                dense_cells.join(probes, _GRID_KEY, "semi"), probe_bbox, depth + 1
            )
        )
    return reduce(DataFrame.unionByName, candidate_dfs)


def _filter_overlapping_pairs(candidates: DataFrame) -> DataFrame:
    """Keep exactly one row per pair whose ``_left`` and ``_right`` bounding boxes overlap."""
    return candidates.filter(
        f"{predicates.boxes_overlap('_left', '_right')} "
        f"AND _col = {_cell_index_sql('greatest(_left.xmin, _right.xmin)', '_cuts')} "
        f"AND _row = {_cell_index_sql('greatest(_left.ymin, _right.ymin)', '_cuts')}"
    ).drop(*_GRID_KEY, "_cuts")


def find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the pairs of rows that share a join key, with their outlines as ``_left`` and ``_right``."""

    def build_index(df: DataFrame, bbox: str) -> Lookup:
        return _build_grid_index(
            with_column_no_inline(df, bbox, predicates.outline("shape")).drop("shape"),
            bbox,
        )

    left_index, right_index = run_concurrently(
        left.sparkSession,
        lambda: build_index(left, "_left"),
        lambda: build_index(right, "_right"),
    )
    right_larger_pairs = _probe_grid_index(
        right_index, _deduplicate_indexed_rows(left_index, "_left"), "_left", ">="
    )
    left_larger_pairs = _probe_grid_index(
        left_index, _deduplicate_indexed_rows(right_index, "_right"), "_right", ">"
    )
    return right_larger_pairs.unionByName(left_larger_pairs)


def intersects_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per pair whose ``shape`` columns share a point, with the other columns of both."""
    pairs = _filter_overlapping_pairs(find_candidate_pairs(left, right))
    return pairs.filter(predicates.intersects("_left", "_right")).drop(
        "_left", "_right"
    )


def distance_join(
    points: DataFrame,
    shapes: DataFrame,
    max_distance: float = 0.0,
    x: str = "longitude",
    y: str = "latitude",
) -> DataFrame:
    """Return one row per point and ``shape`` at most ``max_distance`` apart, with their planar ``distance``.

    At distance zero the shape covers the point. Geometry is tested once per distinct location rather than per row, so
    repeated addresses add no tests. ``points`` is read twice; materialize it first if it is expensive to compute.
    """
    valid_points = points.filter(geometry.has_finite_coordinates(x, y))
    locations = valid_points.select(x, y).distinct()
    probes = locations.selectExpr(
        "*", f"{struct(xmin=x, ymin=y, xmax=x, ymax=y)} AS _left"
    )
    radius = literal(float(max_distance))
    buffered_bbox = struct(
        **{
            side: f"shape.{side} {sign} {radius}"
            for side, sign in zip(geometry.BBOX_FIELDS, "--++")
        }
    )
    targets = shapes.selectExpr(
        "* EXCEPT (shape)",
        f"{predicates.outline('shape')} AS _outline",
        f"{buffered_bbox} AS _right",
    )
    pairs = _filter_overlapping_pairs(
        _probe_grid_index(_build_grid_index(targets, "_right"), probes, "_left", ">=")
    )
    if max_distance > 0:
        with_distance = with_column_no_inline(
            pairs, "distance", predicates.distance("_outline", x, y, radius)
        )
        matches = with_distance.filter(f"distance <= {radius}")
    else:
        is_on_edge = predicates.intersects_edge(
            "_outline", struct(x1=x, y1=y, x2=x, y2=y)
        )
        covers_point = (
            f"if(_outline.areal, {predicates.covers('_outline', x, y)}, {is_on_edge})"
        )
        matches = pairs.filter(covers_point).selectExpr("*", "0D AS distance")
    return Lookup(matches.drop("_left", "_right", "_outline")).join(
        valid_points, [x, y]
    )
