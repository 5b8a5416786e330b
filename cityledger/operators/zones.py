"""Spatially join points and shapes to zones: a layer of detailed polygons, such as districts.

The layer is indexed on a fine grid. Interior cells are run-length encoded, so most points need one hash probe and no
geometry test. A boundary cell stores only the few edges that pass through it, plus the contribution of all other
edges to the ray-casting crossing count. The cost per point therefore does not grow with boundary complexity.

A shape may intersect a zone in many cells but must be emitted once. It is first paired with each zone whose bounding
box it overlaps, then tested against that zone's cells, which are stored in a single row, grouped by grid column. This
produces no duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from cityledger.functions import geometry, predicates
from cityledger.functions.sql import aggregate, bind, literal, quote, struct
from cityledger.operators.lookup import (
    Lookup,
    get_broadcast_limit,
    get_shuffle_partitions,
)
from cityledger.threads import run_concurrently

_CELLS_PER_VERTEX = 16
_MIN_CELLS = 4096
_MAX_CELLS_PER_SIDE = 2**30
_VERTICES_PER_TASK = 4096
_EDGE_BYTES = 64
_BLOCK_ROWS = 16
_TILE_CELLS = 64
_TILE = ["_tile_col", "_tile_row"]
_BLOCK = ["_col", "_block"]
_INDEX_COLUMNS = [*_BLOCK, "_first", "_last", "_outside", "_edges", "_zone"]


def _cell_covers(
    x: str, y: str, edges: str = "_edges", outside_parity: str = "_outside"
) -> str:
    """Return a SQL predicate for whether an index row's zone covers a point in one of that row's cells.

    Edges east of the cell cancel in pairs along their rings. What remains is a parity flip at the y where a stored
    edge exits the cell's column (``exit_y``), and one for each edge that exits it above the cell (``_outside``).
    Each polygon of a zone has its own XOR mask (``mark``), so overlapping polygons do not cancel each other.
    """
    parity = predicates.ray_casting_step("_state", "_edge", x, y, "_edge.mark")
    step = f"(_state, _edge) -> ({parity}) ^ if(_edge.exit_y > {y}, _edge.mark, 0L)"
    return f"({edges} IS NULL OR aggregate({edges}, {outside_parity}, {step}) != 0)"


def _replicate_to_tiles(df: DataFrame, cell_bbox: str) -> DataFrame:
    """Replicate each row to every square tile overlapped by ``cell_bbox``, its bounding box in cell coordinates."""
    for tile, axis in zip(_TILE, "xy"):
        first, last = (
            f"{cell_bbox}.{axis}{bound} div {_TILE_CELLS}" for bound in ("min", "max")
        )
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS {tile}")
    return df


def _group_index_by_zone(cells: DataFrame) -> list[Lookup]:
    """Build two lookups: the tiles each zone's bounding box overlaps, and its cell runs for each column of that box."""
    runs = cells.filter(f"_block = _first div {_BLOCK_ROWS}")
    bbox = struct(
        xmin="min(_col)", ymin="min(_first)", xmax="max(_col)", ymax="max(_last)"
    )
    tiles = _replicate_to_tiles(
        aggregate(runs, ["_zone"], _zone_box=bbox).selectExpr(
            "*", "_zone._id AS _zone_id"
        ),
        "_zone_box",
    )
    run = "struct(_first, _last, _outside, _edges)"
    columns = aggregate(
        runs, ["_zone._id AS _zone_id", "_col"], runs=f"collect_list({run})"
    )
    zones = aggregate(
        columns, ["_zone_id"], filled="sort_array(collect_list(struct(_col, runs)))"
    )
    padding = "array_repeat(slice(one.runs, 1, 0), coalesce(one._col - get(filled, place - 1)._col - 1, 0))"
    padded_columns = f"flatten(transform(filled, (one, place) -> concat({padding}, array(one.runs))))"
    zone_columns = zones.selectExpr("_zone_id", f"{padded_columns} AS _columns")
    return run_concurrently(
        cells.sparkSession, lambda: Lookup(tiles), lambda: Lookup(zone_columns)
    )


class ZoneIndex:
    """Spatial index of a zone layer, built from a DataFrame with a ``shape`` column and attributes to add to matches.

    Zones include their boundaries, exclude their holes, and may overlap or be duplicated. Rows without a polygon
    match nothing. ``cell_size`` affects performance only; by default it is derived from the layer's vertex density.
    """

    def __init__(self, zones: DataFrame, cell_size: float | None = None):
        self.attributes = [name for name in zones.columns if name != "shape"]
        polygons = zones.filter(geometry.is_polygonal("shape"))
        stats = aggregate(
            polygons,
            [],
            xmin="coalesce(min(shape.xmin), 0D)",
            ymin="coalesce(min(shape.ymin), 0D)",
            xmax="coalesce(max(shape.xmax), 0D)",
            ymax="coalesce(max(shape.ymax), 0D)",
            area="coalesce(sum(pow(greatest(shape.xmax - shape.xmin, shape.ymax - shape.ymin), 2)), 0D)",
            vertices=f"coalesce(sum({geometry.vertex_count('shape')}), 0)",
        ).collect()[0]
        self._box = {side: literal(stats[side]) for side in geometry.BBOX_FIELDS}
        target_cell_size = cell_size or math.sqrt(
            stats.area / max(stats.vertices * _CELLS_PER_VERTEX, _MIN_CELLS)
        )
        extent = max(stats.xmax - stats.xmin, stats.ymax - stats.ymin)
        self._cell_size = literal(
            float(max(target_cell_size, extent / _MAX_CELLS_PER_SIDE)) or 1.0
        )
        num_partitions = min(
            stats.vertices // _VERTICES_PER_TASK + 1, get_shuffle_partitions(zones)
        )
        self._polygons = polygons
        self._vertices = stats.vertices
        self._cells = Lookup(self._cut_into_cells(num_partitions))

    @property
    def path(self) -> str:
        """Storage path of the index."""
        return self._cells.path

    def _index(self, axis: str, coordinate: str) -> str:
        """Return SQL for the grid column (axis x) or row (axis y) of a coordinate within the layer's bounding box."""
        return f"int(({coordinate} - {self._box[axis + 'min']}) / {self._cell_size})"

    def _overlaps(self, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
        bbox = self._box
        return (
            f"({xmax} >= {bbox['xmin']} AND {xmin} <= {bbox['xmax']} "
            f"AND {ymax} >= {bbox['ymin']} AND {ymin} <= {bbox['ymax']})"
        )

    def _edges(self) -> DataFrame:
        zone = struct(
            _id="monotonically_increasing_id()",
            **{name: quote(name) for name in self.attributes},
        )
        return (
            self._polygons.selectExpr(f"{zone} AS _zone", "shape")
            .selectExpr(
                "_zone",
                f"posexplode({predicates.part_edges('shape')}) AS (part, edges)",
            )
            .selectExpr("_zone", "part", "inline(edges)")
        )

    @property
    def is_small(self) -> bool:
        """Whether the layer's edges fit within the broadcast limit."""
        return self._vertices * _EDGE_BYTES <= get_broadcast_limit(self._polygons)

    @cached_property
    def edges(self) -> pa.Table:
        """The edges of a small layer as an Arrow table, with their zone attributes and a ``polygon`` ID."""
        edges = self._edges().selectExpr(
            "xxhash64(_zone._id, part) AS polygon", "* EXCEPT (part)"
        )
        return self._with_attributes(edges, "_zone").toArrow()

    def _cut_into_cells(self, num_partitions: int) -> DataFrame:
        """Sweep down each grid column to build one row per zone and boundary cell or run of interior cells."""
        edges = self._edges().selectExpr(
            "* EXCEPT (part)", "shiftleft(xxhash64(part), 1) AS mark"
        )
        west = self._index("x", "least(x1, x2)")
        east = self._index("x", "greatest(x1, x2)")
        south = self._index("y", "y1")
        north = self._index("y", "y2")
        return edges.sparkSession.sql(
            f"""
            WITH by_column AS (
                SELECT /*+ REPARTITION({num_partitions}, _col) */ *,
                       if(_col < {east}, if(x1 > x2, y1, y2), double('-inf')) AS exit_y
                FROM {{edges}} LATERAL VIEW explode(sequence({west}, {east})) AS _col
            ), on_border AS (
                SELECT _col, _row, _zone, collect_list(struct(x1, y1, x2, y2, exit_y, mark)) AS edges,
                       bit_xor(if(_col < {east} AND _row = {south}, mark, 0L)) AS exits
                FROM by_column LATERAL VIEW explode(sequence({south}, {north})) AS _row
                GROUP BY _col, _row, _zone
            ), swept AS (
                SELECT *, bit_xor(exits) OVER downward AS below, lead(_row) OVER downward AS next_border
                FROM on_border
                WINDOW downward AS (PARTITION BY _col, _zone ORDER BY _row DESC)
            ), runs AS (
                SELECT _col, _zone, stack(2, _row, _row, below ^ exits, edges, next_border + 1, _row - 1, below, NULL)
                       AS (_first, _last, _outside, _edges)
                FROM swept
            )
            SELECT _col, int(block) AS _block, _first, _last, _outside, _edges, _zone
            FROM (SELECT * FROM runs WHERE _edges IS NOT NULL OR (_outside != 0 AND _first <= _last))
            LATERAL VIEW explode(sequence(_first div {_BLOCK_ROWS}, _last div {_BLOCK_ROWS})) AS block
            """,
            edges=edges,
        )

    def _with_attributes(self, matches: DataFrame, *drop_columns: str) -> DataFrame:
        attributes = [
            f"_zone.{quote(name)} AS {quote(name)}" for name in self.attributes
        ]
        return matches.selectExpr(f"* EXCEPT ({', '.join(drop_columns)})", *attributes)

    def place_points(
        self,
        points: DataFrame,
        x: str = "longitude",
        y: str = "latitude",
        keep_unplaced: bool = False,
    ) -> DataFrame:
        """Join each point to every covering zone's attributes. ``keep_unplaced`` keeps unmatched points, with nulls."""
        in_bounds = self._overlaps(x, y, x, y)
        column = self._index("x", x)
        row = self._index("y", y)
        cell_exprs = {
            "_col": column,
            "_block": f"int({row} div {_BLOCK_ROWS})",
            "_row": row,
        }
        probes = points.selectExpr(
            "*",
            *(
                f"if({in_bounds}, {expr}, NULL) AS {name}"
                for name, expr in cell_exprs.items()
            ),
        )
        in_run = "_row BETWEEN _first AND _last"
        if keep_unplaced:
            joined = self._cells.join(
                probes, _BLOCK, "left", where=f"{in_run} AND {_cell_covers(x, y)}"
            )
        else:
            # The predicate loops over an array, which Spark's codegen does not support. A generator keeps it out of the
            # join, so the join still uses codegen and filters on other columns can still be pushed down to the scan.
            candidates = self._cells.join(probes, _BLOCK, where=in_run)
            joined = candidates.selectExpr(
                "*", f"explode(if({_cell_covers(x, y)}, array(1), NULL)) AS _covered"
            )
        return self._with_attributes(joined.drop("_covered"), *_INDEX_COLUMNS, "_row")

    @cached_property
    def _by_zone(self) -> list[Lookup]:
        return _group_index_by_zone(self._cells.frame)

    @cached_property
    def _as_one_zone(self) -> list[Lookup]:
        return _group_index_by_zone(
            self._cells.frame.selectExpr(
                "* EXCEPT (_zone)", f"{struct(_id='0L')} AS _zone"
            )
        )

    def place_shapes(self, shapes: DataFrame) -> DataFrame:
        """Return one row per intersecting ``shape`` and zone, with the zone's attributes in place of the shape."""
        return self._with_attributes(self._matches(shapes, *self._by_zone), "_zone")

    def shapes_within(self, shapes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per shape that intersects any zone. ``key`` must uniquely identify the input rows."""
        if self._cells.is_small:
            return self._matches(shapes, *self._as_one_zone).drop("_zone")
        return (
            self._matches(shapes, *self._by_zone)
            .drop("_zone")
            .dropDuplicates(list(key))
        )

    def neighbours(self, attribute: str) -> DataFrame:
        """Return the pairs of different values (``attribute``, ``neighbour``) whose zones intersect, in both orders.

        Two zones intersect if and only if an edge of one intersects the other, so each edge is matched as a linestring.
        """
        endpoints = (
            f"array(array(array({struct(x='x1', y='y1')}, {struct(x='x2', y='y2')})))"
        )
        bbox = dict(
            zip(geometry.BBOX_FIELDS, ("least(x1, x2)", "y1", "greatest(x1, x2)", "y2"))
        )
        line = struct(kind="'LINESTRING'", parts=endpoints, **bbox)
        value = f"_zone.{quote(attribute)}"
        lines = self._edges().selectExpr(f"{value} AS one", f"{line} AS shape")
        pairs = (
            self._matches(lines, *self._by_zone)
            .selectExpr("one", f"{value} AS other")
            .filter("one != other")
        )
        return (
            pairs.selectExpr("stack(2, one, other, other, one)")
            .toDF(attribute, "neighbour")
            .distinct()
        )

    def _meets_zone(self) -> str:
        """Return SQL testing whether a part of the shape starts in the zone or the shape intersects its boundary."""
        x, y = "_part[0][0].x", "_part[0][0].y"
        column = f"get(_columns, {self._index('x', x)} - _zone_box.xmin)"
        in_run = f"{self._index('y', y)} BETWEEN _run._first AND _run._last"
        is_covered = f"exists({column}, _run -> {in_run} AND {_cell_covers(x, y, '_run._edges', '_run._outside')})"
        starts_inside = f"exists(shape.parts, _part -> {self._overlaps(x, y, x, y)} AND {is_covered})"

        west = "greatest(_own_box.xmin, _zone_box.xmin)"
        east = "least(_own_box.xmax, _zone_box.xmax)"
        columns = f"slice(_columns, {west} - _zone_box.xmin + 1, greatest({east} - {west} + 1, 0))"
        on_boundary = "_run._edges IS NOT NULL AND _run._first >= _own_box.ymin AND _run._first <= _own_box.ymax"
        edges = f"flatten(filter(flatten({columns}), _run -> {on_boundary})._edges)"
        candidate_edges = f"filter({edges}, _border -> {predicates.edge_overlaps_box('_border', 'shape')})"
        covers_endpoint = predicates.covers("_outline", "_border.x1", "_border.y1")
        any_edge_intersects = f"exists(_nearby, _border -> {covers_endpoint} OR {predicates.intersects_edge('_outline', '_border')})"
        intersects_boundary = bind(
            "_outline", predicates.outline("shape"), any_edge_intersects
        )
        return f"{starts_inside} OR {bind('_nearby', candidate_edges, f'size(_nearby) > 0 AND {intersects_boundary}')}"

    def _matches(self, shapes: DataFrame, tiles: Lookup, zones: Lookup) -> DataFrame:
        """Join each shape to every ``_zone`` it intersects, and drop the ``shape`` column.

        A pair is a candidate only in the tile that contains the south-west corner of its bounding boxes' intersection.
        """
        clipped_bbox = {
            side: self._index(
                side[0],
                f"{'greatest' if side.endswith('min') else 'least'}(shape.{side}, {bound})",
            )
            for side, bound in self._box.items()
        }
        shapes_in_bounds = shapes.filter(
            self._overlaps(*(f"shape.{side}" for side in geometry.BBOX_FIELDS))
        )
        probes = _replicate_to_tiles(
            shapes_in_bounds.selectExpr("*", f"{struct(**clipped_bbox)} AS _own_box"),
            "_own_box",
        )
        reference_tile = (
            f"greatest(_own_box.{axis}min, _zone_box.{axis}min) div {_TILE_CELLS}"
            for axis in "xy"
        )
        join_conditions = [
            predicates.boxes_overlap("_own_box", "_zone_box"),
            *map("{} = {}".format, _TILE, reference_tile),
        ]
        candidates = tiles.join(probes, _TILE, where=" AND ".join(join_conditions))
        matches = zones.join(candidates, ["_zone_id"], "semi", where=self._meets_zone())
        return matches.drop(*_TILE, "_own_box", "_zone_box", "_zone_id", "shape")
