"""Exact planar spatial predicates, evaluated on geometry edges.

An *outline* is a prepared geometry: ``areal`` (whether it is polygonal), its bounding box, and the edges of each
part. Edges are directed from the lower endpoint (x1, y1) to the upper (x2, y2), so adjacent polygons use identical
arithmetic on a shared boundary and rounding leaves no gap between them. A point is a zero-length edge.

The n edges of a part are split into about sqrt(n) *chunks* of consecutive edges, each with its own bounding box.
Predicates prune chunks by bounding box, so testing a point takes about sqrt(n) steps, and testing two outlines
compares far fewer than all pairs of edges.
"""

from cityledger.functions.geometry import BBOX_FIELDS, is_polygonal
from cityledger.functions.sql import bind, struct

_MIN_EDGES_PER_CHUNK = 16


def part_edges(geom: str) -> str:
    """Return an array of edges for each part of a geometry."""
    upward = struct(x1="_a.x", y1="_a.y", x2="_b.x", y2="_b.y")
    downward = struct(x1="_b.x", y1="_b.y", x2="_a.x", y2="_a.y")
    num_edges = "greatest(size(_path) - 1, 1)"
    edges = (
        f"zip_with(slice(_path, 1, {num_edges}), slice(_path, -{num_edges}, {num_edges}), "
        f"(_a, _b) -> if(_a.y <= _b.y, {upward}, {downward}))"
    )
    return (
        f"transform({geom}.parts, _part -> flatten(transform(_part, _path -> {edges})))"
    )


def outline(geom: str) -> str:
    bbox = {field: f"{geom}.{field}" for field in BBOX_FIELDS}
    chunk_struct = struct(
        edges="_some",
        xmin="least(array_min(_some.x1), array_min(_some.x2))",
        ymin="array_min(_some.y1)",
        xmax="greatest(array_max(_some.x1), array_max(_some.x2))",
        ymax="array_max(_some.y2)",
    )
    chunk_size = f"greatest(int(sqrt(size(_whole))), {_MIN_EDGES_PER_CHUNK})"
    chunk = bind("_some", f"slice(_whole, _from, {chunk_size})", chunk_struct)
    chunks = f"transform(sequence(1, size(_whole), {chunk_size}), _from -> {chunk})"
    is_single_chunk = (
        f"size({geom}.parts) = 1 AND size(_whole) <= {_MIN_EDGES_PER_CHUNK}"
    )
    part = f"if({is_single_chunk}, array({struct(edges='_whole', **bbox)}), {chunks})"
    return struct(
        areal=is_polygonal(geom),
        parts=f"transform({part_edges(geom)}, _whole -> {part})",
        **bbox,
    )


def boxes_overlap(left: str, right: str) -> str:
    pairs = ((left, right), (right, left))
    return (
        "("
        + " AND ".join(
            f"{low}.{axis}min <= {high}.{axis}max"
            for axis in "xy"
            for low, high in pairs
        )
        + ")"
    )


def _orientation(edge: str, x: str, y: str) -> str:
    """Return the cross product: positive if the point is left of the edge, zero if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def ray_casting_step(
    state: str, edge: str, x: str, y: str, parity_mask: str = "2"
) -> str:
    """Update the ray-casting state for one edge.

    An edge crossing the point's eastward ray toggles ``parity_mask``, which must be even. A point on the edge
    sets bit 0.
    """
    in_x_range = (
        f"{x} >= least({edge}.x1, {edge}.x2) AND {x} <= greatest({edge}.x1, {edge}.x2)"
    )
    return (
        f"CASE WHEN {y} < {edge}.y1 OR {y} > {edge}.y2 THEN {state} "
        f"WHEN {_orientation(edge, x, y)} > 0 THEN if({y} < {edge}.y2, {state} ^ {parity_mask}, {state}) "
        f"WHEN {_orientation(edge, x, y)} = 0 AND {in_x_range} THEN {state} | 1 ELSE {state} END"
    )


def covers(geom: str, x: str, y: str) -> str:
    """Check whether a polygonal outline covers the point, including boundaries but excluding hole interiors."""
    next_state = f"aggregate(_stretch.edges, _so_far, (_state, _edge) -> {ray_casting_step('_state', '_edge', x, y)})"
    ray_hits_bbox = (
        f"{y} >= _stretch.ymin AND {y} <= _stretch.ymax AND {x} <= _stretch.xmax"
    )
    final_state = f"aggregate(_rings, 0, (_so_far, _stretch) -> if({ray_hits_bbox}, {next_state}, _so_far))"
    return f"({geom}.areal AND exists({geom}.parts, _rings -> {final_state} > 0))"


def edge_overlaps_box(edge: str, bbox: str) -> str:
    """Check whether the edge's bounding box overlaps ``bbox``."""
    return (
        f"({edge}.y1 <= {bbox}.ymax AND {edge}.y2 >= {bbox}.ymin "
        f"AND least({edge}.x1, {edge}.x2) <= {bbox}.xmax AND greatest({edge}.x1, {edge}.x2) >= {bbox}.xmin)"
    )


def _edges_intersect(left: str, right: str) -> str:
    def straddles(line: str, edge: str) -> str:
        orientations = (
            _orientation(line, f"{edge}.x{endpoint}", f"{edge}.y{endpoint}")
            for endpoint in (1, 2)
        )
        return (
            " * ".join(f"signum({orientation})" for orientation in orientations)
            + " <= 0"
        )

    return (
        f"({left}.y1 <= {right}.y2 AND {right}.y1 <= {left}.y2 "
        f"AND least({left}.x1, {left}.x2) <= greatest({right}.x1, {right}.x2) "
        f"AND least({right}.x1, {right}.x2) <= greatest({left}.x1, {left}.x2) "
        f"AND {straddles(left, right)} AND {straddles(right, left)})"
    )


def _any_edge_chunk(geom: str, chunk_var: str, condition: str) -> str:
    return f"exists({geom}.parts, {chunk_var}s -> exists({chunk_var}s, {chunk_var} -> {condition}))"


def _intersects_chunk(edge: str, chunk: str) -> str:
    return f"({edge_overlaps_box(edge, chunk)} AND exists({chunk}.edges, _other -> {_edges_intersect(edge, '_other')}))"


def intersects_edge(geom: str, edge: str) -> str:
    """Check whether any edge of the outline intersects the given edge."""
    return _any_edge_chunk(geom, "_their", _intersects_chunk(edge, "_their"))


def intersects(left: str, right: str) -> str:
    """Check whether two outlines intersect: one covers a vertex of a part of the other, or their edges intersect."""

    def covers_part_vertex(outer: str, inner: str) -> str:
        return f"exists({inner}.parts, _inner -> {covers(outer, '_inner[0].edges[0].x1', '_inner[0].edges[0].y1')})"

    chunks_intersect = f"{boxes_overlap('_our', '_their')} AND exists(_our.edges, _own -> {_intersects_chunk('_own', '_their')})"
    crossing = _any_edge_chunk(
        left,
        "_our",
        f"{boxes_overlap('_our', right)} AND {_any_edge_chunk(right, '_their', chunks_intersect)}",
    )
    return f"({covers_part_vertex(left, right)} OR {covers_part_vertex(right, left)} OR {crossing})"


def distance(geom: str, x: str, y: str, max_dist: str) -> str:
    """Return the distance from a point to an outline's nearest edge, or zero if covered. Exact up to ``max_dist``."""
    edge_dx = "(_e.x2 - _e.x1)"
    edge_dy = "(_e.y2 - _e.y1)"
    point_dx = f"({x} - _e.x1)"
    point_dy = f"({y} - _e.y1)"
    projection = f"try_divide({point_dx} * {edge_dx} + {point_dy} * {edge_dy}, {edge_dx} * {edge_dx} + {edge_dy} * {edge_dy})"
    projection_dist = (
        f"hypot({point_dx} - _along * {edge_dx}, {point_dy} - _along * {edge_dy})"
    )
    edge_dist = bind(
        "_along", f"least(greatest({projection}, 0D), 1D)", projection_dist
    )
    # Prune at twice the maximum distance to allow for rounding error.
    in_range = f"greatest(_near.xmin - {x}, {x} - _near.xmax, _near.ymin - {y}, {y} - _near.ymax) <= 2 * {max_dist}"
    chunk_dist = (
        f"if({in_range}, array_min(transform(_near.edges, _e -> {edge_dist})), NULL)"
    )
    return f"if({covers(geom, x, y)}, 0D, array_min(transform(flatten({geom}.parts), _near -> {chunk_dist})))"
