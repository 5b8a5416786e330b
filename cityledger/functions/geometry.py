"""Planar geometries as plain Spark structs, with WKT and GeoJSON parsing and serialization.

A geometry has a ``kind`` (its WKT keyword), ``parts`` and a bounding box. ``parts`` is always nested by part, path and
vertex: a polygon's first path is its exterior ring, a line has one path, and a point has one vertex.
"""

from cityledger.functions.numbers import DECIMAL_PATTERN, is_finite
from cityledger.functions.sql import bind, struct

BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")

# Maps WKT keywords to GeoJSON type names.
GEOJSON_TYPES = {
    "POINT": "Point",
    "LINESTRING": "LineString",
    "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint",
    "MULTILINESTRING": "MultiLineString",
    "MULTIPOLYGON": "MultiPolygon",
}


def _list_pattern(item: str, quantifier: str = "*+") -> str:
    # Possessive quantifiers match iteratively; greedy ones would overflow the stack on a long ring.
    return rf"\(\s*+{item}(?:\s*+,\s*+{item}){quantifier}\s*+\)"


_COORDINATE_PATTERN = rf"{DECIMAL_PATTERN}\s++{DECIMAL_PATTERN}"
_POINT_PATTERN = rf"\(\s*+{_COORDINATE_PATTERN}\s*+\)"
_LINESTRING_PATTERN = _list_pattern(_COORDINATE_PATTERN, "++")
_POLYGON_PATTERN = _list_pattern(_LINESTRING_PATTERN)
_WKT_BODY_PATTERNS = {
    "POINT": _POINT_PATTERN,
    "LINESTRING": _LINESTRING_PATTERN,
    "POLYGON": _POLYGON_PATTERN,
    "MULTIPOINT": _list_pattern(f"(?:{_POINT_PATTERN}|{_COORDINATE_PATTERN})"),
    "MULTILINESTRING": _list_pattern(_LINESTRING_PATTERN),
    "MULTIPOLYGON": _list_pattern(_POLYGON_PATTERN),
}
_WKT_PATTERN = (
    r"\A(?:"
    + "|".join(rf"{kind}\s*+{body}" for kind, body in _WKT_BODY_PATTERNS.items())
    + r")\s*+\z"
)


def _geometry_or_null(kind: str, parts: str) -> str:
    """Build a geometry struct, or null if a coordinate is not finite or a polygon ring is not closed."""
    bbox = dict(
        zip(
            BBOX_FIELDS,
            (
                "array_min(_all.x)",
                "array_min(_all.y)",
                "array_max(_all.x)",
                "array_max(_all.y)",
            ),
        )
    )
    rings_closed = "forall(flatten(_parts), _ring -> size(_ring) >= 4 AND get(_ring, 0) = get(_ring, size(_ring) - 1))"
    all_finite = " AND ".join(map(is_finite, bbox.values()))
    geom = struct(kind=kind, parts="_parts", **bbox)
    validated = f"CASE WHEN {all_finite} AND ({kind} NOT LIKE '%POLYGON' OR {rings_closed}) THEN {geom} END"
    return bind("_parts", parts, bind("_all", "flatten(flatten(_parts))", validated))


def _extract_numbers(text: str) -> str:
    return (
        rf"CAST(regexp_extract_all({text}, r'[-+.\d][^\s,()]*+', 0) AS ARRAY<DOUBLE>)"
    )


def from_wkt(text: str) -> str:
    """Parse a non-empty 2D WKT point, linestring, polygon or MULTI variant, returning null for anything else."""
    part_texts = (
        rf"CASE _kind WHEN 'MULTIPOLYGON' THEN split({text}, r'\)\s*\)\s*,') "
        rf"WHEN 'MULTILINESTRING' THEN split({text}, r'\)\s*,') "
        f"WHEN 'MULTIPOINT' THEN split({text}, ',') ELSE array({text}) END"
    )
    vertex = struct(x="_numbers[_at]", y="_numbers[_at + 1]")
    path = bind(
        "_numbers",
        _extract_numbers("_path"),
        f"transform(sequence(0, size(_numbers) - 2, 2), _at -> {vertex})",
    )
    parts = rf"transform({part_texts}, _part -> transform(split(_part, r'\)\s*,'), _path -> {path}))"
    geom = bind(
        "_kind",
        f"regexp_extract({text}, '^[A-Z]+', 0)",
        _geometry_or_null("_kind", parts),
    )
    x, y = "_xy[0]", "_xy[1]"
    point_geom = bind(
        "_xy",
        _extract_numbers(text),
        f"if({has_finite_coordinates(x, y)}, {point(x, y)}, NULL)",
    )
    return f"CASE WHEN {text} RLIKE r'{_WKT_PATTERN}' THEN if({text} LIKE 'POINT%', {point_geom}, {geom}) END"


def polygon_from_geojson(text: str) -> str:
    """Parse a 2D GeoJSON Polygon or MultiPolygon, returning null for anything else."""
    rings_type = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
    positions = (
        f"CASE _kind WHEN 'Polygon' THEN array(from_json({text}, 'coordinates {rings_type}').coordinates) "
        f"WHEN 'MultiPolygon' THEN from_json({text}, 'coordinates ARRAY<{rings_type}>').coordinates END"
    )
    well_formed = (
        "forall(_positions, _part -> size(_part) > 0) AND "
        "forall(flatten(flatten(_positions)), _xy -> size(_xy) = 2 AND size(array_compact(_xy)) = 2)"
    )
    vertex = struct(x="_xy[0]", y="_xy[1]")
    parts = f"transform(_positions, _part -> transform(_part, _path -> transform(_path, _xy -> {vertex})))"
    geom = (
        f"CASE WHEN {well_formed} THEN {_geometry_or_null('upper(_kind)', parts)} END"
    )
    return bind(
        "_kind",
        f"get_json_object({text}, '$.type')",
        bind("_positions", positions, geom),
    )


def geojson_summary(text: str) -> dict[str, str]:
    """Extract the ``geometry_type`` of a GeoJSON geometry, and its ``x`` and ``y`` if it is a Point."""
    parsed = f"from_json({text}, 'type STRING, coordinates ARRAY<STRING>')"
    position = {
        axis: f"if({parsed}.type = 'Point', try_cast(get({parsed}.coordinates, {index}) AS DOUBLE), NULL)"
        for index, axis in enumerate("xy")
    }
    return {"geometry_type": f"{parsed}.type", **position}


def point(x: str, y: str) -> str:
    """Build a point geometry, where x is longitude and y is latitude."""
    parts = f"array(array(array({struct(x=x, y=y)})))"
    return struct(kind="'POINT'", parts=parts, xmin=x, ymin=y, xmax=x, ymax=y)


def _serialize_coordinates(
    geom: str, vertex: str, opening: str, closing: str, sep: str, bare_points: bool
) -> str:
    def format_list(items: str, variable: str, item: str) -> str:
        return f"concat('{opening}', array_join(transform({items}, {variable} -> {item}), '{sep}'), '{closing}')"

    path = format_list("_path", "_v", vertex)
    first_path = bind("_path", "_part[0]", path)
    point_coords = bind("_v", "_part[0][0]", vertex) if bare_points else first_path
    part = (
        f"CASE WHEN {is_polygonal(geom)} THEN {format_list('_part', '_path', path)} "
        f"WHEN {geom}.kind LIKE '%POINT' THEN {point_coords} ELSE {first_path} END"
    )
    joined = f"array_join(transform({geom}.parts, _part -> {part}), '{sep}')"
    return bind(
        "_body",
        joined,
        f"if({geom}.kind LIKE 'MULTI%', concat('{opening}', _body, '{closing}'), _body)",
    )


def to_wkt(geom: str) -> str:
    """Serialize a geometry to WKT that round-trips exactly."""
    body = _serialize_coordinates(
        geom, "concat(_v.x, ' ', _v.y)", "(", ")", ", ", bare_points=False
    )
    return f"concat({geom}.kind, ' ', {body})"


def geojson_type(geom: str) -> str:
    cases = " ".join(
        f"WHEN '{kind}' THEN '{name}'" for kind, name in GEOJSON_TYPES.items()
    )
    return f"CASE {geom}.kind {cases} END"


def to_geojson(geom: str) -> str:
    nested_coords = _serialize_coordinates(
        geom, "concat('[', _v.x, ',', _v.y, ']')", "[", "]", ",", bare_points=True
    )
    body = f"if({geom}.kind = 'POINT', concat('[', {geom}.xmin, ',', {geom}.ymin, ']'), {nested_coords})"
    return f"""concat('{{"type":"', {geojson_type(geom)}, '","coordinates":', {body}, '}}')"""


def is_polygonal(geom: str) -> str:
    return f"({geom}.kind IN ('POLYGON', 'MULTIPOLYGON'))"


def path_count(geom: str) -> str:
    return f"array_size(flatten({geom}.parts))"


def vertex_count(geom: str) -> str:
    """Count the vertices, including the closing vertex of each ring."""
    return f"array_size(flatten(flatten({geom}.parts)))"


def has_finite_coordinates(x: str = "longitude", y: str = "latitude") -> str:
    """Check whether both coordinates are finite. Never null."""
    return f"coalesce({is_finite(x)} AND {is_finite(y)}, false)"


def is_valid_lon_lat(x: str = "longitude", y: str = "latitude") -> str:
    return f"({x} BETWEEN -180 AND 180 AND {y} BETWEEN -90 AND 90)"


def point_to_hexagon(x: str, y: str, side_length: float) -> str:
    """Return the axial coordinates ``q`` and ``r`` of the pointy-top hexagon whose centre is nearest the point.

    The centres of the even and odd rows form two rectangular lattices. Each gives one candidate; the nearer is used.
    """
    grid_x = f"({x} / ({side_length}D * sqrt(3)))"
    grid_y = f"({y} / ({side_length}D * 3))"
    even_x = f"floor({grid_x} + 0.5D)"
    even_y = f"floor({grid_y} + 0.5D)"
    odd_x = f"floor({grid_x})"
    odd_y = f"floor({grid_y})"
    even_sq_dist = f"pow({grid_x} - {even_x}, 2) + 3 * pow({grid_y} - {even_y}, 2)"
    odd_sq_dist = (
        f"pow({grid_x} - {odd_x} - 0.5D, 2) + 3 * pow({grid_y} - {odd_y} - 0.5D, 2)"
    )
    even_hex = struct(q=f"int({even_x} - {even_y})", r=f"int(2 * {even_y})")
    odd_hex = struct(q=f"int({odd_x} - {odd_y})", r=f"int(2 * {odd_y} + 1)")
    return f"if({even_sq_dist} <= {odd_sq_dist}, {even_hex}, {odd_hex})"


def hexagon_centre(q: str, r: str, side_length: float) -> tuple[str, str]:
    return f"{side_length}D * sqrt(3) * ({q} + {r} / 2)", f"1.5D * {side_length}D * {r}"
