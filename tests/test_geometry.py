"""Tests for geometry serialization, zone assignment, spatial joins and neighbour search."""

import itertools
import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from cityledger.functions import geometry, predicates
from cityledger.operators import neighbours
from cityledger.operators.shapes import with_wkt_shape
from cityledger.operators.spatial import (
    DENSE_CELL_ROWS_SETTING,
    distance_join,
    intersects_join,
    find_candidate_pairs,
)
from cityledger.operators.zones import ZoneIndex
from tests import brute_force
from tests.awkward import INVALID_WKT
from tests.building import box, frame, multipolygon_wkt, polygon_wkt
from tests.comparing import assert_same_rows, table_to_rows
from tests.sessions import parametrize_job_runs, session_with_settings

POINT_SCHEMA = "number BIGINT, longitude DOUBLE, latitude DOUBLE"


def random_star_polygon(
    rng: random.Random, size: int
) -> list[list[tuple[float, float]]]:
    """Generate a star-shaped polygon with integer vertices. Large polygons also get a hole."""
    x = rng.randint(0, 40)
    y = rng.randint(0, 40)
    num_vertices = rng.randint(5, 12)
    polar_coords = [
        (rng.uniform(0.6, 1) * size, 2 * math.pi * i / num_vertices)
        for i in range(num_vertices)
    ]
    shell = [
        (x + round(r * math.cos(angle)), y + round(r * math.sin(angle)))
        for r, angle in polar_coords
    ]
    return [
        [*shell, shell[0]],
        *([box(x - 3, y - 3, x + 3, y + 3)] if size > 12 else []),
    ]


def layer(spark, id_column: str, shapes: list):
    rows = [
        (shape_id, multipolygon_wkt(*polygons))
        for shape_id, polygons in enumerate(shapes)
    ]
    return with_wkt_shape(
        frame(spark, rows, f"{id_column} BIGINT, wkt TEXT"), "wkt"
    ).drop("wkt")


def intersecting_pairs(left_shapes: list, right_shapes: list) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for left_id, left_polygons in enumerate(left_shapes)
        for right_id, right_polygons in enumerate(right_shapes)
        if any(
            brute_force.intersects(left, right)
            for left in left_polygons
            for right in right_polygons
        )
    ]


@pytest.fixture(scope="module")
def zones() -> list:
    rng = random.Random(3)
    return [
        [
            random_star_polygon(rng, rng.choice([4, 9, 18]))
            for _ in range(rng.randint(1, 2))
        ]
        for _ in range(8)
    ]


@pytest.fixture(scope="module")
def plots() -> list:
    rng = random.Random(4)
    return [[random_star_polygon(rng, rng.choice([1, 1, 2, 5, 60]))] for _ in range(40)]


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    rng = random.Random(5)
    edge_cases = [(None, 1.0), (math.nan, 1.0), (1.0, math.inf), (-1e300, 5.0)]
    grid = [(rng.randint(-20, 120) / 2, rng.randint(-20, 120) / 2) for _ in range(700)]
    return [
        (point_id, *point)
        for point_id, point in enumerate(edge_cases + grid + grid[:20])
    ]


@pytest.mark.parametrize("cell_size", [None, 0.3, 1.0, 7.0, 500.0])
def test_zone_assignment_is_independent_of_cell_size(
    spark, zones, plots, points, cell_size
):
    index = ZoneIndex(layer(spark, "zone", zones), cell_size)
    expected = []
    for point_id, *point in points:
        is_valid = all(value is not None and math.isfinite(value) for value in point)
        matching_zones = [
            zone
            for zone, parts in enumerate(zones)
            if is_valid and any(brute_force.covers(p, point) for p in parts)
        ]
        expected += [(point_id, zone) for zone in matching_zones or [None]]
    point_zones_df = index.place_points(
        frame(spark, points, POINT_SCHEMA), keep_unplaced=True
    )
    assert_same_rows(point_zones_df.select("number", "zone"), expected)
    plot_zones_df = index.place_shapes(layer(spark, "plot", plots))
    assert_same_rows(
        plot_zones_df.select("plot", "zone"), intersecting_pairs(plots, zones)
    )


def test_intersects_join_of_small_and_large_shapes(any_spark, zones, plots):
    pairs_df = intersects_join(
        layer(any_spark, "plot", plots), layer(any_spark, "zone", zones)
    )
    assert_same_rows(pairs_df.select("plot", "zone"), intersecting_pairs(plots, zones))


def test_large_shape_on_each_side_does_not_inflate_candidate_pairs(any_spark):
    def make_shapes(offset: float) -> list:
        corners = [(i % 30 + offset, i // 30 + offset) for i in range(600)]
        return [[[box(x, y, x + 0.25, y + 0.25)]] for x, y in corners] + [
            [[box(-offset, 5.125, 40, 5.1875)]]
        ]

    left = make_shapes(0.0625)
    right = make_shapes(0.25)
    dfs = layer(any_spark, "one", left), layer(any_spark, "other", right)
    assert find_candidate_pairs(*dfs).count() < 10 * len(left)
    expected = [(i, i) for i in range(601)] + [(i, 600) for i in range(150, 180)]
    assert_same_rows(intersects_join(*dfs).select("one", "other"), expected)


def test_shapes_match_each_zone_once_for_any_layer_size(any_spark, zones, plots):
    index = ZoneIndex(layer(any_spark, "zone", zones), 0.2)
    pairs = intersecting_pairs(plots, zones)
    assert_same_rows(index.place_shapes(layer(any_spark, "plot", plots)), pairs)
    assert_same_rows(
        index.shapes_within(layer(any_spark, "plot", plots), ["plot"]),
        list({pair[:1] for pair in pairs}),
    )


def test_dense_cell_candidates_are_pruned_without_losing_matches(spark):
    """All shapes fall in one cell of the finest grid, with half clustered in one corner."""
    rng, unit = random.Random(12), 2.0**-26

    def make_tiny_boxes() -> list:
        corners = [
            (rng.randrange(extent), rng.randrange(extent))
            for extent in (2000, 120)
            for _ in range(150)
        ]
        return [
            (x * unit, y * unit, (x + 4) * unit, (y + 4) * unit) for x, y in corners
        ]

    left, right = make_tiny_boxes(), make_tiny_boxes()
    expected = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.product(
            enumerate(left), enumerate(right)
        )
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    ]
    session = session_with_settings(spark, {DENSE_CELL_ROWS_SETTING: "20"})
    dfs = [
        layer(session, name, [[[box(*bbox)]] for bbox in side])
        for name, side in (("one", left), ("other", right))
    ]
    assert find_candidate_pairs(*dfs).count() < len(left) * len(right) / 20
    assert len(expected) > 50
    assert_same_rows(intersects_join(*dfs).select("one", "other"), expected)


def test_complex_shapes_need_few_edge_comparisons(spark):
    def make_circle(radius: float, x: float = 0.0) -> list:
        ring = [
            (x + radius * math.cos(angle), radius * math.sin(angle))
            for angle in np.arange(2500) * math.tau / 2500
        ]
        return [*ring, ring[0]]

    ring_df = layer(spark, "ring", [[[box(-2, -2, 2, 2), make_circle(1)]]])
    discs_df = layer(
        spark,
        "disc",
        [[[make_circle(0.999, offset)]] for offset in (0, -0.0009, -0.0011, 0.0011)],
    )
    assert_same_rows(intersects_join(discs_df, ring_df).select("disc"), [(2,), (3,)])
    points_df = frame(
        spark, [(0, -0.9995, 0.0), (1, 0.0, 0.99), (2, 0.0, -1.5)], POINT_SCHEMA
    )
    nearby_df = distance_join(points_df, ring_df, 0.001).selectExpr(
        "number", "round(distance, 6)"
    )
    assert_same_rows(nearby_df, [(0, 0.0005), (2, 0.0)])

    chunks = f"explode(flatten({predicates.outline('shape')}.parts))"
    left = ring_df.selectExpr(f"{chunks} AS ours")
    right = discs_df.filter("disc = 0").selectExpr(f"{chunks} AS theirs")
    candidates_df = left.join(right).filter(predicates.boxes_overlap("ours", "theirs"))
    assert (
        candidates_df.selectExpr("sum(size(ours.edges) * size(theirs.edges))").first()[
            0
        ]
        < 2500 * 2500 / 10
    )


def test_near_repeats_match_brute_force_in_dense_tile(any_spark):
    rng = random.Random(13)
    locations = [(0, 0)] * 40 + [
        (rng.randint(-12, 12), rng.randint(-12, 12)) for _ in range(80)
    ]
    events = [
        (rng.choice("aab"), *rng.choice(locations), rng.randint(-15, 15))
        for _ in range(900)
    ]
    expected = []
    for kind, x, y, day in set(events):
        nearby = [
            other
            for other in events
            if other[0] == kind and math.dist((x, y), other[1:3]) <= 5
        ]
        earlier = [
            (day - other[3], other[1:3] == (x, y))
            for other in nearby
            if 0 < day - other[3] <= 3
        ]
        num_later = sum(0 < other[3] - day <= 3 for other in nearby)
        days_since = min(earlier, default=[None])[0]
        expected.append(
            (
                kind,
                x,
                y,
                day,
                len(earlier),
                num_later,
                sum(same_xy for _, same_xy in earlier),
                days_since,
            )
        )
    result_df = neighbours.count_near_repeats(
        frame(any_spark, events, "kind TEXT, x BIGINT, y BIGINT, day INT"), 5, 3
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("limit", [0.0, 1.3])
def test_distance_join(spark, plots, points, limit):
    distances = [
        (point_id, plot, brute_force.distance(polygons[0], point))
        for point_id, *point in points[4:150]
        for plot, polygons in enumerate(plots)
    ]
    pairs_df = distance_join(
        frame(spark, points[:150], POINT_SCHEMA), layer(spark, "plot", plots), limit
    )
    assert_same_rows(
        pairs_df.select("number", "plot", "distance"),
        [row for row in distances if row[2] <= limit],
    )


def test_shapes_round_trip_through_wkt_and_geojson(spark):
    long_ring = [
        (math.cos(step / 2000), math.sin(step / 2000) / 3e9) for step in range(12_000)
    ]
    valid_wkt = [
        "POINT(1e-7 -.5)",
        "MULTIPOINT (1 2, (3 4))",
        "LINESTRING ( 0 0 ,1.  +1 ) ",
        "MULTILINESTRING ((0 0, 1 1))",
        polygon_wkt([*long_ring, long_ring[0]]),
        multipolygon_wkt([box(0, 0, 9, 9), box(1, 1, 2, 2)], [box(7, 7, 8, 8)]),
    ]
    shapes_df = with_wkt_shape(
        frame(spark, [(wkt,) for wkt in valid_wkt + INVALID_WKT], "wkt TEXT"), "wkt"
    )
    rows = table_to_rows(
        shapes_df.selectExpr(
            "wkt", geometry.to_wkt("shape"), geometry.to_geojson("shape")
        )
    )
    assert sorted(wkt for wkt, _, _ in rows) == sorted(valid_wkt)
    for wkt, output_wkt, geojson in rows:
        coordinates = brute_force.parse_wkt_coordinates(wkt)
        assert brute_force.parse_wkt_coordinates(output_wkt) == coordinates
        assert json.loads(geojson)["coordinates"] == (
            coordinates[0] if wkt.startswith("POINT") else coordinates
        )


def vertex_count_and_bounds(coordinates: list) -> tuple:
    xs, ys = zip(*brute_force.vertices(coordinates))
    return len(xs), min(xs), min(ys), max(xs), max(ys)


@parametrize_job_runs("wkt_geometry_audit")
def test_wkt_audit(run):
    input_rows = run.tables.rows("""
        SELECT layer, id::BIGINT, the_geom, parts IS NOT NULL
        FROM (SELECT 'landmarks' AS layer, landmark_id::TEXT AS id, the_geom FROM landmarks
              UNION ALL SELECT 'footprints', footprint_id::TEXT, the_geom FROM footprints)
        LEFT JOIN shapes USING (layer, id)""")
    results_by_key = {row[:2]: row[2:] for row in table_to_rows(run.result)}
    assert len(run.result) == len(input_rows)
    for layer_name, shape_id, wkt, is_parseable in input_rows:
        *stats, output_wkt = results_by_key[layer_name, shape_id]
        if is_parseable:
            coordinates = brute_force.parse_wkt_coordinates(wkt)
            assert stats == [
                True,
                wkt.partition("(")[0].strip(),
                *vertex_count_and_bounds(coordinates),
            ]
            assert (
                output_wkt.startswith(stats[1])
                and brute_force.parse_wkt_coordinates(output_wkt) == coordinates
            )
        else:
            assert [*stats, output_wkt] == [False] + [None] * 7


@parametrize_job_runs("district_layer_export")
def test_district_export(run):
    results_by_key = {row[:2]: row[2:] for row in table_to_rows(run.result)}
    input_rows = run.tables.rows(
        "SELECT boro_cd, objectid, if(json_valid(geom_json), geom_json, '{}') FROM nyc_districts"
    )
    assert len(run.result) == len(input_rows)
    for district, objectid, geojson in input_rows:
        *stats, wkt = results_by_key[district, objectid]
        geom_type, coordinates = map(json.loads(geojson).get, ("type", "coordinates"))
        if geom_type in ("Polygon", "MultiPolygon"):
            polygons = [coordinates] if geom_type == "Polygon" else coordinates
            assert stats == [
                geom_type,
                len(polygons),
                sum(map(len, polygons)),
                *vertex_count_and_bounds(coordinates),
            ]
            assert (
                wkt.startswith(geom_type.upper())
                and brute_force.parse_wkt_coordinates(wkt) == coordinates
            )
        else:
            assert {*stats, wkt} == {None}


@parametrize_job_runs("complaint_hot_spots")
def test_hot_spots(run):
    rounded = run.tables.rows(
        "SELECT round(longitude * 1e6), round(latitude * 1e6) FROM complaints"
    )
    locations = [
        (int(x), int(y))
        for x, y in rounded
        if None not in (x, y) and abs(x) <= 180e6 and abs(y) <= 90e6
    ]
    expected = brute_force.density_clusters(
        Counter(locations), 1000, max(5, math.ceil(len(locations) / 5000))
    )
    assert_same_rows(table_to_rows(run.result), expected)


def test_dbscan_handles_ties_and_dense_tile(large_spark):
    rng = random.Random(6)
    sparse_points = [(rng.randint(-90, 90), rng.randint(-90, 90)) for _ in range(1100)]
    weights = Counter(
        sparse_points + [(rng.randint(0, 14), rng.randint(0, 14)) for _ in range(400)]
    )
    points_df = frame(
        large_spark,
        [(*point, weight) for point, weight in weights.items()],
        "x BIGINT, y BIGINT, weight BIGINT",
    )
    assert_same_rows(
        neighbours.run_dbscan(points_df, 5, 4),
        brute_force.density_clusters(weights, 5, 4),
    )


def test_nearest_site_breaks_ties_by_lowest_site_id(any_spark):
    rng = random.Random(8)
    coords = list({(rng.randint(-40, 40), rng.randint(-40, 40)) for _ in range(500)})
    sites = [(5 * rng.randint(-3, 3), rng.randint(-9, 9), site) for site in range(200)]
    nearest = {
        (x, y): min(((x - sx) ** 2 + (y - sy) ** 2, site) for sx, sy, site in sites)
        for x, y in coords
    }
    result_df = neighbours.find_nearest_site(
        frame(any_spark, coords, "x BIGINT, y BIGINT"),
        frame(any_spark, sites, "x BIGINT, y BIGINT, site BIGINT"),
        10,
    )
    assert_same_rows(
        result_df,
        [
            (*xy, site, dist_sq)
            for xy, (dist_sq, site) in nearest.items()
            if dist_sq <= 100
        ],
    )
