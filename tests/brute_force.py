"""Brute-force reference implementations of the algorithms, using exact arithmetic where it matters."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction

Point = tuple[float, float]
Polygon = Sequence[Sequence[Point]]


def _orientation(a: Point, b: Point, c: Point) -> int:
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, point) for point in (a, b, c))
    cross_product = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (cross_product > 0) - (cross_product < 0)


def _is_on_edge(point: Point, a: Point, b: Point) -> bool:
    return (
        all(min(u, v) <= w <= max(u, v) for u, v, w in zip(a, b, point))
        and _orientation(a, b, point) == 0
    )


def polygon_edges(polygon: Polygon) -> list[tuple[Point, Point]]:
    return [edge for ring in polygon for edge in zip(ring, ring[1:])]


def covers(polygon: Polygon, point: Point) -> bool:
    edges = polygon_edges(polygon)
    spanning_edges = [
        sorted(edge, key=lambda vertex: vertex[1])
        for edge in edges
        if (edge[0][1] > point[1]) != (edge[1][1] > point[1])
    ]
    return (
        any(_is_on_edge(point, *edge) for edge in edges)
        or sum(_orientation(*edge, point) > 0 for edge in spanning_edges) % 2 == 1
    )


def intersects(left: Polygon, right: Polygon) -> bool:
    def covers_any_vertex(outer: Polygon, inner: Polygon) -> bool:
        return any(covers(outer, point) for ring in inner for point in ring)

    def segments_cross(a: Point, b: Point, c: Point, d: Point) -> bool:
        return (
            _orientation(a, b, c) * _orientation(a, b, d) < 0
            and _orientation(c, d, a) * _orientation(c, d, b) < 0
        )

    crossings = (
        segments_cross(*left_edge, *right_edge)
        for left_edge in polygon_edges(left)
        for right_edge in polygon_edges(right)
    )
    return (
        covers_any_vertex(left, right)
        or covers_any_vertex(right, left)
        or any(crossings)
    )


def distance(polygon: Polygon, point: Point) -> float:
    def distance_to_edge(a: Point, b: Point) -> float:
        direction = complex(*b) - complex(*a)
        offset = complex(*point) - complex(*a)
        return (
            abs(offset - direction * min(max((offset / direction).real, 0), 1))
            if direction
            else abs(offset)
        )

    return (
        0.0
        if covers(polygon, point)
        else min(distance_to_edge(*edge) for edge in polygon_edges(polygon))
    )


def parse_wkt_coordinates(wkt: str) -> list:
    """Parse well-formed WKT into nested coordinate lists, ignoring optional parentheses around MULTIPOINT points."""
    coordinate_text = re.sub(
        r"([^\s(),]+)\s+([^\s(),]+)",
        lambda match: str(list(map(float, match.groups()))),
        wkt[wkt.index("(") :],
    )
    coordinates = json.loads(coordinate_text.replace("(", "[").replace(")", "]"))
    return vertices(coordinates) if wkt.startswith("MULTIPOINT") else coordinates


def vertices(coordinates: list) -> list[list[float]]:
    return (
        [vertex for item in coordinates for vertex in vertices(item)]
        if isinstance(coordinates[0], list)
        else [coordinates]
    )


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the sorted list of nodes in its connected component."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for start in neighbours:
        if start not in component_by_node:
            members, frontier = set(), {start}
            while frontier:
                members |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in neighbours[node]
                } - members
            component_by_node |= dict.fromkeys(members, sorted(members))
    return component_by_node


def pagerank(edges: Sequence[tuple], iterations: int = 20) -> dict:
    successors = {node: set() for edge in edges for node in edge}
    for source, target in edges:
        successors[source] |= {target} - {source}
    scores = {node: 1 / len(successors) for node in successors}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not successors[node]
        )
        next_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(successors) for node in successors
        }
        for source, score in scores.items():
            for target in successors[source]:
                next_scores[target] += 0.85 * score / len(successors[source])
        scores = next_scores
    return scores


def density_clusters(
    weights: dict[Point, int], radius: int, min_weight: int
) -> list[tuple]:
    """Run weighted DBSCAN and return (x, y, weight, role, cluster x, cluster y) rows."""
    grid_cells = defaultdict(list)
    for x, y in weights:
        grid_cells[x // radius, y // radius].append((x, y))

    def find_neighbours(x: int, y: int) -> list[tuple[int, Point]]:
        candidates = (
            point
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
            for point in grid_cells[x // radius + dx, y // radius + dy]
        )
        return sorted(
            (dist_sq, point)
            for point in candidates
            if (dist_sq := (point[0] - x) ** 2 + (point[1] - y) ** 2) <= radius**2
        )

    neighbours = {
        point: [other for _, other in find_neighbours(*point)] for point in weights
    }
    core_points = {
        point
        for point in weights
        if sum(weights[other] for other in neighbours[point]) >= min_weight
    }
    clusters = components(
        (core, other)
        for core in core_points
        for other in neighbours[core]
        if other in core_points
    )
    rows = []
    for point, weight in weights.items():
        nearest_core = next(
            (other for other in neighbours[point] if other in core_points), None
        )
        role = "core" if point in core_points else "border" if nearest_core else "noise"
        rows.append(
            (
                *point,
                weight,
                role,
                *(clusters[nearest_core][0] if nearest_core else (None, None)),
            )
        )
    return rows


def is_approximate_quantile(
    estimate: float | None, values: Sequence[float], probability: float
) -> bool:
    """Check that the estimate is one of the values and has a rank error of at most ``0.001 * len(values) + 1``."""
    if not values:
        return estimate is None
    min_rank = sum(value < estimate for value in values) + 1
    max_rank = sum(value <= estimate for value in values)
    tolerance = 0.001 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= probability * len(values) <= max_rank + tolerance
    )


def yeo_johnson(value: float, power: float) -> float:
    sign, exponent = (1, power) if value >= 0 else (-1, 2 - power)
    log_magnitude = math.log1p(abs(value))
    return sign * (
        math.expm1(exponent * log_magnitude) / exponent if exponent else log_magnitude
    )
