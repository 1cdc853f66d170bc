"""Brute-force planar geometry. A geometry is a list of parts, each a list of rings of ``(x, y)`` points."""

import itertools
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np


def rings(geom):
    return [ring for part in geom for ring in part]


def points(geom):
    return [point for ring in rings(geom) for point in ring]


def edges(geom):
    return [
        (a, b) for ring in rings(geom) for a, b in itertools.pairwise(ring) if a != b
    ]


def transform_points(geom, transform):
    return [[[transform(*point) for point in ring] for ring in part] for part in geom]


def rectangle(west, south, east, north):
    """Return a closed, anticlockwise ring with the given bounds."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def bounding_box(geom):
    xs, ys = zip(*points(geom))
    return min(xs), min(ys), max(xs), max(ys)


def find_nearby_bbox_pairs(left_bboxes, right_bboxes, margin=0.0):
    """Yield the index pairs of bounding boxes that are at most ``margin`` apart on each axis."""
    west, south, east, north = np.array(right_bboxes, float).reshape(-1, 4).T
    for i, (xmin, ymin, xmax, ymax) in enumerate(left_bboxes):
        is_nearby = (
            (west <= xmax + margin)
            & (xmin - margin <= east)
            & (south <= ymax + margin)
            & (ymin - margin <= north)
        )
        yield from ((i, int(j)) for j in np.flatnonzero(is_nearby))


def find_nearby_edge_pairs(left_edges, right_edges, margin=0.0):
    return find_nearby_bbox_pairs(
        [bounding_box([[edge]]) for edge in left_edges],
        [bounding_box([[edge]]) for edge in right_edges],
        margin,
    )


def cross(origin, a, b):
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def between(a, b, fraction):
    return a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1])


def signed_area(ring):
    return sum(cross(ring[0], a, b) for a, b in itertools.pairwise(ring)) / 2


def area(polygon):
    return sum(
        abs(signed_area(ring)) * (-1 if ring_index else 1)
        for part in polygon
        for ring_index, ring in enumerate(part)
    )


def length(geom):
    return sum(math.dist(a, b) for a, b in edges(geom))


def centroid(polygon):
    moment = np.zeros(2)
    for part in polygon:
        for ring_index, ring in enumerate(part):
            sign = math.copysign(1, signed_area(ring)) * (-1 if ring_index else 1)
            for a, b in itertools.pairwise(ring):
                moment += (
                    sign * cross(ring[0], a, b) / 2 * np.mean([ring[0], a, b], axis=0)
                )
    return tuple((moment / area(polygon)).tolist())


def distance_to_edge(point, a, b):
    dot_product = (point[0] - a[0]) * (b[0] - a[0]) + (point[1] - a[1]) * (b[1] - a[1])
    return math.dist(
        point, between(a, b, min(max(dot_product / (math.dist(a, b) ** 2 or 1), 0), 1))
    )


def distance_to_boundary(point, geom):
    return min(distance_to_edge(point, a, b) for a, b in edges(geom))


def contains_point(geom, point):
    """Test containment using the even-odd rule. The result is undefined for points on the boundary."""
    spanning_edges = [
        (a, b) for a, b in edges(geom) if (a[0] > point[0]) != (b[0] > point[0])
    ]
    return (
        sum(cross(min(edge), max(edge), point) < 0 for edge in spanning_edges) % 2 == 1
    )


def covers(polygon, point):
    return contains_point(polygon, point) or distance_to_boundary(point, polygon) < 1e-7


def exact(x, y):
    return Fraction(x), Fraction(y)


def intersect_edges(edge, other):
    """Return the endpoints of the intersection of two edges as exact fractions, or None if they are disjoint."""
    (a, b), (c, d) = (
        sorted(exact(*point) for point in endpoints) for endpoints in (edge, other)
    )
    orientations = cross(c, d, a), cross(c, d, b), cross(a, b, c), cross(a, b, d)
    if not any(orientations):
        return (max(a, c), min(b, d)) if max(a, c) <= min(b, d) else None
    if orientations[0] * orientations[1] > 0 or orientations[2] * orientations[3] > 0:
        return None
    point = between(a, b, orientations[0] / (orientations[0] - orientations[1]))
    return point, point


def split_edges(input_edges, splitters):
    """Split ``input_edges`` at every intersection with an edge in ``splitters``."""
    split_points = [set(edge) for edge in input_edges]
    for i, j in find_nearby_edge_pairs(input_edges, splitters):
        split_points[i].update(
            (float(x), float(y))
            for x, y in intersect_edges(input_edges[i], splitters[j]) or ()
        )
    sorted_points = (
        sorted(vertices, key=lambda point: math.dist(point, edge[0]))
        for edge, vertices in zip(input_edges, split_points)
    )
    return [
        segment
        for vertices in sorted_points
        for segment in itertools.pairwise(vertices)
    ]


def groups(nodes, graph_edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in graph_edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def verdict(polygon):
    """Return the validation status under the OGC Simple Features rules, comparing edges and rings pairwise."""
    if not points(polygon):
        return "empty"
    if any(
        len(ring) < 4 or ring[0] != ring[-1] or not np.isfinite(ring).all()
        for ring in rings(polygon)
    ):
        return "bad_ring"
    rings_by_id = {
        (i, j): ring for i, part in enumerate(polygon) for j, ring in enumerate(part)
    }
    if not all(map(_is_simple, rings_by_id.values())):
        return "topology"
    inside, touches = {}, set()
    for a, b in itertools.permutations(rings_by_id, 2):
        inside[a, b], touch_points = _relate_rings(rings_by_id[a], rings_by_id[b])
        if inside[a, b] is None:
            return "topology"
        touches |= {(a, (a[0], *point)) for point in touch_points if a[0] == b[0]}
    for a in rings_by_id:
        depth = defaultdict(int)
        for b in rings_by_id:
            depth[b[0]] += inside.get((a, b), False) * (-1 if b[1] else 1)
        if depth.pop(a[0]) != bool(a[1]) or any(depth.values()):
            return "topology"
    nodes = {node for touch in touches for node in touch}
    return (
        "valid"
        if len(touches) == len(nodes) - len(groups(nodes, touches))
        else "topology"
    )


def _is_simple(ring):
    ring_edges = edges([[ring]])
    for i, j in find_nearby_edge_pairs(ring_edges, ring_edges):
        intersection = i < j and intersect_edges(ring_edges[i], ring_edges[j])
        if intersection and (
            intersection[0] != intersection[1] or j - i not in (1, len(ring_edges) - 1)
        ):
            return False
    return len(ring_edges) >= 3


def _relate_rings(ring, other):
    """Return whether ``ring`` is inside ``other`` (None if they cross or share a segment) and their touch points."""
    ring, other = transform_points([[ring]], exact), transform_points([[other]], exact)
    ring_edges = edges(ring)
    other_edges = edges(other)
    split_points = [set(edge) for edge in ring_edges]
    touch_points = set()
    for i, j in find_nearby_edge_pairs(ring_edges, other_edges):
        if intersection := intersect_edges(ring_edges[i], other_edges[j]):
            if intersection[0] != intersection[1]:
                return None, touch_points
            split_points[i].add(intersection[0])
            touch_points.add(intersection[0])
    edges_to_check = [
        vertices for vertices in split_points if vertices & touch_points
    ] or split_points[:1]
    segments = [
        segment
        for vertices in edges_to_check
        for segment in itertools.pairwise(sorted(vertices))
    ]
    inside_flags = {
        contains_point(other, between(a, b, Fraction(1, 2))) for a, b in segments
    }
    return inside_flags.pop() if len(inside_flags) == 1 else None, touch_points


def clip_to_half_plane(polygon, nx, ny, limit):
    """Clip a polygon to the half-plane ``nx * x + ny * y <= limit``. Only the area of the result is meaningful."""

    def clip_ring(ring):
        clipped = []
        for a, b in itertools.pairwise(ring):
            offset_a = nx * a[0] + ny * a[1] - limit
            offset_b = nx * b[0] + ny * b[1] - limit
            if offset_a <= 0:
                clipped.append(a)
            if offset_a * offset_b < 0:
                clipped.append(between(a, b, offset_a / (offset_a - offset_b)))
        return clipped + clipped[:1]

    return [[clip_ring(ring) for ring in part] for part in polygon]


def area_where(geoms, predicate, west=-math.inf, east=math.inf):
    """Return the area where ``predicate`` holds for the set of indices of the enclosing geometries.

    The plane is split into vertical slabs at every vertex and edge crossing, so each slab consists of trapezoids.
    """
    tagged_edges = [
        (*min(edge), *max(edge), i)
        for i, geom in enumerate(geoms)
        for edge in edges(geom)
    ]
    tagged_edges = [
        edge for edge in tagged_edges if edge[0] < min(edge[2], east) and edge[2] > west
    ]
    segments = [(edge[:2], edge[2:4]) for edge in tagged_edges]
    xs = {x for segment in segments for x, _ in segment}
    for i, j in find_nearby_edge_pairs(segments, segments):
        (a, b), (c, d) = segments[i], segments[j]
        if cross(c, d, a) * cross(c, d, b) < 0:
            xs.add(between(a, b, cross(c, d, a) / (cross(c, d, a) - cross(c, d, b)))[0])
    x0, y0, x1, y1, geom_indices = np.array(tagged_edges, float).reshape(-1, 5).T
    total = 0.0
    for left, right in itertools.pairwise(
        sorted({min(max(x, west), east) for x in xs})
    ):
        spans_slab = (x0 <= left) & (x1 >= right)
        enclosing = set()
        heights = (
            y0[spans_slab]
            + ((left + right) / 2 - x0[spans_slab])
            / (x1 - x0)[spans_slab]
            * (y1 - y0)[spans_slab]
        )
        for (low, i), (high, _) in itertools.pairwise(
            sorted(zip(heights.tolist(), geom_indices[spans_slab].tolist()))
        ):
            enclosing ^= {int(i)}
            total += (right - left) * (high - low) * bool(predicate(enclosing))
    return total


def intersection_area(polygon, other):
    a, b = bounding_box(polygon), bounding_box(other)
    return area_where(
        [polygon, other],
        lambda enclosing: len(enclosing) == 2,
        max(a[0], b[0]),
        min(a[2], b[2]),
    )
