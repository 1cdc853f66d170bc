"""Validate polygons against the OGC Simple Features rules."""

import numpy as np

from sedge.kernels import ragged
from sedge.kernels.edges import Edges, find_intersecting_boxes, find_ray_crossings
from sedge.kernels.shapes import Shapes

VALIDITY_STATUSES = ("valid", "empty", "bad_ring", "topology")
VALID, EMPTY, BAD_RING, TOPOLOGY = range(4)


def check_validity(shapes: Shapes) -> np.ndarray:
    """Return the ``VALIDITY_STATUSES`` index of each polygon's first applicable error, or ``VALID`` if none."""
    bounds = ragged.offsets(shapes.points)
    well_formed = shapes.points >= 4
    first = bounds[:-1][well_formed]
    last = bounds[1:][well_formed] - 1
    well_formed[well_formed] = (shapes.x[first] == shapes.x[last]) & (
        shapes.y[first] == shapes.y[last]
    )
    well_formed &= (
        ragged.segment_sums(
            ~(np.isfinite(shapes.x) & np.isfinite(shapes.y)), shapes.points
        )
        == 0
    )

    status = np.full(shapes.size, VALID)
    status[shapes.ring_shapes()[~well_formed]] = BAD_RING
    status[shapes.point_counts() == 0] = EMPTY
    with np.errstate(over="ignore", invalid="ignore"):
        shapes = shapes.only((status == VALID) & ~_is_star_shaped(shapes))
        edges = shapes.edges()
        shape_idx = shapes.ring_shapes()
        invalid, (a, b, x, y) = _check_ring_intersections(edges, shape_idx)
        invalid |= _flag_disconnected_interiors(
            ragged.parent_indices(shapes.rings), edges.group[a], edges.group[b], x, y
        )
        invalid |= _flag_invalid_nesting(
            shapes, edges, np.append(a, b), np.tile(x, 2), np.tile(y, 2)
        )
    status[shape_idx[invalid]] = TOPOLOGY
    return status


def _is_star_shaped(shapes: Shapes) -> np.ndarray:
    """Return whether each shape is a single ring that winds monotonically, exactly once, around its mean vertex.

    Such a ring cannot self-intersect, so most parcels and chips can skip the edge intersection search.
    """
    (ring_idx, x0, y0, x1, y1), num_rings = shapes.edges(), len(shapes.points)
    sizes = np.bincount(ring_idx, minlength=num_rings)
    x, y = (
        (np.bincount(ring_idx, values, num_rings) / np.maximum(sizes, 1))[ring_idx]
        for values in (x0, y0)
    )
    det_left = (x0 - x) * (y1 - y)
    det_right = (x1 - x) * (y0 - y)
    orientation = np.sign(det_left - det_right) * (
        np.abs(det_left - det_right) > 1e-12 * (np.abs(det_left) + np.abs(det_right))
    )
    windings = np.bincount(ring_idx, (y0 < y) & (y1 >= y), num_rings)
    is_star = (np.abs(np.bincount(ring_idx, orientation, num_rings)) == sizes) & (
        windings == 1
    )
    rings_per_shape = ragged.segment_sums(shapes.rings, shapes.members)
    return (rings_per_shape == 1) & (ragged.segment_sums(is_star, rings_per_shape) == 1)


def _check_ring_intersections(
    edges: Edges, shape_idx: np.ndarray
) -> tuple[np.ndarray, list]:
    """Flag rings with spikes, self-intersections, crossings or collinear overlaps; also return allowed touches."""
    ring_idx = edges.group
    sizes = np.bincount(ring_idx, minlength=len(shape_idx))
    invalid = sizes < 3
    next_idx = ragged.cyclic_next(sizes)
    dx, dy = edges.x1 - edges.x0, edges.y1 - edges.y0
    acute_idx = np.flatnonzero(dx * dx[next_idx] + dy * dy[next_idx] < 0)
    is_spike = (
        edges.take(acute_idx).side(
            edges.x1[next_idx[acute_idx]], edges.y1[next_idx[acute_idx]]
        )
        == 0
    )
    invalid[ring_idx[acute_idx[is_spike]]] = True

    touches = []
    for i, j in find_intersecting_boxes(shape_idx[ring_idx], *edges.boxes()):
        non_adjacent = (next_idx[i] != j) & (next_idx[j] != i)
        i, j = i[non_adjacent], j[non_adjacent]
        a, b = edges.take(i), edges.take(j)
        sides = [
            b.side(a.x0, a.y0),
            b.side(a.x1, a.y1),
            a.side(b.x0, b.y0),
            a.side(b.x1, b.y1),
        ]
        on_line = [side == 0 for side in sides]
        intersects = (sides[0] * sides[1] <= 0) & (sides[2] * sides[3] <= 0)
        collinear = on_line[0] & on_line[1]
        left, bottom = np.maximum(a.boxes()[:2], b.boxes()[:2])
        right, top = np.minimum(a.boxes()[2:], b.boxes()[2:])
        at_endpoint = np.where(
            collinear, (left == right) & (bottom == top), np.any(on_line, axis=0)
        )
        allowed = intersects & at_endpoint & (a.group != b.group)
        invalid[a.group[intersects & ~allowed]] = True
        x = np.select([collinear, *on_line], [left, a.x0, a.x1, b.x0, b.x1])
        y = np.select([collinear, *on_line], [bottom, a.y0, a.y1, b.y0, b.y1])
        touches.append((i[allowed], j[allowed], x[allowed], y[allowed]))
    return invalid, [np.concatenate(field) for field in zip(*touches)]


def _flag_disconnected_interiors(
    member_idx: np.ndarray, ring_a, ring_b, x, y
) -> np.ndarray:
    """Flag rings of the same member whose touch points form a cycle, which disconnects its interior."""
    num_rings = len(member_idx)
    same_member = np.tile(member_idx[ring_a] == member_idx[ring_b], 2)
    ring_idx = np.append(ring_a, ring_b)[same_member]
    point_ids, unique_idx = ragged.dense_ids(
        member_idx[ring_idx], np.tile(x, 2)[same_member], np.tile(y, 2)[same_member]
    )
    _, link_idx = ragged.dense_ids(ring_idx, point_ids)
    labels = ragged.label_components(
        num_rings + len(unique_idx), ring_idx[link_idx], num_rings + point_ids[link_idx]
    )
    link_counts, node_counts = (
        np.bincount(values, minlength=len(labels))
        for values in (labels[ring_idx[link_idx]], labels)
    )
    return (link_counts >= node_counts)[labels[:num_rings]]


def _flag_invalid_nesting(
    shapes: Shapes, edges: Edges, touched_idx, x, y
) -> np.ndarray:
    """Flag holes outside their shell or inside another hole, and rings inside another member.

    Containment can only change where rings touch, so each ring is tested once and next to each touch point.
    """
    shape_idx = shapes.ring_shapes()
    member_idx = ragged.parent_indices(shapes.rings)
    is_hole = shapes.is_hole()
    is_multi_ring = (np.bincount(shape_idx)[shape_idx] > 1)[edges.group]
    probe_mask = is_multi_ring & (np.diff(edges.group, prepend=-1) > 0)
    probe_mask[touched_idx] = True
    probes, _ = edges.take(probe_mask).split(
        (np.cumsum(probe_mask) - 1)[touched_idx], x, y
    )
    ring_edges = edges.take(is_multi_ring)
    orientation = np.where((shapes.ring_areas() > 0) != is_hole, 1, -1)
    own_winding, other_winding = np.zeros((2, len(probes.group)))
    hits = find_ray_crossings(
        ring_edges._replace(group=shape_idx[ring_edges.group]),
        shape_idx[probes.group],
        *probes.midpoints()
    )
    for probe_idx, edge_idx, sign in hits:
        probe_ring = probes.group[probe_idx]
        hit_ring = ring_edges.group[edge_idx]
        sign = sign * orientation[hit_ring] * (hit_ring != probe_ring)
        same_member = member_idx[hit_ring] == member_idx[probe_ring]
        own_winding += np.bincount(probe_idx, sign * same_member, len(own_winding))
        other_winding += np.bincount(probe_idx, sign * ~same_member, len(own_winding))
    invalid = (own_winding != is_hole[probes.group]) | (other_winding != 0)
    return np.bincount(probes.group[invalid], minlength=len(shape_idx)) > 0
