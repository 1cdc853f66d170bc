"""Geometry batches stored as flat NumPy arrays, with vectorized conversion to and from Arrow."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sedge.kernels import ragged
from sedge.kernels.edges import Edges, find_ray_crossings


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_list_array(
    values, sizes: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.Array:
    """Build an Arrow list array from flat values and list sizes."""
    mask = None if null_mask is None else pa.array(null_mask, pa.bool_())
    return pa.ListArray.from_arrays(
        pa.array(ragged.offsets(sizes), pa.int32()), values, mask=mask
    )


def edges_from_arrow(column: pa.Array) -> Edges:
    """Convert an Arrow column of edge lists to ``Edges`` grouped by row."""
    coords = (
        values.to_numpy(zero_copy_only=False) for values in column.flatten().flatten()
    )
    return Edges(ragged.parent_indices(list_sizes(column)), *coords)


def edges_to_arrow(edges: Edges, num_groups: int) -> pa.Array:
    """Convert edges to one Arrow list per group. The edges must be sorted by group."""
    coords = pa.StructArray.from_arrays(list(edges[1:]), Edges._fields[1:])
    return to_list_array(coords, np.bincount(edges.group, minlength=num_groups))


class Shapes(NamedTuple):
    """A geometry batch: counts of members per shape, rings per member and points per ring, plus coordinates.

    A polygon member is a shell followed by its holes; a line member has a single "ring".
    """

    members: np.ndarray
    rings: np.ndarray
    points: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "Shapes":
        members = column.flatten()
        x, y = members.flatten().flatten()
        ordinates = (
            values.flatten().to_numpy(zero_copy_only=False) for values in (x, y)
        )
        return cls(list_sizes(column), list_sizes(members), list_sizes(x), *ordinates)

    def to_arrow(self, null_mask: np.ndarray | None = None) -> pa.Array:
        ordinates = [to_list_array(values, self.points) for values in (self.x, self.y)]
        rings = pa.StructArray.from_arrays(ordinates, ["x", "y"])
        return to_list_array(to_list_array(rings, self.rings), self.members, null_mask)

    @property
    def size(self) -> int:
        return len(self.members)

    def ring_shapes(self) -> np.ndarray:
        """Return the shape index of each ring."""
        return np.repeat(ragged.parent_indices(self.members), self.rings)

    def point_counts(self) -> np.ndarray:
        """Return the number of points in each shape."""
        return ragged.segment_sums(
            self.points, ragged.segment_sums(self.rings, self.members)
        )

    def is_hole(self) -> np.ndarray:
        return ragged.concat_ranges(np.zeros_like(self.rings), self.rings) > 0

    def take(self, index: np.ndarray) -> "Shapes":
        """Return the shapes at the given indices."""
        sizes = []
        for level in (self.members, self.rings, self.points):
            sizes.append(level[index])
            index = ragged.concat_ranges(ragged.offsets(level)[index], level[index])
        return Shapes(*sizes, self.x[index], self.y[index])

    def keep_rings(self, mask: np.ndarray) -> "Shapes":
        """Filter rings by ``mask`` and drop members left empty, preserving the number of shapes."""
        rings = ragged.segment_sums(mask, self.rings)
        point_mask = np.repeat(mask, self.points)
        members = ragged.segment_sums(rings > 0, self.members)
        return Shapes(
            members,
            rings[rings > 0],
            self.points[mask],
            self.x[point_mask],
            self.y[point_mask],
        )

    def keep_points(self, mask: np.ndarray) -> "Shapes":
        return self._replace(
            points=ragged.segment_sums(mask, self.points),
            x=self.x[mask],
            y=self.y[mask],
        )

    def closed(self) -> "Shapes":
        """Close each ring by appending its first point."""
        bounds = ragged.offsets(self.points[self.points > 0])
        x, y = (
            np.insert(values, bounds[1:], values[bounds[:-1]])
            for values in (self.x, self.y)
        )
        return self._replace(points=self.points + (self.points > 0), x=x, y=y)

    def replaced(self, index: np.ndarray, replacements: "Shapes") -> "Shapes":
        """Return a copy with ``replacements`` substituted at the given indices."""
        order = np.arange(self.size)
        order[index] = self.size + np.arange(replacements.size)
        return Shapes(*map(np.append, self, replacements)).take(order)

    def only(self, mask: np.ndarray) -> "Shapes":
        """Replace shapes not selected by ``mask`` with empty ones, preserving the number of shapes."""
        return self.keep_rings(mask[self.ring_shapes()])

    def edges(self) -> Edges:
        """Return the edges of non-zero length, in order and grouped by ring."""
        ring_idx = ragged.parent_indices(self.points)
        x = self.x
        y = self.y
        start = np.flatnonzero(
            (ring_idx[1:] == ring_idx[:-1]) & ((x[1:] != x[:-1]) | (y[1:] != y[:-1]))
        )
        return Edges(ring_idx[start], x[start], y[start], x[start + 1], y[start + 1])

    def edge_lists(self) -> pa.Array:
        """Return one Arrow list of edges per shape."""
        edges = self.edges()
        return edges_to_arrow(
            edges._replace(group=self.ring_shapes()[edges.group]), self.size
        )

    def ring_areas(self) -> np.ndarray:
        """Return the signed area of each closed ring, positive for anticlockwise rings."""
        first = np.repeat(ragged.offsets(self.points)[:-1], self.points)
        x = self.x - self.x[first]
        y = self.y - self.y[first]
        cross = x[:-1] * y[1:] - x[1:] * y[:-1]
        return (
            np.bincount(
                ragged.parent_indices(self.points)[:-1], cross, len(self.points)
            )
            / 2
        )

    def oriented(self) -> "Shapes":
        """Orient shells anticlockwise and holes clockwise, so the interior is left of every edge."""
        needs_reversal = (self.ring_areas() < 0) != self.is_hole()
        bounds = ragged.offsets(self.points)
        index = np.arange(len(self.x))
        reversed_idx = np.repeat(bounds[:-1] + bounds[1:] - 1, self.points) - index
        index = np.where(np.repeat(needs_reversal, self.points), reversed_idx, index)
        return self._replace(x=self.x[index], y=self.y[index])


def shapes_from_rings(
    rings_per_shape: np.ndarray, ring_sizes: np.ndarray, x: np.ndarray, y: np.ndarray
) -> Shapes:
    """Build shapes in which each ring or line is a separate member."""
    return Shapes(rings_per_shape, np.ones_like(ring_sizes), ring_sizes, x, y)


def nest_rings(shapes: Shapes, is_shell: np.ndarray) -> Shapes:
    """Assign each hole to its smallest enclosing shell. A hole without one remains a separate member.

    A hole may touch its shell, so containment uses a majority vote over the midpoints of its first three edges.
    """
    num_rings = len(is_shell)
    shape_idx = shapes.ring_shapes()
    area = np.abs(shapes.ring_areas())
    edges = shapes.edges()
    edge_rank = np.arange(len(edges.group)) - np.searchsorted(edges.group, edges.group)
    probes = edges.take(~is_shell[edges.group] & (edge_rank < 3))
    shell_edges = edges.take(is_shell[edges.group])
    hits = find_ray_crossings(
        shell_edges._replace(group=shape_idx[shell_edges.group]),
        shape_idx[probes.group],
        *probes.midpoints()
    )
    hit_keys, hit_counts = np.unique(
        np.concatenate([p * num_rings + shell_edges.group[e] for p, e, _ in hits]),
        return_counts=True,
    )
    probe, shell = np.divmod(hit_keys[hit_counts % 2 == 1], num_rings)
    pair_keys, votes = np.unique(
        probes.group[probe] * num_rings + shell, return_counts=True
    )
    hole, shell = np.divmod(pair_keys, num_rings)
    candidates = np.lexsort((area[shell], votes < 2))
    candidates = candidates[area[shell[candidates]] >= area[hole[candidates]]]
    holes, best = np.unique(hole[candidates], return_index=True)
    parent = np.arange(num_rings)
    parent[holes] = shell[candidates[best]]
    is_root = parent == np.arange(num_rings)
    order = np.lexsort((~is_root, parent))
    point_idx = ragged.concat_ranges(
        ragged.offsets(shapes.points)[order], shapes.points[order]
    )
    members = ragged.segment_sums(is_root, shapes.members)
    rings = np.bincount(parent, minlength=num_rings)[is_root]
    return Shapes(
        members, rings, shapes.points[order], shapes.x[point_idx], shapes.y[point_idx]
    )
