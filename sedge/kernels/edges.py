"""Grouped line segments and spatial searches for candidate intersections."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from sedge.kernels import ragged

# Relative rounding error of a two-by-two determinant (Shewchuk 1997), rounded up.
_DETERMINANT_ERROR = 4e-16


class Edges(NamedTuple):
    """Directed edges; only edges of the same ``group`` are ever compared."""

    group: np.ndarray
    x0: np.ndarray
    y0: np.ndarray
    x1: np.ndarray
    y1: np.ndarray

    def take(self, index) -> "Edges":
        return Edges(*(values[index] for values in self))

    def flipped(self, mask: np.ndarray) -> "Edges":
        swapped = (self.x1, self.y1, self.x0, self.y0)
        return Edges(
            self.group,
            *(np.where(mask, new, old) for new, old in zip(swapped, self[1:]))
        )

    def boxes(self, margin: float = 0.0) -> tuple:
        """Return the bounding box ``xmin, ymin, xmax, ymax`` of each edge, padded by ``margin``."""
        return (
            np.minimum(self.x0, self.x1) - margin,
            np.minimum(self.y0, self.y1) - margin,
            np.maximum(self.x0, self.x1) + margin,
            np.maximum(self.y0, self.y1) + margin,
        )

    def midpoints(self) -> tuple:
        return (self.x0 + self.x1) / 2, (self.y0 + self.y1) / 2

    def distance(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the distance from each edge to the corresponding point."""
        dx = self.x1 - self.x0
        dy = self.y1 - self.y0
        px = x - self.x0
        py = y - self.y0
        t = np.clip(
            (px * dx + py * dy) / np.maximum(dx * dx + dy * dy, np.finfo(float).tiny),
            0,
            1,
        )
        return np.hypot(px - t * dx, py - t * dy)

    def side(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the exact orientation: 1, 0 or -1 for a point left of, on or right of each edge's line."""
        det_left = (self.x1 - self.x0) * (y - self.y0)
        det_right = (self.y1 - self.y0) * (x - self.x0)
        sign = np.sign(det_left - det_right)
        is_reliable = np.abs(det_left - det_right) >= _DETERMINANT_ERROR * (
            np.abs(det_left) + np.abs(det_right)
        )
        for i in np.flatnonzero(~is_reliable & ((x != self.x1) | (y != self.y1))):
            x0, y0, x1, y1, px, py = (
                Fraction(values[i]) for values in (*self[1:], x, y)
            )
            exact_det = (x1 - x0) * (py - y0) - (y1 - y0) * (px - x0)
            sign[i] = (exact_det > 0) - (exact_det < 0)
        return sign

    def split(
        self, index: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple["Edges", np.ndarray]:
        """Split edge ``index[k]`` at point ``k``; return all segments and the source edge index of each."""
        to_split = self.take(index)
        num_edges = len(self.group)
        projection = (x - to_split.x0) * (to_split.x1 - to_split.x0) + (
            y - to_split.y0
        ) * (to_split.y1 - to_split.y0)
        source_idx = np.concatenate((np.arange(num_edges), index))
        order = np.lexsort(
            (np.concatenate((np.full(num_edges, -np.inf), projection)), source_idx)
        )
        source_idx = source_idx[order]
        x0 = np.append(self.x0, x)[order]
        y0 = np.append(self.y0, y)[order]
        x1, y1 = np.roll(x0, -1), np.roll(y0, -1)
        last = np.cumsum(np.bincount(source_idx)) - 1
        x1[last], y1[last] = self.x1, self.y1
        has_length = (x0 != x1) | (y0 != y1)
        return (
            Edges(self.group[source_idx], x0, y0, x1, y1).take(has_length),
            source_idx[has_length],
        )


def _normalize_intervals(
    group: np.ndarray, low: np.ndarray, high: np.ndarray, num_groups: int
) -> tuple:
    mins, maxs = ragged.group_min_max(group, low / 2, high / 2, num_groups)
    origin = mins[group]
    span = np.where(maxs > mins, maxs - mins, 1.0)[group]
    return (low / 2 - origin) / span, (high / 2 - origin) / span


def find_intersecting_boxes(group, xmin, ymin, xmax, ymax) -> Iterator[tuple]:
    """Yield, in chunks, the index pairs of all boxes in the same group that touch or overlap.

    Uses a left-to-right sweep line. Large groups are first partitioned into horizontal bands, so the
    cost scales with the number of nearby boxes rather than quadratically with the group size.
    """
    sizes = np.bincount(group)
    left, right = _normalize_intervals(group, xmin, xmax, len(sizes))
    bottom, top = _normalize_intervals(group, ymin, ymax, len(sizes))
    max_bands = sizes / np.maximum(np.bincount(group, top - bottom), 1.0)
    num_bands = np.minimum(np.sqrt(sizes) / 8, max_bands).astype(np.int64)
    first = (bottom * num_bands[group]).astype(np.int64)
    last = (top * num_bands[group]).astype(np.int64)
    box_idx, band = ragged.parent_indices(last - first + 1), ragged.concat_ranges(
        first, last - first + 1
    )
    band_key = (ragged.offsets(num_bands + 1)[group[box_idx]] + band) << 32
    start, stop = (
        band_key + (end[box_idx] * 2**31).astype(np.int64) for end in (left, right)
    )
    order = np.argsort(start)
    box_idx, is_first_band = box_idx[order], (band == first[box_idx])[order]
    low = ymin[box_idx]
    high = ymax[box_idx]
    next_idx = np.arange(1, len(box_idx) + 1)
    for a, b in ragged.iter_range_chunks(
        next_idx, np.searchsorted(start[order], stop[order], "right") - next_idx
    ):
        keep = (
            (low[a] <= high[b])
            & (low[b] <= high[a])
            & (is_first_band[a] | is_first_band[b])
        )
        i, j = box_idx[a[keep]], box_idx[b[keep]]
        keep = (xmin[i] <= xmax[j]) & (xmin[j] <= xmax[i])
        yield i[keep], j[keep]


def find_ray_crossings(
    edges: Edges, group: np.ndarray, x: np.ndarray, y: np.ndarray
) -> Iterator[tuple]:
    """Cast a ray upward from each point and yield ``(point index, edge index, sign)`` for crossings in its group.

    The signs for a closed ring sum to its winding number: 1 inside an anticlockwise ring.
    """
    keys = group + 1j * x
    order = np.argsort(keys)
    is_backward = edges.x0 > edges.x1
    forward = edges.flipped(is_backward)
    start, stop = (
        np.searchsorted(keys[order], edges.group + 1j * end)
        for end in (forward.x0, forward.x1)
    )
    for edge_idx, sorted_idx in ragged.iter_range_chunks(start, stop - start):
        point_idx = order[sorted_idx]
        edge = forward.take(edge_idx)
        is_above = (edge.x1 - edge.x0) * (y[point_idx] - edge.y0) < (
            edge.y1 - edge.y0
        ) * (x[point_idx] - edge.x0)
        yield point_idx[is_above], edge_idx[is_above], np.where(
            is_backward[edge_idx[is_above]], 1, -1
        )
