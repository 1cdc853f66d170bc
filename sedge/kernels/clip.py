"""Clip polygons to grid cells by recursively bisecting cell windows (Sutherland and Hodgman 1974).

A window is one row ``first column, first row, last column, last row`` of an integer array.
"""

from collections.abc import Iterator

import numpy as np

from sedge.kernels import ragged
from sedge.kernels.shapes import Shapes

_POINTS_PER_BATCH = 1 << 17
_AREA_EPSILON = 1e-9


def get_cell_windows(shapes: Shapes, grid, margin: float) -> np.ndarray:
    """Return the window of cells each shape may intersect. Empty shapes get an empty window."""
    shape_idx = ragged.parent_indices(shapes.point_counts())
    windows = np.empty((shapes.size, 4), np.int64)
    padding = grid.reach * (1 + 2 * margin / grid.width)
    for axis, coords in enumerate(grid.lattice(shapes.x, shapes.y)):
        mins, maxs = ragged.group_min_max(shape_idx, coords, coords, shapes.size)
        low = grid.limits[axis]
        high = grid.limits[axis + 2]
        windows[:, axis] = np.clip(np.ceil(mins - padding), low, high + 1)
        windows[:, axis + 2] = np.clip(np.floor(maxs + padding), low - 1, high)
    return windows


def clip_to_windows(
    shapes: Shapes, windows: np.ndarray, grid, max_span: int, margin: float
) -> Iterator[tuple]:
    """Yield ``(source index, window, area, clipped shapes)`` for windows of at most ``max_span`` cells per side.

    Shapes must be oriented. A clipped shape has the correct interior, but its disjoint parts may be joined
    by zero-width edges along the window boundary. Windows extend ``margin`` beyond their cells.
    """
    source_idx = np.flatnonzero((windows[:, 2:] >= windows[:, :2]).all(axis=1))
    stack = [(source_idx, windows[source_idx], shapes, source_idx)]
    while stack:
        source_idx, window, parents, parent_idx = stack.pop()
        if (
            len(source_idx) > 1
            and parents.point_counts()[parent_idx].sum() > _POINTS_PER_BATCH
        ):
            for half in np.array_split(np.arange(len(source_idx)), 2):
                stack.append(
                    (source_idx[half], window[half], parents, parent_idx[half])
                )
            continue
        area, clipped = _drop_degenerate_rings(
            _clip(parents.take(parent_idx), window, grid, margin)
        )
        spans = window[:, 2:] - window[:, :2] + 1
        within_span = spans.max(axis=1) <= max_span
        non_empty = clipped.members > 0
        if len(done := np.flatnonzero(non_empty & within_span)):
            yield source_idx[done], window[done], area[done], clipped.take(done)
        if len(to_split := np.flatnonzero(non_empty & ~within_span)):
            rows = np.arange(len(to_split))
            axis = spans[to_split].argmax(axis=1)
            lower, upper = window[to_split], window[to_split]
            upper[rows, axis] += spans[to_split, axis] // 2
            lower[rows, axis + 2] = upper[rows, axis] - 1
            stack.append(
                (
                    np.tile(source_idx[to_split], 2),
                    np.vstack((lower, upper)),
                    clipped,
                    np.tile(to_split, 2),
                )
            )


def clip_to_half_planes(
    shapes: Shapes, normals: list[tuple[float, float]], offset: float
) -> Shapes:
    """Clip each oriented shape to ``nx * x + ny * y >= offset`` for all unit ``normals``."""
    for nx, ny in normals:
        shapes = _clip_to_strip(
            shapes, nx, ny, np.full(shapes.size, offset), np.full(shapes.size, np.inf)
        )
    return _drop_degenerate_rings(shapes)[1]


def _clip(shapes: Shapes, window: np.ndarray, grid, margin: float) -> Shapes:
    x, y = grid.centre(window[:, [0, 0, 2, 2]], window[:, [1, 3, 1, 3]])
    for nx, ny in grid.normals:
        corners = nx * x + ny * y
        half_width = grid.width / 2 + margin
        shapes = _clip_to_strip(
            shapes,
            nx,
            ny,
            corners.min(axis=1) - half_width,
            corners.max(axis=1) + half_width,
        )
    return shapes


def _clip_to_strip(
    shapes: Shapes, nx: float, ny: float, low: np.ndarray, high: np.ndarray
) -> Shapes:
    """Clip each shape to the strip ``low <= nx * x + ny * y <= high``."""
    counts = shapes.point_counts()
    projection = nx * shapes.x + ny * shapes.y
    low = np.repeat(low, counts)
    high = np.repeat(high, counts)
    side = (projection > high).view(np.int8) - (projection < low)
    if not side.any():
        return shapes
    next_side = np.roll(side, -1)
    closing_idx = ragged.offsets(shapes.points)[1:][shapes.points > 0] - 1
    keep = (side != next_side) | (side == 0)
    keep[closing_idx] = False
    entering = np.flatnonzero(keep & (side != 0))
    leaving = np.flatnonzero(keep & (next_side != 0))
    out_counts = keep.astype(np.int64)
    out_counts[leaving] = 2
    out_counts[closing_idx] = (
        ragged.segment_sums(keep, shapes.points)[shapes.points > 0] > 0
    )
    out_offsets = ragged.offsets(out_counts)
    x = np.repeat(shapes.x, out_counts)
    y = np.repeat(shapes.y, out_counts)

    for edge, end in ((entering, 0), (leaving, 1)):
        boundary = np.where(side[edge + end] > 0, high[edge], low[edge])
        # Always interpolate from the lower endpoint so that neighbours get the same point on a shared edge.
        descending = projection[edge] > projection[edge + 1]
        a, b = edge + descending, edge + ~descending
        t = (boundary - projection[a]) / (projection[b] - projection[a])
        x[out_offsets[edge] + end] = (
            boundary if ny == 0 else shapes.x[a] + t * (shapes.x[b] - shapes.x[a])
        )
        y[out_offsets[edge] + end] = (
            boundary if nx == 0 else shapes.y[a] + t * (shapes.y[b] - shapes.y[a])
        )
    ring_sizes = np.diff(out_offsets[ragged.offsets(shapes.points)])
    bounds = ragged.offsets(ring_sizes[ring_sizes > 0])
    x[bounds[1:] - 1], y[bounds[1:] - 1] = x[bounds[:-1]], y[bounds[:-1]]
    return shapes._replace(points=ring_sizes, x=x, y=y)


def _drop_degenerate_rings(shapes: Shapes) -> tuple[np.ndarray, Shapes]:
    area = shapes.ring_areas()
    member_idx = ragged.parent_indices(shapes.rings)
    keep = (np.abs(area) > _AREA_EPSILON) & (
        np.bincount(member_idx, area)[member_idx] > _AREA_EPSILON
    )
    return np.bincount(
        shapes.ring_shapes(), area * keep, shapes.size
    ), shapes.keep_rings(keep)
