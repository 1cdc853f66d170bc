"""Simplify polygon rings within a distance tolerance (Douglas and Peucker 1973) while preserving validity."""

import numpy as np

from sedge.kernels import ragged, validity
from sedge.kernels.edges import Edges
from sedge.kernels.shapes import Shapes

_MAX_RETRIES = 6


def simplify(shapes: Shapes, tolerance: float) -> Shapes:
    """Simplify each shape, retrying invalid results at half the tolerance and finally falling back to the original."""
    weights = _weights(shapes, tolerance / 2**_MAX_RETRIES)
    counts = shapes.point_counts()
    tolerances = np.full(shapes.size, float(tolerance))
    pending = np.arange(shapes.size)
    for attempt in range(_MAX_RETRIES + 1):
        simplified = shapes.keep_points(weights > np.repeat(tolerances, counts))
        pending = pending[
            validity.check_validity(simplified.take(pending)) != validity.VALID
        ]
        if not len(pending):
            return simplified
        tolerances[pending] = (
            tolerances[pending] / 2 if attempt < _MAX_RETRIES else -1.0
        )
    return shapes.keep_points(weights > np.repeat(tolerances, counts))


def _weights(shapes: Shapes, min_tolerance: float) -> np.ndarray:
    """Return the tolerance up to which each point is kept. Splitting stops at ``min_tolerance``; the rest get 0."""
    x = shapes.x
    y = shapes.y
    bounds = ragged.offsets(shapes.points[shapes.points > 0])
    first = bounds[:-1]
    last = bounds[1:] - 1
    weights = np.zeros(len(x))
    weights[first] = weights[last] = np.inf
    depth = 0
    while len(spans := np.flatnonzero(last - first > 1)):
        first, last = first[spans], last[spans]
        sizes = last - first - 1
        span_idx = ragged.parent_indices(sizes)
        point_idx = ragged.concat_ranges(first + 1, sizes)
        chords = Edges(first, x[first], y[first], x[last], y[last])
        distance = np.nan_to_num(
            chords.take(span_idx).distance(x[point_idx], y[point_idx])
        )
        max_distance = np.maximum.reduceat(distance, ragged.offsets(sizes)[:-1])
        farthest_idx = np.flatnonzero(distance == max_distance[span_idx])
        split_idx = point_idx[
            farthest_idx[np.diff(span_idx[farthest_idx], prepend=-1) > 0]
        ]
        # Always keep the first two levels of split points so that small rings do not collapse.
        weights[split_idx] = (
            np.inf
            if depth < 2
            else np.minimum.reduce([max_distance, weights[first], weights[last]])
        )
        active = weights[split_idx] > min_tolerance
        first = np.append(first[active], split_idx[active])
        last = np.append(split_idx[active], last[active])
        depth += 1
    return weights
