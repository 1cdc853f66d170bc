"""Subdivide two polygon boundaries along the same lines to reduce the number of edge comparisons.

A boundary is an array with one row ``x0, y0, x1, y1`` per edge. The intersection area depends only on the
area under each edge, so the parts do not need to be closed with vertical edges.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np


def subdivide_pair(
    edges_a: np.ndarray, edges_b: np.ndarray, max_pairs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of parts with at most about ``max_pairs`` edge pairs, whose intersection areas sum to the total."""
    stack = [(edges_a, edges_b)]
    while stack:
        pair = tuple(edges[edges[:, 0] != edges[:, 2]] for edges in stack.pop())
        if not (pairs := _count_edge_pairs([pair])):
            continue
        if pairs > max_pairs:
            halves = min(
                (_bisect_pair(pair, axis) for axis in (0, 1)), key=_count_edge_pairs
            )
            if _count_edge_pairs(halves) < 0.9 * pairs:
                stack += halves
                continue
        # Edges that bisection cannot separate need an all-pairs comparison, which can still be chunked.
        chunk_rows = max(max_pairs // len(pair[1]), int(max_pairs**0.5))
        sizes = chunk_rows, max_pairs // min(chunk_rows, len(pair[0]))
        yield from product(
            *(
                np.split(edges, range(size, len(edges), size))
                for edges, size in zip(pair, sizes)
            )
        )


def _count_edge_pairs(pairs: list[tuple]) -> int:
    return sum(len(edges_a) * len(edges_b) for edges_a, edges_b in pairs)


def _bisect_pair(pair: tuple, axis: int) -> list[tuple]:
    split_value = (
        np.median(
            np.concatenate([edges[:, axis] + edges[:, axis + 2] for edges in pair])
        )
        / 2
    )
    return list(zip(*(_split_edges(edges, axis, split_value) for edges in pair)))


def _split_edges(
    edges: np.ndarray, axis: int, split_value: float
) -> tuple[np.ndarray, np.ndarray]:
    crossing = (edges[:, axis] - split_value) * (edges[:, axis + 2] - split_value) < 0
    start = edges[crossing, :2]
    end = edges[crossing, 2:]
    intersection = (
        start
        + (end - start)
        * ((split_value - start[:, axis]) / (end - start)[:, axis])[:, None]
    )
    intersection[:, axis] = split_value
    edges = np.vstack(
        [
            edges[~crossing],
            np.hstack([start, intersection]),
            np.hstack([intersection, end]),
        ]
    )
    is_low = np.maximum(edges[:, axis], edges[:, axis + 2]) <= split_value
    low, high = edges[is_low], edges[~is_low]
    if axis == 0:
        return low, high
    return np.vstack([low, _project_onto_line(high, split_value)]), np.vstack(
        [high, _project_onto_line(low, split_value)]
    )


def _project_onto_line(edges: np.ndarray, y: float) -> np.ndarray:
    """Project edges onto a horizontal line, cancelling opposite directions and merging the remaining segments."""
    x, inverse = np.unique(edges[:, [0, 2]].ravel(), return_inverse=True)
    deltas = np.bincount(inverse, np.tile([1, -1], len(edges)), len(x)).astype(np.int64)
    x = x[deltas != 0]
    counts = np.cumsum(deltas[deltas != 0])[:-1]
    start = np.where(counts > 0, x[:-1], x[1:])
    end = np.where(counts > 0, x[1:], x[:-1])
    ys = np.full(len(counts), y)
    return np.repeat(np.column_stack([start, ys, end, ys]), np.abs(counts), axis=0)
