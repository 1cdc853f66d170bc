"""Index arithmetic for ragged arrays, stored as a flat array of values and the size of each list."""

from collections.abc import Iterator

import numpy as np


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers or booleans."""
    return np.diff(offsets(values)[offsets(sizes)])


def group_min_max(
    group: np.ndarray, low: np.ndarray, high: np.ndarray, num_groups: int
):
    """Return the minimum ``low`` and maximum ``high`` per group. Empty groups get ``inf`` and ``-inf``."""
    mins = np.full(num_groups, np.inf)
    maxs = np.full(num_groups, -np.inf)
    np.minimum.at(mins, group, low)
    np.maximum.at(maxs, group, high)
    return mins, maxs


def cyclic_next(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's successor, wrapping around at the end of each list."""
    bounds = offsets(sizes[sizes > 0])
    next_idx = np.arange(1, bounds[-1] + 1)
    next_idx[bounds[1:] - 1] = bounds[:-1]
    return next_idx


def iter_range_chunks(
    starts: np.ndarray, sizes: np.ndarray, chunk_size: int = 1 << 18
) -> Iterator[tuple]:
    """Yield ``(parent indices, ranges)`` in chunks of about ``chunk_size`` elements to bound memory use."""
    bounds = offsets(sizes)
    splits = np.unique(
        np.append(
            np.searchsorted(bounds, np.arange(0, bounds[-1] + 1, chunk_size)),
            len(sizes),
        )
    )
    for first, stop in zip(splits, splits[1:] if len(splits) > 1 else splits):
        yield first + parent_indices(sizes[first:stop]), concat_ranges(
            starts[first:stop], sizes[first:stop]
        )


def dense_ids(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 0-based dense rank of each key tuple, and one representative index per distinct tuple."""
    order = np.lexsort(keys[::-1])
    is_new_key = np.zeros(len(order), bool)
    is_new_key[:1] = True
    for key in keys:
        sorted_key = key[order]
        is_new_key[1:] |= sorted_key[1:] != sorted_key[:-1]
    ids = np.empty(len(order), np.int64)
    ids[order] = np.cumsum(is_new_key) - 1
    return ids, order[is_new_key]


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given undirected edges ``(a, b)``."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels
