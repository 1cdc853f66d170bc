"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe 2014)."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

from sedge.llm.vectors import squared_distances

_ITERATIONS = 10


class KMeansTree:
    """A hierarchical k-means index. Node IDs start at 0 for the root; leaves also have their own ID sequence."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int):
        """Recursively split ``sample`` into at most ``branching`` clusters, down to ``leaf_size`` points per leaf."""
        rng = np.random.default_rng(0)
        centroids = [np.zeros(sample.shape[1])]
        node_rows = [np.arange(len(sample))]
        self._children: list[range] = []
        for rows in node_rows:
            num_clusters = min(branching, math.ceil(len(rows) / leaf_size))
            clusters = (
                _run_kmeans(sample[rows], num_clusters, rng) if num_clusters > 1 else []
            )
            clusters = clusters if len(clusters) > 1 else []
            self._children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids.extend(sample[rows[cluster]].mean(axis=0) for cluster in clusters)
            node_rows.extend(rows[cluster] for cluster in clusters)
        self._centres = np.array(centroids)
        self._leaf_numbers = (
            np.cumsum([not children for children in self._children]) - 1
        )
        self.leaves = int(self._leaf_numbers[-1]) + 1

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each point by greedily descending to the nearest child."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if children := self._children[node]:
                nearest = squared_distances(
                    points[rows], self._centres[children]
                ).argmin(axis=1)
                stack.extend(
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                )
            else:
                leaf_ids[rows] = self._leaf_numbers[node]
        return leaf_ids

    def best_bin_first(self, point: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf IDs. Each descent queues unvisited siblings, and the search resumes at the nearest."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self._children[node]:
                distances = np.square(
                    self._centres[children.start : children.stop] - point
                ).sum(axis=1)
                (_, node), *siblings = sorted(zip(distances.tolist(), children))
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield self._leaf_numbers[node]


def _run_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the row indices of up to ``num_clusters`` clusters, using Lloyd's algorithm with k-means++ seeding."""
    centroids = [points[rng.integers(len(points))]]
    min_sq_dists = np.square(points - centroids[0]).sum(axis=1)
    while len(centroids) < num_clusters and 0 < min_sq_dists.sum() < math.inf:
        centroids.append(
            points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
        )
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(points - centroids[-1]).sum(axis=1)
        )
    for _ in range(_ITERATIONS):
        nearest = squared_distances(points, np.array(centroids)).argmin(axis=1)
        clusters = [
            np.flatnonzero(nearest == cluster) for cluster in np.unique(nearest)
        ]
        centroids = [points[cluster].mean(axis=0) for cluster in clusters]
    return clusters
