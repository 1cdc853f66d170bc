"""Contract the tree-like subgraphs in one partition of a directed graph using pointer doubling."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np


def contract_nodes(
    src: np.ndarray,
    dst: np.ndarray,
    in_degree: np.ndarray,
    out_degree: np.ndarray,
    weights: np.ndarray,
) -> tuple:
    """Contract source nodes that have out-degree 1 and all their incoming edges in this partition.

    ``in_degree``, ``out_degree`` and ``weights`` describe each edge's source in the full graph. One node per
    cycle is retained, as is any confluence of paths from two retained nodes. Returns, for each edge: the next
    retained node downstream; whether its source is contracted; the nearest retained node upstream of that source
    and whether one exists; and the summed weights of the source and the contracted nodes that drain into it.
    """
    nodes, inverse = np.unique(np.append(src, dst), return_inverse=True)
    (src_idx, dst_idx), node_idx = inverse.reshape(2, -1), np.arange(len(nodes))
    successor = node_idx.copy()
    retained = np.ones(len(nodes), bool)
    successor[src_idx] = dst_idx
    retained[src_idx] = (out_degree > 1) | (
        np.bincount(dst_idx, minlength=len(nodes))[src_idx] < in_degree
    )

    pointer = np.where(retained, node_idx, successor)
    min_idx = node_idx
    for _ in range(len(nodes).bit_length()):
        pointer, min_idx = pointer[pointer], np.minimum(min_idx, min_idx[pointer])
    retained[min_idx[pointer]] = True

    _, inflows = _accumulate_downstream(
        successor,
        retained,
        np.bincount(dst_idx[retained[src_idx]], minlength=len(nodes)),
    )
    retained |= (
        np.bincount(
            dst_idx[retained[src_idx] | (inflows[src_idx] > 0)], minlength=len(nodes)
        )
        > 1
    )

    # The first column holds the 1-based index of the single retained node upstream.
    totals = np.zeros((len(nodes), 1 + weights.shape[1]))
    totals[dst_idx[retained[src_idx]], 0], totals[src_idx, 1:] = (
        src_idx[retained[src_idx]] + 1,
        weights,
    )
    downstream, totals = _accumulate_downstream(successor, retained, totals)
    upstream = totals[src_idx, 0].astype(np.int64)
    return (
        nodes[downstream[dst_idx]],
        ~retained[src_idx],
        nodes[upstream - 1],
        upstream > 0,
        totals[src_idx, 1:],
    )


def _accumulate_downstream(
    successor: np.ndarray, retained: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first retained node at or downstream of each node, and ``weights`` accumulated over contracted nodes."""
    pointer = np.where(retained, np.arange(len(retained)), successor)
    weights = weights.copy()
    while len(active := np.flatnonzero(~retained[pointer])):
        np.add.at(weights, pointer[active], weights[active])
        pointer = pointer[pointer]
    return pointer, weights


def accumulate_upstream_totals(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the ``weights`` rows of each node and all its ancestors. Nodes must be numbered from 0.

    Strongly connected components are visited in topological order. Visited weights are grouped by frontier, the
    set of unvisited nodes they flow into, so only active frontiers are stored and no weight is double-counted.
    """
    labels = _label_strong_components(len(weights), src, dst)
    totals = np.zeros((labels.max() + 1, weights.shape[1]))
    np.add.at(totals, labels, weights)
    successors = _build_adjacency_lists(len(totals), labels[src], labels[dst])
    frontier_weights = {}
    frontiers_by_node = defaultdict(set)
    for node in range(len(totals)):
        incoming = [
            (frontier, frontier_weights.pop(frontier))
            for frontier in frontiers_by_node.pop(node, ())
        ]
        outgoing = [(frozenset(), totals[node].copy()), *incoming]
        for frontier, weight in incoming:
            totals[node] += weight
            for other in frontier - {node}:
                frontiers_by_node[other].remove(frontier)
        for frontier, weight in outgoing:
            if frontier := frontier.union(successors[node]) - {node}:
                frontier_weights[frontier] = frontier_weights.get(frontier, 0) + weight
                for other in frontier:
                    frontiers_by_node[other].add(frontier)
    return totals[labels]


def _build_adjacency_lists(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> list[list[int]]:
    adjacency = [[] for _ in range(num_nodes)]
    for start, end in zip(src.tolist(), dst.tolist()):
        adjacency[start].append(end)
    return adjacency


def _label_strong_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label the strongly connected components in topological order using Kosaraju's algorithm."""

    def dfs_postorder(
        start: int, adjacency: list[list[int]], visited: list[bool]
    ) -> Iterator[int]:
        stack = [] if visited[start] else [(start, iter(adjacency[start]))]
        while stack:
            node, neighbours = stack[-1]
            visited[node] = True
            next_node = next(
                (other for other in neighbours if not visited[other]), None
            )
            if next_node is None:
                yield stack.pop()[0]
            else:
                stack.append((next_node, iter(adjacency[next_node])))

    successors, visited = (
        _build_adjacency_lists(num_nodes, src, dst),
        [False] * num_nodes,
    )
    order = [
        node
        for start in range(num_nodes)
        for node in dfs_postorder(start, successors, visited)
    ]
    predecessors, visited, labels = (
        _build_adjacency_lists(num_nodes, dst, src),
        [False] * num_nodes,
        np.empty(num_nodes, np.int64),
    )
    for label, start in enumerate(
        node for node in reversed(order) if not visited[node]
    ):
        labels[list(dfs_postorder(start, predecessors, visited))] = label
    return labels
