"""Connected components and upstream sums on graphs of any size and depth.

Both use iterative graph contraction. Links are range-partitioned by node, each task contracts them in
bounded chunks, and Spark joins the partial results. Performance is best when nearby nodes have nearby ids.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge.functions.columns import prefix_columns
from sedge.kernels import drainage, ragged
from sedge.storage import checkpoint

CHUNK_ROWS = 1_000_000


def z_order(col: str, row: str, bits: int) -> Column:
    """Compute a locality-preserving Z-order index in SQL by interleaving the low bits of two non-negative integers."""
    shifted_bits = (
        f"shiftleft(bigint({coordinate}) & {1 << bit}L, {bit + offset})"
        for bit in range(bits)
        for offset, coordinate in enumerate((col, row))
    )
    return F.expr(" | ".join(shifted_bits))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch a partition into chunks of at most ``size`` rows, yielded as NumPy columns."""
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), size):
            batch_slice = batch.slice(start, size)
            if sum(map(len, buffer)) + len(batch_slice) > size:
                yield _to_numpy_columns(buffer)
                buffer = []
            buffer.append(batch_slice)
    if buffer:
        yield _to_numpy_columns(buffer)


def _to_numpy_columns(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return {name: table[name].to_numpy() for name in table.column_names}


def _partition_by_source(links: DataFrame) -> DataFrame:
    return links.repartitionByRange("src", "dst").sortWithinPartitions("src", "dst")


def connected_components(
    nodes: DataFrame, links: DataFrame, portion: int = CHUNK_ROWS
) -> DataFrame:
    """Label each ``node`` with its connected ``component``, treating the ``src, dst`` links as undirected.

    Each node merges into the minimum-rank node that any task can connect it to. Ranks are rehashed every
    iteration, so the iteration count is at worst logarithmic in the graph size (Lacki et al. 2018).
    The final iteration runs once the remaining links fit in a single chunk of ``portion`` rows.
    """

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, portion):
            ranks = np.append(chunk["src_rank"], chunk["dst_rank"])
            node_ids = np.append(chunk["src"], chunk["dst"])
            dense_ids, first_indices = ragged.dense_ids(ranks, node_ids)
            leader_indices = first_indices[
                ragged.label_components(len(first_indices), *dense_ids.reshape(2, -1))
            ]
            yield pa.record_batch(
                {
                    "node": node_ids[first_indices],
                    "leader": node_ids[leader_indices],
                    "rank": ranks[leader_indices],
                }
            )

    def assign_leaders(partitioned_links: DataFrame) -> DataFrame:
        ranked = partitioned_links.selectExpr(
            "*",
            *(
                f"xxhash64({len(merge_history)}, {end}) AS {end}_rank"
                for end in ("src", "dst")
            ),
        )
        return ranked.mapInArrow(
            find_local_leaders, "node bigint, leader bigint, rank bigint"
        )

    merge_history = []
    links = checkpoint(links.where("src != dst").select("src", "dst"))
    while links.count() > portion:
        symmetric_links = _partition_by_source(
            links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        )
        leaders = checkpoint(
            assign_leaders(symmetric_links)
            .groupBy("node")
            .agg(F.min_by("leader", "rank").alias("leader"))
        )
        merge_history.append(leaders)
        merged = links.join(leaders.toDF("src", "a"), "src").join(
            leaders.toDF("dst", "b"), "dst"
        )
        links = checkpoint(
            merged.where("a != b")
            .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
            .distinct()
        )

    labels = checkpoint(
        assign_leaders(links.repartition(1)).selectExpr("node", "leader AS component")
    )
    for leaders in reversed(merge_history):
        labelled = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return nodes.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def upstream_totals(
    nodes: DataFrame,
    links: DataFrame,
    weights: Sequence[str],
    portion: int = CHUNK_ROWS,
) -> DataFrame:
    """Sum ``weights`` over each ``node`` and all nodes with a directed path to it.

    Each upstream node counts once, even with multiple paths or cycles. Nodes with out-degree 1 are
    contracted into the next fork or junction downstream, which also collapses braids. When contraction
    stalls, leaves are pruned so that their forks can be contracted. The remaining components (meshes, such
    as canals or overlapping braids) are each accumulated in downstream order. Finally, totals are
    propagated back to the removed nodes in reverse order of removal.
    """
    sum_columns = ["_nodes", *weights]
    nodes = checkpoint(
        nodes.selectExpr(
            "node", "1D AS _nodes", *(f"double({w}) AS {w}" for w in weights)
        )
    )
    links = checkpoint(links.where("src != dst").select("src", "dst").distinct())
    removal_history = []
    link_count = links.count()
    stall_count = 0
    while link_count and stall_count < 2:
        nodes, links, removed = (
            _prune_leaves(nodes, links)
            if stall_count
            else _contract_graph(nodes, links, sum_columns, portion)
        )
        removal_history.append(removed)
        previous_count = link_count
        link_count = links.count()
        stall_count = stall_count + 1 if link_count > 0.9 * previous_count else 0

    totals = _sweep_meshes(nodes, links, sum_columns, portion) if link_count else nodes
    for removed in reversed(removal_history):
        # If both neighbours have the same upstream set, the removed node is in a cycle and is already counted.
        total_template = "if(above__nodes = below__nodes, above_{0}, coalesce(above_{0}, 0) + {0}) AS {0}"
        restored = (
            removed.join(
                prefix_columns(totals, "above_"),
                F.col("above") == F.col("above_node"),
                "left",
            )
            .join(
                prefix_columns(totals, "below_"),
                F.col("dst") == F.col("below_node"),
                "left",
            )
            .selectExpr("node", *map(total_template.format, sum_columns))
        )
        totals = checkpoint(totals.union(restored))
    return totals.drop("_nodes")


def _degrees(links: DataFrame) -> DataFrame:
    endpoints = links.selectExpr("stack(2, src, 0, dst, 1) AS (node, inward)")
    return endpoints.groupBy("node").agg(
        F.expr("sum(inward) AS n_in"), F.expr("sum(1 - inward) AS n_out")
    )


def _prune_leaves(
    nodes: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove nodes with in-degree 1 and out-degree 0.

    Return the remaining nodes, the remaining links, and the leaves with their predecessor in ``above``.
    """
    leaves = nodes.join(_degrees(links).where("n_in = 1 AND n_out = 0"), "node", "semi")
    leaves = checkpoint(
        leaves.join(
            links.selectExpr("dst AS node", "src AS above", "bigint(NULL) AS dst"),
            "node",
        )
    )
    links = links.join(leaves.selectExpr("node AS dst"), "dst", "anti").select(
        "src", "dst"
    )
    return checkpoint(nodes.join(leaves, "node", "anti")), checkpoint(links), leaves


def _contract_graph(
    nodes: DataFrame, links: DataFrame, sum_columns: list[str], portion: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the remaining nodes and links, and the contracted nodes with retained neighbours ``above`` and ``dst``."""
    redirected = checkpoint(_redirect_links(nodes, links, sum_columns, portion))
    contracted = redirected.where("folded").withColumnRenamed("src", "node")
    nodes = (
        nodes.join(contracted.select("node", "dst"), "node", "left")
        .groupBy(F.coalesce("dst", "node").alias("node"))
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    links = (
        redirected.where("NOT folded AND src != dst").select("src", "dst").distinct()
    )
    return checkpoint(nodes), checkpoint(links), contracted


def _redirect_links(
    nodes: DataFrame, links: DataFrame, sum_columns: list[str], portion: int
) -> DataFrame:
    """Redirect each link's ``dst`` to the next retained node.

    Contracted sources are flagged as ``folded`` and include their partial totals and upstream node ``above``.
    """

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, portion):
            weights = np.column_stack([chunk[name] for name in sum_columns])
            dst, is_contracted, upstream, has_upstream, totals = (
                drainage.contract_nodes(
                    chunk["src"], chunk["dst"], chunk["n_in"], chunk["n_out"], weights
                )
            )
            columns = {
                "src": chunk["src"],
                "dst": dst,
                "folded": is_contracted,
                "above": pa.array(upstream, mask=~has_upstream),
            }
            yield pa.record_batch(columns | dict(zip(sum_columns, totals.T)))

    enriched_links = links.join(
        nodes.join(_degrees(links), "node").withColumnRenamed("node", "src"), "src"
    )
    schema = ", ".join(
        [
            "src bigint, dst bigint, folded boolean, above bigint",
            *(f"{name} double" for name in sum_columns),
        ]
    )
    return _partition_by_source(enriched_links).mapInArrow(contract_chunks, schema)


def _sweep_meshes(
    nodes: DataFrame, links: DataFrame, sum_columns: list[str], portion: int
) -> DataFrame:
    """Compute upstream totals for the graph left after contraction. Each task loads one component at a time."""

    def accumulate_component(component: pa.Table) -> pa.Table:
        component = component.sort_by("node")
        node_ids = component["node"].to_numpy()
        successors = component["below"].combine_chunks()
        src = successors.value_parent_indices().to_numpy()
        dst = np.searchsorted(node_ids, successors.flatten().to_numpy())
        totals = drainage.accumulate_upstream_totals(
            src,
            dst,
            np.column_stack([component[name].to_numpy() for name in sum_columns]),
        )
        return pa.table({"node": node_ids} | dict(zip(sum_columns, totals.T)))

    endpoints = links.selectExpr(
        "stack(2, src, dst, dst, bigint(NULL)) AS (node, below)"
    )
    adjacency = checkpoint(
        endpoints.groupBy("node").agg(F.collect_list("below").alias("below"))
    )
    components = connected_components(
        nodes.join(adjacency, "node"), links, portion
    ).groupBy("component")
    accumulated = components.applyInArrow(
        accumulate_component,
        ", ".join(["node bigint", *(f"{name} double" for name in sum_columns)]),
    )
    return checkpoint(nodes.join(adjacency, "node", "anti").union(accumulated))
