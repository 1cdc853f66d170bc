"""Find near-duplicate embeddings with an exact range join in the metric space of unit vectors.

A cosine threshold corresponds to a radius on the unit sphere. Each vector is assigned to the cell of its nearest
pivot and replicated to any other cell that the triangle inequality cannot prune. Cells are then joined
independently, and emit only match counts and a spanning forest rather than all matching pairs. Identical vectors
are deduplicated before the join, and oversized cells are split into blocks that are joined pairwise.

Null vectors, zero vectors and vectors with any non-finite element match nothing. Shorter vectors are zero-padded.
Every row counts, so duplicate rows match each other. Null ids are preserved, and a component's id is null only
if all its ids are null. Empty input returns no rows.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.kernels import ragged
from sedge.llm import frames, vectors
from sedge.llm.batches import Cogroup, slice_by_rows
from sedge.operators.graph import connected_components
from sedge.operators.partitioning import join_lookup
from sedge.storage import checkpoint

# Well above the floating-point error of a distance, so that no cell is pruned incorrectly.
_TOLERANCE = 1e-6


def similar_vector_components(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    cell_rows: int = 2048,
    block_rows: int = 4096,
    max_pivots: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id, n_links, component_id`` per row, matching all pairs with cosine similarity >= ``min_cosine``.

    ``n_links`` counts the other rows matched directly, and ``component_id`` is the connected component's minimum id.
    One vector in ``cell_rows`` is sampled as a pivot, up to ``max_pivots``. Pivots only affect performance.
    """
    if not -1 <= min_cosine <= 1 or min(cell_rows, block_rows, max_pivots) < 1:
        raise ValueError("min_cosine must be from -1 to 1, and the sizes positive")
    rows = embeddings.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")
    )
    valid = rows.where(vectors.is_valid_vector("vector"))
    distinct = valid.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct = checkpoint(distinct.withColumn("node", F.monotonically_increasing_id()))

    matches = checkpoint(
        _range_join(
            distinct.drop("first_id"), min_cosine, cell_rows, block_rows, max_pivots
        )
    )
    forest = matches.selectExpr("node AS src", "partner AS dst")
    labelled = checkpoint(connected_components(distinct.drop("vector"), forest))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    results = (
        join_lookup(labelled, component_ids, "component")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(distinct.select("node", "vector"), "node")
        .selectExpr(
            "vector", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
    )
    invalid = rows.where(~vectors.is_valid_vector("vector")).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return join_lookup(valid, results, "vector").drop("vector").union(invalid)


def _range_join(
    points: DataFrame,
    min_cosine: float,
    cell_rows: int,
    block_rows: int,
    max_pivots: int,
) -> DataFrame:
    """Return ``node, partner, links``: one connected vector and a match count for each block a vector matches in."""
    count, dim = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return points.selectExpr("node", "node AS partner", "0L AS links")
    sample = frames.bounded_sample(
        points, count, min(max_pivots, math.ceil(count / cell_rows)), "vector"
    )
    pivots = np.unique(
        _to_unit_vectors(sample.toArrow()["vector"].combine_chunks(), dim), axis=0
    )
    radius = math.sqrt(2 - 2 * min_cosine)

    def assign_cells(batch: pa.RecordBatch) -> np.ndarray:
        return (_to_unit_vectors(batch["vector"], dim) @ pivots.T).argmax(axis=1)

    assigned, blocks = vectors.assign_cells_and_blocks(
        points, "vector", assign_cells, len(pivots), block_rows, dim
    )

    def route_to_blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = find_candidate_cells(
            _to_unit_vectors(batch["vector"], dim),
            batch["cell"].to_numpy(),
            pivots,
            radius,
        )
        row, cell = np.nonzero(is_candidate)
        row = np.repeat(row, blocks.counts[cell])
        dst = blocks.of(cell)
        src = batch["block"].to_numpy()[row]
        src_bundle = src // blocks.per_bundle
        dst_bundle = dst // blocks.per_bundle
        # Join each pair of blocks in one direction only. Across bundles, parity picks the direction to balance the load.
        mask = np.where(
            src_bundle == dst_bundle,
            dst > src,
            (dst_bundle > src_bundle) == ((dst_bundle + src_bundle) % 2 == 0),
        )
        return row[mask], dst[mask]

    def join_blocks(cogroups: Iterator[Cogroup]) -> Iterator[pa.RecordBatch]:
        for build, probe_batches in cogroups:
            yield from _join_block(build, probe_batches, dim, min_cosine)

    schema = "node bigint, partner bigint, links bigint"
    return vectors.cogroup_blocks(
        assigned,
        blocks,
        assigned,
        route_to_blocks,
        join_blocks,
        schema,
        among_hosts=True,
    )


def find_candidate_cells(
    unit_vectors: np.ndarray, cell_ids: np.ndarray, pivots: np.ndarray, radius: float
) -> np.ndarray:
    """Return a vector-by-cell mask of the cells that could contain a point within ``radius`` of each unit vector.

    By the triangle inequality, such a cell's pivot is at most two radii further away than the vector's own pivot.
    The hyperplane bisecting the two pivots must also be within one radius, since the path to the point crosses it.
    """

    def to_chord_distance(cosines: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * cosines, 0))

    cosines = unit_vectors @ pivots.T
    own_cosines = cosines[np.arange(len(unit_vectors)), cell_ids][:, None]
    pivot_in_range = (
        to_chord_distance(cosines) - to_chord_distance(own_cosines)
        <= 2 * radius + _TOLERANCE
    )
    return pivot_in_range & (
        own_cosines - cosines
        <= radius * to_chord_distance(pivots[cell_ids] @ pivots.T) + _TOLERANCE
    )


def _to_unit_vectors(column: pa.Array, dim: int) -> np.ndarray:
    matrix = vectors.as_matrix(column, dim)
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _join_block(
    build: pa.RecordBatch,
    probe_batches: Iterable[pa.RecordBatch],
    dim: int,
    min_cosine: float,
):
    unit_vectors = _to_unit_vectors(build["vector"], dim)
    nodes = build["node"].to_numpy()
    copies = build["copies"].to_numpy()
    match_counts = np.zeros(len(build), np.int64)
    labels = np.arange(len(build))
    for batch in slice_by_rows(
        probe_batches, vectors.MAX_MATRIX_ELEMENTS // len(build)
    ):
        probe_nodes = batch["node"].to_numpy()
        probe_copies = batch["copies"].to_numpy()
        probe_idx, build_idx = np.divmod(
            np.flatnonzero(
                _to_unit_vectors(batch["vector"], dim) @ unit_vectors.T >= min_cosine
            ),
            len(build),
        )
        if batch["block"][0] == build["block"][0]:
            is_canonical_pair = probe_nodes[probe_idx] < nodes[build_idx]
            probe_idx = probe_idx[is_canonical_pair]
            build_idx = build_idx[is_canonical_pair]
        if len(probe_idx):
            np.add.at(match_counts, build_idx, probe_copies[probe_idx])
            matched_idx, starts, sizes = np.unique(
                probe_idx, return_index=True, return_counts=True
            )
            first_build_idx = np.repeat(build_idx[starts], sizes)
            labels = ragged.label_components(
                len(build), labels[first_build_idx], labels[build_idx]
            )[labels]
            columns = [
                probe_nodes[matched_idx],
                nodes[build_idx[starts]],
                np.add.reduceat(copies[build_idx], starts),
            ]
            yield pa.record_batch(columns, ["node", "partner", "links"])
    yield pa.record_batch(
        [nodes, nodes[labels], match_counts], ["node", "partner", "links"]
    ).filter(match_counts > 0)
