"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree with a calibrated probe count.

The tree is fitted on a bounded sample and shipped in the task closure. Each vector is assigned to a leaf, and large
leaves are split into blocks. Queries are routed to the blocks of their closest leaves, where distances are exact.

Rows are ignored if the id is null or the vector is null, zero or contains non-finite values. Duplicate ids keep
their smallest vector. Shorter vectors are zero-padded. Ties go to the smaller id, and a query never matches its own
id. Empty input produces no rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sedge.kernels import ragged
from sedge.llm import frames, vectors
from sedge.llm.batches import Cogroup, slice_by_rows
from sedge.llm.kmeans_tree import KMeansTree
from sedge.storage import checkpoint

_NEIGHBOURS_SCHEMA = "query_id bigint, distance double, vec_id bigint, cell int"
_MIN_SAMPLES_PER_LEAF = 8
_MERGE_THRESHOLD_ROWS = 500_000


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall against brute force on the query sample."""

    visits: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """Vectors indexed by k-means tree leaf. Create with ``build_index``."""

    tree: KMeansTree
    rows: DataFrame
    blocks: vectors.BlockLayout
    width: int
    columns: tuple[str, str]

    def calibrate(
        self,
        queries: DataFrame,
        k: int = 10,
        target_recall: float = 0.95,
        sample_rows: int = 500,
    ) -> Calibration:
        """Increase the probe count until mean recall minus one standard error reaches ``target_recall``.

        Recall is measured on at most ``sample_rows`` queries.
        """
        queries = self._queries(queries)
        sample = _collect_as_batch(
            frames.bounded_sample(queries, queries.count(), sample_rows, "vec_id")
        )
        ground_truth = self._brute_force(sample, k).toArrow()
        if not len(ground_truth):
            return Calibration(self.tree.leaves, 1.0)
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["cell"].to_numpy()
        probe_ranks = [
            np.argsort(list(self.tree.best_bin_first(point)))[
                leaves[query_ids == query_id]
            ]
            for query_id, point in zip(
                sample["vec_id"].to_numpy(),
                vectors.as_matrix(sample["vector"], self.width),
            )
        ]
        num_probes = 1
        while True:
            recalls = np.array(
                [np.mean(ranks < num_probes) for ranks in probe_ranks if len(ranks)]
            )
            if (
                num_probes == self.tree.leaves
                or recalls.mean() - recalls.std() / math.sqrt(len(recalls))
                >= target_recall
            ):
                return Calibration(num_probes, float(recalls.mean()))
            num_probes = min(self.tree.leaves, math.ceil(num_probes * 1.05))

    def search(self, queries: DataFrame, visits: int, k: int = 10) -> DataFrame:
        """Return ``query_id, rank, vec_id, distance`` for the top ``k`` in each query's ``visits`` closest leaves.

        Additional leaves are probed until the query has ``k`` candidates other than itself or the index is exhausted.
        """
        tree = self.tree
        blocks = self.blocks
        dim = self.width

        def select_probe_blocks(point: np.ndarray) -> np.ndarray:
            leaves, num_candidates = [], 0
            for leaf in tree.best_bin_first(point):
                leaves.append(leaf)
                num_candidates += blocks.sizes[leaf]
                if len(leaves) >= visits and num_candidates > k:
                    break
            return blocks.of(np.array(leaves))

        def route_queries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            probe_blocks = [
                select_probe_blocks(point)
                for point in vectors.as_matrix(batch["vector"], dim)
            ]
            return ragged.parent_indices(
                np.array([len(block_ids) for block_ids in probe_blocks])
            ), np.concatenate(probe_blocks)

        probe_rows = self._queries(queries).withColumns(
            {"cell": F.lit(-1), "block": F.lit(-1)}
        )
        candidates = vectors.cogroup_blocks(
            self.rows,
            blocks,
            probe_rows,
            route_queries,
            lambda cogroups: _search_blocks(cogroups, dim, k),
            _NEIGHBOURS_SCHEMA,
        )
        return _rank_top_k(candidates, k).select(
            "query_id", "rank", "vec_id", "distance"
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        queries = checkpoint(_prepare_vectors(queries, *self.columns))
        if not self.blocks.sizes.any():
            return queries.limit(0)
        if not queries.where(F.size("vector") > self.width).isEmpty():
            raise ValueError(
                f"queries may have at most the {self.width} components of the indexed vectors"
            )
        return queries

    def _brute_force(self, sample: pa.RecordBatch, k: int) -> DataFrame:
        dim = self.width

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _search_blocks(((batch, [sample]) for batch in batches), dim, k)

        return _rank_top_k(self.rows.mapInArrow(scan, _NEIGHBOURS_SCHEMA), k)


def build_index(
    embeddings: DataFrame,
    branching: int = 16,
    leaf_rows: int = 64,
    block_rows: int = 4096,
    sample_values: int = 1 << 22,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourIndex:
    """Index the embeddings, fitting the tree on a sample of at most ``sample_values`` vector components.

    Leaves hold about ``leaf_rows`` rows, or more if the sample is too small to split them further.
    """
    if branching < 2 or min(leaf_rows, block_rows) < 1:
        raise ValueError(
            "branching must be 2 or more, and leaf_rows and block_rows positive"
        )
    rows = checkpoint(_prepare_vectors(embeddings, id_col, vector_col))
    num_rows, dim = rows.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample = _collect_as_batch(
        frames.bounded_sample(rows, num_rows, max(1, sample_values // dim), "vec_id")
    )
    samples_per_leaf = max(
        _MIN_SAMPLES_PER_LEAF, leaf_rows * len(sample) // max(1, num_rows)
    )
    tree = KMeansTree(
        vectors.as_matrix(sample["vector"], dim), branching, samples_per_leaf
    )

    def assign_leaves(batch: pa.RecordBatch) -> np.ndarray:
        return tree.leaf_of(vectors.as_matrix(batch["vector"], dim))

    indexed_rows, blocks = vectors.assign_cells_and_blocks(
        rows, "vec_id", assign_leaves, tree.leaves, block_rows, dim
    )
    return NeighbourIndex(tree, indexed_rows, blocks, dim, (id_col, vector_col))


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = df.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    valid_rows = rows.where(
        F.col("vec_id").isNotNull() & vectors.is_valid_vector("vector")
    )
    return valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _collect_as_batch(sample: DataFrame) -> pa.RecordBatch:
    table = sample.toArrow().sort_by("vec_id")
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_blocks(
    cogroups: Iterable[Cogroup], dim: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest neighbours, merging results across blocks within the task before emitting them."""
    buffer, buffered_rows = [], 0
    for block, query_batches in cogroups:
        points = vectors.as_matrix(block["vector"], dim)
        for queries in slice_by_rows(
            query_batches, vectors.MAX_MATRIX_ELEMENTS // len(block)
        ):
            buffer.append(_find_nearest(block, points, queries, k))
            buffered_rows += len(buffer[-1])
            if buffered_rows > _MERGE_THRESHOLD_ROWS:
                yield _top_k_per_query(pa.concat_batches(buffer), k)
                buffer, buffered_rows = [], 0
    if buffer:
        yield _top_k_per_query(pa.concat_batches(buffer), k)


def _find_nearest(
    block: pa.RecordBatch, points: np.ndarray, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Select candidates with a matrix product, allowing for rounding error, then compute their exact distances."""
    query_points = vectors.as_matrix(queries["vector"], points.shape[1])
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = block["vec_id"].to_numpy()
    approx_sq_distances = vectors.squared_distances(query_points, points)
    kth = min(k, len(vec_ids) - 1)
    cutoffs = np.partition(approx_sq_distances, kth, axis=1)[:, kth]
    cutoffs += 1e-9 * (np.abs(cutoffs) + np.square(query_points).sum(axis=1))
    query_idx, point_idx = np.nonzero(
        ~(approx_sq_distances > cutoffs[:, None]) & (query_ids[:, None] != vec_ids)
    )
    chunks = np.array_split(
        np.arange(len(query_idx)),
        1 + len(query_idx) * points.shape[1] // vectors.MAX_MATRIX_ELEMENTS,
    )
    distances = np.concatenate(
        [
            np.linalg.norm(
                query_points[query_idx[chunk]] - points[point_idx[chunk]], axis=1
            )
            for chunk in chunks
        ]
    )
    candidates = {
        "query_id": query_ids[query_idx],
        "distance": distances,
        "vec_id": vec_ids[point_idx],
        "cell": block["cell"].take(point_idx),
    }
    return pa.record_batch(candidates)


def _top_k_per_query(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    ordered = candidates.sort_by(
        [(name, "ascending") for name in ("query_id", "distance", "vec_id")]
    )
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )
