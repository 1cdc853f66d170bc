import math
from collections import defaultdict

import numpy as np
import pytest

from sedge.llm import queries, sql, vectors
from sedge.llm.neighbours import build_index
from sedge.llm.similar_vectors import find_candidate_cells, similar_vector_components
from tests.llm import corpus
from tests.support.compare import assert_rows_equal, run_sql

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def make_clustered_vectors(count, dim, num_clusters, noise_std, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(num_clusters, dim))[
        rng.integers(num_clusters, size=count)
    ]
    return (centres + noise_std * rng.normal(size=(count, dim))).astype(np.float32)


def compute_recall(rows, points):
    """Return the query count and recall@10, asserting that results are ranked by exact distance, then ID."""
    points = points.astype(float)
    neighbours_by_query = defaultdict(list)
    for query_id, rank, neighbour_id, distance in sorted(row[:4] for row in rows):
        assert rank == len(
            neighbours_by_query[query_id]
        ) + 1 and distance == pytest.approx(
            math.dist(points[query_id], points[neighbour_id])
        )
        neighbours_by_query[query_id].append((distance, neighbour_id))
    hits = []
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == 10
        ranked_ids = np.argsort(
            np.linalg.norm(points - points[query_id], axis=1), kind="stable"
        )
        hits += [
            neighbour_id in ranked_ids[ranked_ids != query_id][:10]
            for _, neighbour_id in neighbours
        ]
    return len(neighbours_by_query), np.mean(hits)


def test_probing_few_leaves_meets_recall_target_beyond_calibration_sample(spark):
    points = make_clustered_vectors(6000, 12, 40, 0.5)
    embeddings_df = corpus.make_embeddings_df(spark, enumerate(points))
    index = build_index(embeddings_df, branching=6, leaf_rows=40, sample_values=24_000)
    query_df = embeddings_df.where("vec_id % 10 = 0")
    num_probes, calibration_recall = index.calibrate(query_df, sample_rows=100)
    assert calibration_recall >= 0.95 and 1 < num_probes < index.tree.leaves / 5
    num_queries, recall = compute_recall(
        index.search(query_df, num_probes).collect(), points
    )
    assert num_queries == 600 and recall >= 0.9


def test_skewed_leaf_is_split_and_ties_break_by_lowest_id(spark):
    points = make_clustered_vectors(900, 8, 5, 1.0) + 1000
    points[::3] = points[0]
    embeddings_df = corpus.make_embeddings_df(spark, enumerate(points))
    index = build_index(embeddings_df, leaf_rows=30, block_rows=50)
    assert index.rows.groupBy("block").count().agg({"count": "max"}).first()[0] < 100
    assert compute_recall(
        index.search(
            embeddings_df.where("vec_id % 20 = 0"), index.tree.leaves
        ).collect(),
        points,
    ) == (45, 1.0)


def test_search_excludes_invalid_vectors(spark):
    rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [3.0]),
        (2, [3.0, 8.0]),
        (None, [3.0, 4.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    embeddings_df = corpus.with_clashing_columns(corpus.make_embeddings_df(spark, rows))
    result_df = build_index(embeddings_df).search(
        embeddings_df.where("vec_id != 2"), visits=1
    )
    assert_rows_equal(
        result_df, [(0, 1, 1, 4.0), (0, 2, 2, 4.0), (1, 1, 0, 4.0), (1, 2, 2, 8.0)]
    )
    empty_index = build_index(corpus.make_embeddings_df(spark, []))
    assert empty_index.search(
        embeddings_df, empty_index.calibrate(embeddings_df).visits
    ).isEmpty()


def test_nearest_neighbours_query_has_high_recall(spark):
    points = np.array(
        [row["embedding"] for row in corpus.read_table_rows("embeddings", "sf0.1")]
    )
    num_queries, recall = compute_recall(
        queries.nearest_neighbours(spark, corpus.folder("sf0.1")).collect(), points
    )
    assert num_queries == len(points) // 100 and recall >= 0.9


def test_find_candidate_cells_prunes_most_cells_without_false_negatives():
    points = make_clustered_vectors(1500, 4, 1500, 0).astype(float)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cell_ids = (unit_vectors @ unit_vectors[:60].T).argmax(axis=1)
    is_candidate = find_candidate_cells(
        unit_vectors, cell_ids, unit_vectors[:60], math.sqrt(0.1)
    )
    a, b = np.nonzero(unit_vectors @ unit_vectors.T >= 0.95)
    assert (
        is_candidate[a, cell_ids[b]].all()
        and is_candidate.mean() < 0.2
        and (cell_ids[a] != cell_ids[b]).sum() > 1000
    )


@pytest.mark.parametrize(("cell_rows", "block_rows"), [(25, 20), (2048, 4096)])
def test_range_join_finds_all_similar_pairs(spark, cell_rows, block_rows):
    points = np.vstack(
        [
            make_clustered_vectors(400, 6, 400, 0),
            make_clustered_vectors(200, 6, 1, 0.1, 1),
            make_clustered_vectors(100, 6, 3, 0, 2),
        ]
    )
    points[:10] = points[10:20] * 8
    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = corpus.connected_components(len(points), lambda a, b: adjacency[a, b])
    result_df = similar_vector_components(
        corpus.make_embeddings_df(spark, enumerate(points)), 0.95, cell_rows, block_rows
    )
    assert_rows_equal(
        result_df, zip(range(len(points)), (adjacency.sum(axis=1) - 1).tolist(), labels)
    )


def test_vector_is_replicated_once_per_cell_group_when_no_cells_are_pruned(
    spark, monkeypatch
):
    def meet_in_blocks_spy(indexed_df, probes_df, *args, **kwargs):
        probe_stats.extend(
            probes_df.selectExpr("count(*)", "sum(bit_count(mask))").first()
        )
        return original_meet_in_blocks(indexed_df, probes_df, *args, **kwargs)

    probe_stats = []
    original_meet_in_blocks = vectors.meet_in_blocks
    monkeypatch.setattr(vectors, "meet_in_blocks", meet_in_blocks_spy)
    parallelism = spark.sparkContext.defaultParallelism
    points = (
        np.random.default_rng(0).normal(size=(160 * parallelism, 64)).astype(np.float32)
    )
    points[1::2] = points[::2] + 0.1 * points[1::2]
    result_df = similar_vector_components(
        corpus.make_embeddings_df(spark, enumerate(points)), cell_rows=10
    )
    assert_rows_equal(result_df, [(n, 1, n - n % 2) for n in range(len(points))])
    num_replicas, num_probes = probe_stats
    assert (
        num_replicas <= len(points) * (parallelism // 2 + 2)
        and num_probes > 5 * num_replicas
    )


def test_invalid_vectors_form_singleton_components(spark):
    rows = [
        (1, [1e30, 0.0]),
        (1, [1e30, -0.0]),
        (2, [1e-30]),
        (None, [5.0, 0.1]),
        (None, [0.0, 1.0]),
    ]
    embeddings_df = corpus.with_clashing_columns(
        corpus.make_embeddings_df(
            spark, rows + list(enumerate(INVALID_VECTORS * 2, 10))
        )
    )
    expected = [
        (1, 3, 1),
        (1, 3, 1),
        (2, 3, 1),
        (None, 3, 1),
        (None, 0, None),
        *((n, 0, n) for n in range(10, 22)),
    ]
    assert_rows_equal(similar_vector_components(embeddings_df), expected)
    assert similar_vector_components(corpus.make_embeddings_df(spark, [])).isEmpty()


def test_components_match_reference_sql(spark, tmp_path):
    rows = enumerate([*make_clustered_vectors(300, 16, 60, 0.2), *INVALID_VECTORS])
    corpus.make_embeddings_df(spark, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_rows_equal(
        queries.near_duplicate_embeddings(spark, str(tmp_path)),
        run_sql(tmp_path, sql.EMBEDDING_COMPONENTS),
    )
