"""Test graph and wavefront operators with partitions too small for any single task to compute the full result."""

import random

import numpy as np
import pytest

from sedge.kernels import drainage
from sedge.operators import graph, waves
from tests.support import maps, planar
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.frames import make_df
from tests.support.truth import group_by_key, mean


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(11)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(201, 300)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    nodes_df = make_df(spark, "node bigint", [(node,) for node in range(305)])

    rows = collect_records(
        graph.connected_components(
            nodes_df, make_df(spark, "src bigint, dst bigint", edges), portion=25
        )
    )
    components = group_by_key((row.component, row.node) for row in rows).values()
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, planar.groups(range(305), edges))
    )


@pytest.mark.parametrize("portion", [20, 1000])
def test_upstream_nodes_count_once_across_parallel_paths_cycles_and_meshes(
    spark, portion
):
    rng = random.Random(12)
    edges = [(node, node + rng.randint(1, 3)) for node in range(60)]
    edges += [
        (10, 14),
        (20, 22),
        (20, 23),
        (45, 38),
        (50, 50),
        (0, 1),
        (0, 1),
        (90, 91),
        (91, 92),
        (92, 90),
        (93, 90),
    ]
    edges += [(70 + n, 70 + n + step) for n in range(12) for step in (1, 4)] + [
        (30, 70)
    ]
    upstream = {node: {node} for node in range(95)}
    for _ in upstream:
        for src, dst in edges:
            upstream[dst] |= upstream[src]

    nodes_df = make_df(
        spark,
        "node bigint, one int, weight double",
        [(node, 1, node / 4) for node in upstream],
    )
    result_df = graph.upstream_totals(
        nodes_df,
        make_df(spark, "src bigint, dst bigint", edges),
        ["one", "weight"],
        portion,
    )
    assert_rows_equal(
        result_df,
        [(node, len(sources), sum(sources) / 4) for node, sources in upstream.items()],
    )


def test_long_chain_with_many_branches_is_contracted_without_mesh_sweep(
    spark, monkeypatch
):
    monkeypatch.delattr(graph, "_sweep_meshes")
    # Every third node is on the main chain and also feeds a dead-end branch made of the next two nodes.
    edges_df = spark.range(0, 60_000, 3).selectExpr(
        "stack(3, id, id + 3, id, id + 1, id + 1, id + 2) AS (src, dst)"
    )
    totals_df = graph.upstream_totals(
        spark.range(60_001).selectExpr("id AS node", "1 AS one"), edges_df, ["one"]
    )
    assert totals_df.selectExpr(
        "count(*)", "count_if(one = node div 3 + 1 + node % 3)"
    ).first() == (60_001, 60_001)


def test_upstream_totals_are_exact_for_100k_edges_with_overlapping_paths(spark):
    edges_df = (
        spark.range(50_000)
        .selectExpr("stack(2, id, id + 1, id, id + 3) AS (src, dst)")
        .where("dst <= 50000")
    )
    totals_df = graph.upstream_totals(
        spark.range(50_001).selectExpr("id AS node", "1 AS one"), edges_df, ["one"]
    )
    assert totals_df.selectExpr("count(*)", "count_if(one = node + 1)").first() == (
        50_001,
        50_001,
    )


@pytest.mark.parametrize("seed", range(20))
def test_accumulate_upstream_totals_matches_transitive_closure(seed):
    rng = np.random.default_rng(seed)
    (src, dst), weights, adjacency = (
        rng.integers(40, size=(2, 30 + 2 * seed)),
        rng.random((40, 2)),
        np.eye(40, dtype=bool),
    )
    adjacency[dst, src] = True
    assert drainage.accumulate_upstream_totals(src, dst, weights) == pytest.approx(
        np.linalg.matrix_power(adjacency, 64) @ weights
    )


@pytest.mark.parametrize(("name", "combine"), [("mean", mean), ("min", min)])
def test_fill_from_neighbours_propagates_beyond_blocks_and_halos(spark, name, combine):
    rng = random.Random(13)
    cells = {
        (q, r) for q in range(-9, 9) for r in range(-5, 5) if rng.random() < 0.75
    } | {(40, 40)}
    filled, iteration = {
        cell: (rng.uniform(0, 9), 0) for cell in sorted(cells)[:5:2]
    }, 0
    while frontier_edges := [
        (c, n)
        for c in cells - set(filled)
        for n in maps.hex_neighbours(c)
        if n in filled
    ]:
        frontier, iteration = (
            group_by_key(
                (cell, filled[neighbour][0]) for cell, neighbour in frontier_edges
            ),
            iteration + 1,
        )
        filled |= {
            cell: (combine(values), iteration) for cell, values in frontier.items()
        }
    expected = [(*cell, *filled.get(cell, (None, None))) for cell in cells]

    input_rows = [
        (q, r, value if step == 0 else None) for q, r, value, step in expected
    ]
    cells_df = make_df(
        spark, "cell_col bigint, cell_row bigint, value double", input_rows
    )
    assert iteration > 12
    assert_rows_equal(
        waves.fill_from_neighbours(cells_df, [], name, block=6, halo=4), expected
    )
