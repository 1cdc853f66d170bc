"""Test tessellation, spatial joins and dissolves against brute-force reference geometry in pure Python."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sedge.functions import geometry
from sedge.functions.grids import CELL_COLUMNS, BritishGrid, HexGrid, SquareGrid
from sedge.operators import cover, nearest, overlay, spatial_join, tessellate
from sedge.storage import checkpoint
from tests.support import maps, planar
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.frames import as_shape, make_df, make_layer_df
from tests.support.handmade import random_ring
from tests.support.planar import rectangle

SHAPES = [
    [[rectangle(-3000, -3000, 9000, 8000), rectangle(-1000, 0, 6000, 6000)[::-1]]],
    [
        [random_ring(random.Random(5), 20_000, 9000, 7000)],
        [rectangle(40_000, 0, 40_010, 10)],
    ],
    [[[(0, 0), (30_000, 21_000), (30_000, 21_001), (0, 0)]]],
    [[rectangle(1000, 1000, 2000, 2000)]],
    [[rectangle(5, 5, 5.05, 5.05)]],
]


@pytest.mark.parametrize(
    ("grid", "slow_chips"),
    [
        (HexGrid(), maps.hex_chips),
        (BritishGrid(3), lambda shape: maps.clip_to_grid_squares(shape, 1000)),
    ],
)
def test_polygon_cells_and_generate_chips_match_reference(spark, grid, slow_chips):
    reference_chips = enumerate(map(slow_chips, SHAPES))
    expected = [
        (n, *cell, planar.area(chip))
        for n, chips in reference_chips
        for cell, chip in chips.items()
    ]
    polygons_df = make_layer_df(spark, SHAPES)
    assert_rows_equal(
        cover.polygon_cells(polygons_df, ["id"], grid), expected, tolerance=1e-4
    )
    assert_rows_equal(
        tessellate.generate_chips(polygons_df, grid, block_cells=2).select(
            "id", *CELL_COLUMNS, "chip_area"
        ),
        expected,
        tolerance=1e-4,
    )


def test_polygon_cells_preserves_area_over_million_cells(spark):
    large_polygon = [
        [random_ring(random.Random(6), 300_000, 400_000, 80_000, corners=500)]
    ]
    chips_df = cover.polygon_cells(
        make_layer_df(spark, [large_polygon]), ["id"], BritishGrid(4)
    )
    count, area = chips_df.selectExpr("count(*)", "sum(chip_area)").first()
    assert count > 1_000_000 and area == pytest.approx(
        planar.area(large_polygon), abs=1
    )


def test_multipolygon_parts_in_same_cell_are_estimated_as_one_chip(spark):
    multipolygon = [
        [rectangle(offset + x, 1, offset + x + 2, 3)]
        for offset in (0, 250_000)
        for x in range(1, 90, 20)
    ]
    grids = [BritishGrid(resolution) for resolution in BritishGrid.RESOLUTIONS]
    expected = [
        (0, 100_000, 40, 2),
        (0, 10_000, 40, 2),
        (0, 1000, 40, 2),
        (0, 100, 40, 2),
        (0, 10, 40, 10),
    ]
    assert_rows_equal(
        cover.estimate_chips(make_layer_df(spark, [multipolygon]), ["id"], grids),
        [*expected, (0, 1, 40, 40)],
    )


def test_polygon_cells_rejects_crs_mismatch(spark):
    wgs84_df = make_layer_df(spark, SHAPES).withMetadata("geom", {"srid": 4326})
    with pytest.raises(ValueError, match="EPSG:4326"):
        cover.polygon_cells(wgs84_df, ["id"], BritishGrid(4))


@pytest.mark.parametrize("crowd", [4, 2000])
def test_tile_join_returns_each_intersecting_pair_once_with_skewed_tile(spark, crowd):
    rng = random.Random(7)
    corners = (
        [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
        + [(40, 40)] * 30
        + [(250, 0), (252, 2)]
    )
    boxes = [(x, y, x + n % 9, y + n % 7) for n, (x, y) in enumerate(corners)]
    schema = "id int, xmin double, ymin double, xmax double, ymax double"
    tiles_df = spatial_join.tile_boxes(
        make_df(spark, schema, [(n, *box) for n, box in enumerate(boxes)]), 100
    )

    def intersects(a, b):
        return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]

    expected = [
        (i, j)
        for (i, a), (j, b) in itertools.product(enumerate(boxes), repeat=2)
        if intersects(a, b)
    ]
    assert_rows_equal(
        spatial_join.tile_join(tiles_df, tiles_df, crowd).select("id", "other_id"),
        expected,
    )


@pytest.mark.parametrize("fan_in", [3, 100])
def test_dissolve_tree_reduction_returns_union(spark, fan_in):
    rng = random.Random(8)
    polygons = [
        [[random_ring(rng, rng.uniform(0, 300), rng.uniform(0, 300), 80, corners=7)]]
        for _ in range(20)
    ]
    polygons += [[[rectangle(x, 500, x + 50, 550)]] for x in (0, 50, 100, 100, 100)]
    parts_df = make_layer_df(spark, [SHAPES[0], *polygons]).selectExpr(
        "nullif(sign(id), 1) AS sheet", "geom"
    )

    dissolved_df = overlay.dissolve(parts_df, ["sheet"], fan_in)
    rows = collect_records(
        dissolved_df.select(
            "n_parts", geometry.polygon_from_boundary("edges").alias("geom")
        )
    )
    areas = [(row.n_parts, planar.area(as_shape(row.geom))) for row in rows]
    assert_rows_equal(
        areas,
        [(1, planar.area(SHAPES[0])), (25, planar.area_where(polygons, bool))],
        tolerance=1e-4,
    )
    assert {planar.verdict(as_shape(row.geom)) for row in rows} == {"valid"}


def test_finds_nearest_line_thousands_of_tiles_away(spark):
    rng = random.Random(9)
    starts = [(rng.uniform(-9000, 9000), rng.uniform(-9000, 9000)) for _ in range(30)]
    lines = [
        [[[(x, y), (x + rng.uniform(-400, 400), y + 300), (x, y + 500)]]]
        for x, y in starts
    ]
    lines += lines[:3]
    points = [
        (n, rng.uniform(-10_000, 10_000), rng.uniform(-10_000, 10_000))
        for n in range(40)
    ]
    points += [(40, 9e5, -4e5), (41, *starts[0])]

    points_df = make_df(spark, "place int, x double, y double", points)
    result_df = nearest.find_nearest_line(
        points_df, ["place"], make_layer_df(spark, lines), "id", side=20, tie=1e-6
    )
    expected = [
        min(
            (planar.distance_to_boundary(point, line), n)
            for n, line in enumerate(lines)
        )
        for _, *point in points
    ]
    assert_rows_equal(
        result_df,
        [(point_id, n, distance) for point_id, (distance, n) in enumerate(expected)],
        tolerance=1e-6,
    )


def test_british_grid_cell_names_match_published_references(spark):
    points_df = make_df(
        spark,
        "x double, y double",
        [(530_150, 180_420), (651_409, 313_177), (0, 0), (400_000, 1_200_000)],
    )
    expected = {
        1: ["TQ", "TG", "SV", "HP"],
        4: ["TQ301804", "TG514131", "SV000000", "HP000000"],
    }
    for grid in map(BritishGrid, expected):
        assert [
            row.index_id for row in collect_records(grid.named(grid.locate(points_df)))
        ] == expected[grid.resolution]


def test_locate_assigns_points_to_cell_with_nearest_centre(spark):
    rng = random.Random(10)
    points = [
        (rng.uniform(-9000, 9000), rng.uniform(-9000, 9000)) for _ in range(500)
    ] + [(maps.HEX_WIDTH / 2, 0)]
    points_df = make_df(spark, "x double, y double", points)
    assert_rows_equal(
        HexGrid().locate(points_df),
        [(x, y, *maps.point_to_hex(x, y)) for x, y in points],
    )
    assert_rows_equal(
        SquareGrid(250).locate(points_df),
        [(x, y, int(x // 250), int(y // 250)) for x, y in points],
    )


def wavy_ring(num_vertices, x_offset):
    angles = np.linspace(0, 2 * np.pi, num_vertices + 1) % (2 * np.pi)
    radius = 400 + 20 * np.sin(37 * angles)
    return list(
        zip(
            (radius * np.cos(angles) + 500 + x_offset).tolist(),
            (radius * np.sin(angles) + 500).tolist(),
        )
    )


def test_overlay_edge_comparisons_scale_linearly_and_spread_across_partitions(spark):
    def make_pair_df(num_vertices):
        tiles_df = spatial_join.tile_polygons(
            make_layer_df(
                spark, [[[wavy_ring(num_vertices, x_offset)]] for x_offset in (0, 15)]
            ),
            1000,
        )
        right_df = tiles_df.where("id = 1").selectExpr(
            *CELL_COLUMNS, "edges AS other_edges"
        )
        return checkpoint(tiles_df.where("id = 0").join(right_df, CELL_COLUMNS))

    def count_comparisons_per_partition(pairs_df):
        parts_df = overlay.subdivide_complex_pairs(pairs_df, ["id"]).selectExpr(
            "size(edges) * size(other_edges) AS n"
        )
        return [
            row.n
            for row in parts_df.groupBy(F.spark_partition_id())
            .agg(F.sum("n").alias("n"))
            .collect()
        ]

    coarse_df = make_pair_df(500)
    fine_df = make_pair_df(12_500)
    finest_df = make_pair_df(50_000)
    counts = count_comparisons_per_partition(finest_df)
    assert (
        sum(counts) < 5 * sum(count_comparisons_per_partition(fine_df))
        and sum(counts) < 50_000 * 100
        and max(counts) < sum(counts) / 3
    )
    expected_area = planar.intersection_area(
        [[wavy_ring(500, 0)]], [[wavy_ring(500, 15)]]
    )
    assert_rows_equal(
        overlay.sum_intersection_area(coarse_df, ["id"]),
        [(0, expected_area)],
        tolerance=1e-4,
    )
    assert_rows_equal(
        overlay.sum_intersection_area(finest_df, ["id"]),
        [(0, expected_area)],
        tolerance=expected_area / 1000,
    )


@pytest.mark.parametrize("most_pairs", [4, 64])
def test_subdivision_preserves_intersection_area(spark, monkeypatch, most_pairs):
    monkeypatch.setattr(overlay, "EDGE_PAIRS", 0)
    monkeypatch.setattr(overlay, "PART_EDGE_PAIRS", most_pairs)
    rng = random.Random(16)
    shapes = [[[random_ring(rng, 500, 500, 300)]] for _ in range(4)] + [
        [[rectangle(400, 300, 600, 500)]]
    ]
    shapes.append(
        [[rectangle(300, 300, 700, 700), rectangle(400, 400, 600, 600)[::-1]]]
    )
    tiles_df = checkpoint(
        spatial_join.tile_polygons(make_layer_df(spark, shapes), 2000)
    )
    result_df = overlay.sum_intersection_area(
        spatial_join.tile_join(tiles_df, tiles_df), ["id", "other_id"]
    )
    pairs = itertools.product(enumerate(shapes), repeat=2)
    assert_rows_equal(
        result_df,
        [
            (i, j, planar.intersection_area(left, right))
            for (i, left), (j, right) in pairs
        ],
        tolerance=1e-5,
    )


def test_large_polygon_clipping_is_distributed_and_respects_cell_selection(spark):
    polygon_df = make_layer_df(spark, [[[rectangle(-4995, -4995, 4995, 4995)]]])
    grid = SquareGrid(10)
    partition_sizes_df = (
        tessellate.clip_to_cell_edges(polygon_df, grid)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.selectExpr(
        "sum(count) = 1000000 AND max(count) < 250000"
    ).first()[0]

    cells = [(0, -500, -500), (0, -33, 31), (0, 32, 499), (0, 500, 0), (1, 0, 0)]
    selected_cells_df = make_df(
        spark, "id bigint, cell_col bigint, cell_row bigint", cells
    )
    result_df = tessellate.clip_to_selected_cells(
        polygon_df, selected_cells_df, "id", grid
    ).select(*CELL_COLUMNS, geometry.area())
    assert_rows_equal(
        result_df, [(-500, -500, 25.0), (-33, 31, 100.0), (32, 499, 50.0)]
    )


def test_expand_pairs_spreads_duplicates_from_both_sides_across_partitions(spark):
    pairs_df = make_df(spark, "shape_key int, other_shape_key int", [(0, 1)])
    small_df, large_df = (
        spark.range(count).selectExpr("id", f"{key} AS shape_key")
        for key, count in enumerate((2, 5000))
    )
    expanded_df = spatial_join.expand_pairs(
        pairs_df, small_df, large_df, crowd=50
    ).withColumn("task", F.spark_partition_id())
    rows = collect_records(expanded_df)
    assert sorted((row.id, row.other_id) for row in rows) == list(
        itertools.product(range(2), range(5000))
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
