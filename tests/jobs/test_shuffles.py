"""Check that jobs minimise shuffling of large rows without changing their results."""

import math

from sedge.functions import geometry
from sedge.functions.grids import CELL_COLUMNS
from sedge.operators import raster, spatial_join
from sedge.plans import water, weather
from sedge.sources.tables import scan_table
from sedge.storage import checkpoint
from tests.support import handmade
from tests.support.compare import assert_rows_equal
from tests.support.frames import make_df, make_layer_df
from tests.support.planar import rectangle
from tests.support.shuffles import count_shuffled_rows, run_and_capture_shuffles

# Disjoint one-hectare squares, each well inside its own tile.
PLOTS = [rectangle(2000 * n + 500, 500, 2000 * n + 600, 600) for n in range(200)]


def soil_row(objectid, ring, mukey=1):
    return objectid, "A", "a", mukey, ring and handmade.polygon_wkb([[ring]]), 5070


def circle(x, y, radius, n_vertices):
    angles = (
        2 * math.pi * (i % n_vertices) / n_vertices for i in range(n_vertices + 1)
    )
    return [
        (x + radius * math.cos(angle), y + radius * math.sin(angle)) for angle in angles
    ]


def test_skewed_self_join_shuffles_non_skewed_tiles_once(spark):
    points_df = make_df(
        spark,
        "id int, x double, y double",
        [(n, n if n < 5 else n * 100, 0) for n in range(205)],
    )
    tiles_df = checkpoint(spatial_join.tile_points(points_df, 100))
    result_df, shuffles = run_and_capture_shuffles(
        spatial_join.tile_join, tiles_df, tiles_df, 4
    )
    assert_rows_equal(result_df.select("id", "other_id"), [(n, n) for n in range(205)])
    assert 200 <= count_shuffled_rows(shuffles, "id", "other_id") < 1.5 * 205


def test_zonal_rain_avoids_per_pixel_shuffle_and_counts_edge_case_rows_once(
    spark, tmp_path
):
    west, north = handmade.in_degrees(2500, 3500)

    def make_tile(tile_id, band, pixels, nodata=None, lon_offset=0):
        return (
            tile_id,
            "a.nc",
            "precip",
            band,
            west + lon_offset,
            north,
            1e-4,
            1e-4,
            10,
            10,
            nodata,
            pixels,
            handmade.START,
        )

    tiles = [make_tile(band, band, [float(band)] * 100) for band in range(40)]
    tiles += [
        tiles[1],
        make_tile(40, 2, [4.0] * 100, lon_offset=360),
        make_tile(41, 3, [5.0] * 100),
        make_tile(42, 4, [9.0] * 99),
    ]
    tiles += [
        make_tile(43, None, [None, math.nan, -1.0, 6.0, 8.0] * 20, nodata=-1.0),
        make_tile(44, 5, None),
    ]
    tiles += [
        make_tile(45, 50, [-1.0] * 100, nodata=-1.0),
        make_tile(46, 6, [9.0] * 100, lon_offset=math.nan),
    ]
    inner = rectangle(2000, 3000, 3000, 4000)
    outer = rectangle(1900, 2900, 3100, 4100)
    soil = [
        soil_row(1, inner),
        soil_row(1, inner),
        soil_row(2, outer),
        soil_row(3, inner, None),
        soil_row(4, None, 2),
    ]
    root = handmade.write_tables(tmp_path, mupolygon=soil, raster_tiles=tiles)

    result_df, shuffles = run_and_capture_shuffles(
        weather.zonal_rain_by_map_unit, spark, root
    )
    stats_by_band = {band: (100, float(band), float(band)) for band in range(40)}
    stats_by_band |= {2: (200, 3.0, 4.0), 3: (200, 4.0, 5.0), None: (40, 7.0, 8.0)}
    assert_rows_equal(
        result_df,
        [
            (mukey, band, *stats)
            for mukey in (1, None)
            for band, stats in stats_by_band.items()
        ],
    )
    assert 0 < count_shuffled_rows(shuffles, "band_id") < 1000


def test_joins_pixel_values_from_tiles_split_into_multiple_chunks(spark, handmade_root):
    tiles_df = scan_table(spark, handmade_root, "raster_tiles")
    result_df = raster.join_pixel_values(
        raster.get_pixel_centres(tiles_df), tiles_df, run_pixels=7
    )
    assert_rows_equal(
        result_df, raster.pixels(tiles_df).select(*result_df.columns), tolerance=0
    )


def test_soil_near_water_shuffles_full_geometries_only_if_duplicated_or_large(
    spark, tmp_path
):
    soil = [
        soil_row(*row)
        for row in enumerate([*PLOTS, rectangle(-20_000, 700, 20_000, 900), None])
    ]
    soil += [soil_row(300, PLOTS[0], mukey=None), soil_row(None, PLOTS[1]), soil[1]]
    stream = handmade.line_wkb([(0, 630), (3000, 630)])
    lake = handmade.polygon_wkb(
        [[rectangle(4100, 100, 4900, 650)]], handmade.in_degrees
    )
    geometries = [
        ("line", stream),
        ("line", stream),
        ("line", None),
        ("area", lake),
        (None, lake),
    ]
    hydrography = [
        (n, layer, None, None, None, wkb) for n, (layer, wkb) in enumerate(geometries)
    ]
    root = handmade.write_tables(tmp_path, mupolygon=soil, hydrography=hydrography)

    result_df, shuffles = run_and_capture_shuffles(water.soil_near_water, spark, root)
    expected = [
        (*row, 2, 0, 30.0) for row in [(0, 1), (1, 1), (1, 1), (300, None), (None, 1)]
    ]
    assert_rows_equal(
        result_df, [*expected, (2, 1, 0, 1, 0.0), (200, 1, 2, 1, 50.0)], tolerance=1e-3
    )
    assert 0 < count_shuffled_rows(shuffles, "geom") < len(PLOTS) / 10


def test_tiling_emits_each_chip_once_for_small_large_and_missing_geometries(spark):
    strips = [
        [[rectangle(west, 10, east, 20)]]
        for west, east in [(-150, -50), (-50, 150), (50, 251)]
    ]
    shapes_df = spatial_join.distinct_shapes(
        make_layer_df(spark, [*strips, strips[0], None, []])
    ).shapes
    result_df = spatial_join.tile_polygons(shapes_df, 100).select(
        "n_copies", *CELL_COLUMNS, geometry.enclosed_area()
    )
    areas = [
        (2, -2, 500),
        (2, -1, 500),
        (1, -1, 500),
        (1, 0, 1000),
        (1, 1, 500),
        (1, 0, 500),
        (1, 1, 1000),
    ]
    assert_rows_equal(
        result_df,
        [
            (n_copies, col, 0, float(area))
            for n_copies, col, area in [*areas, (1, 2, 510)]
        ],
    )
