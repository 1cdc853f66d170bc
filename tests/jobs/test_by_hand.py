"""Tests with hand-calculated expected results, for jobs that are otherwise only validated against SQL."""

import math

import pytest

from sedge.plans import components, feature_tables, ingest, landing, weather
from tests.support import handmade
from tests.support.compare import assert_rows_equal
from tests.support.handmade import hours_after_start

# At this pixel size, all test pixels near the projection origin (96°W 23°N) fall in cell 0_0.
STEP = 1 / 1024


def tile(tile_id, subdataset, band, n_cols, pixels):
    return (
        tile_id,
        "f",
        subdataset,
        band,
        264.0,
        23.0,
        STEP,
        STEP,
        n_cols,
        len(pixels) // n_cols,
        -9.0,
        pixels,
        hours_after_start(0),
    )


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    first_day_tile = tile(1, "precip", 1, 3, [1.0, -9.0, 2.0, None, 6.0, math.nan])
    later_day_tiles = [
        tile(day, "precip", day, 1, [mm])
        for day, mm in ((2, 4.0), (3, 0.5), (4, 4.0), (5, 1.0), (7, 2.0))
    ]
    land_cover_tile = tile(9, "land_cover", 1, 6, [42.0, 11.0, 42.0, 11.0, 7.0, 1.5])
    component_row = (1, 10, "b", None, "Wet", None, None, 60, 1.0, None, None)
    ratings = ["Frequent", "Rare", "rare", "None"]
    return handmade.write_tables(
        tmp_path_factory.mktemp("small"),
        raster_tiles=[
            first_day_tile,
            first_day_tile,
            *later_day_tiles,
            land_cover_tile,
        ],
        component=[
            component_row,
            component_row,
            (2, 10, "a", None, None, None, None, 30, None, None, None),
        ],
        comonth=[
            (month, 1, month, None, rating, None, None)
            for month, rating in enumerate(ratings, 1)
        ],
        roads=[
            (key, "f", None, None, None, geometry)
            for key, geometry in ((5, b"abc"), (5, b"abc"), (6, None))
        ],
        landed_files=[
            ("a/x.ZIP", 3, hours_after_start(1), b"abc"),
            ("a/b/y.zip", 0, hours_after_start(2), b""),
            ("z", 1, hours_after_start(3), b"z"),
        ],
    )


def test_road_manifest_extracts_links_between_table_tags(spark, tmp_path):
    format_link = '<a href="tl_rd22_{}.zip">roads</a>'.format
    lines = [
        format_link(36001),
        "  <table> ",
        format_link(36003),
        format_link(37001),
        format_link(36005) + format_link(36007),
        "</table>",
        format_link(36009),
    ]
    (tmp_path / "4.html").write_text("\n".join(lines))
    manifest_df = landing.road_file_manifest(spark, str(tmp_path))
    assert_rows_equal(
        manifest_df, [(4, 2, "tl_rd22_36003.zip"), (4, 4, "tl_rd22_36007.zip")]
    )


def test_file_inventory_and_layer_counts(spark, small):
    inventory_df = landing.landed_file_inventory(spark, small).selectExpr(
        "* EXCEPT (newest_at)", "hour(newest_at)"
    )
    assert_rows_equal(inventory_df, [("a", "zip", 2, 1, 3, 2), ("", "", 1, 0, 1, 3)])
    load_stats_df = ingest.load_vector_layers(
        spark, small, layers=["roads", "component", "mupolygon"]
    )
    assert_rows_equal(
        load_stats_df,
        [("roads", 3, 2, 2, 6), ("component", 3, 2, 0, 0), ("mupolygon", 0, 0, 0, 0)],
    )


def test_components_are_scored_and_summarised(spark, small):
    assert_rows_equal(
        components.component_flood_scores(spark, small), [(1, 10, 4, 1, 1.5, 4)]
    )
    assert_rows_equal(
        feature_tables.migrate_component_table(spark, small), [(1, "Wet", 1.5)]
    )
    summary_df = (
        components.map_unit_typed_summary(spark, small)
        .where("n_values > 0")
        .drop("mukey")
    )
    expected_text_rows = [("compname", 3, "b", None), ("drainagecl", 2, "Wet", None)]
    assert_rows_equal(
        summary_df,
        [*expected_text_rows, ("comppct_r", 3, None, 50.0), ("slope_r", 2, None, 1.0)],
    )


def test_pixels_are_assigned_to_cells_and_aggregated(spark, small):
    first_day_filter = "subdataset = 'precip' AND band_id = 1"
    valid_pixels = [(0, 0, 1.0), (0, 2, 2.0), (1, 1, 6.0)]
    expected_pixels = [
        (1, row, col, 1, -96 + (col + 0.5) * STEP, 23 - (row + 0.5) * STEP, "0_0", mm)
        for row, col, mm in valid_pixels
    ]
    assert_rows_equal(
        weather.raster_pixel_cells(spark, small).where("band_id = 1"), expected_pixels
    )
    expected_summary = ("f", "precip", 1, 6, 1, 6, 3, 1.0, 6.0, 3.0, math.sqrt(14 / 3))
    assert_rows_equal(
        weather.raster_band_summary(spark, small).where(first_day_filter),
        [expected_summary],
    )
    expected_measures = ("precip", 1, "0_0", 6, 3.0, 1.0, 6.0, 2.0)
    assert_rows_equal(
        weather.raster_to_grid_measures(spark, small).where(first_day_filter),
        [expected_measures],
    )


def test_land_cover_and_rain_extremes_by_cell(spark, small):
    assert_rows_equal(
        weather.land_cover_by_cell(spark, small),
        [("0_0", 5, 11, 0.4, 0.0, 0.4, 0.0, 0.0, 0.2)],
    )
    assert_rows_equal(
        weather.rain_extremes_by_cell(spark, small), [("0_0", 6, 14.5, 4.0, 2, 12.5, 2)]
    )
