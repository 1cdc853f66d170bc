"""Check the physical plan properties that let the jobs scale to large tables."""

import re

import pytest

from sedge.operators.globe import GlobalGrid
from sedge.plans import landing, soil_targets, uk_squares, weather
from sedge.sources.tables import scan_table
from sedge.storage import checkpoint


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_shuffled_columns(plan):
    """Return the input column names of each shuffle in the plan."""
    return [
        re.findall(r"(\w+)#", line)
        for line in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def test_weather_aggregation_pushes_down_filters_and_shuffles_once_without_python_udfs(
    spark, handmade_root, plan
):
    plan_text = plan(
        weather.aggregate_weather_by_cell(
            scan_table(spark, handmade_root, "raster_tiles")
        )
    )
    pushed_filters = re.search("PushedFilters: (.*)", plan_text)[1]
    assert (
        "EqualTo(subdataset,precip)" in pushed_filters
        and "In(band_id" in pushed_filters
    )
    assert (
        len(get_shuffled_columns(plan_text)) == 1
        and "Python" not in plan_text
        and "file_path" not in plan_text
    )


def test_inventory_does_not_read_file_contents(spark, handmade_root, plan):
    assert "file_bytes" not in plan(landing.landed_file_inventory(spark, handmade_root))


def test_sampled_soil_geometries_are_decoded_once_and_never_shuffled(
    spark, handmade_root, plan
):
    keys_df = soil_targets.read_sample_keys(spark, handmade_root, "all")
    polygons_df = soil_targets.prefilter_polygons(
        scan_table(spark, handmade_root, "mupolygon"), keys_df, "mukey"
    )
    plan_text = plan(soil_targets.aggregate_chips_by_unit(polygons_df))
    shuffles = get_shuffled_columns(plan_text)
    assert plan_text.count(") ArrowEvalPython") == 1
    assert shuffles and not any(
        {"shape", "geom"} & set(columns) for columns in shuffles
    )


def test_flood_features_combine_three_layers_in_one_scan_without_a_join(
    spark, handmade_root, plan
):
    plan_text = plan(
        uk_squares.build_flood_features(scan_table(spark, handmade_root, "uk_features"))
    )
    assert (
        plan_text.count(") Scan parquet") == plan_text.count(") ArrowEvalPython") == 1
        and "Join" not in plan_text
    )


def test_global_grid_indexes_points_without_python_udfs_or_a_shuffle(spark, plan):
    plan_text = plan(
        GlobalGrid(15)
        .locate(spark.range(9).selectExpr("double(id) AS lon", "double(id) AS lat"))
        .dropna()
    )
    assert (
        "Python" not in plan_text
        and not get_shuffled_columns(plan_text)
        and len(plan_text) < 100_000
    )
