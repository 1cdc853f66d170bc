import io
import json
import os
import struct
import zipfile

import pyarrow.parquet as pq
import pytest

from sedge.functions import geometry
from sedge.plans import ingest, uk_squares, weather
from sedge.plans.landing import (
    landed_file_inventory,
    pending_road_downloads,
    shapefile_bundles,
)
from sedge.sources.tables import scan_table, table_path
from tests.support import formats, planar
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.planar import rectangle
from tests.support.truth import GroundTruth, judge_feature


@pytest.fixture(scope="module")
def landing(handmade_root, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for row in GroundTruth(handmade_root).landed_files:
        (landing_dir / row.file_path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / row.file_path).write_bytes(row.file_bytes)
    return str(landing_dir)


def test_ingests_road_archives_and_reports_corrupt_files(spark, landing, workspace):
    roads_df = ingest.ingest_road_archives(spark, landing, workspace)

    expected_rows = [
        (1, "01", "Rue Émile", None, "S1400", 2, -77.0, 42.0, -76.5, 42.5),
        (2, "01", "Rue Émile", None, "S1400", 0, None, None, None, None),
        (3, None, None, None, None, 5, 1.0, 1.0, 5.0, 4.0),
    ]
    names = ("tl_rd22_36001_roads", "copy 50% [a+b]", "_copy")
    assert_rows_equal(
        roads_df.drop("geom_0"),
        [
            (f"road/shapefile/{name}.zip", *row)
            for name in names
            for row in expected_rows
        ],
    )
    geometries = {
        row.record_no: formats.read_wkb(row.geom_0)[1]
        for row in collect_records(roads_df)
    }
    assert geometries == {
        1: [[[(-77, 42), (-76.5, 42.5)]]],
        2: None,
        3: [[[(1, 1), (2, 2)]], [[(3, 3), (4, 4), (5, 3)]]],
    }
    error_rows = collect_records(workspace.table("unreadable_road_archives"))
    errors_by_file = {row.file_path.split("/")[2]: row.problem for row in error_rows}
    assert errors_by_file == {
        "tl_rd22_36005_roads.zip": "the archive is empty",
        "cut.zip": "File is not a zip file",
        "no_attributes.zip": "the .dbf is missing",
    }


def test_ingests_water_shapefiles_and_assigns_holes_to_their_shells(
    spark, landing, workspace
):
    water_df = ingest.ingest_water_shapefiles(spark, landing, workspace)

    attributes = [("a", "Pond", 390), ("b", None, None), ("c", None, 4)]
    counts = {
        "area": [(5, 1, 0), (0, 0, 0), (20, 2, 2)],
        "line": [(2, 1, 0), (0, 0, 0), (5, 2, 0)],
    }
    expected = [
        (
            f"hydrography/data/a/water_{layer}.shp",
            n + 1,
            layer,
            *attributes[n],
            *counts[layer][n],
        )
        for layer in counts
        for n in range(3)
    ]
    assert_rows_equal(water_df.drop("geom_0"), expected)
    (nested_row,) = collect_records(
        workspace.table("hydrography_area").where("record_no = 3")
    )
    assert formats.read_wkb(nested_row.geom_0)[1] == [
        [rectangle(0, 0, 9, 9)[::-1], rectangle(1, 1, 8, 8)],
        [rectangle(2, 2, 7, 7)[::-1], rectangle(3, 3, 4, 4)],
    ]
    unreadable_paths = [
        (f"hydrography/data/{stem}.shp",)
        for stem in ("b/water_area", "b/water_line", "c/water_line")
    ]
    assert_rows_equal(
        workspace.table("unreadable_water_shapefiles").select("file_path"),
        unreadable_paths,
    )


def test_raster_catalog_describes_valid_and_corrupt_files(spark, landing):
    expected = [
        (
            "rain",
            True,
            ["gauge_count", "precip"],
            ["title 2=é", "title=Rain"],
            2,
            2,
            3,
            10,
            1.0,
            12.0,
            7.0,
        ),
        ("gauges", True, ["gauge_count"], [], *[None] * 7),
        ("cut", False, *[None] * 9),
        ("empty", False, *[None] * 9),
    ]
    expected = [(f"weather/data/{name}.nc", *row) for name, *row in expected]
    assert_rows_equal(ingest.raster_file_catalog(spark, landing), expected)


def test_ingests_geojson_from_json_lines_and_feature_collections(
    spark, truth, workspace, tmp_path
):
    layers = {"warning": [], "historic": [], "land_class": [], "alert": []}
    expected = []
    geometries = {}
    for row in truth.uk_features:
        feature = judge_feature(row.feature)
        if feature.properties is None or row.layer_name not in layers:
            continue
        layers[row.layer_name].append(json.loads(row.feature) | {"id": row.feature_id})
        if row.layer_name != "alert":
            n_points = (
                None if feature.geom is None else len(planar.points(feature.geom))
            )
            bounds = (
                map(float, planar.bounding_box(feature.geom))
                if n_points
                else [None] * 4
            )
            attributes = map(feature.properties.get, ("qdial", "name", "alc_grade"))
            expected.append(
                (
                    row.feature_id,
                    row.layer_name,
                    *attributes,
                    feature.kind,
                    n_points,
                    *bounds,
                )
            )
            geom_type = (
                formats.POLYGON if feature.kind == "Polygon" else formats.MULTI_POLYGON
            )
            geometries[row.feature_id] = (
                (None, None) if n_points is None else (geom_type, feature.geom)
            )
    # The last line is deliberately truncated.
    (tmp_path / "warning.jsonl").write_text(
        "\n".join([*map(json.dumps, layers.pop("warning")), '{"id": -1, "ty'])
    )
    for index, (name, features) in enumerate(layers.items()):
        (tmp_path / f"export_{index}.geojson").write_text(
            json.dumps({"name": name, "features": features}, indent=1)
        )

    loaded_df = ingest.ingest_geojson_layers(spark, str(tmp_path), workspace)
    assert_rows_equal(loaded_df.drop("geom_0"), expected)
    assert {
        row.feature_id: formats.read_wkb(row.geom_0)
        for row in collect_records(loaded_df)
    } == geometries
    assert_rows_equal(
        workspace.table("unreadable_features"), [(-1, "warning", '{"id": -1, "ty')]
    )
    assert workspace.table("uk_historic").count() == len(layers["historic"])
    assert (
        workspace.table("uk_warning").where("NOT properties.qdial <=> qdial").isEmpty()
    )


def test_supports_custom_layer_names(spark, tmp_path):
    names = ["Warning_Areas", "Past floods", "warning"]
    for name, east in zip(names, (100, 200, 300)):
        polygon = {"type": "Polygon", "coordinates": [rectangle(0, 0, east, 100)]}
        feature = {
            "type": "Feature",
            "properties": {"alc_grade": "Urban"},
            "geometry": polygon,
        }
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"type": "FeatureCollection", "features": [feature]})
        )

    squares_df = uk_squares.uk_cell_features(spark, str(tmp_path), layers=names)
    expected = [("SV000000", 1, 1, 1), ("SV001000", 0, 1, 1), ("SV002000", 0, 0, 1)]
    assert_rows_equal(
        squares_df.select("index_id", "flood_warning", "historical_floods", "urban"),
        expected,
    )


def test_vector_layer_load_is_idempotent_and_independent_of_partitioning(
    spark, handmade_root, workspace, tmp_path
):
    layers = ["roads", "hydrography_area"]
    for table in ("roads", "hydrography"):
        scan_table(spark, handmade_root, table).repartition(5).write.parquet(
            table_path(str(tmp_path), table)
        )
    expected = collect_records(
        ingest.load_vector_layers(spark, handmade_root, workspace, layers)
    )

    assert_rows_equal(
        ingest.load_vector_layers(spark, str(tmp_path), workspace, layers), expected
    )
    with pytest.raises(ValueError, match="unknown layers"):
        ingest.load_vector_layers(spark, handmade_root, workspace, ["rivers"])


@pytest.mark.parametrize(
    "job",
    [
        landed_file_inventory,
        pending_road_downloads,
        shapefile_bundles,
        weather.landed_weather_table,
    ],
)
def test_landing_directory_and_table_give_same_results(
    spark, handmade_root, landing, job
):
    from_dir_df = job(spark, handmade_root, landing=landing)
    from_table_df = job(spark, handmade_root)
    assert_rows_equal(from_dir_df.drop("newest_at"), from_table_df.drop("newest_at"))


def test_weather_load_reports_unusable_files_and_supports_path_filter(
    spark, landing, workspace
):
    weather.landed_weather_table(spark, workspace=workspace, landing=landing)
    corrupt_message = "the file is cut off or is no classic NetCDF"
    errors = {
        "cut": corrupt_message,
        "empty": corrupt_message,
        "gauges": "there is no subdataset precip",
    }
    assert_rows_equal(
        workspace.table("unusable_weather_files"),
        [(f"weather/data/{n}.nc", e) for n, e in errors.items()],
    )

    options = {"path": "weather/data/rain.nc", "resolution": 0, "combiner": "max"}
    max_rain_df = weather.landed_weather_table(spark, landing=landing, **options)
    assert max_rain_df.selectExpr("max(weather_band_2)").first()[0] == 12


def count_live_rows(archive):
    """Yield the number of non-deleted rows in each geodatabase table, counted from its row index."""
    for name in archive.namelist():
        if name.endswith(".gdbtablx"):
            index = archive.read(name)
            n_pages, width = struct.unpack_from("<4xI4xI", index)
            yield sum(
                any(index[offset : offset + width])
                for offset in range(16, 16 + n_pages * 1024 * width, width)
            )


def test_third_party_geodatabases_are_fully_ingested_or_reported(
    spark, workspace, tmp_path
):
    table = pq.read_table(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "soil_archives.parquet")
    )
    files = dict(zip(table["file_path"].to_pylist(), table["file_bytes"].to_pylist()))
    files["soil/the_same_again.gdb.zip"] = files[min(files)]
    (tmp_path / "soil").mkdir()
    for path, content in files.items():
        (tmp_path / path).write_bytes(content)
    ingest.ingest_soil_geodatabase(spark, str(tmp_path), workspace)

    polygons_df = workspace.table("mupolygon")
    errors_by_file = dict(workspace.table("unreadable_soil_archives").collect())
    counts = dict(polygons_df.groupBy("file_path").count().collect())
    assert sorted([*counts, *errors_by_file]) == sorted(
        path for path in files if path.endswith(".zip")
    )
    assert (
        errors_by_file["soil/the_same_again.gdb.zip"] == f"it repeats {min(files)}"
        and len(counts) > 5
    )
    assert all(
        count in count_live_rows(zipfile.ZipFile(io.BytesIO(files[path])))
        for path, count in counts.items()
    )

    valid_df = polygons_df.withColumn("valid", geometry.is_valid("shape")).where(
        "valid AND year(edited_at) = 2024"
    )
    rated_components_df = workspace.table("component").join(
        workspace.table("comonth"), "cokey", "semi"
    )
    assert valid_df.join(rated_components_df, "mukey", "semi").count() > 0.7 * sum(
        counts.values()
    )
    invalid_keys_df = workspace.table("unreadable_soil_keys")
    assert {"n/a", "", None} < {row.value for row in collect_records(invalid_keys_df)}
    for layer, key, count in (
        invalid_keys_df.groupBy("layer_name", "key").count().collect()
    ):
        assert workspace.table(layer).where(f"{key} IS NULL").count() == count
