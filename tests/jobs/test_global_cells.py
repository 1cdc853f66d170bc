import math

import pytest

from sedge.operators.globe import GlobalGrid, cell_name
from sedge.plans import global_cells
from tests.support import planar
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.frames import make_df
from tests.support.truth import (
    BANDS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    most_common_value,
    get_valid_pixels,
    group_by_key,
    mean,
)


def rain_by_cell(spark, pixels):
    """Group pixel values by global grid cell and band."""
    centres_df = make_df(
        spark, "lon double, lat double", {(pixel.lon, pixel.lat) for pixel in pixels}
    )
    cell_by_coords = {
        (row.lon, row.lat): row.cell
        for row in collect_records(
            GlobalGrid().locate(centres_df).withColumn("cell", cell_name())
        )
    }
    return group_by_key(
        ((cell_by_coords[pixel.lon, pixel.lat], pixel.tile.band_id), pixel.value)
        for pixel in pixels
    )


def test_soil_and_rain_are_indexed_and_aggregated_by_cell(
    spark, root, truth, workspace
):
    index_df = global_cells.global_hex_cell_index(spark, root, workspace)

    chips = collect_records(workspace.table("global_soil_chips"))
    areas_by_polygon = group_by_key((chip.objectid, chip.chip_area) for chip in chips)
    # The grid uses a spherical model, which differs from the ellipsoid by a few parts per thousand.
    assert {
        row.objectid: sum(areas_by_polygon.get(row.objectid, ())) for row in truth.soil
    } == pytest.approx(
        {row.objectid: planar.area(row.geom) for row in truth.soil}, rel=0.005, abs=0.1
    )
    areas_by_cell, rain_values = group_by_key(
        (chip.cell_id, chip.chip_area) for chip in chips
    ), rain_by_cell(spark, truth.rain_pixels)
    assert_rows_equal(
        workspace.table("global_cell_rain").drop("cell"),
        [(*key, len(values), mean(values)) for key, values in rain_values.items()],
    )
    rain_values = group_by_key(
        (cell, value) for (cell, _), values in rain_values.items() for value in values
    )
    data_by_cell = {
        cell: (areas_by_cell.get(cell, []), rain_values.get(cell, []))
        for cell in areas_by_cell | rain_values
    }
    assert_rows_equal(
        index_df.drop("parent_id"),
        [
            (cell, len(areas), math.fsum(areas), len(values), mean(values))
            for cell, (areas, values) in data_by_cell.items()
        ],
    )

    sample_units, rain_values = truth.listed("sample"), rain_by_cell(
        spark, get_valid_pixels(truth.rain_tiles)
    )
    components_by_cell = group_by_key(
        (chip.cell_id, row)
        for chip in chips
        if chip.mukey in sample_units
        for row in truth.scored.get(chip.mukey, ())
    )
    expected = [
        (
            cell,
            *(
                most_common_value(getattr(row, name) for row in rows)
                for name in TEXT_COLUMNS
            ),
            *(
                mean(getattr(row, name) for row in rows)
                for name in (*NUMERIC_COLUMNS, "target")
            ),
            *(mean(rain_values.get((cell, band), ())) for band in BANDS),
        )
        for cell, rows in components_by_cell.items()
    ]
    assert_rows_equal(
        global_cells.global_cell_features(spark, root, workspace, "sample"), expected
    )
