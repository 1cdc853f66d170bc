import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sedge.functions.icosahedron import RADIUS
from sedge.operators.globe import GlobalGrid, cell_name, parent
from tests.support.compare import collect_records
from tests.support.frames import make_df, make_layer_df
from tests.support.planar import rectangle

# Examples from the grid's public documentation: longitude, latitude, resolution and cell.
REFERENCE_CELLS = [
    (-122.0553238, 37.3615593, 5, "85283473fffffff"),
    (-122.0553238, 37.3615593, 7, "87283472bffffff"),
    (-122.418307270836, 37.7752702151959, 9, "8928308280fffff"),
    (-74.044444, 40.689167, 10, "8a2a1072b59ffff"),
    (0.0, 0.0, 0, "8075fffffffffff"),
]
PENTAGON_BASE_CELLS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


@pytest.mark.parametrize(("lon", "lat", "resolution", "name"), REFERENCE_CELLS)
def test_locate_matches_reference_cells(spark, lon, lat, resolution, name):
    located_df = GlobalGrid(resolution).locate(
        make_df(spark, "lon double, lat double", [(lon, lat), (None, lat)])
    )
    assert {row[0] for row in located_df.select(cell_name()).collect()} == {name, None}


def test_parent_returns_ancestor_at_requested_resolution(spark):
    cells_df = make_df(spark, "cell bigint", [(0x87283472BFFFFFF,)])
    assert cells_df.select(
        cell_name(parent("cell", 5)), cell_name(parent("cell", 0))
    ).first() == (
        "85283473fffffff",
        "8029fffffffffff",
    )


@pytest.mark.parametrize("resolution", [2, 3])
def test_grid_covers_globe_with_compact_cells_and_valid_ids(spark, resolution):
    num_points = 1_000_000
    spiral_exprs = (
        "(id * 137.50776405003785D) % 360 - 180 AS lon",
        f"degrees(asin((2 * id + 1) / {num_points} - 1)) AS lat",
    )
    lon, lat = F.radians("lon"), F.radians("lat")
    extents = [
        F.max(v) - F.min(v)
        for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    ]
    located_df = GlobalGrid(resolution).locate(
        spark.range(num_points).selectExpr(*spiral_exprs)
    )
    cells = (
        located_df.groupBy("cell").agg(F.greatest(*extents).alias("extent")).toArrow()
    )

    assert len(cells) == 2 + 120 * 7**resolution
    assert np.max(cells["extent"]) < 0.45 / 7 ** (resolution / 2)
    child_counts = Counter(cell >> 45 & 127 for cell in cells["cell"].to_pylist())
    assert {
        base_cell for base_cell, count in child_counts.items() if count != 7**resolution
    } == PENTAGON_BASE_CELLS
    pentagon_children = [
        cell
        for cell in cells["cell"].to_pylist()
        if cell >> 45 & 127 in PENTAGON_BASE_CELLS
    ]
    assert "1" not in {f"{cell & (1 << 45) - 1:o}"[0] for cell in pentagon_children}


@pytest.mark.parametrize("resolution", [6, 7])
def test_polygon_cells_cover_interior_points_across_faces_and_antimeridian(
    spark, resolution
):
    rng = random.Random(14)
    grid = GlobalGrid(resolution)
    num_samples = 20_000
    # The boxes lie inside a face, around a pentagon where five faces meet, and across the antimeridian.
    boxes = [
        (-76.1, 42.0, -76.0, 42.1),
        (10.4, 64.65, 10.65, 64.75),
        (179.95, -17.0, 180.05, -16.9),
    ]
    shapes = [
        [[[((lon + 180) % 360 - 180, lat) for lon, lat in rectangle(*box)]]]
        for box in boxes
    ]
    chips = collect_records(
        grid.polygon_cells(make_layer_df(spark, [*shapes, None, []]), ["id"])
    )
    points = [
        (n, rng.uniform(*box[::2]), rng.uniform(*box[1::2]))
        for n, box in [*enumerate(boxes)] * num_samples
    ]
    located_df = grid.locate(make_df(spark, "id int, lon double, lat double", points))
    point_counts = {
        (row.id, row.cell): row.count
        for row in collect_records(located_df.groupBy("id", "cell").count())
    }

    assert set(point_counts) <= {(chip.id, chip.cell) for chip in chips}
    assert {chip.id for chip in chips} == {0, 1, 2}
    for n, box in enumerate(boxes):
        west, south, east, north = map(math.radians, box)
        area = RADIUS**2 * (east - west) * (math.sin(north) - math.sin(south))
        area_fractions = {
            chip.cell: chip.chip_area / area for chip in chips if chip.id == n
        }
        assert sum(area_fractions.values()) == pytest.approx(1, rel=1e-3)
        assert area_fractions == pytest.approx(
            {
                cell: point_counts.get((n, cell), 0) / num_samples
                for cell in area_fractions
            },
            abs=0.012,
        )


@pytest.mark.parametrize(
    ("box", "resolution"), [((-100, 0, -71.2, 0.00045), 7), ((-150, -40, 10, 55), 3)]
)
def test_indexes_polygons_too_wide_for_single_projection(spark, box, resolution):
    """Index a 3,200 km by 50 m strip and a polygon covering a third of the globe."""
    (west, south, east, north), rng, grid = (
        box,
        random.Random(15),
        GlobalGrid(resolution),
    )
    lons = np.linspace(west, east, 321).tolist()
    ring = [
        *((lon, south) for lon in lons),
        *((lon, north) for lon in reversed(lons)),
        (west, south),
    ]
    chips = collect_records(
        grid.polygon_cells(make_layer_df(spark, [[[ring]]]), ["id"])
    )
    points = [(rng.uniform(west, east), rng.uniform(south, north)) for _ in range(3000)]

    located_rows = collect_records(
        grid.locate(make_df(spark, "lon double, lat double", points))
    )
    assert {row.cell for row in located_rows} <= {chip.cell for chip in chips}
    area = (
        RADIUS**2
        * math.radians(east - west)
        * (math.sin(math.radians(north)) - math.sin(math.radians(south)))
    )
    assert sum(chip.chip_area for chip in chips) == pytest.approx(area, rel=1e-3)
