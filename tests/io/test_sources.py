"""Tests for source readers on small files. All inputs, including the corrupt ones, are synthetic."""

import json

import numpy as np
import pytest

from sedge.operators import raster
from sedge.sources import geodatabase, netcdf
from tests.support import formats
from tests.support.compare import assert_rows_equal
from tests.support.frames import make_df


@pytest.mark.parametrize(
    ("lons", "lats", "side"),
    [
        (np.arange(283.25, 285.5, 0.5), np.arange(41.0, 44.0), 2),
        (283 + np.arange(15) ** 2 / 8, np.array([41.0]), 256),
    ],
    ids=["northward", "uneven"],
)
def test_packed_rasters_are_split_into_georeferenced_tiles(spark, lons, lats, side):
    packed_values = np.arange(30).reshape(2, len(lats), len(lons)).astype(">i2")
    packing_attrs = {
        "scale_factor": np.array([0.5], ">f8"),
        "_FillValue": np.array([17], ">i2"),
    }
    variables = {
        "lat": (["lat"], lats.astype(">f4"), {}),
        "lon": (["lon"], lons.astype(">f4"), {}),
        "precip": (["time", "lat", "lon"], packed_values, packing_attrs),
    }
    files_df = make_df(
        spark,
        "file_path string, file_bytes binary",
        [("a", formats.encode_netcdf(variables, {})), ("b", b"CDF")],
    )

    actual_df = raster.pixels(netcdf.read_tiles(files_df, "precip", side=2)).select(
        "band_id", "lon", "lat", "value"
    )
    valid_indices = [
        index for index in np.ndindex(packed_values.shape) if packed_values[index] != 17
    ]
    assert_rows_equal(
        actual_df,
        [
            (t + 1, lons[col] - 360, lats[row], packed_values[t, row, col] / 2)
            for t, row, col in valid_indices
        ],
    )


def test_tile_with_invalid_geotransform_yields_no_pixels(spark):
    schema = """west double, north double, pixel_width double, pixel_height double, n_cols int, n_rows int,
        nodata float, pixels array<float>"""
    geotransforms = [
        (0, 1, 1, 1),
        (None, 1, 1, 1),
        (np.inf, 1, 1, 1),
        (0, np.nan, 1, 1),
        (0, 1, np.nan, 1),
    ]
    tiles_df = make_df(
        spark,
        schema,
        [(*geotransform, 1, 1, None, [4.0]) for geotransform in geotransforms],
    )
    assert_rows_equal(
        raster.pixels(tiles_df).select("lon", "lat", "value"), [(0.5, 0.5, 4.0)]
    )


def _build_table_files(stem, fields, rows):
    """Build a geodatabase table's files from encoded field descriptors and rows. None marks a deleted row."""

    def add_length_prefix(content):
        return len(content).to_bytes(4, "little") + content

    field_descriptors = b"".join(
        bytes([len(name)]) + name.encode("utf-16-le") + b"\0" + spec
        for name, spec in fields.items()
    )
    table_bytes = (
        bytes(32)
        + (40).to_bytes(8, "little")
        + add_length_prefix(
            bytes([4, 0, 0, 0, 4, 3, 0, 0, len(fields), 0]) + field_descriptors
        )
    )
    row_offsets = b""
    for row in rows:
        row_offsets += (len(table_bytes) if row else 0).to_bytes(5, "little")
        table_bytes += add_length_prefix(row or b"left over")
    index_bytes = np.array([3, 1, len(rows), 5], "<u4").tobytes() + row_offsets.ljust(
        5 * 1024 + 16, b"\0"
    )
    return {
        f"x.gdb/{stem}.gdbtable": table_bytes,
        f"x.gdb/{stem}.gdbtablx": index_bytes,
    }
