"""Decode classic NetCDF files into metadata and raster tiles on the executors.

Every three-dimensional variable is a subdataset of bands, rows and columns.
"""

import itertools
import math
from collections.abc import Container, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# NumPy dtypes by NetCDF type code: byte, char, short, int, float and double.
_DTYPES = {1: "i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
_DIMENSION_LIST = 10
_VARIABLE_LIST = 11
_ATTRIBUTE_LIST = 12
_OFFSET_BYTES = {b"CDF\x01": 4, b"CDF\x02": 8}
_DECODE_ERRORS = (ValueError, LookupError, TypeError, OverflowError)

TILE_SIDE = 256
_PIXELS_PER_BATCH = 1 << 20
# Fallback for single-pixel runs, where the size cannot be inferred from neighbouring centres.
_DEFAULT_PIXEL_DEGREES = 2.0**-10
_METADATA_SCHEMA = "file_path string, readable boolean, metadata map<string, string>, subdatasets map<string, array<int>>"
_TILE_COLUMNS = {
    "file_path": "string",
    "subdataset": "string",
    "band_id": "int",
    "west": "double",
    "north": "double",
    "pixel_width": "double",
    "pixel_height": "double",
    "n_cols": "int",
    "n_rows": "int",
    "nodata": "double",
    "pixels": "array<double>",
    "problem": "string",
}


class _Variable(NamedTuple):
    dimensions: list[str]
    attributes: dict
    values: np.ndarray


class _HeaderReader:
    """Sequential reader for a NetCDF header."""

    def __init__(self, content: bytes):
        self.content, self.position = content, 0
        self.offset_bytes = _OFFSET_BYTES[self.take(4)]

    def take(self, size: int) -> bytes:
        start, self.position = self.position, self.position + size + -size % 4
        if self.position > len(self.content):
            raise ValueError("the header is cut off")
        return self.content[start : start + size]

    def number(self, size: int = 4) -> int:
        return int.from_bytes(self.take(size), "big")

    def named_items(self, expected_tag: int, read_item) -> dict:
        tag, count = self.number(), self.number()
        if count and tag != expected_tag:
            raise ValueError("the header is out of order")
        return {self.take(self.number()).decode(): read_item() for _ in range(count)}

    def attribute(self) -> str | np.ndarray:
        dtype = np.dtype(_DTYPES[self.number()])
        raw_bytes = self.take(self.number() * dtype.itemsize)
        return (
            raw_bytes.rstrip(b"\0").decode(errors="replace")
            if dtype.char == "S"
            else np.frombuffer(raw_bytes, dtype)
        )

    def variable(self) -> tuple:
        dim_ids = np.frombuffer(self.take(4 * self.number()), ">u4").tolist()
        attributes = self.named_items(_ATTRIBUTE_LIST, self.attribute)
        dtype = np.dtype(_DTYPES[self.number()])
        self.take(
            4
        )  # The stored size overflows for large variables, so it is computed instead.
        return dim_ids, attributes, dtype, self.number(self.offset_bytes)


def _open(content: bytes) -> tuple[dict, dict[str, _Variable]]:
    """Return the global attributes, and the variables as views on ``content``. Raises if the data is truncated."""
    header = _HeaderReader(content)
    n_records = header.number()
    dimensions = header.named_items(_DIMENSION_LIST, header.number)
    dim_names = list(dimensions)
    dim_lengths = list(dimensions.values())
    global_attributes = header.named_items(_ATTRIBUTE_LIST, header.attribute)
    variable_headers = header.named_items(_VARIABLE_LIST, header.variable)

    # A dimension of length 0 is unlimited; the variables along it are interleaved by record.
    slab_sizes = {
        name: dtype.itemsize * math.prod(dim_lengths[dim_id] for dim_id in dim_ids[1:])
        for name, (dim_ids, _, dtype, _) in variable_headers.items()
        if dim_ids and dim_lengths[dim_ids[0]] == 0
    }
    record_size = sum(
        size + (-size % 4 if len(slab_sizes) > 1 else 0) for size in slab_sizes.values()
    )
    variables = {}
    for name, (dim_ids, attributes, dtype, offset) in variable_headers.items():
        shape = [dim_lengths[dim_id] or n_records for dim_id in dim_ids]
        strides = [
            dtype.itemsize * math.prod(shape[axis + 1 :]) for axis in range(len(shape))
        ]
        if name in slab_sizes:
            strides[0] = record_size
        values = (
            np.ndarray(shape, dtype, content, offset, strides)
            if all(shape)
            else np.empty(shape, dtype)
        )
        variables[name] = _Variable(
            [dim_names[dim_id] for dim_id in dim_ids], attributes, values
        )
    return global_attributes, variables


def read_metadata(files_df: DataFrame) -> DataFrame:
    """Return one row per file with a ``readable`` flag, its global string attributes and its subdataset shapes."""

    def extract_metadata(path: str, content: bytes) -> tuple:
        try:
            attributes, variables = _open(content)
        except _DECODE_ERRORS:
            return path, False, None, None
        string_attributes = {
            name: value for name, value in attributes.items() if isinstance(value, str)
        }
        return (
            path,
            True,
            string_attributes,
            {
                name: v.values.shape
                for name, v in variables.items()
                if v.values.ndim == 3
            },
        )

    def describe_rasters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                map(extract_metadata, batch["file_path"], batch["file_bytes"])
            )

    return files_df.select("file_path", "file_bytes").mapInPandas(
        describe_rasters, _METADATA_SCHEMA
    )


def read_tiles(
    files_df: DataFrame,
    subdataset: str | None = None,
    bands: Container[int] | None = None,
    as_stored: bool = False,
    side: int = TILE_SIDE,
) -> DataFrame:
    """Decode each file into raster tiles, optionally filtered by ``subdataset`` and ``bands``.

    Fill values become NaN and packed values are scaled. Irregular axes are split into evenly spaced runs. A file
    that is corrupt, or lacks the subdataset or its coordinates, produces one error row with only ``file_path``
    and ``problem``. With ``as_stored``, raw values are preserved and tiles are not georeferenced.
    """

    def decode_rasters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tiles, n_pixels = [], 0
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["file_bytes"]):
                try:
                    for tile in _decode_tiles(
                        content, subdataset, bands, as_stored, side
                    ):
                        tiles.append((path, *tile, None))
                        n_pixels += len(tile[-1])
                        if n_pixels > _PIXELS_PER_BATCH:
                            yield pd.DataFrame(tiles)
                            tiles, n_pixels = [], 0
                except ValueError as error:
                    yield pd.DataFrame(
                        [(path, *[None] * (len(_TILE_COLUMNS) - 2), str(error))]
                    )
        if tiles:
            yield pd.DataFrame(tiles)

    schema = ", ".join(map(" ".join, _TILE_COLUMNS.items()))
    return files_df.select("file_path", "file_bytes").mapInPandas(
        decode_rasters, schema
    )


def _decode_tiles(
    content: bytes, subdataset: str | None, bands, as_stored: bool, side: int
) -> Iterator[tuple]:
    try:
        _, variables = _open(content)
    except _DECODE_ERRORS as error:
        raise ValueError("the file is cut off or is no classic NetCDF") from error
    raster_names = [
        name
        for name, (_, _, values) in variables.items()
        if values.ndim == 3 and values.dtype.char != "S"
    ]
    if subdataset not in (None, *raster_names):
        raise ValueError(f"there is no subdataset {subdataset}")
    for name in [subdataset] if subdataset else raster_names:
        dimensions, attributes, values = variables[name]
        if as_stored:
            lats, lons = (np.full(length, np.nan) for length in values.shape[1:])
        else:
            lats, lons = (
                _get_coordinates(variables, dimension) for dimension in dimensions[1:]
            )
        missing_value = _get_numeric_attribute(attributes, "missing_value", math.nan)
        selected_bands = [
            band for band in range(len(values)) if bands is None or band + 1 in bands
        ]
        for band, (rows, top, height), (cols, west, width) in itertools.product(
            selected_bands,
            _split_into_uniform_runs(-lats, side),
            _split_into_uniform_runs(lons, side),
        ):
            pixels = values[band][np.ix_(rows, cols)].astype(float)
            if not as_stored:
                pixels[
                    np.isin(
                        pixels,
                        (
                            missing_value,
                            _get_numeric_attribute(attributes, "_FillValue", math.nan),
                        ),
                    )
                ] = np.nan
                pixels = pixels * _get_numeric_attribute(
                    attributes, "scale_factor", 1.0
                ) + _get_numeric_attribute(attributes, "add_offset", 0.0)
            georeference = (west, -top, width, height, len(cols), len(rows))
            yield name, band + 1, *georeference, (
                missing_value if as_stored else None
            ), pixels.ravel()


def _get_numeric_attribute(attributes: dict, name: str, default: float) -> float:
    value = attributes.get(name)
    return float(value[0]) if isinstance(value, np.ndarray) and len(value) else default


def _get_coordinates(variables: dict[str, _Variable], dimension: str) -> np.ndarray:
    variable = variables.get(dimension)
    if (
        not variable
        or variable.dimensions != [dimension]
        or variable.values.dtype.char == "S"
    ):
        raise ValueError(f"there are no coordinates for {dimension}")
    if not np.isfinite(variable.values).all():
        raise ValueError(f"the coordinates for {dimension} are not all finite")
    return variable.values


def _split_into_uniform_runs(
    coordinates: np.ndarray, side: int
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Split an axis into ascending runs of at most ``side`` evenly spaced pixels.

    Yields each run's indices, lower edge and pixel size.
    """
    order = np.argsort(coordinates, kind="stable")
    start = 0
    epsilon = np.finfo(
        coordinates.dtype if coordinates.dtype.kind == "f" else float
    ).eps
    while start < len(order):
        centres = coordinates[order[start : start + side]].astype(float)
        while len(centres) > 1:
            max_deviation = np.abs(
                np.linspace(centres[0], centres[-1], len(centres)) - centres
            ).max()
            if not (
                max_deviation > 2 * epsilon * np.abs(centres).max()
                or centres[0] == centres[-1]
            ):
                break
            centres = centres[: (len(centres) + 1) // 2]
        pixel_size = (
            (centres[-1] - centres[0]) / (len(centres) - 1)
            if len(centres) > 1
            else _DEFAULT_PIXEL_DEGREES
        )
        yield order[start : start + len(centres)], centres[
            0
        ] - pixel_size / 2, pixel_size
        start += len(centres)
