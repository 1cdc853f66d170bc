"""Reader for attribute and polygon layers in zipped file geodatabases (version 10), decoded on the executors.

Tasks seek within an archive instead of loading it, so archives can be of any size. A compressed member can only be
read sequentially, so a single task streams each table and only splits it into blocks of rows. The blocks are then
shuffled across the cluster and decoded column by column.
"""

import contextlib
import io
import itertools
import struct
import zipfile
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge import storage
from sedge.functions.columns import arrow_schema, quoted
from sedge.functions.geometry import GEOMETRY
from sedge.functions.projections import LON_LAT
from sedge.kernels import ragged
from sedge.kernels.shapes import shapes_from_rings, nest_rings
from sedge.operators.partitioning import repartition_evenly
from sedge.sources.attributes import get_declared_fields
from sedge.sources.coordinate_systems import NAD83, parse_epsg_code
from sedge.sources.files import open_file
from sedge.sources.shapefile import DECODE_ERRORS

LAYER_SCHEMA = "file_path string, problem string, layer_name string, stem string, checksum string, types map<string, string>"
_BLOCK_SCHEMA = """file_path string, problem string, header binary, record_nos array<bigint>, starts array<bigint>,
    content binary"""
BLOCK_BYTES = 1 << 20

# Field type codes, with NumPy dtypes for fixed-width fields and SQL types for all attributes.
_TEXT, _DATE, _ROW_NUMBER, _SHAPE = 4, 5, 6, 7
_FIELD_DTYPES = {0: "<i2", 1: "<i4", 2: "<f4", 3: "<f8", 5: "<f8", 10: "V16", 11: "V16"}
_SQL_TYPES = {0: "int", 1: "int", 2: "double", 3: "double", 4: "string", 5: "timestamp"}
_SQL_TYPES |= {8: "binary", 10: "binary", 11: "binary", 12: "string"}
# Dates are stored as days since 1899-12-30. These are the Unix epoch and the first day of the year 10000.
_EPOCH_DAY, _LAST_DAY = 25_569, 2_958_466
# Shape type codes of polygons with straight edges: 2D, ZM, Z and M.
_POLYGON_TYPES = (5, 15, 19, 25)
_CATALOG_STEM = "a00000001"


class _Field(NamedTuple):
    name: str
    kind: int
    nullable: bool
    srid: int | None = None
    lattice: tuple = (
        0.0,
        0.0,
        1.0,
    )  # x origin, y origin and scale (stored units per map unit)


class _Cursor(io.BytesIO):
    def take(self, size: int) -> bytes:
        if len(content := self.read(size)) < size:
            raise ValueError("a table is cut off")
        return content

    def number(self, fmt: str):
        return struct.unpack(f"<{fmt}", self.take(struct.calcsize(f"<{fmt}")))[0]

    def length(self) -> int:
        """Read an unsigned varint (seven bits per byte, least significant first)."""
        byte = self.take(1)[0]
        return byte if byte < 128 else byte - 128 + (self.length() << 7)


def find_layers(listing: DataFrame, folder: str, layers: Sequence[str]) -> DataFrame:
    """Find the named ``layers`` in each listed archive, reading only its catalog and table headers.

    Rows follow ``LAYER_SCHEMA`` and contain either a table's ``checksum`` and attribute ``types`` or an error
    message in ``problem``. Layer and attribute names are lowercase.
    """
    url = storage.qualify_path(listing.sparkSession, folder)

    def read_layer_metadata(file: dict) -> Iterator[dict]:
        with _open_archive(url, file["file_path"]) as archive:
            stems = _read_catalog(archive)
            for layer in layers:
                if layer not in stems:
                    raise ValueError(f"there is no layer {layer}")
                fields, _ = _fields(_read_header(archive, stems[layer]))
                members = (
                    archive.getinfo(f"{stems[layer]}.{extension}")
                    for extension in ("gdbtable", "gdbtablx")
                )
                yield {
                    "layer_name": layer,
                    "stem": stems[layer],
                    "checksum": " ".join(
                        f"{member.file_size}:{member.CRC:08x}" for member in members
                    ),
                    "types": {
                        field.name: _SQL_TYPES[field.kind]
                        for field in fields
                        if field.kind != _SHAPE
                    },
                }

    return storage.checkpoint(
        _flat_map_rows(listing.select("file_path"), read_layer_metadata, LAYER_SCHEMA)
    )


def read_layer(
    layer_metadata: DataFrame, folder: str, layer: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read one of the layers located by ``find_layers``.

    Returns ``file_path, problem, record_no, srid, geom`` and a struct of typed ``attributes``. Attributes missing
    from an archive are null, and types that conflict across archives are widened to double or string. A corrupt
    table produces a row with the error in ``problem``, in addition to any records that could be read.
    """
    url = storage.qualify_path(layer_metadata.sparkSession, folder)
    tables = layer_metadata.where(F.col("layer_name") == layer)
    types = {}
    for name, sql_type in get_declared_fields(tables):
        types[name] = (
            sql_type
            if name not in types
            else "double" if {sql_type, types[name]} == {"int", "double"} else "string"
        )
    attributes_ddl = ", ".join(
        f"{quoted(name)}: {sql_type}" for name, sql_type in types.items()
    )
    base_ddl = (
        f"file_path string, problem string, record_no bigint, srid int, geom {GEOMETRY}"
    )

    def split_table(table: dict) -> Iterator[dict]:
        with _open_archive(url, table["file_path"]) as archive:
            yield from _read_table_blocks(archive, table["stem"], block_bytes)

    def decode(block: dict) -> Iterator[pa.RecordBatch]:
        values, srid, geom = _decode_block(block)
        attribute_arrays = [values.get(name, pa.nulls(len(geom))) for name in types]
        attributes = (
            pa.StructArray.from_arrays(attribute_arrays, list(types))
            if types
            else pa.array([{}] * len(geom))
        )
        file_columns = {
            "file_path": [block["file_path"]] * len(geom),
            "problem": pa.nulls(len(geom)),
        }
        record_columns = {
            "record_no": block["record_nos"],
            "srid": [srid] * len(geom),
            "geom": geom,
            "attributes": attributes,
        }
        yield pa.record_batch(file_columns | record_columns)

    blocks = _flat_map_rows(
        tables.select("file_path", "stem"), split_table, _BLOCK_SCHEMA
    )
    return _flat_map_rows(
        blocks, decode, f"{base_ddl}, attributes struct<{attributes_ddl}>"
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterator], schema_ddl: str
) -> DataFrame:
    """Repartition ``df`` and apply ``func``, which yields dicts or record batches, to each row.

    Decode errors are propagated in the ``problem`` column.
    """
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            try:
                if row.get("problem"):
                    raise ValueError(row["problem"])
                for result in func(row):
                    is_row = isinstance(result, dict)
                    yield (
                        pa.RecordBatch.from_pylist([row | result], schema)
                        if is_row
                        else result.cast(schema)
                    )
            except DECODE_ERRORS as error:
                yield pa.RecordBatch.from_pylist(
                    [{"file_path": row["file_path"], "problem": str(error)}], schema
                )

    return repartition_evenly(df).mapInArrow(process_batches, schema_ddl)


@contextlib.contextmanager
def _open_archive(folder_url: str, file_path: str) -> Iterator[zipfile.ZipFile]:
    with open_file(folder_url, file_path) as file:
        if not file.size():
            raise ValueError("the archive is empty")
        with zipfile.ZipFile(file) as archive:
            yield archive


def _read_catalog(archive: zipfile.ZipFile) -> dict[str, str]:
    """Map each layer name to the path stem of its two files, which is derived from its catalog row number."""
    catalog = next(
        (
            name
            for name in archive.namelist()
            if name.endswith(f"/{_CATALOG_STEM}.gdbtable")
        ),
        None,
    )
    if catalog is None:
        raise ValueError("the archive holds no geodatabase")
    folder, stems = catalog.rpartition("/")[0], {}
    for block in _read_table_blocks(archive, f"{folder}/{_CATALOG_STEM}", BLOCK_BYTES):
        for name, record_no in zip(
            _decode_block(block)[0]["name"].to_pylist(), block["record_nos"]
        ):
            stems[(name or "").lower()] = f"{folder}/a{record_no:08x}"
    return stems


def _read_header(archive: zipfile.ZipFile, stem: str) -> bytes:
    with archive.open(f"{stem}.gdbtable") as table:
        table.seek(_Cursor(table.read(40)).number("32xQ"))
        return table.read(_Cursor(table.read(4)).number("I"))


def _read_table_blocks(
    archive: zipfile.ZipFile, stem: str, block_bytes: int
) -> Iterator[dict]:
    header, (record_nos, offsets) = _read_header(archive, stem), _parse_row_offsets(
        archive.read(f"{stem}.gdbtablx")
    )
    block_bounds = [
        *np.unique(offsets // block_bytes, return_index=True)[1],
        len(offsets),
    ]
    with archive.open(f"{stem}.gdbtable") as table:
        for start, stop in itertools.pairwise(block_bounds):
            table.seek(int(offsets[start]))
            yield {
                "header": header,
                "record_nos": record_nos[start:stop],
                "starts": offsets[start:stop] - offsets[start],
                "content": table.read(
                    int(offsets[stop] - offsets[start]) if stop < len(offsets) else -1
                ),
            }


def _parse_row_offsets(index: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the record numbers and byte offsets of non-deleted rows, in file order."""
    version, n_pages, _, width = struct.unpack_from("<4I", index)
    if version != 3 or width not in (4, 5, 6):
        raise ValueError("a row index has an unknown layout")
    offsets = np.frombuffer(index, np.uint8, n_pages * 1024 * width, 16).reshape(
        -1, width
    ) @ 256 ** np.arange(width)
    # Pages whose 1024 rows are all deleted are omitted, in which case a bitmap marks the stored pages.
    bitmap = np.frombuffer(index[32 + len(offsets) * width :], np.uint8)
    stored_pages = (
        np.flatnonzero(np.unpackbits(bitmap, bitorder="little"))
        if bitmap.any()
        else np.arange(n_pages)
    )
    live_rows = np.argsort(offsets)[np.count_nonzero(offsets == 0) :]
    return (
        stored_pages[live_rows // 1024] * 1024 + live_rows % 1024 + 1,
        offsets[live_rows],
    )


def _fields(header: bytes) -> tuple[list[_Field], str]:
    """Parse a table header into its stored fields and string encoding."""
    cursor, fields = _Cursor(header), []
    table_flags = cursor.number("4xI")
    for _ in range(cursor.number("H")):
        name, _alias = (
            cursor.take(2 * cursor.number("B")).decode("utf-16-le").lower()
            for _ in range(2)
        )
        field_type = cursor.number("B")
        flags = cursor.number("4xB" if field_type == _TEXT else "xB")
        if field_type == _SHAPE:
            srid = parse_epsg_code(cursor.take(cursor.number("H")).decode("utf-16-le"))
            n_extra_dims = (cursor.number("B") & 6).bit_count()
            origin_and_scale = struct.unpack("<3d", cursor.take(24))
            # Skip the unused tolerances, extents and spatial index grid sizes.
            cursor.take(
                8 * (5 + 3 * n_extra_dims + 2 * (table_flags >> 30).bit_count())
            )
            cursor.take(8 * cursor.number("xI"))
            # Jobs apply no datum shift in North America, so NAD83 coordinates are treated as WGS 84.
            fields.append(
                _Field(
                    name,
                    field_type,
                    bool(flags & 1),
                    LON_LAT if srid == NAD83 else srid,
                    origin_and_scale,
                )
            )
        elif field_type in _SQL_TYPES:
            default_size = cursor.length() if field_type <= _DATE else 0
            cursor.take(default_size if flags & 4 else 0)
            fields.append(_Field(name, field_type, bool(flags & 1)))
        elif field_type != _ROW_NUMBER:
            raise ValueError(f"field {name} has the unknown type {field_type}")
    return fields, "utf-8" if table_flags & 256 else "utf-16-le"


def _decode_block(block: dict) -> tuple[dict[str, pa.Array], int | None, pa.Array]:
    """Return a block's attributes by name, SRID and geometries, decoding each field for all rows at once."""
    (fields, encoding), data = _fields(block["header"]), np.frombuffer(
        block["content"], np.uint8
    )
    null_bitmap_offsets = np.array(block["starts"]) + 4
    offsets = null_bitmap_offsets - (-sum(field.nullable for field in fields) // 8)
    null_bit_indices = itertools.count()
    values = {}
    srid = None
    geom = pa.nulls(len(offsets))
    if offsets.max() > len(data):
        raise ValueError("a table is cut off")
    for field in fields:
        not_null = np.ones(len(offsets), bool)
        if field.nullable:
            byte, bit = divmod(next(null_bit_indices), 8)
            not_null = data[null_bitmap_offsets + byte] >> bit & 1 == 0
        if field.kind in _FIELD_DTYPES:
            sizes = not_null * np.dtype(_FIELD_DTYPES[field.kind]).itemsize
        else:
            sizes, offsets = _lengths(data, offsets, not_null)
        if (offsets + sizes > len(data)).any():
            raise ValueError("a table is cut off")
        column = _decode_field(
            field.kind,
            data[ragged.concat_ranges(offsets, sizes)],
            sizes[not_null],
            encoding,
        )
        offsets = offsets + sizes
        column = column.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))
        if field.kind == _SHAPE:
            srid = field.srid
            geom = _decode_polygons(column.fill_null(b"").to_pylist(), *field.lattice)
        else:
            values[field.name] = column
    return values, srid, geom


def _lengths(
    data: np.ndarray, offsets: np.ndarray, not_null: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varint length prefix of each non-null value and return the lengths and advanced offsets."""
    sizes = np.zeros(len(offsets), np.int64)
    offsets = offsets.copy()
    pending_rows = np.flatnonzero(not_null)
    for shift in range(0, 35, 7):
        varint_bytes = data[offsets[pending_rows]].astype(np.int64)
        sizes[pending_rows] |= (varint_bytes & 127) << shift
        offsets[pending_rows] += 1
        pending_rows = pending_rows[varint_bytes > 127]
    return sizes, offsets


def _decode_field(
    field_type: int, raw_bytes: np.ndarray, sizes: np.ndarray, encoding: str
) -> pa.Array:
    if field_type == _DATE:
        days = raw_bytes.view(_FIELD_DTYPES[field_type])
        is_valid = (days >= 0) & (days < _LAST_DAY)
        milliseconds = np.rint(
            (np.where(is_valid, days, 0) - _EPOCH_DAY) * 86_400_000
        ).astype(np.int64)
        return pa.array(milliseconds, pa.timestamp("ms", "UTC"), mask=~is_valid)
    if _SQL_TYPES.get(field_type) in ("int", "double"):
        return pa.array(raw_bytes.view(_FIELD_DTYPES[field_type]))
    buffers = [
        None,
        pa.py_buffer(ragged.offsets(sizes).astype(np.int32)),
        pa.py_buffer(raw_bytes),
    ]
    contents = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
    if _SQL_TYPES.get(field_type) != "string":
        return contents
    if encoding == "utf-8":
        return contents.cast(pa.string())
    return pa.array(
        [content.decode(encoding) for content in contents.to_pylist()], pa.string()
    )


def _decode_polygons(
    blobs: list[bytes], x_origin: float, y_origin: float, scale: float
) -> pa.Array:
    """Decode all geometries in a block at once. Empty geometries become null.

    Each geometry is a sequence of varints: shape type, point count, ring count, four bounding box values,
    the size of every ring except the last, and the delta-encoded x and y coordinates.
    """
    has_points = np.array([len(blob) > 2 for blob in blobs])
    if not has_points.any():
        return pa.nulls(len(blobs))
    blobs = list(itertools.compress(blobs, has_points))
    data = np.frombuffer(b"".join(blobs), np.uint8).astype(np.int64)
    widths = np.diff(np.flatnonzero(data < 128), prepend=-1)
    varint_offsets = ragged.offsets(widths)[:-1]
    varints = np.add.reduceat(
        (data & 127) << 7 * ragged.concat_ranges(np.zeros_like(widths), widths),
        varint_offsets,
    )

    shape_offsets = np.searchsorted(
        varint_offsets, ragged.offsets(np.array(list(map(len, blobs))))
    )
    shape_starts = shape_offsets[:-1]
    shape_types = varints[shape_starts]
    n_points = varints[shape_starts + 1]
    n_rings = varints[shape_starts + 2]
    if not (
        np.isin(shape_types, _POLYGON_TYPES)
        & (n_rings > 0)
        & (6 + n_rings + 2 * n_points <= np.diff(shape_offsets))
    ).all():
        raise ValueError("a shape is cut off, or is no polygon with straight edges")
    ring_sizes = varints[ragged.concat_ranges(shape_starts + 7, n_rings)]
    ring_sizes[ragged.offsets(n_rings)[1:] - 1] += n_points - ragged.segment_sums(
        ring_sizes, n_rings
    )

    # The seventh bit (0x40) of each delta is its sign bit.
    deltas = varints[ragged.concat_ranges(shape_starts + 6 + n_rings, 2 * n_points)]
    deltas = ((deltas >> 7 << 6 | deltas & 63) * np.where(deltas & 64, -1, 1)).reshape(
        -1, 2
    )
    cumulative = np.cumsum(deltas, axis=0)
    x, y = (
        cumulative
        - np.repeat(
            (cumulative - deltas)[ragged.offsets(n_points)[:-1]], n_points, axis=0
        )
    ).T / scale
    rings_per_row = np.zeros(len(has_points), np.int64)
    rings_per_row[has_points] = n_rings
    rings = shapes_from_rings(rings_per_row, ring_sizes, x + x_origin, y + y_origin)
    return nest_rings(rings, rings.ring_areas() < 0).to_arrow(~has_points)
