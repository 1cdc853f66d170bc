"""Decode zipped or unzipped line and polygon shapefiles on the executors.

Both readers return one row per record. An unreadable file produces one error row with only ``file_path``,
``member`` and ``problem``. ``attributes`` holds a record's fields as strings, and ``types`` their SQL types.
"""

import io
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge import storage
from sedge.functions.columns import arrow_schema
from sedge.functions.geometry import GEOMETRY
from sedge.kernels import ragged
from sedge.kernels.shapes import shapes_from_rings, nest_rings
from sedge.operators.partitioning import repartition_evenly
from sedge.sources.coordinate_systems import parse_epsg_code
from sedge.sources.files import open_file

RECORD_SCHEMA = f"""file_path string, member string, problem string, record_no int, member_record_no int, srid int,
    attributes map<string, string>, types map<string, string>, is_polygon boolean, n_members int, n_holes int,
    geom {GEOMETRY}"""
_EXTENSIONS = ("shp", "dbf", "prj")
FILES = tuple(f"*.{extension}" for extension in _EXTENSIONS)

# SQL types by DBF field type. Numeric fields without decimals are integers, and unlisted types are strings.
_FIELD_TYPES = {b"N": "double", b"F": "double", b"D": "date", b"L": "boolean"}
# Shape type codes: plain, with Z and with M.
_NULL_SHAPE = 0
_LINES = (3, 13, 23)
_POLYGONS = (5, 15, 25)
_FILE_CODE, _HEADER_BYTES = 9994, 100
_RECORDS_PER_BATCH = 10_000

# Exceptions raised when decoding a corrupt archive or file.
DECODE_ERRORS = (
    ValueError,
    LookupError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
)


def read_zipped(files_df: DataFrame) -> DataFrame:
    """Read the records of every shapefile in the ZIP archives held in ``file_bytes``.

    ``member_record_no`` numbers records within the shapefile ``member``, and ``record_no`` across all readable
    shapefiles in the archive.
    """
    return _decode(files_df.select("file_path", "file_bytes"), _unzip)


def read_loose(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the records of each listed ``.shp`` under ``folder``, using its ``.dbf`` and ``.prj`` sidecar files."""
    url = storage.qualify_path(listing_df.sparkSession, folder)

    def open_bundle(
        path: str, extensions: list[str]
    ) -> Iterator[tuple[None, Callable]]:
        def read_component(extension: str) -> bytes | None:
            if extension not in extensions:
                return None
            with open_file(url, path.removesuffix("shp") + extension) as stream:
                return stream.read()

        yield None, read_component

    files_by_stem = listing_df.groupBy(
        F.expr("left(file_path, length(file_path) - 4) || '.shp' AS file_path")
    )
    bundles_df = files_by_stem.agg(
        F.expr("collect_list(right(file_path, 3)) AS endings")
    )
    return _decode(
        repartition_evenly(bundles_df.where("array_contains(endings, 'shp')")),
        open_bundle,
    )


def _decode(files_df: DataFrame, unpack: Callable) -> DataFrame:
    """Decode each row's shapefiles, which ``unpack`` yields as pairs of a name and a component file reader."""
    schema = arrow_schema(RECORD_SCHEMA)

    def make_error_table(path: str, member: str | None, error: Exception) -> pa.Table:
        return pa.Table.from_pylist(
            [{"file_path": path, "member": member, "problem": str(error)}], schema
        )

    def decode_file(path: str, content) -> Iterator[pa.Table]:
        record_offset = 0
        try:
            for member, read_component in unpack(path, content):
                try:
                    table = pa.table(
                        _decode_records(
                            path,
                            member,
                            record_offset,
                            *map(read_component, _EXTENSIONS),
                        ),
                        schema=schema,
                    )
                    record_offset += len(table)
                except DECODE_ERRORS as error:
                    table = make_error_table(path, member, error)
                yield table
        except DECODE_ERRORS as error:
            yield make_error_table(path, None, error)

    def decode_shapefiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                for table in decode_file(path.as_py(), content.as_py()):
                    yield from table.to_batches(_RECORDS_PER_BATCH)

    return files_df.mapInArrow(decode_shapefiles, RECORD_SCHEMA)


def _unzip(_: str, content: bytes) -> Iterator[tuple[str, Callable]]:
    if not content:
        raise ValueError("the archive is empty")
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        names = {
            name for name in archive.namelist() if not name.startswith("__MACOSX/")
        }
        names_by_lowercase = {name.lower(): name for name in sorted(names)}

        def read_component(member: str, extension: str) -> bytes | None:
            expected_name = member if extension == "shp" else member[:-3] + extension
            name = (
                expected_name
                if expected_name in names
                else names_by_lowercase.get(expected_name.lower())
            )
            return name and archive.read(name)

        members = sorted(name for name in names if name.lower().endswith(".shp"))
        if not members:
            raise ValueError("the .shp is missing")
        yield from ((member, partial(read_component, member)) for member in members)


def _decode_records(
    path: str,
    member: str | None,
    record_offset: int,
    shp: bytes,
    dbf: bytes | None,
    prj: bytes | None,
) -> dict:
    if dbf is None:
        raise ValueError("the .dbf is missing")
    shapes, (attributes, types) = list(_parse_shp(shp)), _parse_dbf(dbf)
    if len(shapes) != len(attributes):
        raise ValueError(
            f"the .shp has {len(shapes)} records but the .dbf has {len(attributes)}"
        )
    shape_types = np.array([shape_type for shape_type, _, _ in shapes], np.int64)
    n_rings = np.array([len(sizes) for _, sizes, _ in shapes], np.int64)
    ring_sizes = np.array([size for _, sizes, _ in shapes for size in sizes], np.int64)
    points = np.frombuffer(b"".join(points for _, _, points in shapes), "<f8")
    rings = shapes_from_rings(n_rings, ring_sizes, points[0::2], points[1::2])
    is_polygon = np.isin(shape_types, _POLYGONS)
    with np.errstate(all="ignore"):
        is_member = ~np.repeat(is_polygon, n_rings) | (rings.ring_areas() < 0)
        geom = rings if is_member.all() else nest_rings(rings, is_member)
    return {
        "file_path": pa.repeat(path, len(shape_types)),
        "member": pa.repeat(pa.scalar(member, pa.string()), len(shape_types)),
        "problem": pa.nulls(len(shape_types), pa.string()),
        "record_no": record_offset + np.arange(1, len(shape_types) + 1),
        "member_record_no": np.arange(1, len(shape_types) + 1),
        "srid": pa.repeat(
            pa.scalar(parse_epsg_code((prj or b"").decode("latin-1")), pa.int32()),
            len(shape_types),
        ),
        "attributes": attributes,
        "types": types,
        "is_polygon": is_polygon,
        "n_members": ragged.segment_sums(is_member, n_rings),
        "n_holes": ragged.segment_sums(~is_member, n_rings),
        "geom": geom.to_arrow(shape_types == _NULL_SHAPE),
    }


def _parse_shp(shp: bytes) -> Iterator[tuple[int, list[int], bytes]]:
    """Yield each record's shape type, point count per part and raw coordinate bytes."""
    if len(shp) < _HEADER_BYTES:
        raise ValueError("the .shp is cut off")
    file_code, n_words = struct.unpack_from(">i20xi", shp)
    if file_code != _FILE_CODE or 2 * n_words > len(shp):
        raise ValueError("the .shp is cut off or is no shapefile")
    position = _HEADER_BYTES
    while position < 2 * n_words:
        size = 2 * int.from_bytes(shp[position + 4 : position + 8], "big")
        record = shp[position + 8 : position + 8 + size]
        position = position + 8 + size
        (shape_type,) = struct.unpack_from("<i", record)
        if len(record) < size or shape_type not in (_NULL_SHAPE, *_LINES, *_POLYGONS):
            raise ValueError(
                f"a record of shape type {shape_type} is cut off, or is neither a line nor a polygon"
            )
        n_parts, n_points = (
            (0, 0)
            if shape_type == _NULL_SHAPE
            else struct.unpack_from("<II", record, 36)
        )
        part_offsets = [
            *struct.unpack(f"<{n_parts}I", record[44 : 44 + 4 * n_parts]),
            n_points,
        ]
        points = record[44 + 4 * n_parts :][: 16 * n_points]
        if (
            part_offsets[0]
            or part_offsets != sorted(part_offsets)
            or len(points) < 16 * n_points
        ):
            raise ValueError("a record's parts do not match its points")
        yield shape_type, [
            stop - start for start, stop in zip(part_offsets, part_offsets[1:])
        ], points


def _parse_dbf(dbf: bytes) -> tuple[pa.MapArray, pa.MapArray]:
    """Return two maps per record, keyed by field name: trimmed string values (null if blank) and SQL types."""
    n_records, header_size, record_size = struct.unpack_from("<4xIHH", dbf)
    fields, start = {}, 1
    for position in range(32, header_size - 31, 32):
        if dbf[position : position + 1] == b"\r":
            break
        name, type_code, width, decimals = struct.unpack_from(
            "<11sc4xBB", dbf, position
        )
        sql_type = (
            "bigint"
            if type_code == b"N" and not decimals
            else _FIELD_TYPES.get(type_code, "string")
        )
        fields[name.partition(b"\0")[0].decode()] = sql_type, slice(
            start, start + width
        )
        start += width
    if start > record_size or header_size + n_records * record_size > len(dbf):
        raise ValueError("the .dbf is cut off")

    records = np.frombuffer(
        dbf, np.uint8, n_records * record_size, header_size
    ).reshape(n_records, record_size)
    values = pa.chunked_array(
        [
            _decode_text_column(records[:, field_slice])
            for _, field_slice in fields.values()
        ],
        pa.string(),
    ).combine_chunks()
    record_idx, field_idx = np.divmod(
        np.arange(n_records * len(fields)), max(1, len(fields))
    )
    offsets = np.arange(n_records + 1) * len(fields)
    names = pa.array(list(fields), pa.string()).take(field_idx)
    types = pa.array([sql_type for sql_type, _ in fields.values()], pa.string()).take(
        field_idx
    )
    return tuple(
        pa.MapArray.from_arrays(offsets, names, items)
        for items in (values.take(field_idx * n_records + record_idx), types)
    )


def _decode_text_column(column: np.ndarray) -> pa.Array:
    padded = pa.Array.from_buffers(
        pa.binary(column.shape[1]), len(column), [None, pa.py_buffer(column.tobytes())]
    )
    trimmed = pc.ascii_trim(padded.cast(pa.binary()).cast(pa.string()), " \0")
    return pc.if_else(pc.equal(trimmed, ""), None, trimmed)
