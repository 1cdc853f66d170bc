"""Vectorized well-known binary (WKB) encoding and decoding for Arrow batches."""

import numpy as np
import pyarrow as pa

from sedge.kernels import ragged
from sedge.kernels.shapes import Shapes

# OGC Simple Features geometry type codes; 0 marks invalid WKB.
TYPE_NAMES = (
    None,
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
)
UNREADABLE, POINT, LINE, POLYGON, MULTI_POINT, MULTI_LINE, MULTI_POLYGON, COLLECTION = (
    range(8)
)
_MULTI_TYPE_OFFSET = MULTI_POLYGON - POLYGON


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` value at byte offset ``i``."""
    return np.ndarray((len(data) - 7,), dtype, data, strides=(1,))


class _Cursors:
    """Per-row read cursors. A row that reads past its end is marked invalid and returns zeros."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        self.data = np.append(
            np.frombuffer(data_buffer or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.ok = np.ones(len(column), bool)
        self.big_endian = np.zeros(len(column), bool)
        self.point_bytes = np.zeros(len(column), np.int64)

    def advance(self, rows: np.ndarray, num_bytes) -> np.ndarray:
        start = self.position[rows]
        self.ok[rows] &= start + num_bytes <= self.end[rows]
        self.position[rows] = np.minimum(start + num_bytes, self.end[rows])
        return start

    def count(self, rows: np.ndarray) -> np.ndarray:
        value = _unaligned_view(self.data, "<u4")[self.advance(rows, 4)]
        return (
            np.where(self.big_endian[rows], value.byteswap(), value).astype(np.int64)
            * self.ok[rows]
        )

    def header(self, rows: np.ndarray) -> np.ndarray:
        """Read the byte order and geometry type. Z and M may use ISO type codes or EWKB flag bits."""
        byte_order = self.data[self.advance(rows, 1)]
        self.big_endian[rows] = byte_order == 0
        code = self.count(rows)
        iso_dims, geom_type = np.divmod(code & 0x1FFFFFFF, 1000)
        self.point_bytes[rows] = 8 * (
            2 + (iso_dims + 1) // 2 + (code >> 31 & 1) + (code >> 30 & 1)
        )
        self.advance(rows, 4 * (code >> 29 & 1))
        self.ok[rows] &= (
            (byte_order <= 1)
            & (iso_dims <= 3)
            & (geom_type >= POINT)
            & (geom_type <= COLLECTION)
        )
        return geom_type * self.ok[rows]


def decode(column: pa.Array) -> tuple[np.ndarray, Shapes]:
    """Decode WKB into type codes and x/y coordinates. Coordinates are kept only for lines and polygons."""
    cursors = _Cursors(column)
    all_rows = np.arange(len(column))
    headers_left, rings_left = np.zeros((2, len(column)), np.int64)
    members, rings = [], []
    row_types = cursors.header(all_rows)
    active = all_rows
    rows = all_rows
    geom_type = row_types
    while True:
        cursors.advance(rows, cursors.point_bytes[rows] * (geom_type == POINT))
        headers_left[rows[geom_type > POLYGON]] += cursors.count(
            rows[geom_type > POLYGON]
        )
        rings_left[rows[geom_type == POLYGON]] = cursors.count(
            rows[geom_type == POLYGON]
        )
        rings_left[rows[geom_type == LINE]] = 1
        rows = rows[(geom_type == LINE) | (geom_type == POLYGON)]
        members.append((rows, rings_left[rows]))

        rows = active[rings_left[active] > 0]
        size = cursors.count(rows)
        stride = cursors.point_bytes[rows]
        rings.append(
            (
                rows,
                size,
                cursors.advance(rows, size * stride),
                stride,
                cursors.big_endian[rows],
            )
        )
        rings_left[rows] -= 1

        active = active[
            cursors.ok[active] & (headers_left[active] + rings_left[active] > 0)
        ]
        if not len(active):
            break
        rows = active[rings_left[active] == 0]
        geom_type = cursors.header(rows)
        headers_left[rows] -= 1
        cursors.ok[rows] &= (row_types[rows] == COLLECTION) | (
            row_types[rows] == geom_type + _MULTI_TYPE_OFFSET
        )

    row_types = row_types * (cursors.ok & (cursors.position == cursors.end))
    row_mask = (row_types != UNREADABLE) & (row_types != COLLECTION)
    member_rows, ring_counts = _sort_by_row(members, row_mask)
    _, size, start, stride, big_endian = _sort_by_row(rings, row_mask)
    position = np.repeat(start, size) + ragged.concat_ranges(
        np.zeros_like(size), size
    ) * np.repeat(stride, size)
    doubles = _unaligned_view(cursors.data, "<f8")
    swap = np.repeat(big_endian, size)
    x, y = doubles[position], doubles[position + 8]
    x[swap], y[swap] = x[swap].byteswap(), y[swap].byteswap()
    return row_types, Shapes(
        np.bincount(member_rows, minlength=len(column)), ring_counts, size, x, y
    )


def _sort_by_row(records: list[tuple], row_mask: np.ndarray) -> list[np.ndarray]:
    fields = [np.concatenate(field) for field in zip(*records)]
    order = np.argsort(fields[0], kind="stable")
    order = order[row_mask[fields[0][order]]]
    return [field[order] for field in fields]


def encode(
    shapes: Shapes, geom_type: int, multi: np.ndarray, null_mask: np.ndarray
) -> pa.Array:
    """Encode ``LINE`` or ``POLYGON`` shapes as little-endian WKB, using multi types where requested or required."""
    multi = multi | (shapes.members != 1)
    header_bytes = 9 if geom_type == POLYGON else 5
    ring_bytes = 4 + 16 * shapes.points
    member_bytes = header_bytes + ragged.segment_sums(ring_bytes, shapes.rings)
    offsets = ragged.offsets(
        9 * multi + ragged.segment_sums(member_bytes, shapes.members)
    )
    member_pos = _child_byte_offsets(
        offsets[:-1] + 9 * multi, shapes.members, member_bytes
    )
    ring_pos = _child_byte_offsets(member_pos + header_bytes, shapes.rings, ring_bytes)
    point_pos = _child_byte_offsets(
        ring_pos + 4, shapes.points, np.full(len(shapes.x), 16)
    )

    data = np.zeros(offsets[-1] + 8, np.uint8)
    uints = _unaligned_view(data, "<u4")
    doubles = _unaligned_view(data, "<f8")
    multi_pos = offsets[:-1][multi]
    data[multi_pos], uints[multi_pos + 1], uints[multi_pos + 5] = (
        1,
        geom_type + _MULTI_TYPE_OFFSET,
        shapes.members[multi],
    )
    data[member_pos], uints[member_pos + 1] = 1, geom_type
    if geom_type == POLYGON:
        uints[member_pos + 5] = shapes.rings
    uints[ring_pos], doubles[point_pos], doubles[point_pos + 8] = (
        shapes.points,
        shapes.x,
        shapes.y,
    )
    buffers = [
        pa.py_buffer(part)
        for part in (np.packbits(~null_mask, bitorder="little"), offsets, data)
    ]
    return pa.Array.from_buffers(pa.large_binary(), shapes.size, buffers).cast(
        pa.binary()
    )


def _child_byte_offsets(
    parent_offsets: np.ndarray, child_counts: np.ndarray, child_bytes: np.ndarray
) -> np.ndarray:
    packed = ragged.offsets(child_bytes)
    return packed[:-1] + np.repeat(
        parent_offsets - packed[ragged.offsets(child_counts)[:-1]], child_counts
    )
