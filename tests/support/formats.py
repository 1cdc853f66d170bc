"""Binary format encoders and a WKB reader, implemented field by field from the format specifications."""

import io
import itertools
import struct
import zipfile

POINT, LINE, POLYGON, MULTI_POINT, MULTI_LINE, MULTI_POLYGON, COLLECTION = range(1, 8)


def wkb(kind, shape, order="<", with_z=False):
    """Encode a shape as WKB. A line is represented as a member with a single "ring"."""
    encoded = struct.pack(f"{order}BI", order == "<", kind + 1000 * with_z)
    if kind > POLYGON:
        members = [wkb(kind - 3, [member], order, with_z) for member in shape]
        return encoded + struct.pack(f"{order}I", len(members)) + b"".join(members)
    member = shape[0] if shape else [[]] * (kind == LINE)
    if kind == POLYGON:
        encoded += struct.pack(f"{order}I", len(member))
    for ring in member:
        coords = [value for point in ring for value in (*point, 7.0)[: 2 + with_z]]
        encoded += struct.pack(f"{order}I", len(ring)) * (kind != POINT) + struct.pack(
            f"{order}{len(coords)}d", *coords
        )
    return encoded


def read_wkb(content):
    """Parse WKB into its type code and shape, or return ``(None, None)`` if it is missing or malformed."""
    stream = io.BytesIO(content or b"")

    def unpack(fmt):
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_geometry():
        byte_order = {0: ">", 1: "<"}[unpack("B")[0]]
        dim_code, geom_type = divmod(unpack(f"{byte_order}I")[0], 1000)
        point_fmt = byte_order + ("dd", "ddd", "ddd", "dddd")[dim_code]

        def read_list(read_item):
            return [read_item() for _ in range(unpack(f"{byte_order}I")[0])]

        def read_ring():
            return read_list(lambda: unpack(point_fmt)[:2])

        if POLYGON < geom_type <= COLLECTION:
            return geom_type, [
                member for _, shape in read_list(read_geometry) for member in shape
            ]
        readers = {
            POINT: lambda: [[unpack(point_fmt)[:2]]],
            LINE: lambda: [read_ring()],
            POLYGON: lambda: read_list(read_ring),
        }
        return geom_type, [readers[geom_type]()]

    try:
        parsed = read_geometry()
    except (struct.error, LookupError):
        return None, None
    return (None, None) if stream.read() else parsed


def encode_shp(shape_type, records):
    """Encode a .shp file. Each record is a list of parts, or None for a null shape."""
    body = b""
    for record_number, parts in enumerate(records, 1):
        content = struct.pack("<i", 0)
        if parts is not None:
            *offsets, num_points = itertools.accumulate(map(len, parts), initial=0)
            coords = [value for part in parts for point in part for value in point]
            content = struct.pack(
                f"<i32xii{len(parts)}i{2 * num_points}d",
                shape_type,
                len(parts),
                num_points,
                *offsets,
                *coords,
            )
        body += struct.pack(">ii", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, shape_type)
        + body
    )


def encode_dbf(names, records, width=24, field_types=None):
    """Encode a .dbf file. Fields are text unless ``field_types`` maps their name to ``(type code, decimals)``."""
    field_specs = ((name, *(field_types or {}).get(name, ("C", 0))) for name in names)
    header = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(names), 1 + width * len(names)
    )
    fields = b"".join(
        struct.pack("<11sc4xBB14x", n.encode(), code.encode(), width, d)
        for n, code, d in field_specs
    )
    rows = b"".join(
        b" " + b"".join(value.encode().ljust(width) for value in record)
        for record in records
    )
    return header + fields + b"\r" + rows + b"\x1a"


def encode_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def encode_netcdf(variables, attributes):
    """Encode a classic NetCDF file. Each variable is ``name: (dimension names, big-endian array, attributes)``."""
    type_codes = {"i2": 3, "i4": 4, "f4": 5, "f8": 6}

    def pack_int(value):
        return struct.pack(">i", value)

    def pad(content):
        return content + bytes(-len(content) % 4)

    def pack_string(value):
        return pack_int(len(value.encode())) + pad(value.encode())

    def pack_list(tag, items):
        return pack_int(tag if items else 0) + pack_int(len(items)) + b"".join(items)

    def pack_attribute(name, value):
        if isinstance(value, str):
            return pack_string(name) + pack_int(2) + pack_string(value)
        return (
            pack_string(name)
            + pack_int(type_codes[value.dtype.str[1:]])
            + pack_int(value.size)
            + pad(value.tobytes())
        )

    def pack_header(data_offset):
        var_entries = []
        for name, (dims, values, var_attributes) in variables.items():
            size = len(pad(values.tobytes()))
            dim_ids = b"".join(pack_int(list(dim_lengths).index(dim)) for dim in dims)
            attr_list = pack_list(
                12, [pack_attribute(*item) for item in var_attributes.items()]
            )
            layout = (
                pack_int(type_codes[values.dtype.str[1:]])
                + pack_int(size)
                + pack_int(data_offset)
            )
            var_entries.append(
                pack_string(name) + pack_int(len(dims)) + dim_ids + attr_list + layout
            )
            data_offset += size
        dim_list = pack_list(
            10,
            [
                pack_string(name) + pack_int(length)
                for name, length in dim_lengths.items()
            ],
        )
        attr_list = pack_list(
            12, [pack_attribute(*item) for item in attributes.items()]
        )
        return (
            b"CDF\x01" + pack_int(0) + dim_list + attr_list + pack_list(11, var_entries)
        )

    dim_lengths = {
        dim: length
        for dims, values, _ in variables.values()
        for dim, length in zip(dims, values.shape)
    }
    return pack_header(len(pack_header(0))) + b"".join(
        pad(values.tobytes()) for _, values, _ in variables.values()
    )
