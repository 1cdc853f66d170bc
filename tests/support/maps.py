"""Reference implementations of map projections and spatial grids, following their textbook definitions."""

import itertools
import math

from tests.support import planar

SLIVER_THRESHOLD = 0.01
HEX_EDGE_LENGTH = 1409.0
HEX_WIDTH = HEX_EDGE_LENGTH * math.sqrt(3)
HEX_AREA = HEX_WIDTH * HEX_EDGE_LENGTH * 1.5
HEX_NEIGHBOUR_OFFSETS = [(1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]

_SEMI_MAJOR_AXIS = 6378137.0
_ECCENTRICITY = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)


def _q(lat):
    s = math.sin(math.radians(lat))
    return (1 - _ECCENTRICITY**2) * (
        s / (1 - (_ECCENTRICITY * s) ** 2)
        - math.log((1 - _ECCENTRICITY * s) / (1 + _ECCENTRICITY * s))
        / (2 * _ECCENTRICITY)
    )


def _m(lat):
    return math.cos(math.radians(lat)) / math.sqrt(
        1 - (_ECCENTRICITY * math.sin(math.radians(lat))) ** 2
    )


_N = (_m(29.5) ** 2 - _m(45.5) ** 2) / (_q(45.5) - _q(29.5))


def _rho(lat):
    return _SEMI_MAJOR_AXIS * math.sqrt(_m(29.5) ** 2 + _N * (_q(29.5) - _q(lat))) / _N


_RHO_0 = _rho(23)


def albers(lon, lat):
    angle = _N * math.radians(lon + 96)
    radius = _rho(lat)
    return radius * math.sin(angle), _RHO_0 - radius * math.cos(angle)


def from_albers(x, y):
    lat = 40.0
    for _ in range(12):
        lat += (_rho(lat) - math.hypot(x, _RHO_0 - y)) / 111_500
    return math.degrees(math.atan2(x, _RHO_0 - y) / _N) - 96, lat


def mercator(lon, lat):
    return _SEMI_MAJOR_AXIS * math.radians(lon), _SEMI_MAJOR_AXIS * math.log(
        math.tan(math.pi / 4 + math.radians(lat) / 2)
    )


def from_mercator(x, y):
    return math.degrees(x / _SEMI_MAJOR_AXIS), math.degrees(
        2 * math.atan(math.exp(y / _SEMI_MAJOR_AXIS)) - math.pi / 2
    )


TO_ALBERS = {
    5070: lambda x, y: (x, y),
    4326: albers,
    3857: lambda x, y: albers(*from_mercator(x, y)),
}


def format_hex_id(cell):
    return f"{cell[0]}_{cell[1]}"


def parse_hex_id(hex_id):
    return tuple(map(int, hex_id.split("_")))


def hex_centre(cell):
    return HEX_WIDTH * (cell[0] + cell[1] / 2), HEX_EDGE_LENGTH * 1.5 * cell[1]


def hex_vertices(cell):
    x, y = hex_centre(cell)
    angles = [math.radians(30 + 60 * (i % 6)) for i in range(7)]
    return [
        (x + HEX_EDGE_LENGTH * math.cos(angle), y + HEX_EDGE_LENGTH * math.sin(angle))
        for angle in angles
    ]


def hex_neighbours(cell):
    return [(cell[0] + dq, cell[1] + dr) for dq, dr in HEX_NEIGHBOUR_OFFSETS]


def iter_hexes_near_bbox(west, south, east, north):
    for r in range(
        math.floor(south / HEX_EDGE_LENGTH / 1.5),
        math.ceil(north / HEX_EDGE_LENGTH / 1.5) + 1,
    ):
        for q in range(
            math.floor(west / HEX_WIDTH - r / 2),
            math.ceil(east / HEX_WIDTH - r / 2) + 1,
        ):
            yield q, r


def point_to_hex(x, y):
    return min(
        iter_hexes_near_bbox(x, y, x, y),
        key=lambda cell: (math.dist((x, y), hex_centre(cell)), cell[::-1]),
    )


def hex_chips(polygon):
    """Clip a polygon to the hex grid and return the chips by cell, excluding slivers."""
    chips = {}
    for cell in iter_hexes_near_bbox(*planar.bounding_box(polygon)):
        (x, y), chip = hex_centre(cell), polygon
        for side in range(6):
            nx = math.cos(side * math.pi / 3)
            ny = math.sin(side * math.pi / 3)
            chip = planar.clip_to_half_plane(
                chip, nx, ny, nx * x + ny * y + HEX_WIDTH / 2
            )
        if planar.area(chip) > SLIVER_THRESHOLD:
            chips[cell] = chip
    return chips


def line_length_by_hex(line):
    """Return the length of a line within each hex cell, excluding slivers."""
    lengths = {}
    for edge in planar.edges(line):
        hex_edges = planar.edges(
            [
                [hex_vertices(cell)]
                for cell in iter_hexes_near_bbox(*planar.bounding_box([[edge]]))
            ]
        )
        for a, b in planar.split_edges([edge], hex_edges):
            cell = point_to_hex(*planar.between(a, b, 0.5))
            lengths[cell] = lengths.get(cell, 0) + math.dist(a, b)
    return {
        cell: length_m
        for cell, length_m in lengths.items()
        if length_m > SLIVER_THRESHOLD
    }


def _clip_to_strips(polygon, axis, side, extent):
    coords = [point[axis] for point in planar.points(polygon)] or [0]
    nx, ny = (0, 1) if axis else (1, 0)
    for index in range(
        max(math.floor(min(coords) / side), 0),
        min(math.ceil(max(coords) / side), extent // side),
    ):
        yield index, planar.clip_to_half_plane(
            planar.clip_to_half_plane(polygon, nx, ny, (index + 1) * side),
            -nx,
            -ny,
            -index * side,
        )


def clip_to_grid_squares(polygon, side):
    """Clip a polygon to the British National Grid and return the chips by square, excluding slivers."""
    return {
        (col, row): chip
        for col, strip in _clip_to_strips(polygon, 0, side, 700_000)
        for row, chip in _clip_to_strips(strip, 1, side, 1_300_000)
        if planar.area(chip) > SLIVER_THRESHOLD
    }


def square_name(square, side=100):
    """Return the British National Grid reference for a ``(column, row)`` square."""
    letters = [list(row) for row in ("VWXYZ", "QRSTU", "LMNOP", "FGHJK", "ABCDE")]
    easting, northing = (index * side for index in square)
    letter_500km = letters[northing // 500_000 + 1][easting // 500_000 + 2]
    letter_100km = letters[northing // 100_000 % 5][easting // 100_000 % 5]
    digits = 6 - len(str(side))
    return (
        letter_500km
        + letter_100km
        + f"{easting % 100_000:05d}"[:digits]
        + f"{northing % 100_000:05d}"[:digits]
    )


def get_child_squares(square):
    return itertools.product(*(range(10 * index, 10 * index + 10) for index in square))


def zero_if_sliver(measure):
    return measure if measure > SLIVER_THRESHOLD else 0.0
