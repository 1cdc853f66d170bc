"""Derive the H3 grid's icosahedron and its 122 base cells from a few parameters.

Each face is a plane tangent to the sphere at the face centre. On a face, cell ``i, j`` lies ``i`` steps along
the first axis and ``j`` steps along an axis at 120 degrees to it (Sahr 2011).
"""

import itertools
import math
from functools import cache

import numpy as np
import pyarrow as pa

# Sphere radius in metres, and icosahedron orientation in radians: the longitude and latitude of the centre
# of face 0, and the bearing from there to its northernmost vertex.
RADIUS = 6371007.180918475
_FIRST_LON = 1.248397419617396099
_FIRST_LAT = 0.803582649718989942
_FIRST_BEARING = 5.619958268523939882

# Distance between base cells on a face, and from the face centre to its edges, in sphere radii.
SPACING = (3 - math.sqrt(5)) / 2
# Angular distance from the centre of a face to its vertices.
FACE_ANGULAR_RADIUS = math.atan(2 * SPACING)

# Base cell coordinates on their home face: four interior cells, plus the border cells for each tier of
# five faces from north to south. The first and last faces also own a polar vertex.
_CORNER = (2, 0)
_INNER_CELLS = [(0, 0), (1, 0), (0, 1), (-1, -1)]
_BORDER_CELLS = (
    [(1, 1), (-1, 0)],
    [(0, -1), _CORNER],
    [(1, 1), _CORNER],
    [(-1, 0), (0, -1)],
)
# Multiplying a digit by this, modulo 7, rotates its direction by 60 degrees anticlockwise.
_TURN = 5
# Direction digits around a pentagon, anticlockwise from its home face.
_PENTAGON_DIGITS = (3, 5, 4, 6, 2)


def to_unit_vectors(lon, lat) -> np.ndarray:
    """Convert longitudes and latitudes in radians to 3D unit vectors."""
    return np.stack(
        (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)), axis=-1
    )


def _rotate_basis(
    u: np.ndarray, v: np.ndarray, angle: float
) -> tuple[np.ndarray, np.ndarray]:
    """Rotate two orthogonal vectors in their plane by ``angle``, from ``u`` towards ``v``."""
    return u * math.cos(angle) + v * math.sin(angle), v * math.cos(
        angle
    ) - u * math.sin(angle)


def faces(resolution: int = 0) -> np.ndarray:
    """Return the centre, x axis and y axis of each of the 20 faces. Axes are rotated at odd (Class III) resolutions."""
    centre = to_unit_vectors(_FIRST_LON, _FIRST_LAT)
    east = to_unit_vectors(_FIRST_LON + math.pi / 2, 0.0)
    heading, _ = _rotate_basis(np.cross(centre, east), east, _FIRST_BEARING)
    pole, tangent = _rotate_basis(centre, heading, FACE_ANGULAR_RADIUS)
    second_tier_tilt = FACE_ANGULAR_RADIUS + 2 * math.atan(SPACING)
    axis_rotation = math.atan(math.sqrt(3) / 5) * (resolution % 2)
    face_bases = []
    for tier, tilt in enumerate(
        (
            FACE_ANGULAR_RADIUS,
            second_tier_tilt,
            math.pi - second_tier_tilt,
            math.pi - FACE_ANGULAR_RADIUS,
        )
    ):
        for index_in_tier in range(5):
            radial, _ = _rotate_basis(
                -tangent,
                np.cross(tangent, pole),
                (index_in_tier + tier // 2 / 2) * math.tau / 5,
            )
            centre, southward = _rotate_basis(pole, radial, tilt)
            axis = southward if tier % 2 else -southward
            face_bases.append(
                (centre, *_rotate_basis(axis, np.cross(centre, axis), axis_rotation))
            )
    return np.array(face_bases)


@cache
def base_cells() -> pa.Table:
    """Build a lookup table from each cell ``i, j`` on or beside a ``face`` to its ``base_cell`` and digit rotations.

    ``turns`` holds one multiplier per possible leading non-zero digit, because pentagons lack one direction.
    """
    face_bases = faces()

    def get_cell_centre(face: int, i: int, j: int) -> np.ndarray:
        point = (
            np.array([1, (i - j / 2) * SPACING, j * math.sqrt(3) / 2 * SPACING])
            @ face_bases[face]
        )
        return point / np.linalg.norm(point)

    home_coords = [
        (face, *cell)
        for face in range(20)
        for cell in _INNER_CELLS + _BORDER_CELLS[face // 5]
    ]
    home_coords = sorted(
        [*home_coords, (0, *_CORNER), (19, *_CORNER)],
        key=lambda coord: -get_cell_centre(*coord)[2],
    )
    centres = np.array([get_cell_centre(*coord) for coord in home_coords])
    rows = []
    for face, i, j in itertools.product(range(20), range(-2, 3), range(-2, 3)):
        if max(-2 * i + j, i - 2 * j, i + j) > 3:
            continue
        base_cell = int(np.argmax(centres @ get_cell_centre(face, i, j)))
        face_basis = face_bases[face]
        home_basis = face_bases[home_coords[base_cell][0]]
        if home_coords[base_cell][1:] == _CORNER:
            rotations = _pentagon_rotations(
                _count_rotation_steps(
                    centres[base_cell], home_basis[0], face_basis[0], 5
                ),
                inward=(-2 * i - j) % 7,
            )
        else:
            rotations = [
                pow(
                    _TURN,
                    _count_rotation_steps(
                        centres[base_cell], home_basis[1], face_basis[1], 6
                    ),
                    7,
                )
            ] * 7
        rows.append(
            {"face": face, "i": i, "j": j, "base_cell": base_cell, "turns": rotations}
        )
    return pa.Table.from_pylist(rows)


def _count_rotation_steps(
    axis: np.ndarray, start: np.ndarray, end: np.ndarray, num_steps: int
) -> int:
    """Count the anticlockwise steps about ``axis`` from ``start`` to ``end``, with ``num_steps`` per full rotation."""
    angle = math.atan2(
        np.linalg.det([axis, start, end]), start @ end - (start @ axis) * (end @ axis)
    )
    return round(angle / math.tau * num_steps) % num_steps


def _pentagon_rotations(faces_from_home: int, inward: int) -> list[int]:
    """Return a pentagon's rotation multipliers on one face, indexed by leading digit.

    A face covers the direction ``inward`` from its vertex, and parts of the two adjacent directions.
    """
    rotations = [1] * 7
    for offset in (-1, 0, 1):
        digit = inward * pow(_TURN, offset, 7) % 7
        rotations[digit] = (
            _PENTAGON_DIGITS[(faces_from_home + offset) % 5] * pow(digit, -1, 7) % 7
        )
    return rotations
