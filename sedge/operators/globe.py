"""Index points and polygons on H3, the global hierarchical hexagonal grid used by many external datasets.

Cells are regular hexagons in the planar projection of each icosahedron face, so the planar operators
apply. The 64-bit ``cell`` index is then encoded with integer arithmetic, all in Spark SQL.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge.functions import icosahedron
from sedge.functions.columns import double, evaluate_once, prefix_columns
from sedge.functions.geometry import GEOMETRY
from sedge.functions.grids import CELL_COLUMNS, HexGrid
from sedge.functions.icosahedron import (
    RADIUS,
    FACE_ANGULAR_RADIUS,
    SPACING,
    to_unit_vectors,
)
from sedge.functions.projections import LON_LAT
from sedge.kernels import clip, ragged
from sedge.kernels.shapes import Shapes
from sedge.operators import cover

# H3 index bit layout: the cell mode, the resolution, the base cell, and three bits for each of 15 digits.
_CELL_MARK = 1 << 59
_RESOLUTION_SHIFT = 52
_BASE_SHIFT = 45
_FINEST = 15

# Geometries spanning more than this angle, in radians, may approach the projection horizon of a face they intersect.
_WIDE_SPAN_THRESHOLD = 0.25

# SQL for the parent coordinates and child digit of cell (i, j), at even and odd resolutions respectively.
_PARENT_CELL_EXPRS = (
    ("(2 * _i + _j) / 7", "(3 * _j - _i) / 7", "pmod(4 * _i + 2 * _j, 7)"),
    (
        "(3 * _i - _j) / 7",
        "(_i + 2 * _j) / 7",
        "get(array(0, 4, 2, 6, 1, 5, 3), int(pmod(_i + 2 * _j, 7)))",
    ),
)


def _digit_shift(resolution: int) -> int:
    return 3 * (_FINEST - resolution)


def _index_template(resolution: int) -> int:
    """Return the index bits common to all cells of a resolution, with unused digits set to all ones."""
    return (
        _CELL_MARK
        | resolution << _RESOLUTION_SHIFT
        | (1 << _digit_shift(resolution)) - 1
    )


def parent(cell: str, resolution: int) -> Column:
    """Return the parent cell at a coarser ``resolution``."""
    return F.expr(
        f"({cell} & ~{15 << _RESOLUTION_SHIFT}L) | {_index_template(resolution)}L"
    )


def cell_name(cell: Column | str = "cell") -> Column:
    """Format a cell index as the standard H3 hexadecimal string, such as ``872a1072bffffff``."""
    return F.lower(F.hex(cell))


class GlobalGrid:
    """The H3 grid at one resolution, from 0 to 15. A resolution 7 cell covers about 5 square kilometres."""

    srid = LON_LAT

    def __init__(self, resolution: int = 7):
        self.plane = HexGrid(
            resolution, srid=None, edge_at_seven=RADIUS * SPACING / math.sqrt(3 * 7**7)
        )
        self.resolution = resolution
        self.faces = icosahedron.faces(resolution)

    def locate(
        self, points: DataFrame, lon: str = "lon", lat: str = "lat"
    ) -> DataFrame:
        """Add the index of the ``cell`` containing each point."""

        def dot_product_sql(coefficients) -> str:
            return " + ".join(
                f"{coefficient} * _{axis}"
                for coefficient, axis in zip(coefficients, "xyz")
            )

        def projection_sql(axis: int) -> str:
            coefficients = (
                f"get(array({', '.join(map(double, values))}), _face)"
                for values in self.faces[:, axis].T
            )
            return f"({dot_product_sql(coefficients)}) * {double(RADIUS)} / _height"

        lon, lat = f"radians({lon})", f"radians({lat})"
        unit_vector = f"stack(1, cos({lat}) * cos({lon}), cos({lat}) * sin({lon}), sin({lat})) AS (_x, _y, _z)"
        dot_products = ", ".join(
            dot_product_sql(map(double, centre)) for centre in self.faces[:, 0]
        )
        nearest_face = "stack(1, int(array_position(_heights, array_max(_heights))) - 1, array_max(_heights))"
        projected = (
            points.selectExpr("*", unit_vector)
            .selectExpr("*", f"array({dot_products}) AS _heights")
            .selectExpr("* EXCEPT (_heights)", f"{nearest_face} AS (_face, _height)")
            .selectExpr(
                "* EXCEPT (_x, _y, _z, _height)",
                f"{projection_sql(1)} AS _east",
                f"{projection_sql(2)} AS _north",
            )
        )
        return self._indexed(
            self.plane.locate(projected, "_east", "_north").drop("_east", "_north")
        )

    def polygon_cells(self, polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys``, ``cell`` and ``chip_area`` for every cell that an oriented polygon in degrees overlaps.

        Edges follow great circles and may cross the antimeridian; a ring's interior is the side that fits
        within a hemisphere. Areas are in square metres on the grid's sphere, using the scale at the cell centre.
        """
        cover.require_grid_crs(polygons, self)
        chips = cover.polygon_cells(
            self._on_faces(polygons, keys), [*keys, "_face"], self.plane
        )
        scale = (
            1 + (F.hypot(*self.plane.centre(*map(F.col, CELL_COLUMNS))) / RADIUS) ** 2
        ) ** -1.5
        chips = self._indexed(chips.withColumn("chip_area", F.col("chip_area") * scale))
        # A cell that straddles a face boundary has a partial area from each face.
        return chips.groupBy(*keys, "cell").agg(F.sum("chip_area").alias("chip_area"))

    def _on_faces(self, polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Project and clip ``geom`` to each face, with coordinates in metres in that face's plane."""
        faces = self.faces
        first_corner_angle = math.atan2(*(faces[0, [2, 1]] @ icosahedron.faces()[0, 1]))
        inward_normals = [
            (math.cos(angle), math.sin(angle))
            for angle in first_corner_angle + np.arange(3) * math.tau / 3
        ]

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for face, row_indices, projected in _project_to_nearby_faces(
                    Shapes.from_arrow(batch["geom"]), faces, inward_normals
                ):
                    geom = clip.clip_to_half_planes(
                        projected, inward_normals, -RADIUS * SPACING
                    ).to_arrow()
                    key_columns = {key: batch[key].take(row_indices) for key in keys}
                    yield pa.record_batch(
                        key_columns
                        | {"_face": np.full(len(row_indices), face), "geom": geom}
                    )

        schema = (
            f"{polygons.select(*keys).schema.toDDL()}, _face bigint, geom {GEOMETRY}"
        )
        return polygons.select(*keys, "geom").mapInArrow(project_batches, schema)

    def _indexed(self, cells: DataFrame) -> DataFrame:
        """Replace the face and planar cell coordinates with the ``cell`` index, traversing parents to the base cell."""
        levels = range(1, self.resolution + 1)
        digits = [f"_digit{level}" for level in levels]
        cells = cells.selectExpr(
            "* EXCEPT (cell_col, cell_row)",
            "cell_col + cell_row AS _i",
            "cell_row AS _j",
        )
        for level in reversed(levels):
            i, j, digit = _PARENT_CELL_EXPRS[level % 2]
            parent_exprs = (
                f"bigint(rint({i})) AS _i",
                f"bigint(rint({j})) AS _j",
                f"int({digit}) AS _digit{level}",
            )
            cells = cells.selectExpr("* EXCEPT (_i, _j)", *parent_exprs)

        # The lookup table always has 320 rows, so it is safe to broadcast.
        base_cells = prefix_columns(
            cells.sparkSession.createDataFrame(icosahedron.base_cells()), "_"
        )
        first_digit = ", ".join([*(f"nullif({digit}, 0)" for digit in digits), "0"])
        bit_fields = [
            f"{_index_template(self.resolution)}L",
            f"shiftleft(_base_cell, {_BASE_SHIFT})",
        ]
        bit_fields += [
            f"shiftleft(_digit{level} * _turn % 7, {_digit_shift(level)})"
            for level in levels
        ]
        return (
            cells.join(F.broadcast(base_cells), ["_face", "_i", "_j"], "left")
            .selectExpr("*", f"get(_turns, coalesce({first_digit})) AS _turn")
            .withColumn("cell", evaluate_once(F.expr(" | ".join(bit_fields))))
            .drop(*base_cells.columns, *digits, "_turn")
        )


def _project_to_nearby_faces(
    shapes: Shapes, faces: np.ndarray, inward_normals: list[tuple]
) -> Iterator[tuple[int, np.ndarray, Shapes]]:
    """Yield the face index, row indices and projected geometries for the shapes that may intersect each face."""
    counts = shapes.point_counts()
    points = to_unit_vectors(np.radians(shapes.x), np.radians(shapes.y))
    non_empty = np.flatnonzero(counts)
    starts = ragged.offsets(counts[counts > 0])[:-1]
    cosines = np.einsum(
        "ij,ij->i", points, np.repeat(points[starts], counts[non_empty], axis=0)
    )
    spans = np.arccos(np.clip(np.minimum.reduceat(cosines, starts), -1, 1))
    for face, basis in enumerate(faces):
        is_near = points[starts] @ basis[0] >= np.cos(
            np.minimum(FACE_ANGULAR_RADIUS + spans + 1e-6, math.pi)
        )
        for is_wide in (False, True):
            row_indices = non_empty[
                is_near & ((spans > _WIDE_SPAN_THRESHOLD) == is_wide)
            ]
            if len(row_indices):
                candidates = shapes.take(row_indices)
                local_coords = (
                    points[
                        ragged.concat_ranges(
                            ragged.offsets(counts)[row_indices], counts[row_indices]
                        )
                    ]
                    @ basis.T
                )
                if is_wide:
                    rings = [
                        _clip_ring_to_face(ring, inward_normals)
                        for ring in np.split(
                            local_coords, np.cumsum(candidates.points)[:-1]
                        )
                    ]
                    candidates, local_coords = candidates._replace(
                        points=np.array(list(map(len, rings)))
                    ), np.vstack(rings)
                height, x, y = local_coords.T
                yield face, row_indices, candidates._replace(
                    x=RADIUS * x / height, y=RADIUS * y / height
                )


def _clip_ring_to_face(ring: np.ndarray, inward_normals: list[tuple]) -> np.ndarray:
    """Clip a closed ring of direction vectors, in face-local coordinates, to a triangle twice the face's size.

    A face's projection is only valid up to its horizon, so wide geometries are clipped on the sphere, against
    planes through the sphere's centre.
    """
    for normal_x, normal_y in inward_normals:
        signed_distance = ring @ (2 * SPACING, normal_x, normal_y)
        inside = signed_distance >= 0
        crosses = inside[:-1] != inside[1:]
        fraction = signed_distance[:-1] / np.where(
            crosses, signed_distance[:-1] - signed_distance[1:], 1
        )
        intersections = ring[:-1] + fraction[:, None] * np.diff(ring, axis=0)
        ring = np.stack([ring[:-1], intersections], axis=1)[
            np.column_stack([inside[:-1], crosses])
        ]
        ring = np.vstack([ring, ring[:1]])
    return ring
