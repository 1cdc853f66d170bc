"""Planar grids. The integers ``cell_col`` and ``cell_row`` are the join keys; string cell IDs are derived last.

Square and hexagonal grids both consist of rows of cells separated by vertical sides. The boundary between
two rows is straight for squares and a zigzag for hexagons, so the same operators work for both.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge.functions.columns import double
from sedge.functions.projections import BRITISH_GRID, CONUS_ALBERS

CELL_COLUMNS = ["cell_col", "cell_row"]

# Overlap areas (square metres) and lengths (metres) at or below this threshold are treated as zero.
SLIVER_THRESHOLD = 0.01

_MAX_CELL_INDEX = 2**30


class Grid(ABC):
    """Base class for planar grids. Dimensions are in metres in the CRS identified by ``srid``."""

    srid: int | None = None
    id_column = "cell_id"
    limits = (
        -_MAX_CELL_INDEX,
        -_MAX_CELL_INDEX,
        _MAX_CELL_INDEX,
        _MAX_CELL_INDEX,
    )  # first column, first row, last column, last row

    width: float  # distance between a cell's vertical sides
    height: float  # vertical distance between the centres of adjacent rows
    strip_width: float  # horizontal distance between the vertices of a row boundary
    zigzag: float  # vertical offset of those vertices from the boundary's mean height
    origin: float  # x and y of the centre of cell (0, 0)
    stagger: float  # horizontal offset of each row from the row below, in cells
    reach: float  # extent of a cell from its centre, in ``lattice`` coordinates
    normals: tuple  # one unit normal for each pair of opposite sides

    @property
    def cell_area(self) -> float:
        return self.width * self.height

    def centre(self, col, row) -> tuple:
        """Return the cell centre ``(x, y)`` for indices given as scalars, arrays or columns."""
        return (
            col + row * self.stagger
        ) * self.width + self.origin, row * self.height + self.origin

    def lattice(self, x, y) -> tuple:
        """Convert coordinates to a fractional column and row; the inverse of ``centre``."""
        row = (y - self.origin) / self.height
        return (x - self.origin) / self.width - row * self.stagger, row

    @abstractmethod
    def locate(self, df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Add ``cell_col`` and ``cell_row`` for the cell containing each row's point."""

    def cell_id(self) -> Column:
        """Return the string ID of each row's cell."""
        return F.concat_ws("_", *CELL_COLUMNS).alias(self.id_column)

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``cell_col`` and ``cell_row`` with the cell ID as the first column."""
        return df.select(self.cell_id(), "*").drop(*CELL_COLUMNS)


class SquareGrid(Grid):
    """Square grid with a configurable side length, indexed from the origin."""

    zigzag = stagger = 0.0
    reach = 0.5
    normals = ((1.0, 0.0), (0.0, 1.0))

    def __init__(self, side: float, srid: int | None = None):
        if side <= 0:
            raise ValueError(f"a square needs a positive side, not {side}")
        self.width = self.height = self.strip_width = float(side)
        self.origin, self.srid = side / 2, srid

    def locate(self, df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        side = double(self.width)
        return df.selectExpr(
            "*", f"floor({x} / {side}) AS cell_col", f"floor({y} / {side}) AS cell_row"
        )


class BritishGrid(SquareGrid):
    """The British National Grid, from 100 km squares at resolution 1 to 1 m squares at resolution 6."""

    id_column = "index_id"
    RESOLUTIONS = range(1, 7)
    EXTENT = (700_000, 1_300_000)
    # The 5x5 letter grid that identifies 500 km and 100 km squares, in row-major order from the north-west.
    LETTERS = "ABCDEFGHJKLMNOPQRSTUVWXYZ"

    def __init__(self, resolution: int):
        if resolution not in self.RESOLUTIONS:
            raise ValueError(
                f"the national grid has resolutions 1 to 6, not {resolution}"
            )
        self.resolution = resolution
        self.side = 10 ** (6 - resolution)
        super().__init__(self.side, BRITISH_GRID)
        self.limits = (
            0,
            0,
            self.EXTENT[0] // self.side - 1,
            self.EXTENT[1] // self.side - 1,
        )

    def cell_id(self) -> Column:
        return square_id(str(self.resolution))


def square_id(resolution: str) -> Column:
    """Return the British National Grid reference of each row's cell; ``resolution`` is a SQL literal or column name."""
    digits = f"({resolution} - 1)"
    cells_per_100km = f"bigint(pow(10, {resolution} - 1))"
    east_100km = f"(cell_col div {cells_per_100km})"
    north_100km = f"(cell_row div {cells_per_100km})"
    return F.expr(f"""concat(
            substr('{BritishGrid.LETTERS}', 18 + {east_100km} div 5 - {north_100km} div 5 * 5, 1),
            substr('{BritishGrid.LETTERS}', 21 + {east_100km} % 5 - {north_100km} % 5 * 5, 1),
            lpad(string(cell_col % {cells_per_100km}), {digits}, '0'),
            lpad(string(cell_row % {cells_per_100km}), {digits}, '0'))""").alias(
        BritishGrid.id_column
    )


class HexGrid(Grid):
    """Pointy-top hexagonal grid on an equal-area projection. Cell area shrinks by a factor of 7 per resolution."""

    origin, stagger, reach = 0.0, 0.5, 2 / 3
    normals = ((1.0, 0.0), (0.5, math.sqrt(3) / 2), (-0.5, math.sqrt(3) / 2))
    RESOLUTIONS = range(16)

    def __init__(
        self,
        resolution: int = 7,
        srid: int | None = CONUS_ALBERS,
        edge_at_seven: float = 1409.0,
    ):
        if resolution not in self.RESOLUTIONS:
            raise ValueError(f"hexagons have resolutions 0 to 15, not {resolution}")
        self.edge = edge_at_seven * 7 ** ((7 - resolution) / 2)
        self.srid = srid
        self.width, self.height = self.edge * math.sqrt(3), self.edge * 1.5
        self.strip_width, self.zigzag = self.width / 2, self.edge / 4

    def locate(self, df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Assign each point to the nearest cell centre in the row below or above it, breaking ties down, then left."""
        return (
            df.selectExpr(
                "*",
                f"{x} / {double(self.width)} AS _u",
                f"{y} / {double(self.height)} AS _v",
            )
            .selectExpr(
                "*",
                "floor(_v) AS _row",
                "_u - floor(_v) / 2 AS _col",
                "_v - floor(_v) AS _up",
            )
            .selectExpr(
                "*", "int(2 * abs(_col - ceil(_col - 0.5D)) + 3 * _up > 2) AS _above"
            )
            # Emit both indices from a generator so that downstream joins and filters do not recompute them.
            .selectExpr(
                "*",
                "stack(1, ceil(_col - 0.5D * (1 + _above)), _row + _above) AS (cell_col, cell_row)",
            )
            .drop("_u", "_v", "_row", "_col", "_up", "_above")
        )

    def outline(self) -> Column:
        """Return each row's cell as an oriented polygon."""
        x, y = self.centre(*map(F.col, CELL_COLUMNS))
        angles = [math.radians(30 + 60 * (vertex % 6)) for vertex in range(7)]
        xs = F.array(*(x + self.edge * math.cos(angle) for angle in angles))
        ys = F.array(*(y + self.edge * math.sin(angle) for angle in angles))
        return F.array(F.array(F.struct(xs.alias("x"), ys.alias("y"))))

    @staticmethod
    def disk(radius: int) -> list[tuple[int, int, int]]:
        """Return ``(column offset, row offset, grid distance)`` for every cell within ``radius`` steps."""
        offset_range = range(-radius, radius + 1)
        offsets = [
            (dq, dr, max(abs(dq), abs(dr), abs(dq + dr)))
            for dq in offset_range
            for dr in offset_range
        ]
        return [offset for offset in offsets if offset[2] <= radius]

    def around(self, df: DataFrame, radius: int) -> DataFrame:
        """Explode each row to every cell within ``radius`` steps, adding the grid distance as ``steps``."""
        offsets_expr = ", ".join(
            f"struct({dq}, {dr}, {distance})" for dq, dr, distance in self.disk(radius)
        )
        return (
            df.selectExpr("*", f"inline(array({offsets_expr})) AS (_dq, _dr, steps)")
            .withColumns(
                {
                    "cell_col": F.expr("cell_col + _dq"),
                    "cell_row": F.expr("cell_row + _dr"),
                }
            )
            .drop("_dq", "_dr")
        )


def zero_if_sliver(measure_expr: str) -> Column:
    """Evaluate a SQL area or length expression, replacing nulls and values up to ``SLIVER_THRESHOLD`` with 0."""
    return F.expr(
        f"if({measure_expr} > {double(SLIVER_THRESHOLD)}, {measure_expr}, 0D)"
    )
