"""Compute the grid cells that lines and polygons cover, with length or area per cell, in Spark SQL.

Two generator expressions split edges at cell boundaries. A polygon's area in a boundary cell is a sum
over its edge segments (Green's theorem), and a running sum along each grid row identifies the interior
cells. Cost scales with the perimeter rather than the bounding box area, and the grid rows of a single
large polygon are distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sedge.functions import geometry
from sedge.functions.columns import double
from sedge.functions.grids import CELL_COLUMNS, SLIVER_THRESHOLD, Grid, SquareGrid


def require_grid_crs(df: DataFrame, grid: Grid) -> None:
    """Raise ``ValueError`` if the SRID in the ``geom`` column's metadata conflicts with the grid's."""
    srid = df.schema["geom"].metadata.get("srid")
    if srid and grid.srid and srid != grid.srid:
        raise ValueError(
            f"the shapes are in EPSG:{srid} but the grid is in EPSG:{grid.srid}"
        )


def _split_edges_into_strips(
    edges: DataFrame, keys: Sequence[str], grid: Grid
) -> DataFrame:
    """Split edges into vertical strips, within which every boundary between grid rows is straight.

    Portions beyond the grid's first or last column are not split further.
    """
    strip_width = double(grid.strip_width)
    min_strip = grid.limits[0] - 1
    max_strip = grid.limits[2] + 1

    def strip_index_sql(x: str) -> str:
        return f"least(greatest(floor({x} / {strip_width}), {min_strip}), {max_strip})"

    def clamp_x_sql(x: str, endpoint_strip: str) -> str:
        return f"if({endpoint_strip} = strip, {x}, (strip + int({endpoint_strip} > strip)) * {strip_width})"

    def interpolate_y_sql(x: str, end: int) -> str:
        return (
            f"if({x} = x{end}, y{end}, y0 + try_divide({x} - x0, x1 - x0) * (y1 - y0))"
        )

    return (
        edges.selectExpr(
            "*",
            f"{strip_index_sql('x0')} AS strip0",
            f"{strip_index_sql('x1')} AS strip1",
        )
        .selectExpr("*", "explode(sequence(strip0, strip1)) AS strip")
        .selectExpr(
            "*",
            f"{clamp_x_sql('x0', 'strip0')} AS xa",
            f"{clamp_x_sql('x1', 'strip1')} AS xb",
        )
        .selectExpr(
            *keys,
            "strip",
            "xa",
            f"{interpolate_y_sql('xa', 0)} AS ya",
            "xb",
            f"{interpolate_y_sql('xb', 1)} AS yb",
        )
    )


def split_edges_by_cell(
    shapes: DataFrame, keys: Sequence[str], grid: Grid
) -> DataFrame:
    """Split the edges of ``geom`` into one row per segment and cell, with endpoints relative to the cell centre.

    ``keys`` are passthrough columns and may include ``ring_no`` and ``edge_no``.
    """
    require_grid_crs(shapes, grid)
    height = double(grid.height)
    base_y = grid.origin - grid.height / 2
    min_row = f"greatest(floor((least(ya, yb) - {double(base_y + grid.zigzag)}) / {height}), {grid.limits[1]})"
    max_row = f"least(floor((greatest(ya, yb) - {double(base_y - grid.zigzag)}) / {height}), {grid.limits[3]})"
    cell_col = "shiftright(strip - cell_row + 1, 1)" if grid.stagger else "strip"

    def row_offset_sql(row: str, end: str) -> str:
        """Return SQL for an endpoint's height above the lower boundary of a grid row."""
        offset = f"y{end} - ({row} * {height} + {double(base_y)})"
        slope = f"(1 - 2 * ((strip - {row}) & 1)) * (1 - 2 * (x{end} / {double(grid.strip_width)} - strip))"
        return f"{offset} + {double(grid.zigzag)} * {slope}" if grid.zigzag else offset

    def clip_fraction_sql(end: str, default: int) -> str:
        """Return SQL for an endpoint's fractional position along the strip segment after clipping to the cell."""
        return f"""CASE WHEN floor_{end} < 0 THEN try_divide(floor_a, floor_a - floor_b)
                        WHEN roof_{end} >= 0 THEN try_divide(roof_a, roof_a - roof_b) ELSE {default} END"""

    return (
        _split_edges_into_strips(geometry.explode_edges(shapes), keys, grid)
        .selectExpr("*", f"{min_row} AS row0", f"{max_row} AS row1")
        .selectExpr(
            "*", "explode(if(row0 <= row1, sequence(row0, row1), NULL)) AS cell_row"
        )
        .selectExpr(
            "*",
            f"{cell_col} AS cell_col",
            *(f"{row_offset_sql('cell_row', end)} AS floor_{end}" for end in "ab"),
            *(f"{row_offset_sql('(cell_row + 1)', end)} AS roof_{end}" for end in "ab"),
        )
        .where("(floor_a >= 0 OR floor_b >= 0) AND (roof_a < 0 OR roof_b < 0)")
        .selectExpr(
            "*",
            f"{clip_fraction_sql('a', 0)} AS share0",
            f"{clip_fraction_sql('b', 1)} AS share1",
            f"(cell_col + cell_row * {double(grid.stagger)}) * {double(grid.width)} + {double(grid.origin)} AS cx",
            f"cell_row * {height} + {double(grid.origin)} AS cy",
        )
        .selectExpr(
            *keys,
            *CELL_COLUMNS,
            *(
                f"{axis}a - c{axis} + share{end} * ({axis}b - {axis}a) AS {axis}{end}"
                for end in (0, 1)
                for axis in "xy"
            ),
        )
    )


def line_cells(lines: DataFrame, keys: Sequence[str], grid: Grid) -> DataFrame:
    """Return ``keys``, the cell and ``length_m`` for each cell a line intersects, excluding slivers."""
    return (
        split_edges_by_cell(lines, keys, grid)
        .where(F.col("cell_col").between(grid.limits[0], grid.limits[2]))
        .groupBy(*keys, *CELL_COLUMNS)
        .agg(F.sum(geometry.edge_length()).alias("length_m"))
        .where(F.col("length_m") > SLIVER_THRESHOLD)
    )


def _border_cells(polygons: DataFrame, keys: Sequence[str], grid: Grid) -> DataFrame:
    """Return one row per boundary cell, with its ``area`` and details of the next one in the same grid row.

    ``rise`` is the boundary's signed vertical change in a cell, as a fraction of the row height. Its running
    sum from the left is the negated fraction of a cell's side that lies inside the polygon. The covered area
    is that fraction at the left side times the cell area, plus the ``gain`` from the segments in the cell.
    """
    cell_area = double(grid.cell_area)
    half_area = double(grid.cell_area / 2)
    max_height = double(grid.height + 2 * grid.zigzag)
    taper = double(8 * grid.zigzag / grid.width)
    relative_heights = [
        f"y{end} / ({max_height} - {taper} * abs(x{end}))" for end in (0, 1)
    ]
    areas_right = [
        f"({half_area} - x{end} * ({max_height} - {taper} * abs(x{end}) / 2))"
        for end in (0, 1)
    ]
    area_delta = f"{areas_right[0]} * {relative_heights[0]} - {areas_right[1]} * {relative_heights[1]} - (x1 - x0) * (y0 + y1) / 2"
    row_window = Window.partitionBy(*keys, "cell_row").orderBy("cell_col")
    return (
        split_edges_by_cell(polygons, keys, grid)
        .groupBy(*keys, *CELL_COLUMNS)
        .agg(
            F.expr(f"sum({area_delta}) AS gain"),
            F.expr(f"sum({relative_heights[1]} - {relative_heights[0]}) AS rise"),
        )
        .select(
            "*",
            F.sum("rise")
            .over(row_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("risen"),
            F.lead("cell_col").over(row_window).alias("next_col"),
            F.lead("gain").over(row_window).alias("next_gain"),
        )
        .selectExpr(
            *keys,
            *CELL_COLUMNS,
            "risen IS NULL AS is_first",
            f"least(gain - coalesce(risen, 0) * {cell_area}, {cell_area}) AS area",
            "next_col IS NOT NULL AND coalesce(risen, 0) + rise < -0.5D AS filled_to_next",
            "next_col",
            f"next_gain - (coalesce(risen, 0) + rise) * {cell_area} AS next_area",
        )
    )


def polygon_runs(polygons: DataFrame, keys: Sequence[str], grid: Grid) -> DataFrame:
    """Return all chips run-length encoded as ``first_col`` to ``last_col`` ranges within a ``cell_row``.

    Every cell in a run is fully covered except ``border_col``, which has the given ``area`` if included.
    ``keys`` must uniquely identify each polygon, and ``geom`` must be oriented.
    """
    runs = _border_cells(polygons, keys, grid).selectExpr(
        *keys,
        "cell_row",
        "cell_col AS border_col",
        "area",
        f"greatest(cell_col + int(area <= {double(SLIVER_THRESHOLD)}), {grid.limits[0]}) AS first_col",
        f"least(if(filled_to_next, next_col - 1, cell_col), {grid.limits[2]}) AS last_col",
    )
    return runs.where("first_col <= last_col")


def polygon_cells(polygons: DataFrame, keys: Sequence[str], grid: Grid) -> DataFrame:
    """Return one row per chip with ``keys``, the cell and ``chip_area``, but no geometry.

    ``keys`` must uniquely identify each polygon, and ``geom`` must be oriented.
    """
    return (
        polygon_runs(polygons, keys, grid)
        .selectExpr("*", "explode(sequence(first_col, last_col)) AS cell_col")
        .selectExpr(
            *keys,
            *CELL_COLUMNS,
            f"if(cell_col = border_col, area, {double(grid.cell_area)}) AS chip_area",
        )
    )


def polygon_steps(polygons: DataFrame, keys: Sequence[str], grid: Grid) -> DataFrame:
    """Return chip coverage as start (``step`` 1) and end (``step`` -1) events at column ``at`` of a ``cell_row``.

    This is the most compact encoding, for grids so fine that even the boundary cells are too many to shuffle.
    """
    sliver_threshold = double(SLIVER_THRESHOLD)
    steps = "cell_col, if(is_first, here, 0), cell_col + 1, gap - here, next_col, there - gap"
    return (
        _border_cells(polygons, keys, grid)
        .selectExpr(
            "*",
            f"int(area > {sliver_threshold}) AS here",
            f"int(next_area > {sliver_threshold}) AS there",
        )
        .selectExpr(
            "*", "if(next_col = cell_col + 1, here, int(filled_to_next)) AS gap"
        )
        .selectExpr(*keys, "cell_row", f"stack(3, {steps}) AS (at, step)")
        .where("step != 0")
        .withColumn(
            "at", F.expr(f"least(greatest(at, {grid.limits[0]}), {grid.limits[2] + 1})")
        )
    )


def estimate_chips(
    polygons: DataFrame, keys: Sequence[str], grids: Sequence[SquareGrid]
) -> DataFrame:
    """Return ``area_m2`` and the estimated number of ``chips`` for each polygon and grid cell size ``side``.

    A member's chip count is the number of grid corners inside it (approximated from its area), plus half
    the grid lines its boundary crosses, plus one. Members in the same cell form one chip, so counts are
    capped at the number of cells in the bounding box, first for members that start in the same cell and
    then for the whole polygon. This takes one pass over the edges regardless of grid resolution.
    """

    def estimate_sql(grid: SquareGrid) -> str:
        cell_size = double(grid.width)
        line_counts = [
            f"ceil(greatest({v}0, {v}1) / {cell_size}) - floor(least({v}0, {v}1) / {cell_size}) - 1"
            for v in "xy"
        ]
        crossings = " + ".join(f"sum(greatest({count}, 0))" for count in line_counts)
        bounds = [
            (f"floor(min({v}0) / {cell_size})", f"ceil(max({v}0) / {cell_size})")
            for v in "xy"
        ]
        bbox_cells = " * ".join(f"(double({stop}) - {start})" for start, stop in bounds)
        fill_ratio = f"least(try_divide(sum(swept) / {double(grid.cell_area)} + ({crossings}) / 2 + 1, {bbox_cells}), 1)"
        clamped_bounds = (
            f"double(least(greatest({bound}, {grid.limits[axis]}), {grid.limits[axis + 2] + 1}))"
            for axis in (0, 1)
            for bound in bounds[axis]
        )
        return ", ".join([cell_size, fill_ratio, *clamped_bounds])

    agg_exprs = (
        "sum(area_m2) AS area_m2",
        "least(sum(chips), (max(east) - min(west)) * (max(north) - min(south))) AS chips",
        "max(east) AS east",
        "max(north) AS north",
    )
    estimates = f"stack({len(grids)}, {', '.join(map(estimate_sql, grids))}) AS (side, share, west, east, south, north)"
    members = polygons.selectExpr(
        *keys, "posexplode(geom) AS (member, rings)"
    ).selectExpr("*", "array(rings) AS geom")
    return (
        geometry.explode_edges(members)
        .selectExpr("*", "(x0 - x1) * (y0 + y1) / 2 AS swept")
        .groupBy(*keys, "member")
        .agg(F.sum("swept").alias("area_m2"), F.expr(estimates))
        .selectExpr("*", "share * (east - west) * (north - south) AS chips")
        .groupBy(*keys, "side", "west", "south")
        .agg(*map(F.expr, agg_exprs))
        .groupBy(*keys, "side")
        .agg(*map(F.expr, agg_exprs[:2]))
    )
