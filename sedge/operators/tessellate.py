"""Tessellate polygons into chips with geometry. Use the cheaper ``cover`` if only cells and areas are needed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.functions.columns import double
from sedge.functions.geometry import BBOX_COLUMNS, EDGES, GEOMETRY, bounds
from sedge.functions.grids import CELL_COLUMNS, SLIVER_THRESHOLD, Grid
from sedge.kernels import clip
from sedge.kernels.shapes import Shapes
from sedge.operators.cover import require_grid_crs
from sedge.operators.features import union_by_name
from sedge.operators.partitioning import repartition_evenly, get_partition_count

_WINDOW_COLUMNS = [*CELL_COLUMNS, "last_col", "last_row"]
BLOCK_CELLS = 32
# Polygons spanning at most this many cells produce too few chips to justify a shuffle.
_SMALL_POLYGON_CELLS = 2


def _clip_to_windows(
    polygons: DataFrame,
    grid: Grid,
    span: int,
    margin: float = 0.0,
    as_edges: bool = False,
) -> DataFrame:
    """Clip ``geom`` to windows of at most ``span`` cells per side, within the row's existing window, if any."""
    require_grid_crs(polygons, grid)
    passthrough_schema = polygons.drop("geom", "chip_area", *_WINDOW_COLUMNS).schema
    passthrough_columns = passthrough_schema.names
    has_window = "last_col" in polygons.columns
    output_column, output_type, encode = (
        ("edges", EDGES, Shapes.edge_lists)
        if as_edges
        else ("geom", GEOMETRY, Shapes.to_arrow)
    )

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = Shapes.from_arrow(batch["geom"])
            if has_window:
                windows = np.column_stack(
                    [batch[name].to_numpy() for name in _WINDOW_COLUMNS]
                )
            else:
                windows = clip.get_cell_windows(shapes, grid, margin)
            for source_indices, window, area, clipped in clip.clip_to_windows(
                shapes, windows, grid, span, margin
            ):
                arrays = [
                    *(batch[name].take(source_indices) for name in passthrough_columns),
                    *window.T,
                    area,
                    encode(clipped),
                ]
                yield pa.RecordBatch.from_arrays(
                    arrays,
                    [
                        *passthrough_columns,
                        *_WINDOW_COLUMNS,
                        "chip_area",
                        output_column,
                    ],
                )

    added_fields = [
        *(f"{name} bigint" for name in _WINDOW_COLUMNS),
        "chip_area double",
        f"{output_column} {output_type}",
    ]
    return polygons.mapInArrow(
        clip_batches,
        ", ".join(filter(None, [passthrough_schema.toDDL(), *added_fields])),
    )


def clip_to_cells(
    polygons: DataFrame, grid: Grid, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Replace the oriented ``geom`` with its intersection with each cell, including slivers, and add ``chip_area``.

    Polygons are first clipped to blocks of ``block_cells`` cells per side and repartitioned, so a polygon
    covering millions of cells is distributed across many tasks.
    """
    return _clip_to_windows(
        repartition_evenly(_clip_to_windows(polygons, grid, block_cells)), grid, 1
    ).drop("last_col", "last_row")


def clip_to_selected_cells(
    polygons: DataFrame, selected_cells: DataFrame, key: str, grid: Grid
) -> DataFrame:
    """Add ``geom`` to ``selected_cells`` by clipping polygon ``key`` to each row's cell. Other cells are skipped."""
    blocks = _clip_to_windows(polygons.select(key, "geom"), grid, BLOCK_CELLS)
    for first, last in zip(CELL_COLUMNS, _WINDOW_COLUMNS[2:]):
        bin_expr = f"explode(sequence(floor({first} / {BLOCK_CELLS}), floor({last} / {BLOCK_CELLS}))) AS sheet_{first}"
        blocks = blocks.selectExpr("*", bin_expr).withColumnRenamed(
            first, f"first_{first}"
        )
        selected_cells = selected_cells.withColumn(
            f"sheet_{first}", F.floor(F.col(first) / BLOCK_CELLS)
        )
    # Join on spatial bins (sheet_*) so a block only matches cells in the few bins it overlaps, whatever the polygon size.
    join_keys = [key, *(f"sheet_{name}" for name in CELL_COLUMNS)]
    num_partitions = get_partition_count(polygons.sparkSession)
    windows = (
        selected_cells.repartition(num_partitions, *join_keys)
        .join(blocks.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .where(
            "cell_col BETWEEN first_cell_col AND last_col AND cell_row BETWEEN first_cell_row AND last_row"
        )
        .selectExpr(
            *selected_cells.drop(*join_keys[1:]).columns,
            "cell_col AS last_col",
            "cell_row AS last_row",
            "geom",
        )
    )
    return _clip_to_windows(windows, grid, 1).drop("last_col", "last_row", "chip_area")


def clip_to_cell_edges(
    polygons: DataFrame, grid: Grid, margin: float = 0.0, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Replace the oriented ``geom`` with the ``edges`` of its intersection with each cell, padded by ``margin``.

    Small polygons are clipped without a shuffle; only large ones are split into blocks and repartitioned.
    This scans ``polygons`` several times, so it should be materialised first.
    """
    with_bounds = polygons.select("*", *bounds())
    is_small = (
        F.expr("greatest(xmax - xmin, ymax - ymin)") + 2 * margin
        <= _SMALL_POLYGON_CELLS * grid.width
    )
    # Edge lists are larger than rings, so split each partition across two tasks by grid column parity.
    parity = F.pmod(F.floor(F.col("xmin") / grid.width), 2)
    small_by_parity = [
        with_bounds.where((parity == remainder) & is_small).drop(*BBOX_COLUMNS)
        for remainder in (0, 1)
    ]
    blocks = repartition_evenly(
        _clip_to_windows(
            with_bounds.where(~is_small).drop(*BBOX_COLUMNS), grid, block_cells, margin
        )
    )
    edge_dfs = (
        _clip_to_windows(df, grid, 1, margin, as_edges=True)
        for df in (*small_by_parity, blocks)
    )
    return union_by_name(edge_dfs).drop("last_col", "last_row", "chip_area")


def generate_chips(
    polygons: DataFrame, grid: Grid, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return the chips from ``clip_to_cells``, excluding slivers. ``is_core`` flags chips that fill their cell."""
    return (
        clip_to_cells(polygons, grid, block_cells=block_cells)
        .where(F.col("chip_area") > SLIVER_THRESHOLD)
        .selectExpr(
            "*",
            f"{double(grid.cell_area)} - chip_area <= {double(SLIVER_THRESHOLD)} AS is_core",
        )
    )
