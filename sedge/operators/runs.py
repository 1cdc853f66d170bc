"""Coverage of fine square grids, run-length encoded along each row to avoid materialising every cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sedge.functions.grids import CELL_COLUMNS
from sedge.operators import ordered
from sedge.operators.features import union_by_name
from sedge.storage import checkpoint


def _split_runs_by_block(runs: DataFrame, width: int) -> DataFrame:
    """Split runs at every multiple of ``width``; ``start`` and ``stop`` are offsets from the block's first column."""
    blocks_sql = (
        f"explode(sequence(first_col div {width}, last_col div {width})) AS block"
    )
    return runs.selectExpr("*", blocks_sql).selectExpr(
        "* EXCEPT (first_col, last_col)",
        f"greatest(first_col - block * {width}, 0) AS start",
        f"least(last_col + 1 - block * {width}, {width}) AS stop",
    )


def overlay_steps(
    steps: DataFrame, layer_column: str, layers: Sequence[str], factor: int
) -> DataFrame:
    """Return runs of ``n_squares`` cells with the same layer coverage, keyed by a grid ``factor`` times coarser.

    ``layer_column`` identifies the layer of each step. The result has a column for each of ``layers`` counting
    its polygons that cover the run. A grid row never has more runs than cells, regardless of the polygon count.
    """
    layer_deltas = {
        layer: F.when(F.col(layer_column) == layer, F.col("step")).otherwise(0)
        for layer in layers
    }
    runs = (
        ordered.events_to_intervals(
            steps.withColumns(layer_deltas), ["cell_row"], "at", layers
        )
        .where(" OR ".join(f"{layer} > 0" for layer in layers))
        .selectExpr("cell_row", "at AS first_col", "until - 1 AS last_col", *layers)
    )
    return _split_runs_by_block(runs, factor).selectExpr(
        "block AS cell_col",
        f"cell_row div {factor} AS cell_row",
        "stop - start AS n_squares",
        *layers,
    )


def compact_runs(runs: DataFrame, levels: int) -> DataFrame:
    """Compact runs into the fewest cells covering the same area; a full 10x10 block is one cell of the next ``level``.

    The input runs are level 0, and cells are merged up to level ``levels``.
    """
    # Encode each level 1 cell as ten 10-bit masks, one per row of child cells, to allow map-side aggregation.
    row_masks_sql = ", ".join(
        f"bit_or(if(cell_row % 10 = {row}, mask, 0))" for row in range(10)
    )
    masks = checkpoint(
        _split_runs_by_block(runs, 10)
        .selectExpr("*", "shiftleft(1, int(stop)) - shiftleft(1, int(start)) AS mask")
        .groupBy("block", F.expr("cell_row div 10 AS band"))
        .agg(F.expr(f"array({row_masks_sql}) AS masks"))
        .selectExpr(
            "block AS cell_col",
            "band AS cell_row",
            "masks",
            "array_min(masks) = 1023 AS whole",
        )
    )
    level_dfs = [
        masks.where("NOT whole")
        .selectExpr("*", "explode(sequence(0, 99)) AS place")
        .where("bit_get(masks[int(place div 10)], place % 10) = 1")
        .selectExpr(
            "cell_col * 10 + place % 10 AS cell_col",
            "cell_row * 10 + place div 10 AS cell_row",
            "0 AS level",
        )
    ]
    cells = masks.where("whole").selectExpr(*CELL_COLUMNS, "1 AS level")
    parent_keys = [F.expr(f"{index} div 10") for index in CELL_COLUMNS]
    for _ in range(1, levels):
        if cells.isEmpty():
            break
        cells = checkpoint(
            cells.withColumn(
                "whole", F.count("*").over(Window.partitionBy(*parent_keys)) == 100
            )
        )
        level_dfs.append(cells.where("NOT whole").drop("whole"))
        corner_cells = cells.where("whole AND cell_col % 10 = 0 AND cell_row % 10 = 0")
        cells = corner_cells.selectExpr(
            *(f"{index} div 10 AS {index}" for index in CELL_COLUMNS),
            "level + 1 AS level",
        )
    return union_by_name([*level_dfs, cells])
