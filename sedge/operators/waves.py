"""Propagate values to all reachable cells of a hexagonal grid using breadth-first search (BFS)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.functions.grids import CELL_COLUMNS, HexGrid
from sedge.operators.features import union_by_name
from sedge.storage import checkpoint

BLOCK, HALO = 256, 32


def fill_from_neighbours(
    cells: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    block: int = BLOCK,
    halo: int = HALO,
) -> DataFrame:
    """Fill each null ``value`` by BFS and add ``wave``, the iteration that filled it (null if unreachable).

    Existing values have ``wave`` 0. In each iteration, an unfilled cell takes the ``mean`` or ``min`` of its
    previously filled neighbours. Each ``keys`` group is an independent grid with one row per cell.

    Each task holds a block of cells and its surrounding halo, so it can run ``halo`` iterations without a
    shuffle. Only unfilled cells and the current frontier are carried into the next pass.
    """
    if agg_func not in ("mean", "min"):
        raise ValueError(f"values are combined by 'mean' or 'min', not {agg_func!r}")
    padded_size = block + 2 * halo + 2
    neighbour_offsets = np.array(
        [dq * padded_size + dr for dq, dr, distance in HexGrid.disk(1) if distance]
    )

    def fill_block(pdf: pd.DataFrame) -> pd.DataFrame:
        col, row = (
            pdf[f"cell_{axis}"] - pdf[f"block_{axis}"] * block
            for axis in ("col", "row")
        )
        flat_index = ((col + halo + 1) * padded_size + row + halo + 1).to_numpy()
        value = pdf["value"].to_numpy(copy=True)
        wave = pdf["wave"].to_numpy(float, copy=True)
        unfilled_lookup = np.full(padded_size * padded_size, -1)
        unfilled_lookup[flat_index[np.isnan(wave)]] = np.flatnonzero(np.isnan(wave))
        frontier = np.flatnonzero(~np.isnan(wave))
        for _ in range(halo):
            neighbours = unfilled_lookup[flat_index[frontier, None] + neighbour_offsets]
            sources = frontier[np.nonzero(neighbours >= 0)[0]]
            if not len(sources):
                break
            fill_values = (
                pd.Series(value[sources])
                .groupby(neighbours[neighbours >= 0])
                .agg(agg_func)
            )
            frontier = fill_values.index.to_numpy()
            value[frontier], wave[frontier], unfilled_lookup[flat_index[frontier]] = (
                fill_values,
                wave[sources[0]] + 1,
                -1,
            )
        in_block = col.between(0, block - 1) & row.between(0, block - 1)
        return pdf.assign(value=value, wave=wave)[in_block].drop(
            columns=["block_col", "block_row"]
        )

    active = cells.selectExpr(
        *keys, *CELL_COLUMNS, "value", "if(value IS NULL, NULL, 0) AS wave"
    )
    schema, completed_dfs = active.schema, []
    while True:
        for axis in ("col", "row"):
            blocks_expr = f"sequence(floor((cell_{axis} - {halo}) / {block}), floor((cell_{axis} + {halo}) / {block}))"
            active = active.selectExpr("*", f"explode({blocks_expr}) AS block_{axis}")
        result = checkpoint(
            active.groupBy(*keys, "block_col", "block_row").applyInPandas(
                fill_block, schema
            )
        )
        frontier_wave = (len(completed_dfs) + 1) * halo
        if result.where(F.col("wave") == frontier_wave).isEmpty():
            return union_by_name([*completed_dfs, result])
        completed_dfs.append(result.where(F.col("wave") < frontier_wave))
        active = result.where(f"wave IS NULL OR wave = {frontier_wave}")
