"""Exact nearest-neighbour search from points to lines, with no maximum search radius."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sedge.functions.geometry import ENDPOINT_COLUMNS
from sedge.functions.grids import CELL_COLUMNS
from sedge.operators.proximity import distance_to_edge_sql, split_edges_by_tile
from sedge.storage import checkpoint

_TILE_COLUMNS = ["tile_col", "tile_row"]
_BITS_PER_LEVEL = 3


def find_nearest_line(
    points: DataFrame,
    keys: Sequence[str],
    lines: DataFrame,
    line_id: str,
    side: float,
    tie: float = 0.0,
) -> DataFrame:
    """Return ``keys``, the nearest ``line_id`` and ``distance_m`` for each point ``x, y``; empty if there are no lines.

    Lines are indexed in a tile pyramid with up to 64 children per tile. The search descends with one join
    per level, pruning tiles whose lower distance bound exceeds the distance to a known point on a line.
    Lines within ``tie`` of the minimum distance are tied, and ties are broken by the smallest id.
    """
    segments = (
        split_edges_by_tile(lines, [line_id], side)
        .groupBy(*CELL_COLUMNS, *ENDPOINT_COLUMNS)
        .agg(F.min(line_id).alias(line_id))
    )
    segments = checkpoint(segments)
    min_col, min_row, max_col, max_row = (
        segments.agg(*map(F.min, CELL_COLUMNS), *map(F.max, CELL_COLUMNS))
        .na.fill(0)
        .first()
    )
    num_levels = (
        max(max_col - min_col, max_row - min_row).bit_length() // _BITS_PER_LEVEL + 1
    )
    segments = segments.selectExpr(
        f"cell_col - {min_col}L AS tile_col",
        f"cell_row - {min_row}L AS tile_row",
        line_id,
        *ENDPOINT_COLUMNS,
    )
    pyramid = checkpoint(_build_tile_pyramid(segments, num_levels))

    candidates = points.selectExpr(*keys, "x", "y", "0L AS tile_col", "0L AS tile_row")
    for level in reversed(range(num_levels)):
        tiles = pyramid.where(F.col("level") == level)
        # Broadcast the top two levels: they have too few join keys to shuffle on, and at most 64 and 4096 rows.
        tiles = F.broadcast(tiles) if level >= num_levels - 2 else tiles
        candidates = (
            candidates.join(tiles, _TILE_COLUMNS)
            .selectExpr(
                *keys,
                "x",
                "y",
                "child_col AS tile_col",
                "child_row AS tile_row",
                "hypot(greatest(xmin - x, x - xmax, 0), greatest(ymin - y, y - ymax, 0)) AS at_best",
                "hypot(known_x - x, known_y - y) AS at_worst",
            )
            .withColumn("at_worst", F.min("at_worst").over(Window.partitionBy(*keys)))
            .where(F.col("at_best") <= F.col("at_worst") + tie)
        )

    distances = checkpoint(
        candidates.join(segments, _TILE_COLUMNS)
        .groupBy(*keys, line_id)
        .agg(F.expr(f"min({distance_to_edge_sql('x', 'y')}) AS own_m"))
    )
    min_distances = distances.groupBy(*keys).agg(F.min("own_m").alias("distance_m"))
    return (
        distances.join(min_distances, list(keys))
        .where(F.col("own_m") <= F.col("distance_m") + tie)
        .groupBy(*keys)
        .agg(F.min(line_id).alias(line_id), F.min("distance_m").alias("distance_m"))
    )


def _build_tile_pyramid(segments: DataFrame, num_levels: int) -> DataFrame:
    """Return each non-empty tile at each level with its parent, its lines' bounding box and a point on those lines."""
    shift = f"level * {_BITS_PER_LEVEL}"
    agg_exprs = [f"min(least({axis}0, {axis}1)) AS {axis}min" for axis in "xy"]
    agg_exprs += [f"max(greatest({axis}0, {axis}1)) AS {axis}max" for axis in "xy"]
    agg_exprs += ["min(x0) AS known_x", "min_by(y0, x0) AS known_y"]
    return (
        segments.selectExpr("*", f"explode(sequence(0, {num_levels - 1})) AS level")
        .groupBy(
            "level",
            *(
                F.expr(f"shiftright(tile_{axis}, {shift}) AS child_{axis}")
                for axis in ("col", "row")
            ),
        )
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            *(
                f"shiftright(child_{axis}, {_BITS_PER_LEVEL}) AS tile_{axis}"
                for axis in ("col", "row")
            ),
        )
    )
