"""Spatial joins implemented as equi-joins on square tiles, with handling for skewed tiles and duplicate shapes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.functions import geometry
from sedge.functions.columns import double, prefix_columns
from sedge.functions.geometry import BBOX_COLUMNS
from sedge.functions.grids import CELL_COLUMNS, SquareGrid
from sedge.operators import tessellate
from sedge.operators.features import sieve
from sedge.operators.partitioning import (
    join_lookup,
    repartition_evenly,
    get_partition_count,
)
from sedge.storage import checkpoint

# Limits each task to about SKEW_THRESHOLD x SKEW_THRESHOLD row comparisons per join key.
SKEW_THRESHOLD = 2000

_SUBTILE_COLUMNS = [*CELL_COLUMNS, "sub_col", "sub_row"]
_BBOXES_INTERSECT = "xmin <= other_xmax AND other_xmin <= xmax AND ymin <= other_ymax AND other_ymin <= ymax"


class DistinctShapes(NamedTuple):
    """A layer split into ``shapes`` (shape_key, geom, n_copies) and ``rows`` (shape_key, all other columns)."""

    shapes: DataFrame
    rows: DataFrame


def distinct_shapes(layer: DataFrame, within: Sequence[str] = ()) -> DistinctShapes:
    """Split a layer into distinct shapes and attribute rows, avoiding quadratic comparisons between duplicates.

    Key hashes are counted first, so only shapes that may be duplicates are shuffled.
    """
    layer = checkpoint(layer.withColumn("shape_key", geometry.fingerprint()))
    hashed_df = layer.withColumn("_hash", F.xxhash64("shape_key"))
    duplicate_hashes = checkpoint(hashed_df.groupBy("_hash").count().where("count > 1"))
    unique_shapes = sieve(hashed_df, duplicate_hashes, "_hash", "anti").selectExpr(
        *within, "shape_key", "geom", "1L AS n_copies"
    )
    return DistinctShapes(
        unique_shapes.union(
            count_shape_copies(sieve(hashed_df, duplicate_hashes, "_hash"), within)
        ),
        layer.drop("geom"),
    )


def count_shape_copies(layer: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the ``within`` columns, ``shape_key``, ``geom`` and ``n_copies`` for each distinct shape."""
    key = (
        "shape_key"
        if "shape_key" in layer.columns
        else geometry.fingerprint().alias("shape_key")
    )
    return layer.groupBy(*within, key).agg(
        F.first("geom").alias("geom"), F.count("*").alias("n_copies")
    )


def expand_pairs(
    pairs: DataFrame,
    rows: DataFrame,
    other_rows: DataFrame,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Expand results for pairs of distinct shapes to all the rows that have those shapes.

    On both sides, rows sharing a shape are salted into buckets of about ``crowd`` rows. Bucket pairs are
    repartitioned before being exploded, which spreads the output for heavily duplicated shapes over many tasks.
    """
    buckets = _group_into_salt_buckets(rows, crowd)
    other_buckets = (
        buckets if other_rows is rows else _group_into_salt_buckets(other_rows, crowd)
    )
    joined = pairs.join(buckets, "shape_key").join(
        prefix_columns(other_buckets, "other_"), "other_shape_key"
    )
    other_columns_sql = ", ".join(
        prefix_columns(other_rows.drop("shape_key"), "other_").columns
    )
    left_exploded = repartition_evenly(joined).selectExpr(
        "* EXCEPT (lane)", "inline(lane)"
    )
    return left_exploded.selectExpr(
        "* EXCEPT (other_lane)", f"inline(other_lane) AS ({other_columns_sql})"
    )


def _group_into_salt_buckets(df: DataFrame, crowd: int) -> DataFrame:
    """Return one row per ``shape_key`` and salt bucket, with the bucket's rows collected in the ``lane`` array."""
    bucket_counts = df.groupBy("shape_key").agg(
        F.ceil(F.count("*") / crowd).alias("lanes")
    )
    joined = join_lookup(
        df.selectExpr("shape_key", "struct(* EXCEPT (shape_key)) AS row"),
        bucket_counts,
        "shape_key",
    )
    buckets = joined.groupBy("shape_key", F.pmod(F.xxhash64("row"), "lanes")).agg(
        F.collect_list("row").alias("lane")
    )
    return checkpoint(buckets.select("shape_key", "lane"))


def deduplicate_shapes(layer: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the ``within`` columns and ``geom`` of each distinct shape, without tracking its source rows."""
    return distinct_shapes(layer.select(*within, "geom"), within).shapes.select(
        *within, "geom"
    )


def tile_polygons(polygons: DataFrame, side: float, margin: float = 0.0) -> DataFrame:
    """Clip oriented polygons to tiles, returning the tile, bounding box and ``edges`` of each clipped part."""
    bbox_exprs = (
        f"array_{bound}(edges.{axis}0) AS {axis}{bound}"
        for bound in ("min", "max")
        for axis in "xy"
    )
    return tessellate.clip_to_cell_edges(polygons, SquareGrid(side), margin).selectExpr(
        "*", *bbox_exprs
    )


def tile_points(
    points: DataFrame, side: float, x: str = "x", y: str = "y"
) -> DataFrame:
    """Add the tile and bounding box of each point."""
    return (
        SquareGrid(side)
        .locate(points, x, y)
        .selectExpr("*", *map("{} AS {}".format, [x, y, x, y], BBOX_COLUMNS))
    )


def tile_boxes(boxes: DataFrame, side: float) -> DataFrame:
    """Replicate each bounding box to every tile it intersects."""
    return _explode_tile_range(boxes, double(side), *CELL_COLUMNS)


def tile_edges(edges: DataFrame, side: float, margin: float) -> DataFrame:
    """Replicate each edge to the tiles within ``margin`` of it, adding its buffered bounding box within each tile.

    Tiles are enumerated column by column, so a long diagonal edge is not replicated across its whole bounding box.
    """
    side, margin = double(side), double(margin)

    def explode_tiles_sql(low: str, high: str) -> str:
        return f"explode(sequence(floor(({low} - {margin}) / {side}), floor(({high} + {margin}) / {side})))"

    def interpolate_y_sql(x: str, y_if_vertical: str) -> str:
        return (
            f"coalesce(y0 + try_divide({x} - x0, x1 - x0) * (y1 - y0), {y_if_vertical})"
        )

    return (
        edges.selectExpr(
            "*", f"{explode_tiles_sql('least(x0, x1)', 'greatest(x0, x1)')} AS cell_col"
        )
        .selectExpr(
            "*",
            f"greatest(least(x0, x1), cell_col * {side} - {margin}) AS _xa",
            f"least(greatest(x0, x1), (cell_col + 1) * {side} + {margin}) AS _xb",
        )
        .selectExpr(
            "*",
            f"{interpolate_y_sql('_xa', 'y0')} AS _ya",
            f"{interpolate_y_sql('_xb', 'y1')} AS _yb",
        )
        .selectExpr(
            "*",
            f"{explode_tiles_sql('least(_ya, _yb)', 'greatest(_ya, _yb)')} AS cell_row",
        )
        .selectExpr(
            "* EXCEPT (_xa, _xb, _ya, _yb)",
            f"greatest(_xa - {margin}, cell_col * {side}) AS xmin",
            f"greatest(least(_ya, _yb) - {margin}, cell_row * {side}) AS ymin",
            f"least(_xb + {margin}, (cell_col + 1) * {side}) AS xmax",
            f"least(greatest(_ya, _yb) + {margin}, (cell_row + 1) * {side}) AS ymax",
        )
    )


def prefilter_by_tiles(df: DataFrame, tiles: DataFrame) -> DataFrame:
    """Filter ``df`` to the given tiles, using ``sieve`` to avoid a shuffle. May return a few false positives."""
    tile_hash = F.xxhash64(*(F.col(name).cast("bigint") for name in CELL_COLUMNS))
    return sieve(
        df.withColumn("_tile", tile_hash),
        tiles.select(tile_hash.alias("_tile")),
        "_tile",
    ).drop("_tile")


def tile_join(
    left: DataFrame, right: DataFrame, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Join rows in the same tile whose bounding boxes intersect, prefixing the columns of ``right`` with ``other_``.

    Both sides are first counted per tile, so they are read twice. Skewed tiles (over ``crowd**2`` candidate pairs)
    are split into subtiles about the size of their bounding boxes, and subtiles that remain skewed are salted.
    A self-join shuffles the non-skewed tiles only once, provided the same columns are used from both sides.
    """
    skewed_tiles = checkpoint(
        _compute_tile_stats(left, right, CELL_COLUMNS).where(
            F.col("n_left") * F.col("n_right") > crowd**2
        )
    )
    if skewed_tiles.isEmpty():
        return _join_on_bbox_overlap(left, right, CELL_COLUMNS)
    unskewed_left = left.join(skewed_tiles, CELL_COLUMNS, "anti")
    unskewed_pairs = _join_on_bbox_overlap(
        unskewed_left,
        (
            unskewed_left
            if right is left
            else right.join(skewed_tiles, CELL_COLUMNS, "anti")
        ),
        CELL_COLUMNS,
    )

    subtile_sizes = skewed_tiles.select(*CELL_COLUMNS, "box_size")
    left, right = (
        _explode_tile_range(
            prefilter_by_tiles(df, skewed_tiles).join(subtile_sizes, CELL_COLUMNS),
            "box_size",
            "sub_col",
            "sub_row",
        )
        for df in (left, right)
    )
    salt_counts = checkpoint(
        _compute_tile_stats(left, right, _SUBTILE_COLUMNS)
        .where("n_left > 0 AND n_right > 0")
        .selectExpr(
            *_SUBTILE_COLUMNS,
            f"ceil(n_left / {crowd}) AS n_left",
            f"ceil(n_right / {crowd}) AS n_right",
        )
    )
    keys = [*_SUBTILE_COLUMNS, "salt_left", "salt_right"]
    skewed_pairs = _join_on_bbox_overlap(
        _add_salt_keys(left, salt_counts, "left", "right", keys),
        _add_salt_keys(right, salt_counts, "right", "left", keys),
        keys,
    )
    # Two boxes may share several subtiles. Deduplicate by keeping the one with their intersection's lower-left corner.
    skewed_pairs = skewed_pairs.where(
        "floor(greatest(xmin, other_xmin) / box_size) = sub_col"
        " AND floor(greatest(ymin, other_ymin) / box_size) = sub_row"
    )
    return unskewed_pairs.unionByName(skewed_pairs.select(*unskewed_pairs.columns))


def _join_on_bbox_overlap(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    prefixed_right = prefix_columns(right, "other_", keys)
    # Force a sort-merge join: Spark underestimates the output of generators and might otherwise broadcast it.
    if right is not left:
        return left.join(prefixed_right.hint("merge"), keys).where(_BBOXES_INTERSECT)
    # Spark only reuses a shuffle if both sides have identical plans, so rename the columns after the join.
    output_columns = [
        *keys,
        *left.drop(*keys).columns,
        *prefixed_right.drop(*keys).columns,
    ]
    return (
        left.join(left.hint("merge"), keys)
        .toDF(*output_columns)
        .where(_BBOXES_INTERSECT)
    )


def _compute_tile_stats(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    size_sql = "greatest(xmax - xmin, ymax - ymin, 1e-6D) AS size"
    combined_df = left.selectExpr(*keys, size_sql, "1D AS is_left").union(
        right.selectExpr(*keys, size_sql, "0D")
    )
    agg_exprs = (
        "sum(is_left) AS n_left",
        "sum(1 - is_left) AS n_right",
        "sqrt(avg(size * size)) AS box_size",
    )
    return combined_df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _explode_tile_range(
    boxes: DataFrame, side: str, col_alias: str, row_alias: str
) -> DataFrame:
    for axis, alias in (("x", col_alias), ("y", row_alias)):
        tile_range_sql = (
            f"sequence(floor({axis}min / {side}), floor({axis}max / {side}))"
        )
        boxes = boxes.selectExpr("*", f"explode({tile_range_sql}) AS {alias}")
    return boxes


def _add_salt_keys(
    df: DataFrame,
    salt_counts: DataFrame,
    this_side: str,
    other_side: str,
    keys: list[str],
) -> DataFrame:
    """Assign each row a salt for its side of the join, and replicate it for every salt of the other side."""
    return (
        df.withColumn("_hash", F.xxhash64("*"))
        .join(salt_counts, _SUBTILE_COLUMNS)
        .selectExpr(
            "*",
            f"pmod(_hash, n_{this_side}) AS salt_{this_side}",
            f"explode(sequence(0, n_{other_side} - 1)) AS salt_{other_side}",
        )
        .drop("_hash", "n_left", "n_right")
        .repartition(get_partition_count(df.sparkSession), *keys)
    )
