"""Raster operators. Each row holds one band of one tile, with pixels in row-major order from the north-west."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.functions.columns import prefix_columns
from sedge.functions.grids import CELL_COLUMNS, Grid
from sedge.functions.projections import LON_LAT, project_points
from sedge.operators.partitioning import (
    join_lookup,
    repartition_evenly,
    get_partition_count_for_rows,
)
from sedge.operators.spatial_join import tile_boxes, tile_points, tile_join

FOOTPRINT_COLUMNS = ["west", "north", "pixel_width", "pixel_height", "n_cols", "n_rows"]
PIXEL_KEY_COLUMNS = [*FOOTPRINT_COLUMNS, "pixel_row", "pixel_col"]
AGG_FUNCTIONS = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "count": F.count,
}

HAS_PIXELS = """coalesce(least(n_cols, n_rows, pixel_width, pixel_height) > 0
                         AND NOT isnan(pixel_width + pixel_height)
                         AND array_size(pixels) = bigint(n_cols) * n_rows, false)"""
_LOOKUP_DEGREES = 0.25
# Target number of pixels per task for operations that hold per-pixel state in memory.
PIXELS_PER_TASK = 1_000_000
# Tiles are joined in chunks of at most this many pixels, so the data per join key does not grow with tile size.
RUN_PIXELS = 4096


def is_valid_pixel_sql(value: str) -> str:
    """Return SQL that checks a pixel is finite and not nodata. NaN fails because Spark sorts it above infinity."""
    return f"abs({value}) < double('inf') AND NOT {value} <=> nodata"


def subdataset(
    tiles: DataFrame, name: str, bands: Sequence[int] | None = None
) -> DataFrame:
    """Filter tiles by subdataset and optionally by band. Both filters are pushed down to the scan."""
    tiles = tiles.where(F.col("subdataset") == name)
    return tiles if bands is None else tiles.where(F.col("band_id").isin(*bands))


def deduplicate_tiles(tiles: DataFrame) -> DataFrame:
    """Deduplicate tiles by ``tile_id`` before their pixel arrays are exploded."""
    return tiles.dropDuplicates(["tile_id"])


def repartition_tiles(
    tiles: DataFrame, pixels_per_task: int = PIXELS_PER_TASK
) -> DataFrame:
    """Repartition tiles by ``tile_id``, sizing partitions by pixel count, which file sizes do not reflect."""
    n_pixels = tiles.agg(F.sum(F.array_size("pixels"))).first()[0] or 0
    return tiles.repartition(
        get_partition_count_for_rows(tiles.sparkSession, n_pixels, pixels_per_task),
        "tile_id",
    )


def pixels(tiles: DataFrame) -> DataFrame:
    """Return one row per valid pixel: its tile's columns, ``pixel_row``, ``pixel_col``, ``lon``, ``lat``, ``value``.

    Tiles with non-finite coordinates produce no rows.
    """
    return (
        tiles.where(
            f"{HAS_PIXELS} AND abs(west + north + pixel_width + pixel_height) < double('inf')"
        )
        .selectExpr("* EXCEPT (pixels)", "posexplode(pixels) AS (_place, _value)")
        .where(is_valid_pixel_sql("_value"))
        .selectExpr(
            "*", "int(_place div n_cols) AS pixel_row", "_place % n_cols AS pixel_col"
        )
        .selectExpr("*", "west + (pixel_col + 0.5D) * pixel_width AS _east")
        .selectExpr(
            "* EXCEPT (_place, _value, _east)",
            "if(_east > 180, _east - 360, _east) AS lon",
            "north - (pixel_row + 0.5D) * pixel_height AS lat",
            "double(_value) AS value",
        )
    )


def _filter_tiles_with_data(tiles: DataFrame) -> DataFrame:
    return tiles.where(
        f"{HAS_PIXELS} AND exists(pixels, pixel -> {is_valid_pixel_sql('pixel')})"
    )


def get_pixel_centres(tiles: DataFrame) -> DataFrame:
    """Return ``PIXEL_KEY_COLUMNS``, ``lon`` and ``lat`` for all pixels of each distinct footprint with any valid data."""
    footprints = repartition_evenly(
        _filter_tiles_with_data(tiles).select(*FOOTPRINT_COLUMNS).distinct()
    )
    placeholder_tiles = footprints.selectExpr(
        "*", "array_repeat(0F, n_cols * n_rows) AS pixels", "float(NULL) AS nodata"
    )
    return pixels(placeholder_tiles).select(*PIXEL_KEY_COLUMNS, "lon", "lat")


def join_pixel_values(
    df: DataFrame, tiles: DataFrame, run_pixels: int = RUN_PIXELS
) -> DataFrame:
    """Join each row to every valid pixel matching its ``PIXEL_KEY_COLUMNS``, adding ``band_id`` and ``value``.

    Pixels are shuffled as arrays, and individual values are only extracted after the join.
    """
    chunks = (
        _filter_tiles_with_data(tiles)
        .selectExpr(
            "*", f"explode(sequence(0, size(pixels) - 1, {run_pixels})) AS _first"
        )
        .selectExpr(
            *FOOTPRINT_COLUMNS,
            "_first",
            "band_id",
            "nodata",
            f"slice(pixels, _first + 1, {run_pixels}) AS pixels",
        )
    )
    pixel_index = F.expr("pixel_row * n_cols + pixel_col")
    keyed_df = df.withColumn("_first", pixel_index - pixel_index % run_pixels)
    return (
        join_lookup(chunks.hint("merge"), keyed_df, [*FOOTPRINT_COLUMNS, "_first"])
        .withColumn("_value", F.get("pixels", pixel_index - F.col("_first")))
        .where(is_valid_pixel_sql("_value"))
        .selectExpr(*df.columns, "band_id", "double(_value) AS value")
    )


def assign_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Add the grid cell that contains each row's ``lon`` and ``lat``."""
    return grid.locate(project_points(points, "lon", "lat", LON_LAT, grid.srid)).drop(
        "x", "y"
    )


def aggregate_to_grid(
    tiles: DataFrame, grid: Grid, agg_name: str = "mean"
) -> DataFrame:
    """Aggregate valid pixels into ``measure``, grouped by the cell containing their centre and by ``band_id``."""
    return (
        assign_cells(pixels(tiles), grid)
        .groupBy(*CELL_COLUMNS, "band_id")
        .agg(_get_agg_function(agg_name)("value").alias("measure"))
    )


def _get_agg_function(name: str) -> Callable:
    if name not in AGG_FUNCTIONS:
        raise ValueError(
            f"unknown combiner {name!r}; choose from {sorted(AGG_FUNCTIONS)}"
        )
    return AGG_FUNCTIONS[name]


def pivot_bands(
    pixels_df: DataFrame,
    keys: Sequence[str],
    bands: Sequence[int],
    prefix: str,
    agg_name: str = "mean",
) -> DataFrame:
    """Aggregate pixels by ``keys`` and pivot each of ``bands`` into its own column, in a single shuffle."""
    agg_exprs = [
        _get_agg_function(agg_name)(
            F.expr(f"if(band_id = {band:d}, value, NULL)")
        ).alias(f"{band}")
        for band in bands
    ]
    return prefix_columns(
        pixels_df.where(F.col("band_id").isin(*bands)).groupBy(*keys).agg(*agg_exprs),
        prefix,
        keep=keys,
    )


def summarise_tiles(
    tiles: DataFrame, keys: Sequence[str], has_pixels: str = HAS_PIXELS
) -> DataFrame:
    """Count tiles, pixels and valid pixels by ``keys``, with the min, max, mean and standard deviation of valid pixels."""
    agg_exprs = (
        "count_if(coalesce(place, 0) = 0) AS n_tiles",
        "count(place) AS n_pixels",
        "count(value) AS n_good",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
        "stddev_pop(value) AS stddev_value",
    )
    return (
        tiles.selectExpr(
            *keys,
            "nodata",
            f"posexplode_outer(if({has_pixels}, pixels, NULL)) AS (place, pixel)",
        )
        .selectExpr(
            *keys,
            "place",
            f"if({is_valid_pixel_sql('pixel')}, double(pixel), NULL) AS value",
        )
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
    )


def sample_at_points(points: DataFrame, key: str, tiles: DataFrame) -> DataFrame:
    """Compute ``n_readings``, ``mean_value`` and ``max_value`` over the valid pixels covering each ``lon, lat``.

    A pixel includes its west and north edges, and duplicate tiles count once. Tiles with the same footprint
    are pre-aggregated, so a point joins to each footprint once regardless of the number of bands. Points
    with no valid pixel are omitted.
    """
    footprints = (
        tiles.select(*FOOTPRINT_COLUMNS)
        .where("least(n_cols, n_rows, pixel_width, pixel_height) > 0")
        .distinct()
        .selectExpr("*", "explode(array(0, 360)) AS turn")
        .selectExpr(
            "*",
            "greatest(west - turn, -180) AS xmin",
            "greatest(north - n_rows * pixel_height, -90) AS ymin",
            "least(west - turn + n_cols * pixel_width, 180) AS xmax",
            "least(north, 90) AS ymax",
        )
        .where("xmin <= xmax AND ymin <= ymax")
    )
    point_pixels = (
        tile_join(
            tile_boxes(footprints, _LOOKUP_DEGREES),
            tile_points(points, _LOOKUP_DEGREES, "lon", "lat"),
        )
        .selectExpr(
            f"other_{key} AS {key}",
            *FOOTPRINT_COLUMNS,
            "turn",
            "floor((north - other_lat) / pixel_height) AS pixel_row",
            "floor((other_lon + turn - west) / pixel_width) AS pixel_col",
        )
        .where("(west + (pixel_col + 0.5D) * pixel_width > 180) = (turn > 0)")
    )
    pixel_keys = [*FOOTPRINT_COLUMNS, "pixel_row", "pixel_col"]
    pixel_agg_exprs = ("count(*) AS n", "sum(value) AS sum", "max(value) AS top")
    pixel_stats = (
        pixels(deduplicate_tiles(tiles))
        .groupBy(*pixel_keys)
        .agg(*map(F.expr, pixel_agg_exprs))
    )
    point_agg_exprs = (
        "sum(n) AS n_readings",
        "sum(sum) / sum(n) AS mean_value",
        "max(top) AS max_value",
    )
    return (
        point_pixels.join(pixel_stats, pixel_keys)
        .groupBy(key)
        .agg(*map(F.expr, point_agg_exprs))
    )
