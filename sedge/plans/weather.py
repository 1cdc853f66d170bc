"""Rainfall and other raster features for hex cells and soil polygons."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedge.functions.grids import CELL_COLUMNS, Grid, HexGrid
from sedge.functions.projections import CONUS_ALBERS, LON_LAT, project_points
from sedge.operators import measures, proximity, quantiles, raster, waves
from sedge.operators.features import union_by_name
from sedge.operators.partitioning import repartition_evenly
from sedge.operators.spatial_join import deduplicate_shapes
from sedge.plans.ingest import WEATHER_FOLDER, quarantine_failed_files
from sedge.plans.layers import HEXAGONS, prepare_soil_polygons
from sedge.plans.soil_targets import soil_chips
from sedge.sources import netcdf
from sedge.sources.files import landed_contents, landed_files
from sedge.sources.tables import read_table, scan_table, repartition_small_input
from sedge.storage import checkpoint
from sedge.workspace import Workspace

RAIN_SUBDATASET = "precip"
FEATURE_BANDS = range(1, 10)
BAND_PREFIX = "weather_band_"
BAND_COLUMNS = [f"{BAND_PREFIX}{band}" for band in FEATURE_BANDS]
WET_DAY_MM = 1

# National Land Cover Database (NLCD) class codes, by group.
LAND_COVER_GROUPS = {
    "water": (11,),
    "developed": (21, 22, 23, 24),
    "forest": (41, 42, 43),
    "farmed": (81, 82),
    "wetland": (90, 95),
}


def read_distinct_tiles(
    spark: SparkSession, root: str, subdataset: str, bands: Sequence[int] | None = None
) -> DataFrame:
    """Read the deduplicated tiles of one subdataset."""
    return repartition_small_input(
        raster.deduplicate_tiles(
            raster.subdataset(
                scan_table(spark, root, "raster_tiles"), subdataset, bands
            )
        )
    )


def aggregate_weather_by_cell(
    tiles: DataFrame,
    grid: Grid = HEXAGONS,
    subdataset: str = RAIN_SUBDATASET,
    combiner: str = "mean",
) -> DataFrame:
    """Return one row per cell, aggregating each of the first nine bands with ``combiner`` (mean by default)."""
    cell_pixels = raster.assign_cells(
        raster.pixels(raster.subdataset(tiles, subdataset)), grid
    )
    return raster.pivot_bands(
        cell_pixels, CELL_COLUMNS, FEATURE_BANDS, BAND_PREFIX, combiner
    )


def weather_cell_table(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    resolution: int = 7,
    subdataset: str = RAIN_SUBDATASET,
) -> DataFrame:
    """Average the first nine raster bands per hex cell and save the result as the ``weather`` table.

    Each pixel is assigned to the cell containing its centre. Nodata pixels are skipped, and a band is null
    for a cell in which it has no valid pixels.
    """
    workspace = workspace or Workspace.scratch(spark)
    grid = HexGrid(resolution)
    weather = aggregate_weather_by_cell(
        read_table(spark, root, "raster_tiles"), grid, subdataset
    )
    return workspace.save(grid.named(weather), "weather")


def landed_weather_table(
    spark: SparkSession,
    root: str | None = None,
    workspace: Workspace | None = None,
    landing: str | None = None,
    path: str = WEATHER_FOLDER,
    resolution: int = 7,
    subdataset: str = RAIN_SUBDATASET,
    combiner: str = "mean",
) -> DataFrame:
    """Build the ``weather`` table directly from NetCDF files in a ``landing`` folder or in ``landed_files``.

    ``path`` selects a folder or a single file in that source. Unusable files are quarantined in
    ``unusable_weather_files``.
    """
    workspace = workspace or Workspace.scratch(spark)
    grid = HexGrid(resolution)
    if path.endswith(".nc"):
        listing = landed_files(spark, root, landing, posixpath.dirname(path)).where(
            F.col("file_path") == path
        )
    else:
        listing = landed_files(spark, root, landing, path).where(
            F.col("file_path").endswith(".nc")
        )
    decoded = netcdf.read_tiles(
        landed_contents(listing, root, landing), subdataset, FEATURE_BANDS
    )
    tiles = quarantine_failed_files(decoded, workspace, "unusable_weather_files")
    # A single file may contain the whole raster, so repartition the tiles before assigning pixels to cells.
    return workspace.save(
        grid.named(
            aggregate_weather_by_cell(
                repartition_evenly(tiles), grid, subdataset, combiner
            )
        ),
        "weather",
    )


def raster_pixel_cells(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Explode the rainfall raster into ``rain_pixels``: one row per valid pixel, with its coordinates and cell."""
    workspace = workspace or Workspace.scratch(spark)
    pixels = raster.assign_cells(
        raster.pixels(read_distinct_tiles(spark, root, RAIN_SUBDATASET)), HEXAGONS
    )
    location_columns = ["tile_id", "pixel_row", "pixel_col", "band_id", "lon", "lat"]
    return workspace.save(
        pixels.select(
            *location_columns, HEXAGONS.cell_id(), F.col("value").alias("measure")
        ),
        "rain_pixels",
    )


def raster_band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Compute summary statistics per raster file, subdataset and band, including bands with no pixels.

    Counts of tiles, pixels and valid pixels reveal gaps in a feed; the range, mean and spread cover valid
    pixels only. Duplicate tiles are counted once.
    """
    band_keys = ["file_path", "subdataset", "band_id"]
    summary = raster.summarise_tiles(
        raster.deduplicate_tiles(scan_table(spark, root, "raster_tiles")), band_keys
    )
    num_bands = (
        F.count("*")
        .over(Window.partitionBy("file_path", "subdataset"))
        .cast("int")
        .alias("num_bands")
    )
    return summary.select(*band_keys, num_bands, *summary.columns[len(band_keys) :])


def raster_to_grid_measures(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate every band to the hex grid in long format, with the pixel count, mean, min, max and median.

    Returns one row per subdataset, band and cell. ``measure`` is the mean, and the median is exact.
    """
    tiles = raster.repartition_tiles(scan_table(spark, root, "raster_tiles"))
    pixels = raster.assign_cells(raster.pixels(tiles), HEXAGONS)
    return quantiles.compute_summary_stats(
        pixels, ["subdataset", "band_id", *CELL_COLUMNS], "value", dealt_by=["tile_id"]
    ).select(
        "subdataset",
        "band_id",
        HEXAGONS.cell_id(),
        F.col("count").alias("n_pixels"),
        F.col("mean").alias("measure"),
        *(F.col(name).alias(f"{name}_value") for name in ("min", "max", "median")),
    )


def land_cover_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Compute the most frequent land cover class and the share of each class group per hex cell.

    Shares are fractions of the pixels centred in the cell and sum to 1. Ties go to the lowest class code.
    """
    tiles = read_distinct_tiles(spark, root, "land_cover", [1])
    pixels = raster.pixels(tiles).where("value BETWEEN 1 AND 255 AND value % 1 = 0")
    group_conditions = {
        name: F.col("value").isin(*codes) for name, codes in LAND_COVER_GROUPS.items()
    }
    group_conditions["other"] = ~F.col("value").isin(
        [code for codes in LAND_COVER_GROUPS.values() for code in codes]
    )
    shares = [
        (F.sum(F.when(condition, F.col("count")).otherwise(0)) / F.sum("count")).alias(
            f"{name}_share"
        )
        for name, condition in group_conditions.items()
    ]
    class_counts = (
        raster.assign_cells(pixels, HEXAGONS).groupBy(*CELL_COLUMNS, "value").count()
    )
    main_class = F.expr("int(max_by(value, count * 256 - bigint(value))) AS main_class")
    return HEXAGONS.named(
        class_counts.groupBy(*CELL_COLUMNS).agg(
            F.sum("count").alias("n_pixels"), main_class, *shares
        )
    )


def rain_extremes_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Compute each cell's wettest day, maximum five-day rainfall and longest wet spell.

    Flooding depends on intense and prolonged rainfall rather than the mean. Each band is one day, and a wet
    day has at least 1 mm. A missing day breaks a run of consecutive days.
    """
    daily_rain = raster.aggregate_to_grid(
        raster.subdataset(read_table(spark, root, "raster_tiles"), RAIN_SUBDATASET),
        HEXAGONS,
    )
    cell_window = Window.partitionBy(*CELL_COLUMNS).orderBy("band_id")
    five_day_window = cell_window.rowsBetween(-4, 0)
    cumulative_window = cell_window.rowsBetween(Window.unboundedPreceding, 0)
    day = F.col("band_id").cast("bigint")
    is_wet = F.col("rounded") >= WET_DAY_MM
    follows_wet_day = F.lag(F.when(is_wet, day + 1)).over(cell_window).eqNullSafe(day)
    extremes = (
        daily_rain.withColumn("rounded", F.round("measure", 6))
        .withColumns(
            {
                "five_day_mm": F.when(
                    F.lag(day, 4).over(cell_window) == day - 4,
                    F.sum("measure").over(five_day_window),
                ),
                "spell_start": F.when(is_wet & ~follows_wet_day, day),
            }
        )
        .withColumn(
            "spell",
            F.when(
                is_wet, day - F.max("spell_start").over(cumulative_window) + 1
            ).otherwise(0),
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("int(count(*)) AS n_days"),
            F.sum("measure").alias("total_mm"),
            F.max("measure").alias("peak_mm"),
            F.expr("min_by(band_id, struct(-rounded, band_id)) AS peak_band"),
            F.max("five_day_mm").alias("max_5day_mm"),
            F.expr("int(max(spell)) AS longest_wet_spell"),
        )
    )
    return HEXAGONS.named(extremes)


def approx_rain_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate the daily p50, p90 and p99 rainfall over all pixels, with a rank error of 0.05%."""
    return (
        raster.pixels(read_distinct_tiles(spark, root, RAIN_SUBDATASET))
        .groupBy("band_id")
        .agg(
            F.count("*").alias("n_pixels"),
            F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy=2000).alias(
                "levels"
            ),
            F.max("value").alias("max_mm"),
        )
        .selectExpr(
            "band_id",
            "n_pixels",
            "levels[0] AS p50",
            "levels[1] AS p90",
            "levels[2] AS p99",
            "max_mm",
        )
    )


def zonal_rain_by_map_unit(spark: SparkSession, root: str) -> DataFrame:
    """Compute daily zonal rainfall statistics over the pixels centred in each map unit.

    A pixel is counted once per map unit, even if several of the unit's polygons cover it. Units too small to
    contain a pixel centre produce no rows; use ``rain_at_soil_centroids`` for those.
    """
    tiles = checkpoint(
        read_distinct_tiles(spark, root, RAIN_SUBDATASET).select(
            *raster.FOOTPRINT_COLUMNS, "band_id", "nodata", "pixels"
        )
    )
    # A footprint has the same pixel centres every day, so run the point-in-polygon test only once per centre.
    centres = checkpoint(
        project_points(
            raster.get_pixel_centres(tiles), "lon", "lat", LON_LAT, CONUS_ALBERS
        )
    )
    soil_polygons = deduplicate_shapes(
        prepare_soil_polygons(read_table(spark, root, "mupolygon")), ["mukey"]
    )
    zones = proximity.join_points_to_polygons(
        centres, soil_polygons, side=2000
    ).selectExpr(*raster.PIXEL_KEY_COLUMNS, "other_mukey AS mukey")
    agg_exprs = (
        "count(*) AS n_pixels",
        "avg(value) AS mean_mm",
        "max(value) AS max_mm",
    )
    return (
        raster.join_pixel_values(zones.distinct(), tiles)
        .groupBy("mukey", "band_id")
        .agg(*map(F.expr, agg_exprs))
    )


def rain_at_soil_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Sample rainfall at each soil polygon's centroid, so that polygons smaller than a pixel also get values.

    Readings come from the pixels covering the centroid, across all days and files, without interpolation.
    ``mean_mm`` and ``max_mm`` are null for polygons with no readings.
    """
    centroids = measures.polygon_measures(
        prepare_soil_polygons(read_table(spark, root, "mupolygon")), ["objectid"]
    )
    centroids = project_points(
        centroids,
        "centroid_x",
        "centroid_y",
        CONUS_ALBERS,
        LON_LAT,
        into=("lon", "lat"),
    )
    centroids = checkpoint(centroids.select("objectid", "lon", "lat"))
    readings = raster.sample_at_points(
        centroids,
        "objectid",
        raster.subdataset(scan_table(spark, root, "raster_tiles"), RAIN_SUBDATASET),
    )
    return centroids.join(readings, "objectid", "left").selectExpr(
        "objectid",
        "coalesce(n_readings, 0) AS n_readings",
        "mean_value AS mean_mm",
        "max_value AS max_mm",
    )


def fill_weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Impute each band from neighbouring cells for soil cells that the rainfall raster does not cover.

    ``fill_round`` is the number of steps from a measured cell, or null if none is reachable.
    """
    soil_cells = soil_chips(read_table(spark, root, "mupolygon")).select(*CELL_COLUMNS)
    cell_bands = (
        union_by_name(
            [
                aggregate_weather_by_cell(read_table(spark, root, "raster_tiles")),
                soil_cells,
            ]
        )
        .groupBy(*CELL_COLUMNS)
        .agg(F.array(*map(F.max, BAND_COLUMNS)).alias("bands"))
        .selectExpr(*CELL_COLUMNS, "posexplode(bands) AS (place, value)")
        .selectExpr(*CELL_COLUMNS, f"place + {FEATURE_BANDS.start} AS band_id", "value")
    )
    filled = waves.fill_from_neighbours(cell_bands, ["band_id"], "mean")
    return HEXAGONS.named(filled).withColumnsRenamed(
        {"value": "measure", "wave": "fill_round"}
    )
