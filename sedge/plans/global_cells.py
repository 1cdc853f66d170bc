"""Index soil and rainfall on the global H3 grid so the tables can be joined to external data on ``cell_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions.projections import LON_LAT
from sedge.operators import raster
from sedge.operators.features import join_left, deduplicate_keys, union_by_name
from sedge.operators.globe import GlobalGrid, cell_name, parent
from sedge.plans.layers import prepare_soil_polygons
from sedge.plans.soil_targets import (
    prefilter_polygons,
    read_sample_keys,
    build_unit_tally,
)
from sedge.plans.weather import (
    BAND_PREFIX,
    FEATURE_BANDS,
    RAIN_SUBDATASET,
    read_distinct_tiles,
)
from sedge.sources.tables import read_table, scan_table
from sedge.workspace import Workspace


def _build_soil_chips(mupolygon: DataFrame, grid: GlobalGrid) -> DataFrame:
    return grid.polygon_cells(
        prepare_soil_polygons(mupolygon, srid=LON_LAT), ["objectid", "mukey"]
    )


def _add_cell_id(df: DataFrame) -> DataFrame:
    return df.select(cell_name().alias("cell_id"), "*")


def global_hex_cell_index(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    resolution: int = 7,
) -> DataFrame:
    """Index soil and rainfall on H3 as ``global_soil_chips`` and ``global_cell_rain``; return a per-cell summary.

    Both tables store the H3 index as a string (``cell_id``) and an integer (``cell``). Tiles are deduplicated.
    ``parent_id`` is the cell one resolution coarser, for joins with lower-resolution data.
    """
    workspace = workspace or Workspace.scratch(spark)
    grid = GlobalGrid(resolution)
    rain = (
        grid.locate(raster.pixels(read_distinct_tiles(spark, root, RAIN_SUBDATASET)))
        .groupBy("cell", "band_id")
        .agg(F.count("*").alias("n_pixels"), F.avg("value").alias("measure"))
    )
    chips = _build_soil_chips(read_table(spark, root, "mupolygon"), grid)
    tables = workspace.save_all(
        {
            "global_soil_chips": _add_cell_id(chips),
            "global_cell_rain": _add_cell_id(rain),
        }
    )
    return (
        union_by_name(tables.values())
        .groupBy(
            "cell_id",
            cell_name(parent("cell", max(resolution - 1, 0))).alias("parent_id"),
        )
        .agg(
            F.expr("count(objectid) AS n_soil_chips"),
            F.expr("coalesce(sum(chip_area), 0) AS soil_m2"),
            F.expr("coalesce(sum(n_pixels), 0) AS n_rain_pixels"),
            F.expr("sum(n_pixels * measure) / sum(n_pixels) AS mean_rain_mm"),
        )
    )


def global_cell_features(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    sample_type: str = "all",
    resolution: int = 7,
) -> DataFrame:
    """Build ``global_features_<sample type>``: soil attributes, flood target and weather bands per H3 cell.

    Column definitions match those of the target and weather tables on the planar hexagonal grid.
    """
    workspace = workspace or Workspace.scratch(spark)
    grid = GlobalGrid(resolution)
    keys = deduplicate_keys(read_sample_keys(spark, root, sample_type), "mukey")
    unit_tally = build_unit_tally(
        read_table(spark, root, "component"), read_table(spark, root, "comonth"), keys
    )
    chips = _build_soil_chips(
        prefilter_polygons(
            scan_table(spark, root, "mupolygon"), unit_tally.rows, "mukey"
        ),
        grid,
    )
    targets = unit_tally.through(
        chips.groupBy("cell", "mukey").count(), ["cell"], "count"
    )
    pixels = grid.locate(
        raster.pixels(
            raster.subdataset(read_table(spark, root, "raster_tiles"), RAIN_SUBDATASET)
        )
    )
    features = join_left(
        targets,
        [raster.pivot_bands(pixels, ["cell"], FEATURE_BANDS, BAND_PREFIX)],
        ["cell"],
    )
    return workspace.save(
        _add_cell_id(features).drop("cell"),
        f"global_features_{sample_type}",
        replace_schema=True,
    )
