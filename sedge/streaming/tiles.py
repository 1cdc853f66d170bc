"""Streaming jobs for the raster tile feed.

No watermark is set because late tiles must always be processed. The deduplication state stores only
tile IDs, not pixel data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions.grids import CELL_COLUMNS
from sedge.operators import raster
from sedge.operators.features import union_by_name
from sedge.plans.layers import HEXAGONS
from sedge.plans.soil_targets import find_flood_prone_cells
from sedge.plans.weather import RAIN_SUBDATASET
from sedge.sinks.keyed_table import KeyedTable
from sedge.storage import checkpoint
from sedge.streaming.feed import Feed
from sedge.workspace import Workspace

HEAVY_RAIN_MM = 25.0

_CELL_RAIN_SCHEMA = "cell_id string, band_id int, n_pixels bigint, measure double, last_received_at timestamp"
_ALERT_SCHEMA = """tile_id bigint, cell_id string, band_id int, received_at timestamp, n_heavy bigint, peak_mm double,
    target double"""
_ARRIVAL_SCHEMA = """day_start timestamp, subdataset string, n_deliveries bigint, n_tiles bigint, n_failed bigint,
    min_band int, max_band int, good_share double"""


def stream_weather_table(
    spark: SparkSession, feed: Feed, workspace: Workspace
) -> DataFrame:
    """Maintain the mean rainfall per cell and day in ``cell_rain``, upserting only the cells that change."""
    table = KeyedTable(
        spark, workspace.path("cell_rain"), _CELL_RAIN_SCHEMA, ["cell_id", "band_id"]
    )
    tiles_df = raster.deduplicate_tiles(
        raster.subdataset(feed.read(spark, "raster_tiles"), RAIN_SUBDATASET)
    )
    cell_rain_df = (
        raster.assign_cells(raster.pixels(tiles_df), HEXAGONS)
        .groupBy(*CELL_COLUMNS, "band_id")
        .agg(
            F.count("*").alias("n_pixels"),
            F.avg("value").alias("measure"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    feed.run(HEXAGONS.named(cell_rain_df), workspace, "cell_rain", table.commit)
    return table.read()


def stream_rain_alerts(
    spark: SparkSession,
    root: str,
    feed: Feed,
    workspace: Workspace,
    heavy_mm: float = HEAVY_RAIN_MM,
) -> DataFrame:
    """Write an alert to ``rain_alerts``, exactly once, for each tile with heavy rain on a flood-prone cell.

    The first run derives the monitored cells from the soil tables in ``root`` and saves them as ``watched_cells``.
    """
    table = KeyedTable(
        spark, workspace.path("rain_alerts"), _ALERT_SCHEMA, ["tile_id", "cell_id"]
    )
    if not workspace.has("watched_cells"):
        workspace.save(
            HEXAGONS.named(find_flood_prone_cells(spark, root)), "watched_cells"
        )
    watched_cells_df = workspace.table("watched_cells")

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        heavy_rain_df = (
            raster.assign_cells(
                raster.pixels(batch_df).where(F.col("value") >= heavy_mm), HEXAGONS
            )
            .groupBy("tile_id", *CELL_COLUMNS, "band_id", "received_at")
            .agg(F.count("*").alias("n_heavy"), F.max("value").alias("peak_mm"))
        )
        # Checkpoint first: streaming state is only committed if the whole batch is consumed, and a join
        # with an empty table would skip reading it.
        alerts_df = checkpoint(HEXAGONS.named(heavy_rain_df)).join(
            watched_cells_df, "cell_id"
        )
        table.commit(alerts_df, batch_id)

    heavy_rain_tiles_df = raster.subdataset(
        feed.read(spark, "raster_tiles"), RAIN_SUBDATASET
    ).where(F.array_max("pixels") >= heavy_mm)
    feed.run(
        raster.deduplicate_tiles(heavy_rain_tiles_df),
        workspace,
        "rain_alerts",
        write_alerts,
    )
    return table.read()


def stream_tile_arrivals(
    spark: SparkSession, feed: Feed, workspace: Workspace
) -> DataFrame:
    """Maintain ingestion metrics per UTC day and subdataset in ``tile_arrivals``.

    Tracks deliveries (including duplicates), distinct tiles, failed tiles and the fraction of valid pixels.
    """
    table = KeyedTable(
        spark,
        workspace.path("tile_arrivals"),
        _ARRIVAL_SCHEMA,
        ["day_start", "subdataset"],
    )
    day_start_expr = "timestamp_seconds(floor(unix_seconds(received_at) / 86400) * 86400) AS day_start"
    deliveries_df = feed.read(spark, "raster_tiles").selectExpr("*", day_start_expr)
    tile_stats_df = deliveries_df.selectExpr(
        "day_start",
        "subdataset",
        "tile_id",
        "band_id",
        f"if({raster.HAS_PIXELS}, size(pixels), 0) AS n_pixels",
        f"if({raster.HAS_PIXELS}, size(filter(pixels, pixel -> {raster.is_valid_pixel_sql('pixel')})), 0) AS n_good",
    )
    daily_stats_df = (
        union_by_name(
            [
                deliveries_df.select("day_start", "subdataset"),
                raster.deduplicate_tiles(tile_stats_df),
            ]
        )
        .groupBy("day_start", "subdataset")
        .agg(
            F.expr("count_if(tile_id IS NULL) AS n_deliveries"),
            F.count("tile_id").alias("n_tiles"),
            F.expr("count_if(n_pixels = 0) AS n_failed"),
            F.min("band_id").alias("min_band"),
            F.max("band_id").alias("max_band"),
            F.try_divide(F.sum("n_good"), F.sum("n_pixels")).alias("good_share"),
        )
    )
    feed.run(daily_stats_df, workspace, "tile_arrivals", table.commit)
    return table.read()
