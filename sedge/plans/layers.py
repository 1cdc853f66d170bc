"""Select the valid geometries of each raw layer. Invalid geometries are dropped without failing the job.

Each function keeps the row's ID, any additional requested columns, and ``geom``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge.functions import geojson, geometry
from sedge.functions.columns import evaluate_once
from sedge.functions.grids import BritishGrid, HexGrid
from sedge.functions.projections import (
    BRITISH_GRID,
    CONUS_ALBERS,
    LON_LAT,
    WEB_MERCATOR,
)
from sedge.sources.tables import repartition_small_input

HEXAGONS = HexGrid(7)
HECTARE_SQUARES = BritishGrid(4)

SOIL_SRIDS = (CONUS_ALBERS, LON_LAT, WEB_MERCATOR)
FLOOD_LAYERS = ("warning", "historic")
FEATURE_LAYERS = (*FLOOD_LAYERS, "land_class")


def _select_valid_geometries(
    df: DataFrame, columns: Sequence, geom: Column, srid: int
) -> DataFrame:
    valid_geometries = df.select(*columns, evaluate_once(geom).alias("geom")).where(
        "geom IS NOT NULL"
    )
    return valid_geometries.withMetadata("geom", {"srid": srid})


def prepare_soil_polygons(
    mupolygon: DataFrame, *columns: str, srid: int = CONUS_ALBERS, orient: bool = True
) -> DataFrame:
    """Return valid soil polygons with ``objectid`` and ``mukey``, each reprojected from its source SRID.

    Rows with an unsupported SRID are dropped.
    """
    geom = geometry.prepare_polygon("shape", F.col("shape_srid"), srid, orient)
    supported_polygons = mupolygon.where(F.col("shape_srid").isin(*SOIL_SRIDS))
    return _select_valid_geometries(
        supported_polygons, ["objectid", "mukey", *columns], geom, srid
    )


def road_lines(roads: DataFrame, *columns: str, srid: int = CONUS_ALBERS) -> DataFrame:
    """Deduplicate roads by ``road_id`` and return those with a valid line geometry."""
    unique_roads = repartition_small_input(roads.dropDuplicates(["road_id"]))
    return _select_valid_geometries(
        unique_roads,
        ["road_id", *columns],
        geometry.prepare_line("geom_0", LON_LAT, srid),
        srid,
    )


def water_lines(hydrography: DataFrame, srid: int = CONUS_ALBERS) -> DataFrame:
    lines = hydrography.where("layer_name = 'line'")
    return _select_valid_geometries(
        lines, ["water_id"], geometry.prepare_line("geom_0", LON_LAT, srid), srid
    )


def water_areas(hydrography: DataFrame) -> DataFrame:
    areas = hydrography.where("layer_name = 'area'")
    return _select_valid_geometries(
        areas,
        ["water_id"],
        geometry.prepare_polygon("geom_0", LON_LAT, CONUS_ALBERS),
        CONUS_ALBERS,
    )


def uk_polygons(
    features: DataFrame,
    layers: Sequence[str] | None,
    *columns: Column | str,
    orient: bool = True
) -> DataFrame:
    """Return valid polygons from ``layers`` (all layers if None), with ``feature_id`` and ``layer_name``.

    ``columns`` may reference the feature's ``properties``.
    """
    if layers is not None:
        features = features.where(F.col("layer_name").isin(*layers))
    geom = geometry.prepare_polygon("geom", BRITISH_GRID, BRITISH_GRID, orient)
    return _select_valid_geometries(
        geojson.parse_features(features),
        ["feature_id", "layer_name", *columns],
        geom,
        BRITISH_GRID,
    )


def land_grade() -> Column:
    """Return a parcel's grade without normalisation, or ``unknown`` if it is null."""
    return F.expr("coalesce(properties.alc_grade, 'unknown') AS alc_grade")
