"""Geometry outputs for the British National Grid layers: chips, map exports and exact overlaps between layers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions import geometry
from sedge.functions.columns import evaluate_once
from sedge.functions.grids import (
    CELL_COLUMNS,
    SLIVER_THRESHOLD,
    BritishGrid,
    SquareGrid,
    zero_if_sliver,
)
from sedge.functions.projections import BRITISH_GRID, LON_LAT
from sedge.operators import cover, overlay, tessellate
from sedge.operators.spatial_join import (
    DistinctShapes,
    distinct_shapes,
    expand_pairs,
    tile_polygons,
    tile_join,
)
from sedge.plans.ingest import DEGREE_BOUNDS
from sedge.plans.layers import FLOOD_LAYERS, HECTARE_SQUARES, land_grade, uk_polygons
from sedge.sinks.files import preview, write_features
from sedge.sources.tables import read_table
from sedge.storage import checkpoint
from sedge.workspace import Workspace

OVERLAP_TILE_M = 500
_PAIR_KEYS = ["shape_key", "other_shape_key"]


def _build_warning_chips(spark: SparkSession, root: str) -> DataFrame:
    warnings = uk_polygons(
        read_table(spark, root, "uk_features"), ["warning"], "properties.qdial"
    )
    return HECTARE_SQUARES.named(
        tessellate.generate_chips(warnings.drop("layer_name"), HECTARE_SQUARES)
    )


def _to_valid_wkb() -> Column:
    """Repair ``geom`` and encode it as WKB. Clipping can join parts with zero-width edges, which other tools reject."""
    return geometry.to_wkb(
        geometry.repair_polygon("geom", BRITISH_GRID, BRITISH_GRID)
    ).alias("wkb")


def warning_area_chips(spark: SparkSession, root: str) -> DataFrame:
    """Tessellate flood warning areas of any size into one chip per area and 100 m cell, as valid WKB.

    Each chip keeps its area's dial code ``qdial``. ``is_core`` marks the chips that fully cover their cell.
    """
    return _build_warning_chips(spark, root).select(
        "feature_id", "index_id", "qdial", "chip_area", "is_core", _to_valid_wkb()
    )


def uk_layer_chips(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    resolution: int = 4,
) -> DataFrame:
    """Save historic flood and land grade chips, with their geometries, as ``uk_layer_chips`` for maps and joins."""
    workspace = workspace or Workspace.scratch(spark)
    grid = BritishGrid(resolution)
    polygons = uk_polygons(
        read_table(spark, root, "uk_features"),
        ["historic", "land_class"],
        "properties.alc_grade",
    )
    output_columns = [
        "feature_id",
        "layer_name",
        "alc_grade",
        "chip_area",
        "is_core",
        _to_valid_wkb(),
    ]
    return workspace.save(
        tessellate.generate_chips(polygons, grid).select(
            grid.cell_id(), *output_columns
        ),
        "uk_layer_chips",
    )


def map_preview_geojson(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    rows: int = 10_000,
) -> DataFrame:
    """Write up to ``rows`` warning chips to ``map_preview`` as newline-delimited GeoJSON for a map viewer."""
    workspace = workspace or Workspace.scratch(spark)
    preview_chips = checkpoint(
        preview(
            _build_warning_chips(spark, root), rows, order=["index_id", "feature_id"]
        )
    )
    repaired_geom = geometry.repair_polygon("geom", BRITISH_GRID, BRITISH_GRID).alias(
        "geom"
    )
    preview_chips = preview_chips.select(
        "index_id", "feature_id", "qdial", "chip_area", repaired_geom
    )
    return write_features(
        preview_chips, ["index_id", "qdial"], workspace.path("map_preview")
    )


def reproject_uk_features(spark: SparkSession, root: str) -> DataFrame:
    """Reproject the features within the national grid extent to WGS84, for web maps and external datasets.

    Uses a seven-parameter datum transformation, accurate to a few metres. Ring and vertex order is
    preserved, and identical vertices remain identical.
    """
    max_easting, max_northing = BritishGrid.EXTENT
    return (
        uk_polygons(read_table(spark, root, "uk_features"), None, orient=False)
        .select("*", *geometry.bounds())
        .where(
            f"xmin >= 0 AND ymin >= 0 AND xmax <= {max_easting} AND ymax <= {max_northing}"
        )
        .select(
            "feature_id",
            "layer_name",
            evaluate_once(geometry.reproject("geom", BRITISH_GRID, LON_LAT)).alias(
                "geom"
            ),
        )
        .select(
            "feature_id",
            "layer_name",
            geometry.n_points().alias("n_points"),
            *geometry.bounds(names=DEGREE_BOUNDS),
            geometry.to_wkb().alias("geom"),
        )
    )


def simplify_map_outlines(
    spark: SparkSession, root: str, tolerance_m: float = 10.0
) -> DataFrame:
    """Simplify warning and flood polygons, preserving validity, so that whole layers can be rendered on a map.

    No boundary moves by more than ``tolerance_m``, and all parts and holes are preserved. ``n_points`` is the
    original vertex count and ``n_kept`` is the number remaining in ``wkb``.
    """
    simplified = uk_polygons(
        read_table(spark, root, "uk_features"), FLOOD_LAYERS, orient=False
    ).select(
        "feature_id",
        geometry.n_points().alias("n_points"),
        evaluate_once(geometry.simplify_polygon("geom", tolerance_m)).alias("geom"),
    )
    return simplified.select(
        "feature_id",
        "n_points",
        geometry.n_points().alias("n_kept"),
        geometry.to_wkb().alias("wkb"),
    )


def dissolve_land_grades(spark: SparkSession, root: str) -> DataFrame:
    """Dissolve parcels into one geometry per grade and 10 km map sheet.

    Shared boundaries are removed and overlapping area is counted once. Each row includes the parcel count,
    the area and the total boundary length.
    """
    sheet_grid = BritishGrid(2)
    parcels = uk_polygons(
        read_table(spark, root, "uk_features"), ["land_class"], land_grade()
    )
    chips = tessellate.generate_chips(parcels.select("alc_grade", "geom"), sheet_grid)
    return overlay.dissolve(chips, [*CELL_COLUMNS, "alc_grade"]).select(
        sheet_grid.cell_id(),
        "alc_grade",
        F.col("n_parts").alias("n_parcels"),
        geometry.enclosed_area().alias("area_m2"),
        geometry.total_length().alias("boundary_m"),
        geometry.to_wkb(geometry.polygon_from_boundary("edges")).alias("wkb"),
    )


def _read_distinct_shapes(
    spark: SparkSession,
    root: str,
    layers: Sequence[str],
    *columns: Column | str,
    within: Sequence[str] = (),
) -> DistinctShapes:
    polygons = uk_polygons(read_table(spark, root, "uk_features"), layers, *columns)
    return distinct_shapes(
        polygons.withColumn("area_m2", geometry.area()), ["layer_name", *within]
    )


def _filter_layer(df: DataFrame, layer_name: str) -> DataFrame:
    return df.where(F.col("layer_name") == layer_name).drop("layer_name")


def warning_history_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Join warnings to the historic floods they share a 100 m cell with, and compute the exact intersection area.

    A pair with an ``overlap_m2`` of 0 is a false positive in the cell-level features.
    ``flood_share`` is the intersection area divided by the historic flood's area.
    """
    shapes, features = _read_distinct_shapes(spark, root, FLOOD_LAYERS)
    cells = cover.polygon_cells(
        shapes, ["layer_name", "shape_key"], HECTARE_SQUARES
    ).drop("chip_area")
    cells = checkpoint(cells).withColumns(
        dict(zip(geometry.BBOX_COLUMNS, map(F.col, CELL_COLUMNS * 2)))
    )
    shared_cell_counts = (
        tile_join(_filter_layer(cells, "warning"), _filter_layer(cells, "historic"))
        .groupBy(*_PAIR_KEYS)
        .count()
    )
    tiles = checkpoint(tile_polygons(shapes, OVERLAP_TILE_M))
    overlaps = overlay.sum_intersection_area(
        tile_join(_filter_layer(tiles, "warning"), _filter_layer(tiles, "historic")),
        _PAIR_KEYS,
    )
    pairs = shared_cell_counts.join(overlaps, _PAIR_KEYS, "left").withColumn(
        "overlap_m2", zero_if_sliver("overlap_m2")
    )
    return expand_pairs(
        pairs, _filter_layer(features, "warning"), _filter_layer(features, "historic")
    ).selectExpr(
        "feature_id AS warning_id",
        "other_feature_id AS historic_id",
        "count AS n_squares",
        "overlap_m2",
        "least(overlap_m2 / other_area_m2, 1) AS flood_share",
    )


def unwarned_flood_area(spark: SparkSession, root: str) -> DataFrame:
    """Compute the area of each historic flood that lies inside and outside warning areas.

    Area covered by several warnings is counted once; ``n_warnings`` counts the warnings that overlap the flood.
    """
    shapes, features = _read_distinct_shapes(spark, root, FLOOD_LAYERS)
    tiles = checkpoint(tile_polygons(shapes, OVERLAP_TILE_M))
    flood_tiles = _filter_layer(tiles, "historic")
    warning_counts = (
        overlay.sum_intersection_area(
            tile_join(flood_tiles, _filter_layer(tiles, "warning")),
            [*_PAIR_KEYS, "other_n_copies"],
        )
        .where(F.col("overlap_m2") > SLIVER_THRESHOLD)
        .groupBy("shape_key")
        .agg(F.sum("other_n_copies").alias("n_warnings"))
    )
    dissolved_warnings = overlay.dissolve(
        tessellate.clip_to_cells(
            _filter_layer(shapes, "warning"), SquareGrid(OVERLAP_TILE_M)
        ),
        CELL_COLUMNS,
    )
    overlaps = overlay.sum_intersection_area(
        flood_tiles.join(
            dissolved_warnings.withColumnRenamed("edges", "other_edges"), CELL_COLUMNS
        ),
        ["shape_key"],
    )
    return (
        _filter_layer(features, "historic")
        .join(overlaps, "shape_key", "left")
        .join(warning_counts, "shape_key", "left")
        .fillna(0)
        .select(
            "feature_id",
            zero_if_sliver("area_m2").alias("area_m2"),
            zero_if_sliver("least(overlap_m2, area_m2)").alias("warned_m2"),
            zero_if_sliver("area_m2 - overlap_m2").alias("unwarned_m2"),
            "n_warnings",
        )
    )


def farmland_exposure_by_warning(spark: SparkSession, root: str) -> DataFrame:
    """Report the hectares of each farmland grade inside each flood warning area.

    Returns one row per warning and grade whose geometries overlap. Overlapping parcels are counted separately,
    so a warning's shares may sum to more than 1.
    """
    grade = F.when(F.col("layer_name") == "land_class", land_grade()).alias("alc_grade")
    layers = ["warning", "land_class"]
    shapes, features = _read_distinct_shapes(
        spark, root, layers, "properties.qdial", grade, within=["alc_grade"]
    )
    tiles = checkpoint(tile_polygons(shapes, OVERLAP_TILE_M))
    candidate_pairs = tile_join(
        _filter_layer(tiles, "warning"), _filter_layer(tiles, "land_class")
    )
    exposure = (
        overlay.sum_intersection_area(
            candidate_pairs, [*_PAIR_KEYS, "other_alc_grade", "other_n_copies"]
        )
        .where(F.col("overlap_m2") > SLIVER_THRESHOLD)
        .groupBy("shape_key", "other_alc_grade")
        .agg(
            F.sum("other_n_copies").alias("n_parcels"),
            F.expr("sum(other_n_copies * overlap_m2) AS exposed_m2"),
        )
    )
    return (
        _filter_layer(features, "warning")
        .join(exposure, "shape_key")
        .selectExpr(
            "feature_id AS warning_id",
            "other_alc_grade AS alc_grade",
            "qdial",
            "n_parcels",
            "exposed_m2 / 10000 AS hectares",
            "exposed_m2 / area_m2 AS warning_share",
        )
    )
