"""Compute per-cell road features and the impact of floods on the road network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions import geometry, labels
from sedge.functions.grids import CELL_COLUMNS, zero_if_sliver
from sedge.functions.projections import LON_LAT
from sedge.operators import cover, graph, measures, proximity, raster
from sedge.operators.features import restrict, sieve, union_by_name
from sedge.operators.partitioning import join_lookup
from sedge.operators.spatial_join import distinct_shapes, expand_pairs
from sedge.plans.layers import HEXAGONS, road_lines, prepare_soil_polygons, water_lines
from sedge.plans.soil_targets import find_flood_prone_cells
from sedge.session import run_concurrently
from sedge.sources.tables import read_table, scan_table, repartition_small_input
from sedge.storage import checkpoint

# Road class codes.
PRIMARY, SECONDARY = "S1100", "S1200"


def aggregate_roads_by_cell(roads: DataFrame) -> DataFrame:
    """Compute the road count ``n_roads``, total length ``road_m`` and length by class within each hex cell."""
    is_primary, is_secondary = (
        F.col("mtfcc").eqNullSafe(code) for code in (PRIMARY, SECONDARY)
    )
    class_conditions = {
        "primary_m": is_primary,
        "secondary_m": is_secondary,
        "other_m": ~is_primary & ~is_secondary,
    }
    length_aggs = [
        F.sum(F.when(condition, F.col("length_m")).otherwise(0.0)).alias(name)
        for name, condition in class_conditions.items()
    ]
    road_cells = cover.line_cells(
        road_lines(roads, "mtfcc"), ["road_id", "mtfcc"], HEXAGONS
    )
    return road_cells.groupBy(*CELL_COLUMNS).agg(
        F.count("*").alias("n_roads"), F.sum("length_m").alias("road_m"), *length_aggs
    )


def road_length_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Compute per-cell road features: the number of roads crossing the cell and their length by class.

    Lines are clipped at cell boundaries, so a road is counted even in cells where it has no vertex. Lengths
    are in metres.
    """
    return HEXAGONS.named(aggregate_roads_by_cell(read_table(spark, root, "roads")))


def road_water_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Find road-stream intersections: the bridges, culverts and fords that flood first.

    Returns one row per road and stream that cross or touch. ``n_crossings`` counts the separate points and
    overlapping sections they share; the westernmost is returned in EPSG:5070, with its cell.
    """
    layers = road_lines(read_table(spark, root, "roads")), water_lines(
        read_table(spark, root, "hydrography")
    )
    roads, streams = run_concurrently(spark, distinct_shapes, layers)
    crossings = proximity.find_line_intersections(
        roads.shapes, streams.shapes, side=500
    )
    return HEXAGONS.locate(expand_pairs(crossings, roads.rows, streams.rows)).select(
        "road_id",
        F.col("other_water_id").alias("water_id"),
        "n_crossings",
        F.col("x").alias("first_x"),
        F.col("y").alias("first_y"),
        HEXAGONS.cell_id(),
    )


def flood_prone_road_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Compute the length of each road within map units that have a frequently flooded soil component.

    Returns ``length_m``, ``prone_m`` and their ratio for every valid road. A section covered by multiple
    polygons is counted once.
    """
    flood_prone_months = read_table(spark, root, "comonth").where(
        labels.flood_rating() >= labels.FLOOD_PRONE_RATING
    )
    flood_prone_components = restrict(
        scan_table(spark, root, "component"), flood_prone_months, "cokey"
    )
    mupolygon = scan_table(spark, root, "mupolygon")
    # mukey can be heavily skewed, so join only IDs on it and shuffle geometries by objectid.
    flood_prone_ids = checkpoint(
        restrict(
            mupolygon.select("objectid", "mukey"), flood_prone_components, "mukey"
        ).select("objectid")
    )
    flood_prone_polygons = prepare_soil_polygons(
        repartition_small_input(
            sieve(mupolygon, flood_prone_ids, "objectid").join(
                flood_prone_ids, "objectid", "semi"
            ),
            like=mupolygon,
        )
    )
    roads = checkpoint(road_lines(read_table(spark, root, "roads"), "mtfcc"))
    return (
        measures.compute_line_lengths(roads, ["road_id", "mtfcc"])
        .join(
            proximity.compute_covered_length(
                roads, "road_id", flood_prone_polygons, side=1000
            ),
            "road_id",
            "left",
        )
        .select(
            "road_id",
            "mtfcc",
            zero_if_sliver("length_m").alias("length_m"),
            zero_if_sliver("least(coalesce(covered_m, 0), length_m)").alias("prone_m"),
        )
        .selectExpr("*", "coalesce(try_divide(prone_m, length_m), 0) AS prone_share")
    )


def roads_cut_off_by_floods(spark: SparkSession, root: str) -> DataFrame:
    """Mark non-primary roads in flood-prone cells as closed, and find open roads with no path to a primary road.

    Roads are connected if they share a stored vertex. ``network_id`` is the smallest road ID in a connected
    component.
    """
    roads = road_lines(read_table(spark, root, "roads"), "mtfcc", srid=LON_LAT)
    roads = checkpoint(
        roads.selectExpr(
            "road_id AS node", f"mtfcc <=> '{PRIMARY}' AS is_primary", "geom"
        )
    )
    vertices = roads.select(
        "node", "is_primary", geometry.vertices()
    ).withColumnsRenamed({"x": "lon", "y": "lat"})
    non_primary_vertices = raster.assign_cells(
        vertices.where("NOT is_primary"), HEXAGONS
    )
    closed_roads = checkpoint(
        non_primary_vertices.join(
            find_flood_prone_cells(spark, root), CELL_COLUMNS, "semi"
        )
        .select("node")
        .distinct()
    )

    # Link each road only to the smallest road ID at its junction, to avoid generating all pairwise edges.
    open_vertices = vertices.join(closed_roads, "node", "anti")
    junctions = open_vertices.groupBy("lon", "lat").agg(
        F.min("node").alias("dst"), F.max("node").alias("last")
    )
    edges = join_lookup(
        open_vertices, junctions.where("dst < last"), ["lon", "lat"]
    ).selectExpr("node AS src", "dst")
    road_components = checkpoint(
        graph.connected_components(
            roads.drop("geom").join(closed_roads, "node", "anti"), edges
        )
    )
    networks = road_components.groupBy("component").agg(
        F.expr("if(bool_or(is_primary), 'connected', 'cut_off') AS status"),
        F.min("node").alias("network_id"),
        F.count("*").alias("network_roads"),
    )
    road_status = union_by_name(
        [
            join_lookup(road_components, networks, "component"),
            closed_roads.withColumn("status", F.lit("closed")),
        ]
    )
    return road_status.selectExpr(
        "node AS road_id", "status", "network_id", "network_roads"
    )
