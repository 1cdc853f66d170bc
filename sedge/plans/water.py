"""Build stream and open water features for grid cells and soil polygons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions import geometry
from sedge.functions.grids import CELL_COLUMNS, zero_if_sliver
from sedge.functions.projections import CONUS_ALBERS, LON_LAT
from sedge.operators import cover, graph, nearest, overlay, proximity, tessellate, waves
from sedge.operators.features import union_by_name
from sedge.operators.spatial_join import count_shape_copies, distinct_shapes
from sedge.plans.layers import HEXAGONS, prepare_soil_polygons, water_areas, water_lines
from sedge.plans.soil_targets import soil_chips
from sedge.session import run_concurrently
from sedge.sources.tables import read_table
from sedge.storage import checkpoint

DISTANCE_TOLERANCE_M = 0.001


def aggregate_streams_by_cell(hydrography: DataFrame) -> DataFrame:
    """Return the stream count ``n_lines`` and total stream length ``water_line_m`` within each hex cell."""
    segments = cover.line_cells(water_lines(hydrography), ["water_id"], HEXAGONS)
    return segments.groupBy(*CELL_COLUMNS).agg(
        F.count("*").alias("n_lines"), F.sum("length_m").alias("water_line_m")
    )


def water_features_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Compute stream length and open water share per cell, counting overlapping water areas once."""
    hydrography = read_table(spark, root, "hydrography")
    open_water = overlay.dissolve(
        tessellate.generate_chips(water_areas(hydrography), HEXAGONS), CELL_COLUMNS
    )
    share = F.least(geometry.enclosed_area() / HEXAGONS.cell_area, F.lit(1.0))
    open_water = open_water.select(
        *CELL_COLUMNS, F.col("n_parts").alias("n_areas"), share.alias("water_share")
    )
    layers = union_by_name([aggregate_streams_by_cell(hydrography), open_water])
    totals = [
        F.sum(name).alias(name) for name in layers.columns if name not in CELL_COLUMNS
    ]
    return HEXAGONS.named(layers.groupBy(*CELL_COLUMNS).agg(*totals).fillna(0))


def nearest_water_line(spark: SparkSession, root: str) -> DataFrame:
    """Find the nearest stream to each soil cell's centre, with no distance limit.

    ``distance_m`` is measured to the closest point on the line, which need not be a vertex. Ties within 1 mm
    are broken by the smallest ``water_id``. Both columns are null only if there are no streams.
    """
    cells = (
        soil_chips(read_table(spark, root, "mupolygon"))
        .select(*CELL_COLUMNS)
        .distinct()
    )
    centres = checkpoint(
        cells.withColumns(dict(zip("xy", HEXAGONS.centre(*map(F.col, CELL_COLUMNS)))))
    )
    streams = water_lines(read_table(spark, root, "hydrography"))
    nearest_streams = nearest.find_nearest_line(
        centres, CELL_COLUMNS, streams, "water_id", side=500, tie=DISTANCE_TOLERANCE_M
    )
    nearest_streams = nearest_streams.withColumn(
        "distance_m", zero_if_sliver("distance_m")
    )
    return HEXAGONS.named(
        centres.select(*CELL_COLUMNS).join(nearest_streams, CELL_COLUMNS, "left")
    )


def soil_near_water(
    spark: SparkSession, root: str, distance_m: float = 100.0
) -> DataFrame:
    """Find the soil polygons within ``distance_m`` of streams or open water, and count the water features in range.

    The distance is 0 where the geometries touch or one contains the other. For water inside a polygon's hole,
    it is measured to the hole's boundary.
    """
    hydrography = read_table(spark, root, "hydrography")
    soil = distinct_shapes(prepare_soil_polygons(read_table(spark, root, "mupolygon")))
    water_shapes = water_lines(hydrography).selectExpr("geom", "false AS is_area")
    water_shapes = count_shape_copies(
        water_shapes.union(water_areas(hydrography).selectExpr("geom", "true")),
        ["is_area"],
    )
    soil_shapes, water_shapes = run_concurrently(
        spark, checkpoint, [soil.shapes.drop("n_copies"), water_shapes]
    )
    nearby_water = (
        proximity.join_within_distance(
            soil_shapes, water_shapes, distance_m, side=max(2000.0, 10 * distance_m)
        )
        .groupBy("shape_key")
        .agg(
            F.expr("sum(if(other_is_area, 0, other_n_copies)) AS n_lines"),
            F.expr("sum(if(other_is_area, other_n_copies, 0)) AS n_areas"),
            zero_if_sliver("min(distance_m)").alias("distance_m"),
        )
    )
    return soil.rows.join(nearby_water, "shape_key").drop("shape_key")


def steps_to_open_water(spark: SparkSession, root: str) -> DataFrame:
    """Compute the hop count over mapped land from each soil cell to the nearest cell with open water.

    ``source_cell_id`` identifies that cell, with ties broken by the smallest cell ID. It and ``n_steps`` are
    null where no water is reachable.
    """
    land = soil_chips(read_table(spark, root, "mupolygon")).selectExpr(
        *CELL_COLUMNS, "true AS is_land"
    )
    water = cover.polygon_cells(
        water_areas(read_table(spark, root, "hydrography")), ["water_id"], HEXAGONS
    )
    cells = (
        land.union(water.selectExpr(*CELL_COLUMNS, "false"))
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("bool_or(is_land) AS is_land"),
            F.expr("bool_or(NOT is_land) AS has_water"),
        )
        .where("is_land")
        .withColumn("value", F.when(F.col("has_water"), HEXAGONS.cell_id()))
    )
    filled_cells = waves.fill_from_neighbours(cells, [], "min")
    return filled_cells.select(
        HEXAGONS.cell_id(),
        F.col("wave").alias("n_steps"),
        F.col("value").alias("source_cell_id"),
    )


def upstream_water_length(spark: SparkSession, root: str) -> DataFrame:
    """Compute the count and total length of all streams that drain into each stream, as a proxy for flow.

    A line flows into the lines that start at its last stored vertex. The graph uses these endpoints as nodes,
    which avoids generating every pair of lines at a junction.
    """
    first_part = "flatten(geom)[0]"
    last_part = "element_at(flatten(geom), -1)"
    lines = checkpoint(
        water_lines(read_table(spark, root, "hydrography"), LON_LAT)
        .withColumn("metric", geometry.reproject("geom", LON_LAT, CONUS_ALBERS))
        .withColumn("edges", geometry.edge_list("metric"))
        .select(
            "water_id",
            geometry.total_length().alias("length_m"),
            F.expr(
                f"struct({first_part}.x[0] AS lon, {first_part}.y[0] AS lat) AS head"
            ),
            F.expr(
                f"struct(element_at({last_part}.x, -1) AS lon, element_at({last_part}.y, -1) AS lat) AS mouth"
            ),
        )
    )
    z_order_key = graph.z_order(
        "floor((point.lon + 180) * 100)", "floor((point.lat + 90) * 100)", bits=16
    )
    junctions = checkpoint(
        lines.selectExpr(
            "stack(2, head, 0, 0D, mouth, 1, length_m) AS (point, n_lines, metres)"
        )
        .groupBy("point")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("metres").alias("metres"))
        .orderBy(z_order_key, "point")
    )
    junctions = junctions.withColumn("node", F.monotonically_increasing_id())
    endpoints = junctions.select("point", "node")
    lines = checkpoint(
        lines.join(endpoints.toDF("head", "src"), "head").join(
            endpoints.toDF("mouth", "dst"), "mouth"
        )
    )
    totals = graph.upstream_totals(junctions, lines, ["n_lines", "metres"])
    return (
        lines.join(totals.withColumnRenamed("node", "src"), "src")
        .join(totals.selectExpr("node AS dst", "n_lines AS n_below"), "dst")
        # Avoid double counting: a line in a cycle is already included in its source node's upstream totals.
        .withColumn("own", F.expr("int(n_below > n_lines)"))
        .select(
            "water_id",
            zero_if_sliver("length_m").alias("length_m"),
            F.expr("bigint(n_lines) + own AS n_upstream"),
            zero_if_sliver("metres + own * length_m").alias("upstream_m"),
        )
    )
