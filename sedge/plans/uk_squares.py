"""Build British National Grid cell features from warning areas, historic floods and land grades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedge.functions import geometry
from sedge.functions.columns import ascii_lower, snake_case_columns
from sedge.functions.grids import CELL_COLUMNS, BritishGrid, square_id, zero_if_sliver
from sedge.operators import cover, graph, overlay, runs, tessellate
from sedge.operators.features import count_classes, distinct_values
from sedge.operators.partitioning import join_lookup, repeat_rows, get_partition_count
from sedge.operators.spatial_join import count_shape_copies
from sedge.plans.layers import (
    FEATURE_LAYERS,
    FLOOD_LAYERS,
    HECTARE_SQUARES,
    uk_polygons,
)
from sedge.sources.geojson import read_layers
from sedge.sources.tables import read_table
from sedge.storage import checkpoint
from sedge.workspace import Workspace

# The classes of the Agricultural Land Classification.
LAND_GRADES = (
    "Grade 1",
    "Grade 2",
    "Grade 3",
    "Grade 4",
    "Grade 5",
    "Non Agricultural",
    "Urban",
    "Exclusion",
)
OTHER_GRADE = "unknown_grade"
FLOOD_FLAGS = {"warning": "flood_warning", "historic": "historical_floods"}


def count_features_by_layer(
    features: DataFrame, layers: Sequence[str], grid: BritishGrid = HECTARE_SQUARES
) -> DataFrame:
    """Return one row per cell that has a chip, with a feature count column for each layer."""
    chips = cover.polygon_cells(
        uk_polygons(features, layers), ["feature_id", "layer_name"], grid
    )
    return count_classes(chips, CELL_COLUMNS, "layer_name", layers)


def count_features_by_square(
    features: DataFrame, grid: BritishGrid = HECTARE_SQUARES
) -> DataFrame:
    """Return one row per cell that has a chip, with counts of warnings, historic floods and parcels by grade."""
    grade = F.col("properties.alc_grade")
    category = (
        F.when(F.col("layer_name") == "warning", FLOOD_FLAGS["warning"])
        .when(F.col("layer_name") == "historic", FLOOD_FLAGS["historic"])
        .when(grade.isin(*LAND_GRADES), grade)
        .otherwise(OTHER_GRADE)
    )
    chips = cover.polygon_cells(
        uk_polygons(features, FEATURE_LAYERS, category.alias("kind")),
        ["feature_id", "kind"],
        grid,
    )
    return snake_case_columns(
        count_classes(
            chips,
            CELL_COLUMNS,
            "kind",
            [*FLOOD_FLAGS.values(), *LAND_GRADES, OTHER_GRADE],
        )
    )


def build_flood_features(
    features: DataFrame, grid: BritishGrid = HECTARE_SQUARES
) -> DataFrame:
    """Build flood flags and grade counts, repeating each cell once per (warning, historic flood) pair.

    Reproduces the rows of a full outer join of the layers' chips from counts, without running the join.
    """
    pair_count = F.expr(
        " * ".join(f"greatest({flag}, 1)" for flag in FLOOD_FLAGS.values())
    )
    flags = {flag: F.expr(f"int({flag} > 0)") for flag in FLOOD_FLAGS.values()}
    return repeat_rows(
        grid.named(count_features_by_square(features, grid)), pair_count
    ).withColumns(flags)


def uk_cell_features(
    spark: SparkSession,
    layer_folder: str,
    workspace: Workspace | None = None,
    resolution: int = 4,
    layers: Sequence[str] = FEATURE_LAYERS,
) -> DataFrame:
    """Build ``uk_flood_features`` from the GeoJSON layers in a folder, skipping invalid polygons.

    Each cell has 0/1 ``flood_warning`` and ``historical_floods`` flags and a parcel count for each grade.
    Cells are repeated once per (warning, historic flood) pair, matching a join of the layers; use
    ``uk_cell_features_distinct`` for one row per cell. Resolution 4 is 100 m.

    ``layers`` gives the source names of the warning, historic flood and land grade layers. A layer missing
    from every file raises an error, since it would otherwise be mistaken for dry land.
    """
    workspace = workspace or Workspace.scratch(spark)
    grid = BritishGrid(resolution)
    features = read_layers(spark, layer_folder, layers, renumber=True)
    features = features.replace(list(layers), list(FEATURE_LAYERS), "layer_name")
    return workspace.save(build_flood_features(features, grid), "uk_flood_features")


def uk_cell_features_distinct(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    resolution: int = 4,
) -> DataFrame:
    """Build the model-ready ``uk_square_features`` table: one row per cell, with binary feature columns."""
    workspace = workspace or Workspace.scratch(spark)
    grid = BritishGrid(resolution)
    counts = grid.named(
        count_features_by_square(read_table(spark, root, "uk_features"), grid)
    )
    flags = [f"int({name} > 0) AS {name}" for name in counts.columns[1:]]
    return workspace.save(counts.selectExpr("index_id", *flags), "uk_square_features")


def grade_columns_from_data(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Save ``land_grades`` pivoted on the grades found, with sanitised column names; return it in long format.

    The saved table has one row of parcel counts per 1 km cell.
    """
    workspace = workspace or Workspace.scratch(spark)
    grid = BritishGrid(3)
    grade = ascii_lower(F.expr("coalesce(nullif(properties.alc_grade, ''), 'unknown')"))
    column_name = F.concat(
        F.lit("alc_"), F.regexp_replace(grade, "[^a-z0-9]", "_")
    ).alias("name")
    parcels = uk_polygons(
        read_table(spark, root, "uk_features"), ["land_class"], column_name
    )
    chips = checkpoint(
        cover.polygon_cells(parcels, ["feature_id", "name"], grid).select(
            *CELL_COLUMNS, "name"
        )
    )
    grade_columns = distinct_values(chips, "name")
    pivoted = workspace.save(
        grid.named(count_classes(chips, CELL_COLUMNS, "name", grade_columns)),
        "land_grades",
        replace_schema=True,
    )
    counts = F.map_from_arrays(F.lit(grade_columns), F.array(*grade_columns)).cast(
        "map<string, bigint>"
    )
    return pivoted.select(
        "index_id", F.explode(counts).alias("column_name", "n_features")
    )


def uk_cell_cover_shares(spark: SparkSession, root: str) -> DataFrame:
    """Compute the share of each 100 m cell covered by warnings, by historic floods and by both.

    Unlike a flag, which any overlap sets, a share reflects the area covered. Area covered by several features
    of the same layer is counted once.
    """
    chips = tessellate.generate_chips(
        uk_polygons(read_table(spark, root, "uk_features"), FLOOD_LAYERS),
        HECTARE_SQUARES,
    )
    # Most chips of a large polygon cover their whole cell, within rounding error, so need no geometry.
    chips = chips.withColumn(
        "fills", HECTARE_SQUARES.cell_area - F.col("chip_area") < 1e-7
    )
    chips = chips.withColumn("geom", F.expr("if(fills, array(), geom)"))
    layer_aggs = (
        "flatten(collect_list(edges) FILTER ({0})) AS {1}",
        "bool_or(fills) FILTER ({0}) AS {1}_fills",
    )
    layer_aggs = [
        F.expr(sql.format(f"WHERE layer_name = '{name}'", name))
        for name in FLOOD_LAYERS
        for sql in layer_aggs
    ]
    union_boundary = geometry.dissolve_boundary(
        F.expr(
            "if(NOT warning_fills AND NOT historic_fills, warning || historic, NULL)"
        )
    )

    def covered_area(name: str) -> Column:
        area_if_full = F.when(F.col(f"{name}_fills"), HECTARE_SQUARES.cell_area)
        return area_if_full.otherwise(geometry.enclosed_area(name)).alias(name)

    areas = (
        overlay.dissolve(chips, [*CELL_COLUMNS, "layer_name", "fills"])
        .groupBy(*CELL_COLUMNS)
        .agg(*layer_aggs)
        .withColumns(
            {
                "either": union_boundary,
                "either_fills": F.expr("warning_fills OR historic_fills"),
            }
        )
        .select(*CELL_COLUMNS, *map(covered_area, (*FLOOD_LAYERS, "either")))
        .selectExpr(
            "*",
            "if(either > 0, least(warning + historic - either, warning, historic), 0) AS `both`",
        )
    )
    shares = [
        F.least(
            zero_if_sliver(f"`{name}`") / HECTARE_SQUARES.cell_area, F.lit(1.0)
        ).alias(f"{name}_share")
        for name in (*FLOOD_LAYERS, "both")
    ]
    return areas.select(HECTARE_SQUARES.cell_id(), *shares)


def uk_grid_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll up counts of 100 m warning and flood cells to 1, 10 and 100 km cells and a grand total (``ALL``).

    ``warned_share`` is the share of flooded cells that also have a warning, which shows gaps in warning
    coverage. It is null where there are no flooded cells.
    """
    count_conditions = {
        "n_squares": "true",
        "n_warning": "warning > 0",
        "n_historic": "historic > 0",
        "n_both": "warning > 0 AND historic > 0",
    }
    km_counts = (
        count_features_by_layer(read_table(spark, root, "uk_features"), FEATURE_LAYERS)
        .groupBy(F.expr("cell_col div 10 AS east"), F.expr("cell_row div 10 AS north"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    levels = "3, east, north, 2, east div 10, north div 10, 1, east div 100, north div 100, 0, 0L, 0L"
    stacked_counts = km_counts.selectExpr(
        f"stack(4, {levels}) AS (resolution, cell_col, cell_row)", *count_conditions
    )
    zero_total = spark.range(1).selectExpr(*["0"] * len(stacked_counts.columns))
    index_id = (
        F.when(F.col("resolution") > 0, square_id("resolution"))
        .otherwise("ALL")
        .alias("index_id")
    )
    return (
        stacked_counts.union(zero_total)
        .groupBy("resolution", *CELL_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .select(
            index_id,
            "resolution",
            *count_conditions,
            F.try_divide("n_both", "n_historic").alias("warned_share"),
        )
    )


def compact_warning_cells(spark: SparkSession, root: str) -> DataFrame:
    """Compact the 10 m warning cells into the smallest set of mixed-resolution national grid cells.

    A parent cell replaces its children when all 100 of them have a warning. Output cells never overlap.
    """
    grid = BritishGrid(5)
    warning_runs = cover.polygon_runs(
        uk_polygons(read_table(spark, root, "uk_features"), ["warning"]),
        ["feature_id"],
        grid,
    )
    compacted = runs.compact_runs(warning_runs, levels=grid.resolution - 1)
    side = F.expr(f"int({grid.side} * pow(10, level)) AS side_m")
    return compacted.select(square_id(f"{grid.resolution} - level"), side)


def uk_metre_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the 1 m cells covered by warnings, historic floods or both within each 1 km cell.

    A cell is counted once if any part of it is covered, however many features overlap it. Only the endpoints
    of each run of cells are computed, so the cost scales with perimeter rather than area.
    """
    polygons = uk_polygons(read_table(spark, root, "uk_features"), FLOOD_LAYERS)
    chips = checkpoint(
        tessellate.generate_chips(
            count_shape_copies(polygons, ["layer_name"]), BritishGrid(3)
        )
    )
    feature_counts = chips.groupBy(*CELL_COLUMNS).agg(
        F.sum("n_copies").alias("n_features")
    )
    # Each 1 km chip is rasterised at 1 m within a single task, so its boundary cells are never shuffled.
    # The chip ID encodes the layer (odd for historic floods) and is the only extra column in the sort.
    chip_id = F.expr("monotonically_increasing_id() * 2 + int(layer_name = 'historic')")
    chips = chips.select(chip_id.alias("number"), "geom").repartition(
        get_partition_count(spark), "number"
    )
    steps = cover.polygon_steps(chips, ["number"], BritishGrid(6))
    steps = steps.withColumn(
        "layer_name", F.expr("if(number % 2 = 1, 'historic', 'warning')")
    )
    count_conditions = {
        "n_warning": "warning > 0",
        "n_historic": "historic > 0",
        "n_both": "warning > 0 AND historic > 0",
    }
    cell_counts = (
        runs.overlay_steps(steps, "layer_name", FLOOD_LAYERS, factor=1000)
        .groupBy(*CELL_COLUMNS)
        .agg(
            *(
                F.expr(f"sum(if({condition}, n_squares, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    return BritishGrid(3).named(
        feature_counts.join(cell_counts, CELL_COLUMNS, "left").fillna(0)
    )


def tessellation_size_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the chip count per layer and resolution, to help choose a resolution before tessellating.

    Feature counts and areas are exact. ``est_chips`` never decreases as the resolution increases.
    """
    polygons = uk_polygons(read_table(spark, root, "uk_features"), None)
    grids = [BritishGrid(resolution) for resolution in BritishGrid.RESOLUTIONS]
    estimates = (
        cover.estimate_chips(polygons, ["feature_id", "layer_name"], grids)
        .groupBy("layer_name", F.expr("int(side) AS side_m"))
        .agg(
            F.count("*").alias("n_features"),
            zero_if_sliver("sum(area_m2)").alias("area_m2"),
            F.sum("chips").alias("chips"),
        )
        .withColumn(
            "resolution",
            F.array_position(
                F.lit([grid.side for grid in grids]), F.col("side_m")
            ).cast("int"),
        )
    )
    running_max = F.max(F.round("chips").cast("bigint")).over(
        Window.partitionBy("layer_name").orderBy("resolution")
    )
    return estimates.select(
        "layer_name",
        "resolution",
        "side_m",
        "n_features",
        "area_m2",
        running_max.alias("est_chips"),
    )


def alert_area_cell_lookup(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Save the ``uk_square_layers`` lookup table, then join each area of interest to it on cell ID alone.

    The areas are the polygons of the ``alert`` layer. Returns each area's number of 100 m cells, and how many
    of them are in the table, have a warning, have flooded, and have flooded but have no warning.
    """
    workspace = workspace or Workspace.scratch(spark)
    features = read_table(spark, root, "uk_features")
    counts = HECTARE_SQUARES.named(count_features_by_layer(features, FEATURE_LAYERS))
    flags = counts.selectExpr(
        "index_id", *(f"{layer} > 0 AS {layer}" for layer in FEATURE_LAYERS)
    )
    return look_up_areas(
        uk_polygons(features, ["alert"]), workspace.save(flags, "uk_square_layers")
    )


def look_up_areas(areas: DataFrame, cell_flags: DataFrame) -> DataFrame:
    """Count each area's 100 m cells: in total, matched in ``cell_flags``, and by warning and flood flag."""
    areas = checkpoint(areas)
    area_counts = (
        HECTARE_SQUARES.named(
            cover.polygon_cells(areas, ["feature_id"], HECTARE_SQUARES)
        )
        .join(cell_flags, "index_id", "left")
        .groupBy("feature_id")
        .agg(
            F.count("*").alias("n_squares"),
            F.count("warning").alias("n_known"),
            F.count_if("warning").alias("n_warning"),
            F.count_if("historic").alias("n_historic"),
            F.expr("count_if(historic AND NOT warning) AS n_unwarned"),
        )
    )
    return areas.select("feature_id").join(area_counts, "feature_id", "left").fillna(0)


def contiguous_flood_zones(spark: SparkSession, root: str) -> DataFrame:
    """Group edge-adjacent flooded 100 m cells into connected zones, each identified by its smallest cell ID.

    Returns one row per flooded cell, with its zone's cell count and how many of those cells have a warning.
    """
    bits = max(HECTARE_SQUARES.limits).bit_length() + 1
    flooded_cells = checkpoint(
        count_features_by_layer(read_table(spark, root, "uk_features"), FLOOD_LAYERS)
        .where("historic > 0")
        .withColumn("node", graph.z_order("cell_col", "cell_row", bits))
    )
    neighbours = F.array(
        graph.z_order("cell_col + 1", "cell_row", bits),
        graph.z_order("cell_col", "cell_row + 1", bits),
    )
    edges = flooded_cells.select(
        F.col("node").alias("src"), F.explode(neighbours).alias("dst")
    )
    edges = edges.join(flooded_cells.select(F.col("node").alias("dst")), "dst", "semi")
    labelled_cells = checkpoint(
        HECTARE_SQUARES.named(graph.connected_components(flooded_cells, edges))
    )
    zones = labelled_cells.groupBy("component").agg(
        F.min("index_id").alias("zone_id"),
        F.count("*").alias("zone_squares"),
        F.expr("count_if(warning > 0) AS zone_warned"),
    )
    return join_lookup(labelled_cells, zones, "component").select(
        "index_id", "zone_id", "zone_squares", "zone_warned"
    )
