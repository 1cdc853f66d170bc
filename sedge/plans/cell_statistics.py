"""Diagnostics to run before training: neighbourhood statistics, hotspots, feature profiles and data leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions.grids import CELL_COLUMNS
from sedge.operators.features import join_left
from sedge.operators.partitioning import join_lookup
from sedge.plans.layers import HEXAGONS
from sedge.plans.soil_targets import (
    compute_cell_means,
    prefilter_polygons,
    aggregate_chips_by_unit,
)
from sedge.plans.weather import BAND_COLUMNS, aggregate_weather_by_cell
from sedge.sources.tables import read_table, scan_table
from sedge.storage import checkpoint

SOIL_INPUTS = ["comppct_r", "slope_r", "elev_r", "airtempa_r"]
CELL_INPUTS = SOIL_INPUTS + BAND_COLUMNS

# Standard deviations below this are treated as floating-point error in a constant column.
MIN_SPREAD = 1e-9
# Critical z-score for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def read_cell_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Return every cell that has a ``target``, with its nullable soil and weather features."""
    weather = aggregate_weather_by_cell(read_table(spark, root, "raster_tiles"))
    return join_left(
        compute_cell_means(spark, root, SOIL_INPUTS), [weather], CELL_COLUMNS
    )


def neighbourhood_targets(spark: SparkSession, root: str) -> DataFrame:
    """Smooth the flood target over two rings of neighbours, halving the weight with each ring.

    Cells without a target are excluded rather than treated as 0. Also returns each ring's cell count and mean.
    """
    agg_exprs = ["max(target) FILTER (WHERE steps = 0) AS target"]
    agg_exprs += [f"int(count_if(steps = {ring})) AS n_ring{ring}" for ring in (1, 2)]
    agg_exprs += [
        f"avg(target) FILTER (WHERE steps = {ring}) AS ring{ring}_mean"
        for ring in (1, 2)
    ]
    agg_exprs += [
        "sum(target * shiftright(4, steps)) / sum(shiftright(4, steps)) AS smoothed"
    ]
    cells = (
        HEXAGONS.around(compute_cell_means(spark, root), 2)
        .groupBy(*CELL_COLUMNS)
        .agg(*map(F.expr, agg_exprs))
    )
    return HEXAGONS.named(cells.where("target IS NOT NULL"))


def flood_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Identify flood hot spots and cold spots using the Getis-Ord Gi* statistic.

    ``gi_z`` compares a cell and its six neighbours with all cells. ``spot`` is ``hot`` above 1.96 and
    ``cold`` below -1.96.
    """
    targets = checkpoint(compute_cell_means(spark, root))
    n, mean, stddev = (
        targets.agg(F.count("*"), F.avg("target"), F.stddev_pop("target"))
        .na.fill(0)
        .first()
    )
    n_local = F.col("n_local").cast("double")
    z = (F.col("local_sum") - mean * n_local) / (
        stddev * F.sqrt(n_local * (n - n_local) / max(n - 1, 1))
    )
    gi_z = F.when((n_local < n) & F.lit(stddev >= MIN_SPREAD), z).alias("gi_z")
    spot = F.when(F.col("gi_z") > SIGNIFICANT_Z, "hot").when(
        F.col("gi_z") < -SIGNIFICANT_Z, "cold"
    )
    return (
        HEXAGONS.around(targets, 1)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("max(target) FILTER (WHERE steps = 0) AS target"),
            F.expr("int(count(*)) AS n_local"),
            F.sum("target").alias("local_sum"),
        )
        .where("target IS NOT NULL")
        .select(HEXAGONS.cell_id(), "target", "n_local", gi_z)
        .withColumn("spot", spot.otherwise("none"))
    )


def feature_target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Profile each cell feature: null count, summary statistics and correlation with the target.

    Returns one row per feature, computed over cells with a target. The Pearson ``correlation`` is null if
    the feature or the target is constant.
    """

    def build_profile_expr(name: str) -> str:
        stddevs = (
            f"stddev_pop({name}), stddev_pop(target) FILTER (WHERE {name} IS NOT NULL)"
        )
        correlation = f"covar_pop({name}, target) / ({stddevs.replace(', ', ' * ')})"
        return f"""struct(
            '{name}' AS feature_name, count({name}) AS n_values, count_if({name} IS NULL) AS n_missing,
            avg({name}) AS mean_value, min({name}) AS min_value, max({name}) AS max_value,
            stddev_pop({name}) AS stddev_value,
            if(least({stddevs}) >= {MIN_SPREAD}, {correlation}, NULL) AS correlation)"""

    profiles = read_cell_inputs(spark, root).selectExpr(
        f"array({', '.join(map(build_profile_expr, CELL_INPUTS))}) AS profiles"
    )
    return profiles.select(F.inline("profiles"))


def split_leakage_cells(spark: SparkSession, root: str) -> DataFrame:
    """Detect test cells that share a map unit, cell or border with training data, which inflates holdout scores.

    Returns one row per cell with a test unit. ``leakage`` is the most direct type found: ``same_unit``,
    ``same_cell``, ``neighbour`` or ``none``.
    """
    units = (
        read_table(spark, root, "sample_keys")
        .where("sample_type IN ('test', 'sample')")
        .groupBy("mukey")
        .agg(
            F.expr("bool_or(sample_type = 'test') AS test"),
            F.expr("bool_or(sample_type = 'sample') AS train"),
        )
    )
    count_conditions = {
        "n_test_units": "test",
        "n_train_units": "train",
        "n_shared_units": "test AND train",
    }
    cells = (
        join_lookup(
            aggregate_chips_by_unit(
                prefilter_polygons(scan_table(spark, root, "mupolygon"), units, "mukey")
            ),
            units,
            "mukey",
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    centre_counts = [
        F.expr(f"max({name}) FILTER (WHERE steps = 0) AS {name}")
        for name in count_conditions
    ]
    leakage_expr = """CASE WHEN n_shared_units > 0 THEN 'same_unit' WHEN n_train_units > 0 THEN 'same_cell'
                      WHEN n_train_neighbours > 0 THEN 'neighbour' ELSE 'none' END AS leakage"""
    return HEXAGONS.named(
        HEXAGONS.around(cells, 1)
        .where("steps = 0 OR n_train_units > 0")
        .groupBy(*CELL_COLUMNS)
        .agg(*centre_counts, F.expr("int(count_if(steps = 1)) AS n_train_neighbours"))
        .where("n_test_units > 0")
        .selectExpr("*", leakage_expr)
    )


def approx_cells_per_drainage_class(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct cells per drainage class (about 1% error) to identify classes too rare to train on."""
    units = (
        read_table(spark, root, "component")
        .groupBy("mukey", F.expr("coalesce(drainagecl, 'unknown') AS drainagecl"))
        .agg(F.count_distinct("cokey").alias("n_components"))
    )
    cell_counts = (
        aggregate_chips_by_unit(read_table(spark, root, "mupolygon"))
        .join(units, "mukey")
        .groupBy("drainagecl")
        .agg(
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64(*CELL_COLUMNS), 14)
            ).alias("approx_cells")
        )
    )
    component_counts = units.groupBy("drainagecl").agg(
        F.sum("n_components").alias("n_components")
    )
    return component_counts.join(cell_counts, "drainagecl", "left").fillna(
        0, "approx_cells"
    )
