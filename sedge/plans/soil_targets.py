"""Compute the flood target per hex cell.

Logically, every chip of a soil polygon is joined to every scored component row of its map unit, and the pairs
are aggregated by cell. The pairs are never materialised: chips are counted per cell and map unit, components
are pre-aggregated per map unit, and the two are multiplied. Each polygon is therefore tessellated only once,
and the join carries no geometries.
"""

import operator
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedge.functions import geometry, labels
from sedge.functions.grids import CELL_COLUMNS, Grid, HexGrid
from sedge.functions.projections import LON_LAT
from sedge.operators import cover, tessellate
from sedge.operators.features import (
    join_key_lists,
    deduplicate_keys,
    restrict,
    sieve,
    union_by_name,
)
from sedge.operators.partitioning import join_lookup
from sedge.operators.summarise import Tally
from sedge.plans.components import read_scored_components, scored
from sedge.plans.layers import HEXAGONS, prepare_soil_polygons
from sedge.session import run_concurrently
from sedge.sinks.files import write_features
from sedge.sources.key_lists import read_key_list
from sedge.sources.tables import (
    SOIL_TABLES,
    read_table,
    scan_table,
    repartition_small_input,
)
from sedge.storage import checkpoint
from sedge.workspace import Workspace

SAMPLE_TYPES = ("sample_small", "sample", "test", "all")


def require_sample_type(name: str) -> str:
    if name not in SAMPLE_TYPES:
        raise ValueError(f"unknown sample type {name!r}; choose from {SAMPLE_TYPES}")
    return name


def read_sample_keys(spark: SparkSession, root: str, sample_type: str) -> DataFrame:
    """Read the ``mukey`` values for one sample type from the raw table ``sample_keys``."""
    sample_keys = read_table(spark, root, "sample_keys")
    return sample_keys.where(
        F.col("sample_type") == require_sample_type(sample_type)
    ).select("mukey")


def soil_chips(mupolygon: DataFrame, grid: Grid = HEXAGONS) -> DataFrame:
    """Return ``objectid``, ``mukey``, the cell and ``chip_area`` for every chip of a valid soil polygon."""
    return cover.polygon_cells(
        prepare_soil_polygons(mupolygon, srid=grid.srid), ["objectid", "mukey"], grid
    )


def aggregate_chips_by_unit(mupolygon: DataFrame, grid: Grid = HEXAGONS) -> DataFrame:
    """Compute ``n_chips``, total ``area_m2`` and the largest chip's ``objectid`` per cell and map unit."""
    agg_exprs = (
        "count(*) AS n_chips",
        "sum(chip_area) AS area_m2",
        "max_by(objectid, chip_area) AS objectid",
    )
    return (
        soil_chips(mupolygon, grid)
        .groupBy(*CELL_COLUMNS, "mukey")
        .agg(*map(F.expr, agg_exprs))
    )


def compute_cell_means(
    spark: SparkSession, root: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute per-cell means of the given numeric attributes and ``target`` across all map units."""
    component = scan_table(spark, root, "component").select(
        "cokey", "mukey", *attributes
    )
    unit_aggregates = Tally.of(
        scored(component, read_table(spark, root, "comonth")), ["mukey"], skip=["cokey"]
    )
    return unit_aggregates.through(
        aggregate_chips_by_unit(read_table(spark, root, "mupolygon")),
        CELL_COLUMNS,
        "n_chips",
    )


def find_flood_prone_cells(
    spark: SparkSession, root: str, threshold: float = 2.0
) -> DataFrame:
    """Return cells whose ``target`` exceeds ``threshold``, which defaults to the rating for rare flooding."""
    return compute_cell_means(spark, root).where(F.round("target", 6) > threshold)


def build_unit_tally(
    component: DataFrame, comonth: DataFrame, keys: DataFrame
) -> Tally:
    """Pre-aggregate the attributes and scores of scored components for each map unit in ``keys``.

    ``keys`` must already be deduplicated with ``deduplicate_keys``.
    """
    return Tally.of(
        scored(join_key_lists(component, keys, "mukey"), comonth),
        keys.columns,
        skip=["cokey"],
    ).stored()


def prefilter_polygons(
    mupolygon: DataFrame, keys: DataFrame, key_column: str
) -> DataFrame:
    """Prefilter rows by key before any geometry is decoded or shuffled. The result may include false positives."""
    return repartition_small_input(sieve(mupolygon, keys, key_column), like=mupolygon)


def compute_cell_targets(
    component: DataFrame,
    comonth: DataFrame,
    mupolygon: DataFrame,
    keys: DataFrame,
    grid: Grid = HEXAGONS,
    with_shape: bool = True,
) -> DataFrame:
    """Compute the mode of each string attribute, the mean of each numeric attribute, and ``target`` per cell.

    Only map units in ``keys`` are included. Any additional columns of ``keys`` identify separate key lists,
    which are all processed in one pass over the polygons. ``with_shape`` adds a representative chip per cell
    as ``wkb``, in longitude and latitude, for map visualisation.
    """
    group_columns = [*(name for name in keys.columns if name != "mukey"), *CELL_COLUMNS]
    keys = deduplicate_keys(keys, "mukey")
    tasks = (
        lambda: checkpoint(
            join_key_lists(
                aggregate_chips_by_unit(
                    prefilter_polygons(mupolygon, keys, "mukey"), grid
                ),
                keys,
                "mukey",
            )
        ),
        lambda: build_unit_tally(component, comonth, keys),
    )
    cells, unit_aggregates = run_concurrently(keys.sparkSession, operator.call, tasks)
    targets = unit_aggregates.through(cells, group_columns, "n_chips")
    if not with_shape:
        return targets
    matched_cells = cells.join(unit_aggregates.rows, "mukey", "semi")
    return _select_representative_chips(
        matched_cells, group_columns, mupolygon, grid
    ).join(targets, group_columns)


def _select_representative_chips(
    cells: DataFrame, group_columns: list[str], mupolygon: DataFrame, grid: Grid
) -> DataFrame:
    """Select one chip per group, from the map unit with the largest area in it. Only those chips are clipped."""
    selected_cells = checkpoint(
        cells.groupBy(*group_columns).agg(
            F.expr("max_by(objectid, area_m2) AS objectid")
        )
    )
    polygons = prepare_soil_polygons(
        prefilter_polygons(mupolygon, selected_cells, "objectid"), srid=grid.srid
    )
    chips = tessellate.clip_to_selected_cells(
        polygons, selected_cells, "objectid", grid
    )
    geom = geometry.reproject(
        geometry.repair_polygon("geom", grid.srid, grid.srid), grid.srid, LON_LAT
    )
    return chips.select(*group_columns, geometry.to_wkb(geom).alias("wkb"))


def build_targets(
    workspace: Workspace,
    key_lists: str,
    sample_types: Sequence[str],
    resolution: int = 7,
    root: str | None = None,
) -> dict[str, DataFrame]:
    """Build ``targets_<sample type>`` from the catalog's soil tables, overwriting any existing schema.

    Each sample type's map units are read from ``<sample type>.json`` in the folder ``key_lists``. If ``root``
    is given, its raw soil tables are first registered in the catalog, so they need not be loaded.
    """
    spark = workspace.spark
    grid = HexGrid(resolution)
    names = list(map(require_sample_type, sample_types))
    soil_tables = run_concurrently(
        spark, partial(workspace.attach, root) if root else workspace.table, SOIL_TABLES
    )
    sample_keys = [
        read_key_list(spark, f"{key_lists}/{name}.json").withColumn(
            "sample_type", F.lit(name)
        )
        for name in names
    ]
    targets = grid.named(
        compute_cell_targets(*soil_tables, union_by_name(sample_keys), grid)
    )
    if len(names) > 1:
        targets = checkpoint(targets)
    tables = {
        f"targets_{name}": targets.where(F.col("sample_type") == name).drop(
            "sample_type"
        )
        for name in names
    }
    return dict(zip(names, workspace.save_all(tables, replace_schema=True).values()))


def soil_cell_targets(
    workspace: Workspace,
    key_lists: str,
    sample_type: str = "sample_small",
    resolution: int = 7,
    root: str | None = None,
) -> DataFrame:
    """Build the flood target table for one key list: soil attributes and the mean flood score per hex cell.

    Every chip of a listed map unit is paired with every component of that unit that has monthly data. The
    pairs are aggregated by cell into the mode of each string attribute, the mean of each numeric attribute and
    the mean score as ``target``; ``wkb`` is a representative chip in longitude and latitude. The result is saved
    as ``targets_<sample type>``. The soil tables are read from the catalog, or from ``root`` if given.
    """
    return build_targets(workspace, key_lists, [sample_type], resolution, root)[
        sample_type
    ]


def soil_targets_per_sample(
    workspace: Workspace,
    key_lists: str,
    sample_types: Sequence[str] = ("sample_small",),
    resolution: int = 7,
    root: str | None = None,
) -> DataFrame:
    """Build target tables for several key lists in one pass over the polygons; return their union without ``wkb``."""
    tables = build_targets(workspace, key_lists, sample_types, resolution, root)
    return union_by_name(
        table.select(F.lit(name).alias("sample_type"), "*").drop("wkb")
        for name, table in tables.items()
    )


def soil_target_map(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write every cell with a target to ``target_map`` as a lon/lat GeoJSON hexagon for visual inspection."""
    workspace = workspace or Workspace.scratch(spark)
    outline = geometry.reproject(HEXAGONS.outline(), HEXAGONS.srid, LON_LAT).alias(
        "geom"
    )
    cells = compute_cell_means(spark, root).select(
        HEXAGONS.cell_id(), "target", outline
    )
    return write_features(cells, ["cell_id", "target"], workspace.path("target_map"))


def export_soil_map_layers(
    workspace: Workspace,
    key_lists: str,
    sample_type: str = "sample_small",
    root: str | None = None,
) -> DataFrame:
    """Write a key list's scored soil polygons and its target table's chips as lon/lat GeoJSON for comparison.

    The layers go to ``soil_map/polygons`` and ``soil_map/chips``, one feature per line, with ``item_id`` and
    ``target``. A polygon's target is the mean score of its map unit. The target table is built first.
    """
    targets = soil_cell_targets(workspace, key_lists, sample_type, root=root)
    component, comonth, mupolygon = map(workspace.table, SOIL_TABLES)
    sample_components = restrict(
        component,
        read_key_list(workspace.spark, f"{key_lists}/{sample_type}.json"),
        "mukey",
    )
    unit_scores = (
        scored(sample_components, comonth)
        .groupBy("mukey")
        .agg(F.avg("target").alias("target"))
    )
    # mukey can be heavily skewed, so join only IDs on it and shuffle geometries by objectid.
    polygon_scores = checkpoint(
        join_lookup(mupolygon.select("objectid", "mukey"), unit_scores, "mukey").drop(
            "mukey"
        )
    )
    polygons = prepare_soil_polygons(
        prefilter_polygons(mupolygon, polygon_scores, "objectid"), srid=LON_LAT
    ).join(polygon_scores, "objectid")
    chips = targets.select("cell_id", "target", geometry.oriented("wkb").alias("geom"))
    layers = {
        "polygons": polygons.selectExpr("string(objectid)", "target", "geom"),
        "chips": chips,
    }

    def export_layer(name: str) -> DataFrame:
        features = layers[name].toDF("item_id", "target", "geom")
        output_dir = workspace.path("soil_map", name)
        return write_features(features, ["item_id", "target"], output_dir).select(
            F.lit(name).alias("layer_name"), "*"
        )

    return union_by_name(run_concurrently(workspace.spark, export_layer, layers))


def area_weighted_soil_targets(spark: SparkSession, root: str) -> DataFrame:
    """Compute cell targets, weighting each soil component by chip area times its share of the map unit.

    The unweighted target counts every chip equally, even slivers. Here ``target``, ``slope_r`` and
    ``main_drainagecl`` are area-weighted, so splitting a polygon does not change the result.
    """
    components = (
        read_scored_components(spark, root)
        .where("comppct_r > 0")
        .selectExpr("*", "comppct_r / 100 AS share")
        .groupBy("mukey", "drainagecl")
        .agg(
            F.expr("sum(share) AS weight"),
            F.expr("sum(share * target) AS target"),
            F.expr("sum(share * slope_r) AS slope"),
            F.expr("sum(share) FILTER (WHERE slope_r IS NOT NULL) AS slope_weight"),
        )
    )
    weighted_sums = [
        F.expr(f"sum(area_m2 * {name}) AS {name}")
        for name in ("weight", "target", "slope", "slope_weight")
    ]
    drainage_groups = (
        aggregate_chips_by_unit(read_table(spark, root, "mupolygon"))
        .join(components, "mukey")
        .groupBy(*CELL_COLUMNS, "drainagecl")
    )
    dominant_class = "min_by(drainagecl, struct(-round(weight), drainagecl)) FILTER (WHERE drainagecl IS NOT NULL)"
    cells = (
        drainage_groups.agg(*weighted_sums)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("sum(weight) AS weight_m2"),
            F.expr("sum(target) / sum(weight) AS target"),
            F.expr("sum(slope) / sum(slope_weight) AS slope_r"),
            F.expr(f"{dominant_class} AS main_drainagecl"),
        )
    )
    return HEXAGONS.named(cells)


def monthly_flood_profile(spark: SparkSession, root: str) -> DataFrame:
    """Compute each cell's mean flood rating by month and flag the peak month.

    Returns one row per cell and month with data; missing months are not treated as dry. Ties for the peak
    resolve to the earliest month.
    """
    monthly_ratings = (
        read_table(spark, root, "comonth")
        .where("monthseq BETWEEN 1 AND 12")
        .groupBy("cokey", "monthseq")
        .agg(F.avg(labels.flood_rating()).alias("rating"))
    )
    component_counts = (
        scan_table(spark, root, "component").groupBy("cokey", "mukey").count()
    )
    unit_ratings = component_counts.join(monthly_ratings, "cokey").groupBy(
        "mukey", "monthseq"
    )
    unit_ratings = unit_ratings.agg(
        F.sum("count").alias("n_rows"), F.expr("sum(count * rating) AS rating")
    )
    rating_window = Window.partitionBy(*CELL_COLUMNS).orderBy(
        F.round("target", 6).desc(), "monthseq"
    )
    profile = (
        aggregate_chips_by_unit(read_table(spark, root, "mupolygon"))
        .join(unit_ratings, "mukey")
        .groupBy(*CELL_COLUMNS, "monthseq")
        .agg(
            F.expr("sum(n_chips * n_rows) AS n_pairs"),
            F.expr("sum(n_chips * rating) / sum(n_chips * n_rows) AS target"),
        )
        .withColumn("is_peak", F.row_number().over(rating_window) == 1)
    )
    return HEXAGONS.named(profile)
