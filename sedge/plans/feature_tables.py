"""Pipelines that build the final feature tables from the raw layers."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import storage
from sedge.functions.grids import CELL_COLUMNS
from sedge.operators.features import join_left, restrict, union_by_name
from sedge.operators.partitioning import join_lookup
from sedge.plans.components import read_scored_components, scored
from sedge.plans.layers import HEXAGONS
from sedge.plans.roads import aggregate_roads_by_cell
from sedge.plans.soil_targets import (
    compute_cell_targets,
    read_sample_keys,
    require_sample_type,
    aggregate_chips_by_unit,
)
from sedge.plans.uk_squares import build_flood_features
from sedge.plans.water import aggregate_streams_by_cell
from sedge.plans.weather import aggregate_weather_by_cell
from sedge.session import run_concurrently
from sedge.sources.tables import (
    SOIL_TABLES,
    read_table,
    scan_table,
    repartition_small_input,
)
from sedge.workspace import SchemaMismatchError, Workspace, require_same_columns

log = logging.getLogger(__name__)

SPLITS = ("train", "test")
_LOAD_STAGES = (*SOIL_TABLES, "weather")
# The column summed as a control total for each type of feature table.
_CONTROL_COLUMNS = ("weather_band_1", "target", "flood_warning")


def register_raw_tables(
    workspace: Workspace, root: str, *names: str
) -> list[DataFrame]:
    """Register raw data as external tables named ``raw_<name>`` and read them from the catalog."""
    return [workspace.attach(root, name, f"raw_{name}") for name in names]


def train_test_feature_tables(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build ``features_train`` and ``features_test`` from soil, weather, roads and streams; return their union.

    Map units listed under ``test`` go to the test set only, even if they are also listed under ``sample``.
    Both tables come from one plan, so every layer is gridded once and their schemas always match.
    """
    workspace = workspace or Workspace.scratch(spark)
    table_names = (*SOIL_TABLES, "sample_keys", "raster_tiles", "roads", "hydrography")
    *soil_tables, sample_keys, tiles, roads, hydrography = register_raw_tables(
        workspace, root, *table_names
    )
    keys = sample_keys.where("sample_type IN ('sample', 'test')").groupBy("mukey")
    keys = keys.agg(
        F.expr("if(bool_or(sample_type = 'test'), 'test', 'train') AS split")
    )
    layers = [
        aggregate_weather_by_cell(repartition_small_input(tiles)),
        aggregate_roads_by_cell(roads).select(*CELL_COLUMNS, "road_m"),
        aggregate_streams_by_cell(repartition_small_input(hydrography)).select(
            *CELL_COLUMNS, "water_line_m"
        ),
    ]
    features = join_left(
        compute_cell_targets(*soil_tables, keys, with_shape=False), layers, CELL_COLUMNS
    )
    features = storage.checkpoint(
        HEXAGONS.named(features.fillna(0, ["road_m", "water_line_m"]))
    )
    tables = {
        f"features_{split}": features.where(F.col("split") == split).drop("split")
        for split in SPLITS
    }
    saved_tables = list(workspace.save_all(tables, replace_schema=True).values())
    require_same_columns(*saved_tables, "features_test")
    return union_by_name(
        table.select(F.lit(split).alias("split"), "*")
        for split, table in zip(SPLITS, saved_tables)
    )


def _define_stages(
    workspace: Workspace, root: str, sample_type: str
) -> dict[str, Callable[[], DataFrame]]:
    """Map table names to builders, in build order. Only stages after ``_LOAD_STAGES`` depend on other stages."""
    spark = workspace.spark

    def build_targets() -> DataFrame:
        return HEXAGONS.named(
            compute_cell_targets(
                *map(workspace.table, SOIL_TABLES),
                read_sample_keys(spark, root, sample_type),
            )
        )

    return {
        "mupolygon": lambda: scan_table(spark, root, "mupolygon"),
        "component": lambda: read_table(spark, root, "component"),
        "comonth": lambda: scan_table(spark, root, "comonth"),
        "weather": lambda: HEXAGONS.named(
            aggregate_weather_by_cell(read_table(spark, root, "raster_tiles"))
        ),
        f"targets_{sample_type}": build_targets,
        "uk_flood_features": lambda: build_flood_features(
            read_table(spark, root, "uk_features")
        ),
    }


def build_features(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    sample_type: str = "sample_small",
    stop_after: str | None = None,
    edition: int = 1,
) -> DataFrame:
    """Build every table from the raw layers, resuming any previous run in ``workspace``.

    A stage's completion marker is written under ``finished`` only after its table is committed, so partially
    written tables are rebuilt. The marker hashes ``root`` and the input table versions, so a stage also reruns
    when these change. If the raw layers were modified in place, pass a new ``edition`` to force a full rebuild.
    Returns the row count, distinct key count and control total of each completed table.
    """
    workspace = workspace or Workspace.scratch(spark)
    stages = _define_stages(workspace, root, require_sample_type(sample_type))
    if stop_after not in (None, *stages):
        raise ValueError(f"unknown stage {stop_after!r}; choose from {list(stages)}")
    stage_names = list(stages)
    stage_names = (
        stage_names[: stage_names.index(stop_after) + 1] if stop_after else stage_names
    )

    def run_stage(name: str) -> DataFrame:
        upstream_tables = SOIL_TABLES if name.startswith("targets_") else ()

        def get_marker_path() -> str:
            lineage = repr(
                [
                    edition,
                    storage.qualify_path(spark, root),
                    *map(workspace.files, (*upstream_tables, name)),
                ]
            )
            return workspace.path(
                "finished",
                workspace.schema,
                name,
                hashlib.sha256(lineage.encode()).hexdigest(),
            )

        if storage.exists(spark, get_marker_path()) and workspace.has(name):
            log.info("%s is already finished", name)
        else:
            workspace.save(stages[name](), name, replace_schema=True)
            storage.touch(spark, get_marker_path())
        return _compute_control_totals(name, workspace.table(name))

    load_totals = run_concurrently(
        spark, run_stage, [name for name in stage_names if name in _LOAD_STAGES]
    )
    derived_totals = run_concurrently(
        spark, run_stage, [name for name in stage_names if name not in _LOAD_STAGES]
    )
    return union_by_name(load_totals + derived_totals)


def _compute_control_totals(name: str, table: DataFrame) -> DataFrame:
    control_column = next(
        (column for column in _CONTROL_COLUMNS if column in table.columns), "0"
    )
    return table.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS n_rows",
        f"count(DISTINCT {table.columns[0]}) AS n_keys",
        f"double(coalesce(sum({control_column}), 0)) AS total",
    )


def build_in_two_runs(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Simulate a restart: stop after the weather table, then resume and complete the build for all map units."""
    workspace = workspace or Workspace.scratch(spark)
    build_features(spark, root, workspace, "all", stop_after="weather")
    return build_features(spark, root, workspace, "all")


def publish_targets_safely(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Simulate a failed overwrite: publish ``flood_targets``, inject a write failure into its rebuild, then retry.

    The first version covers the small key list. The rebuild covers all map units and adds ``n_pairs``, the number
    of chip-component pairs per cell. Returns the catalog table's contents ``after_failure`` and ``after_retry``.
    """
    workspace = workspace or Workspace.scratch(spark)
    table_name = "flood_targets"
    cells = storage.checkpoint(
        aggregate_chips_by_unit(read_table(spark, root, "mupolygon"))
    )

    def build_targets(sample_type: str) -> DataFrame:
        sampled_components = restrict(
            scan_table(spark, root, "component"),
            read_sample_keys(spark, root, sample_type),
            "mukey",
        )
        components = scored(sampled_components, scan_table(spark, root, "comonth"))
        units = components.groupBy("mukey").agg(
            F.count("*").alias("n_rows"), F.sum("target").alias("score")
        )
        agg_exprs = (
            "sum(n_chips * score) / sum(n_chips * n_rows) AS target",
            "sum(n_chips * n_rows) AS n_pairs",
        )
        return HEXAGONS.named(
            join_lookup(cells, units, "mukey")
            .groupBy(*CELL_COLUMNS)
            .agg(*map(F.expr, agg_exprs))
        )

    workspace.save(
        build_targets("sample_small").drop("n_pairs"), table_name, replace_schema=True
    )
    rebuilt = storage.checkpoint(build_targets("all"))
    failing_df = spark.range(1, numPartitions=1).selectExpr(
        "string(raise_error('the drill stops here')) AS cell_id"
    )
    try:
        workspace.save(
            union_by_name([rebuilt, failing_df]), table_name, replace_schema=True
        )
    except SparkRuntimeException as exc:
        log.warning(
            "the rebuild of %s failed, and the old table stays: %s", table_name, exc
        )
    after_failure = storage.checkpoint(workspace.table(table_name))
    snapshots = {
        "after_failure": after_failure,
        "after_retry": workspace.save(rebuilt, table_name, replace_schema=True),
    }
    return union_by_name(
        table.select(F.lit(stage).alias("stage"), "*")
        for stage, table in snapshots.items()
    )


def migrate_component_table(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Migrate ``component_summary`` from its original schema (names) to the new one (drainage class and score).

    A plain overwrite fails schema validation and leaves the table intact; the schema is then explicitly replaced.
    """
    workspace = workspace or Workspace.scratch(spark)
    table_name = "component_summary"
    if not workspace.has(table_name):
        workspace.save(
            scan_table(spark, root, "component").select("cokey", "mukey", "compname"),
            table_name,
        )
    scores = read_scored_components(spark, root).select("cokey", "drainagecl", "target")
    try:
        return workspace.save(scores, table_name)
    except SchemaMismatchError as exc:
        log.info("replacing the schema: %s", exc)
        return workspace.save(scores, table_name, replace_schema=True)
