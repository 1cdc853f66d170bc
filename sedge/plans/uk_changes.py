"""Incrementally update stored features and cell counts from late, duplicate or out-of-order change records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions.columns import prefix_columns
from sedge.functions.grids import CELL_COLUMNS
from sedge.operators import cover, ordered
from sedge.plans.layers import FLOOD_LAYERS, HECTARE_SQUARES, uk_polygons
from sedge.plans.uk_squares import count_features_by_layer
from sedge.sinks.keyed_table import KeyedTable
from sedge.sources.tables import read_table, scan_table, repartition_small_input
from sedge.storage import checkpoint
from sedge.workspace import Workspace

_IS_EDIT = "change_kind IN ('upsert', 'delete')"
_MICROS_PER_HOUR = 3_600_000_000
_MIN_BIGINT = -(2**63)


class FeatureStore:
    """The current version of each feature. Deletes are kept as tombstones so stale changes cannot restore them."""

    SCHEMA = """feature_id bigint, layer_name string, feature string, change_id bigint, changed_at timestamp,
        removed boolean"""
    BUCKET = "pmod(xxhash64(feature_id), 32)"

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        """Open the store, initialising it from ``initial`` if it is new."""
        self.table = KeyedTable(
            spark, folder, self.SCHEMA, ["feature_id"], partition=self.BUCKET
        )
        if self.table.version() < 0:
            change_defaults = (
                "bigint(NULL) AS change_id",
                "timestamp(NULL) AS changed_at",
                "false AS removed",
            )
            self.table.commit(
                initial.selectExpr(
                    "feature_id", "layer_name", "feature", *change_defaults
                )
            )

    def read(self) -> DataFrame:
        return self.table.read().where("NOT removed").drop("removed")

    def effective(self, changes: DataFrame, version: int) -> DataFrame:
        """Return the latest change per feature, if it is newer than the record stored before ``version``.

        ``old_layer_name`` and ``old_feature`` hold the previous values.
        """
        change_struct = """struct(layer_name, if(change_kind = 'delete', NULL, feature) AS feature, change_id, changed_at,
                         change_kind = 'delete' AS removed)"""
        latest_changes = checkpoint(
            changes.where(_IS_EDIT)
            .groupBy("feature_id")
            .agg(
                F.expr(
                    f"max_by({change_struct}, struct(changed_at, change_id)) AS edit"
                )
            )
            .select("feature_id", "edit.*")
        )
        stored = self.table.read(before=version, among=latest_changes).selectExpr(
            "feature_id",
            "layer_name AS old_layer_name",
            "feature AS old_feature",
            "struct(changed_at, change_id) AS age",
        )
        newer_changes = latest_changes.join(stored, "feature_id", "left").where(
            "age IS NULL OR struct(changed_at, change_id) > age"
        )
        return newer_changes.drop("age")

    def commit(self, effective_changes: DataFrame, version: int) -> None:
        self.table.commit(
            effective_changes.drop("old_layer_name", "old_feature"), version
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes atomically."""
        version = self.table.version() + 1
        self.commit(self.effective(changes, version), version)


class SquareCounts:
    """Warning and historic flood counts per 100 m cell. Only changed features are re-tessellated."""

    SCHEMA = "index_id string, n_warning bigint, n_historic bigint"
    MAP_SHEET = "left(index_id, 2)"

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        """Open the count and feature tables, initialising them from ``initial`` if they are new."""
        self.table = KeyedTable(
            spark,
            f"{folder}/counts",
            self.SCHEMA,
            ["index_id"],
            partition=self.MAP_SHEET,
        )
        self.features = FeatureStore(spark, f"{folder}/features", initial)
        if self.table.version() < 0:
            counts = HECTARE_SQUARES.named(
                count_features_by_layer(
                    repartition_small_input(self.features.read()), FLOOD_LAYERS
                )
            )
            self.table.commit(
                prefix_columns(counts, "n_", keep=["index_id"]),
                self.features.table.version(),
            )

    def apply(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Apply a batch of changes and return the affected cells with their ``old_`` and new counts.

        Both tables are read as they were before ``version``, and the features are committed last, so
        retrying a partially applied batch gives the same result.
        """
        version = self.features.table.version() + 1 if version is None else version
        effective_changes = checkpoint(self.features.effective(changes, version))
        old_and_new = "stack(2, -1, old_layer_name, old_feature, 1, layer_name, feature) AS (step, layer_name, feature)"
        polygons = uk_polygons(
            effective_changes.selectExpr("feature_id", old_and_new),
            FLOOD_LAYERS,
            "step",
        )
        chips = cover.polygon_cells(
            polygons, ["feature_id", "step", "layer_name"], HECTARE_SQUARES
        )
        delta_aggs = [
            F.expr(f"sum(if(layer_name = '{layer}', step, 0)) AS {layer}")
            for layer in FLOOD_LAYERS
        ]
        deltas = (
            chips.groupBy(*CELL_COLUMNS)
            .agg(*delta_aggs)
            .where("warning != 0 OR historic != 0")
        )
        deltas = checkpoint(HECTARE_SQUARES.named(deltas))
        affected_cells = (
            deltas.join(
                self.table.read(before=version, among=deltas), "index_id", "left"
            )
            .fillna(0)
            .selectExpr(
                "index_id",
                *(f"n_{layer} AS old_{layer}" for layer in FLOOD_LAYERS),
                *(f"n_{layer} + {layer} AS n_{layer}" for layer in FLOOD_LAYERS),
            )
        )
        counts = affected_cells.selectExpr(
            "index_id",
            "n_warning",
            "n_historic",
            "n_warning + n_historic = 0 AS deleted",
        )
        self.table.commit(counts, version)
        self.features.commit(effective_changes, version)
        return affected_cells


def merge_feature_changes(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Merge upserts and deletes into the stored layers, keeping the latest change per feature.

    Changes are ordered by ``changed_at``, then ``change_id``, regardless of arrival order. The merge is
    atomic and idempotent. Returns the current features, excluding deleted ones.
    """
    workspace = workspace or Workspace.scratch(spark)
    store = FeatureStore(
        spark, workspace.path("uk_features"), scan_table(spark, root, "uk_features")
    )
    store.merge(read_table(spark, root, "uk_feature_changes"))
    return store.read()


def refresh_changed_cells(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally refresh the stored cell counts and return the cells whose flags changed.

    Only changed features are re-tessellated, and a cell still covered by another feature keeps its flag. Each
    row has the old and new flags and a ``change_kind`` of ``insert``, ``update`` or ``delete``.
    """
    workspace = workspace or Workspace.scratch(spark)
    cell_counts = SquareCounts(
        spark, workspace.path("uk_squares"), scan_table(spark, root, "uk_features")
    )
    change_kind = """CASE WHEN old_warning + old_historic = 0 THEN 'insert'
                          WHEN new_warning + new_historic = 0 THEN 'delete' ELSE 'update' END AS change_kind"""
    return (
        cell_counts.apply(read_table(spark, root, "uk_feature_changes"))
        .selectExpr(
            "index_id",
            *(f"int(old_{layer} > 0) AS old_{layer}" for layer in FLOOD_LAYERS),
            *(f"int(n_{layer} > 0) AS new_{layer}" for layer in FLOOD_LAYERS),
        )
        .where("old_warning != new_warning OR old_historic != new_historic")
        .selectExpr("*", change_kind)
    )


def warning_cell_history(spark: SparkSession, root: str) -> DataFrame:
    """Return each 100 m cell's continuous intervals of warning coverage, for point-in-time features.

    ``valid_from`` is null if the cell was covered in the initial snapshot, and ``valid_to`` if it still is.
    """
    hour_bucket = F.expr(f"at div {_MICROS_PER_HOUR}")
    initial = read_table(spark, root, "uk_features").where("layer_name = 'warning'")
    warning_feature = (
        "if(change_kind = 'upsert' AND layer_name = 'warning', feature, NULL)"
    )
    changes = (
        read_table(spark, root, "uk_feature_changes")
        .where(_IS_EDIT)
        .groupBy("feature_id", F.unix_micros("changed_at").alias("at"))
        .agg(F.expr(f"max_by({warning_feature}, change_id) AS feature"))
    )
    versions = changes.union(
        initial.select("feature_id", F.lit(_MIN_BIGINT), "feature")
    )
    versions = ordered.add_next_value(
        versions, ["feature_id"], "at", hour_bucket, "until"
    )
    versions = uk_polygons(
        versions.withColumn("layer_name", F.lit("warning")), None, "at", "until"
    )
    deltas = (
        cover.polygon_cells(versions, ["feature_id", "at", "until"], HECTARE_SQUARES)
        .selectExpr(*CELL_COLUMNS, "stack(2, at, 1, until, -1) AS (at, step)")
        .where("at IS NOT NULL")
        .groupBy(*CELL_COLUMNS, "at")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
    )
    transitions = ordered.add_running_total(
        deltas, CELL_COLUMNS, ["at"], hour_bucket, F.col("step"), "depth"
    ).where("depth IN (0, step)")
    intervals = (
        ordered.add_running_total(
            transitions,
            CELL_COLUMNS,
            ["at"],
            hour_bucket,
            F.expr("int(depth > 0)"),
            "spell",
        )
        .groupBy(*CELL_COLUMNS, F.col("spell").cast("int").alias("spell"))
        .agg(
            F.timestamp_micros(F.nullif(F.min("at"), F.lit(_MIN_BIGINT))).alias(
                "valid_from"
            ),
            F.expr("timestamp_micros(max(at) FILTER (WHERE depth = 0)) AS valid_to"),
        )
    )
    return HECTARE_SQUARES.named(intervals)
