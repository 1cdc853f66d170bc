"""Jobs whose tables have one hot key: Spark must apply skew join optimisation to the joins on that key."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from sedge.plans import cell_statistics, roads, soil_targets, uk_squares
from sedge.sources.tables import SOIL_TABLES, scan_table, table_path
from tests.support import handmade
from tests.support.frames import settings
from tests.support.planar import rectangle

# Disable adaptive broadcast joins and lower the thresholds so that a few kilobytes count as skew.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def hot_root(spark, tmp_path_factory):
    """Write tables that are heavily skewed towards one map unit, one flood and one road network."""
    corners = [(n % 40 * 2500, n // 40 * 2500) for n in range(1600)]
    squares = (
        handmade.polygon_wkb([[rectangle(x, y, x + 900, y + 900)]]) for x, y in corners
    )
    lines = (
        handmade.line_wkb([(-9000 - 50 * n, 0), (-9050 - 50 * n, 0)])
        for n in range(1500)
    )
    single_file_root = handmade.write_tables(
        tmp_path_factory.mktemp("hot"),
        mupolygon=[(n, "A", "a", 7, square, 5070) for n, square in enumerate(squares)],
        component=[(1, 7, *[None] * 9)],
        comonth=[(1, 1, 1, None, "Frequent", None, None)],
        sample_keys=[(7, "test"), (7, "all")],
        roads=[(n, "a", None, None, "S1400", line) for n, line in enumerate(lines)],
        uk_features=[
            (1, "historic", handmade.feature([[rectangle(0, 0, 5000, 5000)]]))
        ],
    )
    # Spark splits a skewed partition by map task, so each table needs several files.
    root = str(tmp_path_factory.mktemp("hot"))
    for name in (*SOIL_TABLES, "sample_keys", "roads", "uk_features"):
        scan_table(spark, single_file_root, name).repartition(4).write.parquet(
            table_path(root, name)
        )
    return root


@pytest.fixture
def final_plans(spark, monkeypatch):
    """Provide a function that runs a job and returns the executed plans of its result and all its checkpoints."""
    captured_dfs = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )

    def run_and_explain(job, root):
        with settings(spark, SKEW_JOIN_SETTINGS):
            job(spark, root).checkpoint()
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
        return "\n".join(
            df._jdf.queryExecution().explainString(mode) for df in captured_dfs
        )

    return run_and_explain


def grouped_key_targets(spark, root):
    keys_df = (
        scan_table(spark, root, "sample_keys")
        .groupBy("mukey")
        .agg(F.max("sample_type").alias("split"))
    )
    return soil_targets.compute_cell_targets(
        *(scan_table(spark, root, name) for name in SOIL_TABLES),
        keys_df,
        with_shape=False,
    )


@pytest.mark.parametrize(
    ("job", "key", "joins"),
    [
        (grouped_key_targets, "mukey", 2),
        (cell_statistics.split_leakage_cells, "mukey", 1),
        (roads.flood_prone_road_lengths, "mukey", 1),
        (roads.roads_cut_off_by_floods, "component", 1),
        (uk_squares.contiguous_flood_zones, "component", 1),
    ],
)
def test_hot_key_joins_use_skew_join_without_shuffling_geometries(
    final_plans, hot_root, job, key, joins
):
    plans = final_plans(job, hot_root)
    assert (
        len(re.findall(rf"Join\(skew=true\).*\nLeft keys \[\d\]: \[{key}#", plans))
        >= joins
    )
    assert not re.search(
        r"Exchange\nInput .*\b(shape|geom)#.*\nArguments: hashpartitioning\(mukey#",
        plans,
    )
