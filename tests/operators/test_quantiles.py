"""Test that each task counts and ranks a bounded number of pixels, regardless of raster size."""

import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from sedge.operators import quantiles, raster
from sedge.plans import weather
from sedge.storage import checkpoint
from tests.support import handmade
from tests.support.compare import assert_rows_equal
from tests.support.frames import make_df
from tests.support.truth import group_by_key, mean

TILE_SCHEMA = "tile_id bigint, name string, pixels array<double>"


def test_tiles_are_repartitioned_before_explode_and_pixels_counted_without_shuffle(
    spark, handmade_root, monkeypatch, capsys
):
    checkpoint_inputs = []
    monkeypatch.setattr(
        quantiles,
        "checkpoint",
        lambda df: checkpoint_inputs.append(df) or checkpoint(df),
    )
    weather.raster_to_grid_measures(spark, handmade_root)
    checkpoint_inputs[0].explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and all("pixels#" in columns for columns in shuffle_inputs)


def test_partition_count_scales_with_pixel_count(spark):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    rows = [
        (-1, "none", None),
        *((n, f"{n}", [1.0, 2.0, 2.0, 7.0]) for n in range(5 * num_partitions)),
    ]
    tiles_df = raster.repartition_tiles(
        make_df(spark, TILE_SCHEMA, rows), pixels_per_task=20
    )
    result_df = quantiles.compute_summary_stats(
        tiles_df.withColumn("value", F.explode("pixels")),
        ["name"],
        "value",
        dealt_by=["tile_id"],
    )
    assert_rows_equal(
        result_df, [(f"{n}", 4, 3.0, 1.0, 7.0, 2.0) for n in range(5 * num_partitions)]
    )
    assert (
        tiles_df.rdd.getNumPartitions()
        == result_df.rdd.getNumPartitions()
        == num_partitions
    )


@pytest.mark.parametrize("values_per_task", [10, 1000])
def test_medians_are_exact_when_duplicate_values_span_partitions(
    spark, values_per_task
):
    rng = random.Random(5)
    names = ["hot"] * 40 + [f"{n // 2}" for n in range(40)]
    rows = [
        (n, name, [rng.randint(-3, 3) / 2 for _ in range(rng.randint(1, 5))])
        for n, name in enumerate(names)
    ]
    rows += rows[::7]
    pixels_df = raster.repartition_tiles(
        make_df(spark, TILE_SCHEMA, rows), pixels_per_task=20
    ).withColumn("value", F.explode("pixels"))
    groups = group_by_key((name, value) for _, name, values in rows for value in values)
    expected = [
        (name, len(v), mean(v), min(v), max(v), statistics.median(v))
        for name, v in groups.items()
    ]
    assert_rows_equal(
        quantiles.compute_summary_stats(
            pixels_df, ["name"], "value", values_per_task, dealt_by=["tile_id"]
        ),
        expected,
    )


def test_empty_raster_returns_no_measures(spark, tmp_path):
    assert_rows_equal(
        weather.raster_to_grid_measures(spark, handmade.write_tables(tmp_path)), []
    )
