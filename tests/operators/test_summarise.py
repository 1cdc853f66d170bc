"""Test that each task aggregates a bounded number of replicated tally entries, regardless of join fan-out."""

import re

import pytest

from sedge.operators.summarise import Tally
from tests.support.compare import assert_rows_equal


def two_units(spark):
    """Return a tally of two units with 20 names each."""
    return Tally.of(
        spark.range(40).selectExpr("id % 2 AS unit", "string(id) AS name"), ["unit"]
    )


def make_cell_unit_links(spark, num_cells):
    return spark.range(2 * num_cells).selectExpr(
        "id div 2 AS cell", "id % 2 AS unit", "1 + id % 2 AS n"
    )


def test_entries_are_exploded_and_aggregated_only_after_last_shuffle(spark, capsys):
    two_units(spark).stored().through(
        make_cell_unit_links(spark, 50), ["cell"], "n"
    ).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any("slot#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(("long_tally", "entries_per_cell"), [(5, 21), (1000, 40)])
def test_partition_count_scales_with_replicated_entries(
    spark, long_tally, entries_per_cell
):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    links_df = make_cell_unit_links(spark, 4 * num_partitions)
    result_df = (
        two_units(spark)
        .stored(long_tally)
        .through(links_df, ["cell"], "n", entries_per_task=4 * entries_per_cell)
    )
    assert_rows_equal(result_df, [(cell, "1") for cell in range(4 * num_partitions)])
    assert result_df.rdd.getNumPartitions() == num_partitions


@pytest.mark.parametrize("long_tally", [5, 1000])
def test_empty_links_return_no_rows(spark, long_tally):
    assert_rows_equal(
        two_units(spark)
        .stored(long_tally)
        .through(make_cell_unit_links(spark, 0), ["cell"], "n"),
        [],
    )


def test_high_fan_out_tally_uses_salted_join(spark, capsys):
    result_df = (
        two_units(spark)
        .stored()
        .through(make_cell_unit_links(spark, 50), ["cell"], "n", entries_per_task=200)
    )
    result_df.explain("formatted")
    assert re.search(r"hashpartitioning\(unit#\w+, lane#", capsys.readouterr().out)
    assert_rows_equal(result_df, [(cell, "1") for cell in range(50)])
