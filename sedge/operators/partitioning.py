"""Partitioning helpers for skewed keys and for rows that cost far more to process than their size suggests."""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from sedge.storage import checkpoint

_MAX_COPIES_PER_ROW = 100_000


def get_partition_count(spark: SparkSession) -> int:
    """Return an explicit partition count for a shuffle that Spark should not coalesce by size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_partition_count_for_rows(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a partition count that uses every core and averages at most ``rows_per_task`` rows per task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition rows round-robin, regardless of their keys."""
    return df.repartition(get_partition_count(df.sparkSession))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table aggregated by the join key, while letting Spark split skewed keys in ``df``.

    Spark's skew join optimisation only applies if both sides come directly from a shuffle. An aggregate on the
    join key would sit between the shuffle and the join, so the lookup table is checkpointed and reshuffled.
    """
    return df.join(checkpoint(lookup_df), on, how)


def repeat_rows(
    df: DataFrame, times: Column, portion: int = _MAX_COPIES_PER_ROW
) -> DataFrame:
    """Repeat each row ``times`` times, repartitioning in batches of up to ``portion`` copies before exploding."""
    batches = (
        df.withColumn("_times", times.cast("bigint"))
        .where("_times > 0")
        .selectExpr("*", f"explode(sequence(_times, 1L, -{portion}L)) AS _left")
    )
    copies = repartition_evenly(batches).selectExpr(
        "*", f"explode(sequence(1L, least(_left, {portion}L))) AS _copy"
    )
    return copies.drop("_times", "_left", "_copy")
