"""Running totals and lead values over ordered rows, including keys too large for one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sedge.storage import checkpoint


def _cumulative_window(keys: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def events_to_intervals(
    events: DataFrame,
    keys: Sequence[str],
    position_column: str,
    delta_columns: Sequence[str],
) -> DataFrame:
    """Convert delta events to intervals, each with the running totals from its position to the next (``until``).

    Deltas at the same position are summed before the shuffle. ``keys`` should identify a bounded line segment.
    """
    net_deltas = events.groupBy(*keys, position_column).agg(
        *(F.sum(name).alias(name) for name in delta_columns)
    )
    running_totals = [
        F.sum(name).over(_cumulative_window(keys, [position_column])).alias(name)
        for name in delta_columns
    ]
    return net_deltas.select(
        *keys,
        position_column,
        F.lead(position_column)
        .over(Window.partitionBy(*keys).orderBy(position_column))
        .alias("until"),
        *running_totals
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running total of ``value`` for each key. Keys must not be null.

    ``bucket`` groups ``order_by`` into coarse, ordered ranges. Each bucket is summed in its own window
    partition, so only a key's bucket totals are combined in a single partition.
    """
    df = checkpoint(df.withColumns({"_section": bucket, "_value": value}))
    bucket_keys = [*keys, "_section"]
    bucket_offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.sum("_value").alias("_total"))
        .select(
            *bucket_keys,
            (
                F.sum("_total").over(_cumulative_window(keys, ["_section"]))
                - F.col("_total")
            ).alias("_before")
        )
    )
    total = F.col("_before") + F.sum("_value").over(
        _cumulative_window(bucket_keys, order_by)
    )
    return (
        df.join(bucket_offsets, bucket_keys)
        .withColumn(name, total)
        .drop("_section", "_value", "_before")
    )


def add_next_value(
    df: DataFrame, keys: Sequence[str], order_by: str, bucket: Column, name: str
) -> DataFrame:
    """Add the next ``order_by`` value within each key, or null for the last row. Bucketed like ``add_running_total``."""
    df = checkpoint(df.withColumn("_section", bucket))
    bucket_keys = [*keys, "_section"]
    next_bucket_starts = (
        df.groupBy(*bucket_keys)
        .agg(F.min(order_by).alias("_first"))
        .select(
            *bucket_keys,
            F.lead("_first")
            .over(Window.partitionBy(*keys).orderBy("_section"))
            .alias("_after")
        )
    )
    next_value = F.coalesce(
        F.lead(order_by).over(Window.partitionBy(*bucket_keys).orderBy(order_by)),
        "_after",
    )
    return (
        df.join(next_bucket_starts, bucket_keys)
        .withColumn(name, next_value)
        .drop("_section", "_after")
    )
