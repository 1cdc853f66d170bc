"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sedge.operators import ordered
from sedge.storage import checkpoint

# Maximum number of values from one group that a task sorts in memory.
VALUES_PER_TASK = 200_000
# Enough hash buckets that a bucket of typical groups stays well below VALUES_PER_TASK.
_BUCKETS_PER_TASK = 16


def compute_summary_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    values_per_task: int = VALUES_PER_TASK,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``count``, ``mean``, ``min``, ``max`` and exact ``median`` of a finite ``value`` by non-null ``keys``.

    The input is scanned once into counts by group and value, which are then ranked with the same parallelism.
    If ``dealt_by`` lists the columns that ``df`` is partitioned by, counting needs no shuffle, so the size of
    those partitions bounds the memory use of every step. Groups with more than ``values_per_task`` count rows
    are ranked in logarithmic range buckets with a resolution of about four significant digits.
    """
    keys = list(keys)
    counts = df.groupBy(
        *dict.fromkeys([*dealt_by, *keys]), F.col(value).alias("v")
    ).agg(F.count("*").alias("n"))
    counts = checkpoint(counts.select(*keys, "v", "n"))
    n_partitions = max(counts.rdd.getNumPartitions(), 1)
    large_groups = checkpoint(
        _find_large_groups(
            counts, keys, values_per_task, n_partitions * _BUCKETS_PER_TASK
        )
    )
    if large_groups.isEmpty():
        return _aggregate_ranked_counts(
            _add_cumulative_counts(counts, keys, n_partitions), keys
        )

    ranked_small_groups = _add_cumulative_counts(
        counts.join(large_groups, keys, "anti"), keys, n_partitions
    )
    range_bucket = F.expr("if(v = 0, 0, sign(v) * floor(10000 * (1000 + ln(abs(v)))))")
    ranked_large_groups = ordered.add_running_total(
        counts.join(large_groups, keys), keys, ["v"], range_bucket, F.col("n"), "rank"
    )
    return _aggregate_ranked_counts(ranked_small_groups, keys).union(
        _aggregate_ranked_counts(ranked_large_groups, keys)
    )


def _find_large_groups(
    counts: DataFrame, keys: list[str], max_rows: int, buckets: int
) -> DataFrame:
    """Return groups of over ``max_rows`` rows with their ``total``, checking only hash buckets above that size."""
    counts = counts.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    large_buckets = counts.groupBy("_bucket").count().where(F.col("count") > max_rows)
    candidate_groups = counts.join(
        F.broadcast(large_buckets), "_bucket", "semi"
    ).groupBy(*keys)
    group_sizes = candidate_groups.agg(
        F.sum("n").alias("total"), F.count("*").alias("count")
    )
    return group_sizes.where(F.col("count") > max_rows).drop("count")


def _add_cumulative_counts(
    counts: DataFrame, keys: list[str], n_partitions: int
) -> DataFrame:
    """Add each group's cumulative count in value order as ``rank``, and its overall count as ``total``."""
    window = Window.partitionBy(*keys).orderBy("v")
    frame_ends = {"rank": Window.currentRow, "total": Window.unboundedFollowing}
    sum_exprs = {
        name: F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, end))
        for name, end in frame_ends.items()
    }
    return counts.repartition(n_partitions, *keys).withColumns(sum_exprs)


def _aggregate_ranked_counts(ranked_counts: DataFrame, keys: list[str]) -> DataFrame:
    lower, upper = (f"min(v) FILTER (WHERE 2 * rank {op} total)" for op in (">=", ">"))
    agg_exprs = (
        "sum(n) AS count",
        "sum(v * n) / sum(n) AS mean",
        "min(v) AS min",
        "max(v) AS max",
        f"if({lower} = {upper}, {lower}, {lower} / 2 + {upper} / 2) AS median",
    )
    return ranked_counts.groupBy(*keys).agg(*map(F.expr, agg_exprs))
