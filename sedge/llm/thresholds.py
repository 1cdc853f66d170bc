"""Compute exact weighted quantiles for any number of groups using histograms, without sorting or shuffling the rows."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sedge.llm import frames
from sedge.storage import checkpoint

KEY_BITS = 62
BUCKETS = 256


def find_weighted_thresholds(
    rows: DataFrame, targets: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """For each target, find the ``cut`` where its group's total weight with ``key <= cut`` is closest to ``need``.

    ``rows`` has ``group`` (fixed-width, non-null), ``key`` (``KEY_BITS`` bits) and ``weight``. ``targets`` has
    ``group``, ``goal`` (a small identifier, unique within the group) and ``need`` (the target weight, from 1 to
    the group's total weight). Returns ``group, goal, cut``.

    Each pass aggregates weights by bucket map-side and narrows the search to the bucket that reaches the target
    weight, until one key remains. A hot group costs at most ``buckets`` partial sums per task.
    """
    searches = checkpoint(
        targets.selectExpr(
            "group", "goal", "need", "0L AS low", f"{(1 << KEY_BITS) - 1}L AS high"
        )
    )
    thresholds = [searches.selectExpr("group", "goal", "low AS cut").limit(0)]
    bucket = F.expr(f"(key - low) div ((high - low) div {buckets} + 1)")
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("group", "goal").orderBy("low")
    ) - F.col("weight")
    while num_searches := searches.count():
        boundaries = checkpoint(
            rows.join(frames.broadcast_if_small(searches, num_searches), "group")
            .where("key BETWEEN low AND high")
            .groupBy("group", "goal", "need", bucket)
            .agg(
                F.sum("weight").alias("weight"),
                F.min("key").alias("low"),
                F.max("key").alias("high"),
            )
            .select(
                "group",
                "goal",
                (F.col("need") - preceding_weight).alias("need"),
                "low",
                "high",
                "weight",
            )
            .where("need BETWEEN 1 AND weight")
            .repartition(1 + num_searches // (frames.BROADCAST_ROWS + 1))
        )
        converged = boundaries.where("low = high")
        thresholds.append(
            converged.selectExpr(
                "group", "goal", "if(2 * need >= weight, low, low - 1) AS cut"
            )
        )
        searches = boundaries.where("low < high").drop("weight")
    return reduce(DataFrame.union, thresholds)
