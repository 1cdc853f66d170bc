"""Deterministic, exact-size stratified sampling that avoids sorting a whole stratum in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sedge.storage import checkpoint

_BUCKET_BITS = 14


def mark_stratified_sample(
    df: DataFrame,
    key: str,
    sample_size: Callable[[Column], Column],
    strata: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add a ``chosen`` flag that is true for exactly ``sample_size(n)`` of the ``n`` rows in each stratum.

    ``key`` must be unique. Rows are selected in order of its hash, so the sample is independent of row order
    and partitioning. Hashes are split into 16,384 equal-width buckets; rows are ranked within their bucket,
    and only the bucket counts are accumulated across a stratum.
    """
    hashed_df = checkpoint(
        df.withColumns(
            {
                "_ticket": F.xxhash64(F.lit(seed), key),
                "_stratum": F.struct(F.lit(0), *strata),
            }
        ).withColumn("_bucket", F.shiftright("_ticket", 64 - _BUCKET_BITS))
    )
    stratum_window = Window.partitionBy("_stratum")
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    quotas = (
        hashed_df.groupBy("_stratum", "_bucket")
        .count()
        .select(
            "_stratum",
            "_bucket",
            (sample_size(F.sum("count").over(stratum_window)) - preceding_count).alias(
                "_quota"
            ),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_ticket", key)
    )
    return hashed_df.join(quotas, ["_stratum", "_bucket"]).select(
        *df.columns, (rank_in_bucket <= F.col("_quota")).alias("chosen")
    )


def stratified_split(
    df: DataFrame, key: str, strata: Sequence[str], test_fraction: float, seed: int = 0
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_fraction`` of each stratum, rounded to the nearest row, otherwise ``train``."""
    marked_df = mark_stratified_sample(
        df, key, lambda n: F.round(n * test_fraction), strata, seed
    )
    return marked_df.selectExpr(
        "* EXCEPT (chosen)", "if(chosen, 'test', 'train') AS split"
    )
