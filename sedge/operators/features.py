"""Assemble feature tables from layers that share a join key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.functions.columns import quoted
from sedge.storage import checkpoint

# The bitmap filter has at most 2 ** 21 64-bit words, which caps the broadcast rows at 32 MB.
_BITMAP_WORD_BITS = 21


def _cast_key_to_bigint(frame: DataFrame, key: str) -> DataFrame:
    return (
        frame
        if dict(frame.dtypes)[key] == "bigint"
        else frame.withColumn(key, F.col(key).try_cast("bigint"))
    )


def restrict(frame: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Semi-join to ``keys``, which may contain duplicates. Keys are cast to bigint; rows that fail are dropped."""
    return join_key_lists(frame, deduplicate_keys(keys.select(on), on), on).select(
        *map(quoted, frame.columns)
    )


def deduplicate_keys(keys: DataFrame, on: str) -> DataFrame:
    """Deduplicate key lists. The result is checkpointed so that Spark can split skewed keys when joining to it."""
    return checkpoint(_cast_key_to_bigint(keys, on).distinct())


def join_key_lists(frame: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return each row once per list that contains its key.

    ``keys`` must come from ``deduplicate_keys``; its other columns identify the list.
    """
    return _cast_key_to_bigint(frame, on).join(keys, on)


def sieve(frame: DataFrame, keys: DataFrame, on: str, how: str = "semi") -> DataFrame:
    """Prefilter rows by ``keys`` without shuffling them. False positives remain, so an exact join must follow.

    Each key sets one bit in a broadcast hash bitmap whose size is bounded regardless of the key count.
    Large rows, such as geometries, are therefore filtered map-side with no network transfer.
    With ``how="anti"``, return the rejected rows instead, none of which has a match in ``keys``.
    """
    word_index = f"shiftright(xxhash64({on}), {64 - _BITMAP_WORD_BITS})"
    bit_index = f"int(xxhash64({on}) & 63)"
    bitmap = (
        _cast_key_to_bigint(keys, on)
        .groupBy(F.expr(f"{word_index} AS _word"))
        .agg(F.expr(f"bit_or(1L << {bit_index}) AS _bits"))
    )
    join_condition = F.expr(f"{word_index} = _word AND bit_get(_bits, {bit_index}) = 1")
    return _cast_key_to_bigint(frame, on).join(F.broadcast(bitmap), join_condition, how)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def join_left(
    base: DataFrame, layers: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join each layer to ``base``. Layers must have at most one row per key, which preserves the row count."""
    return reduce(
        lambda joined, layer: joined.join(layer, list(keys), "left"), layers, base
    )


def distinct_values(frame: DataFrame, column: str) -> list:
    """A column's values in order, refused beyond ``spark.sql.pivotMaxValues`` as too many to be columns."""
    max_values = int(frame.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        row[0]
        for row in frame.select(column)
        .dropna()
        .distinct()
        .limit(max_values + 1)
        .collect()
    ]
    if len(values) > max_values:
        raise ValueError(
            f"{column} has more than {max_values} values; raise spark.sql.pivotMaxValues to allow it"
        )
    return sorted(values)


def count_classes(
    frame: DataFrame, keys: Sequence[str], column: str, classes: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key with a row count column per class, using 0 for absent classes.

    Explicit classes keep the schema consistent across tables built from different data. Using layers
    as classes replaces a chain of full outer joins with a single shuffle.
    """
    counts = [F.count_if(F.col(column) == value).alias(value) for value in classes]
    return (
        frame.groupBy(*keys).agg(*counts) if counts else frame.select(*keys).distinct()
    )
