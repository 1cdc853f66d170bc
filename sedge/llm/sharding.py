"""Partition documents with a k-d tree whose leaves are shards, balanced by byte size and clustered by metadata.

A node covering n shards is split along its widest dimension, at the weighted median for even n and otherwise at
the quantile proportional to each side's shard count. All nodes of a level are split at once using histograms,
so no rows are sorted or shuffled until the tree is complete.
"""

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sedge.llm import frames
from sedge.llm.thresholds import KEY_BITS, find_weighted_thresholds
from sedge.operators.ordered import add_running_total
from sedge.operators.partitioning import join_lookup, get_partition_count
from sedge.storage import checkpoint

# A sort key is a position along a dimension followed by a hash of the id, so that a split can separate tied rows.
_POSITION_BITS = 16
_TIE_BITS = KEY_BITS - _POSITION_BITS
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def text_bytes(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one for its separator. A null text has size 1."""
    return F.octet_length(frames.text_or_empty(text_col)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    size: Column | None = None,
    together: Column | None = None,
    max_group_fraction: float = 0.1,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each row to a shard and return ``shard, slot, size, doc``, where ``doc`` is the row as a struct.

    Pass either ``target_bytes`` or a number of ``shards``. ``size`` defaults to ``text_bytes()``. Slots start at
    0 in each shard, in a deterministic pseudo-random order. Every split is within half a row of its target size.

    Numeric ``dimensions`` are min-max scaled, with null and non-finite values at the low end. Other types are
    hashed, with null as a distinct value. Ties are broken by a hash of ``id_col``, so a hot value spans many
    shards. Duplicate rows all count and get separate slots in the same shard. Null sizes and sizes below 1 count
    as 1. Empty input returns no rows, and shards may be empty if there are too few rows or one exceeds a shard.

    Rows with the same ``together`` value are co-located at the coordinates of one member, unless their total size
    exceeds both the largest row and ``max_group_fraction`` of a shard. Such hot groups are split like other rows.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    if not dimensions:
        raise ValueError("name at least one dimension")
    columns = [
        F.col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    rows = docs.select(
        frames.row_as_struct(),
        F.greatest(
            (text_bytes() if size is None else size).cast("bigint"), F.lit(1)
        ).alias("size"),
        F.xxhash64(id_col).alias("tie"),
        F.xxhash64(F.lit(0) if together is None else together).alias("family"),
        *(
            _coordinate(docs, column).alias(f"x{axis}")
            for axis, column in enumerate(columns)
        ),
    )
    axes = [f"x{axis}" for axis in range(len(columns))]
    total_bytes, max_row_bytes, *ranges = rows.agg(
        F.sum("size"),
        F.max("size"),
        *(F.array(F.min(axis), F.max(axis)) for axis in axes),
    ).first()
    shards = shards or math.ceil((total_bytes or 1) / target_bytes)
    points = rows.withColumn(
        "keys",
        F.array(*(_axis_sort_key(axis, *bounds) for axis, bounds in zip(axes, ranges))),
    )
    if together is not None and total_bytes:
        points = _colocate_groups(
            points, max(max_row_bytes, max_group_fraction * total_bytes / shards)
        )

    # All rows start at node 0. A literal 0 would turn the join with the first split into a nested loop join.
    points = points.withColumn("shard", F.expr(f"int(shiftright(keys[0], {KEY_BITS}))"))
    assigned = reduce(
        _assign_child_nodes,
        _build_kd_tree(points.select("shard", "keys", "size"), len(axes), shards),
        points,
    )
    bucket = F.pmod(
        "tie", F.lit(math.ceil(16 * get_partition_count(docs.sparkSession) / shards))
    )
    ranked = add_running_total(
        assigned.select("shard", "tie", "size", "doc"),
        ["shard"],
        ["tie"],
        bucket,
        F.lit(1),
        "nth",
    )
    return ranked.selectExpr("shard", "nth - 1 AS slot", "size", "doc")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _coordinate(docs: DataFrame, column: Column) -> Column:
    if not isinstance(docs.select(column).schema[0].dataType, NumericType):
        return F.xxhash64(column).cast("double")
    # Halve the values so that subtracting any two cannot overflow.
    halved = column.cast("double") / 2
    return F.when(F.abs(halved) < math.inf, halved)


def _axis_sort_key(axis: str, low: float | None, high: float | None) -> Column:
    scaled = (
        F.lit(0) if low == high else (F.col(axis) - low) / (high - low) * _LAST_POSITION
    )
    position = F.coalesce(scaled.cast("bigint"), F.lit(0))
    return F.shiftleft(position, _TIE_BITS) + F.shiftrightunsigned(
        "tie", 64 - _TIE_BITS
    )


def _colocate_groups(points: DataFrame, max_bytes: float) -> DataFrame:
    groups = points.groupBy("family").agg(
        F.min_by("keys", "tie").alias("shared"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
    )
    small_groups = groups.where(
        (F.col("rows") > 1) & (F.col("bytes") <= max_bytes)
    ).select("family", "shared")
    return join_lookup(points, small_groups, "family", "left").withColumn(
        "keys", F.coalesce("shared", "keys")
    )


def _assign_child_nodes(points: DataFrame, cuts: DataFrame) -> DataFrame:
    """Assign each point to a child node. A node's id is its first shard, and ``upper`` is the id of its upper child."""
    assigned = points.join(cuts, "shard", "left").withColumn(
        "shard", F.expr("if(get(keys, axis) > cut, upper, shard)")
    )
    return assigned.select(*points.columns)


def _build_kd_tree(points: DataFrame, num_axes: int, shards: int) -> list[DataFrame]:
    """Return the splits of each tree level as ``shard, axis, cut, upper``, starting at the root."""
    nodes = points.sparkSession.createDataFrame(
        pa.table({"shard": [0], "leaves": [shards]}), "shard int, leaves int"
    )
    positions = [
        F.shiftright(F.col("keys")[axis], _TIE_BITS) for axis in range(num_axes)
    ]
    widths = F.array(*(F.max(position) - F.min(position) for position in positions))
    levels = []
    for depth in range((shards - 1).bit_length()):
        points = checkpoint(points)
        splits = checkpoint(
            points.groupBy("shard")
            .agg(F.sum("size").alias("bytes"), widths.alias("widths"))
            .join(
                frames.broadcast_if_small(nodes.where("leaves > 1"), 1 << depth),
                "shard",
            )
            .selectExpr(
                "shard",
                "leaves",
                "int(array_position(widths, array_max(widths))) - 1 AS axis",
                "shard + int(leaves div 2) AS upper",
                "greatest(1L, bigint(bytes / leaves * (leaves div 2))) AS need",
            )
            .repartition(1 + (1 << depth) // (frames.BROADCAST_ROWS + 1))
        )
        points_with_axis = points.join(
            frames.broadcast_if_small(splits, 1 << depth), "shard"
        )
        medians = find_weighted_thresholds(
            points_with_axis.selectExpr(
                "shard AS group", "keys[axis] AS key", "size AS weight"
            ),
            splits.selectExpr("shard AS group", "struct(axis, upper) AS goal", "need"),
        )
        levels.append(
            frames.broadcast_if_small(
                medians.selectExpr("group AS shard", "goal.*", "cut"), 1 << depth
            )
        )
        points = _assign_child_nodes(points, levels[-1])
        nodes = splits.selectExpr(
            "stack(2, shard, upper - shard, upper, shard + leaves - upper) AS (shard, leaves)"
        )
    return levels
