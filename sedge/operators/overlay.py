"""Polygon overlay operations: intersection area and dissolve."""

from collections.abc import Iterator, Sequence
from itertools import islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.functions import geometry
from sedge.functions.columns import evaluate_once
from sedge.kernels import halving
from sedge.kernels.shapes import to_list_array
from sedge.operators.partitioning import repartition_evenly, get_partition_count
from sedge.operators.spatial_join import prefilter_by_tiles
from sedge.storage import checkpoint

# Approximate number of parts a task merges into one result.
FAN_IN = 32
# Polygon pairs with more than EDGE_PAIRS edge pairs are subdivided into parts with at most PART_EDGE_PAIRS.
EDGE_PAIRS, PART_EDGE_PAIRS = 1 << 17, 1 << 13

_EDGE_COLUMNS = ("edges", "other_edges")
_PARTS_PER_BATCH = 1000


def sum_intersection_area(
    pairs: DataFrame,
    keys: Sequence[str],
    name: str = "overlap_m2",
    complex_candidates: DataFrame | None = None,
) -> DataFrame:
    """Sum the intersection area of ``edges`` and ``other_edges`` by ``keys``; keys with no overlap may be omitted.

    Along a vertical line, the length inside both polygons is a signed sum of the distances between their
    edges. Integrating that sum over x for each edge pair gives the area. Intersection points never need to
    be computed or sorted, so shared boundaries and touching vertices need no special handling. Complex
    pairs are first split by ``subdivide_complex_pairs``.
    """

    def y_offset_sql(edge: str, x: str) -> str:
        return (
            f"try_divide({x} - {edge}x0, {edge}x1 - {edge}x0) * ({edge}y1 - {edge}y0)"
        )

    def vertical_gap_sql(x: str) -> str:
        return f"ay0 - by0 + {y_offset_sql('a', x)} - {y_offset_sql('b', x)}"

    mean_distance = """if(gap0 * gap1 >= 0, abs(gap0 + gap1),
                          try_divide(gap0 * gap0 + gap1 * gap1, abs(gap0 - gap1))) / 2"""
    return (
        subdivide_complex_pairs(pairs, keys, complex_candidates)
        .selectExpr(*keys, "other_edges", "inline(edges) AS (ax0, ay0, ax1, ay1)")
        .selectExpr(
            "* EXCEPT (other_edges)", "inline(other_edges) AS (bx0, by0, bx1, by1)"
        )
        .selectExpr(
            "*",
            "greatest(least(ax0, ax1), least(bx0, bx1)) AS west",
            "least(greatest(ax0, ax1), greatest(bx0, bx1)) AS east",
        )
        .where("west < east")
        .selectExpr(
            "*",
            f"{vertical_gap_sql('west')} AS gap0",
            f"{vertical_gap_sql('east')} AS gap1",
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                f"sum(sign(ax1 - ax0) * sign(bx0 - bx1) * (east - west) * {mean_distance}) / 2 AS {name}"
            )
        )
    )


def subdivide_complex_pairs(
    pairs: DataFrame, keys: Sequence[str], complex_candidates: DataFrame | None = None
) -> DataFrame:
    """Return ``keys``, ``edges`` and ``other_edges``, with complex pairs recursively bisected and repartitioned.

    The number of remaining edge pairs grows linearly with the two edge counts rather than with their product.
    ``pairs`` is recomputed to find the complex pairs unless ``complex_candidates`` provides a subset that
    contains all of them, such as the pairs within the tiles from ``filter_complex_tiles``.
    """

    def edges_to_numpy(edges: pa.ListScalar) -> np.ndarray:
        return np.column_stack([coords.to_numpy() for coords in edges.values.flatten()])

    def edges_to_arrow(boundaries: Sequence[np.ndarray]) -> pa.Array:
        edges = pa.StructArray.from_arrays(
            list(np.vstack(boundaries).T), geometry.ENDPOINT_COLUMNS
        )
        return to_list_array(
            edges, np.array([len(boundary) for boundary in boundaries])
        )

    def subdivide_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, row in (
            (batch, row) for batch in batches for row in range(len(batch))
        ):
            parts = halving.subdivide_pair(
                *(edges_to_numpy(batch[name][row]) for name in _EDGE_COLUMNS),
                PART_EDGE_PAIRS,
            )
            while chunk := list(islice(parts, _PARTS_PER_BATCH)):
                key_columns = [batch[key].take([row] * len(chunk)) for key in keys]
                yield pa.record_batch(
                    [*key_columns, *map(edges_to_arrow, zip(*chunk))],
                    [*keys, *_EDGE_COLUMNS],
                )

    pairs = pairs.select(*keys, *_EDGE_COLUMNS)
    is_complex = f"bigint(size(edges)) * size(other_edges) > {EDGE_PAIRS}"
    candidates = (
        pairs
        if complex_candidates is None
        else complex_candidates.select(*pairs.columns)
    )
    parts = candidates.where(is_complex).mapInArrow(
        subdivide_batches, pairs.schema.toNullable()
    )
    return pairs.where(f"NOT {is_complex}").union(repartition_evenly(parts))


def filter_complex_tiles(tiles: DataFrame) -> DataFrame:
    """Keep all rows of tiles that may contain a complex pair, without shuffling them. False positives are possible."""
    return prefilter_by_tiles(tiles, tiles.where(F.size("edges") > isqrt(EDGE_PAIRS)))


def dissolve(parts: DataFrame, keys: Sequence[str], fan_in: int = FAN_IN) -> DataFrame:
    """Union the oriented ``geom`` polygons for each key and return the boundary ``edges``.

    ``n_parts`` counts the input polygons. Identical polygons are deduplicated before merging, and keys with
    many distinct polygons use tree aggregation, so a task holds at most about ``fan_in`` parts per result.
    """
    keys = list(keys)
    parts = checkpoint(
        parts.groupBy(*keys, geometry.fingerprint().alias("shape_key"))
        .agg(F.first("geom").alias("geom"), F.count("*").alias("n_parts"))
        .select(
            *keys,
            "n_parts",
            geometry.edge_list().alias("edges"),
            F.xxhash64("shape_key").alias("branch"),
        )
    )
    skewed_keys = parts.groupBy(*keys).count().where(F.col("count") > fan_in)
    num_branches = skewed_keys.agg(F.max("count")).first()[0]
    if not num_branches:
        return _union_parts(parts, keys)

    join_condition = [parts[key].eqNullSafe(F.col(f"_{key}")) for key in keys]
    parts = parts.join(
        skewed_keys.toDF(*(f"_{key}" for key in keys), "count"), join_condition, "left"
    )
    skewed_parts = parts.where("count IS NOT NULL").withColumn(
        "branch", F.pmod("branch", "count")
    )
    while num_branches > fan_in:
        skewed_parts = _union_parts(
            skewed_parts.withColumn("branch", F.expr(f"branch div {fan_in}")),
            [*keys, "branch"],
        )
        num_branches = -(-num_branches // fan_in)
    return _union_parts(
        parts.where("count IS NULL").select(*skewed_parts.columns).union(skewed_parts),
        keys,
    )


def _union_parts(parts: DataFrame, keys: list[str]) -> DataFrame:
    return (
        parts.repartition(get_partition_count(parts.sparkSession), *keys)
        .groupBy(*keys)
        .agg(
            F.sum("n_parts").alias("n_parts"),
            F.flatten(F.collect_list("edges")).alias("edges"),
        )
        .select(
            *keys,
            "n_parts",
            evaluate_once(geometry.dissolve_boundary("edges")).alias("edges"),
        )
    )
