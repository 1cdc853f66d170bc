"""Compute geometry measures by aggregating over edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.functions import geometry


def polygon_measures(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``area_m2``, ``perimeter_m``, ``centroid_x`` and ``centroid_y`` for each oriented polygon."""
    # Use the first vertex as a local origin to preserve precision for small polygons with large coordinates.
    with_origin = polygons.selectExpr(
        *keys, "geom", "flatten(geom)[0].x[0] AS ox", "flatten(geom)[0].y[0] AS oy"
    )
    centroid_template = "min(o{0}) + try_divide(sum(fan * (({0}0 - o{0}) + ({0}1 - o{0}))), 3 * sum(fan)) AS centroid_{0}"
    return (
        geometry.explode_edges(with_origin)
        .selectExpr("*", "((x0 - ox) * (y1 - oy) - (x1 - ox) * (y0 - oy)) / 2 AS fan")
        .groupBy(*keys)
        .agg(
            F.sum("fan").alias("area_m2"),
            F.sum(geometry.edge_length()).alias("perimeter_m"),
            *(F.expr(centroid_template.format(axis)) for axis in "xy"),
        )
    )


def compute_line_lengths(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``length_m`` for each line, summed over all its members."""
    return (
        geometry.explode_edges(lines)
        .groupBy(*keys)
        .agg(F.sum(geometry.edge_length()).alias("length_m"))
    )
