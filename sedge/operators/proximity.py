"""Exact spatial joins between points, lines and polygons: containment, distance, intersection and coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.functions import geometry
from sedge.functions.columns import double
from sedge.functions.grids import CELL_COLUMNS, SquareGrid
from sedge.kernels.outline import SNAP
from sedge.operators import cover, ordered
from sedge.operators.spatial_join import (
    tile_edges,
    tile_points,
    tile_polygons,
    tile_join,
    deduplicate_shapes,
)
from sedge.storage import checkpoint

# Clip polygons this many metres outside each tile, so that nothing in the tile touches the clip boundary.
_OVERHANG = 1.0


def _cross_product_sql(x: str, y: str, prefix: str = "") -> str:
    """Return SQL for an edge's length times a point's signed distance to its left; ``prefix`` selects the edge columns."""
    return f"(({prefix}x1 - {prefix}x0) * ({y} - {prefix}y0) - ({prefix}y1 - {prefix}y0) * ({x} - {prefix}x0))"


def _dot_product_sql(x: str, y: str, prefix: str = "") -> str:
    """Return SQL for an edge's length times a point's projected distance along it."""
    return f"(({prefix}x1 - {prefix}x0) * ({x} - {prefix}x0) + ({prefix}y1 - {prefix}y0) * ({y} - {prefix}y0))"


def distance_to_edge_sql(x: str, y: str, prefix: str = "") -> str:
    """Return SQL for the distance from a point to an edge."""
    dot_product = _dot_product_sql(x, y, prefix)
    length_squared = _dot_product_sql(f"{prefix}x1", f"{prefix}y1", prefix)
    endpoint_distance = (
        f"sqrt(pow({x} - {prefix}x{{0}}, 2) + pow({y} - {prefix}y{{0}}, 2))".format
    )
    return f"""CASE WHEN {dot_product} <= 0 THEN {endpoint_distance(0)} WHEN {dot_product} >= {length_squared} THEN {endpoint_distance(1)}
                    ELSE try_divide(abs({_cross_product_sql(x, y, prefix)}), sqrt({length_squared})) END"""


def split_edges_by_tile(
    lines: DataFrame, keys: Sequence[str], side: float
) -> DataFrame:
    """Split the edges of ``geom`` at tile boundaries and return the segments in map coordinates."""
    endpoint_exprs = [
        f"{axis}{end} + ({index} + 0.5D) * {double(side)} AS {axis}{end}"
        for end in (0, 1)
        for axis, index in zip("xy", CELL_COLUMNS)
    ]
    return cover.split_edges_by_cell(lines, keys, SquareGrid(side)).selectExpr(
        *keys, *CELL_COLUMNS, *endpoint_exprs
    )


def _add_edge_bbox(edges: DataFrame, margin: float = 0.0) -> DataFrame:
    """Add each edge's bounding box, expanded by ``margin``."""
    min_exprs = (
        f"least({axis}0, {axis}1) - {double(margin)} AS {axis}min" for axis in "xy"
    )
    max_exprs = (
        f"greatest({axis}0, {axis}1) + {double(margin)} AS {axis}max" for axis in "xy"
    )
    return edges.selectExpr("*", *min_exprs, *max_exprs)


def _contains_point_sql(edges: str, x: str, y: str) -> str:
    """Return SQL for a point-in-polygon test: true if a ray cast east crosses an odd number of ``edges``."""
    crosses_ray = f"(e.y0 > {y}) != (e.y1 > {y}) AND ({_cross_product_sql(x, y, 'e.')} > 0) = (e.y1 > e.y0)"
    return f"size(filter({edges}, e -> {crosses_ray})) % 2 = 1"


def _add_endpoint_sides(pairs: DataFrame) -> DataFrame:
    """Add ``side0`` and ``side1``, the orientation of each endpoint relative to the other edge, and vice versa."""
    return pairs.selectExpr(
        "*",
        *(
            f"{_cross_product_sql(f'x{end}', f'y{end}', 'other_')} AS side{end}"
            for end in (0, 1)
        ),
        *(
            f"{_cross_product_sql(f'other_x{end}', f'other_y{end}')} AS other_side{end}"
            for end in (0, 1)
        ),
    )


def _get_pair_keys(left: DataFrame, right: DataFrame) -> list[str]:
    return [
        *left.drop("geom").columns,
        *(f"other_{name}" for name in right.drop("geom").columns),
    ]


def join_points_to_polygons(
    points: DataFrame, polygons: DataFrame, side: float
) -> DataFrame:
    """Join each point ``x, y`` to the polygons that contain or touch it, prefixing their columns with ``other_``."""
    pairs = tile_join(
        tile_points(points, side), checkpoint(tile_polygons(polygons, side, _OVERHANG))
    )
    in_y_range = f"y BETWEEN least(e.y0, e.y1) - {double(SNAP)} AND greatest(e.y0, e.y1) + {double(SNAP)}"
    touches = (
        f"{in_y_range} AND {distance_to_edge_sql('x', 'y', 'e.')} <= {double(SNAP)}"
    )
    is_covered = f"{_contains_point_sql('other_edges', 'x', 'y')} OR exists(other_edges, e -> {touches})"
    polygon_columns = [f"other_{name}" for name in polygons.columns if name != "geom"]
    return pairs.where(is_covered).select(*points.columns, *polygon_columns)


def join_within_distance(
    polygons: DataFrame, other_shapes: DataFrame, max_distance: float, side: float
) -> DataFrame:
    """Return one row, with ``distance_m``, for each polygon and other shape at most ``max_distance`` apart.

    ``other_shapes`` may mix lines and polygons, distinguished by its ``is_area`` column. Containment counts as
    zero distance: where boundaries do not intersect, one vertex per ring is tested against the other shape.
    Polygon edges stay in arrays through the join and are only exploded once paired with another shape's edge.
    """
    keys = _get_pair_keys(polygons, other_shapes)
    segments = split_edges_by_tile(
        other_shapes, [*other_shapes.drop("geom").columns, "edge_no"], side
    )
    pairs = tile_join(
        checkpoint(tile_polygons(polygons, side, max_distance + _OVERHANG)),
        _add_edge_bbox(segments, max_distance),
    )
    # A segment that starts inside the polygon is compared with its own start point, giving a distance of zero.
    degenerate_edge = (
        "array(struct(other_x0 AS x0, other_y0 AS y0, other_x0 AS x1, other_y0 AS y1))"
    )
    bbox_conditions = [
        f"greatest({axis}0, {axis}1) >= other_{axis}min AND least({axis}0, {axis}1) <= other_{axis}max"
        for axis in "xy"
    ]
    endpoint_distances = [
        distance_to_edge_sql(f"x{end}", f"y{end}", "other_") for end in (0, 1)
    ]
    endpoint_distances += [
        distance_to_edge_sql(f"other_x{end}", f"other_y{end}") for end in (0, 1)
    ]
    distance_sql = f"if(side0 * side1 < 0 AND other_side0 * other_side1 < 0, 0D, least({', '.join(endpoint_distances)}))"
    edge_distances = (
        pairs.selectExpr(
            "*",
            f"other_edge_no = 1 AND {_contains_point_sql('edges', 'other_x0', 'other_y0')} AS starts_inside",
        )
        .selectExpr("*", f"inline(if(starts_inside, {degenerate_edge}, edges))")
        .where(" AND ".join(bbox_conditions))
        .transform(_add_endpoint_sides)
        .selectExpr(*keys, f"{distance_sql} AS distance_m")
    )

    first_vertices_sql = (
        "transform(filter(geom, m -> size(m) > 0), m -> struct(m[0].x[0], m[0].y[0]))"
    )
    first_vertices = polygons.selectExpr(
        "* EXCEPT (geom)", f"inline({first_vertices_sql}) AS (x, y)"
    )
    contained_pairs = join_points_to_polygons(
        first_vertices, other_shapes.where("is_area"), side
    ).selectExpr(*keys, "0D")
    min_distances = (
        edge_distances.union(contained_pairs)
        .groupBy(*keys)
        .agg(F.min("distance_m").alias("distance_m"))
    )
    return min_distances.where(F.col("distance_m") <= max_distance)


def _tile_eastward_edges(lines: DataFrame, side: float) -> DataFrame:
    """Orient each edge of ``geom`` from west to east and replicate it to every tile it touches."""
    is_eastward = "x0 < x1 OR x0 = x1 AND y0 < y1"
    endpoint_exprs = {
        f"{axis}{end}": F.expr(f"if({is_eastward}, {axis}{end}, {axis}{1 - end})")
        for end in (0, 1)
        for axis in "xy"
    }
    edges = (
        geometry.explode_edges(lines)
        .where("x0 != x1 OR y0 != y1")
        .drop("ring_no", "edge_no")
    )
    return tile_edges(edges.withColumns(endpoint_exprs), side, SNAP)


def find_line_intersections(
    lines: DataFrame, other_lines: DataFrame, side: float
) -> DataFrame:
    """Return one row per pair of intersecting lines.

    ``n_crossings`` counts the disjoint points and overlapping sections in the intersection, and ``x, y`` is
    the intersection point with the smallest x, then the smallest y.
    """
    keys = _get_pair_keys(lines, other_lines)
    a0, a1, b0, b1 = (
        f"struct({prefix}x{end} AS x, {prefix}y{end} AS y)"
        for prefix in ("", "other_")
        for end in (0, 1)
    )
    is_collinear = "side0 = 0 AND side1 = 0"
    crossing_coords = ", ".join(
        f"{axis}0 + try_divide(side0, side0 - side1) * ({axis}1 - {axis}0) AS {axis}"
        for axis in "xy"
    )
    start_sql = f"""CASE WHEN {is_collinear} THEN greatest({a0}, {b0}) WHEN side0 = 0 THEN {a0} WHEN side1 = 0 THEN {a1}
                     WHEN other_side0 = 0 THEN {b0} WHEN other_side1 = 0 THEN {b1} ELSE struct({crossing_coords}) END"""
    return (
        _add_endpoint_sides(
            tile_join(
                _tile_eastward_edges(lines, side),
                _tile_eastward_edges(other_lines, side),
            )
        )
        .where("side0 * side1 <= 0 AND other_side0 * other_side1 <= 0")
        .where(f"NOT ({is_collinear}) OR greatest({a0}, {b0}) <= least({a1}, {b1})")
        .selectExpr("*", f"{start_sql} AS start")
        .selectExpr(
            *keys, "start", f"if({is_collinear}, least({a1}, {b1}), start) AS stop"
        )
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            F.expr(
                "collect_set(struct(start.x AS x0, start.y AS y0, stop.x AS x1, stop.y AS y1)) AS shared"
            ),
        )
        .select(
            *keys,
            geometry.count_connected_parts("shared").alias("n_crossings"),
            "start.x",
            "start.y",
        )
    )


def compute_covered_length(
    lines: DataFrame, key: str, polygons: DataFrame, side: float
) -> DataFrame:
    """Return ``key`` and ``covered_m``, each line's length in or on any polygon; uncovered lines may be omitted.

    Each segment is extended to an infinite line, and every polygon edge crossing it produces an entry or exit
    event at some distance along the segment. The segment is covered wherever the events' running sum is positive.
    """
    segment_keys = [key, "ring_no", "edge_no", *CELL_COLUMNS]
    segments = _add_edge_bbox(
        split_edges_by_tile(lines, [key, "ring_no", "edge_no"], side)
    ).withColumn("length", geometry.edge_length())
    pairs = tile_join(
        segments,
        checkpoint(tile_polygons(deduplicate_shapes(polygons), side, _OVERHANG)),
    )

    def project_endpoint_sql(end: int) -> list[str]:
        cross_product = _cross_product_sql(f"e.x{end}", f"e.y{end}")
        dot_product = _dot_product_sql(f"e.x{end}", f"e.y{end}")
        return [
            f"if(abs({cross_product}) <= {double(SNAP)} * length, 0, {cross_product}) AS side{end}",
            f"try_divide({dot_product}, length) AS at{end}",
        ]

    events_sql = """if(side0 = side1,
        array(struct(least(at0, at1) AS at, 1 AS depth), struct(greatest(at0, at1) AS at, -1 AS depth)),
        array(struct(at0 + try_divide(side0, side0 - side1) * (at1 - at0) AS at, if(side0 > 0, 1, -1) AS depth)))"""
    events = (
        pairs.selectExpr("*", "explode(other_edges) AS e")
        .selectExpr(
            *segment_keys, "length", *project_endpoint_sql(0), *project_endpoint_sql(1)
        )
        .where("length > 0 AND ((side0 > 0) != (side1 > 0) OR side0 = 0 AND side1 = 0)")
        .selectExpr(*segment_keys, "length", f"inline({events_sql})")
        .selectExpr(*segment_keys, "least(greatest(at, 0), length) AS at", "depth")
    )
    covered_intervals = ordered.events_to_intervals(
        events, segment_keys, "at", ["depth"]
    ).where("depth > 0")
    return covered_intervals.groupBy(key).agg(F.expr("sum(until - at) AS covered_m"))
