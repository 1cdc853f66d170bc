"""Geometry as an ordinary Spark value: members, their rings, and each ring's x and y arrays.

Spark SQL reads this value directly, so bounds, edges and measures stay in the JVM. Python is only
needed, one Arrow batch at a time, for WKB bytes and for the steps that depend on a shape's topology.
Functions that take ``geom`` as text accept a column name or any SQL expression.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge.functions import projections
from sedge.kernels import outline, simplify, validity, wkb
from sedge.kernels.shapes import Shapes, edges_from_arrow, edges_to_arrow

GEOMETRY = "array<array<struct<x: array<double>, y: array<double>>>>"
EDGES = "array<struct<x0: double, y0: double, x1: double, y1: double>>"
ENDPOINT_COLUMNS = ["x0", "y0", "x1", "y1"]
BBOX_COLUMNS = ["xmin", "ymin", "xmax", "ymax"]


def _ordinates(geom: str, axis: str) -> str:
    return f"flatten(flatten({geom}).{axis})"


def n_points(geom: str = "geom") -> Column:
    """All stored points, with closing and repeated ones."""
    return F.expr(f"array_size({_ordinates(geom, 'x')})")


def bounds(geom: str = "geom", names=tuple(BBOX_COLUMNS)) -> list[Column]:
    """The least x, least y, greatest x and greatest y, under the given names."""
    extremes = [
        f"array_{end}({_ordinates(geom, axis)})"
        for end in ("min", "max")
        for axis in "xy"
    ]
    return [F.expr(f"{extreme} AS {name}") for extreme, name in zip(extremes, names)]


def vertices(geom: str = "geom") -> Column:
    """A generator of one ``x, y`` row per stored point."""
    return F.expr(
        f"inline(arrays_zip({_ordinates(geom, 'x')}, {_ordinates(geom, 'y')})) AS (x, y)"
    )


def explode_edges(frame: DataFrame, geom: str = "geom") -> DataFrame:
    """Replace the geometry by one row per edge: ``ring_no``, ``edge_no`` and the ends ``x0, y0, x1, y1``."""
    return (
        frame.selectExpr("*", f"posexplode(flatten({geom})) AS (ring_no, _ring)")
        .where("size(_ring.x) > 1")
        .selectExpr("*", "explode(sequence(1, size(_ring.x) - 1)) AS edge_no")
        .selectExpr(
            "*",
            "_ring.x[edge_no - 1] AS x0",
            "_ring.y[edge_no - 1] AS y0",
            "_ring.x[edge_no] AS x1",
            "_ring.y[edge_no] AS y1",
        )
        .drop(geom, "_ring")
    )


def edge_list(geom: str = "geom") -> Column:
    """All edges of a shape as one array."""
    return F.expr(
        f"""cast(flatten(transform(filter(flatten({geom}), ring -> size(ring.x) > 1), ring -> arrays_zip(
            slice(ring.x, 1, size(ring.x) - 1), slice(ring.y, 1, size(ring.y) - 1),
            slice(ring.x, 2, size(ring.x) - 1), slice(ring.y, 2, size(ring.y) - 1)))) AS {EDGES})"""
    )


def edge_length() -> Column:
    """The length of the row's edge."""
    return F.expr("sqrt((x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0))")


def area(geom: str = "geom") -> Column:
    """The area of an oriented polygon, without its holes."""
    return F.expr(
        f"""aggregate(flatten({geom}), 0D, (total, ring) -> aggregate(sequence(1, size(ring.x) - 1), total,
            (sum, i) -> sum + (ring.x[i - 1] - ring.x[i]) * ((ring.y[i - 1] - ring.y[0]) + (ring.y[i] - ring.y[0]))
        )) / 2"""
    )


def enclosed_area(edges: str = "edges") -> Column:
    """The area inside a list of edges that form oriented rings."""
    heights = f"((edge.y0 - {edges}[0].y0) + (edge.y1 - {edges}[0].y0))"
    return F.expr(
        f"aggregate({edges}, 0D, (sum, edge) -> sum + (edge.x0 - edge.x1) * {heights}) / 2"
    )


def total_length(edges: str = "edges") -> Column:
    """The summed length of a list of edges."""
    return F.expr(
        f"aggregate({edges}, 0D, (sum, edge) -> sum + hypot(edge.x1 - edge.x0, edge.y1 - edge.y0))"
    )


def fingerprint(geom: str = "geom") -> Column:
    """128 bits that are equal for shapes with the same rings and points."""
    content = f"transform(flatten({geom}), ring -> size(ring.x)), {geom}"
    halves = (f"lpad(hex(xxhash64({seed}, {content})), 16, '0')" for seed in (1, 2))
    return F.expr(f"unhex({' || '.join(halves)})")


def _null_mask(column: pa.Array) -> np.ndarray:
    return column.is_null().to_numpy(zero_copy_only=False)


def _decode_polygons(shape: pa.Array) -> Shapes:
    """Geometry or WKB as a batch of polygons; values that are something else are left empty."""
    if pa.types.is_list(shape.type):
        return Shapes.from_arrow(shape)
    kinds, shapes = wkb.decode(shape)
    return shapes.only(np.isin(kinds, (wkb.POLYGON, wkb.MULTI_POLYGON)))


def _reproject_shapes(
    shapes: Shapes, srids: pa.Array, target: int
) -> tuple[Shapes, np.ndarray]:
    """The shapes in ``target``, and which of them have a known system and a place on both maps."""
    srids = srids.fill_null(0).to_numpy()
    counts = shapes.point_counts()
    x = shapes.x.copy()
    y = shapes.y.copy()
    system = np.repeat(srids, counts)
    lost = (system == projections.LON_LAT) & ((np.abs(x) > 180) | (np.abs(y) > 90))
    for source in np.setdiff1d(np.intersect1d(srids, projections.SRIDS), target):
        chosen = np.flatnonzero(system == source)
        x[chosen], y[chosen] = projections.transform_coordinates(
            x[chosen], y[chosen], source, target
        )
    placed = np.isin(srids, projections.SRIDS)
    placed[
        np.repeat(np.arange(shapes.size), counts)[
            lost | ~np.isfinite(x) | ~np.isfinite(y)
        ]
    ] = False
    return shapes._replace(x=x, y=y), placed


def _apply_batch_udf(
    function: Callable, returns: str, shape: Column | str, setting
) -> Column:
    """Apply ``function(shapes, settings)`` by batch, for a setting that is a column or a constant.

    A constant is bound into the function, because Spark runs nested one-argument functions in one pass.
    """
    if isinstance(setting, Column):
        return F.arrow_udf(function, returns)(shape, setting)

    def bound(shapes: pa.Array) -> pa.Array:
        return function(shapes, pa.repeat(setting, len(shapes)))

    bound.__name__ = function.__name__
    return F.arrow_udf(bound, returns)(shape)


def from_wkb(content: Column | str) -> Column:
    """A struct of ``geometry_type`` and ``geom``; both are null for bytes that are no WKB."""

    def read_wkb(content: pa.Array) -> pa.Array:
        kinds, shapes = wkb.decode(content)
        linear = np.isin(
            kinds, (wkb.LINE, wkb.POLYGON, wkb.MULTI_LINE, wkb.MULTI_POLYGON)
        )
        fields = [pa.array(wkb.TYPE_NAMES).take(kinds), shapes.to_arrow(~linear)]
        return pa.StructArray.from_arrays(fields, ["geometry_type", "geom"])

    return F.arrow_udf(read_wkb, f"geometry_type string, geom {GEOMETRY}")(content)


def to_wkb(
    geom: Column | str = "geom", lines: bool = False, multi: Column | bool = False
) -> Column:
    """Polygon, or line, WKB. A shape is a multi-geometry if ``multi`` or if it has not just one member."""

    def write_wkb(geom: pa.Array, multi: pa.Array) -> pa.Array:
        multi = multi.fill_null(False).to_numpy(zero_copy_only=False)
        return wkb.encode(
            Shapes.from_arrow(geom),
            wkb.LINE if lines else wkb.POLYGON,
            multi,
            _null_mask(geom),
        )

    return _apply_batch_udf(write_wkb, "binary", geom, multi)


def polygon_validity_status(shape: Column | str) -> Column:
    """``valid``, or the first fault of a polygon given as WKB or geometry.

    The faults are ``missing``, ``unreadable``, ``wrong_type``, ``empty``, ``bad_ring`` (open, under four
    points or not finite) and ``topology`` (any other breach of the OGC Simple Features rules).
    """

    def judge_polygons(shape: pa.Array) -> pa.Array:
        decoded = pa.types.is_list(shape.type)
        kinds, shapes = (
            (wkb.POLYGON, Shapes.from_arrow(shape)) if decoded else wkb.decode(shape)
        )
        faults = [
            _null_mask(shape),
            kinds == wkb.UNREADABLE,
            ~np.isin(kinds, (wkb.POLYGON, wkb.MULTI_POLYGON)),
        ]
        otherwise = np.array(validity.VALIDITY_STATUSES)[
            validity.check_validity(shapes)
        ]
        return pa.array(
            np.select(faults, ["missing", "unreadable", "wrong_type"], otherwise)
        )

    return F.arrow_udf(judge_polygons, "string")(shape)


def is_valid(shape: Column | str) -> Column:
    """Whether WKB or geometry is a polygon that is valid by the OGC Simple Features rules."""
    return polygon_validity_status(shape) == "valid"


def reproject(geom: Column | str, source: Column | int, target: int) -> Column:
    """Convert every vertex from the row's own EPSG code; null if that is unknown or a vertex is lost."""

    def reproject_shapes(geom: pa.Array, srids: pa.Array) -> pa.Array:
        shapes, placed = _reproject_shapes(Shapes.from_arrow(geom), srids, target)
        return shapes.only(placed).to_arrow(~placed | _null_mask(geom))

    return _apply_batch_udf(reproject_shapes, GEOMETRY, geom, source)


def prepare_polygon(
    shape: Column | str, source: Column | int, target: int, orient: bool = True
) -> Column:
    """Read, check and convert WKB or geometry in one pass; null unless it is a valid polygon as stored.

    With ``orient`` the inside lies left of every edge, as the grid and overlay operators expect.
    """

    def usable_polygons(shape: pa.Array, srids: pa.Array) -> pa.Array:
        stored = _decode_polygons(shape)
        shapes, usable = _reproject_shapes(stored, srids, target)
        usable &= validity.check_validity(stored) == validity.VALID
        shapes = shapes.only(usable)
        return (shapes.oriented() if orient else shapes).to_arrow(~usable)

    return _apply_batch_udf(usable_polygons, GEOMETRY, shape, source)


def oriented(shape: Column | str) -> Column:
    """A polygon, given as WKB or geometry, with its outer rings anticlockwise and its holes clockwise."""

    def orient_rings(shape: pa.Array) -> pa.Array:
        return _decode_polygons(shape).oriented().to_arrow(_null_mask(shape))

    return F.arrow_udf(orient_rings, GEOMETRY)(shape)


def prepare_line(content: Column | str, source: Column | int, target: int) -> Column:
    """Read and convert WKB; null unless it is a finite line with two distinct points in every member."""

    def usable_lines(content: pa.Array, srids: pa.Array) -> pa.Array:
        kinds, stored = wkb.decode(content)
        shapes, usable = _reproject_shapes(stored, srids, target)
        usable &= np.isin(kinds, (wkb.LINE, wkb.MULTI_LINE)) & (stored.members > 0)
        usable[
            stored.ring_shapes()[
                np.bincount(stored.edges().group, minlength=len(stored.points)) == 0
            ]
        ] = False
        return shapes.only(usable).to_arrow(~usable)

    return _apply_batch_udf(usable_lines, GEOMETRY, content, source)


def repair_polygon(shape: Column | str, source: Column | int, target: int) -> Column:
    """A valid polygon, possibly empty, in the metres of ``target`` for WKB or geometry in any state.

    Points that are not finite are dropped and rings are closed. Each member then covers what its rings
    enclose by the even-odd rule, and the members are merged.
    """

    def repair_polygons(shape: pa.Array, srids: pa.Array) -> pa.Array:
        stored = _decode_polygons(shape)
        shapes, _ = _reproject_shapes(stored, srids, target)
        finite = shapes.keep_points(np.isfinite(shapes.x) & np.isfinite(shapes.y))
        broken = np.flatnonzero(validity.check_validity(finite) != validity.VALID)
        return (
            finite.replaced(broken, outline.repair(finite.take(broken)))
            .oriented()
            .to_arrow(_null_mask(shape))
        )

    return _apply_batch_udf(repair_polygons, GEOMETRY, shape, source)


def simplify_polygon(geom: Column | str, tolerance: float) -> Column:
    """A valid polygon with the same rings and fewer vertices, nowhere further than ``tolerance`` away."""

    def simplify_polygons(geom: pa.Array) -> pa.Array:
        return simplify.simplify(Shapes.from_arrow(geom), tolerance).to_arrow(
            _null_mask(geom)
        )

    return F.arrow_udf(simplify_polygons, GEOMETRY)(geom)


def dissolve_boundary(edges: Column | str, even_odd: bool = False) -> Column:
    """The edges around the ground that oriented rings cover together, or cover by the even-odd rule."""

    def trace_outlines(edges: pa.Array) -> pa.Array:
        return edges_to_arrow(
            outline.outline(edges_from_arrow(edges), even_odd), len(edges)
        )

    return F.arrow_udf(trace_outlines, EDGES)(edges)


def polygon_from_boundary(edges: Column | str) -> Column:
    """The valid polygon that a result of ``outline_of`` bounds."""

    def chain_outlines(edges: pa.Array) -> pa.Array:
        return outline.polygons(edges_from_arrow(edges), len(edges)).to_arrow(
            _null_mask(edges)
        )

    return F.arrow_udf(chain_outlines, GEOMETRY)(edges)


def count_connected_parts(edges: Column | str) -> Column:
    """How many separate pieces a list of edges and points forms."""

    def count_parts(edges: pa.Array) -> pa.Array:
        return pa.array(
            outline.count_parts(edges_from_arrow(edges), len(edges)), pa.int32()
        )

    return F.arrow_udf(count_parts, "int")(edges)
