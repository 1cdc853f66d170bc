"""Convert between GeoJSON features and geometry columns using Spark's built-in JSON functions."""

import json
import struct
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'misfit')"
)
_ENVELOPE_SCHEMA = """feature struct<properties: map<string, string>, geometry: struct<type: string>>,
    complete boolean, misfit string"""
# Geometry types ordered by WKB type code, starting at 1.
_WKB_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
)


def parse_features(df: DataFrame, json_col: str = "feature") -> DataFrame:
    """Parse the GeoJSON Feature in ``json_col`` and add the following columns.

    * ``readable``: whether the input is a single, complete JSON object.
    * ``properties``: the feature's properties as a map of strings.
    * ``geometry_type``: the geometry type as given in the input.
    * ``geom``: a Polygon or MultiPolygon with correctly nested coordinates, valid or not; otherwise null.
    * ``fault``: the reason ``geom`` is null: ``missing``, ``unreadable`` or ``wrong_type``.
    """

    def build_coordinates_expr(depth: int) -> str:
        array_type = "array<" * depth + "double" + ">" * depth
        return f"from_json({json_col}, 'geometry struct<coordinates: {array_type}>').geometry.coordinates"

    def has_no_nulls(axis: str) -> str:
        # Searching for NaN returns null if and only if the coordinates contain a null.
        return (
            f"array_contains(flatten(flatten(_geom).{axis}), double('nan')) IS NOT NULL"
        )

    # The parser only reaches the sentinel field "complete" if the JSON is not truncated and has no trailing content.
    envelope_expr = f"""from_json('{{"feature":' || {json_col} || ',"complete":true}}', '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})"""
    members_expr = f"""CASE geometry_type WHEN 'Polygon' THEN array({build_coordinates_expr(3)})
                                     WHEN 'MultiPolygon' THEN {build_coordinates_expr(4)} END"""
    ring_expr = "struct(transform(ring, p -> get(p, 0)) AS x, transform(ring, p -> get(p, 1)) AS y)"
    return (
        df.selectExpr(
            "*", f"inline(array({envelope_expr})) AS (_feature, _complete, _misfit)"
        )
        .selectExpr("*", "_complete <=> true AND _feature IS NOT NULL AS readable")
        .selectExpr(
            "*",
            "if(readable, _feature.properties, NULL) AS properties",
            "if(readable, _feature.geometry.type, NULL) AS geometry_type",
        )
        .selectExpr(
            "*",
            f"explode(array(transform({members_expr}, m -> transform(m, ring -> {ring_expr})))) AS _geom",
        )
        .selectExpr(
            "*", f"if({has_no_nulls('x')} AND {has_no_nulls('y')}, _geom, NULL) AS geom"
        )
        .selectExpr(
            "* EXCEPT (_feature, _complete, _misfit, _geom)",
            f"""CASE WHEN {json_col} IS NULL OR readable AND _feature.geometry IS NULL AND _misfit IS NULL THEN 'missing'
                     WHEN geometry_type NOT IN ('Polygon', 'MultiPolygon') THEN 'wrong_type'
                     WHEN geom IS NULL THEN 'unreadable' END AS fault""",
        )
    )


def to_feature(property_cols: Sequence[str], geom: str = "geom") -> Column:
    """Serialize a polygon and its property columns as a single-line GeoJSON Feature."""
    positions_expr = "zip_with(ring.x, ring.y, (x, y) -> array(x, y))"
    coordinates_expr = (
        f"transform({geom}, member -> transform(member, ring -> {positions_expr}))"
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*property_cols).alias("properties"),
        F.expr(
            f"struct('MultiPolygon' AS type, {coordinates_expr} AS coordinates) AS geometry"
        ),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def plain_wkb(geometry: Column) -> Column:
    """Convert a GeoJSON geometry string of any type to 2D WKB, or null if it is malformed."""

    def try_convert(json_string: str | None) -> bytes | None:
        try:
            return json_string and _encode_wkb(json.loads(json_string))
        except (
            ValueError,
            LookupError,
            TypeError,
            OverflowError,
            RecursionError,
            struct.error,
        ):
            return None

    def geojson_to_wkb(json_strings: pa.Array) -> pa.Array:
        return pa.array(map(try_convert, json_strings.to_pylist()), pa.binary())

    return F.arrow_udf(geojson_to_wkb, "binary")(geometry)


def _encode_wkb(geometry: dict) -> bytes:
    def pack_with_count(parts: list[bytes]) -> bytes:
        return struct.pack("<I", len(parts)) + b"".join(parts)

    def pack_coords(coords: list, depth: int) -> bytes:
        return (
            pack_with_count([pack_coords(c, depth - 1) for c in coords])
            if depth
            else struct.pack("<2d", *coords[:2])
        )

    type_index = _WKB_TYPES.index(geometry["type"])
    if type_index < 3:
        body = pack_coords(geometry["coordinates"], type_index)
    elif type_index < 6:
        body = pack_with_count(
            [
                _encode_wkb({"type": _WKB_TYPES[type_index - 3], "coordinates": c})
                for c in geometry["coordinates"]
            ]
        )
    else:
        body = pack_with_count(
            [_encode_wkb(member) for member in geometry["geometries"]]
        )
    return struct.pack("<BI", 1, type_index + 1) + body
