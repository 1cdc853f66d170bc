"""Unified reader for zipped shapefiles, unzipped shapefiles and GeoJSON files with arbitrary attributes."""

import glob
import posixpath
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import storage
from sedge.functions import geojson as features
from sedge.functions import geometry
from sedge.functions.projections import LON_LAT
from sedge.operators.features import union_by_name
from sedge.operators.partitioning import join_lookup
from sedge.sources import geojson, shapefile
from sedge.sources.files import list_files, with_contents

# Ordered from narrowest to widest. Each property is assigned the widest type among its values.
_PROPERTY_TYPES = ["bigint", "double", "string"]


def read_records(
    spark: SparkSession, path: str, geojson_srid: int = LON_LAT
) -> DataFrame:
    """Read ``source, record_id, srid, wkb, attributes, types, problem`` from a file or all files under a folder.

    ``source`` is a shapefile's path, including its path within an archive, or a GeoJSON layer name. ``attributes``
    maps field names to string values and ``types`` maps all of the layer's fields to SQL types. ``problem`` is set
    for unreadable files and features. GeoJSON without a declared CRS defaults to ``geojson_srid``.
    """
    folder, globs, is_folder = (
        path,
        ["*.zip", *shapefile.FILES, *geojson.FILE_PATTERNS],
        storage.is_folder(spark, path),
    )
    if not is_folder:
        folder, name = posixpath.split(storage.qualify_path(spark, path))
        if not any(fnmatchcase(name, pattern) for pattern in globs):
            raise ValueError(f"{name} is named like none of {globs}")
        stem = glob.escape(name.removesuffix(".shp"))
        globs = (
            [stem + pattern[1:] for pattern in shapefile.FILES]
            if name.endswith(".shp")
            else [stem]
        )
    listing_df = list_files(spark, folder, globs=globs, recursive=is_folder)

    def filter_by_extension(*patterns: str) -> DataFrame:
        return listing_df.where(
            F.substring_index("file_path", ".", -1).isin(
                [pattern[2:] for pattern in patterns]
            )
        )

    shapes_df = shapefile.read_zipped(
        with_contents(filter_by_extension("*.zip"), folder)
    )
    shapes_df = shapes_df.union(
        shapefile.read_loose(filter_by_extension(*shapefile.FILES), folder)
    )
    polygon_wkb = geometry.to_wkb(F.expr("if(is_polygon, geom, NULL)"))
    line_wkb = geometry.to_wkb(F.expr("if(is_polygon, NULL, geom)"), lines=True)
    shapes_df = shapes_df.select(
        F.concat_ws("/", "file_path", "member").alias("source"),
        F.col("member_record_no").cast("bigint").alias("record_id"),
        "srid",
        F.coalesce(polygon_wkb, line_wkb).alias("wkb"),
        "attributes",
        "types",
        "problem",
    )
    return union_by_name(
        [
            shapes_df,
            _parse_feature_records(
                geojson.read_features(
                    filter_by_extension(*geojson.FILE_PATTERNS), folder
                ),
                geojson_srid,
            ),
        ]
    )


def _parse_feature_records(raw_df: DataFrame, default_srid: int) -> DataFrame:
    type_rank_sql = """CASE WHEN schema_of_variant(value) = 'BIGINT' THEN 0
                    WHEN schema_of_variant(value) RLIKE '^(DECIMAL|DOUBLE)' THEN 1
                    WHEN schema_of_variant(value) != 'VOID' THEN 2 END"""
    properties_sql = "from_json(if(readable, feature, NULL), 'properties map<string, variant>').properties"
    polygon_wkb = geometry.to_wkb(multi=F.col("geometry_type") == "MultiPolygon")
    non_polygon_wkb = features.plain_wkb(
        F.when(
            F.col("fault") == "wrong_type", F.get_json_object("feature", "$.geometry")
        )
    )
    records_df = storage.checkpoint(
        features.parse_features(raw_df).select(
            F.col("layer_name").alias("source"),
            F.coalesce(
                geojson.extract_feature_id(), geojson.generate_surrogate_id()
            ).alias("record_id"),
            F.coalesce("srid", F.lit(default_srid)).alias("srid"),
            F.coalesce(polygon_wkb, non_polygon_wkb).alias("wkb"),
            F.col("properties").alias("attributes"),
            F.expr(
                f"transform_values({properties_sql}, (name, value) -> {type_rank_sql}) AS widths"
            ),
            F.expr(
                "if(readable, NULL, 'the feature is no complete JSON object') AS problem"
            ),
        )
    )
    widest_type = F.coalesce(
        F.get(F.lit(_PROPERTY_TYPES), F.max("value")), F.lit("string")
    ).alias("type")
    field_types_df = (
        records_df.select("source", F.explode("widths"))
        .groupBy("source", "key")
        .agg(widest_type)
    )
    layer_types_df = field_types_df.groupBy("source").agg(
        F.expr("map_from_entries(collect_list(struct(key, type))) AS types")
    )
    return join_lookup(records_df.drop("widths"), layer_types_df, "source", "left")
