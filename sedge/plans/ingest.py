"""Load landed vector and raster files into catalog tables. Corrupt files are recorded without failing the job."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from sedge.functions import geojson, geometry
from sedge.functions.columns import get_columns_by_type
from sedge.functions.projections import LON_LAT
from sedge.operators import raster
from sedge.operators.features import union_by_name
from sedge.operators.partitioning import join_lookup
from sedge.plans.landing import ROAD_FOLDER
from sedge.plans.layers import FEATURE_LAYERS
from sedge.session import run_concurrently
from sedge.sources import attributes, geodatabase, netcdf, shapefile, vector_layers
from sedge.sources.files import list_files, read_files
from sedge.sources.geojson import read_layers
from sedge.sources.tables import SCHEMAS, SOIL_TABLES, scan_table
from sedge.storage import checkpoint
from sedge.workspace import Workspace

DEGREE_BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")
SOIL_FOLDER = "soil"
WEATHER_FOLDER = "weather/data"

# Maps each catalog table to its raw source table and row filter.
VECTOR_LAYERS = {
    "roads": ("roads", "true"),
    "hydrography_area": ("hydrography", "layer_name = 'area'"),
    "hydrography_line": ("hydrography", "layer_name = 'line'"),
    "mupolygon": ("mupolygon", "true"),
    "component": ("component", "true"),
    "comonth": ("comonth", "true"),
}


def quarantine_failed_files(
    decoded: DataFrame, workspace: Workspace, quarantine_table: str
) -> DataFrame:
    """Save failed files and their errors to the quarantine table, and return the remaining rows.

    The input is checkpointed so that files are decoded only once.
    """
    decoded = checkpoint(decoded)
    error_columns = [
        name for name in ("file_path", "member", "problem") if name in decoded.columns
    ]
    workspace.save(
        decoded.where("problem IS NOT NULL").select(*error_columns), quarantine_table
    )
    return decoded.where("problem IS NULL")


def _validate_layers(layers: Sequence[str], supported_layers: Sequence[str]) -> None:
    if unknown := sorted(set(layers) - set(supported_layers)):
        raise ValueError(f"unknown layers {unknown}; choose from {supported_layers}")


def _get_attribute(name: str) -> Column:
    """Return an attribute as a string column, ignoring the case of its stored name."""
    return F.expr(
        f"attributes[get(filter(map_keys(attributes), key -> lower(key) = '{name}'), 0)] AS {name}"
    )


def _select_with_extra_attributes(
    records: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the given columns, ``srid``, and a typed column for each remaining attribute."""
    selected_names = records.select(*columns, "srid").columns
    extra_fields = [
        field
        for field in attributes.get_declared_fields(records)
        if field[0].lower() not in selected_names
    ]
    return records.select(
        *columns,
        "srid",
        *attributes.cast_attributes(
            attributes.column_names(extra_fields, selected_names)
        ),
    )


def _drop_extra_columns(table: DataFrame) -> DataFrame:
    return table.select(*table.columns[: table.columns.index("srid")])


def ingest_road_archives(
    spark: SparkSession, landing: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load all zipped road shapefiles into table ``roads``; failures go to ``unreadable_road_archives``.

    Each record keeps its source file, record number, attributes, bounding box and line geometry as WKB. Records
    are not validated or filtered, so the table can be reconciled with the source. In addition to the returned
    columns, the table stores the SRID and all remaining attributes.
    """
    workspace = workspace or Workspace.scratch(spark)
    decoded = shapefile.read_zipped(read_files(spark, landing, ROAD_FOLDER, ["*.zip"]))
    roads = _select_with_extra_attributes(
        quarantine_failed_files(decoded, workspace, "unreadable_road_archives"),
        "file_path",
        "record_no",
        *map(_get_attribute, ("linearid", "fullname", "rttyp", "mtfcc")),
        F.coalesce(geometry.n_points(), F.lit(0)).alias("n_points"),
        *geometry.bounds(names=DEGREE_BOUNDS),
        geometry.to_wkb(lines=True).alias("geom_0"),
    )
    return _drop_extra_columns(workspace.save(roads, "roads", replace_schema=True))


def ingest_water_shapefiles(
    spark: SparkSession,
    landing: str,
    workspace: Workspace | None = None,
    area_stem: str = "water_area",
    line_stem: str = "water_line",
) -> DataFrame:
    """Load unzipped water shapefiles into ``hydrography_area`` and ``hydrography_line``, and return their union.

    Files are matched by stem in any subfolder. Each hole is assigned to its enclosing ring. Failures go to
    ``unreadable_water_shapefiles``. In addition to the returned columns, the tables store the SRID and all
    remaining attributes.
    """
    workspace = workspace or Workspace.scratch(spark)
    stems = {"area": area_stem, "line": line_stem}
    file_patterns = [
        pattern.replace("*", stem)
        for stem in stems.values()
        for pattern in shapefile.FILES
    ]
    files = list_files(spark, landing, globs=file_patterns).where(
        "contains(file_path, '/')"
    )
    records = quarantine_failed_files(
        shapefile.read_loose(files, landing), workspace, "unreadable_water_shapefiles"
    )
    tables = {
        f"hydrography_{layer}": _select_with_extra_attributes(
            records.where(F.col("file_path").endswith(f"/{stem}.shp")),
            "file_path",
            "record_no",
            F.lit(layer).alias("layer_name"),
            *map(_get_attribute, ("perm_id", "gnis_name")),
            _get_attribute("ftype").try_cast("double").try_cast("int").alias("ftype"),
            F.coalesce(geometry.n_points(), F.lit(0)).alias("n_points"),
            "n_members",
            "n_holes",
            geometry.to_wkb(lines=layer == "line").alias("geom_0"),
        )
        for layer, stem in stems.items()
    }
    return union_by_name(
        map(
            _drop_extra_columns,
            workspace.save_all(tables, replace_schema=True).values(),
        )
    )


def ingest_any_vector_layer(
    spark: SparkSession,
    path: str,
    workspace: Workspace | None = None,
    table: str = "vector_records",
    geojson_srid: int = LON_LAT,
) -> DataFrame:
    """Load a shapefile, archive or GeoJSON file, or a folder of them, preserving all attributes and their types.

    ``table`` stores each record's ``source``, ``record_id``, ``srid``, ``wkb`` and a typed column per attribute.
    ``<table>_fields`` maps each source's attributes to column names, and ``<table>_problems`` lists read errors.
    Returns the saved values in long format, with one row per record and attribute of its source.
    """
    workspace = workspace or Workspace.scratch(spark)
    base_columns = ["source", "record_id", "srid", "wkb"]
    decoded = checkpoint(vector_layers.read_records(spark, path, geojson_srid))
    records = decoded.where("problem IS NULL")
    column_names = attributes.column_names(
        attributes.get_declared_fields(records), base_columns
    )
    column_mapping = pa.array(
        [[*field, name] for field, name in column_names.items()], pa.list_(pa.string())
    )
    column_mapping = spark.createDataFrame(
        pa.table({"entry": column_mapping})
    ).selectExpr(
        "entry[0] AS attribute", "entry[1] AS attribute_type", "entry[2] AS column_name"
    )
    fields = records.selectExpr(
        "source", "explode(types) AS (attribute, attribute_type)"
    ).distinct()
    tables = {
        table: records.select(*base_columns, *attributes.cast_attributes(column_names)),
        f"{table}_fields": fields.join(column_mapping, ["attribute", "attribute_type"]),
        f"{table}_problems": decoded.where("problem IS NOT NULL").select(
            "source", "record_id", "problem"
        ),
    }
    saved_records, fields, _ = workspace.save_all(tables, replace_schema=True).values()
    return _unpivot_attributes(saved_records, fields, list(column_names.values()))


def _unpivot_attributes(
    records: DataFrame, fields: DataFrame, columns: list[str]
) -> DataFrame:
    fields_by_source = fields.groupBy("source").agg(
        F.expr("collect_list(struct(attribute, attribute_type, column_name)) AS own")
    )
    values = F.create_map(
        *(
            part
            for name in columns
            for part in (F.lit(name), F.col(name).cast("string"))
        )
    )
    records = records.select(
        "source",
        "record_id",
        "srid",
        values.cast("map<string, string>").alias("values"),
    )
    is_numeric = "attribute_type IN ('bigint', 'double')"
    return (
        join_lookup(records, fields_by_source, "source")
        .selectExpr("*", "inline(own)")
        .selectExpr(
            "source",
            "record_id",
            "attribute",
            "attribute_type",
            f"if({is_numeric}, NULL, values[column_name]) AS text_value",
            f"if({is_numeric}, double(values[column_name]), NULL) AS number_value",
            "srid",
        )
    )


def ingest_soil_geodatabase(
    spark: SparkSession,
    landing: str,
    workspace: Workspace | None = None,
    layers: Sequence[str] = SOIL_TABLES,
) -> DataFrame:
    """Load soil layers from zipped file geodatabases into tables of the same name, and return ingest statistics.

    Each archive is loaded in full or not at all. Failures and duplicate deliveries of the same tables go to
    ``unreadable_soil_archives``. Non-numeric keys become null, and their raw values go to ``unreadable_soil_keys``.
    Polygon numbering restarts at 1 in each archive, so ``objectid`` is a hash of ``file_path`` and ``record_no``.
    """
    _validate_layers(layers, SOIL_TABLES)
    workspace = workspace or Workspace.scratch(spark)
    archive_layers = geodatabase.find_layers(
        list_files(spark, landing, SOIL_FOLDER, ["*.zip"]), landing, layers
    )
    rejected_archives = checkpoint(
        union_by_name(
            [
                _get_decode_errors(archive_layers),
                _find_duplicate_deliveries(archive_layers),
            ]
        )
    )
    valid_layers = checkpoint(
        archive_layers.join(rejected_archives, "file_path", "anti")
    )
    decoded = run_concurrently(
        spark,
        lambda layer: checkpoint(geodatabase.read_layer(valid_layers, landing, layer)),
        layers,
    )
    failed_archives = workspace.save(
        union_by_name(
            [rejected_archives, *map(_get_decode_errors, decoded)]
        ).distinct(),
        "unreadable_soil_archives",
    )
    if not all(_get_decode_errors(records).isEmpty() for records in decoded):
        decoded = [
            records.join(failed_archives, "file_path", "anti") for records in decoded
        ]

    tables = {
        layer: _build_soil_table(records, layer)
        for layer, records in zip(layers, decoded)
    }
    invalid_keys = union_by_name(
        _find_invalid_keys(records, layer) for layer, records in zip(layers, decoded)
    )
    saved_tables = workspace.save_all(
        tables | {"unreadable_soil_keys": invalid_keys}, replace_schema=True
    )
    return union_by_name(
        _compute_ingest_stats(name, saved_tables[name]) for name in tables
    )


def _get_decode_errors(decoded: DataFrame) -> DataFrame:
    return decoded.where("problem IS NOT NULL").select("file_path", "problem")


def _find_duplicate_deliveries(archive_layers: DataFrame) -> DataFrame:
    readable_layers = archive_layers.join(
        _get_decode_errors(archive_layers), "file_path", "anti"
    )
    archives = readable_layers.groupBy("file_path").agg(
        F.expr("sort_array(collect_list(layer_name || checksum)) AS tables")
    )
    with_first_path = join_lookup(
        archives,
        archives.groupBy("tables").agg(F.min("file_path").alias("first")),
        "tables",
    )
    return with_first_path.where("file_path != first").selectExpr(
        "file_path", "'it repeats ' || first AS problem"
    )


def _get_attribute_columns(records: DataFrame) -> dict[str, Column]:
    return {
        name: F.col("attributes")[name]
        for name in records.schema["attributes"].dataType.names
    }


def _build_soil_table(records: DataFrame, layer: str) -> DataFrame:
    """Cast records to the raw soil table's schema and append any extra attributes of the layer."""
    attribute_columns = _get_attribute_columns(records)
    schema = StructType.fromDDL(SCHEMAS[layer])
    columns = {
        field.name: attribute_columns.pop(field.name, F.lit(None)).try_cast(
            field.dataType
        )
        for field in schema
    } | attribute_columns
    if "shape" in columns:
        lineage_columns = {name: F.col(name) for name in ("file_path", "record_no")}
        columns |= {
            "objectid": F.xxhash64(*lineage_columns),
            "shape": geometry.to_wkb(),
            "shape_srid": F.col("srid"),
        } | lineage_columns
    return records.select(*(column.alias(name) for name, column in columns.items()))


def _find_invalid_keys(records: DataFrame, layer: str) -> DataFrame:
    attribute_columns = _get_attribute_columns(records)
    keys = (
        name
        for name in StructType.fromDDL(SCHEMAS[layer]).names
        if name.endswith("key")
    )
    raw_key_map = F.create_map(
        *(
            part
            for key in keys
            for part in (
                F.lit(key),
                attribute_columns.get(key, F.lit(None)).cast("string"),
            )
        )
    )
    key_values = records.select(
        "file_path",
        F.lit(layer).alias("layer_name"),
        "record_no",
        F.explode(raw_key_map),
    )
    return key_values.where("try_cast(value AS bigint) IS NULL")


def load_vector_layers(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    layers: Sequence[str] = tuple(VECTOR_LAYERS),
) -> DataFrame:
    """Copy decoded road, water and soil layers into the catalog unchanged, and return ingest statistics.

    The result has one row per table, computed after writing: row count, distinct ID count, geometry count and
    total geometry size in bytes.
    """
    _validate_layers(layers, list(VECTOR_LAYERS))
    workspace = workspace or Workspace.scratch(spark)
    selected_layers = {name: VECTOR_LAYERS[name] for name in layers}
    saved_tables = workspace.save_all(
        {
            name: scan_table(spark, root, raw_table).where(predicate)
            for name, (raw_table, predicate) in selected_layers.items()
        }
    )
    return union_by_name(
        _compute_ingest_stats(name, table) for name, table in saved_tables.items()
    )


def _compute_ingest_stats(name: str, table: DataFrame) -> DataFrame:
    geom_column = next(iter(get_columns_by_type(table, BinaryType)), "binary(NULL)")
    return table.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS n_rows",
        f"count(DISTINCT {table.columns[0]}) AS n_ids",
        f"count({geom_column}) AS n_shapes",
        f"coalesce(sum(length({geom_column})), 0) AS shape_bytes",
    )


def ingest_geojson_layers(
    spark: SparkSession,
    layer_folder: str,
    workspace: Workspace | None = None,
    layers: Sequence[str] = FEATURE_LAYERS,
) -> DataFrame:
    """Load each GeoJSON layer into table ``uk_<layer>``, with property columns and WKB, and return their union.

    Raises an error if a layer is not found in any file. Features that are not complete JSON objects go to
    ``unreadable_features``. Geometries are not validated here.
    The tables also keep all ``properties`` as a string map, so no source data is lost.
    """
    workspace = workspace or Workspace.scratch(spark)
    features = checkpoint(
        geojson.parse_features(read_layers(spark, layer_folder, layers)).select(
            "feature_id",
            "layer_name",
            *(f"properties.{name}" for name in ("qdial", "name", "alc_grade")),
            "geometry_type",
            geometry.n_points().alias("n_points"),
            *geometry.bounds(names=("min_x", "min_y", "max_x", "max_y")),
            geometry.to_wkb(multi=F.col("geometry_type") == "MultiPolygon").alias(
                "geom_0"
            ),
            "properties",
            F.expr("if(readable, NULL, coalesce(feature, '')) AS unreadable_text"),
        )
    )
    readable = features.where("unreadable_text IS NULL").drop("unreadable_text")
    tables = {
        f"uk_{layer.lower().replace(' ', '_')}": readable.where(
            F.col("layer_name") == layer
        )
        for layer in layers
    }
    unreadable = features.where("unreadable_text IS NOT NULL").select(
        "feature_id", "layer_name", "unreadable_text"
    )
    saved_tables = workspace.save_all(tables | {"unreadable_features": unreadable})
    return union_by_name(saved_tables[name] for name in tables).drop("properties")


def raster_file_catalog(
    spark: SparkSession, landing: str, subdataset: str = "precip"
) -> DataFrame:
    """Return each landed NetCDF file's metadata and statistics for one subdataset, without retaining pixel data.

    Truncated files and files in other formats have ``readable`` set to false and no metadata or statistics.
    Statistics are computed on the stored values, excluding the declared missing value.
    """
    files = read_files(spark, landing, WEATHER_FOLDER, ["*.nc"])
    tiles = netcdf.read_tiles(files, subdataset, as_stored=True).where(
        "problem IS NULL"
    )
    pixel_stats = raster.summarise_tiles(tiles, ["file_path"], has_pixels="true")
    return (
        netcdf.read_metadata(files)
        .withColumn("lengths", F.col("subdatasets")[subdataset])
        .join(pixel_stats, "file_path", "left")
        .selectExpr(
            "file_path",
            "readable",
            "sort_array(map_keys(subdatasets)) AS subdatasets",
            "sort_array(transform(map_entries(metadata), entry -> entry.key || '=' || entry.value)) AS metadata",
            "lengths[0] AS num_bands",
            "lengths[1] AS n_rows",
            "lengths[2] AS n_cols",
            "if(lengths IS NULL, NULL, coalesce(n_good, 0)) AS n_good",
            "min_value",
            "max_value",
            "mean_value",
        )
    )
