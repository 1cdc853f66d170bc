"""Read the raw tables, each a Parquet file or folder named ``<table>.parquet`` under a root folder."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sedge import storage

SCHEMAS = {
    "mupolygon": "objectid bigint, areasymbol string, musym string, mukey bigint, shape binary, shape_srid int",
    "component": """cokey bigint, mukey bigint, compname string, majcompflag string, drainagecl string,
        hydgrp string, geomdesc string, comppct_r int, slope_r double, elev_r double, airtempa_r double""",
    "comonth": """comonthkey bigint, cokey bigint, monthseq int, month_name string, flodfreqcl string,
        floddurcl string, pondfreqcl string""",
    "sample_keys": "mukey bigint, sample_type string",
    "roads": "road_id bigint, source_file string, fullname string, rttyp string, mtfcc string, geom_0 binary",
    "hydrography": """water_id bigint, layer_name string, gnis_name string, ftype int, fdate timestamp,
        geom_0 binary""",
    "raster_tiles": """tile_id bigint, file_path string, subdataset string, band_id int, west double,
        north double, pixel_width double, pixel_height double, n_cols int, n_rows int, nodata float,
        pixels array<float>, received_at timestamp""",
    "uk_features": "feature_id bigint, layer_name string, feature string",
    "uk_feature_changes": """change_id bigint, feature_id bigint, layer_name string, change_kind string,
        changed_at timestamp, received_at timestamp, feature string""",
    "listing_pages": "listing_id bigint, url string, fetched_at timestamp, html string",
    "landed_files": "file_path string, size_bytes bigint, modified_at timestamp, file_bytes binary",
}
SOIL_TABLES = ("component", "comonth", "mupolygon")

# Jobs summarise all available component attributes, so this schema is inferred from the files.
_EXTENSIBLE_TABLES = {"component"}
# Each row of these tables expands into hundreds of vertices or pixels.
_PACKED_TABLES = {"mupolygon", "hydrography", "raster_tiles", "uk_features"}
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def table_path(root: str, name: str) -> str:
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; choose from {sorted(SCHEMAS)}")
    return f"{root.rstrip('/')}/{name}.parquet"


def table_schema(spark: SparkSession, root: str, name: str) -> StructType:
    """Return the schema that ``read_table`` produces."""
    return (
        read_table(spark, root, name).schema
        if name in _EXTENSIBLE_TABLES
        else StructType.fromDDL(SCHEMAS[name])
    )


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, without repartitioning."""
    path = table_path(root, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table, inferring the schema of extensible tables and repartitioning small packed ones."""
    if name in _EXTENSIBLE_TABLES:
        return spark.read.parquet(table_path(root, name))
    df = scan_table(spark, root, name)
    return repartition_small_input(df) if name in _PACKED_TABLES else df


def repartition_small_input(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` if its input files have too few row groups to use all cores; large inputs are unchanged.

    If ``like`` is given, its input files are inspected instead.
    """
    spark = df.sparkSession
    files = (df if like is None else like).inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) >= parallelism:
        return df
    total_bytes = sum(storage.size_in_bytes(spark, unquote(file)) for file in files)
    n_partitions = min(parallelism, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if len(files) < n_partitions and total_bytes < parallelism * _ROW_GROUP_BYTES
        else df
    )
