"""Pre-ingestion jobs: list available files, track which have landed, and bundle shapefiles with their sidecars."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions.columns import ascii_lower
from sedge.sinks.files import write_archives
from sedge.sources import listing
from sedge.sources.files import bundle_members, landed_contents, landed_files
from sedge.sources.tables import read_table
from sedge.storage import checkpoint
from sedge.workspace import Workspace

log = logging.getLogger(__name__)

# Road archives are named by edition and state code; 36 is New York.
NEW_YORK_ROADS = "tl_rd22_36"
ROAD_FOLDER = "road/shapefile"


def extract_links(pages: DataFrame, prefix: str = NEW_YORK_ROADS) -> DataFrame:
    """Extract links starting with ``prefix`` from each page's first HTML table.

    Returns one row per matching line, with ``row_num`` and ``href``.
    """
    lines = listing.extract_lines_between_markers(pages, "html", "<table>", "</table>")
    return (
        lines.withColumn("href", listing.extract_href("line"))
        .where(F.col("href").startswith(prefix))
        .drop("line")
    )


def road_file_manifest(
    spark: SparkSession,
    pages_folder: str,
    workspace: Workspace | None = None,
    prefix: str = NEW_YORK_ROADS,
) -> DataFrame:
    """Build table ``road_manifest``, listing one state's road archives from saved directory pages.

    Only links within a page's first HTML table are included. Each row contains the page's ``listing_id`` and
    the line's ``row_num`` and ``href``. Duplicate links are preserved.
    """
    workspace = workspace or Workspace.scratch(spark)
    links = extract_links(listing.read_pages(spark, pages_folder), prefix)
    manifest = workspace.save(
        links.select("listing_id", "row_num", "href"), "road_manifest"
    )
    log.info("%d road archives are listed", manifest.count())
    return manifest


def get_download_status(
    pages: DataFrame, landed: DataFrame, prefix: str = NEW_YORK_ROADS
) -> DataFrame:
    """Return each listed archive with its status (``landed`` or ``pending``) and latest download URL."""
    listed_archives = (
        extract_links(pages, prefix)
        .groupBy("href")
        .agg(
            F.count_distinct("listing_id").alias("n_listings"),
            F.expr("max_by(url, struct(fetched_at, listing_id)) AS url"),
        )
    )
    is_landed = F.col("file_path") == F.concat(F.lit(f"{ROAD_FOLDER}/"), "href")
    return listed_archives.join(
        landed.select("file_path"), is_landed, "left"
    ).selectExpr(
        "href",
        "if(file_path IS NULL, 'pending', 'landed') AS status",
        "n_listings",
        "url || href AS fetch_url",
    )


def pending_road_downloads(
    spark: SparkSession,
    root: str,
    workspace: Workspace | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Return the download status of listed road archives, and save the pending ones to ``pending_downloads``.

    Status depends only on which files have landed, so a restarted download skips those files.
    """
    workspace = workspace or Workspace.scratch(spark)
    pages = read_table(spark, root, "listing_pages")
    landed = landed_files(spark, root, landing, ROAD_FOLDER)
    status = workspace.save(get_download_status(pages, landed), "road_downloads")
    workspace.save(
        status.where("status = 'pending'").select("href", "fetch_url"),
        "pending_downloads",
    )
    return status


def shapefile_bundles(
    spark: SparkSession,
    root: str | None = None,
    workspace: Workspace | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Bundle each unzipped shapefile with its sidecars into ``bundles/<stem>.shp.zip``, and summarise the bundles.

    A shapefile is unusable without its sidecars, so they are packaged as one archive. A bundle is ``complete``
    if it contains the shp, shx and dbf files.
    """
    workspace = workspace or Workspace.scratch(spark)
    members = checkpoint(bundle_members(landed_files(spark, root, landing)))
    contents = landed_contents(
        members.selectExpr("file_path", "stem || '.shp.zip' AS archive"), root, landing
    )
    bundle_count = write_archives(contents, workspace.path("bundles"))
    log.info("%d bundles written", bundle_count)
    return (
        members.groupBy("stem")
        .agg(
            F.sort_array(F.collect_list("extension")).alias("extensions"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .selectExpr(
            "*",
            "size(array_intersect(extensions, array('shp', 'shx', 'dbf'))) = 3 AS complete",
        )
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Aggregate file counts, total size and latest modification time by top-level folder and extension."""
    source_folder = F.regexp_extract("file_path", "^([^/]*)/", 1).alias("source_folder")
    extension = ascii_lower(F.regexp_extract("file_path", r"\.([^./]*)\z", 1)).alias(
        "extension"
    )
    return files.groupBy(source_folder, extension).agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("newest_at"),
    )


def landed_file_inventory(
    spark: SparkSession, root: str | None = None, landing: str | None = None
) -> DataFrame:
    """Summarise landed files by source folder and extension before ingestion."""
    return build_file_inventory(landed_files(spark, root, landing))
