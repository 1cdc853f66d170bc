"""Monitor the landing folder's file listing for complete shapefile bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.sinks.keyed_table import KeyedTable
from sedge.streaming.feed import Feed
from sedge.workspace import Workspace

REQUIRED_EXTENSIONS = (".shp", ".shx", ".dbf")
_BUNDLE_SCHEMA = "stem string, first_at timestamp, ready_at timestamp, wait_seconds bigint, total_bytes bigint"


def stream_complete_bundles(
    spark: SparkSession, feed: Feed, workspace: Workspace
) -> DataFrame:
    """Record each shapefile in ``complete_bundles`` once, in the micro-batch where its last required file arrives.

    Incomplete bundles remain in the streaming state indefinitely, including across restarts.
    """
    table = KeyedTable(
        spark, workspace.path("complete_bundles"), _BUNDLE_SCHEMA, ["stem"]
    )
    complete_df = (
        feed.read(spark, "landed_files")
        .select("file_path", "size_bytes", "modified_at")
        .where(
            F.expr("right(file_path, 4)").isin(*REQUIRED_EXTENSIONS)
            & (F.col("size_bytes") > 0)
        )
        .dropDuplicates(["file_path"])
        .groupBy(F.expr("left(file_path, length(file_path) - 4) AS stem"))
        .agg(
            F.count("*").alias("n_files"),
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("ready_at"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .where(F.col("n_files") == len(REQUIRED_EXTENSIONS))
        .selectExpr(
            "* EXCEPT (n_files)",
            "(unix_micros(ready_at) - unix_micros(first_at)) div 1000000 AS wait_seconds",
        )
    )
    feed.run(complete_df, workspace, "complete_bundles", table.commit)
    return table.read()
