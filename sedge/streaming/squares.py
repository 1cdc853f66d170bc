"""Streaming job for the polygon change feed."""

from pyspark.sql import DataFrame, SparkSession

from sedge.plans.uk_changes import SquareCounts
from sedge.sources.tables import scan_table
from sedge.streaming.feed import Feed
from sedge.workspace import Workspace


def stream_uk_cell_counts(
    spark: SparkSession, root: str, feed: Feed, workspace: Workspace
) -> DataFrame:
    """Incrementally update the flood warning and historic flood counts for each 100 m cell.

    The stream maintains its own tables. Version 0 is the initial snapshot, built from ``uk_features`` in ``root``,
    and batch ``n`` is committed as version ``n + 1``.
    """
    cell_counts = SquareCounts(
        spark, workspace.path("live_squares"), scan_table(spark, root, "uk_features")
    )
    changes_df = feed.read(spark, "uk_feature_changes")
    feed.run(
        changes_df,
        workspace,
        "live_squares",
        lambda batch_df, batch_id: cell_counts.apply(batch_df, batch_id + 1),
    )
    return cell_counts.table.read()
