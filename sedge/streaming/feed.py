"""Streaming file source for a folder that receives the Parquet files of one raw table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sedge.sources.tables import SCHEMAS
from sedge.workspace import Workspace


@dataclass(frozen=True)
class Feed:
    """Source folder and trigger settings for a file stream.

    By default, a job processes the available files, ``files_per_batch`` at a time, and returns; the next run
    resumes from its checkpoint. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep it running.
    """

    folder: str
    files_per_batch: int = 1000
    every: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        # By default Spark would ignore a file that is a week older than the newest one it has seen.
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": "36500d",
            "recursiveFileLookup": True,
        }
        return (
            spark.readStream.schema(SCHEMAS[table_name])
            .options(**options)
            .parquet(self.folder)
        )

    def run(
        self,
        updates_df: DataFrame,
        workspace: Workspace,
        query_name: str,
        write_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Pass each micro-batch's updated rows and batch ID to ``write_batch``, which must be idempotent."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            updates_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        writer = writer.queryName(f"{workspace.schema}_{query_name}")
        writer.option(
            "checkpointLocation", workspace.path("streams", query_name)
        ).start().awaitTermination()
