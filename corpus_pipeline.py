"""Turn raw documents into packed training sequences. This file belongs to the subpackage ``sedge.llm``."""

from pyspark.sql import DataFrame, SparkSession

from sedge.llm import queries
from sedge.workspace import Workspace

STAGES = [
    ("toxicity", queries.toxicity_stage),
    ("near_duplicates", queries.near_duplicate_stage),
    ("secrets", queries.secret_stage),
    ("mixing", queries.mix_stage),
    ("packing", queries.pack_stage),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents under ``sf_dir`` and return the packed chunks with their token IDs.

    Each stage is checkpointed as Parquet under a new ``folder`` (by default in the shared scratch directory) and
    read back by the next stage. Completed stages therefore survive executor loss and can be inspected afterwards.
    """
    folder = folder or Workspace.scratch(spark).folder
    docs_df = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs_df, sf_dir).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
    return docs_df
