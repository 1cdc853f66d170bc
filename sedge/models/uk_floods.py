"""A classifier that predicts historic flooding from warning areas and land grades."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedge.functions.grids import CELL_COLUMNS
from sedge.models import learning
from sedge.plans.layers import HECTARE_SQUARES
from sedge.plans.uk_squares import FLOOD_FLAGS, count_features_by_square
from sedge.sources.tables import read_table
from sedge.storage import checkpoint
from sedge.workspace import Workspace

LABEL = FLOOD_FLAGS["historic"]


def historic_flood_classifier(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Predict the probability of a past flood for each 100 m square with a flood warning or land grade.

    The features are the square's own flags and the number of squares with a warning in its 500 m block.
    The model is saved as ``historic_flood``.
    """
    workspace = workspace or Workspace.scratch(spark)
    counts = count_features_by_square(read_table(spark, root, "uk_features"))
    flag_cols = [name for name in counts.columns if name not in (*CELL_COLUMNS, LABEL)]
    block_window = Window.partitionBy(
        *(F.expr(f"{index} div 5") for index in CELL_COLUMNS)
    )
    squares = checkpoint(
        counts.selectExpr(
            *CELL_COLUMNS,
            *(f"int({name} > 0) AS {name}" for name in (LABEL, *flag_cols)),
        )
        .where(F.greatest(*flag_cols) > 0)
        .select("*", F.sum("flood_warning").over(block_window).alias("warned_nearby"))
        .select("*", learning.holdout_split("cell_col div 10 + 2 * (cell_row div 10)"))
    )
    # There are few distinct feature combinations, so train and score on those, weighted by their counts.
    feature_cols = [*flag_cols, "warned_nearby"]
    group_cols = ["split", LABEL, *feature_cols]
    groups = checkpoint(squares.groupBy(*group_cols).count())
    model = learning.fit(
        learning.logistic(weightCol="count"),
        groups.where("split = 'train'"),
        LABEL,
        feature_cols,
    )
    groups = checkpoint(learning.with_probability(groups, model))
    learning.save(model, workspace, "historic_flood")
    learning.save_auc_metrics(groups, LABEL, workspace, "historic_flood", times="count")
    # Safe to broadcast: twelve binary columns and a count from 0 to 25 give at most 106,496 rows.
    return squares.join(F.broadcast(groups), group_cols).select(
        HECTARE_SQUARES.cell_id(), "split", LABEL, "probability"
    )
