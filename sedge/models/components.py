"""Models that predict a soil component's flooding from its attributes. Train/test splits are grouped by map unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sedge.functions.columns import get_columns_by_type
from sedge.models import learning
from sedge.plans.components import read_scored_components
from sedge.storage import checkpoint
from sedge.workspace import Workspace


def _get_attribute_columns(components: DataFrame) -> list[list[str]]:
    """Return the numeric and string attribute column names as two lists."""
    return [
        get_columns_by_type(components, dtype, ["cokey", "mukey", "target", "split"])
        for dtype in (NumericType, StringType)
    ]


def component_flood_classifier(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train and save the ``any_flood`` classifier, and return each component's probability of any flood risk.

    The model is a logistic regression on all string and numeric attributes. Its test ROC AUC is saved to
    ``any_flood_metrics``.
    """
    workspace = workspace or Workspace.scratch(spark)
    any_flood = F.expr("target > 0 AS any_flood")
    components = checkpoint(
        read_scored_components(spark, root).select(
            "*", learning.holdout_split("mukey"), any_flood
        )
    )
    train = components.where("split = 'train'")
    model = learning.fit(
        learning.logistic(), train, "any_flood", *_get_attribute_columns(components)
    )
    scored = learning.with_probability(components, model).select(
        "cokey", "split", "any_flood", "probability"
    )
    learning.save(model, workspace, "any_flood")
    learning.save_auc_metrics(scored, "any_flood", workspace, "any_flood")
    return scored


def score_unlabelled_components(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Impute flood scores for components without monthly data, and save the result as ``filled_component_scores``.

    The ``component_score`` model is saved and reloaded before scoring, so scores match those of later runs.
    """
    workspace = workspace or Workspace.scratch(spark)
    split = F.when(F.col("target").isNull(), "unlabelled").otherwise(
        learning.holdout_split("mukey")
    )
    components = checkpoint(
        read_scored_components(spark, root, "left").withColumn("split", split)
    )
    model = learning.fit(
        learning.ridge(),
        components.where("split = 'train'"),
        "target",
        *_get_attribute_columns(components)
    )
    learning.save(model, workspace, "component_score")
    scored = learning.with_prediction(
        components, model and learning.load_model(workspace, "component_score")
    )
    imputed = scored.select("cokey", "split", "target", "prediction")
    imputed = imputed.withColumn("filled_target", F.coalesce("target", "prediction"))
    imputed = workspace.save(imputed, "filled_component_scores")
    learning.save_regression_metrics(imputed, workspace, "component_score")
    return imputed
