"""Models that predict a hex cell's flood target from its soil and weather features."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedge.functions.grids import CELL_COLUMNS
from sedge.models import learning
from sedge.operators.features import union_by_name
from sedge.plans.cell_statistics import CELL_INPUTS, read_cell_inputs
from sedge.plans.layers import HEXAGONS
from sedge.session import run_concurrently
from sedge.storage import checkpoint
from sedge.workspace import Workspace

FOLDS = 5
# Side length, in cells, of the spatial blocks assigned to folds, so that most neighbours share a fold.
FOLD_BLOCK = 4
CANDIDATES = {
    "light_ridge": partial(learning.ridge, penalty=0.003),
    "heavy_ridge": partial(learning.ridge, penalty=0.1),
    "tree": partial(DecisionTreeRegressor, maxDepth=4, minInstancesPerNode=5, seed=0),
    "forest": partial(
        RandomForestRegressor, numTrees=12, maxDepth=5, minInstancesPerNode=5, seed=0
    ),
}
_CELLS_PER_SHUFFLE = 100_000


def _load_cells_with_split(spark: SparkSession, root: str) -> DataFrame:
    return checkpoint(
        read_cell_inputs(spark, root).select(
            "*", learning.holdout_split("cell_col + 2 * cell_row")
        )
    )


def cell_target_regression(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train a flood target model on 80% of the cells, save it as ``cell_target``, and score every cell.

    The model is a ridge regression on the soil and weather features, any of which may be missing. Its test
    RMSE is saved to ``cell_target_metrics``, along with that of a baseline that predicts the training mean.
    """
    workspace = workspace or Workspace.scratch(spark)
    cells = _load_cells_with_split(spark, root)
    model = learning.fit(
        learning.ridge(), cells.where("split = 'train'"), "target", CELL_INPUTS
    )
    scored = learning.with_prediction(cells, model).select(
        HEXAGONS.cell_id(), "split", "target", "prediction"
    )
    learning.save(model, workspace, "cell_target")
    learning.save_regression_metrics(scored, workspace, "cell_target")
    return scored


def flood_model_search(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compare ``CANDIDATES`` by spatial cross-validation, and return the best model's out-of-fold predictions.

    RMSEs are saved to ``model_leaderboard``. The best model is refit on all cells and saved as ``best_cell_target``.
    """
    workspace = workspace or Workspace.scratch(spark)
    fold_expr = f"int(pmod(floor(cell_col / {FOLD_BLOCK}) + 2 * floor(cell_row / {FOLD_BLOCK}), {FOLDS})) AS fold"
    cells = checkpoint(read_cell_inputs(spark, root).selectExpr("*", fold_expr))
    predictions = checkpoint(
        union_by_name(
            run_concurrently(spark, partial(_predict_fold, cells), range(FOLDS))
        )
    )
    errors = predictions.selectExpr(
        *(f"sqrt(avg(pow({name} - target, 2))) AS {name}" for name in CANDIDATES)
    )
    hyperparams = F.create_map(
        *(
            F.lit(text)
            for name, factory in CANDIDATES.items()
            for text in (name, str(factory.keywords))
        )
    )
    rmse_by_model = errors.unpivot([], list(CANDIDATES), "model_name", "rmse")
    leaderboard = rmse_by_model.select(
        "model_name", hyperparams[F.col("model_name")].alias("settings"), "rmse"
    )
    leaderboard = workspace.save(leaderboard, "model_leaderboard")
    best_name = leaderboard.orderBy(F.asc_nulls_last("rmse"), "model_name").first()[
        "model_name"
    ]
    learning.save(
        learning.fit(CANDIDATES[best_name](), cells, "target", CELL_INPUTS),
        workspace,
        "best_cell_target",
    )
    return predictions.select(
        HEXAGONS.cell_id(),
        "fold",
        "target",
        F.lit(best_name).alias("model_name"),
        F.col(best_name).alias("prediction"),
    )


def _predict_fold(cells: DataFrame, fold: int) -> DataFrame:
    """Return one fold's cells with a prediction column per candidate, each trained on the other folds."""
    train = cells.where(F.col("fold") != fold)
    held_out = cells.where(F.col("fold") == fold)
    stages = learning.fit_preprocessing(train, CELL_INPUTS)
    if stages is None:
        return held_out.selectExpr(
            *CELL_COLUMNS,
            "fold",
            "target",
            *(f"double(NULL) AS {name}" for name in CANDIDATES),
        )
    examples = checkpoint(
        PipelineModel(stages)
        .transform(cells)
        .select(*CELL_COLUMNS, "fold", "target", "features")
    )
    train = examples.where(F.col("fold") != fold)
    held_out = examples.where(F.col("fold") == fold)
    for name, factory in CANDIDATES.items():
        held_out = (
            factory()
            .setLabelCol("target")
            .setPredictionCol(name)
            .fit(train)
            .transform(held_out)
        )
    scores = (learning.clamp_to_rating_scale(name).alias(name) for name in CANDIDATES)
    return held_out.select(*CELL_COLUMNS, "fold", "target", *scores)


def flood_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Rank features by permutation importance on the test cells.

    ``importance`` is the increase in RMSE over ``base_rmse`` when the feature is permuted. For an uninformative
    feature it is near 0 and may be negative.
    """
    cells = _load_cells_with_split(spark, root)
    model = learning.fit(
        learning.ridge(), cells.where("split = 'train'"), "target", CELL_INPUTS
    )
    test = cells.where("split = 'test'").withColumn("own", F.struct(*CELL_INPUTS))
    n_test = test.count()

    # Permute by cyclic shift: within bounded, pseudo-randomly ordered buckets, each cell takes the next one's values.
    num_buckets = n_test // _CELLS_PER_SHUFFLE + 1
    window = Window.partitionBy(
        F.pmod(F.hash(*CELL_COLUMNS), F.lit(num_buckets))
    ).orderBy(F.xxhash64(*CELL_COLUMNS))
    permuted = (
        test.withColumn(
            "borrowed",
            F.coalesce(F.lead("own").over(window), F.first("own").over(window)),
        )
        .withColumn("scrambled", F.explode(F.lit(["nothing", *CELL_INPUTS])))
        .selectExpr(
            "scrambled",
            "target",
            *(f"if(scrambled = '{x}', borrowed.{x}, {x}) AS {x}" for x in CELL_INPUTS),
        )
    )
    rmse_expr = (
        "sqrt(avg(pow(prediction - target, 2)) FILTER (WHERE scrambled = '{}'))".format
    )
    rmse_deltas = ", ".join(
        f"struct({rmse_expr('nothing')} - {rmse_expr(name)} AS fall, '{name}' AS name)"
        for name in CELL_INPUTS
    )
    return (
        learning.with_prediction(permuted, model)
        .selectExpr(
            f"{rmse_expr('nothing')} AS base_rmse",
            f"sort_array(array({rmse_deltas})) AS ranking",
        )
        .selectExpr("base_rmse", "posexplode(ranking) AS (place, input)")
        .selectExpr(
            "input.name AS feature_name",
            f"{n_test}L AS n_test",
            "base_rmse",
            "-input.fall AS importance",
            "place + 1 AS place",
        )
    )
