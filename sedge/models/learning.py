"""Fit, apply, evaluate and save Spark ML models together with their preprocessing stages."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge.functions.columns import double, quoted
from sedge.functions.labels import HIGHEST_RATING
from sedge.workspace import Workspace

log = logging.getLogger(__name__)

# Linear spline knots for numeric features, in standard deviations from the mean.
_SPLINE_KNOTS = (-1, 0, 1)
_TEXT_HASH_BUCKETS = 512


def holdout_split(key_expr: str) -> Column:
    """Return a ``split`` column: ``test`` where the integer SQL expression is divisible by five, else ``train``."""
    return F.expr(f"if(({key_expr}) % 5 = 0, 'test', 'train') AS split")


def ridge(penalty: float = 0.01) -> Estimator:
    """Create a ridge estimator. The single-pass normal equation solver gives the same fit on any cluster."""
    return LinearRegression(regParam=penalty, solver="normal")


def logistic(**params) -> Estimator:
    return LogisticRegression(
        regParam=0.01, maxIter=30, tol=1e-4, family="binomial", **params
    )


def fit_preprocessing(
    train: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str] = ()
) -> list[Transformer] | None:
    """Fit the stages that build ``features`` from raw columns, using only ``train``. Return None if it is empty.

    Each numeric column becomes a z-score, linear spline terms and a missing-value indicator. Text columns use
    feature hashing, so no vocabulary is collected and unseen values need no special handling.
    """
    finite_exprs = [
        f"if(abs(double({quoted(name)})) < double('inf'), {quoted(name)}, NULL)"
        for name in numeric_cols
    ]
    moments = [
        f"struct(coalesce(avg({x}), 0), coalesce(stddev_pop({x}), 0))"
        for x in finite_exprs
    ]
    count, *moments = train.selectExpr("count(*)", *moments).first()
    if not count:
        return None
    terms = []
    for x, (mean, stddev) in zip(finite_exprs, moments):
        z_score = (
            f"coalesce(({x} - {double(mean)}) / {double(stddev)}, 0)"
            if stddev > 1e-9
            else "0D"
        )
        terms += [
            z_score,
            f"double({x} IS NULL)",
            *(f"greatest({z_score} - {knot}, 0)" for knot in _SPLINE_KNOTS),
        ]
    terms = {f"_term{i}": term for i, term in enumerate(terms)}
    text_exprs = {
        f"_text{i}": f"lower(trim({quoted(name)}))" for i, name in enumerate(text_cols)
    }
    select_list = ", ".join(
        f"{expr} AS {name}" for name, expr in (terms | text_exprs).items()
    )
    stages = [SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")]
    input_cols = list(terms)
    if text_exprs:
        stages.append(
            FeatureHasher(
                inputCols=list(text_exprs),
                outputCol="_texts",
                numFeatures=_TEXT_HASH_BUCKETS,
            )
        )
        input_cols.append("_texts")
    return [*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]


def fit(
    estimator: Estimator,
    train: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str] = (),
) -> PipelineModel | None:
    """Fit the preprocessing stages and ``estimator`` as one pipeline. Return None if ``train`` is empty."""
    stages = fit_preprocessing(train, numeric_cols, text_cols)
    if stages is None:
        return None
    examples = (
        PipelineModel(stages)
        .transform(train)
        .withColumn("label", F.col(label_col).cast("double"))
    )
    return PipelineModel([*stages, estimator.fit(examples)])


def clamp_to_rating_scale(expr: str) -> Column:
    return F.expr(f"least(greatest({expr}, 0), {HIGHEST_RATING})")


def with_prediction(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a flood score ``prediction`` from 0 to 5, or null if ``model`` is None."""
    if model is None:
        return df.selectExpr("*", "double(NULL) AS prediction")
    return model.transform(df).select(
        *map(quoted, df.columns),
        clamp_to_rating_scale("prediction").alias("prediction"),
    )


def with_probability(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``probability`` of the positive class, or null if ``model`` is None."""
    if model is None:
        return df.selectExpr("*", "double(NULL) AS probability")
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(df).select(*map(quoted, df.columns), probability)


def save(model: PipelineModel | None, workspace: Workspace, name: str) -> None:
    if model is not None:
        model.write().overwrite().save(workspace.path("models", name))


def load_model(workspace: Workspace, name: str) -> PipelineModel:
    return PipelineModel.load(workspace.path("models", name))


def save_regression_metrics(scored: DataFrame, workspace: Workspace, name: str) -> None:
    """Save the test RMSE of the model and of a training-mean baseline as ``<name>_metrics``."""
    bias = "avg(target) FILTER (WHERE split = 'test') - avg(target) FILTER (WHERE split = 'train')"
    metrics = scored.selectExpr(
        "count_if(split = 'test') AS n_test",
        "sqrt(avg(pow(prediction - target, 2)) FILTER (WHERE split = 'test')) AS test_rmse",
        f"sqrt(var_pop(target) FILTER (WHERE split = 'test') + pow({bias}, 2)) AS baseline_rmse",
    )
    log.info(
        "%s: %s", name, workspace.save(metrics, f"{name}_metrics").first().asDict()
    )


def save_auc_metrics(
    scored: DataFrame,
    label_col: str,
    workspace: Workspace,
    name: str,
    times: str = "1L",
) -> None:
    """Save the test ROC AUC as ``<name>_metrics``. It is null unless the test set contains both classes.

    ``times`` is a SQL expression for the sample weight: the number of examples each row represents.
    """
    test = scored.where("split = 'test' AND probability IS NOT NULL")
    test = test.selectExpr(
        "probability", f"double({label_col}) AS label", f"{times} AS times"
    )
    count, positives = (
        test.selectExpr("sum(times)", "sum(times * label)").fillna(0).first()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="times"
    )
    auc = evaluator.evaluate(test) if 0 < positives < count else None
    metrics = (
        F.lit(count).cast("bigint").alias("n_test"),
        F.lit(auc).cast("double").alias("test_auc"),
    )
    workspace.save(
        workspace.spark.range(1, numPartitions=1).select(*metrics), f"{name}_metrics"
    )
    log.info("%s: area under the ROC curve is %s on %d test rows", name, auc, count)
