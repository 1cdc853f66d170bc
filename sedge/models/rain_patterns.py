"""Clustering and PCA of the nine weather bands, over cells with no missing bands."""

import itertools
import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions.columns import double
from sedge.plans.cell_statistics import MIN_SPREAD
from sedge.plans.layers import HEXAGONS
from sedge.plans.weather import BAND_COLUMNS, aggregate_weather_by_cell
from sedge.sources.tables import read_table
from sedge.storage import checkpoint
from sedge.workspace import Workspace

MIN_CELLS_FOR_PCA = 10
# Convergence tolerance relative to the cells' standard deviation, and the maximum fraction of misassigned cells.
_SETTLED, _STRAY_SHARE = 1e-3, 0.01
_MAX_ITERATIONS = 100
_JACOBI_SWEEPS = 12


def _load_complete_cells(spark: SparkSession, root: str) -> DataFrame:
    return checkpoint(
        HEXAGONS.named(
            aggregate_weather_by_cell(read_table(spark, root, "raster_tiles")).dropna()
        )
    )


def rain_regime_clusters(
    spark: SparkSession, root: str, workspace: Workspace | None = None, regimes: int = 5
) -> DataFrame:
    """Cluster cells into rainfall regimes, numbered from dry to wet, and save the centroids as ``rain_regimes``.

    The regimes are k-means clusters of the unscaled bands. ``distance`` is from a cell to its regime's centroid.
    """
    workspace = workspace or Workspace.scratch(spark)
    cells = _cluster_cells(_load_complete_cells(spark, root), regimes).selectExpr(
        "*", f"{' + '.join(BAND_COLUMNS)} AS total_mm"
    )
    centroids = (
        cells.groupBy("cluster")
        .agg(
            *(F.avg(name).alias(f"mean_{name}") for name in ("total_mm", *BAND_COLUMNS))
        )
        .selectExpr(
            "sort_array(collect_list(struct(mean_total_mm, struct(*) AS means))) AS ranking"
        )
        .selectExpr("posexplode(ranking) AS (place, entry)")
        .selectExpr("place + 1 AS regime", "entry.means.*")
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in BAND_COLUMNS
    )
    # Safe to broadcast: there is one row per regime, regardless of the number of cells.
    joined = cells.join(
        F.broadcast(workspace.save(centroids, "rain_regimes")), "cluster"
    )
    return joined.selectExpr(
        "cell_id", "total_mm", "regime", f"sqrt({squared_distance}) AS distance"
    )


def _cluster_cells(cells: DataFrame, max_clusters: int) -> DataFrame:
    """Add a k-means ``cluster`` column, with no empty clusters and at least 99% of cells nearest their own centroid.

    Spark ML stops once the centroids barely move, which guarantees neither condition, so they are checked and
    refined until both hold. An empty cluster is reseeded at the cell furthest from its centroid.
    """
    distinct = checkpoint(
        cells.groupBy(*BAND_COLUMNS).count().sortWithinPartitions(*BAND_COLUMNS)
    )
    num_distinct, num_cells, variance = distinct.agg(
        F.count("*"), F.sum("count"), sum(map(F.var_pop, BAND_COLUMNS))
    ).first()
    k = min(num_distinct, max_clusters)
    if k < 2:
        return cells.withColumn("cluster", F.lit(0))
    k_means = KMeans(
        k=k,
        initMode="random",
        tol=_SETTLED * math.sqrt(variance),
        seed=0,
        weightCol="count",
    )
    assembled = VectorAssembler(inputCols=BAND_COLUMNS, outputCol="features").transform(
        distinct
    )
    centroids = k_means.setMaxIter(_MAX_ITERATIONS).fit(assembled).clusterCenters()
    while True:
        assigned = distinct.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).withColumn("cluster", F.col("nearest.cluster"))
        means_df = assigned.groupBy("cluster").agg(
            *(F.expr(f"sum(count * {name}) / sum(count)") for name in BAND_COLUMNS)
        )
        means = {cluster: mean for cluster, *mean in means_df.collect()}
        if len(means) < k:
            furthest = (
                assigned.orderBy(F.desc("nearest.square"), *BAND_COLUMNS)
                .select(*BAND_COLUMNS)
                .first()
            )
            centroids = [*(centroids[cluster] for cluster in sorted(means)), furthest]
            continue
        new_centroids = [means[cluster] for cluster in range(k)]
        num_misassigned = (
            assigned.where(
                _nearest_centroid(new_centroids)["cluster"] != F.col("cluster")
            )
            .agg(F.sum("count"))
            .first()[0]
        )
        if num_distinct == k or (num_misassigned or 0) <= _STRAY_SHARE * num_cells:
            return cells.withColumn("cluster", _nearest_centroid(centroids)["cluster"])
        centroids = new_centroids


def _nearest_centroid(centroids: list) -> Column:
    """Return a struct of the nearest centroid's squared distance (``square``) and index (``cluster``)."""
    squared_distances = (
        " + ".join(f"pow({n} - {double(x)}, 2)" for n, x in zip(BAND_COLUMNS, centroid))
        for centroid in centroids
    )
    candidates = (
        f"struct({expr} AS square, {cluster} AS cluster)"
        for cluster, expr in enumerate(squared_distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (variances) in descending order, and their unit eigenvectors (axes).

    Jacobi rotations stay accurate when one band's scale dominates, as happens with an undeclared fill value
    (Demmel and Veselic 1992). In that case ``numpy.linalg.eigh`` would return noise for all remaining axes.
    """
    size = len(covariance)
    axes = np.eye(size)
    for i, j in list(itertools.combinations(range(size), 2)) * _JACOBI_SWEEPS:
        diagonal_diff = covariance[i, i] - covariance[j, j]
        angle = (
            math.atan2(
                math.copysign(2, diagonal_diff) * covariance[i, j], abs(diagonal_diff)
            )
            / 2
        )
        rotation = np.eye(size)
        rotation[[i, i, j, j], [i, j, i, j]] = (
            math.cos(angle),
            math.sin(angle),
            -math.sin(angle),
            math.cos(angle),
        )
        covariance = rotation @ covariance @ rotation.T
        axes = rotation @ axes
    order = np.argsort(-np.diag(covariance))
    return np.diag(covariance)[order], axes[order]


def weather_band_components(
    spark: SparkSession, root: str, workspace: Workspace | None = None
) -> DataFrame:
    """Project the bands onto three principal components, and save the band means and axes as ``weather_axes``.

    ``explained_share`` is their combined explained variance ratio. The result is empty for fewer than ten cells.
    """
    workspace = workspace or Workspace.scratch(spark)
    cells = _load_complete_cells(spark, root)
    num_bands = len(BAND_COLUMNS)
    pairs = itertools.combinations_with_replacement(BAND_COLUMNS, 2)
    count, means, covariances = cells.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in BAND_COLUMNS)})",
        f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)})",
    ).first()
    if count < MIN_CELLS_FOR_PCA:
        return spark.createDataFrame(
            [],
            "cell_id string, pc1 double, pc2 double, pc3 double, explained_share double",
        )

    matrix = np.zeros((num_bands, num_bands))
    matrix[np.triu_indices(num_bands)] = covariances
    variances, axes = principal_axes(matrix + np.triu(matrix, 1).T)
    axes = axes[:3]
    axes *= np.sign(axes[np.arange(3), np.abs(axes).round(12).argmax(axis=1)])[:, None]
    rows = [
        f"'{name}', " + ", ".join(map(double, values))
        for name, *values in zip(BAND_COLUMNS, means, *axes)
    ]
    workspace.save(
        spark.sql(
            f"SELECT stack({num_bands}, {', '.join(rows)}) AS (band, mean, pc1, pc2, pc3)"
        ),
        "weather_axes",
    )

    def project_onto(axis: np.ndarray) -> str:
        return " + ".join(
            f"({name} - {double(m)}) * {double(w)}"
            for name, m, w in zip(BAND_COLUMNS, means, axis)
        )

    explained_ratio = (
        double(min(variances[:3].sum() / variances.sum(), 1))
        if variances.sum() > MIN_SPREAD**2
        else "double(NULL)"
    )
    components = [f"{project_onto(axis)} AS pc{i}" for i, axis in enumerate(axes, 1)]
    return cells.selectExpr(
        "cell_id", *components, f"{explained_ratio} AS explained_share"
    )
