"""Deterministic k-means that selects the best of several MLlib runs on standardized features."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skystrata.functions.sql import comma_separated
from skystrata.operators.convergence import require_converged
from skystrata.runtime.scratch import materialize
from skystrata.runtime.session import run_concurrently

_POINTS_PER_TASK = 50_000
# Floating-point sums depend on the order of addition, so round them to this precision for reproducibility.
_ROUNDING_DIGITS = 9


def assign_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    restarts: int = 4,
    tolerance: float = 1e-4,
    max_iterations: int = 1000,
) -> DataFrame:
    """Add ``cluster_id`` using k-means on the standardized, non-null ``feature_cols``. ``df`` is read twice.

    A run converges when no centroid moves by more than ``tolerance`` standard deviations. Raises
    ``ConvergenceError`` if the best run reaches ``max_iterations``.
    """
    row_count, point_expr = _standardize_features(df, feature_cols)
    if not row_count:
        return df.selectExpr("*", "0 AS cluster_id")
    # Seeded initialization depends on row position, so partition and sort by value to make it deterministic.
    points = df.selectExpr("*", f"{point_expr} AS _point").repartition(
        math.ceil(row_count / _POINTS_PER_TASK), "_point"
    )
    points = materialize(
        points.sortWithinPartitions("_point").withColumn(
            "_point", array_to_vector(col("_point"))
        )
    )
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="cluster_id",
        k=k,
        initSteps=k,
        tol=tolerance,
    )
    kmeans.setMaxIter(max_iterations)
    fit_tasks = (
        partial(kmeans.fit, points, {kmeans.seed: seed}) for seed in range(restarts)
    )
    models = run_concurrently(df.sparkSession, *fit_tasks)
    best_model = min(
        models,
        key=lambda model: round(
            model.summary.trainingCost / row_count, _ROUNDING_DIGITS
        ),
    )
    require_converged(best_model.summary.numIter, max_iterations)
    return best_model.transform(points).drop("_point")


def _standardize_features(
    df: DataFrame, feature_cols: Sequence[str]
) -> tuple[int, str]:
    """Return the row count and a SQL array of the features' z-scores. Constant features map to 0."""
    moments = [
        f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in feature_cols
    ]
    row_count, *feature_stats = df.selectExpr("count(*)", *moments).first()
    z_scores = (
        (
            f"({name} - ({mean:.{_ROUNDING_DIGITS}e})) / {stddev:.{_ROUNDING_DIGITS}e}"
            if stddev
            else "0D"
        )
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
    )
    return row_count, f"array({comma_separated(z_scores)})"
