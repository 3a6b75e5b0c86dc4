"""Classification and clustering fits used by the kid-safe jobs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame


def served_regression(features_col: str = "features", label_col: str = "label") -> LinearRegression:
    """The served setting: L2 penalty 0.01, no L1 part, no intercept, standardized,
    at most 10 iterations, tolerance 1e-6."""
    return LinearRegression(featuresCol=features_col, labelCol=label_col, regParam=0.01,
                            elasticNetParam=0.0, fitIntercept=False, standardization=True,
                            maxIter=10, tol=1e-6)


def share_regression(features_col: str, label_col: str = "label") -> LinearRegression:
    """Ridge regression with intercept (penalty 0.01), for indicator features."""
    return LinearRegression(featuresCol=features_col, labelCol=label_col, regParam=0.01,
                            elasticNetParam=0.0, fitIntercept=True, standardization=True,
                            maxIter=100, tol=1e-6)


def unpenalized_logistic(features_col: str, label_col: str = "label") -> LogisticRegression:
    """Logistic regression with intercept and no penalty, fitted to convergence."""
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, regParam=0.0,
                              elasticNetParam=0.0, fitIntercept=True, tol=1e-6, maxIter=100,
                              family="binomial")


def kmeans(k: int = 6, seed: int = 7, features_col: str = "features") -> KMeans:
    """k-means on squared Euclidean distance until centres move less than 1e-4 or 50 rounds."""
    return KMeans(k=k, seed=seed, tol=1e-4, maxIter=50, featuresCol=features_col,
                  predictionCol="cluster", distanceMeasure="euclidean", initMode="k-means||")


def silhouette(frame: DataFrame, features_col: str, group_col: str) -> float:
    """Mean silhouette of a grouping on squared Euclidean distance.

    Spark computes it from per-group sums of vectors and squared norms, so the cost
    is one pass plus a k-by-dimension summary on the driver, never all pairs.
    """
    evaluator = ClusteringEvaluator(featuresCol=features_col, predictionCol=group_col,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return evaluator.evaluate(frame)
