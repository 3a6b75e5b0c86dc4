"""Grid search of a regression by validation RMSE on a fixed split.

Every candidate is fitted on the same training rows and scored on the same
validation rows, chosen by a split column (a key-hash split does not change with
partitioning or session). The winner has the lowest RMSE; ties go to the setting
that comes first in grid order, and the grid is ordered by smaller penalty, smaller
elastic-net mix, then no intercept. The winner is refitted on all rows and saved
as a tuned model that holds the grid, the scores and the best model.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REG_PARAMS = (0.1, 0.01)
ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)
FIT_INTERCEPTS = (True, False)

ParamMap = dict

METRICS_DDL = ("reg_param DOUBLE, elastic_net_param DOUBLE, fit_intercept BOOLEAN, "
               "validation_rmse DOUBLE, is_best BOOLEAN")


WEIGHT = "weight"
#: MLlib solves normal equations for up to so many features.
NORMAL_FEATURES = 4096


def linear_regression(features_col: str = "features", label_col: str = "label",
                      max_iter: int = 10, tol: float = 1e-6,
                      solver: str = "auto") -> LinearRegression:
    """Squared-error linear regression of weighted rows, features standardized."""
    return LinearRegression(featuresCol=features_col, labelCol=label_col, maxIter=max_iter,
                            tol=tol, standardization=True, loss="squaredError", solver=solver,
                            weightCol=WEIGHT)


def penalty_grid(estimator: LinearRegression, reg_params=REG_PARAMS,
                 elastic_net_params=ELASTIC_NET_PARAMS,
                 fit_intercepts=FIT_INTERCEPTS) -> list[ParamMap]:
    """All settings, in tie-break order: smaller reg, smaller mix, no intercept first."""
    grid = []
    for reg in sorted(reg_params):
        for mix in sorted(elastic_net_params):
            for intercept in sorted(fit_intercepts):
                grid.append({estimator.regParam: float(reg),
                             estimator.elasticNetParam: float(mix),
                             estimator.fitIntercept: bool(intercept)})
    return grid


@dataclass
class Tuned:
    model: TrainValidationSplitModel
    grid: list[ParamMap]
    rmse: list[float]
    best: int

    def metrics(self, spark: SparkSession) -> DataFrame:
        """One row per setting with its validation RMSE and the winner flagged."""
        estimator = self.model.getEstimator()
        rows = [(m[estimator.regParam], m[estimator.elasticNetParam], m[estimator.fitIntercept],
                 score, index == self.best)
                for index, (m, score) in enumerate(zip(self.grid, self.rmse))]
        return spark.createDataFrame(rows, METRICS_DDL)


def rmse(predictions: DataFrame, label_col: str = "label",
         prediction_col: str = "prediction") -> float:
    return RegressionEvaluator(metricName="rmse", labelCol=label_col, weightCol=WEIGHT,
                               predictionCol=prediction_col).evaluate(predictions)


def _solves_normal_equations(frame: DataFrame, estimator: LinearRegression) -> bool:
    if estimator.getSolver() != "auto":
        return estimator.getSolver() == "normal"
    first = frame.select(estimator.getFeaturesCol()).first()
    return first is None or first[0].size <= NORMAL_FEATURES


def tune(frame: DataFrame, estimator: LinearRegression, grid: list[ParamMap],
         split_col: str = "split", parallelism: int = 2, converged: bool = False) -> Tuned:
    """Fit every setting on ``split_col == 'train'``, score on ``'validation'``, refit the best.

    Rows with equal features and label become one row with their number as weight, if the fit
    solves normal equations, where this changes no result. The iterative solver, which takes over
    above ``NORMAL_FEATURES`` features, scales weighted rows in another way, so it gets every
    row. Rows are persisted for the search and released after the refit.
    With ``converged``, a fit that runs out of iterations is an error.
    """
    columns = (estimator.getFeaturesCol(), estimator.getLabelCol(), split_col)
    if _solves_normal_equations(frame, estimator):
        frame = frame.groupBy(*columns).agg(F.count("*").cast("double").alias(WEIGHT))
    else:
        frame = frame.select(*columns, F.lit(1.0).alias(WEIGHT))
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = frame.where(F.col(split_col) == "train")
        valid = frame.where(F.col(split_col) == "validation")
        label = estimator.getLabelCol()

        def fitted(rows: DataFrame, params: ParamMap) -> LinearRegressionModel:
            model = estimator.fit(rows, params)
            if converged and model.summary.totalIterations >= estimator.getMaxIter():
                raise RuntimeError(f"no convergence within {estimator.getMaxIter()} iterations")
            return model

        def score(params: ParamMap) -> float:
            model = fitted(train, params)
            return rmse(model.transform(valid), label, estimator.getPredictionCol())

        # Candidate fits run side by side; each thread keeps the caller's job group,
        # so the search is attributed and cancelled together with its caller.
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            scores = list(pool.map(inheritable_thread_target(frame.sparkSession)(score), grid))
        best = min(range(len(grid)),
                   key=lambda i: (math.inf if math.isnan(scores[i]) else scores[i], i))
        best_model = fitted(frame, grid[best])
    finally:
        frame.unpersist()
    return Tuned(validated_model(best_model, estimator, grid, scores), grid, scores, best)


def validated_model(model: LinearRegressionModel, estimator: LinearRegression,
                    grid: list[ParamMap], scores: list[float]) -> TrainValidationSplitModel:
    """``model`` with the settings tried and their validation RMSE, in the form scoring loads."""
    tuned = TrainValidationSplitModel(model, validationMetrics=scores)
    tuned.set(tuned.estimator, estimator)
    tuned.set(tuned.estimatorParamMaps, grid)
    tuned.set(tuned.evaluator, RegressionEvaluator(metricName="rmse",
                                                   labelCol=estimator.getLabelCol()))
    return tuned


def save_tuned(tuned: TrainValidationSplitModel, path: str, replace: bool = False) -> str:
    """Save the tuned model with its grid, scores and best model. An earlier save at
    ``path`` is replaced only with ``replace``; otherwise saving there fails."""
    writer = tuned.write()
    (writer.overwrite() if replace else writer).save(path)
    return path
