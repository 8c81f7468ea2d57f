"""Unregularised linear and logistic regression with Spark ML, as baselines for the boosted trees."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct, when

from tickerframe.functions.stats import is_non_constant
from tickerframe.schemas import LAG_FEATURES

# Excess return is the difference of two other features, so including it would cause perfect collinearity.
LINEAR_FEATURES = tuple(name for name in LAG_FEATURES if name != "excess_return_lag1")

_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and one coefficient per non-constant training feature."""

    intercept: float
    coefficients: Mapping[str, float]
    converged: bool

    def output(self) -> Column:
        """Return the linear predictor: the fitted value of a linear model, or the log-odds of a logistic one."""
        return sum(
            (col(name) * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )


def fit_linear(
    train_df: DataFrame, target: str, features: Sequence[str] = LINEAR_FEATURES
) -> LinearModel:
    """Fit a linear regression by ordinary least squares."""
    return _fit_glm(train_df, target, features, "gaussian")


def fit_logistic(
    train_df: DataFrame,
    target: str = "label",
    features: Sequence[str] = LINEAR_FEATURES,
) -> LinearModel:
    """Fit a logistic regression by reweighted least squares, which needs far fewer passes than gradient descent."""
    return _fit_glm(train_df, target, features, "binomial")


def _fit_glm(
    train_df: DataFrame, target: str, features: Sequence[str], family: str
) -> LinearModel:
    moments = [
        when(is_non_constant(name), struct(avg(name), stddev_pop(name)))
        for name in features
    ]
    target_mean, *feature_stats = train_df.agg(avg(target), *moments).first()
    scales = {
        name: scale
        for name, scale in zip(features, feature_stats, strict=True)
        if scale
    }
    if target_mean is None:
        return LinearModel(0.0, {}, converged=False)
    if family == "binomial" and target_mean in (0, 1):
        return LinearModel(math.inf if target_mean else -math.inf, {}, converged=False)
    if not scales:
        intercept = (
            math.log(target_mean / (1 - target_mean))
            if family == "binomial"
            else target_mean
        )
        return LinearModel(intercept, {}, converged=True)

    # Standardise the features, because volumes and returns are ten orders of magnitude apart.
    z_scores = array_to_vector(
        array(*((col(name) - mean) / std for name, (mean, std) in scales.items()))
    )
    estimator = GeneralizedLinearRegression(
        family=family, labelCol=target, maxIter=_MAX_ITERATIONS, tol=1e-7
    )
    model = estimator.fit(train_df.select(target, z_scores.alias("features")))
    weights = {
        name: float(weight / scales[name][1])
        for name, weight in zip(scales, model.coefficients, strict=True)
    }
    intercept = model.intercept - sum(
        weight * scales[name][0] for name, weight in weights.items()
    )
    return LinearModel(
        intercept, weights, converged=model.summary.numIterations < _MAX_ITERATIONS
    )
