"""Fit models on DataFrames and return them as column expressions, so scoring runs in the JVM."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums depend on task order; rounding keeps that noise out of the scores.
_COEFFICIENT_DECIMALS = 8
# Weight of the ridge penalty as a number of rows, so regularization weakens with more data.
_PRIOR_ROWS = 5.0


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` vector column that MLlib expects. Features must be non-null."""
    return array_to_vector(F.array(*(f.cast("double") for f in features))).alias(
        "features"
    )


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, weight: float
) -> Column:
    """Return a group's mean, smoothed toward a prior worth ``weight`` additional observations."""
    return (F.zeroifnull(total) + weight * prior) / (F.zeroifnull(count) + weight)


def fit_logistic_regression(
    train_df: DataFrame, label: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression on a boolean label and return the predicted probability.

    Falls back to the smoothed positive rate if either class is missing from the training data.
    """
    row_count, positive_count = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    examples = train_df.select(
        F.col(label).cast("double").alias("label"), feature_vector(features)
    )
    model = LogisticRegression(
        regParam=_PRIOR_ROWS / row_count, maxIter=50, tol=1e-5
    ).fit(examples)
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(model.intercept, model.coefficients.toArray(), features)
        )
    )


def fit_poisson_regression(
    train_df: DataFrame, label: str, features: Sequence[Column], weight: Column
) -> Column:
    """Fit a weighted Poisson regression (multiplicative effects) and return the expected count."""
    row_count, min_label, max_label = train_df.agg(
        F.count("*"), F.min(label), F.max(label)
    ).first()
    if min_label == max_label:
        return F.lit(float(min_label or 0))
    examples = train_df.select(
        F.col(label).cast("double").alias("label"),
        feature_vector(features),
        weight.alias("weight"),
    )
    model = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1e-3 / row_count, tol=1e-4
    ).fit(examples)
    return F.exp(
        _linear_predictor(model.intercept, model.coefficients.toArray(), features)
    )


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    bias, *coefficients = (
        round(float(w), _COEFFICIENT_DECIMALS) for w in [intercept, *weights]
    )
    return bias + sum(
        coef * f.cast("double") for coef, f in zip(coefficients, features)
    )
