"""Fit linear models with Spark ML and return them as column expressions.

Fitting uses no sampling, so results do not depend on partitioning. Features must never be null.
Training data is read several times, so it should be materialised.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
_RIDGE = 1e-3


def fit_robust_regression(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    noise: float,
    refits: int = 2,
) -> Column:
    """Return a column that predicts ``label``, or 0 if there is no training data.

    Each refit downweights rows by the size of their previous residual relative to ``noise``, so
    that spikes and faulty sensors do not bias the model.
    """
    prediction, weight = F.lit(0.0), F.lit(1.0)
    if df.isEmpty():
        return prediction
    regression = LinearRegression(solver="normal", regParam=_RIDGE, weightCol="weight")
    for _ in range(1 + refits):
        prediction = _build_linear_predictor(
            regression.fit(_build_training_data(df, features, label, weight)), features
        )
        weight = 1 / (1 + F.pow((label - prediction) / noise, 2))
    return prediction


def fit_balanced_classifier(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the probability that ``label`` is true, fitted with balanced class weights.

    If either class is missing from the training data, the result is a constant.
    """
    num_positives, num_negatives = df.agg(F.count_if(label), F.count_if(~label)).first()
    if not (num_positives and num_negatives):
        return F.lit(float(num_positives > 0))
    weight = F.when(label, num_negatives / num_positives).otherwise(1.0)
    classifier = LogisticRegression(regParam=_RIDGE, weightCol="weight")
    model = classifier.fit(
        _build_training_data(df, features, label.cast("double"), weight)
    )
    return 1 / (1 + F.exp(-_build_linear_predictor(model, features)))


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return df.select(
        vector.alias("features"), label.alias("label"), weight.alias("weight")
    )


def _build_linear_predictor(model, features: Sequence[Column]) -> Column:
    coefficients = model.coefficients.toArray().tolist()
    terms = (
        feature.cast("double") * coef for feature, coef in zip(features, coefficients)
    )
    return sum(terms, F.lit(model.intercept))
