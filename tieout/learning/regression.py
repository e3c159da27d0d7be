"""Regression fitting and the train/holdout split shared by the supervised models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One in every HOLDOUT_MODULUS loans is held out. Splitting by ID keeps the assignment stable across runs.
HOLDOUT_MODULUS = 5

# Ridge penalty strength as an equivalent number of rows. Its effect shrinks as the training set grows.
_PRIOR_ROWS = 20
# Newton's method converges quadratically, so updates after a step this small are negligible.
_WEIGHT_TOLERANCE = 0.02
# Digits beyond this precision depend on task completion order. Rounding keeps scores reproducible.
_WEIGHT_DECIMALS = 6

Family = Literal["binomial", "gaussian"]


def is_held_out() -> Column:
    return F.col("loanid") % HOLDOUT_MODULUS == 0


def fit_fractional_regression(
    df: DataFrame, features: Sequence[Column], label: Column, family: Family
) -> Column:
    """Fit a model on labelled rows that are not ``held_out``, and return a prediction column in [0, 1].

    A generalised linear model needs only a few passes, each aggregating a small matrix, and its fit does
    not depend on partitioning. ``df`` is read several times, so stage it first.
    """
    train_df = df.filter(~F.col("held_out") & label.isNotNull()).select(
        array_to_vector(F.array(*features)).alias("all_features"),
        label.cast("double").alias("label"),
    )
    if train_df.isEmpty():
        return F.lit(0.5)
    try:
        return _fit(train_df.persist(), features, family)
    finally:
        train_df.unpersist()


def _fit(train_df: DataFrame, features: Sequence[Column], family: Family) -> Column:
    num_rows, mean_label, label_varies, feature_stats = train_df.agg(
        F.count("*"),
        F.avg("label"),
        F.min("label") < F.max("label"),
        Summarizer.metrics("min", "max").summary(F.col("all_features")),
    ).first()
    # Constant features are collinear with the intercept and would make the normal equations singular.
    varying_indices = np.flatnonzero(
        feature_stats.min.toArray() < feature_stats.max.toArray()
    ).tolist()
    if not (label_varies and varying_indices):
        return F.lit(mean_label)

    estimator = GeneralizedLinearRegression(
        family=family, regParam=_PRIOR_ROWS / num_rows, tol=_WEIGHT_TOLERANCE
    )
    slicer = VectorSlicer(
        inputCol="all_features", outputCol="features", indices=varying_indices
    )
    model = estimator.fit(slicer.transform(train_df))
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients], _WEIGHT_DECIMALS
    ).tolist()
    linear_predictor = intercept + sum(
        features[index] * weight for index, weight in zip(varying_indices, weights)
    )
    return (
        1 / (1 + F.exp(-linear_predictor))
        if family == "binomial"
        else F.least(F.greatest(linear_predictor, F.lit(0.0)), F.lit(1.0))
    )
