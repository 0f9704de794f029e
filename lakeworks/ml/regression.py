"""Fit and evaluate ordinary least squares regression models."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    format_string,
    lit,
    raise_error,
    sqrt,
    when,
)

# Relative singular value cutoff below which standardised features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12

# A standard deviation below this fraction of the mean is rounding error from merging partitions.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and feature weights. The intercept is ``None`` without training rows."""

    intercept: float | None
    weights: Mapping[str, float]
    train_rows: int

    @property
    def prediction(self) -> Column:
        """The prediction expression; null if any feature is null or the model is untrained."""
        terms = [col(name) * weight for name, weight in self.weights.items()]
        return sum(terms, start=lit(self.intercept).cast("double"))


def add_interaction(
    df: DataFrame, output_col: str, input_cols: Sequence[str]
) -> DataFrame:
    """Add an interaction feature equal to the product of ``input_cols``."""
    return df.withColumn(output_col, reduce(operator.mul, map(col, input_cols)))


def fit_linear_models(
    train_df: DataFrame, feature_sets: Sequence[Sequence[str]], label_col: str
) -> list[LinearModel]:
    """Fit unregularised least squares with an intercept for each set of features.

    Rows missing the label or a feature from any set are dropped. A single aggregation computes the
    means and covariances needed for all models. Constant and collinear features are supported.
    """
    columns = [
        *dict.fromkeys(name for feature_cols in feature_sets for name in feature_cols),
        label_col,
    ]
    column_pairs = combinations_with_replacement(columns, 2)
    row_count, means, covariances = (
        train_df.dropna(subset=columns)
        .agg(
            count("*"),
            array(*map(avg, columns)),
            array(*[covar_pop(x, y) for x, y in column_pairs]),
        )
        .first()
    )
    if not row_count:
        return [LinearModel(None, {}, 0) for _ in feature_sets]
    if not np.isfinite(covariances).all():
        raise ValueError("the training rows hold infinite or overflowing values")
    upper_triangle = np.zeros((len(columns), len(columns)))
    upper_triangle[np.triu_indices(len(columns))] = covariances
    cov_matrix = upper_triangle + np.triu(upper_triangle, 1).T
    has_variance = np.sqrt(np.diag(cov_matrix)) > _CONSTANT_FEATURE_TOLERANCE * np.abs(
        means
    )
    cov_matrix *= np.outer(has_variance, has_variance)

    def fit(feature_cols: Sequence[str]) -> LinearModel:
        indices = [columns.index(name) for name in feature_cols]
        weights = _solve_normal_equations(
            cov_matrix[np.ix_(indices, indices)], cov_matrix[indices, -1]
        )
        intercept = means[-1] - weights @ np.take(means, indices)
        return LinearModel(
            float(intercept), dict(zip(feature_cols, weights.tolist())), row_count
        )

    return [fit(feature_cols) for feature_cols in feature_sets]


def _solve_normal_equations(
    feature_cov: np.ndarray, feature_label_cov: np.ndarray
) -> np.ndarray:
    stddev = np.sqrt(np.diag(feature_cov))
    stddev[stddev == 0] = 1
    correlation = feature_cov / np.outer(stddev, stddev)
    return (
        np.linalg.lstsq(
            correlation, feature_label_cov / stddev, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        / stddev
    )


def fit_linear_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a single model. See :func:`fit_linear_models`."""
    return fit_linear_models(train_df, [feature_cols], label_col)[0]


def compute_regression_metrics(
    labels_df: DataFrame,
    predictions_df: DataFrame,
    key: str,
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Return one row of ``test_rows``, ``mae`` and ``rmse``. A missing prediction fails the job."""
    joined_df = labels_df.select(key, label_col).join(
        predictions_df.select(key, prediction_col), key, "left"
    )
    missing_prediction_error = raise_error(
        format_string(f"no prediction for {key} %s", key)
    )
    residual = coalesce(prediction_col, missing_prediction_error) - col(label_col)
    return joined_df.agg(
        count("*").alias("test_rows"),
        avg(F.abs(residual)).alias("mae"),
        sqrt(avg(residual * residual)).alias("rmse"),
    )


def assign_acceptance_band(
    rmse: Column, thresholds: Mapping[str, float], default: str = "fail"
) -> Column:
    """Return the strictest band with ``rmse <= threshold``, or ``default`` if null or unmatched."""
    sorted_bands = sorted(thresholds, key=thresholds.get)
    band_matches = [when(rmse <= thresholds[band], band) for band in sorted_bands]
    return coalesce(*band_matches, lit(default))
