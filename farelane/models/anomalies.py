"""Multivariate outlier detection on trip distance, duration and fare, which may each look normal in isolation."""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.features import duration_minutes
from farelane.functions.values import all_of, double_literal, is_finite
from farelane.sources.files import read_dataset

MEASURES = ("trip_distance", "trip_duration", "fare_amount")

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.266

# A correlation matrix with an eigenvalue below this is treated as numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def squared_mahalanobis(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return each row's squared Mahalanobis distance over ``columns``.

    The mean and sample covariance are computed in one pass. The result is null if the covariance is singular.
    """
    covariances = F.array(
        *(F.array(*(F.covar_samp(a, b) for b in columns)) for a in columns)
    )
    means, covariance = df.agg(F.array(*map(F.avg, columns)), covariances).first()
    whitening = _whitening_matrix(np.array(covariance, dtype=float))
    if whitening is None:
        return double_literal(None)
    centred = [F.col(name) - mean for name, mean in zip(columns, means, strict=True)]
    whitened = [
        reduce(operator.add, map(operator.mul, centred, weights))
        for weights in whitening.tolist()
    ]
    return reduce(operator.add, (component * component for component in whitened))


def score_trips(trips: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Score trips whose three measures are finite and positive, on a log scale so that units do not matter."""
    with_duration = trips.withColumn("trip_duration", duration_minutes())
    valid_trips = with_duration.filter(
        all_of(is_finite(name) & (F.col(name) > 0) for name in MEASURES)
    )
    log_measures = valid_trips.select(
        "trip_id", *(F.log(name).alias(name) for name in MEASURES)
    )
    scored = log_measures.select(
        "trip_id", squared_mahalanobis(log_measures, MEASURES).alias("score")
    )
    return scored.withColumn("is_outlier", F.col("score") > threshold)


def joint_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips and compute multivariate outlier scores from distance, duration and fare."""
    return score_trips(read_dataset(spark, data_dir, "trips"))


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the matrix that decorrelates centred values and scales them to unit variance, or None if none exists."""
    stddevs = np.sqrt(np.diag(covariance))
    if (
        not (stddevs > 0).all()
        or np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        < _SINGULARITY_TOLERANCE
    ):
        return None
    return np.linalg.inv(np.linalg.cholesky(covariance))
