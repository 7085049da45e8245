"""Linear models on one-hot encoded categorical features, with one coefficient per category.

Trips with the same categories have identical feature vectors, so they are pre-aggregated into weighted
rows. MLlib then trains on those rows, whose count plateaus as the number of trips grows.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.times import date_of
from farelane.functions.values import ColumnOrName, as_column, is_finite

# Train/test split: queries train on pickups before this date and are evaluated on the rest.
HOLDOUT_START = date(2023, 3, 1)


def picked_up_before(cutoff_date: date) -> Column:
    """True for trips that start before ``cutoff_date``; false for null pickups."""
    return F.coalesce(date_of("pickup_datetime") < cutoff_date, F.lit(False))


def log_bin(value: ColumnOrName, bins_per_doubling: int) -> Column:
    """Return the log-scale bin index of a finite positive value, or null for any other value."""
    value = as_column(value)
    return F.when(
        is_finite(value) & (value > 0),
        F.floor(F.log2(value) * bins_per_doubling).cast("int"),
    )


def with_categories(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add a ``categories`` array with a string like ``vendor=2`` for each feature. Null is its own category."""
    categories = [
        F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in features
    ]
    return df.withColumn("categories", F.array(*categories))


def fit_categorical_model(
    df: DataFrame, features: Iterable[str], estimator: Estimator, path: str
) -> PipelineModel:
    """Fit ``estimator`` on one-hot encoded features, save the model to a new ``path`` and return the reloaded model."""
    one_hot = CountVectorizer(inputCol="categories", outputCol="features")
    Pipeline(stages=[one_hot, estimator]).fit(with_categories(df, features)).save(path)
    return PipelineModel.load(path)


def apply_categorical_model(
    trips: DataFrame, features: Mapping[str, Column], model: PipelineModel
) -> DataFrame:
    """Add the output columns of a model from :func:`fit_categorical_model`. Unseen categories are ignored."""
    return model.transform(with_categories(trips.withColumns(dict(features)), features))
