"""Predict whether a rider who pays by card leaves a tip. Cash tips are not recorded."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.features import is_weekend, time_of_day
from farelane.models.effects import (
    HOLDOUT_START,
    apply_categorical_model,
    fit_categorical_model,
    log_bin,
    picked_up_before,
)
from farelane.operators.outliers import drop_incomplete
from farelane.sources.files import read_dataset
from farelane.workspace import materialize_and_aggregate, scratch_path

CARD_PAYMENT = 1

# Precision (inverse variance) of the prior on each log-odds coefficient.
_PRIOR_PRECISION = 5.0
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def filter_card_payments(trips: DataFrame) -> DataFrame:
    """Return the trips that were paid by card and not refunded, with a ``tipped`` label."""
    complete_trips = drop_incomplete(
        trips, ["pickup_datetime", "fare_amount", "tip_amount"]
    )
    payments = complete_trips.filter(F.col("payment_type") == CARD_PAYMENT).filter(
        "fare_amount > 0 AND tip_amount >= 0"
    )
    return payments.withColumn("tipped", F.col("tip_amount") > 0)


def train_tipping_model(payments: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression of ``tipped`` on vendor, time, zones and fare."""
    features = _feature_columns()
    group_counts = (
        payments.withColumns(features)
        .groupBy(*features, F.col("tipped").cast("double").alias("label"))
        .count()
    )
    group_counts, trip_count = materialize_and_aggregate(group_counts, F.sum("count"))
    if not trip_count:
        raise ValueError("There are no card payments to learn from")
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / trip_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    return fit_categorical_model(group_counts, features, regression, path)


def with_tip_probability(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted tip ``probability``, which is never null."""
    scored = apply_categorical_model(trips, _feature_columns(), model)
    return scored.select(
        *trips.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def predict_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on card payments before the holdout period and return labels and tip probabilities for the holdout set."""
    payments = filter_card_payments(read_dataset(spark, data_dir, "trips"))
    is_training = picked_up_before(HOLDOUT_START)
    model = train_tipping_model(
        payments.filter(is_training), scratch_path(spark, "tipping_model")
    )
    return with_tip_probability(payments.filter(~is_training), model).select(
        "trip_id", "tipped", "probability"
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "vendor": F.col("vendor_id"),
        "period": time_of_day(),
        "weekend": is_weekend(),
        "pickup_zone": F.col("pickup_location_id"),
        "dropoff_zone": F.col("dropoff_location_id"),
        "fare_band": log_bin("fare_amount", 1),
    }
