"""Predict trip duration from features available at booking time."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.features import is_weekend
from farelane.functions.times import hour_of
from farelane.models.effects import (
    HOLDOUT_START,
    apply_categorical_model,
    fit_categorical_model,
    log_bin,
    picked_up_before,
)
from farelane.plans.trips import MAX_TRIP_MINUTES, prepare_training_trips
from farelane.schema import ROUTE_COLUMNS
from farelane.sources.files import read_dataset
from farelane.workspace import materialize_and_aggregate, scratch_path

# L2 regularization as a pseudo-count: rare categories shrink as if they had this many extra trips of typical duration.
_PRIOR_TRIPS = 1.0


def train_duration_model(trips: DataFrame, path: str) -> PipelineModel:
    """Fit a regression on log ``trip_duration``, so that distance, zones and hour have multiplicative effects."""
    features = _feature_columns()
    grouped = trips.withColumns(features).groupBy(*features)
    grouped = grouped.agg(
        F.avg(F.log("trip_duration")).alias("label"), F.count("*").alias("trips")
    )
    grouped, trip_count = materialize_and_aggregate(grouped, F.sum("trips"))
    if not trip_count:
        raise ValueError("There are no rides to learn from")
    regression = LinearRegression(
        weightCol="trips", regParam=_PRIOR_TRIPS / trip_count, standardization=False
    )
    return fit_categorical_model(grouped, features, regression, path)


def with_predicted_duration(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_duration`` in minutes, which is positive and finite even when features are missing."""
    minutes = F.least(F.exp("prediction"), F.lit(MAX_TRIP_MINUTES))
    return apply_categorical_model(trips, _feature_columns(), model).select(
        *trips.columns, minutes.alias("predicted_duration")
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on cleaned trips before ``HOLDOUT_START`` and return actual and predicted durations for the holdout set."""
    trips = prepare_training_trips(
        read_dataset(spark, data_dir, "trips"), keep=["trip_id", *ROUTE_COLUMNS]
    )
    is_training = picked_up_before(HOLDOUT_START)
    model = train_duration_model(
        trips.filter(is_training), scratch_path(spark, "duration_model")
    )
    predictions = with_predicted_duration(trips.filter(~is_training), model)
    return predictions.select("trip_id", "trip_duration", "predicted_duration")


def _feature_columns() -> dict[str, Column]:
    return {
        "distance_band": log_bin("trip_distance", 5),
        "pickup_zone": F.col("pickup_location_id"),
        "dropoff_zone": F.col("dropoff_location_id"),
        "weekday_hour": F.when(~is_weekend(), hour_of("pickup_datetime")),
        "weekend_hour": F.when(is_weekend(), hour_of("pickup_datetime")),
    }
