"""Deterministic stratified sampling of cleaned trips for inspection and plotting."""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.sampling import stratified_sample
from farelane.plans.trips import clean
from farelane.sources.files import read_dataset

SAMPLE_FRACTION = 0.01

_STRATA = ("time_of_day", "is_weekend")


def sample_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 1% sample of the cleaned trips, stratified by time of day and weekday/weekend."""
    cleaned_trips = clean(read_dataset(spark, data_dir, "trips"), keep=["trip_id"])
    candidates = cleaned_trips.select(
        "trip_id", *_STRATA, "pickup_datetime", "fare_amount"
    )
    sample = stratified_sample(candidates, "trip_id", _STRATA, SAMPLE_FRACTION)
    return sample.select(
        "trip_id", *_STRATA, "stratum_rows", "pickup_datetime", "fare_amount"
    )
