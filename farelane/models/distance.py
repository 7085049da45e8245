"""Impute missing or invalid trip distances.

The estimate is the geometric mean distance of the most similar group with enough valid trips.
Fare and duration together largely determine the distance; if they are missing or invalid, the
estimate falls back to the route, then to fare or duration alone.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.features import duration_minutes
from farelane.models.effects import HOLDOUT_START, log_bin, picked_up_before
from farelane.operators.joins import join_lookup
from farelane.schema import ROUTE_COLUMNS
from farelane.sources.files import read_dataset
from farelane.sources.tables import replace_table
from farelane.workspace import Workspace, materialize_and_aggregate

MAX_VALID_MILES = 100
MIN_GROUP_TRIPS = 3

# Grouping sets in fallback order, most predictive first.
_GROUPINGS = (
    ("fare_band", "duration_band"),
    ROUTE_COLUMNS,
    ("fare_band",),
    ("duration_band",),
)


def has_valid_distance() -> Column:
    """True for a distance above 0 and at most 100 miles; false for null and NaN."""
    distance = F.col("trip_distance")
    return distance.isNotNull() & (distance > 0) & (distance <= MAX_VALID_MILES)


def with_estimated_distance(trips: DataFrame, training_trips: DataFrame) -> DataFrame:
    """Add a positive ``estimated_distance`` to every trip, based on the valid distances in ``training_trips``."""
    keys = list(dict.fromkeys(name for grouping in _GROUPINGS for name in grouping))
    stats = (
        _with_bins(training_trips.filter(has_valid_distance()))
        .withColumn("log_miles", F.log("trip_distance"))
        .groupingSets([*map(list, _GROUPINGS), []], *keys)
        .agg(
            F.grouping_id().alias("grouping"),
            F.count("*").alias("trips"),
            F.avg("log_miles").alias("log_miles"),
        )
    )
    is_global = F.col("grouping") == _grouping_id((), keys)
    stats, global_log_mean = materialize_and_aggregate(
        stats, F.max(F.when(is_global, F.col("log_miles")))
    )
    estimated = _with_bins(trips)
    estimate_columns = []
    for grouping in _GROUPINGS:
        estimate_columns.append(f"guess_{len(estimate_columns)}")
        eligible = stats.filter(
            F.col("grouping") == _grouping_id(grouping, keys)
        ).filter(f"trips >= {MIN_GROUP_TRIPS}")
        lookup = eligible.select(
            *grouping, F.col("log_miles").alias(estimate_columns[-1])
        ).dropna()
        estimated = join_lookup(estimated, lookup, grouping)
    estimate = F.exp(F.coalesce(*estimate_columns, F.lit(global_log_mean or 0.0)))
    return estimated.select(*trips.columns, estimate.alias("estimated_distance"))


def replace_invalid_distances(trips: DataFrame) -> DataFrame:
    """Replace invalid distances with ``estimated_distance`` and flag those trips with ``distance_imputed``."""
    distance = F.when(has_valid_distance(), F.col("trip_distance")).otherwise(
        F.col("estimated_distance")
    )
    imputed = trips.withColumns(
        {"trip_distance": distance, "distance_imputed": ~has_valid_distance()}
    )
    return imputed.drop("estimated_distance")


def impute_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputed trip table and return the estimates for all trips not used for training."""
    trips = read_dataset(spark, data_dir, "trips")
    is_training = has_valid_distance() & picked_up_before(HOLDOUT_START)
    estimated = with_estimated_distance(trips, trips.filter(is_training))
    replace_table(
        replace_invalid_distances(estimated),
        Workspace.create(spark, "impute").table("trips"),
    )
    known_distance = F.when(has_valid_distance(), F.col("trip_distance"))
    return estimated.filter(~is_training).select(
        "trip_id", known_distance.alias("known_distance"), "estimated_distance"
    )


def _with_bins(trips: DataFrame) -> DataFrame:
    bins = {
        "fare_band": log_bin("fare_amount", 8),
        "duration_band": log_bin(duration_minutes(), 4),
    }
    return trips.withColumns(bins)


def _grouping_id(grouping: tuple[str, ...], keys: list[str]) -> int:
    """Return Spark's ``grouping_id`` for a grouping set: one bit per key, set if the key is excluded."""
    return sum(
        1 << bit for bit, name in enumerate(reversed(keys)) if name not in grouping
    )
