"""Shared trip transformations: schema conformance, cleaning and feature engineering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.features import (
    duration_minutes,
    is_weekend,
    speed_mph,
    time_of_day,
)
from farelane.functions.times import month_of, to_datetime, wall_clock
from farelane.operators.columns import (
    normalize_columns,
    normalize_name,
    project,
    rename_columns,
)
from farelane.operators.conform import conform_to_schema
from farelane.operators.joins import join_lookup
from farelane.operators.outliers import (
    FENCE_MULTIPLIER,
    Fences,
    drop_incomplete,
    fit_fences,
    inside_all_fences,
    remove_outliers,
    value_counts,
)
from farelane.schema import (
    CLEANING_COLUMNS,
    OUTLIER_COLUMNS,
    STANDARD_COLUMN_NAMES,
    TIME_COLUMNS,
    TRIP_SCHEMA,
)

# Longer trips are assumed to come from a meter that was left running.
MAX_TRIP_MINUTES = 180


def standardize_column_name(name: str) -> str:
    """Map a raw column name to its name in the trip schema."""
    return STANDARD_COLUMN_NAMES.get(normalize_name(name), normalize_name(name))


def standardize_column_names(raw_df: DataFrame) -> DataFrame:
    """Rename raw columns to match the trip schema."""
    return rename_columns(normalize_columns(raw_df), STANDARD_COLUMN_NAMES)


def typed_trips(
    raw_df: DataFrame,
    keep: Sequence[str] = (),
    ignore: Sequence[str] = (),
    time_zone: str = "UTC",
) -> DataFrame:
    """Conform raw rows to the trip schema. Extra columns must be listed in ``keep`` or ``ignore``."""
    return conform_to_schema(
        standardize_column_names(raw_df).drop(*ignore), TRIP_SCHEMA, keep, time_zone
    )


def select_cleaning_columns(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and ``CLEANING_COLUMNS``, converting pickup and dropoff times to wall-clock timestamps."""
    dtypes = dict(trips.dtypes)
    converters = {"string": to_datetime, "timestamp": wall_clock}
    time_columns = {
        name: converters.get(dtypes[name], F.col)(name).cast("timestamp_ntz")
        for name in TIME_COLUMNS
    }
    return project(trips, [*keep, *CLEANING_COLUMNS]).withColumns(time_columns)


def drop_incomplete_trips(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and ``CLEANING_COLUMNS``, dropping trips with a missing value in any cleaning column."""
    return drop_incomplete(select_cleaning_columns(trips, keep), CLEANING_COLUMNS)


def compute_trip_fences(trips: DataFrame, k: float = FENCE_MULTIPLIER) -> list[Fences]:
    """Compute table-wide outlier fences, first for distance and then for fare."""
    return fit_fences(
        value_counts(drop_incomplete_trips(trips), OUTLIER_COLUMNS), OUTLIER_COLUMNS, k
    )


def with_features(trips: DataFrame) -> DataFrame:
    """Add or recompute ``trip_duration``, ``speed``, ``time_of_day`` and ``is_weekend``."""
    return trips.withColumn("trip_duration", duration_minutes()).withColumns(
        {
            "speed": speed_mph("trip_distance", "trip_duration"),
            "time_of_day": time_of_day(),
            "is_weekend": is_weekend(),
        }
    )


def clean(
    trips: DataFrame,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    k: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Drop incomplete trips, then distance outliers, then fare outliers, and add the feature columns.

    Outlier fences are computed per ``by`` group. ``keep`` lists additional columns to pass through.
    """
    return with_features(
        remove_outliers(
            drop_incomplete_trips(trips, [*keep, *by]), OUTLIER_COLUMNS, k, by
        )
    )


def clean_within(
    trips: DataFrame, fences: Sequence[Fences], keep: Sequence[str] = ()
) -> DataFrame:
    """Clean trips like :func:`clean`, using precomputed fences. Also supports streaming DataFrames."""
    return with_features(
        drop_incomplete_trips(trips, keep).filter(inside_all_fences(fences))
    )


def has_plausible_duration() -> Column:
    """Return a predicate that checks ``trip_duration`` is positive and at most three hours."""
    return (F.col("trip_duration") > 0) & (F.col("trip_duration") <= MAX_TRIP_MINUTES)


def prepare_training_trips(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return cleaned trips with a plausible duration for model training."""
    return clean(trips, keep=keep).filter(has_plausible_duration())


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add ``pickup_month`` (the first day of the month), the partition column for large trip tables."""
    return trips.withColumn("pickup_month", month_of("pickup_datetime"))


def with_zone(
    df: DataFrame, zones: DataFrame, column: str, join_key: str = "pickup_location_id"
) -> DataFrame:
    """Add ``column`` from the zone lookup table. It is null for null or unmatched location IDs."""
    return join_lookup(
        df, zones.select(F.col("location_id").alias(join_key), column), [join_key]
    )
