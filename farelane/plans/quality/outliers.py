"""Contextual outlier detection, per route or against a trailing seven-day window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.features import duration_minutes
from farelane.functions.times import date_of
from farelane.operators.joins import join_lookup
from farelane.operators.outliers import drop_incomplete, iqr_fences, is_below, is_inside
from farelane.schema import ROUTE_COLUMNS, TIME_COLUMNS
from farelane.sources.files import read_dataset
from farelane.workspace import pin

HISTORY_DAYS = 7


def count_daily_fare_outliers(
    trips: DataFrame, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Count fare outliers per pickup date, using IQR fences from the previous ``lookback_days`` calendar days.

    Trips are pre-aggregated by date and fare, so only the counts are exploded across the following dates.
    """
    valid_trips = drop_incomplete(trips, ["pickup_datetime", "fare_amount"])
    fare_counts = pin(
        valid_trips.groupBy(
            date_of("pickup_datetime").alias("pickup_date"), "fare_amount"
        ).count()
    )
    following_dates = F.sequence(
        F.date_add("pickup_date", 1), F.date_add("pickup_date", lookback_days)
    )
    history = fare_counts.select(
        F.explode(following_dates).alias("pickup_date"), "fare_amount", "count"
    )
    fences = iqr_fences(history, "fare_amount", by=["pickup_date"], weight="count")
    return (
        join_lookup(fare_counts, fences, ["pickup_date"])
        .groupBy("pickup_date")
        .agg(
            F.sum("count").alias("trip_count"),
            F.zeroifnull(F.max("row_count")).alias("history_rows"),
            F.max("lower_fence").alias("lower_fence"),
            F.max("upper_fence").alias("upper_fence"),
            F.sum((~is_inside("fare_amount")).cast("long") * F.col("count")).alias(
                "outliers"
            ),
        )
    )


def find_route_duration_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose duration is outside their route's IQR fences, labeled ``short`` or ``long``."""
    durations = drop_incomplete(trips, [*TIME_COLUMNS, *ROUTE_COLUMNS]).select(
        "trip_id", *ROUTE_COLUMNS, duration_minutes().alias("trip_duration")
    )
    fences = iqr_fences(durations, "trip_duration", by=ROUTE_COLUMNS).drop(
        "q1", "q3", "iqr"
    )
    outliers = join_lookup(durations, fences, ROUTE_COLUMNS, "inner").filter(
        ~is_inside("trip_duration")
    )
    side = F.when(is_below("trip_duration"), "short").otherwise("long")
    return outliers.select(
        *durations.columns, F.col("row_count").alias("route_trips"), side.alias("side")
    )


def trailing_fare_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor fare drift by checking each day's fares against IQR fences from the previous seven days."""
    return count_daily_fare_outliers(read_dataset(spark, data_dir, "trips"))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with an unusually long or short duration for their route."""
    return find_route_duration_outliers(read_dataset(spark, data_dir, "trips"))
