"""Summary statistics for cleaned trips, grouped by feature columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.money import exact_sum
from farelane.functions.times import hour_of, weekday_of
from farelane.operators.columns import decimals_to_doubles
from farelane.operators.joins import join_null_safe
from farelane.operators.outliers import drop_incomplete
from farelane.operators.quantiles import QUARTILES, group_quantiles
from farelane.operators.ranking import top_per_group
from farelane.plans.trips import clean, with_zone
from farelane.schema import ROUTE_COLUMNS
from farelane.sources.files import read_dataset
from farelane.workspace import pin

_PERIOD_KEYS = ("time_of_day", "is_weekend")


def summarize_periods(cleaned: DataFrame) -> DataFrame:
    """Compute trip count, revenue, mean distance and exact median duration over a cube of period and payment type.

    A null grouping key marks a subtotal, as cleaned trips have no nulls in these columns.
    Trips are pre-aggregated by duration, so only the aggregated rows are replicated across grouping sets.
    """
    keys = [*_PERIOD_KEYS, "payment_type"]
    sums = [F.sum(name).alias(name) for name in ("trip_count", "total_amount", "miles")]
    duration_totals = pin(
        cleaned.groupBy(*keys, "trip_duration").agg(
            F.count("*").alias("trip_count"),
            exact_sum("total_amount").alias("total_amount"),
            F.sum("trip_distance").alias("miles"),
        )
    )
    expanded = duration_totals
    for key in keys:
        expanded = expanded.withColumn(key, F.explode(F.array(key, F.lit(None))))
    medians = group_quantiles(
        expanded,
        "trip_duration",
        {"median_duration": 0.5},
        keys,
        "trip_count",
        continuous=True,
    )
    mean_distance = (F.col("miles") / F.col("trip_count")).alias("mean_distance")
    summary = join_null_safe(duration_totals.cube(*keys).agg(*sums), medians, keys)
    return decimals_to_doubles(
        summary.select(
            *keys, "trip_count", "total_amount", mean_distance, "median_duration"
        )
    )


def compute_speed_profile(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact speed quartiles of positive-duration trips by pickup district, weekday (Monday is 0) and hour."""
    valid_trips = with_zone(
        cleaned.filter("dropoff_datetime > pickup_datetime"), zones, "district"
    ).withColumns(
        {
            "pickup_weekday": weekday_of("pickup_datetime"),
            "pickup_hour": hour_of("pickup_datetime"),
        }
    )
    probabilities = {f"speed_{name}": p for name, p in QUARTILES.items()}
    keys = ["district", "pickup_weekday", "pickup_hour"]
    quartiles = group_quantiles(
        valid_trips, "speed", probabilities, keys, continuous=True
    )
    return quartiles.withColumnRenamed("row_count", "trip_count")


def get_top_routes(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` routes by revenue for each period."""
    routes = (
        drop_incomplete(cleaned, ROUTE_COLUMNS)
        .groupBy(*_PERIOD_KEYS, *ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("trip_count"),
            exact_sum("total_amount").alias("total_amount"),
        )
    )
    ranked = top_per_group(
        routes, n, _PERIOD_KEYS, [F.desc("total_amount"), *ROUTE_COLUMNS], "route_rank"
    )
    return decimals_to_doubles(
        ranked.select(
            *_PERIOD_KEYS, "route_rank", *ROUTE_COLUMNS, "trip_count", "total_amount"
        )
    )


def time_of_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cleaned trips by time of day, weekend flag and payment type, with all subtotals."""
    return summarize_periods(clean(read_dataset(spark, data_dir, "trips")))


def speed_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile congestion using speed quartiles of cleaned trips per pickup district, weekday and hour."""
    cleaned = clean(read_dataset(spark, data_dir, "trips"), keep=["pickup_location_id"])
    return compute_speed_profile(cleaned, read_dataset(spark, data_dir, "zones"))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten routes by revenue for each time of day, on weekdays and on weekends."""
    return get_top_routes(
        clean(read_dataset(spark, data_dir, "trips"), keep=ROUTE_COLUMNS)
    )
