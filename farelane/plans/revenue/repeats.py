"""The revenue trend after deduplicating trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.columns import decimals_to_doubles, nans_to_nulls
from farelane.operators.series import daily_total, with_extrema
from farelane.plans.revenue.trend import TREND_COLUMNS, with_trend
from farelane.schema import TRIP_COLUMNS
from farelane.sources.files import read_dataset


def deduplicated_trend(trips: DataFrame) -> DataFrame:
    """Return the deduplicated trend, with daily duplicate totals in ``repeated_trips`` and ``repeated_amount``.

    ``was_peak`` and ``was_trough`` describe the trend before deduplication, so they show which extrema
    were introduced or masked by duplicate loads.
    """
    original = with_extrema(
        daily_total(trips), "total_amount", "pickup_date"
    ).selectExpr(
        "pickup_date",
        "trip_count AS loaded_trips",
        "total_amount AS loaded_amount",
        "is_peak AS was_peak",
        "is_trough AS was_trough",
    )
    deduplicated = daily_total(nans_to_nulls(trips.select(*TRIP_COLUMNS)).distinct())
    comparison = with_trend(deduplicated.join(original, "pickup_date")).select(
        *TREND_COLUMNS,
        (F.col("loaded_trips") - F.col("trip_count")).alias("repeated_trips"),
        (F.col("loaded_amount") - F.col("total_amount")).alias("repeated_amount"),
        "was_peak",
        "was_trough",
    )
    return decimals_to_doubles(comparison)


def deduplicated_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deduplicated revenue trend, with each day's duplicate trip count and revenue."""
    return deduplicated_trend(read_dataset(spark, data_dir, "trips"))
