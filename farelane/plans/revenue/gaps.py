"""Detect dates missing from the revenue trend because no trips were received for them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.operators.series import daily_total, fill_calendar
from farelane.sources.files import read_dataset

COMPARED_WEEKS = 4


def find_outage_dates(trips: DataFrame, weeks: int = COMPARED_WEEKS) -> DataFrame:
    """Return dates with no trips whose weekday has trips in at least half of the surrounding weeks.

    The window spans ``weeks`` weeks on either side. The threshold excludes the empty years around outlier
    meter dates. ``expected_amount`` is the mean revenue of the window's days with trips (``compared_days``).
    """
    weekday_window = (
        Window.partitionBy(F.weekday("pickup_date"))
        .orderBy("pickup_date")
        .rowsBetween(-weeks, weeks)
    )
    daily_stats = fill_calendar(daily_total(trips)).withColumns(
        {
            "compared_days": F.count_if(F.col("trip_count") > 0).over(weekday_window),
            "compared_amount": F.sum("total_amount")
            .over(weekday_window)
            .cast("double"),
        }
    )
    outages = daily_stats.filter(
        (F.col("trip_count") == 0) & (F.col("compared_days") >= weeks)
    )
    return outages.selectExpr(
        "pickup_date",
        "compared_days",
        "compared_amount / compared_days AS expected_amount",
    )


def missing_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that unexpectedly have no trips and estimate their missing revenue."""
    return find_outage_dates(read_dataset(spark, data_dir, "trips"))
