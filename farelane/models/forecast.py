"""Forecast daily revenue as the median revenue for each weekday, scaled to the recent level.

Both components are medians, so they are robust to holidays, outages and erroneous meter dates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.models.effects import HOLDOUT_START
from farelane.operators.series import MOVING_AVERAGE_ROWS, daily_total, series_window
from farelane.sources.files import read_dataset
from farelane.workspace import pin

HORIZON_DAYS = 28

# Lookback windows for estimating the weekly seasonality and the level.
SEASONALITY_WINDOW_DAYS = 364
LEVEL_WINDOW_DAYS = 42


def forecast_revenue(
    daily_revenue: DataFrame, start_date: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast revenue for ``days`` days from ``start_date``, using only rows before that date.

    ``baseline_amount`` is the latest moving average, which serves as the benchmark forecast.
    """
    amount = F.col("total_amount").cast("double")
    age_days = F.datediff(F.lit(start_date), "pickup_date")
    weekday = F.weekday("pickup_date")
    history = daily_revenue.filter(age_days > 0).withColumns(
        {
            "recency": F.row_number().over(series_window(age_days)),
            "usual": F.median(F.when(age_days <= SEASONALITY_WINDOW_DAYS, amount)).over(
                Window.partitionBy(weekday)
            ),
        }
    )
    recent_amount = F.when(
        F.col("recency") <= MOVING_AVERAGE_ROWS, F.col("total_amount")
    )
    model = history.agg(
        F.try_divide(F.sum(recent_amount).cast("double"), F.count(recent_amount)).alias(
            "baseline_amount"
        ),
        F.median(
            F.when(age_days <= LEVEL_WINDOW_DAYS, F.try_divide(amount, "usual"))
        ).alias("level"),
        F.array(
            *(F.max(F.when(weekday == day, F.col("usual"))) for day in range(7))
        ).alias("pattern"),
    )
    dates = F.sequence(F.lit(start_date), F.lit(start_date + timedelta(days=days - 1)))
    forecast = F.coalesce(F.col("level") * F.col("pattern")[weekday], "baseline_amount")
    return model.withColumn("pickup_date", F.explode(dates)).select(
        "pickup_date",
        "baseline_amount",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_amount"),
    )


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual revenue, moving-average baseline and forecast for a four-week holdout period."""
    daily_revenue = pin(daily_total(read_dataset(spark, data_dir, "trips")))
    actual = F.zeroifnull("total_amount").cast("double").alias("actual_amount")
    joined = forecast_revenue(daily_revenue, HOLDOUT_START).join(
        daily_revenue, "pickup_date", "left"
    )
    return joined.select("pickup_date", actual, "baseline_amount", "forecast_amount")
