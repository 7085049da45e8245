"""Decompose daily revenue into trend, weekly seasonality and outliers, and detect level shifts.

Each step applies a calendar-day window to the daily time series.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from farelane.operators.columns import decimals_to_doubles
from farelane.operators.series import daily_total, series_window
from farelane.sources.files import read_dataset

# Half-width, in days, of the centered window used to estimate the local level.
LEVEL_HALF_WINDOW_DAYS = 14

# Dates with fewer rows than this in their window are treated as spurious meter dates and excluded from analysis.
MIN_NEARBY_DATES = 10

# An outlier's deviation from the local level must exceed both this robust z-score and this relative threshold.
OUTLIER_SCORE_THRESHOLD = 3.5
MIN_OUTLIER_DEVIATION = 0.15

# A level shift requires the means of two adjacent windows of this length to differ by at least
# this many standard errors and this relative change.
SHIFT_WINDOW_DAYS = 42
SHIFT_SCORE_THRESHOLD = 4.0
MIN_SHIFT = 0.1

# Converts median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def decompose_revenue(daily_df: DataFrame) -> DataFrame:
    """Decompose daily revenue into ``trend`` + ``weekly_effect`` + ``remainder``, ordered by date.

    ``day_kind`` is ``ordinary``, ``one_off`` (outlier) or ``stray`` (isolated date with null components).
    ``level_shift`` is the relative change on the first date of a new level, and null otherwise.
    """
    days = decimals_to_doubles(
        daily_df.select(
            "pickup_date", "total_amount", F.unix_date("pickup_date").alias("day")
        )
    )
    has_enough_dates = (
        F.count("*").over(_day_window(-LEVEL_HALF_WINDOW_DAYS, LEVEL_HALF_WINDOW_DAYS))
        >= MIN_NEARBY_DATES
    )
    days = days.withColumn("amount", F.when(has_enough_dates, F.col("total_amount")))
    days = (
        days.transform(_with_weekday_factor)
        .transform(_with_deseasonalized_amount)
        .transform(_with_level_shift)
    )
    days = days.withColumn("era", F.count("level_shift").over(series_window("day")))
    level = F.coalesce(
        F.avg("steady").over(
            _day_window(-LEVEL_HALF_WINDOW_DAYS, LEVEL_HALF_WINDOW_DAYS, "era")
        ),
        "local_level",
        "amount",
    )
    amount = F.col("amount")
    trend = F.col("trend")
    factor = F.col("factor")
    day_kind = (
        F.when(amount.isNull(), "stray")
        .when(F.col("is_one_off"), "one_off")
        .otherwise("ordinary")
    )
    components_df = days.withColumn("trend", F.when(amount.isNotNull(), level)).select(
        "pickup_date",
        "total_amount",
        "trend",
        (trend * (factor - 1)).alias("weekly_effect"),
        (amount - trend * factor).alias("remainder"),
        day_kind.alias("day_kind"),
        "level_shift",
    )
    return components_df.orderBy("pickup_date")


def revenue_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily revenue and flag dates with a persistent level shift."""
    return decompose_revenue(daily_total(read_dataset(spark, data_dir, "trips")))


def _with_weekday_factor(days: DataFrame) -> DataFrame:
    """Add ``factor``: each weekday's median ratio of revenue to its centered 7-day rolling mean."""
    ratios_df = days.withColumn(
        "ratio", F.try_divide("amount", F.avg("amount").over(_day_window(-3, 3)))
    )
    median_ratio = F.median("ratio").over(Window.partitionBy(F.weekday("pickup_date")))
    return ratios_df.withColumn("factor", F.coalesce(median_ratio, F.lit(1.0)))


def _with_deseasonalized_amount(days: DataFrame) -> DataFrame:
    """Add ``steady`` (deseasonalized revenue, null for outliers) and ``noise`` (scaled relative MAD)."""
    deviation = F.col("deviation")
    return (
        days.withColumn("adjusted", F.try_divide("amount", "factor"))
        .withColumn(
            "local_level",
            F.percentile("adjusted", 0.5).over(
                _day_window(-LEVEL_HALF_WINDOW_DAYS, LEVEL_HALF_WINDOW_DAYS)
            ),
        )
        .withColumn("deviation", F.abs(F.try_divide("adjusted", "local_level") - 1))
        .withColumn(
            "noise", F.median(deviation).over(Window.partitionBy()) * _MAD_SCALE_FACTOR
        )
        .withColumn(
            "is_one_off",
            (deviation > F.col("noise") * OUTLIER_SCORE_THRESHOLD)
            & (deviation > MIN_OUTLIER_DEVIATION),
        )
        .withColumn("steady", F.when(~F.col("is_one_off"), F.col("adjusted")))
    )


def _with_level_shift(days: DataFrame) -> DataFrame:
    """Add ``level_shift`` where the step change is a local maximum in magnitude, significant and persistent."""
    mean_before = _rolling_mean(-SHIFT_WINDOW_DAYS, -1)
    mean_after = _rolling_mean(0, SHIFT_WINDOW_DAYS - 1)
    # A temporary shift produces a step change at each end, but no difference between the outer windows.
    outer_mean_before = _rolling_mean(-2 * SHIFT_WINDOW_DAYS, -SHIFT_WINDOW_DAYS - 1)
    outer_mean_after = _rolling_mean(SHIFT_WINDOW_DAYS, 2 * SHIFT_WINDOW_DAYS - 1)
    step_changes_df = days.withColumns(
        {
            "step": F.when(
                F.col("steady").isNotNull(), F.try_divide(mean_after, mean_before) - 1
            ),
            "gap": F.when(F.col("steady").isNotNull(), F.abs(mean_after - mean_before)),
            "long_step": F.try_divide(
                F.coalesce(outer_mean_after, mean_after),
                F.coalesce(outer_mean_before, mean_before),
            )
            - 1,
        }
    )
    step = F.col("step")
    is_local_max = F.col("gap") == F.max("gap").over(
        _day_window(1 - SHIFT_WINDOW_DAYS, SHIFT_WINDOW_DAYS - 1)
    )
    is_significant = F.abs(step) >= F.greatest(
        F.col("noise") * SHIFT_SCORE_THRESHOLD * (2 / SHIFT_WINDOW_DAYS) ** 0.5,
        F.lit(MIN_SHIFT),
    )
    is_persistent = F.try_divide("long_step", step) > 0.5
    return step_changes_df.withColumn(
        "level_shift", F.when(is_local_max & is_significant & is_persistent, step)
    )


def _rolling_mean(start_offset: int, end_offset: int) -> Column:
    """Return the mean of ``steady`` over a range of day offsets, or null if fewer than half the days have a value."""
    window = _day_window(start_offset, end_offset)
    return F.when(
        F.count("steady").over(window) * 2 > end_offset - start_offset,
        F.avg("steady").over(window),
    )


def _day_window(start_offset: int, end_offset: int, *partition_cols: str) -> WindowSpec:
    return series_window("day", partition_cols).rangeBetween(start_offset, end_offset)
