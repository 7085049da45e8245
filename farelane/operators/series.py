"""Time series operators: daily totals, moving averages, lag and lead values, peaks and troughs.

The windows here run over series that are already aggregated to one row per day or hour, so the
length of a series is bounded by the date range and not by the number of trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelane.functions.money import format_dollars, exact_sum
from farelane.functions.times import date_of
from farelane.functions.values import ColumnOrName, as_column, nan_to_null

# Window size, in rows, for the moving average of daily revenue.
MOVING_AVERAGE_ROWS = 7

# Chart label offsets from an extremum: days to the right, and dollars above or below.
LABEL_SHIFT_DAYS = 7
LABEL_SHIFT_AMOUNT = 100


def series_window(order: ColumnOrName, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by series and ordered by time."""
    return Window.partitionBy(*by).orderBy(order)


def daily_total(
    df: DataFrame,
    timestamp: str = "pickup_datetime",
    value: str = "total_amount",
    by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return ``trip_count`` and the exact sum of ``value`` per group and ``pickup_date`` present in the data."""
    grouped = df.filter(as_column(timestamp).isNotNull()).groupBy(
        *by, date_of(timestamp).alias("pickup_date")
    )
    return grouped.agg(F.count("*").alias("trip_count"), exact_sum(value).alias(value))


def fill_calendar(
    daily_df: DataFrame, date: str = "pickup_date", by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-filled row for every missing date between a series' first and last date."""
    last_day = F.coalesce(
        F.date_sub(F.lead(date).over(series_window(date, by)), 1), date
    )
    calendar_df = daily_df.withColumn("_last_day", last_day).withColumn(
        "_day", F.explode(F.sequence(date, "_last_day"))
    )
    metric_columns = [name for name in daily_df.columns if name not in (*by, date)]
    filled_columns = [
        F.when(F.col("_day") == F.col(date), F.col(name)).otherwise(0).alias(name)
        for name in metric_columns
    ]
    return calendar_df.select(*by, F.col("_day").alias(date), *filled_columns)


def moving_average(
    df: DataFrame,
    value: str,
    order: str,
    window: int = MOVING_AVERAGE_ROWS,
    min_periods: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``moving_avg`` over the trailing ``window`` rows; null if there are fewer than ``min_periods`` values."""
    if not 1 <= min_periods <= window:
        raise ValueError("min_periods lies between 1 and the window")
    frame = series_window(order, by).rowsBetween(1 - window, 0)
    value_or_null = nan_to_null(df, value)
    count = F.count(value_or_null).over(frame)
    return df.withColumn(
        "moving_avg",
        F.when(
            count >= min_periods,
            F.sum(value_or_null).over(frame).cast("double") / count,
        ),
    )


def with_neighbours(
    df: DataFrame, value: str, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous_amount`` (lag) and ``next_amount`` (lead); null at the series boundaries."""
    window = series_window(order, by)
    value_or_null = nan_to_null(df, value)
    return df.withColumns(
        {
            "previous_amount": F.lag(value_or_null).over(window),
            "next_amount": F.lead(value_or_null).over(window),
        }
    )


def with_extrema(
    df: DataFrame, value: str, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the lag and lead values, ``is_peak`` and ``is_trough``. Endpoints and plateaus are not flagged."""
    current = nan_to_null(df, value)
    previous = F.col("previous_amount")
    following = F.col("next_amount")
    return with_neighbours(df, value, order, by).withColumns(
        {
            "is_peak": F.coalesce(
                (current > previous) & (current > following), F.lit(False)
            ),
            "is_trough": F.coalesce(
                (current < previous) & (current < following), F.lit(False)
            ),
        }
    )


def filter_peaks(
    df: DataFrame, value: str, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows that are strictly above both neighbours."""
    return with_extrema(df, value, order, by).filter("is_peak").select(*df.columns)


def filter_troughs(
    df: DataFrame, value: str, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows that are strictly below both neighbours."""
    return with_extrema(df, value, order, by).filter("is_trough").select(*df.columns)


def extremum_kind() -> Column:
    """Return ``peak``, ``trough`` or null based on the flags from :func:`with_extrema`."""
    return F.when(F.col("is_peak"), "peak").when(F.col("is_trough"), "trough")


def extremum_label(kind: ColumnOrName, value: ColumnOrName) -> Column:
    """A label like ``Peak: $1234.50`` for a ``kind`` of :func:`extremum_kind`; null without a kind."""
    # Avoid initcap: its first call in each JVM spends seconds initializing Unicode tables.
    prefix = F.when(as_column(kind) == "peak", "Peak: ").when(
        as_column(kind) == "trough", "Trough: "
    )
    return F.concat(prefix, format_dollars(value))


def annotate_extrema(
    df: DataFrame, value: str = "total_amount", date: str = "pickup_date"
) -> DataFrame:
    """Add ``label``, ``label_date`` and ``label_value`` to the output of :func:`with_extrema`."""
    offset = F.when(F.col("is_peak"), LABEL_SHIFT_AMOUNT).when(
        F.col("is_trough"), -LABEL_SHIFT_AMOUNT
    )
    return df.withColumns(
        {
            "label": extremum_label(extremum_kind(), value),
            "label_date": F.when(
                offset.isNotNull(), F.date_add(date, LABEL_SHIFT_DAYS)
            ),
            "label_value": as_column(value) + offset,
        }
    )
