"""Column expressions for the four trip features. Each returns null if a required input is missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.times import hour_of, seconds_between, weekday_of
from farelane.functions.values import ColumnOrName, as_column

# Time-of-day buckets as (name, first hour, last hour), inclusive; all other hours are night.
DAY_PARTS = (("morning", 6, 11), ("afternoon", 12, 16), ("evening", 17, 21))
NIGHT = "night"

# Saturday and Sunday (Monday = 0).
WEEKEND_DAYS = (5, 6)


def duration_minutes(
    start: ColumnOrName = "pickup_datetime", end: ColumnOrName = "dropoff_datetime"
) -> Column:
    """Return the signed wall-clock duration in fractional minutes."""
    return seconds_between(start, end) / 60


def speed_mph(miles: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Return the speed in mph. A zero duration yields signed infinity, or null if the distance is also zero."""
    miles = as_column(miles)
    minutes = as_column(minutes)
    speed = F.when(minutes == 0, miles * math.inf).otherwise(
        F.try_divide(miles, minutes) * 60
    )
    return F.nanvl(speed, F.lit(None))


def time_of_day(timestamp: ColumnOrName = "pickup_datetime") -> Column:
    """Bucket a timestamp into ``morning``, ``afternoon``, ``evening`` or ``night``."""
    hour = hour_of(timestamp)
    cases = [
        F.when(hour.isin(*range(first_hour, last_hour + 1)), name)
        for name, first_hour, last_hour in DAY_PARTS
    ]
    return F.coalesce(*cases, F.when(hour.isNotNull(), NIGHT))


def is_weekend(timestamp: ColumnOrName = "pickup_datetime") -> Column:
    """Return true if the timestamp falls on a Saturday or Sunday."""
    return weekday_of(timestamp).isin(*WEEKEND_DAYS)
