"""Filter and aggregate trips by pickup month. Month lists are small enough to collect to the driver."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.money import exact_sum
from farelane.plans.trips import with_pickup_month

Month = date | None


def pickup_months(trips: DataFrame) -> list[Month]:
    """Return the distinct pickup months."""
    return [
        row.pickup_month
        for row in with_pickup_month(trips).select("pickup_month").distinct().collect()
    ]


def filter_by_months(trips: DataFrame, months: Collection[Month]) -> DataFrame:
    """Return trips in the given months, with a ``pickup_month`` column; ``None`` matches null pickup times.

    Uses partition pruning if the table is partitioned by month, and file statistics to skip data otherwise.
    """
    non_null_months = [month for month in months if month is not None]
    if "pickup_month" not in trips.columns:
        pickup = F.col("pickup_datetime")
        lower_bound = F.lit(min(non_null_months, default=None)).cast("timestamp_ntz")
        trips = with_pickup_month(
            trips.filter(pickup.isNull() | (pickup >= lower_bound))
        )
    in_months = F.col("pickup_month").isin(non_null_months)
    return trips.filter(
        in_months | F.col("pickup_month").isNull() if None in months else in_months
    )


def monthly_totals(trips: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``total_amount`` per ``pickup_month``, which must exist in the input."""
    amount = exact_sum("total_amount").cast("double")
    return trips.groupBy("pickup_month").agg(
        F.count("*").alias("row_count"), amount.alias("total_amount")
    )
