"""Revenue by month, district and payment type, with subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.money import exact_sum
from farelane.plans.trips import with_pickup_month, with_zone
from farelane.sources.files import read_dataset

_ROLLUP_COLUMNS = ("pickup_month", "district", "payment_type")
_AMOUNT_COLUMNS = ("total_amount", "fare_amount", "tip_amount")


def district_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trip counts, revenue, fares and tips, with ``depth`` from 0 (grand total) to 3 (finest grain).

    Trips are pre-aggregated by zone to reduce the input to the zone lookup join and the rollup.
    """
    zone_totals = (
        with_pickup_month(trips.filter("pickup_datetime IS NOT NULL"))
        .groupBy("pickup_month", "pickup_location_id", "payment_type")
        .agg(
            F.count("*").alias("trip_count"),
            *(exact_sum(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
    )
    depth = len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())
    totals = (
        with_zone(zone_totals, zones, "district")
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            depth.alias("depth"),
            F.sum("trip_count").alias("trip_count"),
            *(F.sum(name).cast("double").alias(name) for name in _AMOUNT_COLUMNS),
        )
    )
    return totals.select("depth", *_ROLLUP_COLUMNS, "trip_count", *_AMOUNT_COLUMNS)


def district_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, fares and tips by month, pickup district and payment type, with subtotals."""
    return district_rollup(
        read_dataset(spark, data_dir, "trips"), read_dataset(spark, data_dir, "zones")
    )
