"""Validation rules for implausible trips that null and outlier filtering does not catch."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.times import seconds_between
from farelane.operators.columns import nans_to_nulls
from farelane.plans.trips import with_zone
from farelane.schema import ROUTE_COLUMNS, TIME_COLUMNS
from farelane.sources.files import read_dataset

# The amounts that add up to a trip's total.
BILL_ITEMS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
BILL_TOLERANCE = 0.005
MAX_SPEED_MPH = 100
MAX_TRIP_HOURS = 24

_SECONDS_PER_HOUR = 3600


def count_violations(
    trips: DataFrame, zones: DataFrame, by: str = "vendor_id"
) -> DataFrame:
    """Count violations per group and rule. A trip missing a value that a rule needs does not violate it."""
    enriched = nans_to_nulls(trips).withColumn(
        "seconds", seconds_between(*TIME_COLUMNS)
    )
    for location in ROUTE_COLUMNS:
        flag_column = f"listed_{location}"
        enriched = with_zone(
            enriched, zones.withColumn(flag_column, F.lit(True)), flag_column, location
        )
    rules = _rules()
    counts = [
        F.count_if(is_violation).alias(name) for name, is_violation in rules.items()
    ]
    totals = enriched.groupBy(by).agg(F.count("*").alias("trip_count"), *counts)
    violations = totals.unpivot(
        [by, "trip_count"], list(rules), "rule_name", "violations"
    )
    return violations.select(by, "rule_name", "trip_count", "violations")


def trip_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible trips per meter vendor and rule."""
    return count_violations(
        read_dataset(spark, data_dir, "trips"), read_dataset(spark, data_dir, "zones")
    )


def _rules() -> dict[str, Column]:
    seconds = F.col("seconds")
    distance = F.col("trip_distance")
    expected_total = reduce(operator.add, (F.zeroifnull(name) for name in BILL_ITEMS))
    unknown_zones = [
        F.col(location).isNotNull() & F.col(f"listed_{location}").isNull()
        for location in ROUTE_COLUMNS
    ]
    return {
        "nonpositive_duration": seconds <= 0,
        "over_24_hours": seconds > MAX_TRIP_HOURS * _SECONDS_PER_HOUR,
        "nonpositive_distance": distance <= 0,
        "over_100_mph": (seconds > 0)
        & (distance * _SECONDS_PER_HOUR > seconds * MAX_SPEED_MPH),
        "negative_fare": F.col("fare_amount") < 0,
        "total_mismatch": F.abs(F.col("total_amount") - expected_total)
        > BILL_TOLERANCE,
        "unknown_zone": reduce(operator.or_, unknown_zones),
    }
