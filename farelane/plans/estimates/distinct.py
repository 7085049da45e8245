"""Approximate distinct trip counts, used as a cheap check for duplicate file deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.values import row_hash
from farelane.operators.columns import nans_to_nulls, with_columns_evaluated_once
from farelane.operators.outliers import is_complete
from farelane.plans.trips import standardize_column_names, with_pickup_month
from farelane.schema import ROUTE_COLUMNS, TRIP_COLUMNS
from farelane.sources.files import read_dataset

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
REGISTER_BITS = 14


def estimate_distinct(trips: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct trip and route counts per pickup month."""
    hash_exprs = {
        "distinct_trips": row_hash(TRIP_COLUMNS),
        "distinct_routes": F.when(
            is_complete(trips, ROUTE_COLUMNS), F.xxhash64(*ROUTE_COLUMNS)
        ),
    }
    hashed_trips = with_columns_evaluated_once(
        with_pickup_month(nans_to_nulls(trips)), hash_exprs
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(name, REGISTER_BITS)).alias(name)
        for name in hash_exprs
    ]
    return hashed_trips.groupBy("pickup_month").agg(
        F.count("*").alias("row_count"), *estimates
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trip and route counts per month in the delivered files."""
    return estimate_distinct(
        standardize_column_names(read_dataset(spark, data_dir, "raw_trips"))
    )
