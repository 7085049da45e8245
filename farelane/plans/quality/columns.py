"""Monthly profiling of the trip columns, to assess data quality before cleaning."""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType

from farelane.functions.values import double_literal, nan_to_null, sum_where
from farelane.operators.columns import union_all
from farelane.plans.trips import with_pickup_month
from farelane.schema import TRIP_COLUMNS
from farelane.sources.files import read_dataset

# Codes and flat charges. They have few distinct combinations, so pre-aggregating greatly reduces the row count.
LOW_CARDINALITY_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "rate_code_id",
    "store_and_fwd_flag",
    "payment_type",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def profile_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    low_cardinality: Collection[str] = (),
) -> DataFrame:
    """Return row, missing and exact distinct counts per group and column, plus min and max for numeric columns.

    Columns are batched by type, unpivoted and counted per value; each batch scans only its own columns.
    ``low_cardinality`` lists the columns to pre-aggregate and affects performance only.
    """
    batches = defaultdict(list)
    for name in columns:
        data_type = df.schema[name].dataType
        batches[
            DoubleType() if isinstance(data_type, NumericType) else data_type,
            name in low_cardinality,
        ].append(name)
    profiles = []
    for (data_type, is_low_cardinality), names in batches.items():
        weighted = (
            df.groupBy(*by, *names).count()
            if is_low_cardinality
            else df.withColumn("count", F.lit(1))
        )
        profiles.append(_profile_columns_of_type(weighted, names, data_type, by))
    return union_all(profiles)


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every trip column by pickup month: missing values, distinct values and range."""
    trips = with_pickup_month(read_dataset(spark, data_dir, "trips"))
    return profile_values(
        trips, TRIP_COLUMNS, ["pickup_month"], LOW_CARDINALITY_COLUMNS
    )


def _profile_columns_of_type(
    weighted: DataFrame, names: list[str], data_type: DataType, by: Sequence[str]
) -> DataFrame:
    """Profile columns that can be cast to ``data_type``, weighting each row by its ``count``."""
    values = F.array(*(nan_to_null(weighted, name).cast(data_type) for name in names))
    unpivoted = weighted.select(
        *by, "count", F.posexplode(values).alias("position", "value")
    )
    value_counts = unpivoted.groupBy(*by, "position", "value").agg(
        F.sum("count").alias("count")
    )
    numeric_value = (
        F.col("value") if data_type == DoubleType() else double_literal(None)
    )
    profiles = value_counts.groupBy(*by, "position").agg(
        F.lit(names)[F.col("position")].alias("column_name"),
        F.sum("count").alias("row_count"),
        sum_where(F.col("value").isNull(), "count").alias("missing_rows"),
        F.count("value").alias("distinct_values"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    return profiles.drop("position")
