"""Trip cleaning with IQR fences computed per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.values import all_of, sum_where
from farelane.operators.joins import join_lookup
from farelane.operators.outliers import (
    fit_fences,
    fit_group_fences,
    inside_all_fences,
    is_inside,
    fence_column_names,
    value_counts,
)
from farelane.plans.trips import (
    clean,
    drop_incomplete_trips,
    typed_trips,
    with_pickup_month,
)
from farelane.schema import OUTLIER_COLUMNS
from farelane.sources.files import read_dataset


def compare_group_fences(trips_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's fences and the number of trips kept by group fences, global fences or both.

    Groups with no complete trips are omitted. All fences and counts are computed from a single scan.
    """
    counts_df = value_counts(
        drop_incomplete_trips(trips_df, by), [*by, *OUTLIER_COLUMNS]
    )
    passes_global = inside_all_fences(fit_fences(counts_df, OUTLIER_COLUMNS))
    passes_group = F.coalesce(
        all_of(is_inside(name, *fence_column_names(name)) for name in OUTLIER_COLUMNS),
        F.lit(False),
    )
    fences_df = fit_group_fences(counts_df, OUTLIER_COLUMNS, by)
    return (
        join_lookup(counts_df, fences_df, by)
        .groupBy(*fences_df.columns)
        .agg(
            F.sum("count").alias("complete_rows"),
            sum_where(passes_group & passes_global, "count").alias("kept_both"),
            sum_where(passes_group & ~passes_global, "count").alias("kept_group_only"),
            sum_where(~passes_group & passes_global, "count").alias("kept_whole_only"),
        )
    )


def monthly_fence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's fences with the global fences to detect drift."""
    return compare_group_fences(
        with_pickup_month(read_dataset(spark, data_dir, "trips")), ["pickup_month"]
    )


def clean_trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each pickup zone independently, so that long airport trips are compared with similar trips."""
    return clean(
        read_dataset(spark, data_dir, "trips"),
        by=["pickup_location_id"],
        keep=["trip_id"],
    )


def union_cleaned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each source file independently and return the union of the results without deduplicating."""
    return clean(
        typed_trips(read_dataset(spark, data_dir, "raw_trips"), keep=["file_id"]),
        by=["file_id"],
    )
