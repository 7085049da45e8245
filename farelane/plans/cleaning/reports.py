"""Reports on the rows kept and dropped when cleaning with global fences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.money import exact_sum
from farelane.functions.values import double_literal, is_missing, sum_where
from farelane.operators.columns import explode_records, decimals_to_doubles
from farelane.operators.outliers import (
    MISSING,
    first_failed_check,
    fit_fences,
    inside_all_fences,
    value_counts,
    with_drop_rule,
)
from farelane.operators.profile import profile
from farelane.operators.ranking import preview
from farelane.plans.trips import (
    clean,
    drop_incomplete_trips,
    compute_trip_fences,
    with_pickup_month,
    with_zone,
)
from farelane.schema import CLEANING_COLUMNS, OUTLIER_COLUMNS
from farelane.sources.files import read_dataset
from farelane.sources.tables import read_table, replace_table
from farelane.workspace import Workspace


def describe_fences(trips_df: DataFrame) -> DataFrame:
    """Return one row per pass with its quartiles, fences, and low and high outlier counts, using a single scan."""
    counts_df = value_counts(drop_incomplete_trips(trips_df), OUTLIER_COLUMNS)
    fences = fit_fences(counts_df, OUTLIER_COLUMNS)
    records = []
    for index, fence in enumerate(fences):
        q1 = double_literal(fence.q1)
        q3 = double_literal(fence.q3)
        lower, upper = map(double_literal, fence.limits)
        is_outlier = inside_all_fences(fences[:index]) & ~fence.inside
        records.append(
            {
                "column_name": F.lit(fence.column),
                "row_count": F.lit(fence.row_count).cast("long"),
                "q1": q1,
                "q3": q3,
                "iqr": q3 - q1,
                "lower_fence": lower,
                "upper_fence": upper,
                "below": sum_where(is_outlier & fence.below, "count"),
                "above": sum_where(is_outlier & ~fence.below, "count"),
            }
        )
    return counts_df.select(explode_records(records))


def dropped_trips(trips_df: DataFrame) -> DataFrame:
    """Return the trips dropped by cleaning, with all columns plus ``reason``, ``column_name`` and ``outlier_value``."""
    fences = compute_trip_fences(trips_df)
    dropped_by = F.col("dropped_by")
    first_missing = first_failed_check(
        {name: ~is_missing(trips_df, name) for name in CLEANING_COLUMNS}
    )
    is_too_low = F.coalesce(
        *(F.when(dropped_by == fence.column, fence.below) for fence in fences)
    )
    reason_columns = {
        "reason": F.when(dropped_by == MISSING, MISSING)
        .when(is_too_low, "too_low")
        .otherwise("too_high"),
        "column_name": F.coalesce(first_missing, dropped_by),
        "outlier_value": F.coalesce(
            *(
                F.when(dropped_by == fence.column, F.col(fence.column))
                for fence in fences
            )
        ),
    }
    dropped_df = with_drop_rule(trips_df, CLEANING_COLUMNS, fences).filter(
        dropped_by.isNotNull()
    )
    return dropped_df.withColumns(reason_columns).drop("dropped_by")


def cleaning_losses(trips_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the trip counts and revenue removed per group when cleaning with global fences."""
    dropped_by = F.col("dropped_by")
    return (
        with_drop_rule(trips_df, CLEANING_COLUMNS, compute_trip_fences(trips_df))
        .groupBy(*by)
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(dropped_by == MISSING).alias("removed_missing"),
            F.count_if(dropped_by != MISSING).alias("removed_outliers"),
            F.try_divide(F.count(dropped_by), F.count("*")).alias("removed_share"),
            exact_sum(F.when(dropped_by.isNotNull(), F.col("total_amount")))
            .cast("double")
            .alias("removed_amount"),
        )
    )


def revenue_by_rule(trips_df: DataFrame) -> DataFrame:
    """Break down billed revenue per pickup month into the exact amounts removed by each rule and retained."""
    dropped_by = F.col("dropped_by")
    flagged_df = with_pickup_month(
        with_drop_rule(trips_df, CLEANING_COLUMNS, compute_trip_fences(trips_df))
    )
    rule_totals_df = flagged_df.groupBy("pickup_month", dropped_by).agg(
        exact_sum("total_amount").alias("amount")
    )
    monthly_df = rule_totals_df.groupBy("pickup_month").agg(
        F.sum("amount").alias("billed_amount"),
        sum_where(dropped_by == MISSING, "amount").alias("incomplete_amount"),
        sum_where(dropped_by == "trip_distance", "amount").alias(
            "distance_outlier_amount"
        ),
        sum_where(dropped_by == "fare_amount", "amount").alias("fare_outlier_amount"),
        sum_where(dropped_by.isNull(), "amount").alias("cleaned_amount"),
    )
    return decimals_to_doubles(monthly_df)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact quartiles and fences that cleaning applies to distance and then to fare."""
    return describe_fences(read_dataset(spark, data_dir, "trips"))


def cleaned_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, column types, and null and infinity counts of the cleaned trips."""
    return profile(clean(read_dataset(spark, data_dir, "trips")))


def preview_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned trips in load order without writing anything."""
    return preview(
        clean(read_dataset(spark, data_dir, "trips"), keep=["trip_id"]),
        order=["trip_id"],
    )


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dropped trips to a quarantine table and return the first failed rule for each."""
    quarantine_table = Workspace.create(spark, "rejects").table("quarantine")
    replace_table(
        dropped_trips(read_dataset(spark, data_dir, "trips")), quarantine_table
    )
    return read_table(
        spark, quarantine_table, ["trip_id", "reason", "column_name", "outlier_value"]
    )


def cleaning_loss_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip counts and revenue removed per pickup zone when cleaning with global fences."""
    losses_df = cleaning_losses(
        read_dataset(spark, data_dir, "trips"), ["pickup_location_id"]
    )
    enriched_df = with_zone(
        losses_df, read_dataset(spark, data_dir, "zones"), "zone_name"
    )
    return enriched_df.select("pickup_location_id", "zone_name", *losses_df.columns[1:])


def cleaning_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's billed revenue with its cleaned revenue, rule by rule."""
    return revenue_by_rule(read_dataset(spark, data_dir, "trips"))
