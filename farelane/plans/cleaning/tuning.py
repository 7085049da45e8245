"""Sensitivity analysis for IQR outlier removal.

These jobs compute quartiles of the same trips many times. They aggregate the trips once into counts
per (distance, fare) pair and compute the quartiles from that much smaller frequency table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.money import exact_sum
from farelane.functions.values import double_literal, sum_where
from farelane.operators.columns import explode_records, literal_table
from farelane.operators.joins import join_lookup
from farelane.operators.outliers import (
    Fences,
    fence_limits,
    fit_fences,
    inside_all_fences,
    iqr_fences,
    is_inside,
    value_counts,
)
from farelane.plans.trips import clean_within, drop_incomplete_trips
from farelane.schema import OUTLIER_COLUMNS
from farelane.sources.files import read_dataset
from farelane.sources.tables import replace_table
from farelane.workspace import Workspace, pin

COMPARED_MULTIPLIERS = (1.0, 1.5, 2.0, 3.0)

_PASS_SCHEMA = "round_no int, rows_in long, removed_distance long, removed_fare long, rows_out long"


def compare_multipliers(
    trips: DataFrame, multipliers: Sequence[float] = COMPARED_MULTIPLIERS
) -> DataFrame:
    """Return the outlier count of each pass and the retained trip count and revenue per IQR multiplier."""
    agg_exprs = [F.count("*").alias("count"), exact_sum("total_amount").alias("amount")]
    pair_totals = pin(
        drop_incomplete_trips(trips).groupBy(*OUTLIER_COLUMNS).agg(*agg_exprs)
    )
    (distance_fences,) = fit_fences(pair_totals, ["trip_distance"])
    k = F.col("multiplier")
    q1 = double_literal(distance_fences.q1)
    q3 = double_literal(distance_fences.q3)
    distance_in_range = is_inside("trip_distance", *fence_limits(q1, q3, k))
    fare_in_range = is_inside("fare_amount")
    sweep = pair_totals.withColumn(
        "multiplier", F.explode(F.lit(sorted({float(value) for value in multipliers})))
    )
    fare_fences = iqr_fences(
        sweep.filter(distance_in_range),
        "fare_amount",
        k,
        by=["multiplier"],
        weight="count",
    )
    records = [
        {
            "multiplier": double_literal(value),
            "removed_distance": sum_where((k == value) & ~distance_in_range, "count"),
            "removed_fare": sum_where(
                (k == value) & distance_in_range & ~fare_in_range, "count"
            ),
            "kept_rows": sum_where(
                (k == value) & distance_in_range & fare_in_range, "count"
            ),
            "kept_amount": sum_where(
                (k == value) & distance_in_range & fare_in_range, "amount"
            ).cast("double"),
        }
        for value in multipliers
    ]
    return join_lookup(sweep, fare_fences, ["multiplier"]).select(
        explode_records(records)
    )


def fit_fences_until_stable(trips: DataFrame) -> list[Fences]:
    """Return the fences of alternating distance and fare passes, through the first iteration that removes no rows."""
    remaining_counts = value_counts(drop_incomplete_trips(trips), OUTLIER_COLUMNS)
    fences = []
    while True:
        (distance_fences,) = fit_fences(remaining_counts, ["trip_distance"])
        if fences and distance_fences.row_count == fences[-2].row_count:
            return fences
        (fare_fences,) = fit_fences(
            remaining_counts.filter(distance_fences.inside), ["fare_amount"]
        )
        remaining_counts = remaining_counts.filter(
            inside_all_fences([distance_fences, fare_fences])
        )
        fences += [distance_fences, fare_fences]


def clean_until_stable(
    trips: DataFrame, target_table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Remove outliers until none remain, write the cleaned trips, and return the row counts per iteration."""
    fences = fit_fences_until_stable(trips)
    replace_table(clean_within(trips, fences, keep), target_table)
    row_counts = [pass_fences.row_count for pass_fences in fences] + [
        fences[-1].row_count
    ]
    iteration_stats = [
        (
            iteration,
            rows_in,
            rows_in - after_distance,
            after_distance - rows_out,
            rows_out,
        )
        for iteration, (rows_in, after_distance, rows_out) in enumerate(
            zip(row_counts[::2], row_counts[1::2], row_counts[2::2]), start=1
        )
    ]
    return literal_table(trips.sparkSession, iteration_stats, _PASS_SCHEMA)


def fence_multiplier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip count and revenue retained by cleaning for a range of IQR multipliers."""
    return compare_multipliers(read_dataset(spark, data_dir, "trips"))


def iqr_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the distance and fare IQR filters until no more rows are removed."""
    target_table = Workspace.create(spark, "stable").table("cleaned_trips")
    return clean_until_stable(
        read_dataset(spark, data_dir, "trips"), target_table, keep=["trip_id"]
    )
