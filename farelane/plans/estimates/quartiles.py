"""Approximate quartiles from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.features import duration_minutes
from farelane.functions.times import date_of, month_of
from farelane.functions.values import double_literal, finite_or_null
from farelane.operators.columns import explode_records
from farelane.operators.outliers import drop_incomplete, estimate_fences
from farelane.operators.quantiles import QUARTILES
from farelane.plans.trips import clean_within, drop_incomplete_trips, with_features
from farelane.schema import OUTLIER_COLUMNS, TIME_COLUMNS
from farelane.sources.files import read_dataset
from farelane.sources.tables import read_table, replace_table
from farelane.workspace import Workspace

MEASURES = ("trip_distance", "fare_amount", "trip_duration", "speed")

# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_ERROR = 0.001

# Size parameter (k) of each daily KLL sketch: about 25 kB, for a rank error of about 0.3%.
SKETCH_SIZE = 1024


def estimate_quartiles(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Compute the exact count and approximate quartiles of finite values per group and measure in one pass.

    Group and measure combinations with no finite values are omitted.
    """
    agg_exprs = [
        F.struct(
            F.count(name).alias("value_count"),
            F.percentile_approx(
                name, list(QUARTILES.values()), round(1 / rank_error)
            ).alias("found"),
        ).alias(name)
        for name in measures
    ]
    finite_values = df.select(
        *by, *(finite_or_null(name).alias(name) for name in measures)
    )
    summaries = (
        finite_values.groupBy(*by)
        .agg(*agg_exprs)
        .unpivot(list(by), list(measures), "measure", "summary")
    )
    estimates = [
        F.col("summary.found")[index].alias(name)
        for index, name in enumerate(QUARTILES)
    ]
    return summaries.select(*by, "measure", "summary.value_count", *estimates).filter(
        "value_count > 0"
    )


def clean_with_estimates(
    trips: DataFrame,
    target_table: str,
    keep: Sequence[str] = (),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Write the trips within approximate IQR fences, and return each pass's quartiles and exact row counts."""
    fences = estimate_fences(drop_incomplete_trips(trips), OUTLIER_COLUMNS, rank_error)
    replace_table(clean_within(trips, fences, keep), target_table)
    row_counts = [
        *(F.lit(pass_fences.row_count).cast("long") for pass_fences in fences),
        F.count("*"),
    ]
    records = [
        {
            "column_name": F.lit(pass_fences.column),
            "complete_rows": row_counts[0],
            "q1": double_literal(pass_fences.q1),
            "q3": double_literal(pass_fences.q3),
            "rows_in": row_counts[index],
            "rows_out": row_counts[index + 1],
        }
        for index, pass_fences in enumerate(fences)
    ]
    return read_table(trips.sparkSession, target_table).select(explode_records(records))


def daily_duration_sketches(trips: DataFrame) -> DataFrame:
    """Return the trip count and a KLL sketch of durations per pickup date, for trips with both timestamps."""
    trips_by_date = drop_incomplete(trips, TIME_COLUMNS).groupBy(
        date_of("pickup_datetime").alias("pickup_date")
    )
    sketch = F.kll_sketch_agg_double(duration_minutes(), SKETCH_SIZE)
    return trips_by_date.agg(F.count("*").alias("trip_count"), sketch.alias("sketch"))


def monthly_duration_quartiles(daily_sketches: DataFrame) -> DataFrame:
    """Merge the sketches from :func:`daily_duration_sketches` and estimate quartiles per month."""
    monthly_sketches = daily_sketches.groupBy(
        month_of("pickup_date").alias("pickup_month")
    ).agg(
        F.countDistinct("pickup_date").cast("int").alias("day_count"),
        F.sum("trip_count").alias("trip_count"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
        for name, p in QUARTILES.items()
    }
    return monthly_sketches.withColumns(estimates).drop("sketch")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of distance, fare, duration and speed per pickup zone."""
    return estimate_quartiles(
        with_features(read_dataset(spark, data_dir, "trips")),
        MEASURES,
        ["pickup_location_id"],
    )


def approx_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trips with approximate quartiles and report the quartiles used."""
    target_table = Workspace.create(spark, "estimated").table("cleaned_trips")
    return clean_with_estimates(
        read_dataset(spark, data_dir, "trips"), target_table, keep=["trip_id"]
    )


def approx_monthly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily trip duration sketches and estimate monthly quartiles from the stored sketches alone."""
    table = Workspace.create(spark, "sketches").table("daily_durations")
    replace_table(
        daily_duration_sketches(read_dataset(spark, data_dir, "trips")), table
    )
    return monthly_duration_quartiles(read_table(spark, table))
