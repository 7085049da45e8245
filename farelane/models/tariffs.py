"""Estimate each tariff's rates from observed fares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.series import series_window
from farelane.plans.trips import prepare_training_trips, with_pickup_month
from farelane.sources.files import read_dataset

MIN_TARIFF_TRIPS = 30

# The reference trip used to compute a tariff's fare index.
INDEX_MILES = 2
INDEX_MINUTES = 12

# Distance and duration are treated as collinear if 1 - R^2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(
    trips: DataFrame, min_trips: int = MIN_TARIFF_TRIPS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit fare = ``base_fare`` + ``per_mile`` * miles + ``per_minute`` * minutes by least squares per rate code.

    Means and covariances for all rate codes are computed in one pass, and each fit is solved with Cramer's rule.
    Codes with too few trips or no unique solution are excluded. ``group_cols`` splits each code into groups
    that are fitted independently.
    """
    moments = (
        trips.filter("rate_code_id IS NOT NULL")
        .selectExpr(
            "rate_code_id",
            *group_cols,
            "trip_distance AS d",
            "trip_duration AS t",
            "fare_amount AS f",
        )
        .groupBy("rate_code_id", *group_cols)
        .agg(
            F.count("*").alias("trip_count"),
            *(F.avg(name).alias(f"mean_{name}") for name in ("d", "t", "f")),
            *(
                F.covar_pop(*pair).alias(f"cov_{pair}")
                for pair in ("dd", "dt", "tt", "df", "tf", "ff")
            ),
        )
        .withColumn("determinant", F.expr("cov_dd * cov_tt - cov_dt * cov_dt"))
    )
    is_solvable = (
        F.col("determinant")
        > F.col("cov_dd") * F.col("cov_tt") * _COLLINEARITY_TOLERANCE
    )
    slopes = moments.filter(
        is_solvable & (F.col("trip_count") >= min_trips)
    ).selectExpr(
        "*",
        "(cov_df * cov_tt - cov_tf * cov_dt) / determinant AS per_mile",
        "(cov_tf * cov_dd - cov_df * cov_dt) / determinant AS per_minute",
    )
    return slopes.selectExpr(
        "rate_code_id",
        *group_cols,
        "trip_count",
        "mean_f - per_mile * mean_d - per_minute * mean_t AS base_fare",
        "per_mile",
        "per_minute",
        "sqrt(greatest(cov_ff - per_mile * cov_df - per_minute * cov_tf, 0)) AS rmse",
    )


def tariffs_by_month(trips: DataFrame, min_trips: int = MIN_TARIFF_TRIPS) -> DataFrame:
    """Fit each tariff by month and add ``index_fare``, the fare for a two-mile, twelve-minute reference trip.

    ``index_change`` is the relative change since the tariff's previous fitted month. Unlike the mean fare,
    it is unaffected by changes in trip length.
    """
    monthly_tariffs = fit_tariffs(with_pickup_month(trips), min_trips, ["pickup_month"])
    index_fare = (
        F.col("base_fare")
        + F.col("per_mile") * INDEX_MILES
        + F.col("per_minute") * INDEX_MINUTES
    )
    previous_fare = F.lag(index_fare).over(
        series_window("pickup_month", ["rate_code_id"])
    )
    return monthly_tariffs.withColumns(
        {
            "index_fare": index_fare,
            "index_change": F.try_divide(index_fare, previous_fare) - 1,
        }
    )


def monthly_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the reference trip under each month's fitted tariff, to separate price increases from demand changes."""
    return tariffs_by_month(
        prepare_training_trips(
            read_dataset(spark, data_dir, "trips"), keep=["rate_code_id"]
        )
    )


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tariff's base fare, per-mile rate and per-minute rate from the cleaned trips."""
    return fit_tariffs(
        prepare_training_trips(
            read_dataset(spark, data_dir, "trips"), keep=["rate_code_id"]
        )
    )
