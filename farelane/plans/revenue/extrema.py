"""Revenue peaks and troughs: rankings, contributing zones, monotonic runs and outlier days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.operators.columns import explode_records, decimals_to_doubles
from farelane.operators.outliers import fence_limits, is_below, is_inside
from farelane.operators.quantiles import QUARTILES
from farelane.operators.ranking import top_per_group
from farelane.operators.series import (
    daily_total,
    extremum_kind,
    filter_peaks,
    series_window,
    filter_troughs,
    with_extrema,
)
from farelane.sources.files import read_dataset
from farelane.workspace import pin

_ZONE_COLUMN = "pickup_location_id"


def find_top_extrema(trips: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` peaks and ``n`` troughs, ranked by the smaller revenue gap to their two neighbours."""
    amount = F.col("total_amount")
    margin = F.least(
        F.abs(amount - F.col("previous_amount")), F.abs(amount - F.col("next_amount"))
    )
    daily = with_extrema(daily_total(trips), "total_amount", "pickup_date")
    extrema = daily.withColumns({"kind": extremum_kind(), "margin": margin}).dropna(
        subset="kind"
    )
    ranked = top_per_group(
        extrema, n, ["kind"], [F.desc("margin"), "pickup_date"], "extremum_rank"
    )
    return decimals_to_doubles(
        ranked.select("kind", "extremum_rank", "pickup_date", "total_amount", "margin")
    )


def find_top_contributing_zones(trips: DataFrame, n: int = 3) -> DataFrame:
    """For each extremum, return the ``n`` pickup zones contributing most to the change from the previous date."""
    zone_daily = pin(daily_total(trips, by=[_ZONE_COLUMN]).drop("trip_count"))
    daily = zone_daily.groupBy("pickup_date").agg(
        F.sum("total_amount").alias("total_amount")
    )
    extrema = (
        with_extrema(daily, "total_amount", "pickup_date")
        .withColumns(
            {
                "kind": extremum_kind(),
                "before": F.lag("pickup_date").over(series_window("pickup_date")),
            }
        )
        .dropna(subset="kind")
    )
    # A zone's change is its revenue on the extremum date minus its revenue on the previous date.
    terms = [
        {"day": F.col("pickup_date"), "sign": F.lit(1)},
        {"day": F.col("before"), "sign": F.lit(-1)},
    ]
    changes = (
        extrema.select("pickup_date", "kind", explode_records(terms))
        .join(zone_daily.withColumnRenamed("pickup_date", "day"), "day")
        .groupBy("pickup_date", "kind", _ZONE_COLUMN)
        .agg(F.sum(F.col("total_amount") * F.col("sign")).alias("zone_change"))
    )
    impact = F.when(F.col("kind") == "peak", F.col("zone_change")).otherwise(
        -F.col("zone_change")
    )
    ranked = top_per_group(
        changes,
        n,
        ["pickup_date"],
        [impact.desc(), F.asc_nulls_last(_ZONE_COLUMN)],
        "zone_rank",
    )
    return decimals_to_doubles(
        ranked.select("pickup_date", "zone_rank", "kind", _ZONE_COLUMN, "zone_change")
    )


def find_monotonic_runs(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split each daily series into maximal runs with a single direction: ``up``, ``down`` or ``flat``."""
    window = series_window("pickup_date", by)
    change = F.col("total_amount") - F.lag("total_amount").over(window)
    deltas = daily.withColumns(
        {"from_date": F.lag("pickup_date").over(window), "change": change}
    )
    direction = (
        F.when(F.col("change") > 0, "up")
        .when(F.col("change") < 0, "down")
        .otherwise("flat")
    )
    with_run_ids = (
        deltas.dropna(subset="from_date")
        .withColumn("direction", direction)
        .withColumn("turns", F.col("direction") != F.lag("direction").over(window))
        .withColumn("run", F.count_if("turns").over(window))
    )
    runs = with_run_ids.groupBy(*by, "run", "direction").agg(
        F.min("from_date").alias("start_date"),
        F.max("pickup_date").alias("end_date"),
        F.count("*").cast("int").alias("step_count"),
        F.sum("change").cast("double").alias("amount_change"),
    )
    return runs.select(
        *by, "start_date", "end_date", "direction", "step_count", "amount_change"
    )


def find_outlier_days(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the days whose revenue is outside the IQR fences for their series and weekday."""
    revenue = decimals_to_doubles(daily)
    # Each window partition has only one value per week, so the built-in exact percentile is safe here.
    window = Window.partitionBy(*by, F.weekday("pickup_date"))
    stats = revenue.withColumn(
        "quartiles", F.percentile("total_amount", list(QUARTILES.values())).over(window)
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(len(QUARTILES)))
    lower, upper = fence_limits(q1, q3)
    side = F.when(is_below("total_amount", lower), "low").otherwise("high")
    outliers = stats.filter(~is_inside("total_amount", lower, upper))
    return outliers.select(
        *by,
        "pickup_date",
        "total_amount",
        median.alias("median_amount"),
        side.alias("side")
    )


def revenue_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and revenue for each day with higher revenue than both its neighbours."""
    daily = daily_total(read_dataset(spark, data_dir, "trips"))
    return decimals_to_doubles(filter_peaks(daily, "total_amount", "pickup_date"))


def revenue_troughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and revenue for each day with lower revenue than both its neighbours."""
    daily = daily_total(read_dataset(spark, data_dir, "trips"))
    return decimals_to_doubles(filter_troughs(daily, "total_amount", "pickup_date"))


def major_revenue_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sharpest revenue peaks and ten sharpest troughs, for annotating a long series."""
    return find_top_extrema(read_dataset(spark, data_dir, "trips"))


def extremum_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three pickup zones that contributed most to each revenue peak and trough."""
    return find_top_contributing_zones(read_dataset(spark, data_dir, "trips"))


def revenue_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pickup zone's daily revenue into increasing, decreasing and flat runs."""
    return find_monotonic_runs(
        daily_total(read_dataset(spark, data_dir, "trips"), by=[_ZONE_COLUMN]),
        [_ZONE_COLUMN],
    )


def unusual_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a zone's revenue is an outlier for that zone and weekday."""
    trips_with_zone = read_dataset(spark, data_dir, "trips").filter(
        F.col(_ZONE_COLUMN).isNotNull()
    )
    return find_outlier_days(
        daily_total(trips_with_zone, by=[_ZONE_COLUMN]), [_ZONE_COLUMN]
    )
