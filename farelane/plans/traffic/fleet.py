"""Fleet usage, measured by the number of concurrent trips."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.times import date_of, minute_of_day, seconds_between
from farelane.operators.joins import join_lookup
from farelane.operators.ordering import running_total
from farelane.sources.files import read_dataset
from farelane.workspace import pin

_MAX_TRIP_SECONDS = 24 * 3600
_MINUTE_KEYS = ("pickup_date", "minute")


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each pickup date's peak number of concurrent trips and the first pickup time that reaches it.

    A trip is active from pickup until dropoff, which must follow within 24 hours. Concurrency is the
    running total of +1 pickup and -1 dropoff events. Per-minute aggregates identify the minutes that could
    contain the daily peak, so only events in those minutes are shuffled and sorted.
    """
    events = _build_concurrency_events(trips)
    candidates = join_lookup(
        events, pin(_find_candidate_minutes(events)), _MINUTE_KEYS, "inner"
    )
    deltas = candidates.groupBy(*_MINUTE_KEYS, "trip_count", "at_start", "instant").agg(
        *_sum_columns("step", "pickups")
    )
    concurrency = running_total(
        pin(deltas), F.col("step"), "instant", "since_start", _MINUTE_KEYS
    )
    sort_key = F.struct(
        (-F.col("at_start") - F.col("since_start")).alias("negated"), "instant"
    )
    peaks = (
        concurrency.filter("pickups > 0")
        .groupBy("pickup_date", "trip_count")
        .agg(F.min(sort_key).alias("peak"))
    )
    return peaks.selectExpr(
        "pickup_date",
        "trip_count",
        "-peak.negated AS peak_trips",
        "peak.instant AS peak_at",
    )


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent trips, a measure of fleet usage."""
    return compute_daily_peak_concurrency(read_dataset(spark, data_dir, "trips"))


def _build_concurrency_events(trips: DataFrame) -> DataFrame:
    """Emit +1 at pickup and -1 at dropoff, plus +1 at midnight to carry an overnight trip into the next day."""
    seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    valid_trips = trips.filter((seconds > 0) & (seconds <= _MAX_TRIP_SECONDS))
    dropoff_date = date_of("dropoff_datetime")
    midnight = F.when(
        dropoff_date > date_of("pickup_datetime"), dropoff_date.cast("timestamp_ntz")
    )
    events = valid_trips.withColumn("midnight", midnight).selectExpr(
        "stack(3, pickup_datetime, 1, 1, midnight, 1, 0, dropoff_datetime, -1, 0) AS (instant, step, pickups)"
    )
    minute_columns = {
        "pickup_date": date_of("instant"),
        "minute": minute_of_day("instant"),
    }
    return events.filter("instant IS NOT NULL").withColumns(minute_columns)


def _find_candidate_minutes(events: DataFrame) -> DataFrame:
    """Return minutes that may contain the daily peak, with their concurrency ``at_start`` and the daily ``trip_count``.

    Concurrency at the end of a minute with pickups was reached or exceeded at its last pickup, so it is a lower
    bound on the peak. A minute is pruned if it would stay below that bound even without its dropoffs.
    """
    day_window = Window.partitionBy("pickup_date")
    has_pickups = F.col("pickups") > 0
    return (
        events.groupBy(*_MINUTE_KEYS)
        .agg(
            *_sum_columns("step", "pickups"),
            F.count_if(F.col("step") > 0).alias("entries")
        )
        .withColumn("at_end", F.sum("step").over(day_window.orderBy("minute")))
        .withColumns(
            {
                "at_start": F.col("at_end") - F.col("step"),
                "reached": F.max(F.when(has_pickups, F.col("at_end"))).over(day_window),
                "trip_count": F.sum("pickups").over(day_window),
            }
        )
        .filter(
            has_pickups & (F.col("at_start") + F.col("entries") >= F.col("reached"))
        )
        .select(*_MINUTE_KEYS, "trip_count", "at_start")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
