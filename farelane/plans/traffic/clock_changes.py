"""Correct the duration of trips that span a DST transition, where wall-clock duration is off by the offset change."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.features import duration_minutes, speed_mph
from farelane.functions.times import epoch_micros, time_from_micros
from farelane.functions.values import any_of
from farelane.operators.columns import union_all, with_columns_evaluated_once
from farelane.schema import TIME_COLUMNS
from farelane.sources.files import read_dataset

CITY_TIMEZONE = "America/New_York"


def find_dst_transition_trips(trips: DataFrame, tz: str = CITY_TIMEZONE) -> DataFrame:
    """Return trips whose pickup and dropoff have different UTC offsets in ``tz``, with their elapsed duration.

    A nonexistent local time uses the offset before the transition. An ambiguous local time has two UTC
    candidates, and the pickup/dropoff pair with the shortest non-negative duration is chosen; trips with no
    such pair are dropped. Adds ``pickup_utc``, ``dropoff_utc``, the wall-clock ``trip_duration``,
    ``elapsed_duration`` and the ``speed`` based on elapsed time. Requires no shuffle.
    """
    day = F.expr("INTERVAL 1 DAY")
    timestamps = [F.col(name) for name in TIME_COLUMNS]
    first_offset, *other_offsets = (
        _utc_offset_at(bound, tz) for ts in timestamps for bound in (ts - day, ts + day)
    )
    near_transition = trips.filter(
        any_of(first_offset != offset for offset in other_offsets)
    )

    candidate_pairs = [
        F.when(
            end >= start,
            F.struct(
                duration_minutes(start, end).alias("minutes"),
                start.alias("start"),
                end.alias("end"),
            ),
        )
        for start, end in product(
            *(_utc_candidates(ts, ts + day, tz) for ts in timestamps)
        )
    ]
    start, end, elapsed = (
        F.col("_shortest")[name] for name in ("start", "end", "minutes")
    )
    resolved = with_columns_evaluated_once(
        near_transition, {"_shortest": F.least(*candidate_pairs)}
    )
    columns = {
        "pickup_utc": start,
        "dropoff_utc": end,
        "trip_duration": duration_minutes(),
        "elapsed_duration": elapsed,
        "speed": speed_mph("trip_distance", elapsed),
    }
    return (
        resolved.filter(_utc_offset_at(start, tz) != _utc_offset_at(end, tz))
        .withColumns(columns)
        .drop("_shortest")
    )


def clock_change_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed duration and speed for trips that span a daylight saving time transition."""
    sources = [
        read_dataset(spark, data_dir, name).select(
            F.lit(name).alias("source"), "trip_id", *TIME_COLUMNS, "trip_distance"
        )
        for name in ("trips", "night_trips")
    ]
    return find_dst_transition_trips(union_all(sources)).drop("trip_distance")


def _utc_candidates(ts: Column, later_ts: Column, tz: str) -> tuple[Column, Column]:
    """Convert local ``ts`` to UTC twice: with the default offset, and with that at ``later_ts`` (null if invalid)."""
    utc, local_tz = F.lit("UTC"), F.lit(tz)
    alt_ts = time_from_micros(epoch_micros(ts) - _utc_offset_at(later_ts, tz))
    return F.convert_timezone(local_tz, utc, ts), F.when(
        F.convert_timezone(utc, local_tz, alt_ts) == ts, alt_ts
    )


def _utc_offset_at(utc_ts: Column, tz: str) -> Column:
    return epoch_micros(
        F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ts)
    ) - epoch_micros(utc_ts)
