"""Test daily peak trip concurrency against a brute-force count at each pickup time."""

import random
from datetime import date, datetime, timedelta

from farelane.plans.traffic.fleet import compute_daily_peak_concurrency
from tests.support import make_df, collect_sorted_rows, make_trip, make_trips_df


def test_peak_concurrency_around_midnight_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    base_time = datetime(2023, 3, 11, 23, 30)
    start_times = [
        base_time + timedelta(seconds=5 * rng.randrange(720)) for _ in range(600)
    ]
    intervals = [
        (start, start + timedelta(seconds=5 * rng.randrange(1, 200)))
        for start in start_times
    ]
    concurrency = {
        start: sum(pickup <= start < dropoff for pickup, dropoff in intervals)
        for start in start_times
    }
    expected = []
    for day in sorted({start.date() for start in start_times}):
        pickups = sorted(start for start in start_times if start.date() == day)
        peak_at = max(pickups, key=concurrency.get)
        expected.append((day, len(pickups), concurrency[peak_at], peak_at))
    trips_df = make_df(
        spark,
        intervals,
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz",
    )
    assert collect_sorted_rows(compute_daily_peak_concurrency(trips_df)) == expected


def test_previous_day_trips_count_only_if_active_at_pickup_time(spark):
    overnight_trips = [
        make_trip("2023-01-01 23:50", minutes)
        for minutes in (10, 10.25, 10.25, 10.25, 24 * 60)
    ]
    invalid_trips = [
        make_trip(None),
        make_trip(minutes=0),
        make_trip(minutes=-5),
        make_trip(minutes=24 * 60 + 1),
    ]
    peaks_df = compute_daily_peak_concurrency(
        make_trips_df(
            spark, [*overnight_trips, make_trip("2023-01-02 00:00:30"), *invalid_trips]
        )
    )
    assert collect_sorted_rows(peaks_df) == [
        (date(2023, 1, 1), 5, 5, datetime(2023, 1, 1, 23, 50)),
        (date(2023, 1, 2), 1, 2, datetime(2023, 1, 2, 0, 0, 30)),
    ]
