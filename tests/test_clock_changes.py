"""Test trips that span daylight saving time (DST) transitions against Python's ``zoneinfo``."""

from datetime import UTC, datetime
from itertools import product
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from farelane.plans.traffic.clock_changes import (
    find_dst_transition_trips,
    clock_change_trips,
)
from farelane.sources.files import dataset_path
from tests.support import collect_sorted_rows, make_trip, make_trips_df

NEW_YORK = ZoneInfo("America/New_York")


def instants(time):
    fold0_utc, fold1_utc = (
        time.replace(tzinfo=NEW_YORK, fold=fold).astimezone(UTC) for fold in (0, 1)
    )
    return {fold0_utc, max(fold0_utc, fold1_utc)}


def test_finds_all_dst_transition_trips_with_utc_timestamps(spark, awkward_dir):
    expected = []
    for source in ("night_trips", "trips"):
        for row in pq.read_table(dataset_path(awkward_dir, source)).to_pylist():
            local_times = row["pickup_datetime"], row["dropoff_datetime"]
            utc_pairs = (
                []
                if None in local_times
                else [
                    pair
                    for pair in product(*map(instants, local_times))
                    if pair[0] <= pair[1]
                ]
            )
            pair = min(utc_pairs, key=lambda pair: pair[1] - pair[0], default=())
            if len({instant.astimezone(NEW_YORK).utcoffset() for instant in pair}) == 2:
                expected.append(
                    (
                        source,
                        row["trip_id"],
                        *(instant.replace(tzinfo=None) for instant in pair),
                    )
                )
    assert len(expected) > 20
    result_df = clock_change_trips(spark, awkward_dir)
    assert collect_sorted_rows(
        result_df, "source", "trip_id", "pickup_utc", "dropoff_utc"
    ) == sorted(expected)


def test_duration_and_speed_in_custom_time_zone(spark):
    trips = [
        make_trip("2023-03-26 01:50", 70),
        make_trip("2023-10-29 02:50", -40),
        make_trip("2023-10-29 02:10"),
        make_trip(None),
    ]
    result_df = find_dst_transition_trips(make_trips_df(spark, trips), "Europe/Berlin")
    assert collect_sorted_rows(
        result_df, "pickup_utc", "trip_duration", "elapsed_duration", "speed"
    ) == [
        (datetime(2023, 3, 26, 0, 50), 70, 10, 12),
        (datetime(2023, 10, 29, 0, 50), -40, 20, 6),
    ]
