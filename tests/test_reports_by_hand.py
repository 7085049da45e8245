"""Tests for reports on small synthetic datasets with hand-computed expected results."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelane.plans.cleaning.groups import monthly_fence_drift
from farelane.plans.cleaning.reports import (
    cleaning_loss_by_zone,
    cleaning_revenue_bridge,
)
from farelane.plans.cleaning.tuning import fence_multiplier_sweep
from farelane.plans.ingest.reissues import reissue_differences
from farelane.plans.quality.columns import trip_column_profile
from farelane.plans.quality.deliveries import delivery_checks, schema_drift_report
from farelane.plans.quality.feed import closing_hour_sweep, feed_delays
from farelane.plans.quality.outliers import (
    route_duration_outliers,
    trailing_fare_fences,
)
from farelane.plans.quality.rules import trip_rule_violations
from farelane.plans.revenue.extrema import (
    extremum_contributors,
    major_revenue_extrema,
    revenue_runs,
    unusual_revenue_days,
)
from farelane.plans.revenue.gaps import missing_revenue_days
from farelane.plans.revenue.repeats import deduplicated_revenue_trend
from farelane.plans.revenue.rollup import district_revenue_rollup
from farelane.plans.revenue.updates import revenue_restatement
from farelane.plans.traffic.summaries import (
    speed_by_hour_of_week,
    time_of_day_summary,
    top_routes,
)
from farelane.sources.files import dataset_path
from tests.support import NAN, to_raw_rows, data_folder, collect_sorted_rows, make_trip

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
ZONES = [
    {"location_id": 1, "zone_name": "Harbour", "district": "North"},
    {"location_id": 2, "zone_name": "Hill", "district": "North"},
]


def make_route_trip(pickup, minutes, miles, fare, pickup_zone, dropoff_zone):
    locations = {"pickup_location_id": pickup_zone, "dropoff_location_id": dropoff_zone}
    return make_trip(
        pickup,
        minutes,
        trip_distance=miles,
        fare_amount=fare,
        total_amount=fare,
        **locations,
    )


# Distance quartiles of 3 and 7 exclude the 30-mile trip. The remaining fares have quartiles of 11.5 and 14, which exclude the $21 fare.
ROUTE_TRIPS = [
    make_route_trip("2023-01-02 10:00", 10, 1, 10, 1, 2),
    make_route_trip("2023-01-02 10:00", 10, 2, 10, 1, 2),
    make_route_trip("2023-01-02 10:00", 30, 3, 12, 1, 3),
    make_route_trip("2023-01-02 10:00", 20, 4, 12, 2, 3),
    make_route_trip("2023-01-07 23:00", 0, 5, 14, 1, 2),
    make_route_trip("2023-01-07 23:00", 30, 6, 14, 9, None),
    make_route_trip("2023-01-02 10:00", 10, 7, 21, 1, 2),
    make_route_trip("2023-02-04 23:00", 60, 12, 14, 9, 2),
    make_route_trip("2023-02-04 23:00", 10, 30, 50, 2, 2),
    make_route_trip("2023-01-02 10:00", 10, NAN, 7, None, 2),
]

# Consecutive Mondays have revenue of 10, 12, 105, no data, 11 and 17. The last trip is a duplicate.
MONDAYS = [date(2023, 1, day) for day in (2, 9, 16, 23, 30)] + [
    date(2023, 2, 6),
    date(2023, 2, 13),
]
WEEKLY_ZONE_AMOUNTS = [
    (0, 1, 10),
    (1, 1, 12),
    (2, 1, 100),
    (2, None, 5),
    (4, 1, 11),
    (5, 1, 11),
    (5, 2, 3),
    (5, 2, 3),
]
REVENUE_TRIPS = [
    make_trip(str(MONDAYS[week]), pickup_location_id=zone, total_amount=amount)
    for week, zone, amount in WEEKLY_ZONE_AMOUNTS
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns sorted rows with doubles rounded to six decimals."""

    def run_query(query, trips=(), **tables):
        trips_with_ids = [
            {"trip_id": trip_id} | row for trip_id, row in enumerate(trips, start=1)
        ]
        for table_name, rows in {
            "trips": trips_with_ids,
            "zones": ZONES,
            **tables,
        }.items():
            schema = pq.read_schema(dataset_path(data_folder("sf0.001"), table_name))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table_name}.parquet"
            )
        rows = collect_sorted_rows(query(spark, str(tmp_path)))
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def make_message(message_id, received_at, **fields):
    return {
        "message_id": message_id,
        "received_at": datetime.fromisoformat(received_at),
        "payload": json.dumps(fields),
    }


def make_delivery(file_id, day):
    return {
        "file_id": file_id,
        "file_name": "rides",
        "file_month": JANUARY,
        "delivered_at": datetime(2023, 2, day),
    }


def test_time_of_day_summary(run):
    morning = (4, 44, 2.5, 15)
    night = (3, 42, 7.666667, 30)
    overall = (7, 86, 4.714286, 20)
    metrics_by_group = (
        dict.fromkeys([("morning", False), ("morning", None), (None, False)], morning)
        | dict.fromkeys([("night", True), ("night", None), (None, True)], night)
        | {(None, None): overall}
    )
    expected = [
        (*group, payment_type, *metrics)
        for group, metrics in metrics_by_group.items()
        for payment_type in (1, None)
    ]
    assert sorted(run(time_of_day_summary, ROUTE_TRIPS), key=str) == sorted(
        expected, key=str
    )


def test_speed_by_hour_of_week(run):
    assert run(speed_by_hour_of_week, ROUTE_TRIPS) == [
        ("North", 0, 10, 4, 6, 9, 12),
        (None, 5, 23, 2, 12, 12, 12),
    ]


def test_top_routes(run):
    assert run(top_routes, ROUTE_TRIPS) == [
        ("morning", False, 1, 1, 2, 2, 20),
        ("morning", False, 2, 1, 3, 1, 12),
        ("morning", False, 3, 2, 3, 1, 12),
        ("night", True, 1, 1, 2, 1, 14),
        ("night", True, 2, 9, 2, 1, 14),
    ]


def test_fence_multiplier_sweep(run):
    expected = [
        (1, 2, 1, 6, 72),
        (1.5, 1, 1, 7, 86),
        (2, 1, 1, 7, 86),
        (3, 1, 0, 8, 107),
    ]
    assert run(fence_multiplier_sweep, ROUTE_TRIPS) == expected


def test_cleaning_loss_by_zone(run):
    assert run(cleaning_loss_by_zone, ROUTE_TRIPS) == [
        (1, "Harbour", 5, 0, 1, 0.2, 21),
        (2, "Hill", 2, 0, 1, 0.5, 50),
        (9, None, 2, 0, 0, 0, 0),
        (None, None, 1, 1, 0, 1, 7),
    ]


def test_cleaning_revenue_bridge(run):
    assert run(cleaning_revenue_bridge, ROUTE_TRIPS) == [
        (JANUARY, 100, 7, 0, 21, 72),
        (FEBRUARY, 64, 0, 50, 0, 14),
    ]


def test_monthly_fence_drift(run):
    assert run(monthly_fence_drift, ROUTE_TRIPS) == [
        (JANUARY, -2, 10, 6.5, 18.5, 7, 6, 0, 0),
        (FEBRUARY, 3, 39, -4, 68, 2, 1, 1, 0),
    ]


def test_district_revenue_rollup(run):
    districts = [
        (JANUARY, "North", 6, 79),
        (JANUARY, None, 2, 21),
        (FEBRUARY, "North", 1, 50),
        (FEBRUARY, None, 1, 14),
    ]
    rollup_levels = [
        [(None, None, 10, 164)],
        [(JANUARY, None, 8, 100), (FEBRUARY, None, 2, 64)],
        districts,
        districts,
    ]
    assert run(district_revenue_rollup, ROUTE_TRIPS) == [
        (
            depth,
            month,
            district,
            1 if depth == 3 else None,
            trip_count,
            amount,
            amount,
            0,
        )
        for depth, groups in enumerate(rollup_levels)
        for month, district, trip_count, amount in groups
    ]


def test_trip_column_profile(run):
    rows = run(trip_column_profile, ROUTE_TRIPS)
    assert len(rows) == 2 * 19
    assert set(rows) >= {
        (JANUARY, "trip_distance", 8, 1, 7, 1, 7),
        (JANUARY, "pickup_datetime", 8, 0, 2, None, None),
        (JANUARY, "extra", 8, 8, 0, None, None),
        (FEBRUARY, "pickup_location_id", 2, 0, 2, 2, 9),
    }


def test_trip_rule_violations(run):
    trips = [
        make_trip(minutes=0, trip_distance=0.0),
        make_trip(minutes=24 * 60, total_amount=10.004, extra=NAN),
        make_trip(minutes=24 * 60 + 1, total_amount=10.01, dropoff_location_id=7),
        make_trip(
            minutes=1, fare_amount=-10.0, total_amount=NAN, pickup_location_id=None
        ),
        make_trip(None, vendor_id=None, trip_distance=NAN),
    ]
    rows = run(trip_rule_violations, trips)
    assert [(vendor, *counts) for vendor, _, *counts in rows] == [(1, 4, 1)] * 7 + [
        (None, 1, 0)
    ] * 7


def test_trailing_fare_fences(run):
    fares_by_day = {1: [10, 20, 30, NAN], 8: [40, 41], 16: [5]}
    trips = [
        make_trip(f"2023-01-{day:02}", fare_amount=fare)
        for day, fares in fares_by_day.items()
        for fare in fares
    ]
    assert run(trailing_fare_fences, trips) == [
        (date(2023, 1, 1), 3, 0, None, None, None),
        (date(2023, 1, 8), 2, 3, 0, 40, 1),
        (date(2023, 1, 16), 1, 0, None, None, None),
    ]


def test_route_duration_outliers(run):
    trips = [
        *(make_trip(minutes=minutes) for minutes in (-1, 10, 11, 12, 16)),
        make_trip(minutes=500, dropoff_location_id=1),
    ]
    assert run(route_duration_outliers, trips) == [
        (1, 1, 2, -1, 5, "short"),
        (5, 1, 2, 16, 5, "long"),
    ]


def test_revenue_runs(run):
    assert run(revenue_runs, REVENUE_TRIPS) == [
        (1, MONDAYS[0], MONDAYS[2], "up", 2, 90),
        (1, MONDAYS[2], MONDAYS[4], "down", 1, -89),
        (1, MONDAYS[4], MONDAYS[5], "flat", 1, 0),
    ]


def test_extremum_contributors(run):
    assert run(extremum_contributors, REVENUE_TRIPS) == [
        (MONDAYS[2], 1, "peak", 1, 88),
        (MONDAYS[2], 2, "peak", None, 5),
        (MONDAYS[4], 1, "trough", 1, -89),
        (MONDAYS[4], 2, "trough", None, -5),
    ]


def test_major_revenue_extrema(run):
    assert run(major_revenue_extrema, REVENUE_TRIPS) == [
        ("peak", 1, MONDAYS[2], 105, 93),
        ("trough", 1, MONDAYS[4], 11, 6),
    ]


def test_unusual_revenue_days(run):
    assert run(unusual_revenue_days, REVENUE_TRIPS) == [
        (1, MONDAYS[2], 100, 11, "high")
    ]


def test_missing_revenue_days(run):
    assert run(missing_revenue_days, REVENUE_TRIPS) == [(MONDAYS[3], 5, 31)]


def test_deduplicated_revenue_trend(run):
    assert run(deduplicated_revenue_trend, REVENUE_TRIPS)[2:] == [
        (MONDAYS[2], 105, 42.333333, True, False, 0, 0, True, False),
        (MONDAYS[4], 11, 34.5, False, True, 0, 0, False, True),
        (MONDAYS[5], 14, 30.4, False, False, 1, 3, False, False),
    ]


def test_revenue_restatement(run):
    changes = [
        {"trip_id": 3, "op": "delete"},
        make_trip(str(MONDAYS[6]), trip_id=1, op="upsert", total_amount=1.0),
    ]
    change_log = [
        change | {"change_id": change_id, "changed_at": datetime(2023, 3, 1)}
        for change_id, change in enumerate(changes)
    ]
    assert run(revenue_restatement, REVENUE_TRIPS, trip_changes=change_log) == [
        (MONDAYS[0], 10, None, "none", None),
        (MONDAYS[1], 12, 12, "none", "none"),
        (MONDAYS[2], 105, 5, "peak", "trough"),
        (MONDAYS[4], 11, 11, "trough", "none"),
        (MONDAYS[5], 17, 17, "none", "peak"),
        (MONDAYS[6], None, 1, None, "none"),
    ]


def test_delivery_checks(run):
    in_month = make_trip()
    out_of_month = make_trip("2023-02-01")
    trips_by_file = {
        1: [in_month, make_trip(extra=NAN), out_of_month],
        2: [out_of_month, in_month, in_month],
        3: [in_month, out_of_month, out_of_month],
    }
    raw_rows = to_raw_rows(
        [
            row | {"file_id": file_id}
            for file_id, rows in trips_by_file.items()
            for row in rows
        ]
    )
    assert run(
        delivery_checks,
        raw_trips=raw_rows,
        deliveries=[make_delivery(1, 1), make_delivery(3, 2), make_delivery(4, 3)],
    ) == [
        (1, True, 3, 1, 1, 2),
        (2, False, 3, 1, None, 1),
        (3, True, 3, 1, 2, None),
        (4, True, 0, 0, 0, None),
    ]


def test_schema_drift_report(run):
    raw_rows = to_raw_rows([make_trip(), make_trip(fare_amount=NAN)])
    legacy_rows = [{"record_no": 1, "driver_note": ""}]
    rows = run(schema_drift_report, raw_trips=raw_rows, legacy_trips=legacy_rows)
    assert len(rows) == 19 + 20
    assert set(rows) >= {
        ("raw_trips", "fare_amount", "fare_amount", "same", 1),
        ("raw_trips", "vendor_id", "vendorid", "cast", 0),
        ("legacy_trips", "driver_note", "driver_note", "unknown", 0),
        ("legacy_trips", "airport_fee", None, "absent", 1),
    }


def test_reissue_differences(run):
    raw_rows = to_raw_rows(
        [
            make_trip(file_id=2),
            make_trip(file_id=2, total_amount=25.0),
            make_trip(file_id=1, total_amount=99.0),
        ]
    )
    existing_trips = [make_trip(), make_trip(), make_trip("2023-02-01")]
    deliveries = [make_delivery(1, 1), make_delivery(2, 2)]
    assert run(
        reissue_differences, existing_trips, raw_trips=raw_rows, deliveries=deliveries
    ) == [(JANUARY, 2, 1, 1, 1, 15)]


def test_feed_delays(run):
    fields = {"vendor_id": 1, "dropoff_datetime": "2023-07-01 10:00:00"}
    messages = [
        make_message(1, "2023-07-01 10:00", **fields),
        *[make_message(2, "2023-07-01 11:40", **fields)] * 2,
    ]
    assert run(
        feed_delays, trip_messages=[*messages, make_message(3, "2023-07-01")]
    ) == [(1, date(2023, 7, 1), 2, 50, 90, 99)]


def test_closing_hour_sweep(run):
    arrival_times = {
        1: "2023-07-01 23:59",
        2: "2023-07-02 00:00",
        4: "2023-07-02 01:30",
        8: "2023-09-01",
    }
    messages = [
        make_message(
            n, received_at, pickup_datetime="2023-07-01 10:00:00", total_amount=n
        )
        for n, received_at in arrival_times.items()
    ]
    rows = run(closing_hour_sweep, trip_messages=messages * 2)
    assert rows == [
        (0, 3, 0.75, 14),
        (1, 2, 0.5, 12),
        *((hour, 1, 0.25, 8) for hour in range(2, 169)),
    ]
