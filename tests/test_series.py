"""Tests for time series operators: daily totals, moving averages and local extrema."""

from datetime import date, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.operators.series import (
    annotate_extrema,
    daily_total,
    fill_calendar,
    moving_average,
    filter_peaks,
    filter_troughs,
    with_extrema,
)
from tests.support import (
    NAN,
    make_df,
    collect_sorted_rows,
    make_trip,
    make_trips_df,
    collect_sorted_values,
)


def make_alternate_day_series(spark, amounts):
    rows = [
        (date(2024, 1, 1) + timedelta(days=2 * n), amount)
        for n, amount in enumerate(amounts)
    ]
    return make_df(spark, rows, "pickup_date date, total_amount double")


def test_daily_total_includes_refunds_and_skips_null_pickups(spark):
    amounts = [
        ("2024-01-01", 10.0),
        ("2024-01-01", NAN),
        ("2024-01-01", -4.0),
        ("2024-01-02", None),
        (None, 99.0),
    ]
    daily_df = daily_total(
        make_trips_df(
            spark, [make_trip(day, total_amount=amount) for day, amount in amounts]
        )
    )
    assert collect_sorted_rows(daily_df) == [
        (date(2024, 1, 1), 3, 6),
        (date(2024, 1, 2), 1, 0),
    ]


def test_moving_average_uses_row_based_window(spark):
    moving_avg_df = moving_average(
        make_alternate_day_series(spark, map(float, range(1, 9))),
        "total_amount",
        "pickup_date",
    )
    assert collect_sorted_values(moving_avg_df, "moving_avg") == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
    ]


def test_extrema_exclude_endpoints_and_plateaus(spark):
    series_df = make_alternate_day_series(spark, [9.0, 1.0, 5.0, 5.0, 2.0, 7.0, 0.0])
    assert collect_sorted_values(
        filter_peaks(series_df, "total_amount", "pickup_date"), "total_amount"
    ) == [7]
    assert collect_sorted_values(
        filter_troughs(series_df, "total_amount", "pickup_date"), "total_amount"
    ) == [1, 2]


@settings(max_examples=10)
@given(
    st.lists(st.integers(-3, 3).map(float) | st.just(NAN), min_size=1, max_size=25),
    st.integers(1, 3),
)
def test_moving_average_and_extrema_match_pandas(spark, amounts, min_periods):
    moving_avg_df = moving_average(
        make_alternate_day_series(spark, amounts),
        "total_amount",
        "pickup_date",
        3,
        min_periods,
    )
    actual_pdf = (
        with_extrema(moving_avg_df, "total_amount", "pickup_date")
        .orderBy("pickup_date")
        .toPandas()
    )
    series = pd.Series(amounts)
    diff_prev = series.diff()
    diff_next = series.diff(-1)
    pd.testing.assert_series_equal(
        actual_pdf.moving_avg, series.rolling(3, min_periods).mean(), check_names=False
    )
    assert actual_pdf.is_peak.tolist() == ((diff_prev > 0) & (diff_next > 0)).tolist()
    assert actual_pdf.is_trough.tolist() == ((diff_prev < 0) & (diff_next < 0)).tolist()


def test_extrema_labels_are_offset_by_one_week(spark):
    flagged_df = with_extrema(
        make_alternate_day_series(spark, [0.0, 1234.5, -18.5, 0.0]),
        "total_amount",
        "pickup_date",
    )
    assert collect_sorted_rows(
        annotate_extrema(flagged_df), "label", "label_date", "label_value"
    ) == [
        ("Peak: $1234.50", date(2024, 1, 10), 1334.5),
        ("Trough: $-18.50", date(2024, 1, 12), -118.5),
        (None, None, None),
        (None, None, None),
    ]


def test_fill_calendar_fills_missing_dates_with_zero(spark):
    filled_df = fill_calendar(make_alternate_day_series(spark, [5.0, 6.0]))
    assert collect_sorted_rows(filled_df) == [
        (date(2024, 1, 1), 5),
        (date(2024, 1, 2), 0),
        (date(2024, 1, 3), 6),
    ]


def test_moving_average_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="min_periods"):
        moving_average(
            make_alternate_day_series(spark, [1.0]),
            "total_amount",
            "pickup_date",
            window=0,
        )
