"""Test column expressions for timestamps, trip features, monetary amounts and row hashes."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from farelane.functions.features import (
    duration_minutes,
    is_weekend,
    speed_mph,
    time_of_day,
)
from farelane.functions.money import format_dollars, exact_sum
from farelane.functions.times import (
    date_of,
    epoch_micros,
    hour_of,
    hour_start,
    month_of,
    to_datetime,
    weekday_of,
)
from farelane.functions.values import row_hash
from tests.support import INF, NAN, make_df


def evaluate_expression(spark, rows, schema, expression):
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


@settings(max_examples=15)
@given(st.lists(st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30)), max_size=40))
def test_timestamp_parts_match_python_datetime(spark, timestamps):
    timestamps = [
        *timestamps,
        datetime(2023, 3, 12, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    parts = F.struct(
        epoch_micros("t"),
        date_of("t"),
        month_of("t"),
        weekday_of("t"),
        hour_start(date_of("t"), hour_of("t")),
    )
    assert [
        tuple(row)
        for row in evaluate_expression(
            spark, [(t,) for t in timestamps], "t timestamp_ntz", parts
        )
    ] == [
        (
            (t - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            t.date(),
            t.date().replace(day=1),
            t.weekday(),
            t.replace(minute=0, second=0, microsecond=0),
        )
        for t in timestamps
    ]


def test_duration_uses_wall_clock_time_across_dst(spark):
    rows = [
        (datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 3, 30)),
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 12, 3, 30)),
        (datetime(2022, 11, 6, 1, 50), datetime(2022, 11, 6, 1, 5)),
        (datetime(2023, 1, 1), datetime(2023, 1, 1, 0, 0, 0, 600_000)),
        (None, datetime(2023, 1, 1)),
    ]
    minutes = evaluate_expression(
        spark, rows, "a timestamp_ntz, b timestamp_ntz", duration_minutes("a", "b")
    )
    assert minutes == [120, 60, -45, 0.01, None]


def test_speed_preserves_sign_and_handles_zero_duration(spark):
    rows = [
        (3.0, 1.5),
        (3.0, -1.5),
        (1.0, 0.0),
        (-1.0, 0.0),
        (0.0, 0.0),
        (NAN, 0.0),
        (NAN, 1.0),
        (1.0, None),
    ]
    speeds = evaluate_expression(
        spark, rows, "miles double, minutes double", speed_mph("miles", "minutes")
    )
    assert speeds == [120, -120, INF, -INF, None, None, None, None]


def test_time_of_day_changes_at_6_12_17_and_22(spark):
    rows = [(datetime(2024, 1, 1, hour, 59),) for hour in range(24)] + [(None,)]
    expected = (
        ["night"] * 6
        + ["morning"] * 6
        + ["afternoon"] * 5
        + ["evening"] * 5
        + ["night"] * 2
        + [None]
    )
    assert (
        evaluate_expression(spark, rows, "t timestamp_ntz", time_of_day("t"))
        == expected
    )


def test_weekend_is_saturday_and_sunday(spark):
    friday_to_monday = [(datetime(2024, 1, day, 23, 59),) for day in (5, 6, 7, 8)] + [
        (None,)
    ]
    assert evaluate_expression(
        spark, friday_to_monday, "t timestamp_ntz", is_weekend("t")
    ) == [False, True, True, False, None]


def test_strict_parsing_accepts_dates_and_blanks_but_rejects_malformed_input(spark):
    rows = [(" 2018-11-01T10:00:00.25 ",), ("2018-11-01",), ("  ",), (None,)]
    parsed = evaluate_expression(spark, rows, "t string", to_datetime("t"))
    assert parsed == [
        datetime(2018, 11, 1, 10, 0, 0, 250_000),
        datetime(2018, 11, 1),
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Malformed time: 2018-02-30"):
        evaluate_expression(spark, [("2018-02-30",)], "t string", to_datetime("t"))


def test_month_of_accepts_date_column(spark):
    assert evaluate_expression(
        spark, [(date(2023, 3, 12),)], "d date", month_of("d")
    ) == [date(2023, 3, 1)]


@settings(max_examples=15)
@given(st.lists(st.decimals(-(10**8), 10**8, places=6), max_size=60))
def test_exact_sum_matches_decimal_sum(spark, amounts):
    rows = [(float(amount),) for amount in amounts] + [(NAN,), (None,)]
    assert evaluate_expression(spark, rows, "x double", exact_sum("x")) == [
        sum(amounts)
    ]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([], "0"),
        ([0.0000004] * 5, "0"),
        ([0.9999995], "1"),
        ([-2.0000015], "-2.000002"),
        ([4e15, 0.01], "4000000000000000.01"),
        ([1e31, 0.25], "1e31"),
    ],
)
def test_each_amount_is_rounded_to_six_decimals_before_summing(spark, amounts, total):
    assert evaluate_expression(
        spark, [(amount,) for amount in amounts], "x double", exact_sum("x")
    ) == [Decimal(total)]


@pytest.mark.parametrize("amounts", [[1e32], [-1e308], [INF], [INF, -INF]])
def test_exact_sum_raises_on_overflow(spark, amounts):
    with pytest.raises(SparkRuntimeException, match="too large to hold"):
        evaluate_expression(
            spark, [(amount,) for amount in amounts], "x double", exact_sum("x")
        )


def test_format_dollars_uses_two_decimals_and_no_thousands_separator(spark):
    formatted = evaluate_expression(
        spark, [(1234567.5,), (-18.5,), (0.0,)], "x double", format_dollars("x")
    )
    assert formatted == ["$1234567.50", "$-18.50", "$0.00"]


def test_row_hash_distinguishes_null_positions(spark):
    assert (
        len(
            set(
                evaluate_expression(
                    spark, [(1, None), (None, 1)], "a int, b int", row_hash(["a", "b"])
                )
            )
        )
        == 2
    )
