"""Tests for removing incomplete rows and IQR outliers."""

import pytest

from farelane.operators.outliers import (
    drop_incomplete,
    filter_iqr,
    iqr_fences,
    remove_outliers,
    with_batch_outliers,
    with_drop_rule,
)
from tests.support import INF, NAN, make_df, collect_sorted_rows, collect_sorted_values

TWO_BATCHES = [(0, x) for x in (1.0, 2.0, 3.0, 4.0, 100.0)] + [
    (None, x) for x in (100.0, 101.0, 102.0, 103.0, 104.0)
]


def test_fences_are_one_and_a_half_iqr_beyond_quartiles(spark):
    fences_df = iqr_fences(
        make_df(spark, [(1.0,), (2.0,), (3.0,), (4.0,)], "x double"), "x"
    )
    assert collect_sorted_rows(fences_df, "iqr", "lower_fence", "upper_fence") == [
        (1.5, -0.5, 5.5)
    ]


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([1, 2, 3, 4, 7], [1, 2, 3, 4, 7]),
        ([1, 2, 3, 4, 7.01], [1, 2, 3, 4]),
        ([0.1, 0.1, 0.2, 0.3, 0.6], [0.1, 0.1, 0.2, 0.3, 0.6]),
        ([5, 5, 5, 5, 6], [5, 5, 5, 5]),
        ([-INF, 1, 2, 3, 4, 5, INF], [1, 2, 3, 4, 5]),
        ([9], [9]),
        ([], []),
    ],
)
def test_filter_iqr_keeps_only_values_within_inclusive_fences(spark, values, kept):
    assert (
        collect_sorted_values(
            filter_iqr(make_df(spark, [(float(x),) for x in values], "x double"), "x"),
            "x",
        )
        == kept
    )


def test_remove_outliers_filters_columns_sequentially(spark):
    df = make_df(
        spark,
        [(1.0, 10.0), (2.0, 11.0), (3.0, 12.0), (4.0, 20.0), (100.0, 30.0)],
        "d double, f double",
    )
    assert collect_sorted_values(remove_outliers(df, ["d", "f"]), "d") == [1, 2, 3]


def test_fences_are_computed_per_group_including_null_key(spark):
    df = make_df(spark, TWO_BATCHES, "g int, x double")
    assert remove_outliers(df, ["x"]).count() == 10
    assert collect_sorted_rows(remove_outliers(df, ["x"], by=["g"])) == [
        row for row in TWO_BATCHES if row != (0, 100.0)
    ]


def test_batch_outliers_record_first_failed_rule(spark):
    df = make_df(spark, [*TWO_BATCHES, (0, None), (1, None)], "g int, x double")
    flagged_df = with_batch_outliers(with_drop_rule(df, ["x"]), ["x"], ["g"])
    dropped_df = flagged_df.filter("dropped_by IS NOT NULL")
    assert collect_sorted_rows(dropped_df, "g", "x", "dropped_by") == [
        (0, 100.0, "x"),
        (0, None, "missing"),
        (1, None, "missing"),
    ]
    assert collect_sorted_rows(flagged_df.drop("x", "dropped_by").distinct()) == [
        (0, -1, 7),
        (1, None, None),
        (None, 98, 106),
    ]


def test_drop_incomplete_drops_null_and_nan_in_selected_columns_but_keeps_infinity(
    spark,
):
    df = make_df(
        spark,
        [(1, 1.0, None), (2, None, "a"), (3, NAN, "a"), (4, INF, "")],
        "id int, x double, note string",
    )
    assert collect_sorted_values(drop_incomplete(df, ["x"]), "id") == [1, 4]
    assert collect_sorted_values(drop_incomplete(df), "id") == [4]
